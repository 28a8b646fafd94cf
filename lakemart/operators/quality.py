"""Schema conformance and row-level quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _parse_schema(schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.DataType.fromDDL(schema)


def conform(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Select the declared columns in the declared order, each cast to its declared type.

    A column missing from ``df`` is an error rather than a silent null.
    """
    st = _parse_schema(schema)
    missing = [f.name for f in st.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for conform: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def require_present(df: DataFrame, cols: Sequence[str], non_blank: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null required column, or a blank (space-only) one in ``non_blank``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in non_blank:
        cond = cond & F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return df.filter(cond)


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` (rows where the rule is not true), ``total``.

    ``rules`` maps a name to the condition a good row satisfies; a null condition counts as
    a violation. Everything is computed in a single aggregate pass.
    """
    names = list(rules)
    aggs = [F.count_if(~F.coalesce(rules[n], F.lit(False))).alias(f"_v{i}") for i, n in enumerate(names)]
    totals = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{n}', _v{i}" for i, n in enumerate(names))
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)", "_total as total").select(
        F.col("rule").cast("string"), F.col("violations").cast("bigint"), F.col("total").cast("bigint")
    )


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Keep rows satisfying every rule; also return the per-rule violation counts."""
    cond = F.lit(True)
    for c in rules.values():
        cond = cond & F.coalesce(c, F.lit(False))
    return df.filter(cond), violation_counts(df, rules)


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Fail before anything is written when a source returned no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; nothing is written")
    return df


def empty_like(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame([], _parse_schema(schema))
