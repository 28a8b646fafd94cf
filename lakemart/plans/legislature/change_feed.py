"""Changes of expense documents between the loads of a deputy's month.

Every load of a deputy-month replaces the one before it, so a document can be new, revised or
gone. The feed lists these changes per load, for consumers that keep their own copy up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.plans.legislature.mart import MONTH_KEY
from lakemart.sinks import control, tables

ADDED, REMOVED, REVISED = "incluido", "removido", "alterado"
PROCESS = "expense_change_feed"
FEED_KEY = [*MONTH_KEY, "carga", "cod_documento"]


def document_changes(expenses: DataFrame) -> DataFrame:
    """One row per document that a load added, revised or removed, against the load before it.

    Each document looks along its own few loads and compares them with the loads of its month, so
    no two loads are joined.
    """
    rows = expenses.filter(F.col("id_deputado").isNotNull()).distinct()
    in_month = Window.partitionBy(*MONTH_KEY).orderBy("data_ingestao")
    loads = expenses.filter(F.col("id_deputado").isNotNull()).select(*MONTH_KEY, "data_ingestao").distinct()
    loads = loads.withColumns({"_before": F.lag("data_ingestao").over(in_month), "_after": F.lead("data_ingestao").over(in_month)})

    along = Window.partitionBy(*MONTH_KEY, "cod_documento").orderBy("data_ingestao")
    content = F.struct(*[c for c in rows.columns if c not in (*MONTH_KEY, "cod_documento", "data_ingestao")])
    seen = rows.withColumn("_content", content).join(loads, [*MONTH_KEY, "data_ingestao"]).withColumns(
        {
            "_last": F.lag(F.struct("data_ingestao", "_content")).over(along),
            "_next": F.lead("data_ingestao").over(along),
        }
    )
    stayed = F.coalesce(F.col("_last.data_ingestao") == F.col("_before"), F.lit(False))
    revised = stayed & ~F.col("_content").eqNullSafe(F.col("_last._content"))
    goes = F.col("_after").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_after"))

    def change(load: str, kind: str, before, now):
        value = lambda c: (F.lit(None) if c is None else F.col(c)).cast("double")
        return F.struct(
            F.col(load).alias("carga"), F.lit(kind).alias("mudanca"), value(before).alias("valor_liquido_antes"), value(now).alias("valor_liquido")
        )

    found = F.array(
        F.when(~stayed, change("data_ingestao", ADDED, None, "valor_liquido")).when(
            revised, change("data_ingestao", REVISED, "_last._content.valor_liquido", "valor_liquido")
        ),
        F.when(goes, change("_after", REMOVED, "valor_liquido", None)),
    )
    changes = seen.select(*MONTH_KEY, "cod_documento", F.explode(F.array_compact(found)).alias("_c"))
    return changes.select(*MONTH_KEY, "_c.carga", "cod_documento", "_c.mudanca", "_c.valor_liquido_antes", "_c.valor_liquido")


def load_changes(spark: SparkSession, expenses: DataFrame, path: str, state: str) -> None:
    """Append the changes of loads newer than the stored mark to the feed at ``path``.

    ``expenses`` holds all loads so far; only months with a newer load are compared. The mark is
    stored last and changes are inserted by key, so a run that stops is repeated without copies.
    """
    stored = control.read_state(spark, state, PROCESS)
    mark = stored and stored["mark_time"]
    newest = expenses.agg(F.max("data_ingestao")).first()[0]
    if mark is None:
        changes = document_changes(expenses)
    else:
        months = expenses.filter(F.col("data_ingestao") > F.lit(mark)).select(*MONTH_KEY).distinct()
        changes = document_changes(expenses.join(months, MONTH_KEY, "left_semi")).filter(F.col("carga") > F.lit(mark))
    tables.insert_new(spark, path, changes, FEED_KEY)
    control.write_state(spark, state, PROCESS, mark_time=newest or mark)
