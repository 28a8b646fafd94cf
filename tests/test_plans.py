"""Plan properties of the queries: no Cartesian or nested-loop joins, no Python evaluation,
each JSON column parsed once, marks pushed into the Parquet scan, and no window without a
partition key except over results already reduced to a handful of rows."""

import importlib

import pytest

from lakemart.operators.incremental import after_id_mark

EAGER = {
    # These run writes, streams or loads when called; their plans are checked through the
    # pure functions they are built from.
    "cleaned_deputados", "cleaned_partidos", "deputies_incremental_load", "votes_incremental_load",
    "model_year_batch", "brand_range_backfill", "raw_response_landing", "legislature_job", "vehicles_job",
    "geography_job", "weather_job", "catalogue_job", "mart", "list_page_crawl", "dim_ability",
    "dim_location_area", "common_abilities", "pending_latest_prices", "price_history", "approval_rate",
    "top_states", "dim_deputado_historico", "expense_load_control",
    "catalogue_lists_job", "version_details_load", "cleaned_geocoding_localidades",
}
# Windows without a partition key, each over an already aggregated result of a few rows,
# and global aggregates whose single final task merges one partial row per map task.
SINGLE_PARTITION_ALLOWED = {"municipality_density", "snapshot_load_summary", "expense_quality_report", "price_index"}


def pure_queries():
    for domain in ["legislature", "vehicles", "geography", "weather", "catalogue"]:
        mod = importlib.import_module(f"lakemart.plans.{domain}.api")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and name not in EAGER and not name.startswith("_"):
                yield pytest.param(fn, id=name)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", list(pure_queries()))
def test_plan_has_no_products_or_python(spark, data_dir, query):
    plan = physical(query(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    if query.__name__ not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in plan


def test_json_columns_are_parsed_once(spark, data_dir):
    from lakemart.plans.geography import api

    plan = physical(api.cleaned_municipios(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json(") == 2


def test_id_mark_reaches_the_scan(spark, data_dir):
    deputies = spark.read.parquet(f"{data_dir}/sf0.001/deputies.parquet")
    plan = physical(after_id_mark(deputies, "id", 204100).select("id"))
    assert "GreaterThan(id,204100)" in plan.replace(" ", "")


def test_breeding_pairs_limits_groups_before_the_shuffle(spark, data_dir):
    from lakemart.plans.catalogue import api

    plan = physical(api.breeding_pairs(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_price_history_never_broadcasts_the_facts(spark, data_dir):
    from lakemart.plans.vehicles import api, queries

    plan = physical(queries.price_history(api.mart(spark, f"{data_dir}/sf0.001"), "a", "b", 2020))
    by_vehicle = [line for line in plan.splitlines() if "HashJoin [sk_veiculo" in line]
    assert by_vehicle and all("ShuffledHashJoin" in line and "BuildRight" in line for line in by_vehicle)


def test_copies_of_expenses_are_collapsed_after_the_shuffle_only(spark, data_dir):
    """A task that reads a large file would otherwise hold all its rows at once."""
    from lakemart.plans.legislature import api

    for query in (api.top_suppliers, api.dim_tipo_despesa, api.atypical_spending):
        plan = physical(query(spark, f"{data_dir}/sf0.001"))
        for below in plan.split("REPARTITION_BY_COL")[1:]:
            scan = below.split("FileScan")[0]
            assert "HashAggregate" not in scan.split("Exchange")[0], query.__name__
        assert "REPARTITION_BY_COL" in plan, query.__name__
