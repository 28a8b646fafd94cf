import pytest

from lakemart.plans.control import star_integrity
from lakemart.plans.jobs import publish, require_unique_keys


def test_duplicates_and_orphans_are_counted(spark):
    dim_a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y2"), (3, "z"), (3, "z2")], "k bigint, v string")
    dim_b = spark.createDataFrame([(10,), (11,)], "k bigint")
    fact = spark.createDataFrame([(1, 10), (4, 10), (None, 12), (2, 11)], "ka bigint, kb bigint")
    report = {
        (r.tabela, r.coluna, r.verificacao): r.violacoes
        for r in star_integrity(
            {"dim_a": (dim_a, "k"), "dim_b": (dim_b, "k")},
            [("fact", fact, "ka", "dim_a"), ("fact", fact, "kb", "dim_b")],
        ).collect()
    }
    assert report == {
        ("dim_a", "k", "duplicate_keys"): 2,
        ("dim_b", "k", "duplicate_keys"): 0,
        ("fact", "ka", "orphans"): 2,
        ("fact", "kb", "orphans"): 1,
    }


def test_a_duplicated_dimension_key_stops_the_run(spark, scratch_dir):
    publish(scratch_dir, "dim_x", spark.createDataFrame([(1,), (1,), (2,)], "k bigint"))
    publish(scratch_dir, "dim_y", spark.createDataFrame([(1,), (2,)], "k bigint"))
    require_unique_keys(spark, scratch_dir, {"dim_y": "k"})
    with pytest.raises(ValueError):
        require_unique_keys(spark, scratch_dir, {"dim_x": "k", "dim_y": "k"})


def test_stars_are_checked_on_expenses_cleaned_once(spark, data_dir):
    from lakemart.plans.control import star_integrity_check

    read = star_integrity_check(spark, f"{data_dir}/sf0.001").inputFiles()
    assert read and not any("expenses.parquet" in file for file in read)
