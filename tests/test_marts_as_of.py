import datetime as dt

from pyspark.sql import functions as F

from lakemart.plans import as_of_job
from lakemart.plans.legislature import api as legislature
from lakemart.plans.weather import api as weather
from lakemart.sinks import tables


def test_marts_before_the_first_forecast_hold_what_was_received(spark, data_dir, scratch_dir):
    """Some tables hold nothing yet at that moment; a second run ends with the same datasets."""
    root, moment = f"{data_dir}/sf0.001", dt.datetime(2024, 10, 31, 23, 59, 59)
    first = {r.dataset: r.row_count for r in as_of_job.run(spark, root, f"{scratch_dir}/w", moment).collect()}
    received = f"{scratch_dir}/w/received"
    deputies = spark.read.parquet(f"{root}/deputies.parquet").filter(F.col("data_ingestao") <= F.lit(moment))
    assert spark.read.parquet(f"{received}/deputies.parquet").count() == deputies.count()
    for api, names in ((legislature, ["fact_despesas", "dim_deputado"]), (weather, ["cleaned_air_quality", "dim_localidade"])):
        for name in names:
            assert first[name] == getattr(api, name)(spark, received).count(), name
    again = {r.dataset: r.row_count for r in as_of_job.run(spark, root, f"{scratch_dir}/w", moment).collect()}
    assert again == first

    nothing = as_of_job.run(spark, root, f"{scratch_dir}/none", dt.datetime(1999, 1, 1)).collect()
    assert {r.dataset for r in nothing} == set(first)
    assert {r.row_count for r in nothing if r.dataset.startswith(("fact_preco", "fact_desp", "fact_clima", "town"))} == {0}


def test_a_partitioned_table_without_rows_can_be_read_and_filled(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    path = f"{scratch_dir}/t"
    tables.upsert_partitioned(spark, path, rows.drop("part").limit(0), ["id"], "part", F.lit("a"))
    assert tables.read(spark, path).columns == ["id", "part"] and tables.read(spark, path).count() == 0
    tables.upsert_partitioned(spark, path, rows.drop("part"), ["id"], "part", F.col("id").cast("string"))
    assert sorted(r.id for r in tables.read(spark, path).collect()) == [1, 2]
    tables.overwrite(rows.limit(0), f"{scratch_dir}/u", ["part"])
    assert tables.read(spark, f"{scratch_dir}/u").count() == 0
