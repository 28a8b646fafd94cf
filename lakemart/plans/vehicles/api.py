"""Entry points of the vehicle-price domain: each takes a session and the folder holding the
raw ``vehicle_prices`` table and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.vehicles import loads
from lakemart.plans.vehicles import queries as q
from lakemart.plans.vehicles.mart import VehiclesMart
from lakemart.session import Tables, run_folder


def mart(spark: SparkSession, root: str) -> VehiclesMart:
    return VehiclesMart(Tables(spark, root).vehicle_prices)


def cleaned_fipe(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_fipe


def cleaned_anos(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_anos


def cleaned_referencias(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).cleaned_referencias


def dim_marca(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_marca


def dim_modelo(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_modelo


def dim_referencia(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_referencia


def dim_veiculo(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).dim_veiculo


def fact_preco_fipe(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).fact_preco_fipe


def pending_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return mart(spark, root).pending_latest_prices


def priciest_brands(spark: SparkSession, root: str) -> DataFrame:
    return q.priciest_brands(mart(spark, root))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    return q.price_change(mart(spark, root))


def depreciation(spark: SparkSession, root: str) -> DataFrame:
    return q.depreciation(mart(spark, root))


def price_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    return q.price_by_fuel(mart(spark, root))


def top_appreciation(spark: SparkSession, root: str) -> DataFrame:
    return q.top_appreciation(mart(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price history of the vehicle (brand, model, model year) with the most price facts."""
    m = mart(spark, root)
    pick = q.most_priced_vehicle(m)
    if pick is None:
        return q.price_history(m, "", "", -1)
    return q.price_history(m, *pick)


def model_year_batch(spark: SparkSession, root: str) -> DataFrame:
    """First batch of brands (no stored cursor), recording the cursor in a fresh control table."""
    state = f"{run_folder(spark, 'model_year_batch')}/controle"
    return loads.run_model_year_batch(spark, Tables(spark, root).vehicle_prices, state)


def brand_range_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Full backfill from the smallest brand in ranges of five, read back from bronze."""
    folder = run_folder(spark, "brand_range_backfill")
    target = f"{folder}/raw_modelos"
    loads.run_brand_backfill(spark, Tables(spark, root).vehicle_prices, target, f"{folder}/controle")
    return spark.read.parquet(target).select("id_marca", "id_modelo", F.col("run").cast("bigint"))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    return q.price_index(mart(spark, root))


def vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole vehicles job into a fresh warehouse folder; one row per written dataset."""
    from lakemart.plans.vehicles import job
    from lakemart.session import run_folder

    return job.run(spark, root, run_folder(spark, "vehicles_job"))


def price_forecast(spark: SparkSession, root: str, horizonte: int = 6) -> DataFrame:
    """Write forecasts and their back-test into a fresh warehouse folder; the forecasts."""
    from lakemart.plans.vehicles.forecast import publish_forecasts

    return publish_forecasts(spark, fact_preco_fipe(spark, root), run_folder(spark, "price_forecast"), horizonte)
