"""Vehicle-price mart: cleaned fetches, parsed periods and model years, and the
brand / model / period / vehicle / price star."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import after_first_space, brl_amount, leading_int, month_period, surrogate_key, trim_spaces
from lakemart.operators.dedupe import latest_per_key, most_frequent
from lakemart.operators.quality import conform

PRICE_SCHEMA = (
    "id_referencia BIGINT, mes_referencia STRING, id_marca BIGINT, nome_marca STRING, id_modelo BIGINT, "
    "nome_modelo STRING, id_ano STRING, nome_ano STRING, valor STRING, modelo_fipe STRING, ano_modelo BIGINT, "
    "combustivel STRING, codigo_fipe STRING, mes_referencia_fipe STRING, dt_ingestao TIMESTAMP_NTZ"
)
_TRIMMED = [
    "mes_referencia", "nome_marca", "nome_modelo", "nome_ano", "valor", "modelo_fipe", "combustivel",
    "mes_referencia_fipe",
]
VEHICLE_PARTS = ["id_marca", "id_modelo", "ano_modelo", "combustivel", "codigo_fipe"]


def vehicle_key() -> Column:
    """Hash of brand, model, model year, fuel and price code (nulls as empty text)."""
    return surrogate_key(*VEHICLE_PARTS)


def price_value(col: str = "valor") -> Column:
    """The readable price of a fetch as DECIMAL(12,2), or null."""
    return brl_amount(col, 12, 2)


def clean_prices(prices: DataFrame) -> DataFrame:
    """One trimmed row per (period, model, model-year code); the latest fetch wins."""
    latest = latest_per_key(prices, ["id_referencia", "id_modelo", "id_ano"], "dt_ingestao")
    return latest.select(*[trim_spaces(c).alias(c) if c in _TRIMMED else F.col(c) for c in prices.columns])


def clean_model_years(cleaned: DataFrame) -> DataFrame:
    """Model-year codes per model with the year and fuel label split out."""
    grouped = cleaned.groupBy("id_marca", "id_modelo", "id_ano").agg(
        F.max(F.struct("dt_ingestao", "nome_ano")).alias("_newest")
    )
    return grouped.select(
        "id_marca",
        "id_modelo",
        "id_ano",
        F.col("_newest.nome_ano").alias("nome_ano"),
        leading_int("id_ano").alias("ano"),
        after_first_space("_newest.nome_ano").alias("combustivel_label"),
    )


def clean_periods(prices: DataFrame) -> DataFrame:
    """One row per period with month number, year and a ``yyyy_MM`` label.

    The label text is the period's most frequent trimmed spelling (ties to the smallest).
    """
    spelled = prices.select("id_referencia", trim_spaces("mes_referencia").alias("mes_referencia"))
    label = most_frequent(spelled, ["id_referencia"], "mes_referencia")
    month, year = month_period("mes_referencia")
    parsed = label.select("id_referencia", "mes_referencia", month.alias("mes"), year.alias("ano_referencia"))
    return parsed.withColumn(
        "ano_mes_referencia",
        F.when(F.col("mes").isNotNull(), F.concat(F.col("ano_referencia").cast("string"), F.lit("_"), F.lpad(F.col("mes").cast("string"), 2, "0"))),
    )


def dim_marca(cleaned: DataFrame) -> DataFrame:
    return most_frequent(cleaned, ["id_marca"], "nome_marca")


def dim_modelo(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("id_modelo").agg(
        F.max("id_marca").alias("id_marca"), F.mode("nome_modelo", True).alias("nome_modelo")
    ).select("id_marca", "id_modelo", "nome_modelo")


def dim_referencia(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("id_referencia").isNotNull()).select(
        "id_referencia", "ano_mes_referencia", F.col("mes").alias("mes_referencia"), "ano_referencia"
    )


def dim_veiculo(cleaned: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per vehicle 5-tuple; descriptive columns from its newest period and fetch."""
    grouped = cleaned.groupBy(*VEHICLE_PARTS).agg(
        F.max_by(
            F.struct("nome_modelo", "modelo_fipe", "id_ano"), F.struct("id_referencia", "dt_ingestao")
        ).alias("_newest")
    )
    named = grouped.join(brands, "id_marca", "left")
    return named.select(
        vehicle_key().alias("sk_veiculo"),
        "id_marca",
        "nome_marca",
        "id_modelo",
        F.col("_newest.nome_modelo").alias("nome_modelo"),
        F.col("_newest.modelo_fipe").alias("modelo_fipe"),
        "ano_modelo",
        "combustivel",
        "codigo_fipe",
        F.col("_newest.id_ano").alias("id_ano"),
    )


def fact_preco_fipe(cleaned: DataFrame) -> DataFrame:
    """Decimal price per vehicle and period; unreadable prices and null periods are dropped."""
    priced = cleaned.withColumn("valor_fipe", price_value()).filter(
        F.col("valor_fipe").isNotNull() & F.col("id_referencia").isNotNull()
    )
    return priced.select(vehicle_key().alias("sk_veiculo"), "id_referencia", "valor_fipe")


def pending_latest_prices(prices: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Vehicles still lacking a positive price in the latest period: the next fetch list.

    The latest period is one scalar read on the driver; the rest is an anti-join.
    """
    latest = prices.agg(F.max("id_referencia")).first()[0]
    vehicles = cleaned.select("id_marca", "id_modelo", "id_ano").distinct()
    priced = cleaned.filter((F.col("id_referencia") == F.lit(latest)) & (price_value() > 0)).select(
        "id_marca", "id_modelo", "id_ano"
    )
    pending = vehicles.join(priced, ["id_marca", "id_modelo", "id_ano"], "left_anti")
    return pending.select("id_marca", "id_modelo", "id_ano", F.lit(latest).cast("bigint").alias("id_referencia"))


class VehiclesMart:
    def __init__(self, prices: DataFrame):
        self.prices = conform(prices, PRICE_SCHEMA)

    @property
    def cleaned_fipe(self) -> DataFrame:
        return clean_prices(self.prices)

    @property
    def cleaned_anos(self) -> DataFrame:
        return clean_model_years(self.cleaned_fipe)

    @property
    def cleaned_referencias(self) -> DataFrame:
        return clean_periods(self.prices)

    @property
    def dim_marca(self) -> DataFrame:
        return dim_marca(self.cleaned_fipe)

    @property
    def dim_modelo(self) -> DataFrame:
        return dim_modelo(self.cleaned_fipe)

    @property
    def dim_referencia(self) -> DataFrame:
        return dim_referencia(self.cleaned_referencias)

    @property
    def dim_veiculo(self) -> DataFrame:
        return dim_veiculo(self.cleaned_fipe, self.dim_marca)

    @property
    def fact_preco_fipe(self) -> DataFrame:
        return fact_preco_fipe(self.cleaned_fipe)

    @property
    def pending_latest_prices(self) -> DataFrame:
        return pending_latest_prices(self.prices, self.cleaned_fipe)

    @property
    def positive_prices(self) -> DataFrame:
        """Cleaned fetches with their decimal price, where it reads as more than 0."""
        return self.cleaned_fipe.withColumn("preco", price_value()).filter(F.col("preco") > 0)
