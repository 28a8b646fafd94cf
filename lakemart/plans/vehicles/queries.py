"""Analytical queries over the vehicle-price star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import rounded_ratio
from lakemart.plans.vehicles.mart import VehiclesMart, price_value

# Fuel by the suffix of the model-year code.
FUEL_BY_SUFFIX = [("-1", "Gasolina"), ("-2", "Álcool"), ("-3", "Diesel")]
OTHER_FUEL = "Outros"


def priciest_brands(mart: VehiclesMart, k: int = 10) -> DataFrame:
    """Brands with the highest mean positive price, with distinct models and price range.

    Facts are reduced per vehicle key before they meet the dimensions.
    """
    per_vehicle = (
        mart.fact_preco_fipe.filter(F.col("valor_fipe") > 0)
        .groupBy("sk_veiculo")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("valor_fipe").alias("s"),
            F.min("valor_fipe").alias("lo"),
            F.max("valor_fipe").alias("hi"),
        )
    )
    vehicles = mart.dim_veiculo.select("sk_veiculo", "id_marca", "id_modelo")
    brands = mart.dim_marca.select("id_marca", F.col("nome_marca").alias("marca"))
    joined = per_vehicle.join(vehicles, "sk_veiculo").join(brands, "id_marca")
    grouped = joined.groupBy("marca").agg(
        F.count_distinct("id_modelo").alias("qtd_modelos"),
        (F.sum("s") / F.sum("n")).alias("_media"),
        F.min("lo").alias("preco_minimo"),
        F.max("hi").alias("preco_maximo"),
    )
    out = grouped.select(
        "marca",
        F.col("qtd_modelos").cast("bigint"),
        F.round("_media", 2).cast("decimal(16,2)").alias("preco_medio"),
        F.round("preco_minimo", 2).cast("decimal(12,2)").alias("preco_minimo"),
        F.round("preco_maximo", 2).cast("decimal(12,2)").alias("preco_maximo"),
    )
    return out.orderBy(F.desc("preco_medio"), F.asc("marca")).limit(k)


def price_change(mart: VehiclesMart, last: int = 12) -> DataFrame:
    """Period-over-period change of every vehicle over its ``last`` most recent periods.

    A vehicle's series has one row per period, so each window partition is bounded by
    the number of periods, not by the data volume.
    """
    series = mart.cleaned_fipe.withColumn("preco_fipe", price_value()).filter(F.col("preco_fipe").isNotNull())
    by_vehicle = Window.partitionBy("id_modelo", "id_ano")
    prev = F.lag("preco_fipe").over(by_vehicle.orderBy("id_referencia"))
    newest_first = F.row_number().over(by_vehicle.orderBy(F.desc("id_referencia")))
    with_prev = series.select("id_modelo", "id_ano", "id_referencia", "preco_fipe", prev.alias("preco_mes_anterior"))
    recent = with_prev.withColumn("_rn", newest_first).filter(F.col("_rn") <= last)
    periods = mart.cleaned_referencias.select("id_referencia", "ano_mes_referencia")
    change = F.when(
        F.col("preco_mes_anterior") != 0,
        (F.col("preco_fipe") - F.col("preco_mes_anterior")) / F.col("preco_mes_anterior") * 100,
    )
    return recent.join(periods, "id_referencia", "left").select(
        "id_modelo",
        "id_ano",
        "id_referencia",
        "ano_mes_referencia",
        F.col("preco_fipe").cast("decimal(12,2)"),
        F.col("preco_mes_anterior").cast("decimal(12,2)"),
        F.round(change, 2).cast("decimal(38,2)").alias("variacao_percentual"),
    )


def depreciation(mart: VehiclesMart) -> DataFrame:
    """Mean price per model and model year, and the drop from the next newer model year."""
    year = F.substring("id_ano", 1, 4)
    rows = mart.positive_prices.withColumn(
        "ano_fabricacao", F.when(year.rlike(r"^[0-9]+$"), year.try_cast("int"))
    )
    means = rows.groupBy("id_modelo", "ano_fabricacao").agg(F.avg("preco").cast("double").alias("preco_medio"))
    newer = F.lead("preco_medio").over(Window.partitionBy("id_modelo").orderBy("ano_fabricacao"))
    with_newer = means.withColumn("_newer", newer)
    diff = F.col("_newer") - F.col("preco_medio")
    return with_newer.select(
        "id_modelo",
        "ano_fabricacao",
        "preco_medio",
        diff.alias("depreciacao_absoluta"),
        F.round(diff / F.col("_newer") * 100, 2).alias("depreciacao_percentual"),
    )


def fuel_of(id_ano: str = "id_ano"):
    """Fuel label of a model-year code by its suffix (``-1`` petrol, ``-2`` alcohol,
    ``-3`` diesel, anything else other)."""
    out = None
    for suffix, fuel in FUEL_BY_SUFFIX:
        cond = F.col(id_ano).endswith(suffix)
        out = F.when(cond, fuel) if out is None else out.when(cond, fuel)
    return out.otherwise(OTHER_FUEL)


def price_by_fuel(mart: VehiclesMart) -> DataFrame:
    """Count, mean, minimum and maximum positive price per fuel, read from the suffix of
    the model-year code."""
    grouped = mart.positive_prices.groupBy(fuel_of().alias("tipo_combustivel")).agg(
        F.count(F.lit(1)).alias("qtd_veiculos"),
        F.sum("preco").alias("_total"),
        F.min("preco").alias("_lo"),
        F.max("preco").alias("_hi"),
    )
    return grouped.select(
        "tipo_combustivel",
        F.col("qtd_veiculos").cast("bigint"),
        rounded_ratio(F.col("_total"), F.col("qtd_veiculos")).cast("decimal(16,2)").alias("preco_medio"),
        F.col("_lo").cast("decimal(12,2)").alias("preco_minimo"),
        F.col("_hi").cast("decimal(12,2)").alias("preco_maximo"),
    )


def top_appreciation(mart: VehiclesMart, back: int = 6, k: int = 20) -> DataFrame:
    """Models whose newest price most exceeds the price ``back - 1`` periods earlier."""
    rank = F.row_number().over(Window.partitionBy("id_marca", "id_modelo", "id_ano").orderBy(F.desc("id_referencia")))
    ranked = mart.positive_prices.withColumn("_rn", rank).filter(F.col("_rn") <= back)
    per_model = ranked.groupBy("id_modelo").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("preco"))).alias("preco_atual"),
        F.max(F.when(F.col("_rn") == back, F.col("preco"))).alias("preco_6_meses_atras"),
    )
    rising = per_model.filter(
        F.col("preco_6_meses_atras").isNotNull() & (F.col("preco_atual") > F.col("preco_6_meses_atras"))
    )
    models = mart.dim_modelo.select("id_modelo", "id_marca", F.col("nome_modelo").alias("modelo"))
    brands = mart.dim_marca.select("id_marca", F.col("nome_marca").alias("marca"))
    named = rising.join(models, "id_modelo", "left").join(brands, "id_marca", "left")
    diff = F.col("preco_atual") - F.col("preco_6_meses_atras")
    out = named.select(
        "id_modelo",
        "marca",
        "modelo",
        F.col("preco_atual").cast("decimal(12,2)"),
        F.col("preco_6_meses_atras").cast("decimal(12,2)"),
        F.round(diff, 2).cast("decimal(13,2)").alias("valorizacao_absoluta"),
        F.round(diff / F.col("preco_6_meses_atras") * 100, 2).cast("decimal(38,2)").alias("valorizacao_percentual"),
    )
    return out.orderBy(F.desc("valorizacao_percentual"), F.asc("id_modelo")).limit(k)


def price_history(mart: VehiclesMart, nome_marca: str, nome_modelo: str, ano_modelo: int) -> DataFrame:
    """Price per period of one brand, model and model year through the four dimensions.

    The few vehicles meant are found first. Facts are joined to them in a hash join of shuffled
    rows, since Spark takes well compressed facts for a small table and would broadcast them all.
    """
    vehicles = mart.dim_veiculo.filter(F.col("ano_modelo") == F.lit(ano_modelo)).select(
        "sk_veiculo", "id_marca", "id_modelo", "ano_modelo", "combustivel", "codigo_fipe"
    )
    brands = mart.dim_marca.filter(F.col("nome_marca") == F.lit(nome_marca))
    models = mart.dim_modelo.filter(F.col("nome_modelo") == F.lit(nome_modelo)).select("id_modelo", "nome_modelo")
    periods = mart.dim_referencia.select("id_referencia", "ano_mes_referencia")
    meant = vehicles.join(brands, "id_marca").join(models, "id_modelo")
    joined = mart.fact_preco_fipe.join(meant.hint("shuffle_hash"), "sk_veiculo").join(periods, "id_referencia")
    return joined.select(
        "nome_marca", "nome_modelo", "ano_modelo", "combustivel", "codigo_fipe", "ano_mes_referencia", "valor_fipe"
    )


def most_priced_vehicle(mart: VehiclesMart) -> tuple[str, str, int] | None:
    """(brand name, model name, model year) with the most price facts; ties to the smallest.

    Facts are counted per vehicle key before they meet the dimensions.
    """
    counts = (
        mart.fact_preco_fipe.groupBy("sk_veiculo").agg(F.count("*").alias("_n")).join(mart.dim_veiculo, "sk_veiculo")
        .join(mart.dim_modelo.select("id_modelo", F.col("nome_modelo").alias("_modelo")), "id_modelo")
        .join(mart.dim_marca.select("id_marca", F.col("nome_marca").alias("_marca")), "id_marca")
        .filter(F.col("_marca").isNotNull() & F.col("_modelo").isNotNull() & F.col("ano_modelo").isNotNull())
        .groupBy("_marca", "_modelo", "ano_modelo")
        .agg(F.sum("_n").alias("_n"))
    )
    row = counts.orderBy(F.desc("_n"), "_marca", "_modelo", "ano_modelo").first()
    return None if row is None else (row["_marca"], row["_modelo"], row["ano_modelo"])


def price_index(mart: VehiclesMart) -> DataFrame:
    """Market price index per period: 100 in the first, then moved by the geometric mean of the
    price changes of vehicles priced in both the period and the one before.

    A vehicle's previous price comes from a window over its own periods; the running index
    is over one row per period.
    """
    prices = mart.fact_preco_fipe.filter(F.col("valor_fipe") > 0)
    in_time = Window.orderBy("id_referencia")
    periods = prices.select("id_referencia").distinct().withColumn("_before", F.lag("id_referencia").over(in_time))
    own = Window.partitionBy("sk_veiculo").orderBy("id_referencia")
    changes = prices.select(
        "id_referencia",
        F.lag("id_referencia").over(own).alias("_last"),
        F.ln(F.col("valor_fipe").cast("double") / F.lag("valor_fipe").over(own).cast("double")).alias("_change"),
    )
    compared = changes.groupBy("id_referencia", "_last").agg(F.count("_change").alias("_n"), F.avg("_change").alias("_mean"))
    both = periods.join(
        compared.withColumnRenamed("_last", "_before"), ["id_referencia", "_before"], "left"
    )
    labels = mart.cleaned_referencias.select("id_referencia", "ano_mes_referencia")
    return both.join(labels, "id_referencia", "left").select(
        "id_referencia",
        "ano_mes_referencia",
        F.coalesce("_n", F.lit(0)).cast("long").alias("veiculos_comparados"),
        F.exp("_mean").alias("variacao"),
        (100 * F.exp(F.coalesce(F.sum("_mean").over(in_time), F.lit(0.0)))).alias("indice"),
    )
