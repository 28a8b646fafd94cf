"""Analytical queries over the creature catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.plans.catalogue.mart import CatalogueMart, stat_of

# The six base stats and their output column names.
STAT_COLUMNS = [
    ("hp", "hp"), ("attack", "attack"), ("defense", "defense"),
    ("special-attack", "sp_attack"), ("special-defense", "sp_defense"), ("speed", "speed"),
]
# Rarity bands by number of distinct location areas (upper bounds inclusive).
RARITY_BANDS = [(3, "Muito Raro"), (10, "Raro"), (30, "Comum")]
RARITY_WORST = "Muito Comum"
# Generation bands by creature id (upper bounds inclusive), and the label above the last.
GENERATION_BANDS = [
    (151, "Gen 1 (Kanto)"), (251, "Gen 2 (Johto)"), (386, "Gen 3 (Hoenn)"), (493, "Gen 4 (Sinnoh)"),
    (649, "Gen 5 (Unova)"), (721, "Gen 6 (Kalos)"), (809, "Gen 7 (Alola)"), (905, "Gen 8 (Galar)"),
]
GENERATION_LAST = "Gen 9+ (Paldea)"
# Egg groups left out of breeding pairs.
NO_BREEDING_GROUPS = ["No Eggs", "Ditto"]


def _bands(value, bands, last):
    out = None
    for bound, label in bands:
        out = F.when(value <= bound, label) if out is None else out.when(value <= bound, label)
    return out.otherwise(last)


def strongest(mart: CatalogueMart, k: int = 10) -> DataFrame:
    """The ``k`` creatures with the highest total of base stats, with the six stats as
    columns."""
    current = mart.creature_current.filter(F.size("stats") > 0)
    total = F.aggregate(
        F.transform("stats", lambda s: s["base_stat"].cast("bigint")),
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x),
    )
    out = current.select(
        "id",
        F.col("name").alias("criatura"),
        total.alias("total_stats"),
        *[stat_of(name).alias(col) for name, col in STAT_COLUMNS],
    )
    return out.orderBy(F.desc_nulls_last("total_stats"), F.asc("id")).limit(k)


def type_distribution(mart: CatalogueMart) -> DataFrame:
    """Creatures per type, counted separately as primary (slot 1) and secondary
    (slot 2) type."""
    types = mart.creature_current.select("id", F.explode("types").alias("t")).select(
        "id", F.col("t.type_name").alias("tipo"), F.col("t.slot").alias("slot")
    )
    grouped = types.groupBy("tipo").agg(
        F.count_distinct(F.when(F.col("slot") == 1, F.col("id"))).alias("tipo_primario"),
        F.count_distinct(F.when(F.col("slot") == 2, F.col("id"))).alias("tipo_secundario"),
    )
    return grouped.select(
        "tipo",
        F.col("tipo_primario").cast("bigint"),
        F.col("tipo_secundario").cast("bigint"),
        (F.col("tipo_primario") + F.col("tipo_secundario")).cast("bigint").alias("total"),
    )


def rarity(mart: CatalogueMart, k: int = 20) -> DataFrame:
    """The ``k`` default creatures found in the fewest distinct location areas (at least
    one), with a rarity band."""
    areas = F.size(F.array_distinct(F.filter(F.coalesce("location_area_ids", F.array().cast("array<bigint>")), lambda x: x.isNotNull())))
    counted = mart.creature_current.filter(F.col("is_default")).select(
        "id", F.col("name").alias("criatura"), areas.cast("bigint").alias("qtd_locais")
    ).filter(F.col("qtd_locais") > 0)
    out = counted.withColumn("raridade", _bands(F.col("qtd_locais"), RARITY_BANDS, RARITY_WORST))
    return out.orderBy("qtd_locais", "id").limit(k)


def nature_fit(mart: CatalogueMart) -> DataFrame:
    """Creatures favoured by each non-neutral nature, as an equi-join on the favoured stat.

    Each creature is labelled with the attacking stat it favours (physical when attack
    exceeds special attack, special in the reverse case); counting creatures per label and
    joining natures on their raised stat replaces the nature x creature rule join.
    """
    attack, special = stat_of("attack"), stat_of("special-attack")
    favoured = (
        mart.creature_current.select(
            "id",
            F.when(attack > special, F.lit("attack")).when(special > attack, F.lit("special-attack")).alias("favoured"),
        )
        .filter(F.col("favoured").isNotNull())
        .groupBy("favoured")
        .agg(F.count_distinct("id").alias("n"))
    )
    natures = mart.dim_nature.filter(F.col("increased_stat").isNotNull())
    joined = natures.join(favoured, F.col("increased_stat") == F.col("favoured"), "left")
    up, down = F.col("increased_stat"), F.col("decreased_stat")
    strategy = (
        F.when((up == "attack") & (down == "special-attack"), "Atacante Físico")
        .when((up == "special-attack") & (down == "attack"), "Atacante Especial")
        .when(up == "speed", "Speedster")
        .when(up.isin("defense", "special-defense"), "Tank/Wall")
        .otherwise("Balanceado")
    )
    return joined.select(
        F.col("nome_nature").alias("natureza"),
        F.col("increased_stat").alias("stat_aumentado"),
        F.col("decreased_stat").alias("stat_diminuido"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("qtd_criaturas"),
        strategy.alias("tipo_estrategia"),
    )


def breeding_pairs(mart: CatalogueMart, k: int = 50) -> DataFrame:
    """The first ``k`` pairs (group, id_1 < id_2) of creatures sharing an egg group.

    In (group, id_1, id_2) order, a group's first ``k`` pairs only involve its ``k + 1``
    smallest ids, so each group is cut to those members first (a per-group top-k that
    Spark reduces before the shuffle) and the self-join never sees a large group.
    """
    members = (
        mart.creature_current.select("id", "name", "gender_rate", F.explode("egg_groups").alias("g"))
        .select("id", "name", "gender_rate", F.col("g.name").alias("grupo"))
        .filter(F.col("grupo").isNotNull() & ~F.col("grupo").isin(*NO_BREEDING_GROUPS))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("grupo").orderBy("id"))
    head = members.withColumn("_r", rank).filter(F.col("_r") <= k + 1).drop("_r")
    a, b = head.alias("a"), head.alias("b")
    pairs = a.join(b, (F.col("a.grupo") == F.col("b.grupo")) & (F.col("a.id") < F.col("b.id")))
    ra, rb = F.col("a.gender_rate"), F.col("b.gender_rate")
    level = (
        F.when(ra.between(1, 7) & rb.between(1, 7), "Alta Compatibilidade")
        .when(ra.isin(0, 8) | rb.isin(0, 8), "Sem Gênero/Ditto Necessário")
        .otherwise("Média Compatibilidade")
    )
    out = pairs.select(
        F.col("a.id").alias("id_1"),
        F.col("a.name").alias("criatura_1"),
        F.col("b.id").alias("id_2"),
        F.col("b.name").alias("criatura_2"),
        F.col("a.grupo").alias("grupo_compativel"),
        level.alias("nivel_compatibilidade"),
    )
    return out.orderBy("grupo_compativel", "id_1", "id_2").limit(k)


def stats_by_generation(mart: CatalogueMart) -> DataFrame:
    """Mean of each base stat of default creatures per generation band of ids."""
    defaults = mart.creature_current.filter(F.col("is_default"))
    rows = defaults.select("id", _bands(F.col("id"), GENERATION_BANDS, GENERATION_LAST).alias("geracao"), F.explode_outer("stats").alias("s"))
    aggs = [
        F.round(F.avg(F.when(F.col("s.stat_name") == name, F.col("s.base_stat"))), 2).alias(f"{col}_medio")
        for name, col in STAT_COLUMNS
    ]
    grouped = rows.groupBy("geracao").agg(F.count_distinct("id").alias("qtd"), *aggs)
    return grouped.select("geracao", F.col("qtd").cast("bigint"), *[f"{c}_medio" for _, c in STAT_COLUMNS])


def common_abilities(mart: CatalogueMart, min_holders: int = 10) -> DataFrame:
    """Non-hidden abilities held by at least ``min_holders`` creatures, with their names.

    The name list of an ability has one entry per holder by definition; the distinct
    (holder, name) pairs are reduced before the list is built.
    """
    bridge = mart.creature_ability_bridge.filter(~F.col("eh_habilidade_oculta"))
    creatures = mart.dim_creature.select("id_criatura", "nome_criatura")
    abilities = mart.dim_ability.select("id_ability", F.col("nome_ability").alias("habilidade"))
    holders = bridge.join(creatures, "id_criatura").join(abilities, "id_ability").select(
        "habilidade", "id_criatura", "nome_criatura"
    ).distinct()
    grouped = holders.groupBy("habilidade").agg(
        F.count(F.lit(1)).alias("qtd"), F.array_sort(F.collect_list("nome_criatura")).alias("lista")
    )
    return grouped.filter(F.col("qtd") >= min_holders).select("habilidade", F.col("qtd").cast("bigint"), "lista")
