"""Geography mart: municipality snapshots become a change-captured version log, a current
view, a flattened two-path hierarchy, state and region dimensions, and the metro-area
membership bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import trim_spaces
from lakemart.operators.changes import current_view, version_log
from lakemart.operators.dedupe import latest_per_key
from lakemart.operators.quality import conform

TOWN_SCHEMA = "id BIGINT, nome STRING, microrregiao STRING, regiao_imediata STRING, data_ingestao TIMESTAMP_NTZ"
METRO_SCHEMA = "id BIGINT, nome STRING, uf STRING, municipios STRING, data_ingestao TIMESTAMP_NTZ"
TOWN_CONTENT = ["nome", "microrregiao", "regiao_imediata"]

# Nested JSON shapes of the hierarchy, parsed once per column.
REGION = "STRUCT<id: BIGINT, sigla: STRING, nome: STRING>"
STATE = f"STRUCT<id: BIGINT, sigla: STRING, nome: STRING, regiao: {REGION}>"
MICRO = f"id BIGINT, nome STRING, mesorregiao STRUCT<id: BIGINT, nome: STRING, UF: {STATE}>"
IMMEDIATE = f"id BIGINT, nome STRING, `regiao-intermediaria` STRUCT<id: BIGINT, nome: STRING, UF: {STATE}>"
STATE_FIELDS = f"id BIGINT, sigla STRING, nome STRING, regiao {REGION}"
MEMBERS = "ARRAY<STRUCT<id: BIGINT, nome: STRING>>"
TOWN = f"id BIGINT, nome STRING, microrregiao STRUCT<{MICRO}>, `regiao-imediata` STRUCT<{IMMEDIATE}>"
DISTRICT = f"id BIGINT, nome STRING, municipio STRUCT<{TOWN}>"
GROUP_MEMBERS = f"ARRAY<STRUCT<id: BIGINT, nome: STRING, UF: {STATE}>>"


def town_version_log(towns: DataFrame) -> DataFrame:
    """Versions of each town: stored when new or when its content changed."""
    log = version_log(towns, "id", "data_ingestao", TOWN_CONTENT)
    return log.select("id", "nome", "microrregiao", "regiao_imediata", "data_ingestao", "hash_registro")


def town_current(log: DataFrame) -> DataFrame:
    return current_view(log, ["id"], "data_ingestao").select(
        "id", "nome", "microrregiao", "regiao_imediata", "data_ingestao"
    )


def flatten_towns(current: DataFrame) -> DataFrame:
    """Both ancestor paths as columns; each JSON column is parsed exactly once."""
    parsed = current.select(
        "id",
        trim_spaces("nome").alias("nome"),
        F.from_json("microrregiao", MICRO).alias("mi"),
        F.from_json("regiao_imediata", IMMEDIATE).alias("im"),
    )
    uf = "mi.mesorregiao.UF"
    return parsed.select(
        "id",
        "nome",
        F.col("mi.id").alias("microrregiao_id"),
        F.col("mi.nome").alias("microrregiao_nome"),
        F.col("mi.mesorregiao.id").alias("mesorregiao_id"),
        F.col("mi.mesorregiao.nome").alias("mesorregiao_nome"),
        F.col(f"{uf}.id").alias("uf_id"),
        F.col(f"{uf}.sigla").alias("uf_sigla"),
        F.col(f"{uf}.nome").alias("uf_nome"),
        F.col(f"{uf}.regiao.id").alias("regiao_id"),
        F.col(f"{uf}.regiao.sigla").alias("regiao_sigla"),
        F.col(f"{uf}.regiao.nome").alias("regiao_nome"),
        F.col("im.id").alias("regiao_imediata_id"),
        F.col("im.nome").alias("regiao_imediata_nome"),
        F.col("im.`regiao-intermediaria`.id").alias("regiao_intermediaria_id"),
        F.col("im.`regiao-intermediaria`.nome").alias("regiao_intermediaria_nome"),
    )


def dim_municipio(towns: DataFrame) -> DataFrame:
    """Every flattened town with its ancestors in both regional divisions; unknown ones are null."""
    levels = {
        "microrregiao": "microrregiao", "mesorregiao": "mesorregiao", "regiao_imediata": "regiao_imediata",
        "regiao_intermediaria": "regiao_intermediaria", "estado": "uf", "regiao": "regiao",
    }
    columns = [F.col("id").alias("id_municipio"), trim_spaces("nome").alias("nome_municipio")]
    for level, stored in levels.items():
        columns += [F.col(f"{stored}_id").alias(f"id_{level}"), trim_spaces(f"{stored}_nome").alias(f"nome_{level}")]
        if level in ("estado", "regiao"):
            columns.append(F.col(f"{stored}_sigla").alias(f"sigla_{level}"))
    return towns.select(*columns)


def regional_levels(current: DataFrame) -> DataFrame:
    """The four levels between town and state, each unit once with its parent and state.

    Where towns disagree on a unit, each column takes its most frequent value. The two lower
    levels have a parent among the upper two.
    """
    parsed = current.select(
        F.from_json("microrregiao", MICRO).alias("mi"), F.from_json("regiao_imediata", IMMEDIATE).alias("im")
    )

    def unit(level: str, own: Column, state: Column, parent: Column | None = None) -> Column:
        return F.struct(
            F.lit(level).alias("nivel"),
            own["id"].alias("id"),
            trim_spaces(own["nome"]).alias("nome"),
            (F.lit(None).cast("bigint") if parent is None else parent["id"]).alias("id_superior"),
            (F.lit(None).cast("string") if parent is None else trim_spaces(parent["nome"])).alias("nome_superior"),
            state["id"].alias("id_estado"),
            trim_spaces(state["nome"]).alias("nome_estado"),
            trim_spaces(state["sigla"]).alias("sigla_estado"),
        )

    micro, immediate = F.col("mi"), F.col("im")
    meso, intermediate = micro["mesorregiao"], immediate["regiao-intermediaria"]
    units = F.array(
        unit("mesorregiao", meso, meso["UF"]),
        unit("microrregiao", micro, meso["UF"], meso),
        unit("regiao_intermediaria", intermediate, intermediate["UF"]),
        unit("regiao_imediata", immediate, intermediate["UF"], intermediate),
    )
    rows = parsed.select(F.explode(units).alias("u")).select("u.*").filter(F.col("id").isNotNull())
    fields = [c for c in rows.columns if c not in ("nivel", "id")]
    return rows.groupBy("nivel", "id").agg(*[F.mode(c, True).alias(c) for c in fields])


def _named(name: str, unit: str) -> list[Column]:
    return [F.col(f"{unit}.id").alias(f"id_{name}"), trim_spaces(f"{unit}.nome").alias(f"nome_{name}")]


def _town_and_above(town: str) -> list[Column]:
    """A parsed town object and all levels above it as columns; state and region come from the old division."""
    micro, immediate = f"{town}.microrregiao", f"{town}.`regiao-imediata`"
    state = f"{micro}.mesorregiao.UF"
    return [
        *_named("municipio", town),
        *_named("microrregiao", micro),
        *_named("mesorregiao", f"{micro}.mesorregiao"),
        *_named("regiao_imediata", immediate),
        *_named("regiao_intermediaria", f"{immediate}.`regiao-intermediaria`"),
        *_named("estado", state),
        trim_spaces(f"{state}.sigla").alias("sigla_estado"),
        *_named("regiao", f"{state}.regiao"),
        trim_spaces(f"{state}.regiao.sigla").alias("sigla_regiao"),
    ]


def _latest_units(snapshots: DataFrame, level: str) -> DataFrame:
    return latest_per_key(snapshots.filter(F.col("nivel") == level), ["id"], "data_ingestao")


def clean_districts(snapshots: DataFrame) -> DataFrame:
    """Current districts with their town and all levels above it; one missing from later snapshots stays."""
    parsed = _latest_units(snapshots, "distrito").select("id", "nome", F.from_json("municipio", TOWN).alias("t"))
    return parsed.select(F.col("id").alias("id_distrito"), trim_spaces("nome").alias("nome_distrito"), *_town_and_above("t"))


def clean_subdistricts(snapshots: DataFrame) -> DataFrame:
    """Current sub-districts with their district, town and all levels above it."""
    parsed = _latest_units(snapshots, "subdistrito").select("id", "nome", F.from_json("distrito", DISTRICT).alias("d"))
    own = [F.col("id").alias("id_subdistrito"), trim_spaces("nome").alias("nome_subdistrito")]
    return parsed.select(*own, *_named("distrito", "d"), *_town_and_above("d.municipio"))


def grouping_members(groupings: DataFrame) -> DataFrame:
    """Member towns of development regions and urban agglomerations, each with its own state and
    region. A member listed twice counts once, as first listed; text that is no list gives none."""
    listed = F.when(F.col("municipios").rlike(r"^\s*\["), F.col("municipios"))
    one = groupings.dropDuplicates(["tipo", "id"]).select("tipo", "id", "nome", F.from_json(listed, GROUP_MEMBERS).alias("m"))
    members = one.select("tipo", F.col("id").alias("id_grupo"), trim_spaces("nome").alias("nome_grupo"), F.posexplode("m"))
    first = (
        members.filter(F.col("col.id").isNotNull())
        .groupBy("tipo", "id_grupo", F.col("col.id").alias("id_municipio"))
        .agg(F.min_by(F.struct("nome_grupo", "col"), "pos").alias("f"))
    )
    return first.select(
        "tipo", "id_grupo", "id_municipio", "f.nome_grupo", trim_spaces("f.col.nome").alias("nome_municipio"),
        *_named("estado", "f.col.UF"), trim_spaces("f.col.UF.sigla").alias("sigla_estado"),
        *_named("regiao", "f.col.UF.regiao"), trim_spaces("f.col.UF.regiao.sigla").alias("sigla_regiao"),
    )


def dim_estado(current: DataFrame) -> DataFrame:
    """States named in either path of the current towns, each field its most frequent value."""
    micro = current.select(F.from_json("microrregiao", MICRO)["mesorregiao"]["UF"].alias("s"))
    immediate = current.select(F.from_json("regiao_imediata", IMMEDIATE)["regiao-intermediaria"]["UF"].alias("s"))
    states = micro.unionByName(immediate).select(
        F.col("s.id").alias("id_estado"),
        F.col("s.sigla").alias("sigla_estado"),
        F.col("s.nome").alias("nome_estado"),
        F.col("s.regiao.id").alias("id_regiao"),
        F.col("s.regiao.sigla").alias("sigla_regiao"),
        F.col("s.regiao.nome").alias("nome_regiao"),
    ).filter(F.col("id_estado").isNotNull())
    fields = ["sigla_estado", "nome_estado", "id_regiao", "sigla_regiao", "nome_regiao"]
    return states.groupBy("id_estado").agg(*[F.mode(c, True).alias(c) for c in fields])


def dim_regiao(states: DataFrame) -> DataFrame:
    return (
        states.filter(F.col("id_regiao").isNotNull())
        .groupBy("id_regiao")
        .agg(F.mode("sigla_regiao", True).alias("sigla_regiao"), F.mode("nome_regiao", True).alias("nome_regiao"))
    )


def clean_metro_areas(areas: DataFrame) -> DataFrame:
    one = areas.dropDuplicates(["id"])
    uf = F.from_json("uf", STATE_FIELDS)
    return one.select(
        "id",
        trim_spaces("nome").alias("nome"),
        uf["id"].alias("id_estado"),
        uf["sigla"].alias("sigla_estado"),
        uf["nome"].alias("nome_estado"),
        uf["regiao"]["id"].alias("id_regiao"),
        uf["regiao"]["sigla"].alias("sigla_regiao"),
        uf["regiao"]["nome"].alias("nome_regiao"),
    )


def metro_bridge(areas: DataFrame) -> DataFrame:
    """One row per (metro area, listed member); null, empty or malformed lists give none."""
    listed = F.when(F.col("municipios").rlike(r"^\s*\["), F.col("municipios"))  # a lone object is no list
    one = areas.dropDuplicates(["id"]).select("id", F.from_json(listed, MEMBERS).alias("m"))
    members = one.select(F.col("id").alias("id_regiao_metropolitana"), F.explode("m").alias("e")).select(
        "id_regiao_metropolitana", F.col("e.id").alias("id_municipio"), F.col("e.nome").alias("nome_municipio")
    )
    return (
        members.filter(F.col("id_municipio").isNotNull())
        .groupBy("id_regiao_metropolitana", "id_municipio")
        .agg(F.mode("nome_municipio", True).alias("nome_municipio"))
    )


def snapshot_load_summary(towns: DataFrame, log: DataFrame) -> DataFrame:
    """Per snapshot day: versions inserted, versions stored so far, distinct towns so far.

    Everything is reduced to one row per day before the running sums, so the final
    unpartitioned window sees only as many rows as there are snapshots.
    """
    days = towns.select(F.to_date("data_ingestao").alias("snapshot")).distinct()
    per_day = log.groupBy(F.to_date("data_ingestao").alias("snapshot")).agg(F.count(F.lit(1)).alias("inseridos"))
    first_seen = (
        log.groupBy("id").agg(F.min(F.to_date("data_ingestao")).alias("snapshot")).groupBy("snapshot").agg(F.count(F.lit(1)).alias("novos"))
    )
    joined = days.join(per_day, "snapshot", "left").join(first_seen, "snapshot", "left").fillna(0, ["inseridos", "novos"])
    running = joined
    w = Window.orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return running.select(
        "snapshot",
        F.col("inseridos").cast("bigint"),
        F.sum("inseridos").over(w).cast("bigint").alias("total_versoes"),
        F.sum("novos").over(w).cast("bigint").alias("ids_distintos"),
    )


class GeographyMart:
    def __init__(self, towns: DataFrame, metro_areas: DataFrame):
        self.towns = conform(towns, TOWN_SCHEMA)
        self.metro_areas = conform(metro_areas, METRO_SCHEMA)

    @property
    def town_version_log(self) -> DataFrame:
        return town_version_log(self.towns)

    @property
    def town_current(self) -> DataFrame:
        return town_current(self.town_version_log)

    @property
    def cleaned_municipios(self) -> DataFrame:
        return flatten_towns(self.town_current)

    @property
    def dim_municipio(self) -> DataFrame:
        return dim_municipio(self.cleaned_municipios)

    @property
    def regional_levels(self) -> DataFrame:
        return regional_levels(self.town_current)

    @property
    def dim_estado(self) -> DataFrame:
        return dim_estado(self.town_current)

    @property
    def dim_regiao(self) -> DataFrame:
        return dim_regiao(self.dim_estado)

    @property
    def cleaned_regioes_metropolitanas(self) -> DataFrame:
        return clean_metro_areas(self.metro_areas)

    @property
    def metro_bridge(self) -> DataFrame:
        return metro_bridge(self.metro_areas)

    @property
    def snapshot_load_summary(self) -> DataFrame:
        return snapshot_load_summary(self.towns, self.town_version_log)
