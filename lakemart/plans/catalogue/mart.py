"""Catalogue mart: crawled list items, dead-letter pages, current creature documents, the
catalogue dimensions and the creature-ability bridge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import slug_to_snake
from lakemart.operators.dedupe import latest_per_key
from lakemart.operators.quality import conform
from lakemart.sources.pages import crawl_items, dead_letters, responses

PAGE_SCHEMA = "endpoint STRING, url STRING, status BIGINT, attempt BIGINT, collected_at TIMESTAMP_NTZ, body STRING"
CREATURE_SCHEMA = (
    "id BIGINT, name STRING, is_default BOOLEAN, species_id BIGINT, base_experience BIGINT, height BIGINT, "
    "weight BIGINT, stats ARRAY<STRUCT<stat_name: STRING, base_stat: INT>>, "
    "types ARRAY<STRUCT<slot: INT, type_name: STRING>>, "
    "abilities ARRAY<STRUCT<ability_id: BIGINT, ability_name: STRING, is_hidden: BOOLEAN, slot: INT>>, "
    "egg_groups ARRAY<STRUCT<id: BIGINT, name: STRING>>, gender_rate INT, location_area_ids ARRAY<BIGINT>, "
    "fetched_at TIMESTAMP_NTZ"
)


def stat_of(name: str, stats: str = "stats") -> Column:
    """Base value of the named stat in a creature's stat list (largest if repeated, null if absent)."""
    values = F.transform(F.filter(stats, lambda s: s["stat_name"] == name), lambda s: s["base_stat"])
    return F.array_max(values)


def dim_creature(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("id").alias("id_criatura"),
        slug_to_snake(F.lower("name")).alias("nome_criatura"),
        "is_default",
        "species_id",
    )


def dim_ability(items: DataFrame) -> DataFrame:
    return items.filter(F.col("endpoint") == "ability").select(
        F.col("id").alias("id_ability"), F.col("name").alias("nome_ability")
    )


def dim_location_area(items: DataFrame) -> DataFrame:
    return items.filter(F.col("endpoint") == "location-area").select(
        F.col("id").alias("id_location_area"), slug_to_snake("name").alias("nome_location_area")
    )


def dim_nature(pages: DataFrame) -> DataFrame:
    """Nature detail documents (bodies with an integer id), newest per id."""
    docs = responses(pages).filter((F.col("endpoint") == "nature") & F.col("doc.id").isNotNull())
    rows = docs.select(
        F.col("doc.id").alias("id_nature"),
        F.col("doc.name").alias("nome_nature"),
        F.col("doc.increased_stat.name").alias("increased_stat"),
        F.col("doc.decreased_stat.name").alias("decreased_stat"),
        "collected_at",
    )
    return latest_per_key(rows, ["id_nature"], "collected_at").drop("collected_at")


def creature_ability_bridge(current: DataFrame) -> DataFrame:
    exploded = current.select(F.col("id").alias("id_criatura"), F.explode("abilities").alias("a"))
    return exploded.select(
        "id_criatura",
        F.col("a.ability_id").alias("id_ability"),
        F.col("a.is_hidden").alias("eh_habilidade_oculta"),
        F.col("a.slot").alias("slot"),
    ).distinct()


class CatalogueMart:
    def __init__(self, pages: DataFrame, creatures: DataFrame):
        self.pages = conform(pages, PAGE_SCHEMA)
        self.creatures = conform(creatures, CREATURE_SCHEMA)
        self._items = None

    @property
    def list_page_crawl(self) -> DataFrame:
        if self._items is None:
            self._items = crawl_items(self.pages)
        return self._items

    def items_of(self, endpoint: str) -> DataFrame:
        """Crawled items of one endpoint, reading only its pages."""
        return crawl_items(self.pages.filter(F.col("endpoint") == endpoint))

    @property
    def page_dead_letters(self) -> DataFrame:
        return dead_letters(self.pages)

    @property
    def creature_current(self) -> DataFrame:
        return latest_per_key(self.creatures, ["id"], "fetched_at")

    @property
    def dim_creature(self) -> DataFrame:
        return dim_creature(self.creature_current)

    @property
    def dim_ability(self) -> DataFrame:
        return dim_ability(self.items_of("ability"))

    @property
    def dim_location_area(self) -> DataFrame:
        return dim_location_area(self.items_of("location-area"))

    @property
    def dim_nature(self) -> DataFrame:
        return dim_nature(self.pages)

    @property
    def creature_ability_bridge(self) -> DataFrame:
        return creature_ability_bridge(self.creature_current)
