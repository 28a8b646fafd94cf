"""Groups of similar rows: k-means in which no group is empty and equal input gives equal groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.session import checkpoint_root

Centres = list[list[float]]


def _distance(values: Column, centre: Column) -> Column:
    squares = F.zip_with(values, centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(centres: Centres) -> Column:
    """(``distance``, ``centre``) of the nearest centre; the first of equally near ones."""
    each = F.transform(F.lit(centres), lambda c, i: F.struct(_distance(F.col("values"), c), i))
    return F.array_min(each).cast("struct<distance:double,centre:int>")


def _filled(profiles: DataFrame, key: str, centres: Centres, k: int) -> Centres:
    """``centres`` and as many profiles as are missing to ``k``, or fewer if no others differ.

    A profile is drawn with a chance that grows with the square of its distance to the nearest
    centre. The draw hashes the key, so it is the same in every run.
    """
    while len(centres) < k:
        far = _nearest(centres)["distance"] if centres else F.lit(1.0)
        chance = (F.pmod(F.xxhash64(key, F.lit(len(centres))), F.lit(1 << 53)) + 0.5) / (1 << 53)
        drawn = profiles.select(key, "values", far.alias("far")).filter(F.col("far") > 1e-9)
        drawn = drawn.agg(F.max_by("values", F.struct(F.log(chance) / (F.col("far") * F.col("far")), key))).first()[0]
        if drawn is None:
            break
        centres = [*centres, list(drawn)]
    return centres


def _members(profiles: DataFrame, centres: Centres) -> tuple[dict[int, list[float]], dict[int, int]]:
    """The mean and the number of the profiles nearest to each centre, for centres that have any.

    A round is one small job: each task hands on one row per centre, and the driver sorts them.
    """
    means = [F.avg(F.get("values", F.lit(i))).alias(f"mean{i}") for i in range(len(centres[0]))]
    placed = profiles.select(_nearest(centres)["centre"].alias("centre"), "values")
    rows = sorted(placed.groupBy("centre").agg(F.count("*"), *means).collect(), key=lambda row: row["centre"])
    return {row[0]: list(row[2:]) for row in rows}, {row[0]: row[1] for row in rows}


def similar_groups(profiles: DataFrame, key: str, k: int, max_rounds: int = 300) -> DataFrame:
    """(``key``, ``group``, ``members``, ``distance``): each row of ``profiles`` in one of ``k`` groups.

    ``profiles`` has the column ``key`` and ``values``, an array of doubles as long in every row. A
    group's centre is the mean of its members, ``distance`` the Euclidean one to it. Groups are
    numbered from 1 by falling size. There are fewer than ``k`` only if fewer profiles differ.

    Rows move to the nearest centre until the centres stand still. A group that loses all its
    members starts again from another profile. Only the centres reach the driver.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.select(key, "values").checkpoint()
    centres = _filled(profiles, key, [], k)
    if not centres:
        return profiles.select(key, F.lit(0).alias("group"), F.lit(0).cast("long").alias("members"), F.lit(0.0).alias("distance"))
    for _ in range(max_rounds):
        means, sizes = _members(profiles, centres)
        moved = max(abs(a - b) for i, mean in means.items() for a, b in zip(mean, centres[i]))
        if moved < 1e-9 and len(means) == len(centres):
            break
        centres = _filled(profiles, key, list(means.values()), k)
    by_size = sorted(sizes, key=lambda i: (-sizes[i], i))
    number = F.lit([by_size.index(i) + 1 if i in sizes else 0 for i in range(len(centres))])
    members = F.lit([sizes.get(i, 0) for i in range(len(centres))])
    near = profiles.select(key, _nearest(centres).alias("near"))
    at = F.col("near.centre")
    return near.select(
        key, F.get(number, at).cast("int").alias("group"), F.get(members, at).cast("long").alias("members"), "near.distance"
    )
