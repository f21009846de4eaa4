"""Distances between businesses: nearest competitors, clusters and shared addresses."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .lookups import EARTH_RADIUS_M, chord, cube, haversine_m, unit_vector

AXES = ["x", "y", "z"]


def _positions(snapshot: DataFrame, group: str) -> DataFrame:
    return snapshot.where(F.col(group).isNotNull()).select(
        "opendata_id", group, F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"))


def nearest_competitor(snapshot: DataFrame, first_radius_m: float = 250.0,
                       growth: float = 4.0) -> DataFrame:
    """Every business's nearest other business of its industry, however far away.

    Businesses at one position answer each other at once.  The others look
    around in rings: each search compares a position with those in the cubes
    around it and settles it when something was found inside the radius; only
    unsettled positions go on, with a wider radius.  Positions still unsettled
    are sparse, as none has another of its industry within the last radius, so
    wide searches compare few positions with many, never all with all.
    """
    shops = _positions(snapshot, "ihk_branch_id")
    points = materialize(shops.groupBy("ihk_branch_id", "lat", "lon").agg(
        F.min("opendata_id").alias("low_id"), F.max("opendata_id").alias("high_id")))
    several = points.groupBy("ihk_branch_id").agg(F.count("*").alias("n")).where("n > 1")
    unsettled = (points.where("low_id = high_id").join(several, "ihk_branch_id", "left_semi")
                 .select("ihk_branch_id", "lat", "lon", F.col("low_id").alias("seeker")))
    radius, settled = first_radius_m, []
    while not unsettled.isEmpty():
        width = chord(radius) * 1.000001
        there = points.select("ihk_branch_id", F.col("lat").alias("o_lat"),
                              F.col("lon").alias("o_lon"), "low_id",
                              *(c.alias(a) for c, a in zip(cube("lat", "lon", width), AXES)))
        asks = unsettled
        for c, a in zip(cube("lat", "lon", width), AXES):
            asks = asks.select("*", F.explode(F.array(c - 1, c, c + 1)).alias(a))
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
        nearest = (asks.join(there, ["ihk_branch_id", *AXES]).where("seeker != low_id")
                   .groupBy("seeker")
                   .agg(F.min(F.struct(distance.alias("distance_m"),
                                       F.col("low_id").alias("competitor_id"))).alias("best")))
        searched = materialize(unsettled.join(nearest, "seeker", "left"))
        inside = F.coalesce(F.col("best.distance_m") <= radius, F.lit(False))
        settled.append(searched.where(inside).select("seeker", "best"))
        unsettled = searched.where(~inside).drop("best")
        radius *= growth
    result = shops.join(points, ["ihk_branch_id", "lat", "lon"])
    if settled:
        answers = reduce(DataFrame.union, settled)
        result = result.join(answers, F.col("opendata_id") == F.col("seeker"), "left")
    else:
        result = result.withColumn(
            "best", F.lit(None).cast("struct<distance_m:double,competitor_id:string>"))
    shared = F.col("low_id") != F.col("high_id")
    neighbour = F.when(F.col("opendata_id") == F.col("low_id"), F.col("high_id")) \
        .otherwise(F.col("low_id"))
    return result.select(
        "opendata_id", "ihk_branch_id",
        F.when(shared, neighbour).otherwise(F.col("best.competitor_id")).alias("competitor_id"),
        F.when(shared, 0.0).otherwise(F.col("best.distance_m")).alias("distance_m"))


def _squared_distance(ends: list[str], others: list[Column]) -> Column:
    return sum(((F.col(e) - o) * (F.col(e) - o) for e, o in zip(ends, others)), F.lit(0.0))


def business_clusters(snapshot: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Businesses of one section connected by steps of at most ``radius_m``.

    Space is cut into cubes whose diagonal is the radius, so a cube's
    businesses belong together without being compared.  Two cubes need only one
    link: the positions of each that are nearest to the other's centre are
    compared first, which settles dense places in one step.  Only cubes that
    these don't link compare all positions that could reach the other cube.
    """
    reach = chord(radius_m)
    width = reach / math.sqrt(3) * (1 - 1e-9)
    uvw = ["u", "v", "w"]
    shops = _positions(snapshot, "branch_top_level_id")
    located = (shops.groupBy("branch_top_level_id", "lat", "lon")
               .agg(F.min("opendata_id").alias("low_id"), F.count("*").alias("n"))
               .select("*", *(c.alias(a) for c, a in zip(unit_vector("lat", "lon"), uvw)),
                       *(c.alias(a) for c, a in zip(cube("lat", "lon", width), AXES))))
    located = materialize(located)
    home = ["branch_top_level_id", *AXES]
    cells = located.groupBy(*home).agg(F.min("low_id").alias("cell"))
    points = materialize(located.join(cells, home)
                         .select("branch_top_level_id", "lat", "lon", "n", "cell", *uvw))

    # occupied cubes that could hold positions within the radius of each other
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    offsets = F.array(*(F.struct(*(F.lit(d).alias("d" + a) for d, a in zip(s, AXES)))
                        for s in steps))
    moved = (cells.select("branch_top_level_id", F.col("cell").alias("other"),
                          *(F.col(a).alias("o_" + a) for a in AXES), F.inline(offsets))
             .select("*", *((F.col("o_" + a) + F.col("d" + a)).alias(a) for a in AXES)))
    near = moved.join(cells, home)
    sides = near.select("cell", "other", *("o_" + a for a in AXES)).union(
        near.select("other", "cell", *AXES))
    centre = [(F.col("o_" + a) + 0.5) * width for a in AXES]
    facing = (points.join(sides, "cell")
              .select("cell", "other", "lat", "lon", _squared_distance(uvw, centre).alias("gap"))
              .where(F.col("gap") <= (reach + width * math.sqrt(3) / 2 + 1e-12) ** 2))
    facing = materialize(facing)

    def pairs(faces: DataFrame) -> DataFrame:
        low = faces.where("cell < other").toDF("low", "high", "lat", "lon")
        high = faces.where("cell > other").toDF("high", "low", "o_lat", "o_lon")
        distance = haversine_m(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
        return low.join(high, ["low", "high"]).where(distance <= radius_m).select("low", "high")

    closest = facing.groupBy("cell", "other").agg(
        F.min(F.struct("gap", "lat", "lon")).alias("p")).select("cell", "other", "p.lat", "p.lon")
    linked = materialize(pairs(closest))
    known = linked.union(linked.select("high", "low")).toDF("cell", "other")
    rest = facing.join(known, ["cell", "other"], "left_anti").drop("gap")
    components = connected_components(linked.union(pairs(rest).distinct()))
    named = (points.join(components, F.col("cell") == F.col("node"), "left")
             .select("branch_top_level_id", "lat", "lon", "n",
                     F.coalesce("component", "cell").alias("cluster_id")))
    sizes = named.groupBy("cluster_id").agg(F.sum("n").alias("businesses"))
    return (shops.join(named.drop("n"), ["branch_top_level_id", "lat", "lon"])
            .join(sizes, "cluster_id")
            .select("opendata_id", "branch_top_level_id", "cluster_id", "businesses"))


def industry_colocation(snapshot: DataFrame, address_block: int = 200) -> DataFrame:
    """Pairs of industries that share addresses, compared with chance.

    An address with more than ``address_block`` industries is dealt into blocks
    that meet in pairs, each pair of blocks under its own key, so no task makes
    all pairs of a popular address.
    """
    at = ["latitude", "longitude"]
    present = materialize(snapshot.where("ihk_branch_id is not null")
                          .select(*at, "ihk_branch_id").distinct())
    per_industry = present.groupBy("ihk_branch_id").agg(F.count("*").alias("addresses"))
    per_address = present.groupBy(*at).agg(
        F.ceil(F.count("*") / address_block).cast("int").alias("blocks"), F.count("*").alias("n"))
    own, other = F.pmod(F.xxhash64("ihk_branch_id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (present.join(per_address.where("n > 1").drop("n"), at)
             .select(*at, "ihk_branch_id", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(*at, "ihk_branch_id", "own", F.least("own", other).alias("low"),
                     F.greatest("own", other).alias("high")))
    first = dealt.withColumnsRenamed({"ihk_branch_id": "industry_a", "own": "own_a"})
    second = dealt.withColumnsRenamed({"ihk_branch_id": "industry_b", "own": "own_b"})
    # two industries of one block also meet under its pairs with other blocks
    meet = ((F.least("own_a", "own_b") == F.col("low"))
            & (F.greatest("own_a", "own_b") == F.col("high")))
    together = (first.join(second, [*at, "low", "high"])
                .where((F.col("industry_a") < F.col("industry_b")) & meet)
                .groupBy("industry_a", "industry_b").agg(F.count("*").alias("together")))
    total = per_address.count()
    a = per_industry.toDF("industry_a", "addresses_a")
    b = per_industry.toDF("industry_b", "addresses_b")
    lift = F.col("together") * total / (F.col("addresses_a") * F.col("addresses_b"))
    return (together.join(a, "industry_a").join(b, "industry_b")
            .select("industry_a", "industry_b", "addresses_a", "addresses_b", "together",
                    lift.alias("lift")))
