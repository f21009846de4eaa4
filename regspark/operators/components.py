"""Connected components, and the sites they form among stored positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node's component by its smallest node.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, and links with a NULL end are ignored.  Returns
    ``node`` and ``component`` for every node that has a link to another.

    Every round first ties each node's larger neighbours to the smallest node
    known to it, then its smaller neighbours likewise, until the links are
    stars around the smallest nodes.  The number of rounds grows with the
    logarithm of the longest chain, not with its length, and the links never
    grow in number.  Rounds go on until only stars are left.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = materialize(
        links.where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    while not _are_stars(stars):
        both = stars.union(stars.select("near", "node"))
        smallest = both.groupBy("node").agg(F.min("near").alias("low"))
        outward = (both.where("near > node").join(smallest, "node")
                   .select(F.col("near").alias("node"), F.least("node", "low").alias("near"))
                   .distinct())
        smallest = outward.groupBy("node").agg(F.min("near").alias("low"))
        inward = (outward.join(smallest, "node").where(F.col("near") != F.col("low"))
                  .select(F.col("near").alias("node"), F.col("low").alias("near")))
        stars = materialize(inward.union(smallest).distinct())
    return (stars.union(stars.select("near", "near").distinct())
            .toDF("node", "component"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is tied to one smaller node, which has no tie itself."""
    ends = links.select("node", F.lit(1).alias("ties")).union(links.select("near", F.lit(0)))
    centre_or_leaf = ends.groupBy("node").agg(F.sum("ties").alias("ties"),
                                              F.min("ties").alias("least"))
    return centre_or_leaf.where("ties > 1 or ties = 1 and least = 0").isEmpty()


def co_location_components(location: DataFrame) -> DataFrame:
    """Connected components of positions, two positions joined when one
    business was stored at both; each named by its smallest position.

    Every business ties its positions to its smallest one, so a business with
    many positions adds one link per position rather than one per pair.
    """
    stored = materialize(location.select(
        "opendata_id", F.struct("latitude", "longitude").alias("node")).distinct())
    lowest = stored.groupBy("opendata_id").agg(F.min("node").alias("near"))
    linked = connected_components(stored.join(lowest, "opendata_id").select("node", "near"))
    occupancy = stored.groupBy("node").agg(F.countDistinct("opendata_id").alias("businesses"))
    component = F.coalesce("component", "node")
    return (occupancy.join(linked, "node", "left")
            .select(F.col("node.latitude").alias("latitude"),
                    F.col("node.longitude").alias("longitude"),
                    component["latitude"].alias("component_latitude"),
                    component["longitude"].alias("component_longitude"),
                    "businesses"))
