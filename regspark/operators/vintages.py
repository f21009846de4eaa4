"""The business table as it was known at any time, from files in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_validity(files: DataFrame) -> DataFrame:
    """``since`` and ``until`` of every file: from its arrival to that of the month's next one.

    ``files`` has one row per delivery with its ``period``.
    """
    later = Window.partitionBy("period").orderBy("arrived_at", "file_id")
    return (files.select("file_id", F.col("arrived_at").alias("since"),
                         F.lead("arrived_at").over(later).alias("until"))
            .where("until is null or since < until"))


def business_vintages(delivered: DataFrame, validity: DataFrame) -> DataFrame:
    """Every state of every business, with the time during which it was the known one.

    ``delivered`` has the accepted line of each business in each file.  What is
    known of a business changes only when one of its lines comes into force or
    is superseded.  Its few lines (one per file at most) are gathered once, and
    its state is read off at each of these moments; equal neighbours then merge.
    """
    line = F.struct("period", "business_type", "business_age", "since", "until")
    gathered = delivered.join(validity, "file_id").groupBy("opendata_id").agg(
        F.array_sort(F.collect_list(line)).alias("lines"))
    moments = F.array_sort(F.array_distinct(F.array_compact(
        F.concat(F.col("lines.since"), F.col("lines.until")))))
    in_force = F.transform(moments, lambda t: F.struct(t.alias("known_from"), F.filter(
        "lines", lambda x: (x["since"] <= t) & (x["until"].isNull() | (t < x["until"])))
        .alias("held")))
    first, last = F.get("held", F.lit(0)), F.get("held", F.size("held") - 1)
    states = gathered.select("opendata_id", F.inline(in_force)).select(
        "opendata_id", "known_from", F.when(F.size("held") > 0, F.struct(
            first["business_type"].alias("business_type"), first["period"].alias("created_on"),
            last["period"].alias("updated_on"), last["business_age"].alias("business_age")))
        .alias("state"))
    in_order = Window.partitionBy("opendata_id").orderBy("known_from")
    changes = (states.withColumn("before", F.lag("state").over(in_order))
               .where(~F.col("state").eqNullSafe(F.col("before"))))
    return (changes.withColumn("known_until", F.lead("known_from").over(in_order))
            .where("state is not null")
            .select("opendata_id", "known_from", "known_until", "state.*"))
