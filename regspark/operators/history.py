"""Bulk builders of the business table, the three histories and the taxonomy.

Each takes the cleaned observations (one row per business and period) of any
number of periods and returns the table a month-by-month load in period order
would leave behind.

The histories record *first sightings*, not changes: a business that goes
A -> B -> A keeps two size rows, and later months show B.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import (AREA_FIELDS, BUSINESS_COLUMNS, INDUSTRY_COLUMNS, LOCATION_COLUMNS,
                       SIZE_COLUMNS, TAXONOMY_COLUMNS, TAXONOMY_VALUE_FIELDS)


def register_businesses(obs: DataFrame) -> DataFrame:
    """One row per business: first type, first and last period, latest age.

    The age is the one reported in the last period even when it is NULL.
    """
    return (obs.groupBy("opendata_id")
            .agg(F.min_by("business_type", "period").alias("business_type"),
                 F.min("period").alias("created_on"),
                 F.max("period").alias("updated_on"),
                 F.max_by("business_age", "period").alias("business_age"))
            .select(*BUSINESS_COLUMNS))


def size_history(obs: DataFrame) -> DataFrame:
    """First period of every (business, size band) pair ever observed."""
    return (obs.groupBy("opendata_id", "employees_range")
            .agg(F.min("period").alias("created_on"))
            .select(*SIZE_COLUMNS))


def industry_history(obs: DataFrame) -> DataFrame:
    """First sightings of each business's industries.

    A NULL industry in the business's first observation is stored and blocks
    every later industry; otherwise each distinct non-NULL industry is stored
    at its first period and later NULLs are ignored.
    """
    firsts = (obs.groupBy("opendata_id", "ihk_branch_id")
              .agg(F.min("period").alias("created_on")))
    per_business = Window.partitionBy("opendata_id")
    first_on = F.min("created_on").over(per_business)
    null_first = F.max(F.when(F.col("ihk_branch_id").isNull(), F.col("created_on"))) \
        .over(per_business) == first_on
    blocked = F.coalesce(null_first, F.lit(False))
    return (firsts.withColumn("blocked", blocked)
            .filter(F.when(F.col("blocked"), F.col("ihk_branch_id").isNull())
                    .otherwise(F.col("ihk_branch_id").isNotNull()))
            .select(*INDUSTRY_COLUMNS))


def location_history(obs: DataFrame) -> DataFrame:
    """Stored positions: those whose latitude and longitude are both new.

    An observation's position is stored when its latitude equals no stored
    latitude *and* its longitude equals no stored longitude of the business;
    the first always is.  Of (1,1), (1,2), (3,2) the first and third are kept.
    This depends on what was stored before, so it is a fold.  A position that was
    stored or skipped once is never stored later, so only the first sighting of
    each of a business's different positions is gathered and folded.
    """
    first = F.min(F.struct("period", "postcode", *AREA_FIELDS)).alias("first")
    sightings = obs.groupBy("opendata_id", "latitude", "longitude").agg(first)
    gathered = sightings.groupBy("opendata_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("first.period").alias("created_on"), "latitude", "longitude",
        *[F.col("first." + c).alias(c) for c in ["postcode", *AREA_FIELDS]]))).alias("seen"))
    is_new = F.expr("""(stored, x) -> if(
        exists(stored, s -> s.latitude = x.latitude or s.longitude = x.longitude),
        stored, array_append(stored, x))""")
    stored = F.call_function("aggregate", F.col("seen"), F.slice("seen", 1, 1), is_new)
    return gathered.select("opendata_id", F.inline(stored)).select(*LOCATION_COLUMNS)


def taxonomy_by_period(obs: DataFrame, fields: list[str] = TAXONOMY_VALUE_FIELDS) -> DataFrame:
    """Per (industry, period): each label or parent class seen that month.

    When rows of one month disagree the greatest value wins (text by code
    point); NULL when the month never reports the field.  Grouping by
    (industry, period) first means the large industries are combined
    map-side before any shuffle.  The greatest text needs sorted rows, so only
    the few different combinations of labels get that far.
    """
    return (obs.filter(F.col("ihk_branch_id").isNotNull())
            .select("ihk_branch_id", "period", *fields).distinct()
            .groupBy("ihk_branch_id", "period")
            .agg(*[F.max(c).alias(c) for c in fields]))


def taxonomy_table(obs: DataFrame) -> DataFrame:
    """One row per industry; per field, the value of the latest period in
    which it was reported (newest non-NULL wins)."""
    monthly = taxonomy_by_period(obs)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("period"), F.col(c))))
              .getField(c).alias(c) for c in TAXONOMY_VALUE_FIELDS]
    return monthly.groupBy("ihk_branch_id").agg(*latest).select(*TAXONOMY_COLUMNS)
