"""The city's areas and sites: their tree, their spellings and their vacancies."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Every planning level and the level above it.
PARENT_LEVELS = {"bezirk": None, "prognoseraum": "bezirk", "bezirksregion": "prognoseraum",
                 "planungsraum": "bezirksregion", "ortsteil": "bezirk"}


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: t and unicodedata.normalize("NFC", t))


def area_name(cell: Column) -> Column:
    """The cell in composed Unicode form with single blanks; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(_composed(cell), r"(?U)\s+", " ")), F.lit(""))


def area_gazetteer(obs: DataFrame) -> DataFrame:
    """Every area with its parent, the spellings in use, and its extent.

    An area belongs to the parent on most of its rows, the first by code point
    if several tie.  Rows are combined per pair of spellings first, so only the
    different spellings are brought into one form.
    """
    extent = {"south": F.min("south"), "north": F.max("north"),
              "west": F.min("west"), "east": F.max("east")}
    placed = obs.select(
        F.col("latitude").alias("south"), F.col("latitude").alias("north"),
        F.col("longitude").alias("west"), F.col("longitude").alias("east"),
        F.inline(F.array(*(F.struct(
            F.lit(level).alias("level"), F.col(level).alias("cell"),
            F.lit(above).cast("string").alias("parent_level"),
            (F.col(above) if above else F.lit(None).cast("string")).alias("parent_cell"))
            for level, above in PARENT_LEVELS.items()))))
    spelled = (placed.where("cell is not null").groupBy("level", "cell", "parent_level",
                                                        "parent_cell")
               .agg(F.count("*").alias("n"), *(c.alias(n) for n, c in extent.items())))
    named = spelled.withColumns({"name": area_name(F.col("cell")),
                                 "parent": area_name(F.col("parent_cell"))}).where("name is not null")
    by_parent = named.groupBy("level", "name", "parent_level", "parent").agg(
        F.sum("n").alias("n"), F.collect_set("cell").alias("cells"),
        *(c.alias(n) for n, c in extent.items()))
    rank = F.when(F.col("parent").isNotNull(), F.struct(-F.col("n"), "parent"))
    return by_parent.groupBy("level", "name", "parent_level").agg(
        F.min_by("parent", rank).alias("parent"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("cells")))).alias("spellings"),
        F.sum("n").alias("observations"), *(c.alias(n) for n, c in extent.items()))


def site_vacancies(location: DataFrame, business: DataFrame, last_period) -> DataFrame:
    """Runs of months in which a once occupied position had no business.

    A business holds a stored position until the month before its next one, or
    until it is last seen.  Businesses that arrive in the same month are
    combined first, so a position has at most one row per month to sort,
    however popular it is.
    """
    site = ["latitude", "longitude"]
    moved_on = F.lead("created_on").over(Window.partitionBy("opendata_id").orderBy("created_on"))
    stays = (location.select("opendata_id", *site, F.col("created_on").alias("since"),
                             F.add_months(moved_on, -1).alias("until"))
             .join(business.select("opendata_id", "updated_on"), "opendata_id")
             .select(*site, "since", F.coalesce("until", "updated_on").alias("until")))
    arrivals = stays.groupBy(*site, "since").agg(F.max("until").alias("until"),
                                                 F.count("*").alias("arrived"))
    departures = stays.groupBy(*site, F.col("until").alias("occupied_to")).agg(
        F.count("*").alias("left_businesses"))
    in_order = Window.partitionBy(*site).orderBy("since")
    gaps = arrivals.select(
        *site, F.max("until").over(in_order).alias("occupied_to"),
        F.lead("since").over(in_order).alias("next_since"),
        F.lead("arrived").over(in_order).alias("next_arrived"))
    end = F.coalesce("next_since", F.add_months(F.lit(last_period), 1))
    months = F.months_between(end, "occupied_to").cast("int") - 1
    return (gaps.withColumn("months", months).where("months > 0")
            .join(departures, [*site, "occupied_to"])
            .select(*site, F.add_months("occupied_to", 1).alias("vacant_from"),
                    F.add_months("next_since", -1).alias("vacant_to"), "months",
                    "left_businesses",
                    F.coalesce("next_arrived", F.lit(0)).alias("next_businesses")))
