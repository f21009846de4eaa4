"""As-of selection: the newest history row on or before a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def latest_as_of(history: DataFrame, date, key: str = "opendata_id",
                 time: str = "created_on") -> DataFrame:
    """Per key, the row with the greatest ``time`` on or before ``date``.

    Rows dated after ``date`` are filtered first (the filter changes the
    answer, so it must precede the ranking) and reach the Parquet scan as a
    pushed filter.  ``row_number() == 1`` is planned as a group limit that
    also runs before the shuffle, so at most one row per key and task moves.
    """
    ranked = Window.partitionBy(key).orderBy(F.col(time).desc())
    return (history.filter(F.col(time) <= as_date(date))
            .withColumn("_rank", F.row_number().over(ranked))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def active_at(business: DataFrame, date) -> DataFrame:
    """Businesses first seen on or before ``date`` and last seen on or after it."""
    d = as_date(date)
    return business.filter((F.col("created_on") <= d) & (F.col("updated_on") >= d))
