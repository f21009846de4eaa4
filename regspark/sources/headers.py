"""Checks of delivered files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import EXTRACT_FIELDS
from .extracts import with_periods

EXPECTED_FIELDS = 18


def check_headers(files: DataFrame, rows: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """One row per delivered file: header problems, size and whether it is in force.

    Header names are lower-cased and split at commas.  ``missing`` are the
    required extract columns the header lacks, ``repeated`` the names that
    occur more than once, ``unknown`` the other names; all sorted.  ``lines``
    counts the file's extract lines (0 for a header-only file) and
    ``malformed`` those without the expected number of fields.
    """
    names = F.split(F.lower(F.col("header")), ",", -1)
    required = F.array(*[F.lit(c) for c in sorted(EXTRACT_FIELDS)])
    repeated = F.filter(F.array_distinct(names),
                        lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)
    checked = with_periods(files, session_tz).select(
        "file_id", "period",
        F.array_sort(F.array_except(required, names)).alias("missing"),
        F.array_sort(repeated).alias("repeated"),
        F.array_sort(F.array_except(F.array_distinct(names), required)).alias("unknown"),
        "effective")
    sizes = (rows.groupBy("file_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count(F.when(F.coalesce(F.col("n_fields") != EXPECTED_FIELDS, F.lit(True)), 1))
                  .alias("malformed")))
    return (checked.join(sizes, "file_id", "left")
            .select("file_id", "period", "missing", "repeated", "unknown",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
                    "effective"))
