"""Profiles of delivered files, to notice format changes before a month is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import null_if_missing, strip_quote_pairs
from ..schemas import EXTRACT_FIELDS
from .extracts import normalize_headers


def profile_columns(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Counts, distinct values and the most common value of every file's columns.

    All columns are counted in one pass: cells become (file, column, text)
    groups, combined before they are shuffled, and whether a text counts as
    missing is decided once per group.  A file without lines has zero counts.
    """
    rows = normalize_headers(rows)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in EXTRACT_FIELDS))
    texts = (rows.select("file_id", F.inline(cells)).groupBy("file_id", "column_name", "value")
             .agg(F.count("*").alias("n")))
    present = null_if_missing(strip_quote_pairs(F.col("value"))).isNotNull()
    # most lines first, then the smallest text
    rank = F.struct((-F.col("n")).alias("fewer"), "value")
    profiles = (texts.withColumn("present", present).groupBy("file_id", "column_name")
                .agg(F.sum("n").alias("lines"),
                     F.sum(F.when(~F.col("present"), F.col("n")).otherwise(0)).alias("missing"),
                     F.count(F.when(F.col("present"), 1)).alias("distinct_values"),
                     F.max(F.when(F.col("present"), F.char_length("value"))).alias("longest"),
                     F.min(F.when(F.col("present"), rank)).alias("top")))
    names = F.explode(F.array(*map(F.lit, EXTRACT_FIELDS))).alias("column_name")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return (files.select("file_id", names).join(profiles, ["file_id", "column_name"], "left")
            .select("file_id", "column_name", count("lines"), count("missing"),
                    count("distinct_values"), "longest", F.col("top.value").alias("most_common"),
                    (-F.col("top.fewer")).alias("most_common_lines")))
