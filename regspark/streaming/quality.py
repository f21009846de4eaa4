"""Monitoring extract lines as they stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import strip_quote_pairs
from ..session import fresh_work_dir
from .common import ROWS_SCHEMA, overwrite_with, parquet_stream, run_to_end


def _missing(c: Column, extra: tuple[str, ...] = ()) -> Column:
    v = strip_quote_pairs(c)
    return v.isNull() | v.isin("", "NULL", *extra)


def quality_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, malformed lines, lines lacking an id or a coordinate."""
    return (lines.groupBy("file_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.coalesce(F.col("n_fields") != 18, F.lit(True)), 1))
                 .alias("malformed"),
                 F.count(F.when(_missing(F.col("opendata_id")), 1)).alias("no_id"),
                 F.count(F.when(_missing(F.col("latitude"), ("0",))
                                | _missing(F.col("longitude"), ("0",)), 1))
                 .alias("no_coordinate")))


def extract_quality_stream(spark: SparkSession, source_dir: str, out_dir: str,
                           checkpoint_dir: str, pattern: str = "extract_rows*.parquet",
                           files_per_batch: int | None = None) -> DataFrame:
    """Count line quality per file over every line that has arrived.

    A complete-mode streaming aggregation: its state lives in the
    checkpoint, so a restarted query continues the counts, and each batch
    rewrites the whole (small, one row per file) result table.
    """
    lines = parquet_stream(spark, source_dir, ROWS_SCHEMA, pattern, files_per_batch)
    writer = (quality_counts(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(overwrite_with(out_dir)))
    run_to_end(writer)
    return spark.read.parquet(out_dir)


def extract_quality_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data folder's extract lines (every file, superseded ones too)."""
    work = fresh_work_dir(spark, "quality")
    return extract_quality_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoint",
                                  pattern="extract_rows.parquet")
