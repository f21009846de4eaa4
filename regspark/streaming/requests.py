"""Counting map look-up requests as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from .common import LOOKUPS_SCHEMA, overwrite_with, parquet_stream, run_to_end


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per hour window of ``requested_at``."""
    return (requests.groupBy(F.window("requested_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("window.start").alias("window_start"), "requests"))


def lookup_counts_stream(spark: SparkSession, source_dir: str, out_dir: str,
                         checkpoint_dir: str, pattern: str = "location_lookups*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    """Hourly request counts that include requests arriving days late.

    The aggregation runs in complete mode: every hour window stays in the
    checkpointed state (one small row per hour), so a request that arrives
    after later ones still lands in its own hour, and the result does not
    depend on how arrivals are cut into batches or restarts.
    """
    requests = parquet_stream(spark, source_dir, LOOKUPS_SCHEMA, pattern, files_per_batch)
    writer = (hourly_counts(requests).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(overwrite_with(out_dir)))
    run_to_end(writer)
    return spark.read.parquet(out_dir)


def lookup_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data folder's request log."""
    work = fresh_work_dir(spark, "lookup-counts")
    return lookup_counts_stream(spark, data_dir, f"{work}/result", f"{work}/checkpoint",
                                pattern="location_lookups.parquet")
