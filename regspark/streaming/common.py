"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import EXTRACT_FIELDS

FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])
ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS]
    + [T.StructField("n_fields", T.IntegerType())])
LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet files, and folders of part files, that match ``pattern`` in
    ``folder``, read as they appear."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # braces make any name a glob; a plain path would have to be a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def run_to_end(writer) -> None:
    """Process everything available now, then stop (restartable from the
    checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_with(path: str):
    """foreachBatch handler that replaces ``path`` with the batch: with a
    complete-mode aggregation every batch carries the whole result, so a
    replayed batch writes the same rows again and nothing is counted twice."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle
