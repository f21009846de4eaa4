"""Loading extract files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.pipelines import sync_with_deliveries
from ..session import fresh_work_dir
from ..sources import extracts
from ..sources.store import RegisterStore
from .common import FILES_SCHEMA, parquet_stream, run_to_end


def ingest_arrivals_stream(spark: SparkSession, arrivals_dir: str, rows: DataFrame, root: str,
                           checkpoint_dir: str, pattern: str = "extract_files*.parquet",
                           files_per_batch: int | None = None) -> DataFrame:
    """Watch a folder of delivery records and load each newly arrived month.

    Each micro-batch first records its deliveries in ``arrivals`` (one folder
    per batch id, overwritten if the batch is replayed), then brings the
    tables in line with every delivery seen so far: new months are loaded in
    period order, a later file for a loaded month replaces it, and a late
    older month is loaded with every month after it reloaded.  The state is
    the tables themselves (their ``loads`` commits), so a restart at any
    point loads nothing twice.  Returns one row per loaded month.
    """
    arrivals = parquet_stream(spark, arrivals_dir, FILES_SCHEMA, pattern, files_per_batch)
    seen_path = f"{root.rstrip('/')}/arrivals"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        seen = (spark.read.schema(FILES_SCHEMA).parquet(seen_path)
                .dropDuplicates(["file_id"]))
        sync_with_deliveries(spark, seen, rows, root)

    writer = (arrivals.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(on_batch))
    run_to_end(writer)
    return RegisterStore(spark, root).loads().select("period", "file_id", "accepted",
                                                     "rejected")


def ingest_arrivals_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the data folder's delivery records, loading into a fresh folder."""
    work = fresh_work_dir(spark, "arrivals")
    rows = extracts.read_extract_rows(spark, data_dir)
    return ingest_arrivals_stream(spark, data_dir, rows, f"{work}/tables", f"{work}/checkpoint",
                                  pattern="extract_files.parquet")
