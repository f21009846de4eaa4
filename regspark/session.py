"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Periods and arrival dates are calendar dates
# in UTC, so the session time zone is pinned; adaptive execution re-plans joins
# from runtime sizes (a size-checked broadcast with a shuffle join beyond it)
# and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # generated methods above the JVM's JIT size limit would run interpreted;
    # such plan parts fall back to per-operator code generation instead
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# JVM option for driver and executors: let the JIT compile large generated
# methods (the cleaning projection produces some).
JVM_OPTIONS = "-XX:-DontCompileHugeMethods"


def build_session(master: str = "local[*]", app_name: str = "regspark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.driver.extraJavaOptions"] = JVM_OPTIONS
    conf["spark.executor.extraJavaOptions"] = JVM_OPTIONS
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write tables or stream checkpoints without being handed a
    target place them in a fresh sub-folder of this directory.  Without the
    setting, a folder below the SQL warehouse is used.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        # the warehouse lives on the cluster's shared file system as well
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/regspark-work"
    return value.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint directory for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query run inside as soon as it ends.

    Spark otherwise keeps them until the driver happens to collect garbage, so a
    job of many steps would fill the disks with files that nothing reads again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame that several later plans read, once.

    The rows are written as Parquet to a fresh folder of the shared work
    folder and read back, which cuts the lineage: a lost executor costs a
    re-read rather than a recomputation, and later plans read only the columns
    they use.  ``partition_by`` names a column to write one sub-folder per
    value for.  The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, "stored")
    with shuffles_dropped(spark):
        df.write.parquet(path, partitionBy=partition_by)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
