"""File exports for the map client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def export_json(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as one JSON array file at ``path``; return its text.

    Keys follow the columns, NULL values are written as ``null`` and text
    keeps its Unicode characters.  The rows are gathered into one array,
    which suits small tables such as the industry taxonomy (one row per
    industry code).  Spark writes the text into a folder; its single part
    file is then moved to ``path`` and the folder, made by this call, removed.
    """
    doc = df.agg(F.to_json(F.collect_list(F.struct(*df.columns)),
                           {"ignoreNullFields": "false"}).alias("json"))
    doc = doc.select(F.coalesce("json", F.lit("[]")).alias("json"))
    parts = path.rstrip("/") + ".parts"
    doc.coalesce(1).write.mode("overwrite").text(parts)
    parts_path, fs = _fs(spark, parts)
    target, _ = _fs(spark, path)
    written = [s.getPath() for s in fs.listStatus(parts_path)
               if s.getPath().getName().startswith("part-")]
    if fs.exists(target):
        fs.delete(target, False)
    fs.rename(written[0], target)
    fs.delete(parts_path, True)
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("json"))
