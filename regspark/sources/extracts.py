"""Delivered extract files and their lines.

A delivery is described by ``extract_files`` (one row per file: id, name,
header line, arrival time) and its lines by ``extract_rows`` (one row per CSV
line, every cell kept as text and bound to its column by header name, plus
the number of fields found on the line).  The functions here attach each
line to its file's period and decide which file is in force for a period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import EXTRACT_FIELDS, RAW_COLUMNS

# A dated file name ends in _MM-YYYY.csv and names the month it holds.
DATED_NAME_PATTERN = r"_(0[1-9]|1[0-2])-([0-9]{4})\.csv$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_line_id(rows: DataFrame) -> DataFrame:
    """Add a stable identity to lines read from Parquet files.

    ``line_id`` is (hash of the Parquet file path, row index in that file):
    deterministic across task retries, so choosing one line among exact
    repeats gives the same answer if a stage is recomputed after an executor
    loss.
    """
    return rows.select(
        "*",
        F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("line_id"),
    )


def read_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines with a stable line identity (see :func:`with_line_id`)."""
    return with_line_id(read_table(spark, data_dir, "extract_rows"))


def read_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_files")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names; on a collision the later column wins."""
    lowered = [c.lower() for c in df.columns]
    keep = {name: i for i, name in enumerate(lowered)}
    cols = [F.col(f"`{df.columns[i]}`").alias(name)
            for name, i in sorted(keep.items(), key=lambda kv: kv[1])]
    return df.select(*cols)


def utc_date(ts: Column, session_tz: str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, session_tz))


def file_period(file_name: Column, arrived_at: Column, session_tz: str = "UTC") -> Column:
    """First day of the month a file holds.

    A name ending ``_MM-YYYY.csv`` gives that month; otherwise the file holds
    the month before the one it arrived in (UTC).
    """
    month = F.regexp_extract(file_name, DATED_NAME_PATTERN, 1)
    year = F.regexp_extract(file_name, DATED_NAME_PATTERN, 2)
    named = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    fallback = F.add_months(F.trunc(utc_date(arrived_at, session_tz), "month"), -1)
    return F.when(month != F.lit(""), named).otherwise(fallback)


def give_months(files: DataFrame, months: dict[int, dt.date | str] | None) -> DataFrame:
    """State by hand which month single files hold, by file id.

    A given month overrides the file's name and arrival time wherever the
    result is used as the table of files.
    """
    given = F.lit(None).cast("date")
    for file_id, month in (months or {}).items():
        given = F.when(F.col("file_id") == file_id,
                       F.trunc(F.lit(str(month)).cast("date"), "month")).otherwise(given)
    return files.withColumn("given_month", given)


def with_periods(files: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Files with ``period`` and ``effective``: the latest-arriving file of a
    period is in force, earlier deliveries for it are superseded.

    The files table has one row per delivery, so this window is tiny.
    """
    period = file_period(F.col("file_name"), F.col("arrived_at"), session_tz)
    if "given_month" in files.columns:
        period = F.coalesce("given_month", period)
    dated = files.withColumn("period", period)
    latest = Window.partitionBy("period").orderBy(F.col("arrived_at").desc(),
                                                  F.col("file_id").desc())
    return dated.withColumn("effective", F.row_number().over(latest) == 1)


def read_extracts(files: DataFrame, rows: DataFrame, session_tz: str = "UTC",
                  effective_only: bool = False) -> DataFrame:
    """Every extract line with its file's period, cells unchanged as text.

    Header names match columns regardless of letter case; missing columns
    become NULL.  The files side is one row per delivery, so the planner's
    size check turns this into a broadcast join.
    """
    rows = normalize_headers(rows)
    periods = with_periods(files, session_tz).select("file_id", "period", "effective")
    if effective_only:
        periods = periods.filter("effective")
    cells = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c)
             for c in EXTRACT_FIELDS]
    extra = ["line_id"] if "line_id" in rows.columns else []
    joined = rows.join(periods, "file_id", "inner")
    return joined.select("file_id", "period", *cells, F.col("n_fields").cast("int"),
                         *extra, "effective")


def raw_extract_lines(files: DataFrame, rows: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """The read_extracts result: all files, superseded ones included."""
    return read_extracts(files, rows, session_tz).select(*RAW_COLUMNS)
