"""Streaming monitors give the batch answer however arrivals are split."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from regspark.sources import extracts
from regspark.streaming.quality import extract_quality_stream, quality_counts
from regspark.streaming.requests import hourly_counts, lookup_counts_stream


def split_into(table, folder, parts, prefix):
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{prefix}_{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def collect(df, key):
    return sorted((tuple(r) for r in df.select(*df.columns).collect()), key=repr)


def test_quality_stream_equals_batch_after_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    table = pq.read_table(os.path.join(data_dir, "extract_rows.parquet"))
    parts = split_into(table, str(tmp_path / "in"), 5, "extract_rows")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for path, part in parts[:2]:
        pq.write_table(part, path)
    extract_quality_stream(spark, str(tmp_path / "in"), out, ckpt, files_per_batch=1)
    for path, part in parts[2:]:
        pq.write_table(part, path)
    result = extract_quality_stream(spark, str(tmp_path / "in"), out, ckpt, files_per_batch=2)
    extract_quality_stream(spark, str(tmp_path / "in"), out, ckpt)  # nothing new
    batch = quality_counts(extracts.read_table(spark, data_dir, "extract_rows"))
    cols = ["file_id", "lines", "malformed", "no_id", "no_coordinate"]
    assert collect(result.select(*cols), None) == collect(batch.select(*cols), None)
    assert collect(spark.read.parquet(out).select(*cols), None) == collect(batch.select(*cols),
                                                                           None)


def test_request_counts_include_late_rows(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    table = pq.read_table(os.path.join(data_dir, "location_lookups.parquet"))
    parts = split_into(table, str(tmp_path / "in"), 4, "location_lookups")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for path, part in parts[:3]:
        pq.write_table(part, path)
    lookup_counts_stream(spark, str(tmp_path / "in"), out, ckpt, files_per_batch=1)
    for path, part in parts[3:]:
        pq.write_table(part, path)
    result = lookup_counts_stream(spark, str(tmp_path / "in"), out, ckpt)
    batch = hourly_counts(extracts.read_table(spark, data_dir, "location_lookups"))
    assert collect(result, None) == collect(batch, None)
    assert result.agg(F.sum("requests")).first()[0] == table.num_rows


def test_stream_reads_a_folder_of_part_files(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    requests = extracts.read_table(spark, data_dir, "location_lookups")
    requests.repartition(3).write.parquet(str(tmp_path / "in" / "location_lookups.parquet"))
    found = lookup_counts_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                                 str(tmp_path / "ckpt"), pattern="location_lookups.parquet")
    expected = hourly_counts(requests)
    assert collect(found, None) == collect(expected.select(*found.columns), None)
