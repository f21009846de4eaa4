"""Assign records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def rendezvous_shard(key_hash: Column, weights: Sequence[float]) -> Column:
    """The shard whose weighted score for this key is highest.

    Every shard scores every key on its own, so a new shard only takes the
    keys it now wins and no other key moves, and a shard's share follows its
    weight.  A shard of weight 0 gets nothing while another has weight.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, F.lit(shard)), 11)
        return F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53)))

    scores = [F.struct(score(i, w).alias("score"), F.lit(-i).alias("rank"))
              for i, w in enumerate(weights)]
    return -F.array_max(F.array(*scores))["rank"]


def record_key(records: DataFrame, key: str) -> Column:
    """Hash of the key; a record without one goes by all its other columns."""
    others = [F.col(f"`{c}`") for c in records.columns if c != key]
    return F.when(F.col(key).isNotNull() | F.lit(not others), F.xxhash64(F.col(key))).otherwise(
        F.xxhash64(*others or [F.col(key)]))


def assign_shards(records: DataFrame, key: str, weights: Sequence[float],
                  column: str = "shard") -> DataFrame:
    """Add the shard number of every record.

    Needs no shuffle.  Records with equal keys share a shard; records without
    a key are spread by their content.  A column of the same name is replaced.
    """
    return records.withColumn(column, rendezvous_shard(record_key(records, key), weights))


def number_slots(records: DataFrame) -> DataFrame:
    """Store records by their ``shard`` and add ``slot``, gapless from 0 in each.

    The shards are written as one folder each.  A record's slot is its place in
    its file plus the rows of the shard's earlier files, so nothing is sorted
    or gathered, however large a shard or a group of equal keys is.
    """
    columns = [c for c in records.columns if c != "slot"]
    stored = materialize(records.select(*(f"`{c}`" for c in columns)), partition_by="shard")
    placed = stored.select(*(f"`{c}`" for c in columns),
                           F.col("_metadata.file_path").alias("slot_file"),
                           F.col("_metadata.row_index").alias("slot_row"))
    files = placed.groupBy("shard", "slot_file").agg(F.count("*").alias("slot_rows"))
    earlier = Window.partitionBy("shard").orderBy("slot_file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = files.select("slot_file", F.coalesce(F.sum("slot_rows").over(earlier), F.lit(0))
                         .alias("slot_offset"))
    return placed.join(files, "slot_file").select(
        *(f"`{c}`" for c in columns), (F.col("slot_offset") + F.col("slot_row")).alias("slot"))
