"""Jobs over a folder of corpus tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import (decontaminate, fill_middle, license_scan, line_dedup, ngram_join, quality_rules,
               sharding, source_mix, substring_dedup, token_alignment, url_filter)
from .words import BLANKS, split_words

#: Rules of the crawl: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cyclic_targets(docs: DataFrame) -> DataFrame:
    """Targets per source for weights 1, 2, 3, repeating in the sources' order.

    ``docs`` has ``source`` and ``size``; a NULL source comes last.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return source_mix.weighted_targets(sizes.withColumn("weight", (place - 1) % 3 + 1))


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(split_words(F.col("text"), BLANKS)).cast("long").alias("size"))
    targets = materialize(cyclic_targets(docs))
    mixed = source_mix.mix_sources(docs, targets)
    return (mixed.join(targets.withColumnRenamed("source", "own"),
                       F.col("source").eqNullSafe(F.col("own")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "source"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the rules for its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = quality_rules.measure_texts(docs, quality_rules.default_tokenizer())
    return quality_rules.judge_quality(measured)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned, notices = license_scan.scan_licenses(docs)
    per_row = notices.groupBy("scan_row").agg(F.collect_set("label").alias("found"),
                                              F.max("cover").alias("cover"))
    labels = F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))
    return (scanned.join(per_row, "scan_row", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join("base_labels", ",").alias("base_labels"),
                    F.array_join(F.array_sort(labels), ",").alias("labels"),
                    F.coalesce("cover", F.lit(0.0)).alias("score")))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", [1.0] * n_shards)
    key = sharding.record_key(docs, "doc_id")
    grown = placed.withColumn("grown_shard", sharding.rendezvous_shard(key, [1.0] * (n_shards + 1)))
    return sharding.number_slots(grown)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped where 3-word shingle sets share 90 % of their union."""
    return ngram_join.group_similar(read_table(spark, data_dir, "documents"), width=3, percent=90)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the rest."""
    left = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"),
                          lambda n, r: n + r["last"] - r["first"] + 1)
    return left.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontaminate.find_contained(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def find_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat a line elsewhere or higher up."""
    return line_dedup.find_repeated_lines(read_table(spark, data_dir, "documents"))


def align_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
                          ) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at lines for training on filling in the middle."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rearranged = fill_middle.rearrange_texts(docs)
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return rearranged.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars",
                             "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                             F.sha2(restored, 256).alias("restored_sha256"))
