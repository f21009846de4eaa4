"""Find benchmark items inside documents by a MinHash containment search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .words import NON_ALPHANUMERIC, explode_grams, gram_hash, split_words


def find_contained(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80,
                   key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``percent`` %.

    Texts are compared as lower-cased runs of ``width`` words without
    punctuation; an item with fewer words is one run of its own length.
    Returns ``key``, ``item``, ``n_shingles`` (distinct runs of the item),
    ``n_shared`` and ``containment``.  Texts without words contain nothing and
    are contained nowhere; rows without a key or item id are left out.  Rows
    that repeat a key count as one document.

    A sketch of a long document would hardly show a short item, so only items
    are sketched: each keeps its smallest run hashes, as many as its size class
    needs for one of them to be in every document that holds ``percent`` % of
    the item.  All runs of all documents are looked up in the sketches of items
    small enough for the document; the pairs found are then verified with every
    run of the item.
    """
    runs = materialize(_item_runs(items.select(F.col(item).alias("item"), F.col(text).alias("t")),
                                  width))
    size_class = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1  # largest of its class
    by_hash = Window.partitionBy("item").orderBy("gram")
    sketch = (runs.withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= F.floor(size_class * (100 - percent) / 100) + 1)
              .select("item", "gram", "run_words", "n_shingles"))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("t")).where("doc is not null")
    widths = [r[0] for r in runs.select("run_words").distinct().collect()]  # at most ``width``
    found = (_runs_of(texts, widths).join(materialize(sketch), ["gram", "run_words"])
             .where(100 * F.col("n_runs") >= percent * F.col("n_shingles"))
             .select("doc", "item").distinct())
    pairs = materialize(found)
    suspects = texts.join(pairs.select("doc").distinct(), "doc", "left_semi")
    return (_runs_of(suspects, widths).join(runs, ["gram", "run_words"])
            .join(pairs, ["doc", "item"], "left_semi")
            .groupBy("doc", "item", "n_shingles").agg(F.countDistinct("gram").alias("n_shared"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
            .select(F.col("doc").alias(key), F.col("item").alias(item), "n_shingles", "n_shared",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def _words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", split_words(F.lower("t"), NON_ALPHANUMERIC)).drop("t")


def _runs_of(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Hashes of the documents' runs, for every run length that items have."""
    texts, runs = _words(texts), None
    for n in widths or [1]:
        own = explode_grams(texts, "words", n).select(
            "doc", gram_hash("words", n).alias("gram"), F.lit(n).alias("run_words"),
            (F.size("words") - n + 1).alias("n_runs"))
        runs = own if runs is None else runs.union(own)
    return runs


def _item_runs(items: DataFrame, width: int) -> DataFrame:
    """Distinct runs of every item with the item's number of them."""
    items = _words(items.where("item is not null"))
    runs = None
    for n in range(1, width + 1):
        fits = F.size("words") >= n if n == width else F.size("words") == n
        own = explode_grams(items.where(fits), "words", n).select(
            "item", gram_hash("words", n).alias("gram"), F.lit(n).alias("run_words"))
        runs = own if runs is None else runs.union(own)
    return (runs.distinct().withColumn(
        "n_shingles", F.count("*").over(Window.partitionBy("item"))))
