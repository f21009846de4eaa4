"""Remove long word passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import by_text_size, hash_runs, hash_words, mix

SEED_WORDS = 5


def remove_repeats(docs: DataFrame, min_words: int = 13, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``repeats`` and ``kept_text`` for every row.

    A word goes when it lies in a run of ``min_words`` words that also stands in
    a document with a smaller key.  ``repeats`` lists the maximal runs removed as
    structs of ``first`` and ``last`` word; ``kept_text`` has the other words
    joined by one space.  Repeats are judged on the input, not on what is left.
    NULL and empty texts have no words.  Rows without a key keep their words and
    take none from others.  Rows that repeat a key count as one document and
    should have one text.

    Exact copies of an earlier text are found first, by 128 bits of hash, and
    skip the extension.

    1. Seeds: every run of ``min_words`` words picks the smallest hash of the
       five-word runs in it, so equal runs pick equal anchors.  Anchors that
       two documents share are the seeds.
    2. Extension: the runs around a seed, as far as they picked it, are compared
       across documents by 96 bits of hash.
    3. Overlapping runs that an earlier document has merge into maximal repeats.

    A task settles what its own batch shows and passes every anchor or run on
    from one document, so passages in very many documents don't gather in one
    task.  The texts are shuffled once, by key, for both joins.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc"]
    nameless = texts.where("doc is null").withColumn(
        "places", F.lit(None).cast("array<struct<at:int,times:int>>"))
    # filtered alike for both joins, so that one shuffle serves them
    texts = texts.where("doc is not null")
    anchors = texts.mapInArrow(
        partial(_anchors, min_words=min_words),
        f"doc {kind}, at int, anchor long, shared boolean")
    same = Window.partitionBy("anchor")
    seeds = (anchors.withColumn("shared", F.col("shared")
                                | (F.min("doc").over(same) != F.max("doc").over(same)))
             .where("shared").groupBy("doc").agg(F.collect_list("at").alias("places")))
    copies = _later_copies(texts)
    runs = (texts.join(seeds.join(copies, "doc", "left_anti"), "doc")
            .select("doc", "text", "places").mapInArrow(
                partial(_extend, min_words=min_words),
                f"doc {kind}, at int, times int, run long, more int, earlier boolean"))
    first = F.min("doc").over(Window.partitionBy("run", "more"))
    repeated = (runs.withColumn("earlier", F.col("earlier") | (first < F.col("doc")))
                .where("earlier").select("doc", "at", "times"))
    everywhere = copies.select("doc", F.lit(0).alias("at"), F.lit(2 ** 31 - 1).alias("times"))
    places = (repeated.union(everywhere).groupBy("doc")
              .agg(F.collect_list(F.struct("at", "times")).alias("places")))
    placed = texts.join(places, "doc", "left").select("doc", "text", "places")
    schema = (f"doc {kind}, n_words long, repeats array<struct<first:long,last:long>>, "
              "kept_text string")
    remove = partial(_remove, min_words=min_words)
    return (placed.mapInArrow(remove, schema).union(nameless.mapInArrow(remove, schema))
            .withColumnRenamed("doc", key))


def _later_copies(texts: DataFrame) -> DataFrame:
    """Keys of the rows whose whole text a smaller key has."""
    digests = texts.select(
        "doc", F.xxhash64("text").alias("digest"), F.xxhash64(F.lit(1), "text").alias("other"))
    firsts = digests.groupBy("digest", "other").agg(F.min("doc").alias("first"))
    return (digests.join(firsts, ["digest", "other"]).where("first < doc")
            .select("doc").distinct())


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]


def _picked(words: np.ndarray, bounds: np.ndarray, min_words: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all runs within a text, each with its anchor's place and hash."""
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(len(words)) + min_words <= text_end)
    grams = hash_runs(words, min(SEED_WORDS, min_words))
    place, best = starts.copy(), grams[starts]
    for i in range(1, min_words - min(SEED_WORDS, min_words) + 1):
        other = grams[starts + i]
        smaller = other < best
        place[smaller] = starts[smaller] + i
        best = np.where(smaller, other, best)
    return starts, place, best


def _settle(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For equal keys: the smallest and the largest rank among them."""
    _, which = np.unique(keys, return_inverse=True)
    low = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
    high = np.full(len(low), -1)
    np.minimum.at(low, which, ranks)
    np.maximum.at(high, which, ranks)
    return low[which], high[which]


def _ranks(batch: pa.RecordBatch) -> np.ndarray:
    return np.unique(np.array(batch["doc"].to_pylist()), return_inverse=True)[1].astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        words, bounds = hash_words(_texts(batch))
        _, place, anchor = _picked(words, bounds, min_words)
        place, once = np.unique(place, return_index=True)
        anchor = anchor[once]
        row = np.searchsorted(bounds, place, side="right") - 1
        ranks = _ranks(batch)[row] if len(row) else row
        low, high = _settle(anchor, ranks)
        shared = low != high
        # one document's anchors speak for the batch; the others' go anywhere
        anchor = np.where(ranks == low, anchor, mix(anchor ^ mix(place.astype(np.uint64))))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].take(pa.array(row)), pa.array((place - bounds[row]).astype(np.int32)),
             pa.array(anchor.view(np.int64)), pa.array(shared)], ["doc", "at", "anchor", "shared"])


def _extend(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in by_text_size(batches):
        words, bounds = hash_words(_texts(batch))
        places = batch["places"]
        seeded = np.zeros(len(words) + 1, bool)
        first = np.repeat(bounds[:-1], places.value_lengths().to_numpy())
        seeded[np.minimum(first + places.flatten().to_numpy(), len(words))] = True
        starts, place, _ = _picked(words, bounds, min_words)
        starts = starts[seeded[place]]
        run = hash_runs(words, min_words, seed=1)[starts]
        more = (hash_runs(words, min_words, seed=2)[starts] >> np.uint64(33)).astype(np.int32)
        row = np.searchsorted(bounds, starts, side="right") - 1
        ranks = _ranks(batch)[row] if len(row) else row
        low, _ = _settle(run ^ more.astype(np.uint64), ranks)
        earlier = low < ranks
        # neighbouring starts that are settled go on as one row, which needs no hash
        known = starts[earlier]
        begins = np.flatnonzero(np.diff(known, prepend=-2) != 1)
        times = np.diff(begins, append=len(known))
        known = known[begins]
        at = np.concatenate([known, starts[~earlier]])
        row = np.concatenate([row[earlier][begins], row[~earlier]])
        n_open = len(at) - len(known)
        yield pa.RecordBatch.from_arrays(
            [batch["doc"].take(pa.array(row)), pa.array((at - bounds[row]).astype(np.int32)),
             pa.array(np.concatenate([times, np.ones(n_open, int)]).astype(np.int32)),
             pa.array(np.concatenate([known, run[~earlier].view(np.int64)])),
             pa.array(np.concatenate([np.full(len(known), -1, np.int32), more[~earlier]])),
             pa.array(np.arange(len(at)) < len(known))],
            ["doc", "at", "times", "run", "more", "earlier"])


def _remove(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for batch in by_text_size(batches):
        counts, spans, kept = [], [], []
        for text, places in zip(_texts(batch), batch["places"]):
            words = text.split()  # bytes split at exactly the six ASCII blanks
            counts.append(len(words))
            if not places.is_valid:
                spans.append([])
                kept.append(b" ".join(words))
                continue
            ranges = places.values
            starts = ranges.field("at").to_numpy()
            ends = np.minimum(starts + ranges.field("times").to_numpy().astype(np.int64),
                              len(words) - min_words + 1)
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, starts[ends > starts], 1)
            np.add.at(depth, ends[ends > starts] + min_words - 1, -1)
            gone = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            spans.append([{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(b" ".join(w for w, g in zip(words, gone[1:]) if not g))
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(counts, pa.int64()), pa.array(spans, spans_type),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc", "n_words", "repeats", "kept_text"])
