"""Group documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .hashing import by_text_size, hash_runs, hash_words, mix

GROWTH = 1.5  # sizes in a band differ by less than this factor
REMEMBERED_KEYS = 1_000_000
TILE_SHINGLES = 4_000_000
TILE_SETS = 4_000
#: Signatures are about fifty times smaller than shingles, so more of them meet at once.
TILE_SIGNATURES = 32_000


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row.

    A text's set holds its distinct runs of ``width`` lower-cased words (a
    shorter text counts as one run).  Two texts are linked when their sets
    share at least ``percent`` % of their union, and a component is named by
    its smallest key.  Texts without words have no set and stay alone, as do
    rows without a key (their component is NULL).

    1. Equal sets are one set from here on, however many copies there are.
    2. Sets are banded by size.  Two linked sets of a band differ in at most D
       shingles, so when all shingles are dealt by hash into more than D parts,
       one part is the same in both.  Sets that share such a part are
       candidates; no link is lost.
    3. Connected candidates of a band meet in tiles.  There, signatures of one
       bit per hashed shingle (flipped by each) bound the overlap of two sets from
       above.  Signatures meet first; only sets that could have a partner send
       their shingles, and pairs that pass are intersected exactly.  A pair that is
       already connected is skipped, so a large group of near copies costs one
       link per member.  Large tiles are split into blocks that meet in pairs.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    described = texts.mapInArrow(
        partial(_describe, width=width, percent=percent),
        f"doc {dict(texts.dtypes)['doc']}, n_shingles long, set_id long, signature binary, "
        "parts array<long>, near array<long>")
    # the parts are many and needed once: shuffle them as they come instead of storing them
    candidates = connected_components(_sharing_a_part(described))
    sets = materialize(described.select("doc", "n_shingles", "set_id", "signature"))
    known = sets.where("doc is not null and n_shingles > 0").groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"))
    chosen = (known.join(candidates, F.col("set_id") == F.col("node"))
              .select("doc", "set_id", "n_shingles", F.col("component").alias("pool")))
    likely = _with_partner(materialize(chosen), sets.select("doc", "set_id", "signature"), percent)
    links = _compare(texts, materialize(likely), width, percent)
    joined = connected_components(links)
    group = F.coalesce("component", "set_id")
    named = (known.join(joined, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "doc", group.alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return sets.select("doc", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("doc").alias(key), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc"))
        .when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"))


def _sharing_a_part(sets: DataFrame) -> DataFrame:
    """Links from every set to one that shares a part with it.

    Tasks have linked their own sets already and pass each part on once, so a
    part that very many sets share comes from every task only once.
    """
    # links that a task has found go along as parts of their own
    rows = sets.select("set_id", F.explode(F.concat(
        F.transform("parts", lambda p: F.struct(p.alias("part"), F.lit(None).cast("long")
                                                .alias("near"))),
        F.transform("near", lambda n: F.struct(F.xxhash64(F.col("set_id"), n).alias("part"),
                                               n.alias("near"))))).alias("row"))
    rows = rows.select("set_id", "row.*")
    first = F.min("set_id").over(Window.partitionBy("part"))
    return (rows.select("set_id", F.coalesce("near", first).alias("near"))
            .where("set_id != near"))


def _in_tiles(chosen: DataFrame, percent: int, shingles: int, sets: int) -> DataFrame:
    """Rows for the tiles of every set, with the number of blocks of each tile."""
    band = F.floor(F.log(F.col("n_shingles") + 0.5) / math.log(GROWTH)).cast("int")
    next_low = F.ceil(F.pow(F.lit(GROWTH), F.col("band") + 1) - 0.5)
    reaches_up = 100 * F.col("n_shingles") >= percent * next_low
    placed = chosen.withColumn("band", band).withColumn("tile", F.explode(
        F.when(reaches_up, F.array("band", F.col("band") + 1)).otherwise(F.array("band"))))
    sizes = placed.groupBy("pool", "tile").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / shingles),
        F.ceil(F.count("*") / sets)).alias("blocks"), F.count("*").alias("members"))
    return placed.join(sizes.where("members > 1").drop("members"), ["pool", "tile"])


def _meet(sets: DataFrame, values: list[str]) -> GroupedData:
    """Group sets by the pairs of blocks in which they meet."""
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    return (sets.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("set_id", *values, "pool", "tile", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"))
            .groupBy("pool", "tile", "low", "high"))


def _with_partner(chosen: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The chosen sets whose signature allows a link with another one's."""
    def find(tile: pd.DataFrame) -> pd.DataFrame:
        return _possible(tile, percent)

    tiles = _in_tiles(chosen, percent, 50 * TILE_SHINGLES, TILE_SIGNATURES)
    signed = tiles.join(signatures, ["doc", "set_id"])
    found = _meet(signed, ["n_shingles", "signature"]).applyInPandas(find, "set_id long")
    return chosen.join(found.distinct(), "set_id", "left_semi")


def _compare(texts: DataFrame, chosen: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the chosen sets (``pool`` tells which may be linked)."""
    tiles = (_in_tiles(chosen, percent, TILE_SHINGLES, TILE_SETS).groupBy("doc", "set_id")
             .agg(F.collect_list(F.struct("pool", "tile", "blocks")).alias("tiles")))
    # the chosen sets grow with the corpus: never broadcast them
    found = texts.join(tiles.hint("merge"), "doc").mapInArrow(
        partial(_sets_again, width=width),
        "set_id long, shingles array<long>, tiles array<struct<pool:long,tile:int,blocks:long>>")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        return _link_tile(tile, percent)

    return _meet(found.select("set_id", "shingles", F.inline("tiles")), ["shingles"]).applyInPandas(
        link, "set_id long, near long")


def _shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    texts = [t.as_py() or b"" for t in batch["text"].cast(pa.binary())]
    words, bounds = hash_words(texts, lower=True)
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = words[start:end]
        yield np.unique(hash_runs(own, min(width, len(own)), seed=min(width, len(own)))
                        if len(own) else own)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))]))[0].astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int
              ) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    owners: dict[int, int] = {}
    for batch in by_text_size(batches):
        rows = []
        for shingles in _shingle_sets(batch, width):
            set_id, parts, near = _set_id(shingles) if len(shingles) else None, [], set()
            signature = signature_of(shingles).tobytes()
            if set_id is not None and set_id not in seen:
                seen.add(set_id)
                for part in part_keys(shingles, percent).tolist():
                    owner = owners.setdefault(part, set_id)
                    if owner == set_id:
                        parts.append(part)
                    else:
                        near.add(owner)
            rows.append((len(shingles), set_id, signature, parts, list(near)))
            if len(owners) > REMEMBERED_KEYS:
                owners.clear()
                seen.clear()
        counts, ids, signatures, parts, near = zip(*rows) if rows else ((), (), (), (), ())
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(counts, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(signatures, pa.binary()), pa.array(parts, longs), pa.array(near, longs)],
            ["doc", "n_shingles", "set_id", "signature", "parts", "near"])


def signature_of(shingles: np.ndarray, n_bits: int | None = None) -> np.ndarray:
    """Bits in words of 64, each flipped by every shingle with its hash.

    By default there are two to four bits for a shingle.  Halves of a signature
    combine to the shorter one of the same set.
    """
    n_bits = n_bits or 128 << (len(shingles) // 64).bit_length()
    flips = np.bincount((shingles % np.uint64(n_bits)).astype(np.int64), minlength=n_bits)
    return np.packbits(flips & 1, bitorder="little").view(np.uint64)


def _could_link(percent: int, both: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Whether sets of ``both`` shingles together may be linked, by their differing bits."""
    # shared <= (both - differing bits) / 2, and linked: (100 + percent) * shared >= percent * both
    return (100 + percent) * (both - differ) >= 2 * percent * both


@lru_cache(None)
def band_parts(band: int, percent: int) -> tuple[int, int]:
    """Most shingles that two linked sets of a band differ in, and its number of parts."""
    most = math.ceil(GROWTH ** (band + 1) - 0.5) - 1
    differ = 2 * most * (100 - percent) // (100 + percent)
    least = max(1, percent * math.ceil(GROWTH ** band - 0.5) // 100)
    parts = differ + 1
    while parts < 4 * (differ + 1):  # enough that more than ``differ`` parts hold shingles
        empty = parts * math.exp(-least / parts)
        if parts - empty - 3 * math.sqrt(empty) > differ:
            break
        parts += 1
    return differ, parts


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked, unequal sets have at least one in common."""
    n = len(shingles)
    band = int(math.log(n + 0.5) / math.log(GROWTH))
    bands = [band]
    if 100 * n >= percent * math.ceil(GROWTH ** (band + 1) - 0.5):
        bands.append(band + 1)
    keys = []
    for b in bands:
        differ, n_parts = band_parts(b, percent)
        if not differ:  # linked sets of this band are equal
            continue
        part = shingles % np.uint64(n_parts)
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(shingles + np.uint64(b))[order], starts)
        keys.append(mix(sums ^ mix(part[starts] + np.uint64(b << 32))))
        if len(starts) <= differ:
            # shingles in too few parts: such sets also share one of their smallest shingles
            keys.append(mix(shingles[:differ + 1] ^ np.uint64((b << 32) + 1)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _sets_again(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles of the chosen texts; a repeated key's other texts are left out."""
    for batch in by_text_size(batches):
        rows = [(i, s.view(np.int64)) for i, (s, wanted) in enumerate(
            zip(_shingle_sets(batch, width), batch["set_id"].to_pylist()))
            if len(s) and _set_id(s) == wanted]
        at = pa.array([i for i, _ in rows], pa.int64())
        ends = np.cumsum([0] + [len(s) for _, s in rows], dtype=np.int32)
        values = np.concatenate([s for _, s in rows]) if rows else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["set_id"].take(at), pa.ListArray.from_arrays(ends, values),
             batch["tiles"].take(at)], ["set_id", "shingles", "tiles"])


def _possible(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Sets of a tile whose signature allows a link with another one's."""
    tile = tile.drop_duplicates("set_id").sort_values("n_shingles")
    sizes = tile["n_shingles"].to_numpy()
    signatures = [np.frombuffer(s, np.uint64) for s in tile["signature"]]
    n_words = min(map(len, signatures))
    signatures = np.stack([np.bitwise_xor.reduce(s.reshape(-1, n_words)) for s in signatures])
    found = np.zeros(len(sizes), bool)
    for i in range(1, len(sizes)):
        low = np.searchsorted(sizes[:i], math.ceil(percent * sizes[i] / 100))
        differ = np.bitwise_count(signatures[low:i] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        partners = _could_link(percent, sizes[low:i] + sizes[i], differ)
        found[low:i] |= partners
        found[i] = partners.any()
    return tile.loc[found, ["set_id"]]


def _link_tile(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Enough links between the sets of a tile to connect all that are linked."""
    tile = tile.drop_duplicates("set_id")
    sets = sorted((np.sort(s.view(np.uint64)) for s in tile["shingles"]), key=len)
    order = np.argsort(tile["shingles"].map(len).to_numpy(), kind="stable")
    ids = tile["set_id"].to_numpy()[order]
    sizes = np.array([len(s) for s in sets])
    n_bits = 64 << max(0, int(sizes[-1] // 64).bit_length())
    signatures = np.stack([signature_of(s, n_bits) for s in sets])
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        low = np.searchsorted(sizes[:i], math.ceil(percent * sizes[i] / 100))
        apart = low + np.flatnonzero(group[low:i] != group[i])
        both = sizes[apart] + sizes[i]
        differ = np.bitwise_count(signatures[apart] ^ signatures[i]).sum(axis=1, dtype=np.int64)
        apart = apart[_could_link(percent, both, differ)]
        while len(apart):
            j, apart = apart[-1], apart[:-1]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
                apart = apart[group[apart] != group[i]]
    return pd.DataFrame(links, columns=["set_id", "near"], dtype="int64")
