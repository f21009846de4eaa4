"""Align the tokens of two tokenizers and tell which tokens correspond across a corpus."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .hashing import by_text_size

#: Pieces of text whose tokens a worker remembers before it forgets rare ones.
REMEMBERED_PIECES = 300_000
#: New pieces are tokenized together in texts of about so many characters.
TOGETHER = 20_000
#: Most token pairs that are broadcast with their counts.
BROADCAST_PAIRS = 400_000
#: Bytes of text that a task aligns at a time.
BATCH = 2 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str,
                 text: str = "text") -> DataFrame:
    """Replace ``text`` by the aligned tokens of two tokenizers.

    ``byte_tokenizer`` is the JSON file of a byte-level tokenizer (A) and
    ``piece_tokenizer`` a SentencePiece model with byte fallback (B), both
    readable on every executor.  A reads the text behind a space; B adds that
    space itself.  Where tokens of both end at one byte, a group ends: ``groups``
    lists them as ``a1,a2|b1;a3|b2``.  ``links`` holds every pair of an A and a B
    token that share bytes, as ``A id << 32 | B id``, with how often the text has it.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.

    NULL and empty texts, and texts that a tokenizer changes, have no tokens: zero
    counts and an empty ``groups``.  Columns named like the new ones are replaced.
    """
    names = [*COUNTS, "groups", "links"]
    kept = [f"`{c}`" for c in docs.columns if c != text and c not in names]
    selected = docs.select(*kept, F.col(text).cast("string").alias("aligned_text"))
    schema = selected.drop("aligned_text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    link = T.StructType().add("pair", "long").add("times", "integer")
    schema = schema.add("groups", "string").add("links", T.ArrayType(link))
    return selected.mapInArrow(
        partial(_align, byte_tokenizer=byte_tokenizer, piece_tokenizer=piece_tokenizer), schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``count_sum`` and ``n_best``.

    A pair counts in as many rows as hold it.  ``count_sum`` adds up the counts of
    a row's links, and ``n_best`` says how many links have the highest count of
    their A token (ties included).

    ``aligned`` must be stored, as it is read several times.  Pairs in so many rows
    that at most ``BROADCAST_PAIRS`` can be as frequent are looked up in a
    broadcast table; they make up most links.  The others are joined by shuffle.
    """
    numbered = materialize(aligned.withColumn("link_row", F.monotonically_increasing_id()))
    pairs = numbered.select("link_row", F.inline("links"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    scored = materialize(counts.join(highest, "a").select(
        "pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")))
    # no more than this many pairs can be in so many rows
    often = (scored.agg(F.sum("n")).first()[0] or 0) / BROADCAST_PAIRS
    frequent, rare = scored.where(F.col("n") > often), scored.where(F.col("n") <= often)
    found = pairs.join(F.broadcast(frequent), "pair")
    others = pairs.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
    found = found.unionByName(others.join(rare.hint("merge"), "pair"))
    sums = found.groupBy("link_row").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        F.sum(F.col("times") * F.col("best")).alias("n_best"))
    return (numbered.drop("links", "count_sum", "n_best").join(sums, "link_row", "left")
            .drop("link_row").fillna(0, ["count_sum", "n_best"]))


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Aligner:
    """Aligned tokens of pieces of text, remembered as ranges of flat arrays.

    A piece runs from a space after a word to the next such space.  No token of
    either tokenizer crosses its ends, so a text's tokens are those of its pieces.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        with open(byte_path, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        alphabet = _byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(map(alphabet.__getitem__, entry))
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.b_falls_back = np.array([self.b.is_byte(i) for i in range(len(self.b))])
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b_falls_back[i]
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(self.b))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t], np.int64)
                                      for t in (self.a_bytes, self.b_bytes))
        self.numbers: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.ends = np.zeros(1, np.int64)
        self.links = np.zeros(0, np.int64)
        self.n_texts = np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the pieces that most texts had, a third of the most remembered."""
        kept = np.sort(np.argsort(-self.n_texts, kind="stable")[:REMEMBERED_PIECES // 3])
        self.links = self.links[self._places(kept)]
        self.counts, self.n_texts = self.counts[kept], self.n_texts[kept] // 2
        self.ends = np.append(0, np.cumsum(self.counts[:, 3]))
        pieces = list(self.numbers)
        self.numbers = {pieces[i]: n for n, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]

    def _places(self, numbers: np.ndarray) -> np.ndarray:
        """Where the links of some pieces are."""
        sizes = self.counts[numbers, 3]
        before = np.cumsum(sizes) - sizes
        return np.repeat(self.ends[numbers] - before, sizes) + np.arange(sizes.sum())

    def learn(self, texts: list[list[str]]) -> None:
        """Align the pieces of the texts that aren't known yet."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self.forget_rare()
        new = list({p for pieces in texts for p in pieces}.difference(self.numbers))
        if not new:
            return
        self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)))
        batches, size = [], 0
        for piece in new:
            if not batches or size > TOGETHER:
                batches.append([])
                size = 0
            batches[-1].append(piece)
            # a text's last piece may end with a blank, which a space after it would change
            size += len(piece) + 1 if not piece[-1].isspace() else TOGETHER + 1
        # token objects are large: hold those of a few texts at a time
        aligned = [found for i in range(0, len(batches), 4)
                   for found in self._align_batches(batches[i:i + 4])]
        self.counts = np.concatenate([self.counts, *(a[0] for a in aligned)])
        self.links = np.concatenate([self.links, *(a[1] for a in aligned)])
        self.ends = np.concatenate([[0], np.cumsum(self.counts[:, 3])])
        self.n_texts = np.append(self.n_texts, np.zeros(len(new), np.int64))
        self.groups.extend(chain.from_iterable(a[2] for a in aligned))

    def _align_batches(self, batches: list[list[str]]) -> list[tuple]:
        texts = [" " + " ".join(b) for b in batches]
        in_a = self.a.encode_batch(texts, add_special_tokens=False)
        in_b = self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)
        aligned = []
        for batch, text, a, b in zip(batches, texts, in_a, in_b):
            data, a_ids = text.encode(), a.ids
            b_ids, b_ends = zip(*((p.id, p.end) for p in b.pieces))
            if all(b"".join(map(table.__getitem__, ids)) == data
                   for table, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
                aligned.append(self._align(batch, data, np.array(a_ids), a.offsets,
                                           np.array(b_ids), np.array(b_ends)))
            elif len(batch) > 1:  # find the pieces that a tokenizer changes
                aligned.extend(self._align_batches([[p] for p in batch]))
            else:
                aligned.append((np.zeros((1, 4), np.int64), np.zeros(0, np.int64), [None]))
        return aligned

    def _align(self, batch: list[str], data: bytes, a_ids: np.ndarray, offsets: list,
               b_ids: np.ndarray, b_ends: np.ndarray) -> tuple:
        # A's offsets count characters, and tokens that share one overlap there
        leads = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        byte_at = np.append(leads, len(data))
        spans = np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)
        a_ends = np.where(shared, np.cumsum(self.a_sizes[a_ids]), byte_at[spans[:, 1]])
        # B's spans leave out the added space, and a byte token's may be empty
        b_ends = np.where(self.b_falls_back[b_ids], np.cumsum(self.b_sizes[b_ids]),
                          b_ends + 1)

        a_starts = np.append(0, a_ends[:-1])
        first = np.searchsorted(b_ends, a_starts, "right")
        n_linked = np.searchsorted(b_ends, a_ends, "left") - first + 1
        steps = np.arange(n_linked.sum()) - np.repeat(np.cumsum(n_linked) - n_linked, n_linked)
        links = np.repeat(a_ids, n_linked) << 32 | b_ids[np.repeat(first, n_linked) + steps]

        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_cuts, b_cuts = (np.searchsorted(x, ends, "right").tolist() for x in (a_ends, b_ends))
        a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        groups = [",".join(a_names[a0:a1]) + "|" + ",".join(b_names[b0:b1]) for a0, a1, b0, b1
                  in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)]

        piece_ends = np.cumsum([len(p.encode()) + 1 for p in batch])
        cuts = [np.append(0, np.searchsorted(x, piece_ends, "right"))
                for x in (a_ends, b_ends, ends)]
        cuts.append(np.append(0, np.cumsum(n_linked))[cuts[0]])
        at = cuts[2].tolist()
        return (np.stack([np.diff(c) for c in cuts], axis=1), links,
                [";".join(groups[i:j]) for i, j in zip(at[:-1], at[1:])])

    def align(self, pieces: list[str]) -> tuple:
        """Counts, groups and links of one text from its pieces."""
        numbers = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
        groups = [self.groups[i] for i in numbers.tolist()]
        if not pieces or None in groups:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.n_texts[numbers] += 1
        counts = self.counts[numbers].sum(axis=0)
        links, times = np.unique(self.links[self._places(numbers)], return_counts=True)
        return *counts.tolist(), ";".join(groups), links, times


@lru_cache(1)
def _aligner(byte_path: str, piece_path: str) -> _Aligner:
    return _Aligner(byte_path, piece_path)


_SPACE_AFTER_BLANK = re.compile(r"\s ")


def split_pieces(text: str) -> list[str]:
    """Pieces of a text without the space before each; none for an empty text.

    A space at the text's end stays with the last piece.
    """
    if not text:
        return []
    if text[0] != " " and not _SPACE_AFTER_BLANK.search(text):
        pieces = text.split(" ")
    else:
        pieces = [p[1:] for p in re.split(r"(?<=\S)(?= )", " " + text)]
    return pieces if pieces[-1] else [*pieces[:-2], pieces[-2] + " "]


def _align(batches: Iterator[pa.RecordBatch], byte_tokenizer: str, piece_tokenizer: str
           ) -> Iterator[pa.RecordBatch]:
    aligner = _aligner(byte_tokenizer, piece_tokenizer)
    for batch in by_text_size(batches, "aligned_text", BATCH):
        pieces = [split_pieces(t.as_py() or "") for t in batch["aligned_text"]]
        aligner.learn(pieces)
        *counts, groups, links, times = zip(*map(aligner.align, pieces))
        ends = np.append(0, np.cumsum([len(x) for x in links])).astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(links), pa.int64()), pa.array(np.concatenate(times), pa.int32())],
            ["pair", "times"])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in counts), pa.array(groups),
             pa.ListArray.from_arrays(pa.array(ends), pairs)],
            [*batch.schema.names[:-1], *COUNTS, "groups", "links"])
