"""Reject texts by simple counts and by how a public tokenizer's vocabulary fits them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import by_text_size

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_tokens long, chars_per_token double, "
            "byte_share double, token_entropy double")
#: Words whose tokens a task remembers before it starts over.
REMEMBERED_WORDS = 400_000
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Least widths of a band's middle half, for languages whose texts are almost
#: alike: characters a token, and share of the greatest entropy.
LEAST_WIDTHS = {"chars_per_token": 0.05, "token_spread": 0.1}
#: Byte tokens that no text is rejected for, four characters of up to four
#: bytes, and the same as a share of a long text's tokens.
FREE_BYTES, FREE_BYTE_SHARE = 16, 0.02


def measure_texts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by its measures.

    ``tokenizer`` is the path of a SentencePiece model with byte fallback,
    readable on every executor.  Words are tokenized once per task and
    remembered.  ``token_entropy`` is the entropy of the text's tokens in bits.
    A text without words (NULL, empty or blank) has zero counts and NULL
    tokenizer measures.  ``text_hash`` tells copies of a text from other texts.
    Columns named like a measure are replaced.
    """
    names = ["text_hash", *(m.split()[0] for m in MEASURES.split(", "))]
    kept = [f"`{c}`" for c in docs.columns if c != text and c not in names]
    whole = F.col(text).cast("string")
    selected = docs.select(*kept, F.xxhash64(whole).alias("text_hash"),
                           whole.alias("measured_text"))
    schema = selected.drop("measured_text").schema
    for name, kind in (m.split() for m in MEASURES.split(", ")):
        schema = schema.add(name, kind)
    return selected.mapInArrow(partial(_measure, tokenizer=tokenizer), schema)


def judge_quality(measured: DataFrame, group: str = "lang", reach: float = 2.5) -> DataFrame:
    """Replace ``text_hash`` by ``base_failed``, ``token_spread`` and ``kept``.

    The base rules reject texts of fewer than 10 words and texts with more than
    a fifth of their words in repeated runs.  For the rest, every language (a
    NULL one too) has a band for each tokenizer measure, taken from all of its
    different texts that pass the base rules: the middle half, widened on both
    sides by ``reach`` times its width.  A text counts once however many copies
    it has, and a band has a least width, so neither copies nor texts that are
    almost alike can close it.  Measures of short texts vary more, so the bands
    widen as the text's tokens get fewer than the language's median.  A text
    outside any band is rejected.  Entropy is compared as ``token_spread``, its
    share of the most that so many tokens could have.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    spread = F.col("token_entropy") / F.log2(F.greatest(F.col("n_tokens"), F.lit(2)))
    judged = materialize(measured.withColumns({"base_failed": failed, "token_spread": spread}))
    tests = ["chars_per_token", "byte_share", "token_spread"]
    texts = (judged.where("not base_failed")
             .select(F.col(group).alias("band_group"), "text_hash", "n_tokens", *tests)
             .dropDuplicates(["band_group", "text_hash"]))
    bands = texts.groupBy("band_group").agg(
        F.percentile_approx("n_tokens", 0.5).alias("band_tokens"),
        *(F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"band_{c}") for c in tests))
    inside = F.lit(True)
    n_tokens = F.greatest(F.col("n_tokens"), F.lit(1))
    widen = reach * F.sqrt(1 + F.col("band_tokens") / n_tokens)
    for c in tests:
        low, high = (F.col(f"band_{c}")[i] for i in range(2))
        slack = widen * F.greatest(high - low, F.lit(LEAST_WIDTHS.get(c, 0.0)))
        if c == "byte_share":
            slack = F.greatest(slack, FREE_BYTES / n_tokens, F.lit(FREE_BYTE_SHARE))
        inside = inside & F.coalesce(F.col(c).between(low - slack, high + slack), F.lit(True))
    return (judged.join(bands, F.col(group).eqNullSafe(F.col("band_group")), "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .select(*(f"`{c}`" for c in judged.columns if c != "text_hash"), "kept"))


def default_tokenizer() -> str:
    """The byte-fallback model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Vocabulary:
    """Tokens of words, remembered as ranges of one flat array."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(len(self.model))])
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def learn(self, texts: list[list[bytes]]) -> None:
        """Tokenize the words of the texts that aren't known yet, all at once."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        new = list({w for words in texts for w in words}.difference(self.numbers))
        if new:
            encoded = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self.numbers |= zip(new, range(len(self.numbers), len(self.numbers) + len(new)))
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            tokens = np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.tokens = np.concatenate([self.tokens, tokens])

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def tokens_of(self, numbers: np.ndarray) -> np.ndarray:
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        before = np.cumsum(sizes) - sizes
        return self.tokens[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


def repeated_words(numbers: np.ndarray, width: int = 5) -> int:
    """Words covered by runs of ``width`` words that occur more than once."""
    if len(numbers) <= width:
        return 0
    runs = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ numbers[i:i + len(runs)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    edges = np.zeros(len(numbers) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def _measure(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _Vocabulary(tokenizer)
    for batch in by_text_size(batches, "measured_text"):
        texts = [t.as_py() or b"" for t in batch["measured_text"].cast(pa.binary())]
        words = [t.split() for t in texts]  # bytes split at exactly the six ASCII blanks
        vocabulary.learn(words)
        rows = [_measure_text(t, w, vocabulary) for t, w in zip(texts, words)]
        measures = [pa.array(values) for values in zip(*rows)]
        kinds = [pa.int64()] * 6 + [pa.float64()] * 3
        names = [m.split()[0] for m in MEASURES.split(", ")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(m.cast(k) for m, k in zip(measures, kinds))],
            [*batch.schema.names[:-1], *names])


def _measure_text(text: bytes, words: list[bytes], vocabulary: _Vocabulary) -> tuple:
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0, 0, None, None, None
    letters = text.translate(None, BLANKS)
    n_chars = len(letters.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    numbers = vocabulary.number(words)
    tokens = vocabulary.tokens_of(numbers)
    counts = np.bincount(tokens)
    shares = counts[counts > 0] / len(tokens)
    return (len(words), n_chars, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(numbers), len(tokens),
            n_chars / len(tokens), vocabulary.is_byte[tokens].mean(),
            float(-(shares * np.log2(shares)).sum()))
