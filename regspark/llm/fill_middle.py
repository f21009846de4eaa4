"""Rearrange texts so that a model learns to fill in their middle."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import by_text_size
from .wavelet import WaveletMatrix

#: Classes of a text's bytes: a character's later bytes, characters inside and at
#: the start of words, blanks, and line breaks.
LATER, INSIDE, START, BLANK, BREAK = range(5)
_CLASSES = np.full(256, INSIDE, np.uint8)
_CLASSES[0x80:0xC0] = LATER
_CLASSES[[0x20, *range(0x09, 0x0E)]] = BLANK
_CLASSES[0x0A] = BREAK
#: Units to cut between, and the classes that begin one.  Lines are known by
#: their ends instead.
UNIT_STARTS = {"character": [INSIDE, START, BLANK, BREAK], "word": [START], "line": None}
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text that a task cuts at a time.
BATCH = 4 << 20


def rearrange_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    unit: str = "line", seed: int = 7, percent: int = 100,
                    suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS
                    ) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A text is cut twice between its units (lines, words or characters) into
    prefix, middle and suffix, and the middle is put last behind the ``marks`` of
    the three parts.  Form ``psm`` starts with the prefix, ``spm`` with the suffix.
    ``percent`` of the texts are rearranged, of these ``suffix_first_percent`` in
    form ``spm``.  The draws depend on ``seed`` and the row's key only (a NULL key
    counts as empty), so reruns agree and repeated rows are cut alike.

    Form ``plain`` keeps the text: of NULL and empty texts, which give an empty
    output, of texts that hold a mark, and of those not drawn.  Columns named like
    the added ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))),
                    256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    cuts = F.arrow_udf(_cutter(unit), "n_units long, prefix_chars long, middle_chars long")
    marked = (whole == "") | (draws[2] % 100 >= percent)
    for mark in marks:
        marked = marked | F.contains(whole, F.lit(mark))
    form = (F.when(marked, "plain").when(draws[3] % 100 < suffix_first_percent, "spm")
            .otherwise("psm"))
    cut = docs.withColumns({"form": form, "cuts": cuts(whole, draws[0], draws[1])})
    first, second = F.col("cuts.prefix_chars"), F.col("cuts.middle_chars")
    prefix = F.substring(whole, F.lit(1), first.cast("int"))
    middle = F.substring(whole, (first + 1).cast("int"), second.cast("int"))
    suffix = F.substr(whole, (first + second + 1).cast("int"))
    p, s, m = map(F.lit, marks)
    output = (F.when(F.col("form") == "plain", whole)
              .when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    is_cut = F.col("form") != "plain"
    return cut.withColumns({
        "output": output, "n_units": F.col("cuts.n_units"),
        "prefix_chars": F.when(is_cut, first), "middle_chars": F.when(is_cut, second),
    }).drop("cuts")


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of an output of :func:`rearrange_texts`."""
    def parts(first: str, second: str) -> Column:
        rest = F.substr(output, F.lit(len(first) + 1))
        return F.split(rest, f"{re.escape(second)}|{re.escape(marks[2])}", -1)

    psm, spm = parts(marks[0], marks[1]), parts(marks[1], marks[0])
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(psm[0], psm[2], psm[1]))
            .otherwise(F.concat(spm[1], spm[2], spm[0])))


def _cutter(unit: str):
    starts = UNIT_STARTS[unit]

    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, first, second], ["text", "first", "second"])
        found = [_cut_texts([t.as_py() for t in part["text"].cast(pa.binary())],
                            part["first"].to_numpy(), part["second"].to_numpy(), starts)
                 for part in by_text_size([rows], most=BATCH)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          ["n_units", "prefix_chars", "middle_chars"])

    cut.__annotations__ = {"texts": pa.Array, "first": pa.Array, "second": pa.Array,
                           "return": pa.Array}
    return cut


def _cut_texts(texts: list[bytes], first: np.ndarray, second: np.ndarray,
               starts: list[int] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of every text, and the characters before and between its two cuts.

    One wavelet matrix holds all texts, and all are searched at once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    classes = _CLASSES[data]
    after_blank = np.ones(len(data) + 1, bool)
    after_blank[1:] = classes >= BLANK
    after_blank[begins] = True
    classes[after_blank[:-1] & (classes == INSIDE)] = START
    matrix = WaveletMatrix(classes, 3)

    def marks_before(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, at) for c in starts or [BREAK])

    known = marks_before(begins)
    n_units = marks_before(ends) - known
    if starts is None and len(data):
        n_units += (ends > begins) & (data[np.maximum(ends, 1) - 1] != 0x0A)

    def locate(units: np.ndarray) -> np.ndarray:
        """Where so many units of each text end, by bisection on the ranks."""
        wanted = known + units + (starts is not None)
        low, high = begins.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reached = marks_before(middle) >= wanted
            high = np.where(reached, middle, high)
            low = np.where(reached | (low >= high), low, middle + 1)
        found = low - 1 if starts is not None else low
        return np.where(units == 0, begins, np.where(units >= n_units, ends, found))

    draws = np.sort(np.stack([first % (n_units + 1), second % (n_units + 1)]), axis=0)
    cuts = [begins, *(locate(d) for d in draws)]
    characters = [at - matrix.rank(LATER, at) for at in cuts]
    return n_units, characters[1] - characters[0], characters[2] - characters[1]
