"""Cuts for filling in the middle against a plain version, and exact round trips."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from regspark.llm import fill_middle, queries
from regspark.llm.wavelet import WaveletMatrix


def test_ranks_equal_counts():
    values = np.random.default_rng(1).integers(0, 5, 1000).astype(np.uint8)
    for size in (0, 1, 64, 1000):
        matrix, ends = WaveletMatrix(values[:size], 3), np.arange(size + 1)
        for v in range(5):
            assert (matrix.rank(v, ends) == np.append(0, np.cumsum(values[:size] == v))).all()


ODD_TEXTS = [None, "", "\n", "\n\n", "one line", "a\nb\nc", "ä𝄞\r\né\n", "x <S> y\nz", "  lead\n tail ",
             "line\n" * 3000 + "end", "<P", "<\n<S", "word " * 5000]


def plain_cut(doc_id, text):
    text = text or ""
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or any(m in text for m in fill_middle.MARKS):
        return n, "plain", None, None, text
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(part) for part in (lines[:i], lines[i:j], lines[j:]))
    if h[3] % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_lines_are_cut_and_restored(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 4)] + [(None, "a\nb"), (3, "\n\n"), (3, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("own"))
    found = fill_middle.rearrange_texts(docs).withColumn(
        "restored", fill_middle.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(
            r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_middle.rearrange_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit,pattern", [("word", r"^\s*\S+\s*|\S+\s*"), ("character", r"(?s).")])
def test_other_units(spark, unit, pattern):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    for r in fill_middle.rearrange_texts(docs, unit=unit).where("form != 'plain'").collect():
        pieces = re.findall(pattern, r.text)
        ends = {0, len(r.text), *np.cumsum([len(p) for p in pieces]).tolist()}
        assert r.n_units == len(pieces)
        assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends


def test_documents_come_back(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in queries.read_table(spark, data_dir, "documents").collect()}
    found = queries.rearrange_documents(spark, data_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = plain_cut(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha256(output.encode()).hexdigest(),
                            sha256((texts[r.doc_id] or "").encode()).hexdigest())
