"""Aligned tokens against tokens of whole texts, aligned byte by byte."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regspark.llm import queries, token_alignment
from regspark.llm.token_alignment import _aligner, split_pieces

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f)
         for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text(text):
    """Groups and links from the tokens of the whole text."""
    aligner = _aligner(*PATHS)
    if not text:
        return [], Counter()
    data = (" " + text).encode()
    tokens = (aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text))
    spans, at_bytes = [], []
    for ids, table in zip(tokens, (aligner.a_bytes, aligner.b_bytes)):
        if b"".join(table[i] for i in ids) != data:
            return [], Counter()
        at, own = 0, []
        for i in ids:
            own.append((i, at, at := at + len(table[i])))
        spans.append(own)
        at_bytes.append([k for k, (_, s, e) in enumerate(own) for _ in range(s, e)])
    links = Counter((spans[0][a][0], spans[1][b][0]) for a, b in set(zip(*at_bytes)))
    ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [tuple([i for i, s, e in own if low <= s and e <= high] for own in spans)
              for low, high in zip([0, *ends], ends)]
    return groups, links


def as_text(groups):
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)


def check(text):
    aligner = _aligner(*PATHS)
    pieces = split_pieces(text)
    aligner.learn([pieces])
    n_a, n_b, n_groups, n_links, names, pairs, times = aligner.align(pieces)
    groups, links = whole_text(text)
    assert names == as_text(groups) and n_groups == len(groups)
    assert (n_a, n_b) == tuple(sum(len(g[i]) for g in groups) for i in range(2))
    assert {(p >> 32, p & 0xFFFFFFFF): t for p, t in zip(pairs.tolist(), times.tolist())} == links
    assert n_links == links.total()


ODD = ["", " ", "a", "  a  b\n c\t d ", "é漢𐍈 x", "<|endoftext|> </s> <0x41>", "a\n\n  b \n", "▁x y",
       "don't  stop", "x\xa0 y　 z", "nul\x00 end", "12345678 " * 300, "漢字" * 2000, "a\x1c b\x85 c"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(text):
    check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab 1.'s\n\té漢𐍈▁\xa0"), max_size=30) | st.text(max_size=30))
def test_any_text(text):
    check(text)


def test_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    expected, counts = {}, Counter()
    for r in queries.read_table(spark, data_dir, "documents").collect():
        expected[r.doc_id] = whole_text(r.text)
        counts.update(expected[r.doc_id][1].keys())
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for limit in (token_alignment.BROADCAST_PAIRS, 50):  # few pairs broadcast, the rest shuffled
        token_alignment.BROADCAST_PAIRS, usual = limit, token_alignment.BROADCAST_PAIRS
        found = queries.align_document_tokens(spark, data_dir).collect()
        token_alignment.BROADCAST_PAIRS = usual
        assert len(found) == len(expected)
        for r in found:
            groups, links = expected[r.doc_id]
            text = as_text(groups)
            assert tuple(r) == (
                r.doc_id, *(sum(len(g[i]) for g in groups) for i in range(2)), len(groups),
                links.total(), sum(t for p, t in links.items() if counts[p] == highest[p[0]]),
                sum(t * counts[p] for p, t in links.items()),
                sha256(text.encode()).hexdigest() if text else "")


def test_rows_without_tokens(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a a", "z")],
                                 "doc_id long, text string, groups string")
    aligned = token_alignment.align_tokens(docs, *PATHS)
    scored = token_alignment.score_links(aligned)
    assert sorted((r.n_a, r.n_links, r.count_sum, r.n_best) for r in scored.collect()) == [
        (0, 0, 0, 0), (0, 0, 0, 0), (2, 2, 2, 2)]
    assert token_alignment.score_links(aligned.limit(0)).count() == 0
