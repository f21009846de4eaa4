"""Removed passages against a comparison of all runs."""

import random

from regspark.llm.substring_dedup import remove_repeats


def brute(rows, width):
    first = {}
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i:i + width]), key)
    out = {}
    for key, text in rows:
        words = (text or "").split()
        gone = {j for i in range(len(words) - width + 1)
                if key is not None and first[tuple(words[i:i + width])] < key
                for j in range(i, i + width)}
        out[key] = (len(words), len(gone),
                    " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def test_equals_comparison_of_all_runs(spark):
    """Made-up texts with shared passages, copies, repeated words and odd rows."""
    rng = random.Random(4)
    word = lambda: f"W{rng.randrange(400)}"
    passages = [[word() for _ in range(rng.choice([12, 13, 14, 30, 80]))] for _ in range(12)]
    rows = [None, "", " \n\t ", "short text", "x " * 40, "x " * 12, "x\n" * 30]
    for _ in range(120):
        words = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            words += rng.choice(passages) + [word() for _ in range(rng.randrange(20))]
        rows.append(rng.choice([" ", "  ", "\n"]).join(words))
    rows += rows[10:16]
    rng.shuffle(rows)
    rows = list(enumerate(rows)) + [(None, " ".join(passages[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r.doc_id: (r.n_words, sum(s.last - s.first + 1 for s in r.repeats), r.kept_text)
             for r in remove_repeats(docs).collect()}
    assert found == brute(rows, 13)


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
