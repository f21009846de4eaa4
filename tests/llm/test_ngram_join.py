"""Similar documents against a comparison of all pairs."""

import random

import pytest

from regspark.llm.ngram_join import group_similar


def brute(rows, width, percent):
    sets = {}
    for key, text in rows:
        words = [w.lower() for w in (text or "").split()]
        width_here = min(width, len(words))
        sets[key] = {tuple(words[i:i + width_here]) for i in range(len(words) - width_here + 1)
                     } if words else set()
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            union = len(sets[a] | sets[b])
            if union and 100 * len(sets[a] & sets[b]) >= percent * union:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in keys}


def corpus(seed):
    """Made-up texts with chains of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    rows = []
    for length in (3, 8, 15, 25, 40, 90, 200, 500):
        for _ in range(4):
            words = [f"w{rng.randrange(3000)}" for _ in range(length)]
            for _ in range(8):
                rows.append(" ".join(words))
                for _ in range(rng.choice([0, 1, 1, 2, max(1, length // 60)])):
                    words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
    rows += [None, "", "  \n", "one", "One", "one two", "a b c", rows[5], rows[5].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 80)])
def test_equals_comparison_of_all_pairs(spark, width, percent):
    rows = corpus(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in group_similar(docs, width, percent).collect()}
    assert found == brute(rows, width, percent)


def test_large_groups_are_split_over_tiles(spark, monkeypatch):
    monkeypatch.setattr("regspark.llm.ngram_join.TILE_SETS", 7)
    monkeypatch.setattr("regspark.llm.ngram_join.TILE_SIGNATURES", 5)
    rows = corpus(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs, 3, 80).collect()}
    assert found == brute(rows, 3, 80)


def test_no_rows_and_rows_without_key(spark):
    assert group_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in group_similar(docs).collect()}
    assert found == {(None, None), (4, 4)}
