"""The corpus operators on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from regspark.llm import (decontaminate, license_scan, line_dedup, quality_rules, secret_scan,
                          sharding, source_mix, url_filter)

WORDS = [f"word{i}" for i in range(500)]


def some_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_shards_follow_weights_and_few_records_move(spark):
    docs = spark.range(4000).withColumn("shard", F.lit("old"))  # a clashing column is replaced
    at = lambda w: {r.id: r.shard for r in sharding.assign_shards(docs, "id", w).collect()}
    four, five = at([1, 1, 2, 0]), at([1, 1, 2, 0, 1])
    assert all(five[k] in (four[k], 4) for k in four)
    shares = [sum(s == i for s in four.values()) / 4000 for i in range(4)]
    assert shares == pytest.approx([0.25, 0.25, 0.5, 0], abs=0.04)
    slots = sharding.number_slots(sharding.assign_shards(docs, "id", [1, 1, 2, 0])).collect()
    for shard in set(four.values()):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own)))


def test_mix_meets_targets_over_several_blocks(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(300)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.when(F.col("source") == "a", 1).otherwise(4))
    targets = source_mix.weighted_targets(sizes)
    goal = {r.source: r.target for r in targets.collect()}
    assert sum(goal.values()) == pytest.approx(sum(r[2] for r in rows))
    mixed = [source_mix.mix_sources(docs, targets, rows_per_block=300).collect() for _ in range(2)]
    assert sorted(mixed[0], key=str) == sorted(mixed[1], key=str) and len(mixed[0]) == 3000
    for source, target in goal.items():
        taken = sum(r.size * r.copies for r in mixed[0] if r.source == source)
        assert taken == pytest.approx(target, rel=0.02)


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    rng = random.Random(12)
    rows = [(i, f"small{i % 20}" if i < 4000 else "large", int(rng.lognormvariate(5, 1.2)) + 1)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "target", 0.4 * F.col("source_size"))
    mixed = source_mix.mix_sources(docs, targets, rows_per_block=500)
    missed = [abs(r.taken / r.target - 1) for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken")).join(targets, "source").collect()]
    assert len(missed) == 21 and sorted(missed)[10] < 0.002


def test_tiny_sources_end_on_both_sides_of_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, f"s{i % 60}", None if i % 97 == 0 else int(rng.lognormvariate(5, 1)) + 1)
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets = docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "target", 0.4 * F.col("source_size"))
    mixed = source_mix.mix_sources(docs, targets)
    missed = [r.taken / r.target - 1 for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken")).join(targets, "source").collect()]
    assert sum(m > 0 for m in missed) > 15 and sum(m < 0 for m in missed) > 15
    assert sorted(map(abs, missed))[30] < 0.02
    # long documents are taken no more often than short ones
    typical = sorted(r[2] or 0 for r in rows)[450]
    shares = {r.long: r.share for r in mixed.where("size > 0").groupBy(
        (F.col("size") > typical).alias("long")).agg(F.avg("copies").alias("share")).collect()}
    assert shares[True] == pytest.approx(0.4, abs=0.06) == shares[False]
    assert source_mix.mix_sources(docs.where("false"), targets).count() == 0


@pytest.mark.parametrize("most_listed", [url_filter.MAX_LISTED, 25])
def test_url_rules_equal_a_plain_search(spark, monkeypatch, most_listed):
    monkeypatch.setattr(url_filter, "MAX_LISTED", most_listed)
    rng = random.Random(3)
    names = ["a", "b", "www", "example", "com", "net"]
    host = lambda: ".".join(rng.choice(names) for _ in range(rng.randrange(1, 5)))
    path = lambda: rng.choice(["", "/", "/en/", "/en/x", "/e", "/fr/"])
    rules = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"http://{host().upper()}{path()}?q" for _ in range(600)] + [None, "", "no url", "x://"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()],
                                   "host string, path string, verdict string")
    for r in url_filter.judge_urls(pages, listed).collect():
        fits = {h + p: v for (h, p), v in rules.items()
                if ("." + r.host).endswith("." + h) and r.path.startswith(p)}
        best = max(fits, key=lambda k: (len(k), k), default=None)
        assert (r.rule, r.verdict) == (best, fits.get(best, "allow"))


def test_url_rules_missing_or_contradictory(spark):
    pages = spark.createDataFrame([("http://a.b/x", "old"), (None, "old")], "url string, rule string")
    schema = "host string, path string, verdict string"
    for rules, expected in [([], (None, "allow")), ([("b", None, "block")], (None, "allow")),
                            ([("b", "/", "allow"), ("b", "/", "block")], ("b/", "block"))]:
        judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, schema)).collect()
        assert {(r.url, r.rule, r.verdict) for r in judged} == {
            ("http://a.b/x", *expected), (None, None, "allow")}


def test_licenses_with_edits_and_phrases(spark):
    texts = ["One two. Released under the MIT License.", "mit License, MIT license", None, "",
             "Licensed under the Apache (the) License, Version 2.0.", "the mit of license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanned, notices = license_scan.scan_licenses(docs)
    rows = {r.doc_id: r for r in scanned.collect()}
    assert [rows[i].n_words for i in range(6)] == [7, 4, 0, 0, 9, 4]
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 0, 2)
    assert rows[5].n_base == 0 and rows[2].first_word is None
    found = {(r.doc_id, n.label) for n in notices.collect() for r in rows.values()
             if r.scan_row == n.scan_row}
    assert (0, "mit") in found and not {d for d, _ in found} & {1, 2, 3, 5}


@pytest.mark.parametrize("most_sent", [license_scan.MAX_BROADCAST_RUNS, 0])
def test_licenses_of_a_given_table(spark, monkeypatch, most_sent):
    """Made-up licences; texts hold one in full, with a tenth of its words changed, or half of it."""
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_RUNS", most_sent)
    rng = random.Random(21)
    wording = {label: some_text(rng, 60).split() for label in ["first", "second"]}
    changed = list(wording["second"])
    changed[10:13] = ["new"] * 3
    changed[40:43] = []
    texts = [["intro"] * 5 + wording["first"] + ["end"], changed, wording["first"][:30], []]
    docs = spark.createDataFrame([(i, " ".join(t), -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int")
    templates = spark.createDataFrame(
        [(label, " ".join(words)) for label, words in wording.items()]
        + [("first", " ".join(wording["first"])), ("short", "new new"), (None, "end"), ("no", None)],
        "label string, text string")
    scanned, notices = license_scan.scan_licenses(docs, templates)
    assert {r.doc_id: r.n_words for r in scanned.collect()} == {0: 66, 1: 57, 2: 30, 3: 0}
    found = scanned.select("doc_id", "scan_row").join(notices, "scan_row").collect()
    assert {(r.doc_id, r.label, r.first_word, r.last_word) for r in found} == {
        (0, "first", 5, 64), (1, "second", 0, 56)}


def test_full_license_texts_are_recognised(spark):
    texts = [text for _, text in license_scan.TEMPLATES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanned, notices = license_scan.scan_licenses(docs)
    found = {(r.doc_id, r.label) for r in scanned.join(notices, "scan_row").select(
        "doc_id", notices["label"]).collect()}
    assert {(i, label) for i, (label, _) in enumerate(license_scan.TEMPLATES)} <= found
    assert not {label for i, label in found if texts[i].startswith("This Source")} - {"mpl-2.0"}


def test_quality_counts_and_empty_texts(spark):
    rng = random.Random(5)
    texts = [some_text(rng, 80) for _ in range(40)] + [None, "", "a b\n\na b\n #x", "go " * 50]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)],
                                 "doc_id long, lang string, text string")
    measured = quality_rules.measure_texts(docs, quality_rules.default_tokenizer())
    rows = {r.doc_id: r for r in quality_rules.judge_quality(measured).collect()}
    assert all(rows[i].kept for i in range(40)) and not any(rows[i].kept for i in range(40, 44))
    assert (rows[42].n_words, rows[42].word_chars, rows[42].n_symbols, rows[42].n_dup_lines) == (
        5, 6, 1, 1)
    assert rows[43].n_repeat_words == 50 and rows[40].chars_per_token is None


def test_copies_do_not_narrow_the_quality_bands(spark):
    """Made-up texts: one with many copies, others of mixed words, one with a few odd signs."""
    rng = random.Random(15)
    words = "the river runs past old mills and quiet towns where people trade wool grain".split()
    mixed = lambda n: " ".join(rng.choice(words + WORDS[:rng.randrange(1, 9)]) for _ in range(n))
    texts = [mixed(rng.randrange(60, 200)) for _ in range(40)]
    texts += [texts[0] + " \u2603 \U0001F9A6 \u2604"] + [texts[1]] * 100
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)],
                                 "doc_id long, lang string, text string")
    measured = quality_rules.measure_texts(docs, quality_rules.default_tokenizer())
    assert quality_rules.judge_quality(measured).where("not kept").count() == 0


def test_contained_items_are_found_in_long_texts(spark):
    rng = random.Random(6)
    items = [some_text(rng, n) for n in (3, 5, 20, 40, 60)] + [None, ""]
    docs = [some_text(rng, 3000) + " " + items[i % 5].upper() + "! " + some_text(rng, 50)
            for i in range(10)] + [some_text(rng, 500), None, ""]
    edited = items[4].split()
    edited[0] = edited[-1] = "other"
    docs.append(" ".join(edited))
    found = decontaminate.find_contained(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs == {(i, i % 5) for i in range(10)} | {(13, 4)}


def test_repeated_lines_are_grouped(spark):
    rng = random.Random(7)
    line = some_text(rng, 60)
    texts = [line + "\nown first", "x y z\n" + line.upper() + ".", line + " more\n\n", None, "",
             "own first\nown first", " ".join(line.split()[20:])]  # a third shorter: not alike
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.find_repeated_lines(docs)
    assert {r.doc_id: (r.n_lines, r.repeated_lines) for r in found.collect()} == {
        0: (2, []), 1: (2, [1]), 2: (3, [0]), 3: (0, []), 4: (1, []), 5: (2, [0, 1]), 6: (1, [])}
    left = docs.join(found, "doc_id").select("doc_id", line_dedup.drop_lines(
        F.col("text"), F.col("repeated_lines")).alias("text"))
    assert {r.doc_id: r.text for r in left.collect()}[1] == "x y z"


def test_likeness_of_lines_counts_characters(spark):
    """Typing errors are made up for this test."""
    texts = ["the quick brown fox jumps over the lazy old dog",
             "the quikk brown fix jumps over the lasy old dog",  # three letters in ten words
             "invoice number 4711", "invoice number 4712",
             "the quick brown cat sleeps under some lazy old tree"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    lines = line_dedup._lines(docs)
    nodes = line_dedup._fingerprints(lines)
    node = {r.doc: r.node for r in lines.collect()}
    pairs = [(node[a], node[b]) for a, b in [(0, 1), (2, 3), (0, 4), (0, 2)]]
    alike = line_dedup._verify(lines, nodes, spark.createDataFrame(pairs, "a long, b long"), 80)
    assert {(r.a, r.b) for r in alike.collect()} == set(pairs[:2])
    # the same words in another order, among few
    found = line_dedup.find_repeated_lines(spark.createDataFrame(
        [(1, "a b conclusion remarkable"), (2, "b a conclusion remarkable")],
        "doc_id long, text string"))
    assert {r.doc_id: r.repeated_lines for r in found.collect()} == {1: [], 2: [0]}


def test_every_secret_of_a_word_is_found(spark):
    """All credentials are made up for this test."""
    first, second = "wJa1rXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY", "0123456789abcdef0123456789abcdef"
    texts = [f'{{"aws_secret_access_key":"{first}","id":7,"page":"{second}"}}',
             f"https://a.example/x?session={second}&token={first}&z=1",
             f"export API_TOKEN={first}==", "aws_secret_access_key only names"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.candidate): (r.named, r.assigned)
             for r in secret_scan.find_candidates(docs).collect()}
    assert found == {(0, first): (1, 1), (0, second): (0, 1), (1, second): (0, 1),
                     (1, first): (1, 1), (2, first + "=="): (1, 1)}


def test_forest_sorts_out_false_findings(spark):
    """Held-out accuracy on made-up credentials, identifiers and paths."""
    rng = random.Random(8)
    hexed = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = []
    for i in range(400):
        real = i % 2
        rows.append((i, real, f'set {rng.choice(["token", "api_key"])} = "{hexed(40)}" here' if real
                     else rng.choice([f"see commit {hexed(40)} now", f"image-file-{i}-data-index-1"])))
    docs = spark.createDataFrame(rows + [(900, 0, None), (901, 0, "")],
                                 "doc_id long, label int, text string")
    found = secret_scan.find_candidates(docs)
    assert found.count() == 400
    model = secret_scan.train_filter(found.where("doc_id < 200"))
    held = secret_scan.score_candidates(found.where("doc_id >= 200"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in held) >= 0.95 * len(held)
