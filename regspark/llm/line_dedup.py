"""Find lines that repeat, exactly or nearly, all over a corpus."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .words import NON_ALPHANUMERIC, explode_grams, gram_hash, split_words

LANES = 31  # bits of a counter; a text has fewer words than it can count
BOTH = 1 | 1 << LANES
#: The fingerprint's 62 bits in six blocks; two fingerprints that differ in up
#: to four bits agree in two blocks at least.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 10), (43, 10), (53, 9)]

#: Letters that are counted together to tell lines apart quickly.
LETTERS = ["e", "a", "i", "n", "r", "s", "t", "o", "hu", "dl", "cm", "bfgp", "jkqvwxyz",
           "0123456789", " "]


def find_repeated_lines(docs: DataFrame, percent: int = 80, max_bits: int = 14,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_lines`` and ``repeated_lines`` (numbers from 0) for every row.

    Lines are compared without case, punctuation and extra blanks.  Lines of
    equal words belong together, and so do lines whose edit distance in characters
    leaves at least ``percent`` % of the longer one.  Of every connected group the
    occurrence with the smallest key and line number stays and the others are
    listed.  Lines without words are never listed.  A NULL text has no lines;
    rows without a key keep all lines.  Rows that repeat a key should have one text.

    1. Equal lines become one node, however often they occur, with a SimHash of
       their different words.  Texts stay where they are.
    2. Lines that agree in two of six blocks of the SimHash and differ in at most
       ``max_bits`` bits are candidates.  Edits of more than a few words can put
       a pair out of reach.
    3. Each line is first compared with the first line of its blocks only.  Then
       the pairs that these links have not connected are compared, so a large
       group of variants costs a link per line and not one per pair.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    lines = _lines(texts)
    nodes = materialize(_fingerprints(lines))
    blocks = materialize(_shared_blocks(nodes, max_bits))
    led = blocks.where((F.col("node") != F.col("leader"))
                       & (_distance("simhash", "leader_simhash") <= max_bits))
    led = led.select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_verify(lines, nodes, led, percent))
    groups = connected_components(links)
    apart = _still_apart(blocks, groups, max_bits)
    links = links.union(materialize(_verify(lines, nodes, apart, percent)))
    groups = connected_components(links)
    grouped = (nodes.drop("simhash").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"),
                                            F.sum("times").alias("times"))
    repeated = (grouped.select("node", "component").join(kept.where("times > 1"), "component")
                .select("node", "kept"))
    listed = (lines.drop("words").join(repeated, "node")
              .where(F.struct("doc", "line") != F.col("kept"))
              .groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("repeated_lines")))
    counts = texts.select("doc", F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
                          .alias("n_lines"))
    return counts.join(listed, "doc", "left").select(
        F.col("doc").alias(key), F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("repeated_lines", F.array().cast("array<int>")).alias("repeated_lines"))


def drop_lines(text: Column, repeated_lines: Column) -> Column:
    """The text without the listed lines."""
    return F.array_join(F.filter(F.split(text, "\n"),
                                 lambda _, i: ~F.array_contains(repeated_lines, i)), "\n")


def _lines(texts: DataFrame) -> DataFrame:
    """Every line with words, and its node: the hash of the words."""
    words = split_words(F.lower("raw"), NON_ALPHANUMERIC)
    return (texts.where("doc is not null")
            .select("doc", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
            .select("doc", "line", F.array_join(words, " ").alias("words")).where("words != ''")
            .select("doc", "line", F.xxhash64("words").alias("node"), "words"))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Every node with its ``first`` place, how many ``times`` it occurs and its SimHash.

    A hash's bits are added up in counters of 31 bits, two to a number, and
    per document, so that a line that fills the corpus cannot overflow them.
    """
    words = explode_grams(lines.select("doc", "line", "node", F.array_distinct(
        F.split("words", " ")).alias("words")), "words", 1)
    hashes = words.select("doc", "line", "node", "at", gram_hash("words", 1).alias("bits"))
    counted = hashes.groupBy("doc", "node").agg(
        F.min("line").alias("line"), F.count("*").alias("n"), F.count_if(F.col("at") == 0)
        .alias("times"), *(F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(BOTH)))
                           .alias(f"c{i}") for i in range(LANES)))
    simhash = F.lit(0).cast("long")
    for i in range(LANES):
        for half in range(2):
            count = F.shiftright(f"c{i}", half * LANES).bitwiseAND(F.lit((1 << LANES) - 1))
            simhash = simhash + F.when(2 * count > F.col("n"), F.lit(1 << (i + half * LANES))
                                       ).otherwise(F.lit(0))
    return counted.select("doc", "line", "node", "times", simhash.alias("simhash")).groupBy(
        "node").agg(F.min(F.struct("doc", "line")).alias("first"), F.sum("times").alias("times"),
                    F.max("simhash").alias("simhash"))


def _shared_blocks(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Blocks of more than one line: every line with the block's ``leader``.

    Blocks of two lines that are no candidates are left out.
    """
    def bits(start: int, size: int) -> Column:
        return F.shiftright("simhash", start).bitwiseAND(F.lit((1 << size) - 1))

    keys = [(F.lit(i << 22) + F.shiftleft(bits(*a), 11) + bits(*b)).cast("int")
            for i, (a, b) in enumerate(combinations(BLOCKS, 2))]
    placed = nodes.select("node", "simhash", F.explode(F.array(*keys)).alias("block"))
    # an aggregate and a join, as a window would put a large block into one task
    shared = materialize(placed.groupBy("block").agg(
        F.min("node").alias("leader"), F.min_by("simhash", "node").alias("leader_simhash"),
        F.count("*").alias("n"),
        F.bit_xor("simhash").alias("differing"))
        .where((F.col("n") > 2) | (F.col("n") == 2) & (F.bit_count("differing") <= max_bits))
        .drop("differing"))
    return placed.join(shared, "block")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _still_apart(blocks: DataFrame, groups: DataFrame, max_bits: int) -> DataFrame:
    """Candidates of one block in different groups, the leaders' pairs left out."""
    placed = (blocks.where("n > 2").join(groups, "node", "left")
              .select("block", "node", "simhash", "leader",
                      F.coalesce("component", "node").alias("group")))
    mixed = placed.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    placed = (placed.where("node != leader")
              .join(mixed.where("low != high").select("block"), "block").drop("leader"))
    other = placed.toDF("block", "other", "other_simhash", "apart")
    return (placed.join(other, "block").where(
        (F.col("node") < F.col("other")) & (F.col("group") != F.col("apart"))
        & (_distance("simhash", "other_simhash") <= max_bits))
        .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct())


def _verify(lines: DataFrame, nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose lines are alike by edit distance in characters.

    Only lines of a pair are read from the documents, each at its first place.
    An edit adds at most one letter and takes at most one away, so lengths and
    letter counts rule out most other pairs before the distance is computed.
    """
    counts = F.array(*(F.length("words") - F.length(F.translate("words", letters, ""))
                       for letters in LETTERS))
    pairs = materialize(pairs)
    wanted = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    places = materialize(nodes.join(wanted, "node").select("node", "first.*"))
    read = materialize(lines.join(places, ["doc", "line", "node"])
                       .select("node", "words", counts.alias("counts")))
    both = (pairs.join(read.toDF("a", "words_a", "counts_a"), "a")
            .join(read.toDF("b", "words_b", "counts_b"), "b"))
    longer = F.greatest(F.length("words_a"), F.length("words_b"))
    most = F.floor(longer * (100 - percent) / 100).cast("int")
    more = [F.get("counts_a", F.lit(i)) - F.get("counts_b", F.lit(i)) for i in range(len(LETTERS))]
    added = sum((F.greatest(m, F.lit(0)) for m in more), F.lit(0))
    taken = sum((F.greatest(-m, F.lit(0)) for m in more), F.lit(0))
    apart = F.greatest(added, taken, F.abs(F.length("words_a") - F.length("words_b")))
    return (both.withColumn("most", most).where(apart <= F.col("most"))
            .where("levenshtein(words_a, words_b, most) >= 0").select("a", "b").distinct())
