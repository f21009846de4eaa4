"""Judge URLs by listed host and path rules through a cascade of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import lower_ascii

#: Most keys that one cascade holds: a filter takes about two bytes per key and
#: travels with every task.  Longer lists are dealt over several cascades.
MAX_LISTED = 20_000_000


@dataclass
class BloomFilter:
    """Bits as 64-bit words in text form; the optimizer folds them into one constant array."""

    words: str
    n_bits: int
    n_hashes: int
    level: int

    @classmethod
    def build(cls, keys: DataFrame, n_keys: int, error: float, level: int) -> "BloomFilter":
        """Encode column ``key``; ``level`` seeds the hashes."""
        n_hashes = max(1, math.ceil(-math.log2(error)))
        n_bits = 64 * math.ceil(max(1.0, n_keys * n_hashes / math.log(2)) / 64)
        made = cls("", n_bits, n_hashes, level)
        bit = F.explode(F.array(*made._positions(F.col("key")))).alias("bit")
        rows = (keys.select(bit).groupBy(F.expr("bit div 64").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).collect())
        words = dict.fromkeys(range(n_bits // 64), 0) | {r.word: r.bits for r in rows}
        made.words = ",".join(str(words[i]) for i in range(n_bits // 64))
        return made

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.n_bits))
                for i in range(self.n_hashes)]

    def might_contain(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in self._positions(key):
            word = F.get(words, F.floor(bit / 64).cast("int"))
            found = found & (F.call_function("bit_get", word, (bit % 64).cast("int")) == 1)
        return found


@dataclass
class FilterCascade:
    """Exact membership for every key of the universe it was built over."""

    levels: list[BloomFilter]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> "FilterCascade":
        """Encode ``listed`` (column ``key``) against all keys of ``universe``.

        The first filter holds the listed keys, the next those other keys that
        the first lets through, the next the listed keys that the second lets
        through, and so on until a filter makes no error.  The first filter's
        error rate is set so that about as many other keys pass as are listed;
        what the driver receives therefore grows with the list and only with
        the logarithm of the universe.
        """
        inside = materialize(listed.select("key").where("key is not null").distinct())
        n_listed = inside.count()
        if not n_listed:
            return cls([])
        n_keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        error = min(0.5, math.sqrt(0.5) * n_listed / max(1, n_keys))
        levels = [BloomFilter.build(inside, n_listed, error, 0)]
        outside = universe.where(levels[0].might_contain(F.col("key"))).select("key").distinct()
        wrong = materialize(outside.join(inside, "key", "left_anti"))
        right = inside
        while n_wrong := wrong.count():
            levels.append(BloomFilter.build(wrong, n_wrong, 0.5, len(levels)))
            right, wrong = wrong, materialize(
                right.where(levels[-1].might_contain(F.col("key"))))
        return cls(levels)

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.might_contain(key) & ~found
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for NULL or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` (empty or from its first slash) and
    ``verdict`` (``allow`` or ``block``).  A rule covers its host and all
    subdomains where the URL's path starts with the rule's; the longest rule
    wins.  Its text is returned as ``rule``.  A URL that no rule covers has a
    NULL rule and is allowed.

    Every URL is looked up under each of its parent domains with its path cut
    to each length that a rule has.  One cascade over all those keys tells the
    listed ones; a second one over the listed keys tells which of them block.
    More than ``MAX_LISTED`` rules are dealt by hash into parts, and the URLs
    pass the cascades of one part after the other.

    Without rules every URL is allowed.  Rules with a NULL are ignored, and a
    rule listed with both verdicts blocks.  Columns of the same names are
    replaced.
    """
    rules = materialize(rules.select(F.concat("host", "path").alias("key"),
                                     F.length("path").alias("path_length"), "verdict")
                        .dropna())
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())
    host, path = url_parts(F.col(url))
    judged = pages.drop("rule", "verdict").withColumns({
        "host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths))
    keys = F.flatten(F.transform(
        domains, lambda d: F.transform(F.array_compact(cuts), lambda p: F.concat(d, p))))
    n_parts = math.ceil(rules.count() / MAX_LISTED)
    for part in range(n_parts):
        def own(key: Column, part: int = part) -> Column:
            return F.pmod(F.xxhash64(F.lit("part"), key), F.lit(n_parts)) == part

        judged = _judge_by_part(judged, keys, rules.where(own(F.col("key"))), own)
        if n_parts > 1:
            judged = materialize(judged)
    return judged


def _judge_by_part(judged: DataFrame, keys: Column, rules: DataFrame,
                   own: Callable[[Column], Column]) -> DataFrame:
    """Replace rule and verdict where a longer one of ``rules`` fits.

    ``own`` tells whether a key belongs to the part that ``rules`` are.
    """
    universe = judged.select(F.explode(keys).alias("key")).where(own(F.col("key")))
    listed = FilterCascade.build(rules, universe)
    blocking = FilterCascade.build(rules.where("verdict = 'block'"), rules)
    # a key of another part is outside the universe, so the cascade alone can't judge it
    fitting = F.transform(F.filter(keys, lambda k: own(k) & listed.contains(k)),
                          lambda k: F.struct(F.length(k).alias("length"), k.alias("key")))
    earlier = F.array(F.struct(F.length("rule").alias("length"), F.col("rule").alias("key")))
    judged = judged.withColumn("rule", F.array_max(F.concat(fitting, earlier))["key"])
    verdict = F.when(blocking.contains(F.col("rule")), "block").otherwise("allow")
    return judged.withColumn("verdict", F.when(F.col("rule").isNotNull() & own(F.col("rule")),
                                               verdict).otherwise(F.col("verdict")))
