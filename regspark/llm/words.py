"""Splitting texts into words with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"[\x20\x09-\x0D]+"
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The maximal runs of characters outside ``separators``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def explode_grams(df: DataFrame, words: str, width: int) -> DataFrame:
    """One row per start of ``width`` consecutive words, as column ``at`` from 0.

    Rows with fewer words give none.  Only the start is exploded: expressions
    then index the word array inside generated code, so a window of words is
    never copied.
    """
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    return df.select("*", F.explode(starts).alias("at"))


def gram_hash(words: str, width: int) -> Column:
    """Hash of the ``width`` words from position ``at`` on."""
    return F.xxhash64(*(F.get(words, F.col("at") + i) for i in range(width)))
