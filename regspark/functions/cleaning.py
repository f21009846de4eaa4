"""Column expressions that clean raw extract cells.

Everything here is a built-in Spark expression, so cleaning runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric text: optional sign, digits, optional fraction.
NUMERIC_PATTERN = r"^([+-]?)([0-9]+)(\.([0-9]+))?$"
# Words that stand for a missing value once quote pairs are removed.
NULL_WORDS = ["", "NULL", "null"]
# Age values at or above 100 are published as this exact text.
CAPPED_AGE_TEXT = "100+"
CAPPED_AGE = 100


def strip_quote_pairs(c: Column) -> Column:
    """Remove every pair of single quotes, anywhere in the value.

    Pairs are matched left to right, so an unpaired quote stays: ``'Mitte'``
    becomes ``Mitte``, ``a 'b' c`` becomes ``a b c`` and ``O'Neil`` is kept.
    Cells without a quote skip the regular expression.
    """
    return F.when(F.contains(c, F.lit("'")), F.regexp_replace(c, "'([^']*)'", "$1")).otherwise(c)


def null_if_missing(c: Column) -> Column:
    """Empty cells and the words NULL / null become SQL NULL."""
    return F.when(~c.isin(*NULL_WORDS), c)


def clean_text(c: Column) -> Column:
    """Quote pairs removed, then missing words nulled; case and spacing kept."""
    return null_if_missing(strip_quote_pairs(c))


def is_numeric(c: Column) -> Column:
    """True for numeric text, false for other text, NULL for NULL."""
    return c.rlike(NUMERIC_PATTERN)


def numeric_text(c: Column) -> Column:
    """The text when it is numeric, else NULL."""
    return F.when(is_numeric(c), c)


def split_number(num: Column) -> Column:
    """Numeric text split at the decimal point: [signed integer digits, fraction]."""
    return F.split(num, r"\.", 2)


def integral_decimal(num: Column, parts: Column | None = None) -> Column:
    """Numeric text (see :func:`numeric_text`) rounded half away from zero to
    a decimal(38,0).

    Works on the digits, so no binary or intermediate rounding is involved:
    the signed integer digits are cast exactly, and one unit away from zero
    is added when the first fraction digit is 5 or more.  NULL for more than
    38 integer digits.  ``parts`` may pass a precomputed :func:`split_number`.
    """
    parts = split_number(num) if parts is None else parts
    whole = F.try_element_at(parts, F.lit(1)).try_cast("decimal(38,0)")
    first_fraction = F.substring(F.try_element_at(parts, F.lit(2)), 1, 1)
    step = F.when(first_fraction >= F.lit("5"),
                  F.when(num.startswith("-"), F.lit(-1)).otherwise(F.lit(1))).otherwise(F.lit(0))
    return F.try_add(whole, step.cast("decimal(1,0)")).cast("decimal(38,0)")


def to_int(num: Column, parts: Column | None = None) -> Column:
    """Numeric text rounded half away from zero to int; NULL beyond the int range.

    Most texts are a few digits, which need no rounding.
    """
    short = (F.length(num) < 10) & ~F.contains(num, F.lit("."))
    return F.when(short, num.try_cast("int")).otherwise(
        integral_decimal(num, parts).try_cast("int"))


def to_id(num: Column, parts: Column | None = None) -> Column:
    """Numeric text as its integer digits without leading zeros.

    Most ids are written like that already.
    """
    plain = F.substring(num, 1, 1).between("1", "9") & (F.length(num) < 38) & ~F.contains(
        num, F.lit("."))
    return F.when(plain, num).otherwise(integral_decimal(num, parts).try_cast("string"))


def to_double(num: Column) -> Column:
    """Numeric text as a double (other text such as NaN, 5d or 52,5 never
    reaches here: see :func:`numeric_text`)."""
    return num.try_cast("double")


def round_coordinate(x: Column) -> Column:
    """Round a double to 5 decimals, half away from zero on its exact binary value.

    ``format_number`` rounds the exact binary value (half-even); the two only
    differ when that value is exactly halfway, which for 5 decimals happens
    exactly for odd multiples of 1/64.  Those values print exactly, so a plain
    decimal cast (half away from zero) rounds them.  It also rounds all values
    that are not nearly halfway, as it is faster.  Values beyond
    +-999.99999 after rounding give NULL.
    """
    exact_tie = F.abs(x * F.lit(64.0)) % F.lit(2.0) == F.lit(1.0)
    clear = F.abs(F.abs(x * F.lit(1e5)) % F.lit(1.0) - F.lit(0.5)) > F.lit(1e-4)
    return (F.when(clear | exact_tie, x.try_cast("decimal(8,5)"))
            .otherwise(F.call_function("format_number", x, F.lit("0.00000")).try_cast("decimal(8,5)")))


def clean_age(raw: Column, num: Column, parts: Column | None = None) -> Column:
    """Age in years from the raw cell and its numeric text; exactly ``100+``
    (before quote removal) is 100."""
    return F.when(raw == F.lit(CAPPED_AGE_TEXT), F.lit(CAPPED_AGE)) \
        .otherwise(to_int(num, parts))
