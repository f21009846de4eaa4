"""Code lists of the register: business type and size band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business type labels as they appear in the extract, with their codes.
# Anything else (other case, trailing spaces, other text, missing) is code 2.
BUSINESS_TYPE_CODES = {
    "Kleingewerbetreibender": 0,
    "im Handelsregister eingetragen": 1,
}
OTHER_BUSINESS_TYPE = 2

# Stored labels of the business type codes.
BUSINESS_TYPE_LABELS = [
    (0, "Kleingewerbetreibender"),
    (1, "im Handelsregister eingetragen"),
    (2, "falsche Angabe"),
]

# Size band labels as they appear in the extract, with their codes.
# Anything else (unknown, missing, near-misses) is code 15.
EMPLOYEES_RANGE_CODES = {
    "0": 0,
    "0 Beschäftigte": 0,
    "1 - 3 Beschäftigte": 1,
    "4 - 6 Beschäftigte": 2,
    "7 - 9 Beschäftigte": 3,
    "10 - 19 Beschäftigte": 4,
    "20 - 49 Beschäftigte": 5,
    "50 - 99 Beschäftigte": 6,
    "100 - 199 Beschäftigte": 7,
    "200 - 499 Beschäftigte": 8,
    "500 - 999 Beschäftigte": 9,
    "1000 - 2499 Beschäftigte": 10,
    "2500 - 4999 Beschäftigte": 11,
    "5000 - 7499 Beschäftigte": 12,
    "7500 - 9999 Beschäftigte": 13,
    "10000 und mehr Beschäftigte": 14,
}
UNKNOWN_EMPLOYEES_RANGE = 15

# Stored labels of the size band codes.
EMPLOYEES_RANGE_LABELS = [
    (0, "0"),
    (1, "1 - 3"),
    (2, "4 - 6"),
    (3, "7 - 9"),
    (4, "10 - 19"),
    (5, "20 - 49"),
    (6, "50 - 99"),
    (7, "100 - 199"),
    (8, "200 - 499"),
    (9, "500 - 999"),
    (10, "1000 - 2499"),
    (11, "2500 - 4999"),
    (12, "5000 - 7499"),
    (13, "7500 - 9999"),
    (14, "10000+"),
    (15, "unbekannt"),
    (99, "falsche Angabe"),
]

CODE_LIST_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("description", T.StringType(), False),
])


def encode_business_type(c: Column) -> Column:
    """Exact label to 0 or 1, everything else to 2."""
    expr = F.lit(OTHER_BUSINESS_TYPE)
    for label, code in BUSINESS_TYPE_CODES.items():
        expr = F.when(c == F.lit(label), F.lit(code)).otherwise(expr)
    return expr.cast("int")


def encode_employees_range(c: Column) -> Column:
    """Exact size label to 0-14, everything else (NULL included) to 15."""
    pairs = []
    for label, code in EMPLOYEES_RANGE_CODES.items():
        pairs += [F.lit(label), F.lit(code)]
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, c),
                      F.lit(UNKNOWN_EMPLOYEES_RANGE)).cast("int")


def lookup_business(spark: SparkSession) -> DataFrame:
    """The business type code list (3 rows)."""
    return spark.createDataFrame(BUSINESS_TYPE_LABELS, CODE_LIST_SCHEMA)


def lookup_employees(spark: SparkSession) -> DataFrame:
    """The size band code list (17 rows)."""
    return spark.createDataFrame(EMPLOYEES_RANGE_LABELS, CODE_LIST_SCHEMA)


def decode(c: Column, labels: list[tuple[int, str]]) -> Column:
    """Label of a code from a fixed code list, as a literal map look-up."""
    pairs = []
    for code, label in labels:
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), c)
