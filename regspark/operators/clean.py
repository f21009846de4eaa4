"""Cleaning extract lines into observations and quarantining the rest.

``annotate_lines`` adds the cleaned, typed value of every field and the first
reject reason that applies to the line itself.  ``clean_lines`` also marks the
one line that is kept per business and period.  ``observations`` are the kept
lines and ``rejected`` all others, so both together always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.codes import encode_business_type, encode_employees_range
from ..schemas import EXTRACT_FIELDS, OBS_COLUMNS, RAW_COLUMNS
from ..session import materialize

EXPECTED_FIELDS = 18
#: Lines that one task cleans, sorts and compares at a time.
LINES_PER_TASK = 100_000
#: Business months with several lines that every executor can hold a list of.
MOST_LISTED = 4_000_000
INT_CODE_FIELDS = ["ihk_branch_id", "nace_id", "branch_top_level_id"]
TEXT_FIELDS = ["bezirk", "ortsteil", "prognoseraum", "bezirksregion", "planungsraum",
               "ihk_branch_desc", "nace_desc", "branch_top_level_desc"]

# Reject reasons, in the order they are tested; the first that applies wins.
REASONS = ["malformed", "bad_coordinate", "missing_id", "bad_number", "bad_postcode",
           "duplicate_id"]

_CLEAN_PREFIX = "c_"


def _c(name: str) -> str:
    return _CLEAN_PREFIX + name


NUMERIC_FIELDS = ["opendata_id", "business_age", "latitude", "longitude", "postcode",
                  *INT_CODE_FIELDS]


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add cleaned columns (``c_<field>``) and the line-level reject reason.

    ``reason`` is NULL for a line that can be loaded; duplicates are decided
    later, across lines.  Every projection copies its whole row, so there are
    only two: cleaned texts, then all that is derived from them.  Within one, an
    expression that occurs several times is evaluated once.
    """
    texts = lines.select("*", *[C.clean_text(F.col(f)).alias("t_" + f) for f in EXTRACT_FIELDS])
    t = {f: F.col("t_" + f) for f in EXTRACT_FIELDS}
    n = {f: C.numeric_text(t[f]) for f in NUMERIC_FIELDS}
    lat, lon = C.to_double(n["latitude"]), C.to_double(n["longitude"])
    typed = {
        "opendata_id": C.to_id(n["opendata_id"]),
        "business_type": encode_business_type(t["business_type"]),
        "business_age": C.clean_age(F.col("business_age"), n["business_age"]),
        "employees_range": encode_employees_range(t["employees_range"]),
        "latitude": C.round_coordinate(lat),
        "longitude": C.round_coordinate(lon),
        "postcode": C.to_int(n["postcode"]),
        **{f: C.to_int(n[f]) for f in INT_CODE_FIELDS},
        **{f: t[f] for f in TEXT_FIELDS},
    }

    def unreadable(field):
        return t[field].isNotNull() & typed[field].isNull()

    age_unreadable = ((F.col("business_age") != F.lit(C.CAPPED_AGE_TEXT))
                      & unreadable("business_age"))
    bad_coordinate = (lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)
                      | typed["latitude"].isNull() | typed["longitude"].isNull())
    bad_number = (unreadable("opendata_id") | age_unreadable
                  | unreadable("ihk_branch_id") | unreadable("nace_id")
                  | unreadable("branch_top_level_id"))
    reason = (F.when(F.coalesce(F.col("n_fields") != EXPECTED_FIELDS, F.lit(True)), "malformed")
              .when(bad_coordinate, "bad_coordinate")
              .when(t["opendata_id"].isNull(), "missing_id")
              .when(bad_number, "bad_number")
              .when(typed["postcode"].isNull(), "bad_postcode"))
    return texts.select(*lines.columns, *[typed[f].alias(_c(f)) for f in OBS_FIELDS_NO_PERIOD],
                        reason.alias("reason"))


OBS_FIELDS_NO_PERIOD = [c for c in OBS_COLUMNS if c != "period"]


def with_business(lines: DataFrame) -> DataFrame:
    """Add ``business``, the cleaned id.

    A line without a readable one has a value of its own, so such lines spread
    over all tasks.
    """
    number = C.numeric_text(C.clean_text(F.col("opendata_id")))
    own = F.concat(F.lit("line "), F.xxhash64("line_id").cast("string"))
    return lines.withColumn("business", F.coalesce(C.to_id(number), own))


def gather_by_business(lines: DataFrame) -> DataFrame:
    """Bring all lines of a ``business`` together, before they are cleaned.

    Raw lines are the smallest form to shuffle, and their cleaning then spreads
    evenly, however few files the lines were read from.  The number of tasks
    follows from the number of lines, so a task's memory stays the same however
    large the archive is.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, _tasks_for(lines.count()))
    return with_business(lines).repartition(tasks, "business")


def _tasks_for(n_lines: int) -> int:
    return -(-n_lines // LINES_PER_TASK)


def clean_lines(lines: DataFrame, for_rejects: bool = True) -> DataFrame:
    """Annotated lines with ``kept`` (see :func:`annotate_lines` and :func:`mark_kept`).

    Lines that are read by few tasks are gathered by business.  The many lines of
    a large archive are cleaned where they are read: only hashes of their
    business and month are shuffled, to find the few lines that must be compared.
    """
    beaten = _beaten_lines(lines)
    if beaten is None:
        return mark_kept(annotate_lines(gather_by_business(lines)), for_rejects)
    # one expression over both sides: no part of it can move below the join,
    # where the cleaning expressions would be evaluated a second time
    kept = F.coalesce("beaten.kept", F.col("reason").isNull())
    return (annotate_lines(lines).alias("all")
            .join(F.broadcast(beaten).alias("beaten"), "line_id", "left")
            .select("all.*", F.col(_c("opendata_id")).alias("business"), kept.alias("kept")))


def _beaten_lines(lines: DataFrame) -> DataFrame | None:
    """Loadable lines that another one of their business and month is kept for.

    None where gathering all lines is better: few tasks read most of them, or
    too many business months have several lines.
    """
    read = (lines.groupBy(F.spark_partition_id().alias("task")).count()
            .agg(F.sum("count").alias("all"), F.max("count").alias("most")).first())
    slots = lines.sparkSession.sparkContext.defaultParallelism
    if not read["all"] or read["most"] * slots > 2 * read["all"]:
        return None
    months = with_business(lines).withColumn("month", F.xxhash64("business", "period"))
    shared = materialize(months.select("month").repartition(_tasks_for(read["all"]), "month")
                         .groupBy("month").count().where("count > 1").select("month"))
    if shared.count() > MOST_LISTED:
        return None
    rivals = (months.join(F.broadcast(shared), "month", "left_semi").drop("month")
              .repartition("business"))
    return materialize(mark_kept(annotate_lines(rivals)).where("not kept and reason is null")
                       .select("line_id", "kept"))


def mark_kept(annotated: DataFrame, for_rejects: bool = True) -> DataFrame:
    """Add ``kept``: whether a line is its business's observation for the period.

    Among loadable lines sharing a cleaned id and period the first in
    ascending order of the cleaned columns (NULLs last) is kept; the raw cells
    and the line identity only break exact ties, so the choice is
    deterministic.  They tell which line is rejected but not what is observed:
    without ``for_rejects`` they are left out and need not be sorted.
    """
    cleaned = [_c(c) for c in OBS_COLUMNS if c not in ("opendata_id", "period")]
    ties = ["file_id"] + EXTRACT_FIELDS + ["n_fields"] if for_rejects else []
    # loadable lines first; the reason is only tested after the window, so
    # the optimizer never copies the cleaning expressions into a filter
    order = ([F.col("reason").isNotNull()]
             + [F.col(c).asc_nulls_last() for c in cleaned + ties]
             + ([F.col("line_id.file"), F.col("line_id.row")] if for_rejects else []))
    # ids and periods start alike: a hash in front settles most comparisons
    hashed = annotated.withColumn("_group", F.xxhash64("business", "period"))
    first = Window.partitionBy("_group", "business", "period").orderBy(*order)
    return (hashed.withColumn("_rank", F.row_number().over(first))
            .withColumn("kept", (F.col("_rank") == 1) & F.col("reason").isNull())
            .drop("_rank", "_group"))


def without_kept_cells(marked: DataFrame) -> DataFrame:
    """Marked lines as they are stored: raw cells are only wanted of lines not kept."""
    return marked.withColumns({c: F.when(~F.col("kept"), F.col(c)) for c in EXTRACT_FIELDS})


def observations(marked: DataFrame) -> DataFrame:
    """The kept lines, one per (cleaned id, period), as typed observations."""
    names = {"period": "period", "opendata_id": "business"}
    return marked.filter("kept").select(*[F.col(names.get(c, _c(c))).alias(c)
                                          for c in OBS_COLUMNS])


def rejected(marked: DataFrame) -> DataFrame:
    """The lines that are not kept, as delivered.

    Without a reason of its own a line is rejected as ``duplicate_id``.
    """
    return marked.filter("not kept").select(
        *RAW_COLUMNS, F.coalesce(F.col("reason"), F.lit("duplicate_id")).alias("reason"))


def duplicate_report(annotated: DataFrame) -> DataFrame:
    """Businesses on two or more loadable lines of one month's file.

    ``distinct_lines`` counts distinct raw lines (all eighteen cells),
    ``conflicting`` tells whether the cleaned values differ.  Lines are counted
    first, as only the few that share a business and month need comparing.
    """
    raw = F.struct(*[F.col(c) for c in EXTRACT_FIELDS])
    cleaned = F.struct(*[F.col(_c(c)) for c in OBS_FIELDS_NO_PERIOD])
    loadable = F.count(F.when(F.col("reason").isNull(), 1))
    same = Window.partitionBy("business", "period")
    return (annotated.withColumn("lines", loadable.over(same))
            .filter((F.col("lines") >= 2) & F.col("reason").isNull())
            .groupBy("period", F.col("business").alias("opendata_id"))
            .agg(F.first("lines").alias("lines"),
                 F.countDistinct(raw).alias("distinct_lines"),
                 F.countDistinct(cleaned).alias("cleaned_variants"))
            .select("period", "opendata_id", "lines", "distinct_lines",
                    (F.col("cleaned_variants") > 1).alias("conflicting")))
