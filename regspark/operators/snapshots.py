"""Monthly register snapshots.

Two kinds exist and differ on purpose:

* the snapshot *as loaded* for month P holds the businesses accepted in P,
  with their attributes as the histories stood right after loading P;
* a *rebuilt* snapshot for date D is derived later from the full tables: it
  also holds businesses absent in D's month but seen before and after, and
  shows their latest age and the current taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import AREA_FIELDS, SNAPSHOT_COLUMNS
from ..session import materialize
from .asof import active_at, as_date, latest_as_of
from .history import industry_history, location_history, size_history, taxonomy_by_period

_POS_FIELDS = ["latitude", "longitude", "postcode"] + AREA_FIELDS


def values_in_force(obs: DataFrame, carry: list[str],
                    histories: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every observation with what the tables hold for its business after that month.

    That is the position, size band and industry of the newest history rows up to
    then, and the business's first type and month.  ``stored`` is the position row
    with its ``created_on``.  The history rows are few beside the observations;
    they are put between these in order of time and carried forward, so an
    observation is shuffled once, with the columns in ``carry`` only.

    ``histories`` may pass the tables ``location``, ``employees`` and ``branch``
    of these observations where they are stored; otherwise they are built here.
    """
    histories = histories or {"location": location_history(obs), "employees": size_history(obs),
                              "branch": industry_history(obs)}
    place = F.struct("created_on", *_POS_FIELDS)
    # within a month its new history rows come before the observation
    events = [obs.select("opendata_id", "period", F.lit(True).alias("seen"), "business_type",
                         *carry)]
    for history, value in ((histories["location"], place.alias("stored")),
                           (histories["employees"], F.col("employees_range").alias("band")),
                           (histories["branch"], F.col("ihk_branch_id").alias("industry"))):
        events.append(history.select("opendata_id", F.col("created_on").alias("period"),
                                     F.lit(False).alias("seen"), value))
    together = events[0]
    for more in events[1:]:
        together = together.unionByName(more, allowMissingColumns=True)
    upto = (Window.partitionBy("opendata_id").orderBy("period", "seen")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return together.select(
        "opendata_id", "period", "seen", *carry,
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("stored", "band", "industry")],
        F.first("business_type", ignorenulls=True).over(upto).alias("first_type"),
        F.min("period").over(upto).alias("first_on")).where("seen").drop("seen")


def taxonomy_as_of(monthly: DataFrame, requests: DataFrame) -> DataFrame:
    """Taxonomy values in force at given (industry, period) pairs.

    ``monthly`` holds per (industry, period) the values reported that month
    (see :func:`taxonomy_by_period`); ``requests`` the (ihk_branch_id, period)
    pairs wanted.  For each field the newest non-NULL value reported on or
    before the period wins.  Both inputs are distinct per (industry, period),
    so the window per industry holds at most two rows per month, however
    many businesses share the industry.
    """
    fields = [c for c in monthly.columns if c not in ("ihk_branch_id", "period")]
    asked = requests.select("ihk_branch_id", "period").distinct() \
        .select("ihk_branch_id", "period",
                *[F.lit(None).cast(monthly.schema[c].dataType).alias(c)
                  for c in fields],
                F.lit(True).alias("_asked"))
    known = monthly.select("ihk_branch_id", "period", *fields,
                           F.lit(False).alias("_asked"))
    upto = (Window.partitionBy("ihk_branch_id").orderBy("period", "_asked")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = known.unionByName(asked).select(
        "ihk_branch_id", "period", "_asked",
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in fields])
    return carried.filter("_asked").drop("_asked")


def load_time_snapshots(obs: DataFrame, histories: dict[str, DataFrame] | None = None
                        ) -> DataFrame:
    """Every month's snapshot as it was when that month was loaded.

    One row per (period, business observed in it): type and created_on from
    the business's first month, age from the month itself, size, position
    and industry from the histories as they stood after the month, nace and
    section from the taxonomy built from months up to that one.
    For ``histories`` see :func:`values_in_force`.
    """
    rows = values_in_force(obs, ["business_age"], histories).select(
        "opendata_id", F.col("first_type").alias("business_type"), "business_age",
        F.col("band").alias("employees_range"),
        *[F.col("stored." + f).alias(f) for f in _POS_FIELDS],
        F.col("industry").alias("ihk_branch_id"),
        F.col("first_on").alias("created_on"), "period")
    # a few values per industry and month: asking for every month spares a look at the rows
    monthly = materialize(taxonomy_by_period(obs, ["nace_id", "branch_top_level_id"]))
    months = obs.select("period").distinct()
    tax = materialize(taxonomy_as_of(
        monthly, monthly.select("ihk_branch_id").distinct().crossJoin(months)))
    return rows.join(tax, ["ihk_branch_id", "period"], "left").select(*SNAPSHOT_COLUMNS)


def month_snapshot(business: DataFrame, employees: DataFrame, branch: DataFrame,
                   location: DataFrame, names: DataFrame, date) -> DataFrame:
    """Rebuild the snapshot for ``date`` from the stored tables.

    Businesses active at the date (first seen on or before, last seen on or
    after) that have a size and a position on or before it; industry and its
    taxonomy joined when present.
    """
    d = as_date(date)
    active = active_at(business, d).select("opendata_id", "business_type", "business_age",
                                           "created_on")
    size = latest_as_of(employees, d).select("opendata_id", "employees_range")
    where = latest_as_of(location, d).select("opendata_id", *_POS_FIELDS)
    industry = latest_as_of(branch, d).select("opendata_id", "ihk_branch_id")
    tax = names.select("ihk_branch_id", "nace_id", "branch_top_level_id")
    return (active.join(size, "opendata_id").join(where, "opendata_id")
            .join(industry, "opendata_id", "left")
            .join(tax, "ihk_branch_id", "left")
            .withColumn("period", d)
            .select(*SNAPSHOT_COLUMNS))


def skipped_relocations(obs: DataFrame) -> DataFrame:
    """Reported moves the location history did not record.

    An observation whose position differs from the stored position in force
    while no position was stored in its month: one of its coordinates had
    been stored before.
    """
    steps = values_in_force(obs, ["latitude", "longitude"])
    moved = ((F.col("latitude") != F.col("stored.latitude"))
             | (F.col("longitude") != F.col("stored.longitude")))
    return steps.filter(moved).select(
        "opendata_id", "period", "latitude", "longitude",
        F.col("stored.latitude").alias("prev_latitude"),
        F.col("stored.longitude").alias("prev_longitude"))
