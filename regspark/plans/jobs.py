"""Runnable jobs: each takes a Spark session and a data folder.

The data folder holds the delivered extracts (``extract_files``,
``extract_rows``), the map client's request log (``location_lookups``) and
table backups (``dump_business``, ``dump_branch``) as Parquet.  Every job
reads those tables and returns a DataFrame; jobs that write tables (loads,
backfills, exports, database delivery, streams) put them in a fresh folder
below the session's ``spark.checkpoint.dir``.

Jobs with a date parameter use the latest month with accepted rows unless a
date is given; other parameters default to values derived from the data as
documented per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import areas, asof, changes, components, lookups, spatial, vintages
from ..session import fresh_work_dir, materialize, session_time_zone
from ..sources import extracts
from ..sources.store import RegisterStore
from . import reports
from .register import RegisterBuild


def _build(spark: SparkSession, data_dir: str, materialize_obs: bool = True) -> RegisterBuild:
    return RegisterBuild.from_dir(spark, data_dir, materialize_obs)


def latest_period(build: RegisterBuild):
    """The newest month with accepted rows (one scalar)."""
    return reports.period_bounds(build.obs)[1]


def _rebuilt(build: RegisterBuild, date=None) -> DataFrame:
    return build.month_snapshot(date or latest_period(build))


# ------------------------------------------------------------------ extracts and cleaning

def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line, superseded files included, stamped with file and period."""
    return extracts.raw_extract_lines(extracts.read_extract_files(spark, data_dir),
                                      extracts.read_table(spark, data_dir, "extract_rows"),
                                      session_time_zone(spark))


def check_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and size checks per delivered file, before loading."""
    from ..sources.headers import check_headers
    return check_headers(extracts.read_extract_files(spark, data_dir),
                         extracts.read_table(spark, data_dir, "extract_rows"),
                         session_time_zone(spark))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every delivered file: missing, distinct and most common values."""
    from ..sources.profile import profile_columns
    return profile_columns(extracts.read_extract_files(spark, data_dir),
                           extracts.read_table(spark, data_dir, "extract_rows"))


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned observations: one per business and month."""
    return _build(spark, data_dir, materialize_obs=False).obs


def _rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines; the lines are cleaned once and stored for both of their uses."""
    build = _build(spark, data_dir, materialize_obs=False)
    build.materialize_lines = True
    return build.rejects


def reject_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines that cannot be loaded, each with the first reason that applies.

    They are written to the ``rejects`` table of a store, one partition per
    month, and returned as written.
    """
    store = RegisterStore(spark, root or fresh_work_dir(spark, "rejects"))
    store.write_table(_rejects(spark, data_dir), "rejects", "period")
    return store.read("rejects", S.REJECT_SCHEMA, "period").select(*S.REJECT_COLUMNS)


def reject_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per delivered file and reason."""
    return (_rejects(spark, data_dir).groupBy("file_id", "period", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses on more than one line of a month's file: repeats or conflicts."""
    from ..operators import clean
    lines = _build(spark, data_dir, materialize_obs=False).lines
    return clean.duplicate_report(clean.annotate_lines(clean.gather_by_business(lines)))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed positions and postcodes for quarantined lines, from other months."""
    build = RegisterBuild.from_dir(spark, data_dir)
    build.materialize_lines = True
    return changes.recover_rejected_lines(build.annotated, build.obs)


# ------------------------------------------------------------------ register tables

def register_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business table."""
    return _build(spark, data_dir, materialize_obs=False).business


def size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First month of each size band per business."""
    return _build(spark, data_dir, materialize_obs=False).employees


def industry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sightings of industries; a missing first industry blocks the rest."""
    return _build(spark, data_dir, materialize_obs=False).branch


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored positions: both coordinates new for the business."""
    return _build(spark, data_dir, materialize_obs=False).location


def taxonomy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per industry code with its newest labels and parent classes."""
    return _build(spark, data_dir, materialize_obs=False).branch_names


def taxonomy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy entries offered as filters: NACE class present and not 0."""
    names = _build(spark, data_dir, materialize_obs=False).branch_names
    return names.filter(F.col("nace_id").isNotNull() & (F.col("nace_id") != 0))


def active_businesses_at(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Businesses first seen on or before the date and last seen on or after it."""
    build = _build(spark, data_dir)
    return asof.active_at(build.business, date or latest_period(build))


def size_as_of(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Each business's newest size row on or before the date."""
    build = _build(spark, data_dir)
    return asof.latest_as_of(build.employees, date or latest_period(build))


def industry_as_of(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Each business's newest industry row on or before the date."""
    build = _build(spark, data_dir)
    return asof.latest_as_of(build.branch, date or latest_period(build))


def location_as_of(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Each business's newest position row on or before the date."""
    build = _build(spark, data_dir)
    return asof.latest_as_of(build.location, date or latest_period(build))


# ------------------------------------------------------------------ snapshots

def month_snapshot(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """The snapshot for a month rebuilt from the full tables (flagship)."""
    return _rebuilt(_build(spark, data_dir), date)


def load_time_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's snapshot as it was when the month was loaded."""
    return _build(spark, data_dir).load_time_snapshots


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the monthly snapshots in the client's order."""
    return reports.list_snapshots(_build(spark, data_dir, False).obs)


def business_timeline(spark: SparkSession, data_dir: str, opendata_id: str | None = None
                      ) -> DataFrame:
    """One business's monthly record as loaded.

    Without an id, the business observed in the most months (smallest id on
    a tie) is shown.
    """
    build = _build(spark, data_dir)
    if opendata_id is None:
        opendata_id = (build.obs.groupBy("opendata_id").agg(F.count(F.lit(1)).alias("n"))
                       .orderBy(F.col("n").desc(), "opendata_id").first()[0])
    return reports.business_timeline(build.load_time_snapshots, opendata_id)


def snapshot_month_diff(spark: SparkSession, data_dir: str, p1=None, p2=None) -> DataFrame:
    """Entered, left and changed businesses between two months as loaded
    (by default the last two months with accepted rows)."""
    build = _build(spark, data_dir)
    if p1 is None or p2 is None:
        months = [r[0] for r in build.obs.select("period").distinct()
                  .orderBy(F.col("period").desc()).limit(2).collect()]
        p2, p1 = months[0], months[-1]
    return reports.snapshot_month_diff(build.load_time_snapshots, p1, p2)


def snapshot_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses a rebuilt month holds that the month as loaded did not."""
    build = _build(spark, data_dir)
    return reports.snapshot_rebuild_drift(build.obs, build.business)


# ------------------------------------------------------------------ reports as loaded

def district_industry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_industry_counts(_build(spark, data_dir).load_time_snapshots)


def size_mix_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_mix_by_district(_build(spark, data_dir).load_time_snapshots)


def register_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.register_size_trend(_build(spark, data_dir).load_time_snapshots)


def unknown_size_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_size_share(_build(spark, data_dir).load_time_snapshots)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.density_grid(_build(spark, data_dir).load_time_snapshots)


def district_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.district_growth_yoy(_build(spark, data_dir).load_time_snapshots)


def entries_exits_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.entries_exits_by_section(build.load_time_snapshots, build.business)


def entries_by_planning_area(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.entries_by_planning_area(build.load_time_snapshots,
                                            reports.period_bounds(build.obs)[0])


# ------------------------------------------------------------------ rebuilt-month reports

def industry_rollup_counts(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.industry_rollup_counts(_rebuilt(_build(spark, data_dir), date))


def district_size_type_cube(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.district_size_type_cube(_rebuilt(_build(spark, data_dir), date))


def top_industries_by_district(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.top_industries_by_district(_rebuilt(_build(spark, data_dir), date))


def age_stats_by_section(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.age_stats_by_section(_rebuilt(_build(spark, data_dir), date))


def approx_age_quantiles(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.approx_age_quantiles(_rebuilt(_build(spark, data_dir), date))


def colocated_addresses(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.colocated_addresses(_rebuilt(_build(spark, data_dir), date))


def postcode_counts(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    return reports.postcode_counts(_rebuilt(_build(spark, data_dir), date))


def unused_taxonomy_entries(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.unused_taxonomy_entries(build.branch_names, _rebuilt(build, date))


def stratified_snapshot_sample(spark: SparkSession, data_dir: str, date=None,
                               fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return reports.stratified_snapshot_sample(_rebuilt(_build(spark, data_dir), date),
                                              fraction, seed)


# ------------------------------------------------------------------ observation reports

def size_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.size_band_transitions(_build(spark, data_dir, False).obs)


def type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.type_changes(_build(spark, data_dir, False).obs)


def business_age_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_age_anomalies(_build(spark, data_dir, False).obs)


def approx_distinct_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_by_district(_build(spark, data_dir, False).obs)


def approx_top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_top_industries(_build(spark, data_dir).obs)


def active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_spells(_build(spark, data_dir, False).obs)


def taxonomy_label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxonomy_label_revisions(_build(spark, data_dir, False).obs)


def taxonomy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxonomy_conflicts(_build(spark, data_dir, False).obs)


def postcode_district_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.postcode_district_conflicts(_build(spark, data_dir, False).obs)


def area_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.area_hierarchy_conflicts(_build(spark, data_dir, False).obs)


def monthly_register_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.monthly_register_counts(build.obs, build.business)


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.cohort_survival(build.obs, build.business)


def survival_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.survival_by_section(build.obs, build.business, build.load_time_snapshots)


def skipped_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.snapshots import skipped_relocations as skipped
    return skipped(_build(spark, data_dir).obs)


# ------------------------------------------------------------------ history reports

def relocations_between_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.relocations_between_districts(_build(spark, data_dir).location)


def industry_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.industry_switches(build.branch, build.branch_names)


def business_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business's change history, with returns to earlier values."""
    return changes.business_versions(_build(spark, data_dir, False).obs)


def business_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New businesses with the one that last left their address and trade."""
    return changes.business_successions(_build(spark, data_dir).load_time_snapshots)


def tenure_at_location(spark: SparkSession, data_dir: str) -> DataFrame:
    build = _build(spark, data_dir)
    return reports.tenure_at_location(build.location, build.business)


def co_location_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return components.co_location_components(_build(spark, data_dir).location)


def nearest_competitor(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Nearest other business of the same industry in a rebuilt month."""
    return spatial.nearest_competitor(materialize(_rebuilt(_build(spark, data_dir), date)))


def business_clusters(spark: SparkSession, data_dir: str, date=None, radius_m: float = 100.0
                      ) -> DataFrame:
    """Clusters of near businesses of one section in a rebuilt month."""
    return spatial.business_clusters(materialize(_rebuilt(_build(spark, data_dir), date)),
                                     radius_m)


def industry_colocation(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Industries that share addresses in a rebuilt month, compared with chance."""
    return spatial.industry_colocation(_rebuilt(_build(spark, data_dir), date))


# ------------------------------------------------------------------ look-ups

def _lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.read_table(spark, data_dir, "location_lookups")


def businesses_at_coordinate(spark: SparkSession, data_dir: str, lat: float | None = None,
                             lon: float | None = None) -> DataFrame:
    """Businesses ever stored at a coordinate.

    Without a coordinate, the position stored for the most businesses
    (smallest latitude, then longitude, on a tie) is looked up.
    """
    b = _build(spark, data_dir)
    if lat is None or lon is None:
        top = (b.location.groupBy("latitude", "longitude")
               .agg(F.countDistinct("opendata_id").alias("n"))
               .orderBy(F.col("n").desc(), "latitude", "longitude").first())
        lat, lon = float(top["latitude"]), float(top["longitude"])
    return lookups.businesses_at(b.location, b.business, b.employees, b.branch,
                                 b.branch_names, lat, lon)


def batch_coordinate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    return lookups.batch_coordinate_lookups(_lookups(spark, data_dir), b.location, b.business,
                                            b.employees, b.branch, b.branch_names)


def businesses_within_radius(spark: SparkSession, data_dir: str, date=None,
                             radius_m: float = 100.0) -> DataFrame:
    b = _build(spark, data_dir)
    return lookups.businesses_within_radius(_lookups(spark, data_dir), _rebuilt(b, date),
                                            radius_m)


def lookup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookup_hotspots(_lookups(spark, data_dir), _build(spark, data_dir).location)


def lookup_hits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _build(spark, data_dir)
    points = lookups.answered_points(b.location, b.business, b.employees, b.branch,
                                     b.branch_names)
    return lookups.lookup_hits_daily(_lookups(spark, data_dir), points, session_time_zone(spark))


# ------------------------------------------------------------------ backups

def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry-history rows of a backup whose business is missing from it."""
    business = extracts.read_table(spark, data_dir, "dump_business")
    branch = extracts.read_table(spark, data_dir, "dump_branch")
    known = business.select("opendata_id").filter(F.col("opendata_id").isNotNull())
    return (branch.filter(F.col("opendata_id").isNotNull())
            .join(known, "opendata_id", "left_anti")
            .select("key", "opendata_id", "created_on", "ihk_branch_id"))


# ------------------------------------------------------------------ predictions

def exit_prediction(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Probability that each business of the newest month is gone next month."""
    from . import models
    build = _build(spark, data_dir)
    return models.exit_prediction(build.obs, build.load_time_snapshots, month)


def size_band_imputation(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Likely size band of businesses whose band is unknown in a rebuilt month."""
    from . import models
    return models.size_band_imputation(_rebuilt(_build(spark, data_dir), date))


def lookup_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28
                           ) -> DataFrame:
    """Daily map requests per district for the weeks after the log ends."""
    from . import models
    build = _build(spark, data_dir)
    requests = models.request_districts(_lookups(spark, data_dir), build.location,
                                        session_time_zone(spark))
    return models.lookup_demand_forecast(requests, horizon_days)


def business_table_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the business table as files arrived, to reproduce published figures."""
    build = _build(spark, data_dir, materialize_obs=False)
    return vintages.business_vintages(build.delivered,
                                      vintages.file_validity(build.files_with_periods))


# ------------------------------------------------------------------ districts and sites

def district_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses entering, leaving and changing districts, per month."""
    build = _build(spark, data_dir)
    return reports.district_churn(build.load_time_snapshots, *reports.period_bounds(build.obs))


def snapshot_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement of each month's snapshot with that month's extract, per column."""
    build = _build(spark, data_dir)
    return reports.snapshot_accuracy(build.load_time_snapshots, build.obs)


def area_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of the city's areas with spellings and extents, for a map's filter."""
    return areas.area_gazetteer(_build(spark, data_dir, materialize_obs=False).obs)


def site_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that stood empty between occupants or stand empty now."""
    build = _build(spark, data_dir)
    return areas.site_vacancies(build.location, build.business, latest_period(build))


def lookup_interest_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which industry sections map users look up, beside how common they are."""
    build = _build(spark, data_dir)
    return lookups.lookup_interest_by_section(_lookups(spark, data_dir), build.files_with_periods,
                                              materialize(build.load_time_snapshots))
