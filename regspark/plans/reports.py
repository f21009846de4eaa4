"""Reports over the register tables.

Every function takes DataFrames (observations, history tables, snapshots)
and returns a DataFrame; nothing is collected except where a scalar
parameter is derived.  NULL text values form groups of their own and text is
compared exactly (case, spacing and Unicode form), which is what Spark's
grouping does by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SNAPSHOT_COLUMNS, TAXONOMY_VALUE_FIELDS


def _month_index(c):
    """Months since year 0, so calendar-month differences are plain subtraction."""
    return F.year(c) * 12 + F.month(c) - 1


def period_bounds(obs: DataFrame):
    """(first, last) month with accepted rows: one small aggregation, two scalars."""
    row = obs.agg(F.min("period"), F.max("period")).first()
    return row[0], row[1]


def _next_by(df: DataFrame, key: str, time: str, cols: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each column: its value on the key's next row by time."""
    w = Window.partitionBy(key).orderBy(time)
    return df.select("*", *[F.lead(c).over(w).alias("next_" + c) for c in cols])


# ---------------------------------------------------------------- snapshots as loaded

def district_industry_counts(snapshots: DataFrame) -> DataFrame:
    """Businesses per month, district and industry section."""
    return (snapshots.groupBy("period", "bezirk", "branch_top_level_id")
            .agg(F.count(F.lit(1)).alias("businesses")))


def size_mix_by_district(snapshots: DataFrame) -> DataFrame:
    """Size-band mix of each district per month, with its share."""
    counts = (snapshots.groupBy("period", "bezirk", "employees_range")
              .agg(F.count(F.lit(1)).alias("businesses")))
    district = Window.partitionBy("period", "bezirk")
    return counts.withColumn(
        "share", F.col("businesses") / F.sum("businesses").over(district))


def register_size_trend(snapshots: DataFrame) -> DataFrame:
    """Businesses per month and size band as loaded, with the change from
    the previous month with rows (NULL in the first).  A band that has become
    empty since that month has a row with 0 businesses."""
    counts = snapshots.groupBy("period", "employees_range") \
        .agg(F.count(F.lit(1)).alias("businesses"))
    # one row per month, so the global window is tiny
    order = Window.orderBy("period")
    months = snapshots.select("period").distinct().select(
        "period", F.lead("period").over(order).alias("next_period"),
        F.lag("period").over(order).isNull().alias("is_first"))
    earlier = (counts.join(months.where("next_period is not null"), "period")
               .select(F.col("next_period").alias("period"), "employees_range",
                       F.lit(0).alias("businesses"), F.col("businesses").alias("before")))
    return (counts.withColumn("before", F.lit(0)).unionByName(earlier)
            .groupBy("period", "employees_range")
            .agg(F.sum("businesses").alias("businesses"), F.sum("before").alias("before"))
            .join(months, "period")
            .select("period", "employees_range", "businesses",
                    F.when(~F.col("is_first"), F.col("businesses") - F.col("before"))
                    .alias("change")))


def unknown_size_share(snapshots: DataFrame) -> DataFrame:
    """Businesses per month with an unknown size band (code 15)."""
    return (snapshots.groupBy("period")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("employees_range") == 15, 1)).alias("unknown"))
            .withColumn("share", F.col("unknown") / F.col("businesses")))


def density_grid(snapshots: DataFrame) -> DataFrame:
    """Businesses per grid cell of 1/100 degree, computed on the exact decimals."""
    return (snapshots
            .select("period",
                    F.floor(F.col("latitude") * 100).cast("int").alias("lat_cell"),
                    F.floor(F.col("longitude") * 100).cast("int").alias("lon_cell"))
            .groupBy("period", "lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("businesses")))


def district_growth_yoy(snapshots: DataFrame) -> DataFrame:
    """Each district's count against the same month a year earlier."""
    counts = snapshots.groupBy("period", "bezirk").agg(F.count(F.lit(1)).alias("businesses"))
    earlier = counts.select(F.add_months("period", 12).alias("period"),
                            F.col("bezirk").alias("bezirk_before"),
                            F.col("businesses").alias("year_before"))
    joined = counts.join(
        earlier,
        (counts["period"] == earlier["period"])
        & counts["bezirk"].eqNullSafe(earlier["bezirk_before"]),
        "left")
    return joined.select(
        counts["period"], counts["bezirk"], counts["businesses"], F.col("year_before"),
        ((counts["businesses"] - F.col("year_before")) / F.col("year_before")).alias("growth"))


def entries_exits_by_section(snapshots: DataFrame, business: DataFrame) -> DataFrame:
    """Businesses first and last seen per month and industry section."""
    rows = snapshots.join(business.select("opendata_id", "updated_on"), "opendata_id")
    return (rows.groupBy("period", "branch_top_level_id")
            .agg(F.count(F.when(F.col("created_on") == F.col("period"), 1)).alias("entries"),
                 F.count(F.when(F.col("updated_on") == F.col("period"), 1)).alias("exits"))
            .filter((F.col("entries") > 0) | (F.col("exits") > 0)))


def entries_by_planning_area(snapshots: DataFrame, first) -> DataFrame:
    """New businesses per year, district and planning area.

    ``first``, the first month with accepted rows, is left out: everything is
    new there.
    """
    new = snapshots.filter((F.col("period") == F.col("created_on"))
                           & (F.col("period") != F.lit(first)))
    return (new
            .groupBy(F.year("created_on").alias("year"), "bezirk", "planungsraum")
            .agg(F.count(F.lit(1)).alias("entries")))


def list_snapshots(obs: DataFrame) -> DataFrame:
    """Snapshot names ``state_MM_YYYY`` in text order (month before year).

    A month has a snapshot when it has accepted observations, so their periods
    are enough.
    """
    return (obs.select("period").distinct()
            .select(F.concat(F.lit("state_"), F.date_format("period", "MM_yyyy"))
                    .alias("tablename"))
            .orderBy("tablename"))


def business_timeline(snapshots: DataFrame, opendata_id: str) -> DataFrame:
    """One business's monthly record as loaded."""
    return snapshots.filter(F.col("opendata_id") == F.lit(opendata_id))


def snapshot_month_diff(snapshots: DataFrame, p1, p2) -> DataFrame:
    """Businesses that entered, left or changed size, position or industry."""
    compared = ["employees_range", "latitude", "longitude", "ihk_branch_id"]
    a = snapshots.filter(F.col("period") == F.lit(p1)).select(
        "opendata_id", *[F.col(c).alias("a_" + c) for c in compared], F.lit(True).alias("in_a"))
    b = snapshots.filter(F.col("period") == F.lit(p2)).select(
        "opendata_id", *[F.col(c).alias("b_" + c) for c in compared], F.lit(True).alias("in_b"))
    both = a.join(b, "opendata_id", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col("a_" + c).eqNullSafe(F.col("b_" + c)), F.lit(c))
                  for c in sorted(compared)]),
        lambda x: x.isNotNull())
    change = (F.when(F.col("in_a").isNull(), "entered")
              .when(F.col("in_b").isNull(), "left")
              .when(F.size(differing) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (both.select("opendata_id", change.alias("change"),
                        F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), differing)
                        .otherwise(empty).alias("changed_columns"))
            .filter(F.col("change").isNotNull()))


def district_churn(snapshots: DataFrame, first, last) -> DataFrame:
    """Businesses that entered, left or changed each district, per month.

    The archive begins with month ``first`` and ends with ``last``, so nobody
    enters in the one or leaves in the other.  A return after an absence is
    neither; a move counts in the month in which the new district shows.
    """
    seen = Window.partitionBy("opendata_id").orderBy("period")
    steps = snapshots.select("period", "bezirk", F.lag("period").over(seen).alias("before"),
                             F.lag("bezirk").over(seen).alias("old_bezirk"),
                             F.lead("period").over(seen).alias("after"))
    known = F.col("before").isNotNull()
    moved = known & ~F.col("bezirk").eqNullSafe(F.col("old_bezirk"))
    kinds = {"entered": (~known & (F.col("period") != F.lit(first)), "bezirk"),
             "departed": (F.col("after").isNull() & (F.col("period") != F.lit(last)), "bezirk"),
             "moved_in": (moved, "bezirk"), "moved_out": (moved, "old_bezirk")}
    events = F.array_compact(F.array(*(
        F.when(applies, F.struct(F.lit(kind).alias("kind"), F.col(district).alias("bezirk")))
        for kind, (applies, district) in kinds.items())))
    return (steps.select("period", F.inline(events)).groupBy("period", "bezirk")
            .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds)))


def snapshot_accuracy(snapshots: DataFrame, obs: DataFrame) -> DataFrame:
    """How often each column of a month's snapshot differs from that month's extract.

    The snapshot shows what the histories held, which keep first sightings only.
    """
    columns = [c for c in SNAPSHOT_COLUMNS if c not in ("opendata_id", "created_on", "period")]
    reported = obs.select("opendata_id", "period", F.struct(*columns).alias("reported"))
    both = snapshots.join(reported, ["opendata_id", "period"])

    def counts(name: str):
        shown, given = F.col(name), F.col(f"reported.{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(shown.eqNullSafe(given)).alias("same"),
            F.count_if(shown != given).alias("different"),
            F.count_if(shown.isNull() & given.isNotNull()).alias("missing_in_snapshot"),
            F.count_if(shown.isNotNull() & given.isNull()).alias("missing_in_extract"))

    return (both.groupBy("period").agg(F.array(*map(counts, columns)).alias("compared"))
            .select("period", F.inline("compared")))


# ---------------------------------------------------------------- rebuilt month

def industry_rollup_counts(snapshot: DataFrame) -> DataFrame:
    """Counts along section > class > industry with every subtotal."""
    levels = F.create_map(F.lit(0), F.lit("ihk"), F.lit(1), F.lit("nace"),
                          F.lit(3), F.lit("section"), F.lit(7), F.lit("all"))
    return (snapshot.rollup("branch_top_level_id", "nace_id", "ihk_branch_id")
            .agg(F.count(F.lit(1)).alias("businesses"), F.grouping_id().alias("_g"))
            .select(F.element_at(levels, F.col("_g").cast("int")).alias("level"),
                    "branch_top_level_id", "nace_id", "ihk_branch_id", "businesses"))


def district_size_type_cube(snapshot: DataFrame) -> DataFrame:
    """Cross-tabulation with every subtotal; ``rolled`` is the grouping id
    (4 district, 2 size band, 1 business type)."""
    return (snapshot.cube("bezirk", "employees_range", "business_type")
            .agg(F.grouping_id().cast("int").alias("rolled"),
                 F.count(F.lit(1)).alias("businesses"))
            .select("rolled", "bezirk", "employees_range", "business_type", "businesses"))


def top_industries_by_district(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common industries per district (ties: smaller code)."""
    counts = (snapshot.filter(F.col("ihk_branch_id").isNotNull())
              .groupBy("bezirk", "ihk_branch_id").agg(F.count(F.lit(1)).alias("businesses")))
    w = Window.partitionBy("bezirk").orderBy(F.col("businesses").desc(), "ihk_branch_id")
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("bezirk", "rank", "ihk_branch_id", "businesses"))


def age_stats_by_section(snapshot: DataFrame) -> DataFrame:
    """Age summary per industry section.

    The median is taken from an age histogram (ages are small integers), so
    no group's values are ever gathered in one place.
    """
    base = (snapshot.groupBy("branch_top_level_id")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count("business_age").alias("with_age"),
                 F.avg("business_age").alias("mean_age"),
                 F.min("business_age").alias("min_age"),
                 F.max("business_age").alias("max_age")))
    hist = (snapshot.filter(F.col("business_age").isNotNull())
            .groupBy("branch_top_level_id", "business_age").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("branch_top_level_id").orderBy("business_age")
    cum = hist.select("branch_top_level_id", "business_age",
                      F.sum("n").over(w).alias("upto"),
                      F.sum("n").over(Window.partitionBy("branch_top_level_id")).alias("total"))
    median = (cum.filter(F.col("upto") * 2 >= F.col("total"))
              .groupBy("branch_top_level_id")
              .agg(F.min("business_age").alias("median_age")))
    return (base.join(median, base["branch_top_level_id"].eqNullSafe(
                median["branch_top_level_id"]), "left")
            .select(base["branch_top_level_id"], "businesses", "with_age", "mean_age",
                    "median_age", "min_age", "max_age"))


def approx_age_quantiles(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of age per section, from mergeable sketches."""
    aged = snapshot.filter(F.col("business_age").isNotNull())
    q = F.percentile_approx("business_age", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (aged.groupBy("branch_top_level_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("branch_top_level_id", "n",
                    *[F.col("q")[i].cast("int").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def colocated_addresses(snapshot: DataFrame) -> DataFrame:
    """Exact positions held by two or more businesses."""
    return (snapshot.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.countDistinct("branch_top_level_id").alias("sections"))
            .filter(F.col("businesses") >= 2))


def postcode_counts(snapshot: DataFrame) -> DataFrame:
    """Businesses per postcode, split by registered and small traders."""
    return (snapshot.groupBy("postcode")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("business_type") == 1, 1)).alias("registered"),
                 F.count(F.when(F.col("business_type") == 0, 1)).alias("small")))


def unused_taxonomy_entries(names: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Taxonomy entries no business of the month belongs to."""
    used = snapshot.select("ihk_branch_id").filter(F.col("ihk_branch_id").isNotNull())
    return names.join(used, "ihk_branch_id", "left_anti").select("ihk_branch_id",
                                                                  "ihk_branch_desc")


def stratified_snapshot_sample(snapshot: DataFrame, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """Keep each business independently with probability ``fraction``.

    The draw is a hash of (business id, seed), not a per-partition random
    stream, so the same seed gives the same rows on any cluster layout.
    """
    u = (F.pmod(F.xxhash64(F.col("opendata_id"), F.lit(seed)), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    return snapshot.filter(u < F.lit(fraction)).select(*SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- observations

def size_band_transitions(obs: DataFrame) -> DataFrame:
    """Moves between size bands from one observation to the business's next."""
    pairs = _next_by(obs.select("opendata_id", "period", "employees_range"),
                     "opendata_id", "period", ["employees_range"])
    return (pairs.filter(F.col("next_employees_range").isNotNull()
                         & (F.col("employees_range") != F.col("next_employees_range")))
            .groupBy(F.col("employees_range").alias("from_band"),
                     F.col("next_employees_range").alias("to_band"))
            .agg(F.count(F.lit(1)).alias("moves")))


def type_changes(obs: DataFrame) -> DataFrame:
    """Reported business-type changes between consecutive observations."""
    pairs = _next_by(obs.select("opendata_id", "period", "business_type"),
                     "opendata_id", "period", ["business_type"])
    return (pairs.filter(F.col("next_business_type").isNotNull()
                         & (F.col("business_type") != F.col("next_business_type")))
            .groupBy(F.col("business_type").alias("from_type"),
                     F.col("next_business_type").alias("to_type"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("opendata_id").alias("businesses")))


def business_age_anomalies(obs: DataFrame) -> DataFrame:
    """Ages that go backwards or jump more than the elapsed time allows."""
    w = Window.partitionBy("opendata_id").orderBy("period")
    pairs = obs.select("opendata_id", "period", F.col("business_age").alias("age"),
                       F.lag("business_age").over(w).alias("prev_age"),
                       F.lag("period").over(w).alias("prev_period"))
    months = _month_index(F.col("period")) - _month_index(F.col("prev_period"))
    kind = (F.when(F.col("age") < F.col("prev_age"), "decrease")
            .when((F.col("age") - F.col("prev_age")) > months / 12.0 + 1, "jump"))
    return (pairs.filter(F.col("age").isNotNull() & F.col("prev_age").isNotNull())
            .select("opendata_id", "period", "prev_age", "age", kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def approx_distinct_by_district(obs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct businesses per month and district from HyperLogLog++ sketches."""
    return (obs.groupBy("period", "bezirk")
            .agg(F.approx_count_distinct("opendata_id", rsd).cast("double")
                 .alias("businesses_est")))


def approx_top_industries(obs: DataFrame, share: float = 0.01) -> DataFrame:
    """Industries with at least ``share`` of all observations that name one.

    Counting per industry is a single map-side-combined aggregation whose
    result has one row per industry, so the counts are exact; the total is
    one scalar.
    """
    coded = obs.filter(F.col("ihk_branch_id").isNotNull())
    counts = coded.groupBy("ihk_branch_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.filter(F.col("n") >= F.lit(share * total))
            .select("ihk_branch_id", F.col("n").cast("double").alias("lines_est")))


def active_spells(obs: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months with an observation."""
    w = Window.partitionBy("opendata_id").orderBy("period")
    keyed = obs.select("opendata_id", "period",
                       (_month_index(F.col("period")) - F.row_number().over(w)).alias("run"))
    spells = (keyed.groupBy("opendata_id", "run")
              .agg(F.min("period").alias("spell_start"), F.max("period").alias("spell_end"),
                   F.count(F.lit(1)).cast("int").alias("months")))
    order = Window.partitionBy("opendata_id").orderBy("spell_start")
    return spells.select("opendata_id", F.row_number().over(order).alias("spell_no"),
                         "spell_start", "spell_end", "months")


def taxonomy_label_revisions(obs: DataFrame) -> DataFrame:
    """Every label an industry code carried, with first and last month used."""
    return (obs.filter(F.col("ihk_branch_id").isNotNull() & F.col("ihk_branch_desc").isNotNull())
            .groupBy("ihk_branch_id", "ihk_branch_desc")
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.count(F.lit(1)).alias("lines")))


def taxonomy_conflicts(obs: DataFrame) -> DataFrame:
    """Industry codes whose labels or parent classes disagree within a month.

    Values are reduced to distinct (period, industry, column, value) rows
    before anything is gathered, so a large industry contributes only its
    few distinct labels.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"))
                      for c in TAXONOMY_VALUE_FIELDS])
    values = (obs.filter(F.col("ihk_branch_id").isNotNull())
              .select("period", "ihk_branch_id", F.inline(pairs))
              .filter(F.col("value").isNotNull())
              .distinct())
    return (values.groupBy("period", "ihk_branch_id", "column_name")
            .agg(F.sort_array(F.collect_list("value")).alias("observed"))
            .filter(F.size("observed") >= 2))


def postcode_district_conflicts(obs: DataFrame) -> DataFrame:
    """Postcodes reported with more than one district name."""
    pairs = (obs.filter(F.col("postcode").isNotNull() & F.col("bezirk").isNotNull())
             .groupBy("postcode", "bezirk").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("postcode")
            .agg(F.sort_array(F.collect_list("bezirk")).alias("districts"),
                 F.sum("n").alias("lines"))
            .filter(F.size("districts") >= 2))


AREA_LEVELS = [("planungsraum", "bezirksregion"), ("bezirksregion", "prognoseraum"),
               ("prognoseraum", "bezirk")]


def area_hierarchy_conflicts(obs: DataFrame) -> DataFrame:
    """Area names that sit under more than one parent at the next coarser level."""
    pairs = F.array(*[F.struct(F.lit(child).alias("level"), F.col(child).alias("child"),
                               F.col(parent).alias("parent"))
                      for child, parent in AREA_LEVELS])
    links = (obs.select(F.inline(pairs))
             .filter(F.col("child").isNotNull() & F.col("parent").isNotNull())
             .distinct())
    return (links.groupBy("level", "child")
            .agg(F.sort_array(F.collect_list("parent")).alias("parents"))
            .filter(F.size("parents") >= 2))


# ---------------------------------------------------------------- histories

def relocations_between_districts(location: DataFrame) -> DataFrame:
    """Moves from each stored position to the business's next one."""
    pairs = _next_by(location.select("opendata_id", "created_on", "bezirk"),
                     "opendata_id", "created_on", ["bezirk", "created_on"])
    return (pairs.filter(F.col("next_created_on").isNotNull())
            .groupBy(F.col("bezirk").alias("from_bezirk"),
                     F.col("next_bezirk").alias("to_bezirk"),
                     F.year("next_created_on").alias("year"))
            .agg(F.count(F.lit(1)).alias("moves")))


def industry_switches(branch: DataFrame, names: DataFrame) -> DataFrame:
    """Switches between industry sections along each business's industry rows."""
    sections = names.select("ihk_branch_id", F.col("branch_top_level_id").alias("section"))
    rows = (branch.filter(F.col("ihk_branch_id").isNotNull())
            .join(sections, "ihk_branch_id", "left"))
    pairs = _next_by(rows.select("opendata_id", "created_on", "section"),
                     "opendata_id", "created_on", ["section", "created_on"])
    return (pairs.filter(F.col("next_created_on").isNotNull())
            .groupBy(F.col("section").alias("from_section"),
                     F.col("next_section").alias("to_section"))
            .agg(F.count(F.lit(1)).alias("switches")))


def tenure_at_location(location: DataFrame, business: DataFrame) -> DataFrame:
    """Months at each stored position until the next one, or until the month
    after the business was last seen."""
    pairs = _next_by(location.select("opendata_id", "created_on"), "opendata_id",
                     "created_on", ["created_on"])
    ends = pairs.join(business.select("opendata_id", "updated_on"), "opendata_id", "left")
    until = F.coalesce(F.col("next_created_on"), F.add_months("updated_on", 1))
    return ends.select("opendata_id", "created_on",
                       (_month_index(until) - _month_index(F.col("created_on")))
                       .cast("int").alias("months"))


# ---------------------------------------------------------------- presence over time

def _period_range(obs: DataFrame) -> DataFrame:
    """One row per calendar month from the first to the last observed month."""
    bounds = obs.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("period"))


def monthly_register_counts(obs: DataFrame, business: DataFrame) -> DataFrame:
    """Present, first seen, last seen, returning and rebuilt-active per month.

    The rebuilt active count (first seen on or before, last seen on or after)
    comes from running sums of first and last sightings over the months, not
    from expanding every business over its lifetime.
    """
    w = Window.partitionBy("opendata_id").orderBy("period")
    flagged = obs.select("opendata_id", "period",
                         F.lag("period").over(w).alias("prev_period"))
    returning = (F.col("prev_period").isNotNull()
                 & (F.col("prev_period") != F.add_months("period", -1)))
    present = (flagged.groupBy("period")
               .agg(F.count(F.lit(1)).alias("present"),
                    F.count(F.when(returning, 1)).alias("returning")))
    firsts = business.groupBy(F.col("created_on").alias("period")) \
        .agg(F.count(F.lit(1)).alias("first_seen"))
    lasts = business.groupBy(F.col("updated_on").alias("period")) \
        .agg(F.count(F.lit(1)).alias("last_seen"))
    months = _period_range(obs)
    grid = (months.join(present, "period", "left").join(firsts, "period", "left")
            .join(lasts, "period", "left").na.fill(0, ["present", "returning",
                                                       "first_seen", "last_seen"]))
    upto = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # the month table is one row per calendar month, so a global window is tiny
    active = (F.sum("first_seen").over(upto)
              - (F.sum("last_seen").over(upto) - F.col("last_seen")))
    return grid.select("period", F.col("present").cast("long"),
                       F.col("first_seen").cast("long"), F.col("last_seen").cast("long"),
                       F.col("returning").cast("long"),
                       active.cast("long").alias("rebuilt_active"))


def cohort_survival(obs: DataFrame, business: DataFrame) -> DataFrame:
    """For each entry-month cohort, how many are observed in each later month."""
    _, last = period_bounds(obs)
    cohorts = business.groupBy(F.col("created_on").alias("cohort")) \
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = cohorts.select(
        "cohort", "cohort_size",
        F.explode(F.sequence("cohort", F.lit(last), F.expr("interval 1 month"))).alias("period"))
    seen = (obs.select("opendata_id", "period")
            .join(business.select("opendata_id", F.col("created_on").alias("cohort")),
                  "opendata_id")
            .groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(seen, ["cohort", "period"], "left")
            .select("cohort", "period",
                    (_month_index(F.col("period")) - _month_index(F.col("cohort")))
                    .cast("int").alias("months_since"),
                    "cohort_size",
                    F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"))
            .withColumn("share", F.col("active") / F.col("cohort_size")))


def survival_by_section(obs: DataFrame, business: DataFrame, snapshots: DataFrame,
                        horizon: int = 24) -> DataFrame:
    """Share of entrants still observed ``m`` months after entering, per section.

    Businesses present in the first month with accepted rows are left out
    (their entry is unknown); the section is the one in their first month's
    snapshot row as loaded.
    """
    first, last = period_bounds(obs)
    entrants = (business.filter(F.col("created_on") > F.lit(first))
                .select("opendata_id", "created_on", F.lit(last).alias("last_period")))
    section = snapshots.filter(F.col("period") == F.col("created_on")) \
        .select("opendata_id", "branch_top_level_id")
    entrants = entrants.join(section, "opendata_id", "left")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("months_since")
    entered = (entrants.groupBy("branch_top_level_id", "created_on", "last_period")
               .agg(F.count(F.lit(1)).alias("n"))
               .select("branch_top_level_id", "created_on", "last_period", "n", offsets)
               .withColumn("n", F.when(F.add_months("created_on", F.col("months_since"))
                                       <= F.col("last_period"), F.col("n")).otherwise(0))
               .groupBy("branch_top_level_id", "months_since")
               .agg(F.sum("n").alias("entered")))
    still = (obs.select("opendata_id", "period")
             .join(entrants.select("opendata_id", "created_on", "branch_top_level_id"),
                   "opendata_id")
             .select("branch_top_level_id",
                     (_month_index(F.col("period")) - _month_index(F.col("created_on")))
                     .cast("int").alias("months_since"))
             .filter(F.col("months_since").between(0, horizon - 1))
             .groupBy("branch_top_level_id", "months_since")
             .agg(F.count(F.lit(1)).alias("still_present")))
    joined = entered.join(
        still, entered["branch_top_level_id"].eqNullSafe(still["branch_top_level_id"])
        & (entered["months_since"] == still["months_since"]), "left")
    return joined.select(
        entered["branch_top_level_id"], entered["months_since"].cast("int"),
        F.col("entered").cast("long"),
        F.coalesce(F.col("still_present"), F.lit(0)).cast("long").alias("still_present"),
        F.when(F.col("entered") > 0,
               F.coalesce(F.col("still_present"), F.lit(0)) / F.col("entered"))
        .alias("share"))


def snapshot_rebuild_drift(obs: DataFrame, business: DataFrame) -> DataFrame:
    """Businesses a rebuilt month contains that the month as loaded did not.

    A rebuilt month holds every business first seen on or before it and last
    seen on or after it (its first observation stored a size and a
    position), so the drift is exactly the months inside a business's
    lifetime in which it was not observed.  A lifetime spans at most the
    months of the archive, so expanding it stays per-business small.
    """
    lifetime = business.select(
        "opendata_id",
        F.explode(F.sequence("created_on", "updated_on", F.expr("interval 1 month")))
        .alias("period"))
    return lifetime.join(obs.select("opendata_id", "period"), ["opendata_id", "period"],
                         "left_anti").select("period", "opendata_id")
