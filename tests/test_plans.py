"""Plan properties: no Python in the data path, no cross products, pruned scans."""

import pytest

from regspark.operators import clean
from regspark.operators.clean import gather_by_business
from regspark.plans import jobs
from regspark.plans.register import RegisterBuild

PLANNED = [
    "clean_extract", "reject_rows", "register_businesses", "size_history", "industry_history",
    "location_history", "taxonomy_table", "load_time_snapshots", "month_snapshot",
    "district_industry_counts", "district_size_type_cube", "industry_rollup_counts",
    "top_industries_by_district", "age_stats_by_section", "size_band_transitions",
    "taxonomy_conflicts", "area_hierarchy_conflicts", "monthly_register_counts",
    "cohort_survival", "survival_by_section", "snapshot_rebuild_drift", "skipped_relocations",
    "batch_coordinate_lookups", "businesses_within_radius", "lookup_hits_daily",
    "businesses_at_coordinate", "duplicate_id_report", "check_extract_headers",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cross_product(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.find_orphans(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<opendata_id:string>" in plan


def test_lines_are_shuffled_once_for_cleaning_and_grouping(spark, data_root):
    plan = plan_of(jobs.register_businesses(spark, f"{data_root}/sf0.001"))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # the other one picks each month's file from the few deliveries
    assert len(shuffles) == 2 and any("(business" in line for line in shuffles), shuffles


def test_only_lines_of_one_id_are_brought_together(spark):
    lines = spark.range(100).selectExpr(
        "if(id < 50, '7.0', null) opendata_id", "struct(id as file, id as row) line_id")
    sizes = gather_by_business(lines).groupBy("business").count().collect()
    assert sorted(r["count"] for r in sizes) == [1] * 50 + [50]


def test_more_lines_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(clean, "LINES_PER_TASK", 10)
    lines = spark.range(200).selectExpr("string(id) opendata_id", "struct(id as file) line_id")
    assert gather_by_business(lines).rdd.getNumPartitions() == 20


def test_positions_seen_again_are_not_gathered(spark, data_root):
    plan = plan_of(jobs.load_time_snapshots(spark, f"{data_root}/sf0.001"))
    gathering = plan[plan.index("collect_list("):]
    assert "min(struct(period" in gathering and "business_age" not in gathering.split("Scan")[0]


def test_only_repeated_lines_are_compared_with_each_other(spark, data_root):
    plan = plan_of(jobs.duplicate_id_report(spark, f"{data_root}/sf0.001"))
    assert plan.index("Expand") < plan.index(">= 2")  # inner steps come last


def test_stored_lines_keep_raw_cells_of_rejects_only(spark, data_root):
    build = RegisterBuild.from_dir(spark, f"{data_root}/sf0.001", materialize_obs=False)
    build.materialize_lines = True
    assert build.annotated.where("kept and opendata_id is not null").isEmpty()
    assert build.annotated.where("kept and c_bezirk is not null").count() > 0
    assert build.rejects.where("opendata_id is not null").count() > 0


def test_many_lines_are_cleaned_where_they_are_read(spark, data_root, workdir, monkeypatch):
    from regspark.sources import extracts
    data_dir = f"{data_root}/sf0.001"
    rows = extracts.read_table(spark, data_dir, "extract_rows")
    # every line of some businesses twice, dealt over several files
    rows = rows.union(rows.where("opendata_id like '%7'"))
    rows.repartition(8).write.parquet(f"{workdir}/extract_rows.parquet")

    def build():
        return RegisterBuild(extracts.read_extract_files(spark, data_dir),
                             extracts.read_extract_rows(spark, workdir), materialize_obs=False)

    spread = build()
    assert "hashpartitioning(business" not in plan_of(spread.obs)
    rows_of = [t.collect() for t in (spread.obs, spread.rejects, spread.delivered)]
    monkeypatch.setattr(clean, "MOST_LISTED", -1)
    gathered = build()
    assert "hashpartitioning(business" in plan_of(gathered.obs)
    for found, expected in zip(rows_of, (gathered.obs, gathered.rejects, gathered.delivered)):
        assert sorted(map(repr, found)) == sorted(map(repr, expected.collect())) != []
