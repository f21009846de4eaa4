"""The three-month scenario: first sightings, blocking NULL industry, the
position rule, load-time against rebuilt snapshots, and the point look-up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from extract_builder import history_deliveries, write_extracts
from regspark.operators.snapshots import load_time_snapshots
from regspark.plans.register import RegisterBuild

NOV, DEC, JAN = dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    folder = write_extracts(str(tmp_path_factory.mktemp("history")), history_deliveries())
    return RegisterBuild.from_dir(spark, folder)


def ids(df):
    return sorted(int(r["opendata_id"]) for r in df.select("opendata_id").collect())


def test_table_sizes(build):
    assert build.business.count() == 7
    assert build.employees.count() == 8
    assert build.branch.count() == 9
    assert build.location.count() == 9


def test_first_type_wins_and_null_age_overwrites(build):
    row = build.business.filter("opendata_id = '2'").first()
    assert row["business_type"] == 0
    assert row["business_age"] is None
    assert (row["created_on"], row["updated_on"]) == (NOV, JAN)


def test_null_first_industry_blocks(build):
    rows = build.branch.filter("opendata_id = '6'").collect()
    assert [(r["created_on"], r["ihk_branch_id"]) for r in rows] == [(DEC, None)]


def test_later_null_industry_ignored(build):
    rows = build.branch.filter("opendata_id = '7'").orderBy("created_on").collect()
    assert [(r["created_on"], r["ihk_branch_id"]) for r in rows] == [(NOV, 100), (JAN, 200)]


def test_position_needs_both_coordinates_new(build):
    rows = build.location.filter("opendata_id = '3'").orderBy("created_on").collect()
    assert [r["created_on"] for r in rows] == [NOV, JAN]
    assert build.location.filter("opendata_id = '7'").count() == 2


def test_snapshots_as_loaded(build):
    lts = build.load_time_snapshots
    assert ids(lts.filter(F.col("period") == NOV)) == [1, 2, 3, 4, 5, 7]
    assert ids(lts.filter(F.col("period") == DEC)) == [1, 2, 3, 6, 7]
    assert ids(lts.filter(F.col("period") == JAN)) == [1, 2, 3, 4, 6, 7]
    two = lts.filter((F.col("period") == JAN) & (F.col("opendata_id") == "2")).first()
    assert (two["employees_range"], two["ihk_branch_id"], two["business_type"],
            two["business_age"]) == (2, 200, 0, None)
    six = lts.filter((F.col("period") == JAN) & (F.col("opendata_id") == "6")).first()
    assert (six["ihk_branch_id"], six["nace_id"], six["branch_top_level_id"]) == (None,) * 3
    one_dec = lts.filter((F.col("period") == DEC) & (F.col("opendata_id") == "1")).first()
    assert one_dec["business_age"] == 5


def test_rebuilt_december_holds_gap_and_latest_age(build):
    dec = build.month_snapshot(DEC)
    assert ids(dec) == [1, 2, 3, 4, 6, 7]
    assert dec.filter("opendata_id = '1'").first()["business_age"] == 6


def test_snapshots_carry_the_histories_they_are_given(build):
    histories = {"location": build.location, "employees": build.employees,
                 "branch": build.branch}
    built = {tuple(r) for r in build.load_time_snapshots.collect()}
    assert {tuple(r) for r in load_time_snapshots(build.obs, histories).collect()} == built
    moved = histories | {"employees": build.employees.withColumn("employees_range", F.lit(7))}
    bands = load_time_snapshots(build.obs, moved).select("employees_range").distinct()
    assert [r[0] for r in bands.collect()] == [7]
