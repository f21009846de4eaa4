"""Cleaning rules and reject reasons on hand-written lines (all values made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from extract_builder import base_line, monthly, write_extracts
from regspark.plans.register import RegisterBuild

PERIOD = dt.date(2024, 3, 1)


def run(spark, folder, lines):
    write_extracts(folder, [monthly(PERIOD, 1, lines)])
    build = RegisterBuild.from_dir(spark, folder, materialize_obs=False)
    return build.obs.collect(), build.rejects.collect()


def tagged(i, cells):
    """Case ``i`` as its own business (own id unless the id is under test),
    tagged in the planning-area cell so its row can be found again."""
    values = {"opendata_id": str(900000000100 + i), "planungsraum": f"case {i}"}
    values.update(cells)
    return base_line(**values)


CASES = [
    # (cells, field, expected cleaned value)
    ({"business_age": "100+"}, "business_age", 100),
    ({"bezirk": "'Mitte'"}, "bezirk", "Mitte"),
    ({"bezirk": "a 'b' c"}, "bezirk", "a b c"),
    ({"bezirk": "O'Neil"}, "bezirk", "O'Neil"),
    ({"bezirk": "'x'y'"}, "bezirk", "xy'"),
    ({"business_age": ""}, "business_age", None),
    ({"business_age": "NULL"}, "business_age", None),
    ({"business_age": "'7'"}, "business_age", 7),
    ({"business_age": "7.5"}, "business_age", 8),
    ({"business_age": "7.49"}, "business_age", 7),
    ({"ortsteil": ""}, "ortsteil", None),
    ({"ortsteil": "null"}, "ortsteil", None),
    ({"ortsteil": "  Mitte "}, "ortsteil", "  Mitte "),
    ({"ihk_branch_id": "'01110'"}, "ihk_branch_id", 1110),
    ({"ihk_branch_id": "1110.0"}, "ihk_branch_id", 1110),
    ({"ihk_branch_id": "NULL"}, "ihk_branch_id", None),
    ({"opendata_id": "007"}, "opendata_id", "7"),
    ({"opendata_id": "'000900000000001'"}, "opendata_id", "900000000001"),
    ({"latitude": "52.5200066"}, "latitude", Decimal("52.52001")),
    ({"longitude": "13.334325"}, "longitude", Decimal("13.33432")),
    ({"latitude": "52.015625"}, "latitude", Decimal("52.01563")),
    ({"latitude": "-52.015625"}, "latitude", Decimal("-52.01563")),
    ({"latitude": "'52.4'"}, "latitude", Decimal("52.40000")),
    ({"business_type": "im Handelsregister eingetragen"}, "business_type", 1),
    ({"business_type": "GmbH"}, "business_type", 2),
    ({"business_type": ""}, "business_type", 2),
    ({"business_type": "kleingewerbetreibender"}, "business_type", 2),
    ({"employees_range": "0"}, "employees_range", 0),
    ({"employees_range": "0 Beschäftigte"}, "employees_range", 0),
    ({"employees_range": "10000 und mehr Beschäftigte"}, "employees_range", 14),
    ({"employees_range": "7500 - 9999 Beschäftigte"}, "employees_range", 13),
    ({"employees_range": "unbekannt"}, "employees_range", 15),
    ({"employees_range": "1 - 3"}, "employees_range", 15),
    ({"employees_range": "1 - 3  Beschäftigte"}, "employees_range", 15),
    ({"employees_range": "5"}, "employees_range", 15),
    ({"employees_range": ""}, "employees_range", 15),
    ({"postcode": "10115.0"}, "postcode", 10115),
    ({"bezirk": "München"}, "bezirk", "München"),
]


@pytest.fixture(scope="module")
def cleaned_cases(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clean"))
    obs, rejects = run(spark, folder, [tagged(i, c) for i, (c, _, _) in enumerate(CASES)])
    return {r["planungsraum"]: r for r in obs}, rejects


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cleaned_value(cleaned_cases, i):
    cells, field, expected = CASES[i]
    obs, rejects = cleaned_cases
    assert rejects == []
    assert obs[f"case {i}"][field] == expected


REJECTS = [
    ({"n_fields": 19}, "malformed"),
    ({"n_fields": 17, "branch_top_level_desc": None}, "malformed"),
    ({"latitude": "0"}, "bad_coordinate"),
    ({"latitude": ""}, "bad_coordinate"),
    ({"latitude": "NULL"}, "bad_coordinate"),
    ({"latitude": "NaN"}, "bad_coordinate"),
    ({"latitude": "52,5"}, "bad_coordinate"),
    ({"latitude": "5d"}, "bad_coordinate"),
    ({"latitude": None}, "bad_coordinate"),
    ({"longitude": "1000.5"}, "bad_coordinate"),
    ({"opendata_id": ""}, "missing_id"),
    ({"opendata_id": "NULL"}, "missing_id"),
    ({"opendata_id": "41OOOOOOOOO1"}, "bad_number"),
    ({"business_age": "'100+'"}, "bad_number"),
    ({"business_age": "50+"}, "bad_number"),
    ({"ihk_branch_id": "99999999999"}, "bad_number"),
    ({"nace_id": "x1"}, "bad_number"),
    ({"opendata_id": "1" * 39}, "bad_number"),
    ({"postcode": ""}, "bad_postcode"),
    ({"postcode": "NULL"}, "bad_postcode"),
    ({"postcode": "1O115"}, "bad_postcode"),
    ({"postcode": None}, "bad_postcode"),
    # the first reason in order wins
    ({"n_fields": 19, "latitude": "0"}, "malformed"),
    ({"latitude": "0", "opendata_id": ""}, "bad_coordinate"),
    ({"opendata_id": "", "postcode": ""}, "missing_id"),
]


@pytest.fixture(scope="module")
def rejected_cases(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reject"))
    lines = [tagged(i, c) for i, (c, _) in enumerate(REJECTS)]
    obs, rejects = run(spark, folder, lines)
    return obs, {r["planungsraum"]: r for r in rejects}, lines


@pytest.mark.parametrize("i", range(len(REJECTS)))
def test_reject_reason(rejected_cases, i):
    obs, rejects, lines = rejected_cases
    assert obs == []
    row = rejects[f"case {i}"]
    assert row["reason"] == REJECTS[i][1]
    # raw cells are kept unchanged
    assert row["latitude"] == lines[i]["latitude"]
    assert row["opendata_id"] == lines[i]["opendata_id"]
    assert row["period"] == PERIOD


def test_duplicates_keep_first_in_cleaned_order(spark, workdir):
    lines = [base_line(employees_range="4 - 6 Beschäftigte"),
             base_line(),  # band 1 sorts first
             base_line(),  # an exact repeat of the kept line
             base_line(opendata_id="'900000000001'", employees_range="unbekannt")]
    obs, rejects = run(spark, workdir, lines)
    assert [(r["opendata_id"], r["employees_range"]) for r in obs] == [("900000000001", 1)]
    assert sorted(r["reason"] for r in rejects) == ["duplicate_id"] * 3
    assert sorted(r["employees_range"] for r in rejects) == [
        "1 - 3 Beschäftigte", "4 - 6 Beschäftigte", "unbekannt"]


def test_accepted_plus_rejected_is_input(spark, data_root):
    build = RegisterBuild.from_dir(spark, f"{data_root}/odd", materialize_obs=False)
    lines = build.lines.count()
    assert build.obs.count() + build.rejects.count() == lines
    keys = build.obs.groupBy("opendata_id", "period").count().filter("count > 1").count()
    assert keys == 0
