"""Radius search at the edges of the map, exit labels and request forecasts."""

import datetime as dt
from regspark.plans import models


def test_exit_labels_tell_gaps_and_missing_months_from_exits(spark):
    month = {m: dt.date(2024, m, 1) for m in range(1, 7)}
    seen = {"stays": [1, 2, 3, 5, 6], "gap": [1, 3, 5, 6], "leaves": [1, 2]}  # no data for month 4
    rows = [(name, month[m], 0, 1, 0, 1, month[1]) for name, ms in seen.items() for m in ms]
    obs = spark.createDataFrame(rows, "opendata_id string, period date, business_type int, "
                                "business_age int, employees_range int, branch_top_level_id int, "
                                "created_on date")
    labels = {(r.opendata_id, r.period.month): r.exited
              for r in models.exit_features(obs, obs).collect()}
    assert labels[("gap", 1)] == 0.0
    assert labels[("leaves", 1)] == 0.0 and labels[("leaves", 2)] == 1.0
    assert labels[("stays", 3)] is None and labels[("stays", 6)] is None


def test_equal_rows_are_trained_on_as_one(spark):
    # (section, age, exited, rows)
    cells = [(1, 5, 0.0, 30), (1, 5, 1.0, 10), (2, 5, 0.0, 12), (2, 5, 1.0, 28)]
    train = spark.createDataFrame(
        [(0.0, 1.0, float(s), float(a), 0.0, 1.0, 1.0, 0.0, y) for s, a, y, n in cells
         for _ in range(n)], "type_code double, band_code double, section_code double, age double, "
        "age_missing double, tenure double, months_seen double, after_gap double, exited double")
    fitted = models.exit_model(train)
    assert fitted.stages[-1].summary.predictions.count() == len(cells)
    shares = {r.section_code: r.probability[1] for r in fitted.transform(train.distinct()).collect()}
    assert abs(shares[1.0] - 10 / 40) < 1e-3 and abs(shares[2.0] - 28 / 40) < 1e-3


def test_forecast_keeps_quiet_districts(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(1, monday, "old"), (2, monday, "old")] + [
        (10 + i, monday + dt.timedelta(days=i), "new") for i in range(140)]
    requests = spark.createDataFrame(rows, "lookup_id long, day date, bezirk string")
    found = {(r.bezirk, r.day): r.forecast_lookups
             for r in models.lookup_demand_forecast(requests).collect()}
    assert len(found) == 2 * 28
    next_monday = monday + dt.timedelta(days=140)
    assert found[("old", next_monday)] == 2 / 20 and found[("new", next_monday)] == 1.0
    assert found[("old", next_monday + dt.timedelta(days=1))] == 0.0
