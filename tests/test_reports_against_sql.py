"""Every report with a SQL statement returns exactly that statement's rows."""

import pytest

from compare import diff
from regspark.plans import jobs, report_sql
from regspark.plans.register import RegisterBuild

REPORTS = sorted(name[:-4].lower() for name in vars(report_sql) if name.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root):
    """A folder, and its register with observations that all reports share."""
    data_dir = f"{data_root}/{request.param}"
    return data_dir, RegisterBuild.from_dir(spark, data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, stored, monkeypatch, name):
    data_dir, build = stored
    monkeypatch.setattr(jobs, "_build", lambda *_: build)
    result = getattr(jobs, name)(spark, data_dir)
    assert diff(result, data_dir, getattr(report_sql, f"{name.upper()}_SQL")) == ""
