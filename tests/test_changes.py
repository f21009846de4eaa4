"""Versions, successions, repairs of quarantined lines and file profiles against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from extract_builder import base_line, monthly, write_extracts
from regspark.plans import jobs
from regspark.schemas import EXTRACT_FIELDS


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def observations(spark, data_dir):
    per_business = defaultdict(list)
    for r in jobs.clean_extract(spark, data_dir).collect():
        per_business[r.opendata_id].append(r)
    return {k: sorted(v, key=lambda r: r.period) for k, v in per_business.items()}


def month_before(day: dt.date) -> dt.date:
    return (day - dt.timedelta(days=1)).replace(day=1)


def test_repairs_come_from_the_nearest_usable_month(spark, workdir):
    def line(month, **cells):
        return month, base_line(**cells)

    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    lines = [
        line(0, opendata_id="1", latitude="52.1", postcode="10001"),
        line(1, opendata_id="1", latitude="52.2", postcode="10002"),
        line(2, opendata_id="1", latitude="0"), line(2, opendata_id="1", latitude="0"),
        line(3, opendata_id="1", latitude="52.2", postcode="10004"),
        line(1, opendata_id="2", latitude=""), line(3, opendata_id="2", latitude="52.3"),
        line(4, opendata_id="2", latitude="52.4"),
        # another fault besides the place, an accepted line the same month, no other month
        line(2, opendata_id="2", latitude="", business_age="old"),
        line(3, opendata_id="2", latitude=""), line(2, opendata_id="3", latitude=""),
        # a known position takes its postcode from months at that position only
        line(4, opendata_id="1", latitude="52.1", postcode="1O115"),
        line(0, opendata_id="2", latitude="52.9", postcode=""),
    ]
    write_extracts(workdir, [monthly(m, i, [row for at, row in lines if at == i])
                             for i, m in enumerate(months)])
    found = Counter((r.file_id, r.opendata_id, r.reason, r.source_period.month,
                     float(r.latitude), r.postcode)
                    for r in jobs.recover_rejected_lines(spark, workdir).collect())
    assert found == {(2, "1", "bad_coordinate", 2, 52.2, 10002): 2,
                     (1, "2", "bad_coordinate", 4, 52.3, 10115): 1,
                     (4, "1", "bad_postcode", 1, 52.1, 10001): 1}


def test_repairs_of_a_whole_archive_follow_the_rule(spark, data_dir, observations):
    rejected = Counter((r.file_id, r.period, r.reason) for r in
                       jobs.reject_rows(spark, data_dir).collect())
    found = jobs.recover_rejected_lines(spark, data_dir).collect()
    assert found
    for (file_id, period, reason), n in Counter(
            (r.file_id, r.period, r.reason) for r in found).items():
        assert n <= rejected[file_id, period, reason]
    for r in found:
        seen = {o.period: o for o in observations[r.opendata_id]}
        assert r.period not in seen
        donor = seen[r.source_period]
        assert (donor.latitude, donor.longitude, donor.postcode) == (
            r.latitude, r.longitude, r.postcode)
        if r.reason == "bad_coordinate":
            earlier = [p for p in seen if p < r.period]
            assert r.source_period == (max(earlier) if earlier else min(seen))


def test_profile_equals_counts_in_python(spark, data_dir):
    cells = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/extract_rows.parquet").collect():
        for c in EXTRACT_FIELDS:
            cells[r.file_id, c].append(r[c])
    found = jobs.extract_column_profile(spark, data_dir).collect()
    files = [r.file_id for r in spark.read.parquet(f"{data_dir}/extract_files.parquet").collect()]
    assert Counter((r.file_id, r.column_name) for r in found) == Counter(
        (f, c) for f in files for c in EXTRACT_FIELDS)
    for r in found:
        own = cells[r.file_id, r.column_name]
        held = Counter(v for v in own if not is_missing(v))
        top = min(held, key=lambda v: (-held[v], v)) if held else None
        assert tuple(r)[2:] == (len(own), len(own) - held.total(), len(held),
                                max(map(len, held), default=None), top, held.get(top))


def is_missing(value: str | None) -> bool:
    if value is None:
        return True
    parts = value.split("'")
    if len(parts) % 2 == 0:  # an unpaired quote stays
        parts[-2:] = ["'".join(parts[-2:])]
    return "".join(parts) in ("", "NULL", "null")
