"""Each job with a SQL statement returns exactly that statement's rows."""

import pytest

from compare import diff
from regspark.plans import jobs
from regspark.plans import register_sql as S

STATEMENTS = {
    "clean_extract": S.CLEAN_EXTRACT_SQL,
    "reject_rows": S.REJECT_ROWS_SQL,
    "reject_summary_by_file": S.REJECT_SUMMARY_BY_FILE_SQL,
    "register_businesses": S.REGISTER_BUSINESSES_SQL,
    "size_history": S.SIZE_HISTORY_SQL,
    "industry_history": S.INDUSTRY_HISTORY_SQL,
    "location_history": S.LOCATION_HISTORY_SQL,
    "taxonomy_table": S.TAXONOMY_TABLE_SQL,
    "taxonomy_options": S.TAXONOMY_OPTIONS_SQL,
    "active_businesses_at": S.ACTIVE_BUSINESSES_AT_SQL,
    "load_time_snapshots": S.LOAD_TIME_SNAPSHOTS_SQL,
    "month_snapshot": S.MONTH_SNAPSHOT_SQL,
    "list_snapshots": S.LIST_SNAPSHOTS_SQL,
    "district_industry_counts": S.DISTRICT_INDUSTRY_COUNTS_SQL,
    "unknown_size_share": S.UNKNOWN_SIZE_SHARE_SQL,
    "register_size_trend": S.REGISTER_SIZE_TREND_SQL,
    "postcode_counts": S.POSTCODE_COUNTS_SQL,
    "snapshot_rebuild_drift": S.SNAPSHOT_REBUILD_DRIFT_SQL,
    "tenure_at_location": S.TENURE_AT_LOCATION_SQL,
    "find_orphans": S.FIND_ORPHANS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, data_dir)
    assert diff(result, data_dir, STATEMENTS[name]) == ""
