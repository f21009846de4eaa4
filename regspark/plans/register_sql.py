"""The register rules written once more as plain SQL (DuckDB dialect).

These statements state, independently of the DataFrame code, what the main
jobs return: they run over the same tables registered as views under their
own names (``extract_files``, ``extract_rows``, ``location_lookups``,
``dump_business``, ``dump_branch``).  The tests compare every job that has a
statement here with its result.  The location history, a fold over each
business's months, is a recursive CTE.
"""

from __future__ import annotations

_NUMERIC = r"[+-]?[0-9]+(\.[0-9]+)?"
_DATED = r"_(0[1-9]|1[0-2])-([0-9]{4})\.csv$"

_FIELDS = ["opendata_id", "business_type", "business_age", "employees_range", "latitude",
           "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum", "bezirksregion",
           "planungsraum", "ihk_branch_id", "ihk_branch_desc", "nace_id", "nace_desc",
           "branch_top_level_id", "branch_top_level_desc"]
_TEXT = ["bezirk", "ortsteil", "prognoseraum", "bezirksregion", "planungsraum",
         "ihk_branch_desc", "nace_desc", "branch_top_level_desc"]
_OBS = ["opendata_id", "period", "business_type", "business_age", "employees_range",
        "latitude", "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum",
        "bezirksregion", "planungsraum", "ihk_branch_id", "ihk_branch_desc", "nace_id",
        "nace_desc", "branch_top_level_id", "branch_top_level_desc"]
_SNAPSHOT = ["opendata_id", "business_type", "business_age", "employees_range", "latitude",
             "longitude", "postcode", "bezirk", "planungsraum", "bezirksregion", "prognoseraum",
             "ortsteil", "ihk_branch_id", "nace_id", "branch_top_level_id", "created_on",
             "period"]


def _text(c: str) -> str:
    stripped = f"regexp_replace({c}, '''([^'']*)''', '\\1', 'g')"
    return f"CASE WHEN {stripped} IN ('', 'NULL', 'null') THEN NULL ELSE {stripped} END"


def _num(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{_NUMERIC}') THEN {t} END"


def _integral(n: str) -> str:
    body = f"ltrim({n}, '+-')"
    bump = f"CASE WHEN substr(split_part({body}, '.', 2), 1, 1) >= '5' THEN 1 ELSE 0 END"
    mag = f"(TRY_CAST(split_part({body}, '.', 1) AS HUGEINT) + {bump})"
    signed = f"(CASE WHEN starts_with({n}, '-') THEN -{mag} ELSE {mag} END)"
    return f"CASE WHEN {signed} BETWEEN -99999999999999999999999999999999999999 " \
           f"AND 99999999999999999999999999999999999999 THEN {signed} END"


def _round5(x: str) -> str:
    tie = f"abs({x} * 64) % 2 = 1"
    return (f"CASE WHEN {tie} THEN TRY_CAST(round({x}, 5) AS DECIMAL(8,5)) "
            f"ELSE TRY_CAST(format('{{:.5f}}', {x}) AS DECIMAL(8,5)) END")


_BANDS = [("0", 0), ("0 Beschäftigte", 0), ("1 - 3 Beschäftigte", 1), ("4 - 6 Beschäftigte", 2),
          ("7 - 9 Beschäftigte", 3), ("10 - 19 Beschäftigte", 4), ("20 - 49 Beschäftigte", 5),
          ("50 - 99 Beschäftigte", 6), ("100 - 199 Beschäftigte", 7),
          ("200 - 499 Beschäftigte", 8), ("500 - 999 Beschäftigte", 9),
          ("1000 - 2499 Beschäftigte", 10), ("2500 - 4999 Beschäftigte", 11),
          ("5000 - 7499 Beschäftigte", 12), ("7500 - 9999 Beschäftigte", 13),
          ("10000 und mehr Beschäftigte", 14)]


def _band(t: str) -> str:
    whens = " ".join(f"WHEN '{label}' THEN {code}" for label, code in _BANDS)
    return f"CASE {t} {whens} ELSE 15 END"


_T = {f: f"t_{f}" for f in _FIELDS}

REGISTER_CTES = f"""
files AS (
  SELECT file_id, arrived_at,
    CASE WHEN regexp_matches(file_name, '{_DATED}')
      THEN make_date(CAST(regexp_extract(file_name, '{_DATED}', 2) AS INT),
                     CAST(regexp_extract(file_name, '{_DATED}', 1) AS INT), 1)
      ELSE CAST(date_trunc('month', timezone('UTC', arrived_at)) - INTERVAL 1 MONTH AS DATE)
    END AS period
  FROM extract_files),
ranked_files AS (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY arrived_at DESC, file_id DESC) = 1
    AS effective FROM files),
lines AS (
  SELECT r.*, f.period FROM extract_rows r JOIN ranked_files f USING (file_id)
  WHERE f.effective),
texts AS (
  SELECT *, {", ".join(f"{_text(f)} AS t_{f}" for f in _FIELDS)} FROM lines),
nums AS (
  SELECT *, {", ".join(f"{_num('t_' + f)} AS n_{f}" for f in
                       ["opendata_id", "business_age", "latitude", "longitude", "postcode",
                        "ihk_branch_id", "nace_id", "branch_top_level_id"])},
    TRY_CAST({_num('t_latitude')} AS DOUBLE) AS lat_d,
    TRY_CAST({_num('t_longitude')} AS DOUBLE) AS lon_d
  FROM texts),
typed AS (
  SELECT *,
    CAST({_integral('n_opendata_id')} AS VARCHAR) AS c_opendata_id,
    CASE t_business_type WHEN 'Kleingewerbetreibender' THEN 0
      WHEN 'im Handelsregister eingetragen' THEN 1 ELSE 2 END AS c_business_type,
    CASE WHEN business_age = '100+' THEN 100
      ELSE TRY_CAST({_integral('n_business_age')} AS INTEGER) END AS c_business_age,
    {_band('t_employees_range')} AS c_employees_range,
    {_round5('lat_d')} AS c_latitude,
    {_round5('lon_d')} AS c_longitude,
    TRY_CAST({_integral('n_postcode')} AS INTEGER) AS c_postcode,
    TRY_CAST({_integral('n_ihk_branch_id')} AS INTEGER) AS c_ihk_branch_id,
    TRY_CAST({_integral('n_nace_id')} AS INTEGER) AS c_nace_id,
    TRY_CAST({_integral('n_branch_top_level_id')} AS INTEGER) AS c_branch_top_level_id,
    {", ".join(f"t_{f} AS c_{f}" for f in _TEXT)}
  FROM nums),
annotated AS (
  SELECT *,
    CASE
      WHEN n_fields IS DISTINCT FROM 18 THEN 'malformed'
      WHEN lat_d IS NULL OR lon_d IS NULL OR lat_d = 0 OR lon_d = 0
           OR c_latitude IS NULL OR c_longitude IS NULL THEN 'bad_coordinate'
      WHEN t_opendata_id IS NULL THEN 'missing_id'
      WHEN (t_opendata_id IS NOT NULL AND c_opendata_id IS NULL)
        OR (business_age IS DISTINCT FROM '100+' AND t_business_age IS NOT NULL
            AND c_business_age IS NULL)
        OR (t_ihk_branch_id IS NOT NULL AND c_ihk_branch_id IS NULL)
        OR (t_nace_id IS NOT NULL AND c_nace_id IS NULL)
        OR (t_branch_top_level_id IS NOT NULL AND c_branch_top_level_id IS NULL)
        THEN 'bad_number'
      WHEN c_postcode IS NULL THEN 'bad_postcode'
    END AS reason
  FROM typed),
deduped AS (
  SELECT *, row_number() OVER (
    PARTITION BY period, c_opendata_id
    ORDER BY reason IS NOT NULL,
      {", ".join(f"c_{c} ASC NULLS LAST" for c in _OBS[2:])},
      {", ".join(f"{c} ASC NULLS LAST" for c in ["file_id"] + _FIELDS + ["n_fields"])}
  ) AS rank_in_key
  FROM annotated),
obs AS (
  SELECT c_opendata_id AS opendata_id, period,
    {", ".join(f"c_{c} AS {c}" for c in _OBS[2:])}
  FROM deduped WHERE rank_in_key = 1 AND reason IS NULL),
rejects AS (
  SELECT file_id, period, {", ".join(_FIELDS)}, n_fields,
    coalesce(reason, 'duplicate_id') AS reason
  FROM deduped WHERE NOT (rank_in_key = 1 AND reason IS NULL)),
business AS (
  SELECT opendata_id, arg_min(business_type, period) AS business_type,
    min(period) AS created_on, max(period) AS updated_on,
    arg_max_null(business_age, period) AS business_age
  FROM obs GROUP BY opendata_id),
employees AS (
  SELECT opendata_id, min(period) AS created_on, employees_range
  FROM obs GROUP BY opendata_id, employees_range),
first_industry AS (
  SELECT opendata_id, min(period) AS first_on, arg_min_null(ihk_branch_id, period) AS first_ihk
  FROM obs GROUP BY opendata_id),
branch AS (
  SELECT o.opendata_id, min(o.period) AS created_on, o.ihk_branch_id
  FROM obs o JOIN first_industry f USING (opendata_id)
  WHERE (f.first_ihk IS NULL AND o.ihk_branch_id IS NULL AND o.period = f.first_on)
     OR (f.first_ihk IS NOT NULL AND o.ihk_branch_id IS NOT NULL)
  GROUP BY o.opendata_id, o.ihk_branch_id),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY opendata_id ORDER BY period) AS step FROM obs),
walk AS (
  SELECT opendata_id, step, [latitude] AS lats, [longitude] AS lons, true AS accepted
  FROM numbered WHERE step = 1
  UNION ALL
  SELECT n.opendata_id, n.step,
    CASE WHEN NOT list_contains(w.lats, n.latitude) AND NOT list_contains(w.lons, n.longitude)
      THEN list_append(w.lats, n.latitude) ELSE w.lats END,
    CASE WHEN NOT list_contains(w.lats, n.latitude) AND NOT list_contains(w.lons, n.longitude)
      THEN list_append(w.lons, n.longitude) ELSE w.lons END,
    NOT list_contains(w.lats, n.latitude) AND NOT list_contains(w.lons, n.longitude)
  FROM walk w JOIN numbered n ON n.opendata_id = w.opendata_id AND n.step = w.step + 1),
location AS (
  SELECT n.opendata_id, n.period AS created_on, n.latitude, n.longitude, n.postcode,
    n.bezirk, n.planungsraum, n.bezirksregion, n.prognoseraum, n.ortsteil
  FROM numbered n JOIN walk w USING (opendata_id, step) WHERE w.accepted),
monthly_taxonomy AS (
  SELECT ihk_branch_id, period, max(ihk_branch_desc) AS ihk_branch_desc, max(nace_id) AS nace_id,
    max(nace_desc) AS nace_desc, max(branch_top_level_id) AS branch_top_level_id,
    max(branch_top_level_desc) AS branch_top_level_desc
  FROM obs WHERE ihk_branch_id IS NOT NULL GROUP BY ihk_branch_id, period),
branch_names AS (
  SELECT ihk_branch_id,
    arg_max(ihk_branch_desc, period) FILTER (WHERE ihk_branch_desc IS NOT NULL) AS ihk_branch_desc,
    arg_max(nace_id, period) FILTER (WHERE nace_id IS NOT NULL) AS nace_id,
    arg_max(nace_desc, period) FILTER (WHERE nace_desc IS NOT NULL) AS nace_desc,
    arg_max(branch_top_level_id, period) FILTER (WHERE branch_top_level_id IS NOT NULL)
      AS branch_top_level_id,
    arg_max(branch_top_level_desc, period) FILTER (WHERE branch_top_level_desc IS NOT NULL)
      AS branch_top_level_desc
  FROM monthly_taxonomy GROUP BY ihk_branch_id),
bounds AS (SELECT min(period) AS first_period, max(period) AS last_period FROM obs),
lt_size AS (
  SELECT o.opendata_id, o.period, arg_max(e.employees_range, e.created_on) AS employees_range
  FROM obs o JOIN employees e ON e.opendata_id = o.opendata_id AND e.created_on <= o.period
  GROUP BY o.opendata_id, o.period),
lt_branch AS (
  SELECT o.opendata_id, o.period, arg_max_null(b.ihk_branch_id, b.created_on) AS ihk_branch_id
  FROM obs o JOIN branch b ON b.opendata_id = o.opendata_id AND b.created_on <= o.period
  GROUP BY o.opendata_id, o.period),
lt_location AS (
  SELECT o.opendata_id, o.period,
    arg_max(struct_pack(latitude := l.latitude, longitude := l.longitude,
      postcode := l.postcode, bezirk := l.bezirk, planungsraum := l.planungsraum,
      bezirksregion := l.bezirksregion, prognoseraum := l.prognoseraum,
      ortsteil := l.ortsteil), l.created_on) AS loc
  FROM obs o JOIN location l ON l.opendata_id = o.opendata_id AND l.created_on <= o.period
  GROUP BY o.opendata_id, o.period),
lt_rows AS (
  SELECT o.opendata_id, b.business_type, o.business_age, s.employees_range,
    l.loc.latitude AS latitude, l.loc.longitude AS longitude, l.loc.postcode AS postcode,
    l.loc.bezirk AS bezirk, l.loc.planungsraum AS planungsraum,
    l.loc.bezirksregion AS bezirksregion, l.loc.prognoseraum AS prognoseraum,
    l.loc.ortsteil AS ortsteil, i.ihk_branch_id, b.created_on, o.period
  FROM obs o JOIN business b USING (opendata_id)
  JOIN lt_size s USING (opendata_id, period)
  JOIN lt_location l USING (opendata_id, period)
  LEFT JOIN lt_branch i USING (opendata_id, period)),
lt_taxonomy AS (
  SELECT r.ihk_branch_id, r.period,
    arg_max(m.nace_id, m.period) FILTER (WHERE m.nace_id IS NOT NULL) AS nace_id,
    arg_max(m.branch_top_level_id, m.period) FILTER (WHERE m.branch_top_level_id IS NOT NULL)
      AS branch_top_level_id
  FROM (SELECT DISTINCT ihk_branch_id, period FROM lt_rows WHERE ihk_branch_id IS NOT NULL) r
  JOIN monthly_taxonomy m ON m.ihk_branch_id = r.ihk_branch_id AND m.period <= r.period
  GROUP BY r.ihk_branch_id, r.period),
load_time_snapshots AS (
  SELECT r.opendata_id, r.business_type, r.business_age, r.employees_range, r.latitude,
    r.longitude, r.postcode, r.bezirk, r.planungsraum, r.bezirksregion, r.prognoseraum,
    r.ortsteil, r.ihk_branch_id, t.nace_id, t.branch_top_level_id, r.created_on, r.period
  FROM lt_rows r LEFT JOIN lt_taxonomy t USING (ihk_branch_id, period))
"""


def rebuilt_month_cte(date_sql: str = "(SELECT last_period FROM bounds)") -> str:
    """CTE ``month_snapshot`` rebuilt for a date given as a SQL expression."""
    return f"""
as_of_day AS (SELECT CAST({date_sql} AS DATE) AS d),
ms_size AS (
  SELECT e.opendata_id, arg_max(e.employees_range, e.created_on) AS employees_range
  FROM employees e, as_of_day WHERE e.created_on <= d GROUP BY e.opendata_id),
ms_location AS (
  SELECT l.opendata_id, arg_max(struct_pack(latitude := l.latitude, longitude := l.longitude,
      postcode := l.postcode, bezirk := l.bezirk, planungsraum := l.planungsraum,
      bezirksregion := l.bezirksregion, prognoseraum := l.prognoseraum,
      ortsteil := l.ortsteil), l.created_on) AS loc
  FROM location l, as_of_day WHERE l.created_on <= d GROUP BY l.opendata_id),
ms_branch AS (
  SELECT b.opendata_id, arg_max_null(b.ihk_branch_id, b.created_on) AS ihk_branch_id
  FROM branch b, as_of_day WHERE b.created_on <= d GROUP BY b.opendata_id),
month_snapshot AS (
  SELECT b.opendata_id, b.business_type, b.business_age, s.employees_range,
    l.loc.latitude AS latitude, l.loc.longitude AS longitude, l.loc.postcode AS postcode,
    l.loc.bezirk AS bezirk, l.loc.planungsraum AS planungsraum,
    l.loc.bezirksregion AS bezirksregion, l.loc.prognoseraum AS prognoseraum,
    l.loc.ortsteil AS ortsteil, i.ihk_branch_id, n.nace_id, n.branch_top_level_id,
    b.created_on, (SELECT d FROM as_of_day) AS period
  FROM business b JOIN ms_size s USING (opendata_id) JOIN ms_location l USING (opendata_id)
  LEFT JOIN ms_branch i USING (opendata_id)
  LEFT JOIN branch_names n ON n.ihk_branch_id = i.ihk_branch_id
  WHERE b.created_on <= (SELECT d FROM as_of_day) AND b.updated_on >= (SELECT d FROM as_of_day))
"""


def with_register(select: str, month: bool = False) -> str:
    """A full statement: the register CTEs (and the rebuilt month) then ``select``."""
    ctes = REGISTER_CTES + ("," + rebuilt_month_cte() if month else "")
    return f"WITH RECURSIVE {ctes}\n{select}"


CLEAN_EXTRACT_SQL = with_register(f"SELECT {', '.join(_OBS)} FROM obs")
REJECT_ROWS_SQL = with_register("SELECT * FROM rejects")
REGISTER_BUSINESSES_SQL = with_register("SELECT * FROM business")
SIZE_HISTORY_SQL = with_register("SELECT opendata_id, created_on, employees_range FROM employees")
INDUSTRY_HISTORY_SQL = with_register("SELECT opendata_id, created_on, ihk_branch_id FROM branch")
LOCATION_HISTORY_SQL = with_register("SELECT * FROM location")
TAXONOMY_TABLE_SQL = with_register("SELECT * FROM branch_names")
TAXONOMY_OPTIONS_SQL = with_register(
    "SELECT * FROM branch_names WHERE nace_id IS NOT NULL AND nace_id <> 0")
LOAD_TIME_SNAPSHOTS_SQL = with_register("SELECT * FROM load_time_snapshots")
MONTH_SNAPSHOT_SQL = with_register(
    f"SELECT {', '.join(_SNAPSHOT)} FROM month_snapshot", month=True)
ACTIVE_BUSINESSES_AT_SQL = with_register(
    "SELECT * FROM business WHERE created_on <= (SELECT last_period FROM bounds) "
    "AND updated_on >= (SELECT last_period FROM bounds)")
REJECT_SUMMARY_BY_FILE_SQL = with_register(
    "SELECT file_id, period, reason, count(*) AS lines FROM rejects "
    "GROUP BY file_id, period, reason")
LIST_SNAPSHOTS_SQL = with_register(
    "SELECT DISTINCT 'state_' || strftime(period, '%m_%Y') AS tablename "
    "FROM load_time_snapshots ORDER BY tablename")
DISTRICT_INDUSTRY_COUNTS_SQL = with_register(
    "SELECT period, bezirk, branch_top_level_id, count(*) AS businesses "
    "FROM load_time_snapshots GROUP BY ALL")
UNKNOWN_SIZE_SHARE_SQL = with_register(
    "SELECT period, count(*) AS businesses, count(*) FILTER (WHERE employees_range = 15) "
    "AS unknown, (count(*) FILTER (WHERE employees_range = 15)) / count(*) AS share "
    "FROM load_time_snapshots GROUP BY period")
POSTCODE_COUNTS_SQL = with_register(
    "SELECT postcode, count(*) AS businesses, count(*) FILTER (WHERE business_type = 1) "
    "AS registered, count(*) FILTER (WHERE business_type = 0) AS small "
    "FROM month_snapshot GROUP BY postcode", month=True)
SNAPSHOT_REBUILD_DRIFT_SQL = with_register("""
SELECT m.period, b.opendata_id
FROM business b, (SELECT CAST(unnest(generate_series(first_period, last_period,
                  INTERVAL 1 MONTH)) AS DATE) AS period FROM bounds) m
WHERE m.period BETWEEN b.created_on AND b.updated_on
  AND NOT EXISTS (SELECT 1 FROM obs o WHERE o.opendata_id = b.opendata_id
                  AND o.period = m.period)""")
TENURE_AT_LOCATION_SQL = with_register("""
SELECT l.opendata_id, l.created_on,
  CAST(date_diff('month', l.created_on, coalesce(
    lead(l.created_on) OVER (PARTITION BY l.opendata_id ORDER BY l.created_on),
    b.updated_on + INTERVAL 1 MONTH)) AS INTEGER) AS months
FROM location l JOIN business b USING (opendata_id)""")
FIND_ORPHANS_SQL = """
SELECT key, opendata_id, created_on, ihk_branch_id FROM dump_branch d
WHERE opendata_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dump_business b WHERE b.opendata_id = d.opendata_id)"""
REGISTER_SIZE_TREND_SQL = with_register("""
SELECT coalesce(c.period, p.period) AS period,
  coalesce(c.employees_range, p.employees_range) AS employees_range,
  coalesce(c.businesses, 0) AS businesses,
  CASE WHEN coalesce(c.period, p.period) > (SELECT min(period) FROM load_time_snapshots)
       THEN coalesce(c.businesses, 0) - coalesce(p.businesses, 0) END AS change
FROM (SELECT period, employees_range, count(*) AS businesses
      FROM load_time_snapshots GROUP BY ALL) c
FULL JOIN (SELECT m.next_period AS period, s.employees_range, count(*) AS businesses
           FROM load_time_snapshots s
           JOIN (SELECT period, lead(period) OVER (ORDER BY period) AS next_period
                 FROM (SELECT DISTINCT period FROM load_time_snapshots)) m USING (period)
           WHERE m.next_period IS NOT NULL GROUP BY ALL) p
  ON p.period = c.period AND p.employees_range = c.employees_range""")
