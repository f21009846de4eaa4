"""What the reports return, stated as DuckDB SQL over the extract tables."""

from __future__ import annotations

from .register_sql import with_register

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY opendata_id ORDER BY created_on DESC) = 1"


# ---------------------------------------------------------------- histories at a date

SIZE_AS_OF_SQL = with_register(f"SELECT * FROM employees {_NEWEST}")
INDUSTRY_AS_OF_SQL = with_register(f"SELECT * FROM branch {_NEWEST}")
LOCATION_AS_OF_SQL = with_register(f"SELECT * FROM location {_NEWEST}")


# ---------------------------------------------------------------- snapshots as loaded

BUSINESS_TIMELINE_SQL = with_register("""
SELECT * FROM load_time_snapshots WHERE opendata_id = (
  SELECT opendata_id FROM obs GROUP BY opendata_id ORDER BY count(*) DESC, opendata_id LIMIT 1)""")

SNAPSHOT_MONTH_DIFF_SQL = with_register("""
SELECT opendata_id,
  CASE WHEN a.period IS NULL THEN 'entered' WHEN b.period IS NULL THEN 'left'
       ELSE 'changed' END AS change,
  CASE WHEN a.period IS NULL OR b.period IS NULL THEN []
       ELSE list_filter([
         CASE WHEN a.employees_range IS DISTINCT FROM b.employees_range
              THEN 'employees_range' END,
         CASE WHEN a.ihk_branch_id IS DISTINCT FROM b.ihk_branch_id THEN 'ihk_branch_id' END,
         CASE WHEN a.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
         CASE WHEN a.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END],
         lambda c: c IS NOT NULL) END AS changed_columns
FROM (SELECT * FROM load_time_snapshots WHERE period = (
        SELECT max(period) FROM obs WHERE period < (SELECT last_period FROM bounds))) a
FULL JOIN (SELECT * FROM load_time_snapshots WHERE period = (
        SELECT last_period FROM bounds)) b USING (opendata_id)
WHERE a.period IS NULL OR b.period IS NULL OR len(changed_columns) > 0""")

SIZE_MIX_BY_DISTRICT_SQL = with_register("""
SELECT s.period, s.bezirk, s.employees_range, count(*) AS businesses,
  count(*) / any_value(d.total) AS share
FROM load_time_snapshots s
JOIN (SELECT period, bezirk, count(*) AS total FROM load_time_snapshots GROUP BY ALL) d
  ON d.period = s.period AND d.bezirk IS NOT DISTINCT FROM s.bezirk
GROUP BY s.period, s.bezirk, s.employees_range""")

DENSITY_GRID_SQL = with_register("""
SELECT period, CAST(floor(latitude * 100) AS INTEGER) AS lat_cell,
  CAST(floor(longitude * 100) AS INTEGER) AS lon_cell, count(*) AS businesses
FROM load_time_snapshots GROUP BY ALL""")

DISTRICT_GROWTH_YOY_SQL = with_register("""
SELECT now.period, now.bezirk, now.businesses, before.businesses AS year_before,
  (now.businesses - before.businesses) / before.businesses AS growth
FROM (SELECT period, bezirk, count(*) AS businesses FROM load_time_snapshots GROUP BY ALL) now
LEFT JOIN (SELECT period, bezirk, count(*) AS businesses
           FROM load_time_snapshots GROUP BY ALL) before
  ON now.period = before.period + INTERVAL 1 YEAR AND now.bezirk IS NOT DISTINCT FROM before.bezirk
""")

ENTRIES_EXITS_BY_SECTION_SQL = with_register("""
SELECT period, branch_top_level_id, sum(entry) AS entries, sum(exit) AS exits
FROM (SELECT s.period, s.branch_top_level_id, CAST(s.period = b.created_on AS INTEGER) AS entry,
        CAST(s.period = b.updated_on AS INTEGER) AS exit
      FROM load_time_snapshots s JOIN business b USING (opendata_id))
WHERE entry + exit > 0 GROUP BY ALL""")

ENTRIES_BY_PLANNING_AREA_SQL = with_register("""
SELECT year(created_on) AS year, bezirk, planungsraum, count(*) AS entries
FROM load_time_snapshots
WHERE period = created_on AND period > (SELECT first_period FROM bounds) GROUP BY ALL""")


# ---------------------------------------------------------------- the newest month rebuilt

COLOCATED_ADDRESSES_SQL = with_register("""
SELECT latitude, longitude, count(*) AS businesses,
  count(DISTINCT branch_top_level_id) AS sections
FROM month_snapshot GROUP BY latitude, longitude HAVING count(*) > 1""", month=True)

UNUSED_TAXONOMY_ENTRIES_SQL = with_register("""
SELECT ihk_branch_id, ihk_branch_desc FROM branch_names n
WHERE NOT EXISTS (SELECT 1 FROM month_snapshot s WHERE s.ihk_branch_id = n.ihk_branch_id)""",
                                            month=True)


# ---------------------------------------------------------------- observations

BUSINESS_AGE_ANOMALIES_SQL = with_register("""
SELECT opendata_id, period, prev_age, age,
  CASE WHEN age < prev_age THEN 'decrease' ELSE 'jump' END AS kind
FROM (SELECT opendata_id, period, business_age AS age, lag(business_age) OVER seen AS prev_age,
        date_diff('month', lag(period) OVER seen, period) AS months
      FROM obs WINDOW seen AS (PARTITION BY opendata_id ORDER BY period))
WHERE age < prev_age OR 12 * (age - prev_age - 1) > months""")

TAXONOMY_LABEL_REVISIONS_SQL = with_register("""
SELECT ihk_branch_id, ihk_branch_desc, min(period) AS first_period, max(period) AS last_period,
  count(*) AS lines
FROM obs WHERE ihk_branch_id IS NOT NULL AND ihk_branch_desc IS NOT NULL GROUP BY ALL""")

TAXONOMY_CONFLICTS_SQL = with_register(" UNION ALL ".join(f"""
SELECT period, ihk_branch_id, '{column}' AS column_name,
  list_sort(list(DISTINCT CAST({column} AS VARCHAR))) AS observed
FROM obs WHERE ihk_branch_id IS NOT NULL AND {column} IS NOT NULL
GROUP BY period, ihk_branch_id HAVING count(DISTINCT {column}) > 1"""
    for column in ["ihk_branch_desc", "nace_id", "nace_desc", "branch_top_level_id",
                   "branch_top_level_desc"]))

POSTCODE_DISTRICT_CONFLICTS_SQL = with_register("""
SELECT postcode, list_sort(list(DISTINCT bezirk)) AS districts, count(*) AS lines
FROM obs WHERE postcode IS NOT NULL AND bezirk IS NOT NULL
GROUP BY postcode HAVING count(DISTINCT bezirk) > 1""")

AREA_HIERARCHY_CONFLICTS_SQL = with_register(" UNION ALL ".join(f"""
SELECT '{area}' AS level, {area} AS child, list_sort(list(DISTINCT {parent})) AS parents
FROM obs WHERE {area} IS NOT NULL AND {parent} IS NOT NULL
GROUP BY {area} HAVING count(DISTINCT {parent}) > 1"""
    for area, parent in [("planungsraum", "bezirksregion"), ("bezirksregion", "prognoseraum"),
                         ("prognoseraum", "bezirk")]))

SKIPPED_RELOCATIONS_SQL = with_register("""
SELECT o.opendata_id, o.period, o.latitude, o.longitude, l.latitude AS prev_latitude,
  l.longitude AS prev_longitude
FROM obs o ASOF JOIN location l ON l.opendata_id = o.opendata_id AND l.created_on <= o.period
WHERE l.created_on < o.period AND (l.latitude <> o.latitude OR l.longitude <> o.longitude)""")


# ---------------------------------------------------------------- histories

RELOCATIONS_BETWEEN_DISTRICTS_SQL = with_register("""
SELECT a.bezirk AS from_bezirk, b.bezirk AS to_bezirk, year(b.created_on) AS year,
  count(*) AS moves
FROM location a JOIN location b ON a.opendata_id = b.opendata_id AND b.created_on = (
  SELECT min(created_on) FROM location n
  WHERE n.opendata_id = a.opendata_id AND n.created_on > a.created_on)
GROUP BY ALL""")

INDUSTRY_SWITCHES_SQL = with_register("""
SELECT from_section, to_section, count(*) AS switches
FROM (SELECT n.branch_top_level_id AS from_section,
        lead(n.branch_top_level_id) OVER later AS to_section,
        lead(b.created_on) OVER later AS switched_on
      FROM branch b LEFT JOIN branch_names n USING (ihk_branch_id)
      WHERE b.ihk_branch_id IS NOT NULL
      WINDOW later AS (PARTITION BY b.opendata_id ORDER BY b.created_on))
WHERE switched_on IS NOT NULL GROUP BY ALL""")


# ---------------------------------------------------------------- presence over time

COHORT_SURVIVAL_SQL = with_register("""
SELECT b.created_on AS cohort, m.period,
  CAST(date_diff('month', b.created_on, m.period) AS INTEGER) AS months_since,
  count(*) AS cohort_size, count(o.opendata_id) AS active,
  count(o.opendata_id) / count(*) AS share
FROM business b
JOIN (SELECT CAST(unnest(generate_series(first_period, last_period, INTERVAL 1 MONTH)) AS DATE)
        AS period FROM bounds) m ON m.period >= b.created_on
LEFT JOIN obs o ON o.opendata_id = b.opendata_id AND o.period = m.period
GROUP BY b.created_on, m.period""")

SURVIVAL_BY_SECTION_SQL = with_register("""
SELECT e.branch_top_level_id, m AS months_since,
  count(*) FILTER (WHERE due <= (SELECT last_period FROM bounds)) AS entered,
  count(o.opendata_id) AS still_present,
  CASE WHEN entered > 0 THEN still_present / entered END AS share
FROM (SELECT opendata_id, branch_top_level_id, m, CAST(created_on + to_months(m) AS DATE) AS due
      FROM load_time_snapshots, (SELECT CAST(unnest(range(24)) AS INTEGER) AS m)
      WHERE period = created_on AND created_on > (SELECT first_period FROM bounds)) e
LEFT JOIN obs o ON o.opendata_id = e.opendata_id AND o.period = e.due
GROUP BY e.branch_top_level_id, m""")


# ---------------------------------------------------------------- map requests

LOOKUP_HOTSPOTS_SQL = with_register("""
SELECT row_number() OVER (ORDER BY count(*) DESC, latitude, longitude) AS rank,
  latitude, longitude, count(*) AS requests,
  EXISTS (SELECT 1 FROM location s WHERE CAST(s.latitude AS DOUBLE) = q.latitude
          AND CAST(s.longitude AS DOUBLE) = q.longitude) AS matched
FROM location_lookups q GROUP BY latitude, longitude
ORDER BY rank LIMIT 20""")

LOOKUP_HITS_DAILY_SQL = with_register("""
SELECT CAST(requested_at AS DATE) AS day, count(*) AS lookups,
  count(s.latitude) AS answered, count(DISTINCT (q.latitude, q.longitude)) AS points
FROM location_lookups q
LEFT JOIN (SELECT DISTINCT CAST(latitude AS DOUBLE) AS latitude,
             CAST(longitude AS DOUBLE) AS longitude
           FROM location JOIN branch USING (opendata_id) JOIN branch_names USING (ihk_branch_id)) s
  ON s.latitude = q.latitude AND s.longitude = q.longitude
GROUP BY day""")
