"""Build small extract tables (files and lines) for tests.

All businesses, places, labels and ids written here are made up for the
tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

FIELDS = ["opendata_id", "business_type", "business_age", "employees_range", "latitude",
          "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum", "bezirksregion",
          "planungsraum", "ihk_branch_id", "ihk_branch_desc", "nace_id", "nace_desc",
          "branch_top_level_id", "branch_top_level_desc"]

TYPE_LABELS = {0: "Kleingewerbetreibender", 1: "im Handelsregister eingetragen", 2: "sonstige"}
BAND_LABELS = {0: "0", 1: "1 - 3 Beschäftigte", 2: "4 - 6 Beschäftigte",
               3: "7 - 9 Beschäftigte", 4: "10 - 19 Beschäftigte", 15: "unbekannt"}


def base_line(**cells) -> dict:
    """A valid raw line; keyword arguments replace cells."""
    line = {
        "opendata_id": "900000000001", "business_type": "Kleingewerbetreibender",
        "business_age": "5", "employees_range": "1 - 3 Beschäftigte",
        "latitude": "52.5200066", "longitude": "13.4049540", "postcode": "10115",
        "bezirk": "Mitte", "ortsteil": "Mitte", "prognoseraum": "Zentrum",
        "bezirksregion": "Region A", "planungsraum": "Area A", "ihk_branch_id": "56101",
        "ihk_branch_desc": "Restaurants", "nace_id": "5610", "nace_desc": "Class 5610",
        "branch_top_level_id": "9", "branch_top_level_desc": "Gastgewerbe",
        "n_fields": 18,
    }
    line.update(cells)
    return line


def encoded_line(id_, type_, age, band, branch, lat, lon) -> dict:
    """A raw line from encoded values (the history scenario's notation)."""
    return base_line(
        opendata_id=str(id_), business_type=TYPE_LABELS[type_],
        business_age="" if age is None else str(age), employees_range=BAND_LABELS[band],
        latitude=str(lat), longitude=str(lon),
        ihk_branch_id="" if branch is None else str(branch),
        ihk_branch_desc=None if branch is None else f"Industry {branch}",
        nace_id=None if branch is None else str(branch // 10),
        nace_desc=None if branch is None else f"Class {branch // 10}",
        branch_top_level_id=None if branch is None else str(branch // 100),
        branch_top_level_desc=None if branch is None else f"Section {branch // 100}")


def write_extracts(folder: str, deliveries: list[tuple]) -> str:
    """Write ``extract_files`` and ``extract_rows`` into ``folder``.

    ``deliveries`` holds (file_id, file_name, arrived_at, lines) tuples.
    """
    os.makedirs(folder, exist_ok=True)
    header = ",".join(FIELDS)
    files = pa.table({
        "file_id": pa.array([d[0] for d in deliveries], pa.int64()),
        "file_name": pa.array([d[1] for d in deliveries], pa.string()),
        "header": pa.array([header for _ in deliveries], pa.string()),
        "arrived_at": pa.array([d[2] for d in deliveries], pa.timestamp("us", tz="UTC")),
    })
    rows = {"file_id": [], "n_fields": []}
    for f in FIELDS:
        rows[f] = []
    for file_id, _, _, lines in deliveries:
        for line in lines:
            rows["file_id"].append(file_id)
            rows["n_fields"].append(line.get("n_fields", 18))
            for f in FIELDS:
                rows[f].append(line.get(f))
    table = pa.table({"file_id": pa.array(rows["file_id"], pa.int64()),
                      **{f: pa.array(rows[f], pa.string()) for f in FIELDS},
                      "n_fields": pa.array(rows["n_fields"], pa.int32())})
    pq.write_table(files, os.path.join(folder, "extract_files.parquet"))
    pq.write_table(table, os.path.join(folder, "extract_rows.parquet"))
    return folder


def monthly(period: dt.date, file_id: int, lines: list[dict], delay_days: int = 3) -> tuple:
    """A delivery for ``period`` arriving a few days into the next month."""
    nxt = dt.date(period.year + (period.month == 12), period.month % 12 + 1, 1)
    arrived = dt.datetime(nxt.year, nxt.month, nxt.day, 9, 0, tzinfo=dt.timezone.utc) \
        + dt.timedelta(days=delay_days)
    return (file_id, f"register_extract_{period.month:02d}-{period.year}.csv", arrived, lines)


# The three-month history scenario: (period, id, type, age, band, branch, lat, lon)
HISTORY_SCENARIO = [
    ("2023-11-01", 1, 0, 5, 1, 100, 52.5, 13.4),
    ("2023-12-01", 1, 0, 5, 1, 100, 52.5, 13.4),
    ("2024-01-01", 1, 0, 6, 1, 100, 52.5, 13.4),
    ("2023-11-01", 2, 0, 9, 1, 100, 52.5, 13.4),
    ("2023-12-01", 2, 1, 9, 2, 200, 52.5, 13.4),
    ("2024-01-01", 2, 1, None, 1, 100, 52.5, 13.4),
    ("2023-11-01", 3, 1, 2, 3, 200, 52.1, 13.1),
    ("2023-12-01", 3, 1, 2, 3, 200, 52.1, 13.2),
    ("2024-01-01", 3, 1, 2, 3, 200, 52.3, 13.2),
    ("2023-11-01", 4, 0, 1, 0, 100, 52.2, 13.3),
    ("2024-01-01", 4, 0, 1, 0, 100, 52.2, 13.3),
    ("2023-11-01", 5, 2, 100, 15, 200, 52.4, 13.6),
    ("2023-12-01", 6, 0, 0, 1, None, 52.7, 13.7),
    ("2024-01-01", 6, 0, 0, 1, 100, 52.7, 13.7),
    ("2023-11-01", 7, 1, 3, 4, 100, 52.5, 13.4),
    ("2023-12-01", 7, 1, 3, 4, None, 52.6, 13.5),
    ("2024-01-01", 7, 1, 3, 4, 200, 52.6, 13.5),
]


def history_deliveries() -> list[tuple]:
    by_period: dict[str, list[dict]] = {}
    for period, *values in HISTORY_SCENARIO:
        by_period.setdefault(period, []).append(encoded_line(*values))
    out = []
    for i, period in enumerate(sorted(by_period)):
        out.append(monthly(dt.date.fromisoformat(period), 100 + i, by_period[period]))
    return out
