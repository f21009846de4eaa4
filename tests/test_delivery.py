"""CSV archives, table setup, and delivery to and repair of a database."""

import datetime as dt
from collections import Counter

import pytest

from compare import spark_rows
from extract_builder import FIELDS, base_line, monthly, write_extracts
from regspark.operators import repair


def rows_of(df, columns=None) -> Counter:
    return Counter(spark_rows(df, columns or df.columns))


def write_csv(folder, file_id, names, lines, ending="\n"):
    """Write a delivery with all cells quoted, in the order of ``names``."""
    (folder / f"file_id={file_id}").mkdir(parents=True)
    text = [",".join(names)]
    for line in lines:
        cells = [line.get(n.lower()) for n in names]
        text.append(",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in cells))
    (folder / f"file_id={file_id}" / "extract.csv").write_text(ending.join(text) + ending,
                                                               encoding="utf-8", newline="")


@pytest.fixture()
def archive(tmp_path, spark):
    """The same lines as CSV files with reordered headers and as parsed tables."""
    odd = base_line(opendata_id="2", bezirk='Mitte, "Nord"\nund Süd ', ortsteil=" a\\b ", nace_desc="")
    months = [(1, [base_line(opendata_id="1"), odd, base_line(latitude="0")]),
              (2, [base_line(opendata_id="1", postcode="10117"), base_line(opendata_id=None)]), (3, [])]
    write_extracts(str(tmp_path / "tables"),
                   [monthly(dt.date(2024, m, 1), m, lines) for m, lines in months])
    orders = {1: FIELDS[::-1], 2: [f.upper() for f in FIELDS[5:] + FIELDS[:5]], 3: FIELDS}
    for m, lines in months:
        write_csv(tmp_path / "csv", m, orders[m], lines, "\r\n" if m == 2 else "\n")
    return str(tmp_path)


def test_changes_handle_repeated_and_missing_ids(spark):
    kind = "key long, opendata_id string, created_on date, ihk_branch_id int"
    day = dt.date(2024, 1, 1)
    live = spark.createDataFrame([(3, "a", day, None), (2, "a", day, None), (4, None, day, 1),
                                  (5, "gone", day, 1), (6, "b", day, 1)], kind)
    target = spark.createDataFrame([("a", day, None), ("b", day, 2)],
                                   "opendata_id string, created_on date, ihk_branch_id int")
    found = repair.table_changes(live, target, "branch", target.columns, target.columns).collect()
    assert {(r.action, r.key, r.opendata_id, r.ihk_branch_id) for r in found} == {
        ("delete", 3, "a", None), ("delete", 4, None, 1), ("delete", 5, "gone", 1),
        ("delete", 6, "b", 1), ("insert", None, "b", 2)}
