"""Row changes that turn live tables into rebuilt ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BUSINESS_COLUMNS, INDUSTRY_COLUMNS

CHANGE_COLUMNS = {
    "table_name": "string", "action": "string", "key": "bigint", "opendata_id": "string",
    "created_on": "date", "business_type": "int", "updated_on": "date", "business_age": "int",
    "ihk_branch_id": "int",
}


def table_changes(live: DataFrame, target: DataFrame, table: str, columns: list[str],
                  match: list[str]) -> DataFrame:
    """Inserts, updates and deletes that make ``live`` equal ``target``.

    ``live`` has a unique ``key`` besides ``columns``.  Rows match on the
    ``match`` columns, NULL equalling NULL, but a live row without an
    ``opendata_id`` matches nothing.  Of several live rows for one target the one
    with the smallest key is kept.  Repeated rows are told apart by key, so an id
    that very many rows share is never gathered in one task.
    """
    rest = [c for c in columns if c not in match]
    kept = (live.where("opendata_id is not null").groupBy(*match)
            .agg(F.min(F.struct("key", *rest)).alias("held")).alias("k"))
    same = [F.col("t." + c).eqNullSafe(F.col("k." + c)) for c in match]
    matched = target.select(*columns).alias("t").join(kept, same, "left")
    differs = F.lit(False)
    for c in rest:
        differs = differs | ~F.col("t." + c).eqNullSafe(F.col("held." + c))
    action = F.when(F.col("held").isNull(), "insert").when(differs, "update")
    changed = matched.select(action.alias("action"), F.col("held.key").alias("key"),
                             *("t." + c for c in columns)).where("action is not null")
    in_use = matched.where("held is not null").select(F.col("held.key").alias("key"))
    gone = live.join(in_use, "key", "left_anti").select(
        F.lit("delete").alias("action"), "key", *columns)
    every = changed.unionByName(gone).withColumn("table_name", F.lit(table))
    return every.select(*((F.col(c) if c in every.columns else F.lit(None)).cast(kind).alias(c)
                          for c, kind in CHANGE_COLUMNS.items()))


def register_changes(live_business: DataFrame, live_branch: DataFrame, business: DataFrame,
                     branch: DataFrame) -> DataFrame:
    """Changes for the business table and the industry history together."""
    return table_changes(live_business, business, "business", BUSINESS_COLUMNS,
                         ["opendata_id"]).union(
        table_changes(live_branch, branch, "branch", INDUSTRY_COLUMNS, INDUSTRY_COLUMNS))


def apply_changes(live: DataFrame, changes: DataFrame, table: str, columns: list[str]
                  ) -> DataFrame:
    """``live`` with its changes applied; inserted rows have no key yet."""
    own = changes.where(F.col("table_name") == table)
    untouched = live.join(own.where("key is not null").select("key"), "key", "left_anti")
    return untouched.select("key", *columns).union(
        own.where("action != 'delete'").select("key", *columns))
