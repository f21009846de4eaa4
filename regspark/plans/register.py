"""The register built in bulk from delivered extracts.

``RegisterBuild`` wires the operators together lazily: each attribute is a
DataFrame plan over the extract tables, so a report that needs only the
business table never plans the location fold.  Nothing is collected to the
driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, history, snapshots
from ..session import materialize, session_time_zone
from ..sources import extracts


@dataclass
class RegisterBuild:
    """All register tables derived from ``extract_files`` and ``extract_rows``."""

    files: DataFrame
    rows: DataFrame
    session_tz: str = "UTC"
    materialize_obs: bool = True
    materialize_lines: bool = False

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str,
                 materialize_obs: bool = True) -> "RegisterBuild":
        """Build from the ``extract_files`` and ``extract_rows`` tables of a folder.

        With ``materialize_obs`` the cleaned observations are computed once
        and shared by every table derived from them; turn it
        off for a job that reads them only once.
        """
        return cls(extracts.read_extract_files(spark, data_dir),
                   extracts.read_extract_rows(spark, data_dir),
                   session_time_zone(spark), materialize_obs)

    @cached_property
    def files_with_periods(self) -> DataFrame:
        return extracts.with_periods(self.files, self.session_tz)

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of the files in force for their period."""
        return extracts.read_extracts(self.files, self.rows, self.session_tz,
                                      effective_only=True)

    @cached_property
    def annotated(self) -> DataFrame:
        """Lines with cleaned values, line-level reject reasons and whether they are kept.

        Both the observations and the rejects are derived from these; a job
        that needs both sets ``materialize_lines`` so the lines are cleaned
        and compared once instead of once per branch.  Stored lines hold their
        raw cells only where they are rejects.
        """
        marked = clean.clean_lines(self.lines)
        return materialize(clean.without_kept_cells(marked)) if self.materialize_lines else marked

    @cached_property
    def obs(self) -> DataFrame:
        """Cleaned observations, one per business and period.

        Materialized, every table derived here reads the stored columns it
        needs instead of cleaning the raw lines again.  After de-duplication
        an id has at most one row per month, so grouping by id cannot be
        skewed.
        """
        marked = (self.annotated if self.materialize_lines
                  else clean.clean_lines(self.lines, for_rejects=False))
        obs = clean.observations(marked)
        return materialize(obs) if self.materialize_obs else obs

    @cached_property
    def delivered(self) -> DataFrame:
        """Cleaned observations of every file, superseded ones included.

        Each delivery is cleaned by itself, as if it were a month of its own.
        """
        lines = extracts.read_extracts(self.files, self.rows, self.session_tz)
        own = lines.withColumn("period", F.struct("file_id", "period"))
        return clean.observations(clean.clean_lines(own, for_rejects=False)).withColumns({
            "file_id": F.col("period.file_id"), "period": F.col("period.period")})

    @cached_property
    def rejects(self) -> DataFrame:
        return clean.rejected(self.annotated)

    @cached_property
    def business(self) -> DataFrame:
        return history.register_businesses(self.obs)

    @cached_property
    def employees(self) -> DataFrame:
        return history.size_history(self.obs)

    @cached_property
    def branch(self) -> DataFrame:
        return history.industry_history(self.obs)

    @cached_property
    def location(self) -> DataFrame:
        return history.location_history(self.obs)

    @cached_property
    def branch_names(self) -> DataFrame:
        return history.taxonomy_table(self.obs)

    @cached_property
    def load_time_snapshots(self) -> DataFrame:
        return snapshots.load_time_snapshots(self.obs)

    def month_snapshot(self, date) -> DataFrame:
        return snapshots.month_snapshot(self.business, self.employees, self.branch,
                                        self.location, self.branch_names, date)
