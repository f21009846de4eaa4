"""Spark jobs for a business register published as monthly CSV extracts.

The package cleans raw extract lines, quarantines the lines it cannot load,
folds the accepted observations into a business table, three attribute
histories (size band, industry, position) and an industry taxonomy, and builds
one register snapshot per month.  Reports, coordinate look-ups, exports and
streaming monitors sit on top.

Sub-packages:

* ``sources``   - reading extracts, stored tables, dumps; Parquet/JSON/JDBC sinks
* ``functions`` - column expressions (cleaning, code lists, geometry)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, histories,
  as-of selection, snapshots, look-ups)
* ``plans``     - whole jobs: bulk build, monthly load, backfill, reports
* ``streaming`` - Structured Streaming jobs over arriving files and requests
"""

__all__ = ["session"]
