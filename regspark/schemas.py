"""Column lists and table schemas of the register."""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen fields of an extract line, in the order used for raw output.
EXTRACT_FIELDS = [
    "opendata_id", "business_type", "business_age", "employees_range",
    "latitude", "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum",
    "bezirksregion", "planungsraum", "ihk_branch_id", "ihk_branch_desc",
    "nace_id", "nace_desc", "branch_top_level_id", "branch_top_level_desc",
]

AREA_FIELDS = ["bezirk", "planungsraum", "bezirksregion", "prognoseraum", "ortsteil"]
TAXONOMY_VALUE_FIELDS = ["ihk_branch_desc", "nace_id", "nace_desc",
                         "branch_top_level_id", "branch_top_level_desc"]

COORD = T.DecimalType(8, 5)

# Cleaned observation: one per business and period.
OBS_COLUMNS = [
    "opendata_id", "period", "business_type", "business_age", "employees_range",
    "latitude", "longitude", "postcode", "bezirk", "ortsteil", "prognoseraum",
    "bezirksregion", "planungsraum", "ihk_branch_id", "ihk_branch_desc",
    "nace_id", "nace_desc", "branch_top_level_id", "branch_top_level_desc",
]

RAW_COLUMNS = ["file_id", "period"] + EXTRACT_FIELDS + ["n_fields"]
REJECT_COLUMNS = RAW_COLUMNS + ["reason"]

BUSINESS_COLUMNS = ["opendata_id", "business_type", "created_on", "updated_on", "business_age"]
SIZE_COLUMNS = ["opendata_id", "created_on", "employees_range"]
INDUSTRY_COLUMNS = ["opendata_id", "created_on", "ihk_branch_id"]
LOCATION_COLUMNS = ["opendata_id", "created_on", "latitude", "longitude", "postcode",
                    "bezirk", "planungsraum", "bezirksregion", "prognoseraum", "ortsteil"]
TAXONOMY_COLUMNS = ["ihk_branch_id", "ihk_branch_desc", "nace_id", "nace_desc",
                    "branch_top_level_id", "branch_top_level_desc"]

SNAPSHOT_COLUMNS = [
    "opendata_id", "business_type", "business_age", "employees_range", "latitude",
    "longitude", "postcode", "bezirk", "planungsraum", "bezirksregion", "prognoseraum",
    "ortsteil", "ihk_branch_id", "nace_id", "branch_top_level_id", "created_on", "period",
]

LOOKUP_COLUMNS = [
    "opendata_id", "created_on", "bezirk", "planungsraum", "prognoseraum",
    "business_age", "business_type", "business_type_desc", "employees_range",
    "employees_desc", "branch_top_level_id", "branch_top_level_desc",
    "ihk_branch_id", "ihk_branch_desc", "nace_id", "nace_desc",
]

BUSINESS_SCHEMA = T.StructType([
    T.StructField("opendata_id", T.StringType()),
    T.StructField("business_type", T.IntegerType()),
    T.StructField("created_on", T.DateType()),
    T.StructField("updated_on", T.DateType()),
    T.StructField("business_age", T.IntegerType()),
])
SIZE_SCHEMA = T.StructType([
    T.StructField("opendata_id", T.StringType()),
    T.StructField("created_on", T.DateType()),
    T.StructField("employees_range", T.IntegerType()),
])
INDUSTRY_SCHEMA = T.StructType([
    T.StructField("opendata_id", T.StringType()),
    T.StructField("created_on", T.DateType()),
    T.StructField("ihk_branch_id", T.IntegerType()),
])
LOCATION_SCHEMA = T.StructType([
    T.StructField("opendata_id", T.StringType()),
    T.StructField("created_on", T.DateType()),
    T.StructField("latitude", COORD),
    T.StructField("longitude", COORD),
    T.StructField("postcode", T.IntegerType()),
] + [T.StructField(c, T.StringType()) for c in AREA_FIELDS])
TAXONOMY_SCHEMA = T.StructType([
    T.StructField("ihk_branch_id", T.IntegerType()),
    T.StructField("ihk_branch_desc", T.StringType()),
    T.StructField("nace_id", T.IntegerType()),
    T.StructField("nace_desc", T.StringType()),
    T.StructField("branch_top_level_id", T.IntegerType()),
    T.StructField("branch_top_level_desc", T.StringType()),
])
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("opendata_id", T.StringType()),
    T.StructField("business_type", T.IntegerType()),
    T.StructField("business_age", T.IntegerType()),
    T.StructField("employees_range", T.IntegerType()),
    T.StructField("latitude", COORD),
    T.StructField("longitude", COORD),
    T.StructField("postcode", T.IntegerType()),
] + [T.StructField(c, T.StringType()) for c in
     ["bezirk", "planungsraum", "bezirksregion", "prognoseraum", "ortsteil"]] + [
    T.StructField("ihk_branch_id", T.IntegerType()),
    T.StructField("nace_id", T.IntegerType()),
    T.StructField("branch_top_level_id", T.IntegerType()),
    T.StructField("created_on", T.DateType()),
    T.StructField("period", T.DateType()),
])
REJECT_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("period", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS]
    + [T.StructField("n_fields", T.IntegerType()), T.StructField("reason", T.StringType())]
)
LOADS_SCHEMA = T.StructType([
    T.StructField("period", T.DateType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
])
