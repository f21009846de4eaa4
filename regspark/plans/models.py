"""Predictions over the register: exits, unknown size bands, request demand.

All three train and score on the cluster: a logistic regression from
Spark's ML library for exits, and grouped frequency tables for the size band
and the request forecast.  Nothing is collected but model coefficients and
scalars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


# ---------------------------------------------------------------------- exits

def exit_features(obs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per (business, month observed) with features and the label.

    ``exited`` is 1 when the business is never observed again and 0 when it is,
    also after a gap.  It is NULL where the next calendar month has no data at
    all, as then nobody can be seen to stay.
    Features: type, size band, section (codes; section 0 when missing), age (and
    whether it is missing), months since first seen, months observed so far,
    and whether the month follows a gap.
    """
    w = Window.partitionBy("opendata_id").orderBy("period")
    followed = obs.select(F.add_months("period", -1).alias("period"),
                          F.lit(True).alias("followed")).distinct()
    seq = obs.select(
        "opendata_id", "period",
        F.lead("period").over(w).alias("next_period"),
        F.lag("period").over(w).alias("prev_period"),
        F.row_number().over(w).alias("months_seen"))
    label = F.when(F.col("followed"), F.col("next_period").isNull().cast("double"))
    rows = snapshots.select("opendata_id", "period", "business_type", "business_age",
                            "employees_range", "branch_top_level_id", "created_on")
    return (rows.join(seq, ["opendata_id", "period"]).join(followed, "period", "left")
            .select("opendata_id", "period",
                    F.col("business_type").cast("double").alias("type_code"),
                    F.col("employees_range").cast("double").alias("band_code"),
                    (F.coalesce("branch_top_level_id", F.lit(-1)) + 1).cast("double")
                    .alias("section_code"),
                    F.coalesce("business_age", F.lit(0)).cast("double").alias("age"),
                    F.col("business_age").isNull().cast("double").alias("age_missing"),
                    (_month_index(F.col("period")) - _month_index(F.col("created_on")))
                    .cast("double").alias("tenure"),
                    F.col("months_seen").cast("double").alias("months_seen"),
                    (F.col("prev_period").isNotNull()
                     & (F.col("prev_period") != F.add_months("period", -1)))
                    .cast("double").alias("after_gap"),
                    label.alias("exited")))


def exit_model(train: DataFrame, reg_param: float = 0.0) -> Pipeline:
    """Logistic regression on one-hot codes and numeric features.

    Equal rows are trained on as one with their number as its weight, which gives
    the same model: training keeps its rows, and there are far fewer different ones.
    """
    features = [c for c in train.columns if c not in ("opendata_id", "period")]
    train = materialize(train.groupBy(*features).agg(F.count("*").cast("double").alias("rows")))
    coded = ["type_code", "band_code", "section_code"]
    onehot = OneHotEncoder(inputCols=[c for c in coded],
                           outputCols=[c + "_vec" for c in coded], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=[c + "_vec" for c in coded] + ["age", "age_missing", "tenure",
                                                 "months_seen", "after_gap"],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="exited", weightCol="rows",
                               regParam=reg_param, maxIter=100)
    return Pipeline(stages=[onehot, assemble, model]).fit(train)


def exit_prediction(obs: DataFrame, snapshots: DataFrame, month=None) -> DataFrame:
    """Score each business of ``month`` (default: the newest month) by the
    probability that it is absent the next month, trained on all earlier
    months whose next month is known."""
    features = materialize(exit_features(obs, snapshots))
    if month is None:
        month = obs.agg(F.max("period")).first()[0]
    train = features.filter(F.col("exited").isNotNull() & (F.col("period") < F.lit(month)))
    fitted = exit_model(train)
    scored = fitted.transform(features.filter(F.col("period") == F.lit(month)))
    return scored.select("opendata_id", "period",
                         vector_to_array("probability")[1].alias("exit_probability"))


# ---------------------------------------------------------------------- size bands

UNKNOWN_BAND = 15
#: Cells of similar businesses, from coarse to fine.
BAND_KEYS = [["branch_top_level_id"], ["branch_top_level_id", "business_type"],
             ["branch_top_level_id", "business_type", "bezirk"]]


def predict_bands(rows: DataFrame, known: DataFrame, weight: float = 100.0) -> DataFrame:
    """Add the likeliest size band of each row's cell, with its estimated share.

    A cell's bands are counted among the ``known`` businesses of the same
    section, type and district.  Its shares start from those of the next coarser
    cell, which count as ``weight`` businesses, so a cell with few known
    businesses follows the coarser one and a full cell its own counts.
    """
    finest = BAND_KEYS[-1]
    overall = known.groupBy("employees_range").agg(F.count("*").alias("n"))
    # one row per size band
    bands = [(r["employees_range"], r["n"]) for r in overall.orderBy("employees_range").collect()]
    total = sum(n for _, n in bands)
    start = F.array(*(F.struct(F.lit(b).alias("band"), F.lit(n / total).alias("share"))
                      for b, n in bands)).cast("array<struct<band:int,share:double>>")
    cells = rows.select(*finest).distinct().select("*", F.inline(start))
    for keys in BAND_KEYS:
        counts = known.groupBy(*keys, F.col("employees_range").alias("band")).agg(
            F.count("*").alias("n"))
        sizes = counts.groupBy(*keys).agg(F.sum("n").alias("size"))
        for table, on in ((counts, [*keys, "band"]), (sizes, keys)):
            same = [F.col("c." + k).eqNullSafe(F.col("t." + k)) for k in on]
            value = table.columns[-1]
            cells = (cells.alias("c").join(table.alias("t"), same, "left")
                     .select("c.*", F.coalesce("t." + value, F.lit(0)).alias(value)))
        share = (F.col("n") + weight * F.col("share")) / (F.col("size") + weight)
        cells = cells.select(*finest, "band", share.alias("share"))
    best = cells.groupBy(*finest).agg(
        F.max(F.struct("share", (-F.col("band")).alias("smaller"))).alias("best"))
    same = [F.col("r." + k).eqNullSafe(F.col("b." + k)) for k in finest]
    return rows.alias("r").join(best.alias("b"), same, "left").select(
        "r.*", (-F.col("best.smaller")).alias("predicted_band"),
        F.col("best.share").alias("confidence"))


def size_band_imputation(snapshot: DataFrame) -> DataFrame:
    """Likely size band for businesses of a month whose band is unknown."""
    known = snapshot.filter(F.col("employees_range") != UNKNOWN_BAND)
    unknown = snapshot.filter(F.col("employees_range") == UNKNOWN_BAND) \
        .select("opendata_id", "branch_top_level_id", "business_type", "bezirk")
    return predict_bands(unknown, known).select(
        "opendata_id", "predicted_band", "confidence")


def band_holdout_accuracy(snapshot: DataFrame, fraction: float = 0.2, seed: int = 7):
    """(accuracy, majority-band accuracy) on a hash-chosen held-out share of
    the known bands."""
    known = snapshot.filter(F.col("employees_range") != UNKNOWN_BAND)
    u = F.pmod(F.xxhash64("opendata_id", F.lit(seed)), F.lit(1000)) / 1000.0
    held = known.filter(u < fraction)
    train = known.filter(u >= fraction)
    pred = predict_bands(held.select("opendata_id", "branch_top_level_id", "business_type",
                                     "bezirk", "employees_range"), train)
    majority = train.groupBy("employees_range").count().orderBy(
        F.col("count").desc(), "employees_range").first()[0]
    row = pred.agg(F.avg((F.col("predicted_band") == F.col("employees_range")).cast("double")),
                   F.avg((F.col("employees_range") == F.lit(majority)).cast("double"))).first()
    return row[0], row[1]


# ---------------------------------------------------------------------- requests

def request_districts(lookups: DataFrame, location: DataFrame, session_tz: str = "UTC"
                      ) -> DataFrame:
    """Each request with its UTC day and the district of the position it hit.

    The district is the most common district among positions stored at that
    exact point (smallest name on a tie); requests that hit no stored
    position fall in the NULL district.
    """
    at_point = (location.groupBy(F.col("latitude").cast("double").alias("latitude"),
                                 F.col("longitude").cast("double").alias("longitude"), "bezirk")
                .agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("latitude", "longitude").orderBy(F.col("n").desc(), "bezirk")
    district = (at_point.withColumn("_r", F.row_number().over(best)).filter("_r = 1")
                .select("latitude", "longitude", "bezirk"))
    return (lookups.join(district, ["latitude", "longitude"], "left")
            .select("lookup_id", F.to_date(F.to_utc_timestamp("requested_at", session_tz))
                    .alias("day"), "bezirk"))


def lookup_demand_forecast(requests: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily requests per district for the ``horizon_days`` after the log ends.

    Seasonal-naive by weekday: the forecast for a day is the district's mean
    count on that weekday over the whole log (days without requests count as
    zero), so every district that was ever asked for has a forecast.
    """
    first_day, last_day = requests.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return requests.select("bezirk", "day", F.lit(0.0).alias("forecast_lookups"))

    def weekdays(start: dt.date, days: int) -> DataFrame:
        dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
        return requests.sparkSession.range(1).select(F.explode(dates).alias("day")).withColumn(
            "weekday", F.dayofweek("day"))

    logged = weekdays(first_day, (last_day - first_day).days + 1).groupBy("weekday").agg(
        F.count("*").alias("n_days"))
    per_weekday = (requests.groupBy("bezirk", F.dayofweek("day").alias("weekday"))
                   .agg(F.count("*").alias("n")).join(logged, "weekday")
                   .groupBy("bezirk").agg(F.map_from_entries(F.collect_list(F.struct(
                       "weekday", F.col("n") / F.col("n_days")))).alias("means")))
    ahead = F.sequence(F.lit(last_day + dt.timedelta(days=1)),
                       F.lit(last_day + dt.timedelta(days=horizon_days)))
    return (per_weekday.select("bezirk", "means", F.explode(ahead).alias("day"))
            .select("bezirk", "day", F.coalesce(F.try_element_at("means", F.dayofweek("day")),
                                                F.lit(0.0)).alias("forecast_lookups")))
