"""Learning jobs on the warehouse data, with Spark ML.

* ``trip_duration_model``: predicts a trip's duration from its start
  station, start time and rider data.  Station effects are target-encoded
  from the training split by one aggregation (a station table, not a
  1,500-wide one-hot vector), then a gradient-boosted tree model learns the
  rest.  Evaluated on a held-out split against predicting the mean.
* ``station_demand_forecast``: next-day departures per station from the
  daily fact history, by a regression on recent lags (1 day, 7 days, 7- and
  28-day means) and the weekday.  The history is completed with zero days
  per station by expanding each station's own date span, not by pairing
  all stations with all days.

Training data is read, featurised and fitted on the executors; only model
parameters reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwright.functions.dates import utc_day, utc_wall_clock
from dockwright.functions.text import normalised_label
from dockwright.operators.cleaning import latest_per_trip
from dockwright.operators.facts import daily_fact

# Longer trips are bikes not returned properly: the model does not learn from them, but is scored on them too.
MAX_DURATION_SEC = 86_400


def duration_examples(trips: DataFrame) -> DataFrame:
    """Usable trips with raw features and ``label`` = log(1 + duration in seconds)."""
    ok = (
        F.col("trip_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("start_station_id").isNotNull()
        & (F.col("duration_sec") > 0)
    )
    wall = utc_wall_clock("start_date")
    age = F.when(
        F.col("member_birth_year").between(1900, 2018), F.lit(2018) - F.col("member_birth_year")
    ).otherwise(F.lit(-1))
    return trips.where(ok).select(
        "trip_id",
        "start_station_id",
        F.hour(wall).cast("double").alias("hour"),
        F.dayofweek(utc_day("start_date")).cast("double").alias("weekday"),
        F.coalesce(normalised_label("subscriber_type"), F.lit("unknown")).alias("rider_type"),
        F.coalesce(normalised_label("member_gender"), F.lit("unknown")).alias("gender"),
        age.cast("double").alias("age"),
        F.when(F.col("bike_share_for_all_trip") == "Yes", 1.0).otherwise(0.0).alias("discount"),
        F.log1p(F.col("duration_sec").cast("double")).alias("label"),
    )


def _station_encoding(train: DataFrame) -> DataFrame:
    return train.groupBy("start_station_id").agg(
        F.avg("label").alias("station_mean"), F.log1p(F.count(F.lit(1)).cast("double")).alias("station_n")
    )


def _encode(df: DataFrame, encoding: DataFrame, global_mean: float) -> DataFrame:
    # One row per station goes to the trips: dealt by station, the busiest station's trips would be one task.
    return df.join(F.broadcast(encoding), "start_station_id", "left").select(
        *df.columns,
        F.coalesce(F.col("station_mean"), F.lit(global_mean)).alias("station_mean"),
        F.coalesce(F.col("station_n"), F.lit(0.0)).alias("station_n"),
    )


def fit_duration_model(train: DataFrame, max_iter: int = 12, max_depth: int = 4):
    """Fit the duration model on ``duration_examples`` rows; returns (model, encoding, mean)."""
    global_mean = train.agg(F.avg("label")).first()[0]
    encoding = _station_encoding(train)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="rider_type", outputCol="rider_idx", handleInvalid="keep"),
            StringIndexer(inputCol="gender", outputCol="gender_idx", handleInvalid="keep"),
            VectorAssembler(
                inputCols=["station_mean", "station_n", "hour", "weekday", "rider_idx", "gender_idx", "age", "discount"],
                outputCol="features",
            ),
            GBTRegressor(
                featuresCol="features",
                labelCol="label",
                maxIter=max_iter,
                maxDepth=max_depth,
                stepSize=0.1,
                minInstancesPerNode=200,
                subsamplingRate=0.8,
                seed=7,
            ),
        ]
    )
    encoded = _encode(train, encoding, global_mean).persist()
    model = pipeline.fit(encoded)
    encoded.unpersist()
    return model, encoding, global_mean


def _metrics(pred: DataFrame, split: str, baseline: float) -> DataFrame:
    err = F.col("prediction") - F.col("label")
    return pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg((F.lit(baseline) - F.col("label")) ** 2)).alias("baseline_rmse"),
        F.avg(F.abs(F.expm1("prediction") - F.expm1("label"))).alias("mae_sec"),
    ).select(F.lit(split).alias("split"), "*")


def trip_duration_model(trips: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Train on one part of the trips, report accuracy on it and on the held-out rest.

    A trip counts once, by its latest delivery, and its id decides on which side
    it is, so that no trip is on both.  Training leaves out trips of over a day.

    Columns: split ('train' or 'test'), rows, rmse and baseline_rmse (on
    log(1 + seconds); the baseline predicts the training mean) and mae_sec.
    """
    examples = duration_examples(latest_per_trip(trips)).persist()
    held_out = F.pmod(F.xxhash64("trip_id", F.lit(seed)), F.lit(1_000_000)) < int(test_fraction * 1_000_000)
    train = examples.where(~held_out & (F.col("label") <= F.log1p(F.lit(float(MAX_DURATION_SEC)))))
    test = examples.where(held_out)
    model, encoding, mean = fit_duration_model(train)
    scored_train = model.transform(_encode(train, encoding, mean))
    scored_test = model.transform(_encode(test, encoding, mean))
    return _metrics(scored_train, "train", mean).unionByName(_metrics(scored_test, "test", mean))


# --- demand forecast -----------------------------------------------------------

_LAGS = ["lag1", "lag7", "mean7", "mean28"]


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures (fact ``total_trips``) per station and day, zero on days without trips.

    Each station's calendar runs from its first day with trips to the last day
    of the whole history, so quiet days at the end count as zero.
    """
    fact = daily_fact(trips).where(F.col("start_station_id").isNotNull())
    last_day = fact.agg(F.max("trip_date")).first()[0]
    span = fact.groupBy("start_station_id").agg(F.min("trip_date").alias("d0"))
    calendar = span.select("start_station_id", F.explode(F.sequence("d0", F.lit(last_day).cast("date"))).alias("trip_date"))
    return calendar.join(fact.select("start_station_id", "trip_date", "total_trips"), ["start_station_id", "trip_date"], "left").select(
        "start_station_id", "trip_date", F.coalesce("total_trips", F.lit(0)).cast("double").alias("departures")
    )


def _with_lags(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("start_station_id").orderBy("trip_date")
    return daily.select(
        "*",
        F.lag("departures", 1).over(w).alias("lag1"),
        F.lag("departures", 7).over(w).alias("lag7"),
        F.avg("departures").over(w.rowsBetween(-7, -1)).alias("mean7"),
        F.avg("departures").over(w.rowsBetween(-28, -1)).alias("mean28"),
        F.dayofweek("trip_date").cast("double").alias("weekday"),
    )


def _forecast_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=_LAGS + ["weekday"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="departures", regParam=0.01),
        ]
    )


def _complete(df: DataFrame) -> DataFrame:
    return df.where(F.col("lag7").isNotNull() & F.col("mean28").isNotNull())


def station_demand_forecast(trips: DataFrame) -> DataFrame:
    """Per station: predicted departures for the day after its last day with trips.

    Columns: start_station_id, forecast_date, predicted_departures (>= 0),
    recent_mean (the naive 7-day mean, for comparison).
    """
    daily = station_daily_departures(trips)
    model = _forecast_pipeline().fit(_complete(_with_lags(daily)))
    # The next day's features: append one empty day per station and recompute lags.
    nxt = daily.groupBy("start_station_id").agg(F.max("trip_date").alias("d")).select(
        "start_station_id", F.date_add("d", 1).alias("trip_date"), F.lit(None).cast("double").alias("departures")
    )
    feats = _with_lags(daily.unionByName(nxt)).join(nxt.select("start_station_id", "trip_date"), ["start_station_id", "trip_date"])
    feats = feats.fillna(0.0, subset=_LAGS)
    return model.transform(feats).select(
        "start_station_id",
        F.col("trip_date").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_departures"),
        F.col("mean7").alias("recent_mean"),
    )


def demand_backtest(trips: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Fit on all but the last ``holdout_days`` days and score those days.

    One row: rows scored, model MAE and the MAE of two naive forecasts
    (yesterday's value, the 7-day mean).
    """
    daily = _complete(_with_lags(station_daily_departures(trips)))
    last = daily.agg(F.max("trip_date")).first()[0]
    if last is None:
        raise ValueError("no trips to forecast from")
    cutoff = last - dt.timedelta(days=holdout_days)
    model = _forecast_pipeline().fit(daily.where(F.col("trip_date") <= F.lit(cutoff)))
    scored = model.transform(daily.where(F.col("trip_date") > F.lit(cutoff)))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prediction") - F.col("departures"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("departures"))).alias("yesterday_mae"),
        F.avg(F.abs(F.col("mean7") - F.col("departures"))).alias("mean7_mae"),
    )
