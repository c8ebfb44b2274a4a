"""Nightly reloads of days that received late trips, with every published version kept.

A load runs each day at 05:00 UTC.  A row enters its day with the first load
after it landed, but not before the load of the following day.  Every load that
brings a day new rows publishes the day's total anew.  Versions are only ever
appended, so an earlier report can be reproduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.functions.dates import DAY_MICROS, utc_day
from dockwright.operators.facts import extract_deadline
from dockwright.session import cut_lineage
from dockwright.sources.writes import read_table, table_append, table_exists

LOAD_HOUR_MICROS = 5 * 3_600_000_000

DAY_VERSIONS = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("number_of_trips_daily", T.LongType()),
    ]
)

NIGHTLY_RELOAD_HISTORY_SQL = """
WITH entered AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, trip_id,
         timezone('UTC', landed_at) AS landed
  FROM trips WHERE start_date IS NOT NULL),
loads AS (
  SELECT trip_date, trip_id,
         GREATEST(CAST(trip_date AS TIMESTAMP) + INTERVAL 29 HOUR,
                  date_trunc('day', landed - INTERVAL 5 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 29 HOUR) AS loaded
  FROM entered),
counts AS (SELECT trip_date, loaded, COUNT(trip_id) AS trips FROM loads GROUP BY 1, 2)
SELECT trip_date, timezone('UTC', loaded) AS loaded_at,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS revision,
       CAST(SUM(trips) OVER w AS BIGINT) AS number_of_trips_daily
FROM counts WINDOW w AS (PARTITION BY trip_date ORDER BY loaded)
"""


def _entered_at() -> F.Column:
    """The load with which a trip enters its day."""
    landed = F.unix_micros("landed_at") - LOAD_HOUR_MICROS
    # Landing exactly at the time of a load is in time for it.
    next_load = landed + F.pmod(-landed, F.lit(DAY_MICROS)) + LOAD_HOUR_MICROS
    return F.greatest(F.timestamp_micros(next_load), extract_deadline(utc_day("start_date")))


def publish_reloads(trips: DataFrame, target: str, until: dt.datetime | None = None) -> DataFrame:
    """Run all loads that ``target`` lacks, up to ``until``, and return the table of versions.

    Each load adds a row for every day that it brings new rows: ``revision``
    counts the day's versions, and ``number_of_trips_daily`` its rows with a trip
    id so far, repeats included.  Stored versions are never changed, and running
    a load again adds nothing.  Only rows that the stored loads cannot have seen
    are read: those that landed later, or that started on the last load's day or after.
    Rows without a start belong to no day.
    """
    spark: SparkSession = trips.sparkSession
    rows = trips.where("start_date is not null").select("trip_id", "start_date", "landed_at")
    stored = read_table(spark, target, DAY_VERSIONS) if table_exists(spark, target) else spark.createDataFrame([], DAY_VERSIONS)
    last = stored.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if last is not None:
        midnight = last - last % DAY_MICROS
        unseen = (F.col("landed_at") > F.timestamp_micros(F.lit(last))) | (
            F.col("start_date") >= F.timestamp_micros(F.lit(midnight))
        )
        rows = rows.where(unseen)
    loads = rows.groupBy(utc_day("start_date").alias("trip_date"), _entered_at().alias("loaded_at")).agg(
        F.count("trip_id").alias("trips")
    )
    if last is not None:
        loads = loads.where(F.unix_micros("loaded_at") > last)
    if until is not None:
        loads = loads.where(F.col("loaded_at") <= F.lit(until))
    # One row a day and load: windows and joins see days, never trips.
    so_far = stored.groupBy("trip_date").agg(
        F.max("revision").alias("revisions"), F.max_by("number_of_trips_daily", "revision").alias("total")
    )
    day = Window.partitionBy("trip_date").orderBy("loaded_at")
    versions = loads.join(so_far, "trip_date", "left").select(
        "trip_date",
        "loaded_at",
        (F.coalesce("revisions", F.lit(0)) + F.row_number().over(day)).cast("int").alias("revision"),
        (F.coalesce("total", F.lit(0)) + F.sum("trips").over(day)).alias("number_of_trips_daily"),
    )
    # Computed in full first: the new rows depend on the table they are added to.
    table_append(cut_lineage(versions), target)
    return read_table(spark, target, DAY_VERSIONS)
