"""Warehouse models built from the raw trips and the station catalogue.

* ``day_slice``: the incremental extract of one run day.
* ``daily_fact``: trips, total and mean duration per day and start station.
* ``daily_totals`` / ``mart_day_slice``: trips per day, the table the data
  mart reads, and the mart's row for one day.
* ``dimension_join`` / ``dim_station_rejects``: the station dimension (each
  station with its region name) and the stations it leaves out.
* Reports over those models: trips per day and region, per rider type,
  station flows, the busiest start stations, per-member activity, rows the
  daily extract missed, and days without trips.

All of them are plain DataFrame plans.  Aggregations are algebraic (count,
sum, mean), so Spark combines them map-side before the shuffle and a station
holding a large share of the trips does not create a straggler task.  Day
filters are timestamp ranges that Spark pushes to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwright.functions.dates import (
    DAY_MICROS,
    as_date,
    day_lit,
    starts_on_days,
    utc_day,
)
from dockwright.functions.text import normalised_label

# SQL (DuckDB dialect) stating what some of these models return; the test
# suite runs it over the same Parquet tables and compares.
DAILY_FACT_FOR_DAY_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id,
       COUNT(trip_id) AS total_trips,
       CAST(SUM(duration_sec) AS BIGINT) AS sum_duration_sec,
       AVG(duration_sec) AS avg_duration_sec
FROM trips
WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
GROUP BY 1, 2
"""

DAY_SLICE_SQL = """
SELECT * FROM trips
WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
"""

DAILY_TOTALS_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date,
       COUNT(trip_id) AS number_of_trips_daily
FROM trips WHERE start_date IS NOT NULL
GROUP BY 1
"""

MART_DAY_SLICE_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date,
       COUNT(trip_id) AS number_of_trips_daily
FROM trips
WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
GROUP BY 1
"""

DIMENSION_JOIN_SQL = """
SELECT s.station_id, s.name AS station_name, r.name AS region_name, s.capacity
FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
"""

DIM_STATION_REJECTS_SQL = """
SELECT s.station_id, s.region_id,
       CASE WHEN s.region_id IS NULL THEN 'missing_region' ELSE 'unknown_region' END AS reason
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM regions r WHERE s.region_id = CAST(r.region_id AS VARCHAR))
"""

REGION_DAILY_TRIPS_SQL = """
WITH fact AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id,
         COUNT(trip_id) AS total_trips
  FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2),
dim AS (
  SELECT s.station_id, r.name AS region_name
  FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR))
SELECT f.trip_date, d.region_name, CAST(SUM(f.total_trips) AS BIGINT) AS total_trips
FROM fact f JOIN dim d ON f.start_station_id = d.station_id
GROUP BY 1, 2
"""

STATION_DAY_FLOW_SQL = """
WITH moves AS (
  SELECT start_station_id AS station_id, CAST(timezone('UTC', start_date) AS DATE) AS day,
         1 AS dep, 0 AS arr
  FROM trips WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(timezone('UTC', end_date) AS DATE), 0, 1
  FROM trips WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL)
SELECT station_id, day, CAST(SUM(dep) AS BIGINT) AS departures,
       CAST(SUM(arr) AS BIGINT) AS arrivals, CAST(SUM(arr) - SUM(dep) AS BIGINT) AS net
FROM moves GROUP BY 1, 2
"""

STATION_REBALANCING_NEED_SQL = """
WITH moves AS (
  SELECT start_station_id AS station_id, CAST(timezone('UTC', start_date) AS DATE) AS day, 1 AS dep, 0 AS arr
  FROM trips WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(timezone('UTC', end_date) AS DATE), 0, 1
  FROM trips WHERE end_station_id IS NOT NULL AND end_date IS NOT NULL),
flow AS (
  SELECT station_id, day, SUM(arr) - SUM(dep) AS net FROM moves GROUP BY 1, 2)
SELECT f.station_id, f.day, CAST(f.net AS BIGINT) AS net, s.capacity,
       CASE WHEN s.capacity > 0 THEN f.net / s.capacity END AS net_share_of_capacity
FROM flow f JOIN stations s ON s.station_id = f.station_id
"""

TOP_START_STATIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, station_id ASC) AS INTEGER) AS rank,
       station_id, n AS trips
FROM (SELECT start_station_id AS station_id, COUNT(*) AS n FROM trips
      WHERE start_station_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

MEMBER_TRIP_SUMMARY_SQL = """
WITH per_member AS (
  SELECT member_id, COUNT(*) AS trips, SUM(duration_sec) AS riding_sec
  FROM trips WHERE member_id IS NOT NULL GROUP BY 1)
SELECT m.dw_member_id, COALESCE(p.trips, 0) AS trips,
       CAST(COALESCE(p.riding_sec, 0) AS BIGINT) AS riding_sec
FROM members m LEFT JOIN per_member p ON m.member_id = p.member_id
"""

DAILY_TRIPS_BY_RIDER_TYPE_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date,
       lower(regexp_replace(subscriber_type, '^\\s+|\\s+$', '', 'g')) AS rider_type, COUNT(*) AS trips
FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2
"""

MISSED_BY_DAILY_EXTRACT_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, COUNT(*) AS landed_rows,
       COUNT(*) FILTER (WHERE timezone('UTC', landed_at) >
           CAST(CAST(timezone('UTC', start_date) AS DATE) AS TIMESTAMP) + INTERVAL 29 HOUR) AS late_rows
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""

EMPTY_DAYS_SQL = """
SELECT CAST(d AS DATE) AS trip_date
FROM range(DATE '2018-01-01', DATE '2018-04-03', INTERVAL 1 DAY) AS t(d)
WHERE CAST(d AS DATE) NOT IN (
  SELECT CAST(timezone('UTC', start_date) AS DATE) FROM trips WHERE start_date IS NOT NULL)
"""


def trips_on_days(trips: DataFrame, first: dt.date | str, last: dt.date | str | None = None) -> DataFrame:
    """Trips whose UTC start day lies in ``[first, last]`` (one day when ``last`` is omitted)."""
    return trips.where(starts_on_days("start_date", first, last))


def day_slice(trips: DataFrame, day: dt.date | str) -> DataFrame:
    """Incremental extract: every column of the trips that started on ``day``.

    Repeated rows stay repeated; nothing is cleaned.  A start at 00:00:00 and
    one at 23:59:59.999999 both belong to the day.
    """
    return trips_on_days(trips, day)


def daily_fact(
    trips: DataFrame,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> DataFrame:
    """The warehouse's daily fact, one row per UTC start day and start station.

    ``total_trips`` counts rows with a trip id (so it can be 0), the sum and
    mean skip null durations, and a null station is a group of its own.
    With ``first`` (and optionally ``last``) only those days are computed;
    without, every day that has trips.
    """
    rows = trips_on_days(trips, first, last) if first is not None else trips.where(
        F.col("start_date").isNotNull()
    )
    return rows.groupBy(
        utc_day("start_date").alias("trip_date"), F.col("start_station_id")
    ).agg(
        F.count("trip_id").alias("total_trips"),
        F.sum("duration_sec").alias("sum_duration_sec"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips (rows with a trip id) per UTC start day over the whole trip table."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"))
        .agg(F.count("trip_id").alias("number_of_trips_daily"))
    )


def totals_from_fact(fact: DataFrame) -> DataFrame:
    """Daily totals derived from stored fact rows (sum of ``total_trips`` per day)."""
    return fact.groupBy("trip_date").agg(
        F.sum("total_trips").cast("long").alias("number_of_trips_daily")
    )


def mart_day_slice(totals: DataFrame, day: dt.date | str) -> DataFrame:
    """The mart's row for ``day``: ``trip_date`` and ``number_of_trips_daily``.

    ``totals`` is a daily-totals table; when it is partitioned by
    ``trip_date`` the filter prunes to one partition.
    """
    return totals.where(F.col("trip_date") == day_lit(day)).select(
        "trip_date", "number_of_trips_daily"
    )


def _region_match(stations: DataFrame, regions: DataFrame):
    # Text match: the station's region key must equal the decimal text of the
    # region id character for character ('03', ' 3' and 'n/a' match nothing).
    return stations["region_id"] == regions["region_id"].cast("string")


def dimension_join(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """The station dimension: each station with the name of its region.

    Stations whose region key is null or matches no region are dropped (see
    ``dim_station_rejects``).  Both inputs are catalogues that do not grow
    with trip volume; adaptive execution broadcasts the region list at run
    time when its measured size allows.
    """
    s = stations.alias("s")
    r = regions.alias("r")
    return s.join(r, _region_match(s, r), "inner").select(
        F.col("s.station_id").alias("station_id"),
        F.col("s.name").alias("station_name"),
        F.col("r.name").alias("region_name"),
        F.col("s.capacity").alias("capacity"),
    )


def dim_station_rejects(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Stations the dimension leaves out, with ``missing_region`` or ``unknown_region``."""
    s = stations.alias("s")
    r = regions.alias("r")
    return s.join(r, _region_match(s, r), "left_anti").select(
        F.col("station_id"),
        F.col("region_id"),
        F.when(F.col("region_id").isNull(), F.lit("missing_region"))
        .otherwise(F.lit("unknown_region"))
        .alias("reason"),
    )


def region_daily_trips(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Trips per day and region: fact rows joined to the dimension by exact station id."""
    return (
        fact.join(dimension, fact["start_station_id"] == dimension["station_id"], "inner")
        .groupBy(fact["trip_date"], dimension["region_name"])
        .agg(F.sum("total_trips").cast("long").alias("total_trips"))
    )


def station_day_flow(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: departures, arrivals and net change (arrivals - departures).

    One scan of the trips emits a departure and an arrival record per row;
    a single aggregation, combined map-side, counts both.
    """
    moves = trips.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    utc_day("start_date").alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    utc_day("end_date").alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    ).where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
    return (
        moves.groupBy("station_id", "day")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def station_rebalancing_need(flow: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily net change of bikes at catalogue stations against their docks.

    ``flow`` is ``station_day_flow`` output.  One row per catalogue station
    and day with movements: ``net`` (arrivals - departures), ``capacity``
    and ``net_share_of_capacity`` (null without a positive capacity); a
    large negative share means the station tends to empty over the day, a
    large positive one that it fills up.  The catalogue side is small and is
    joined by station id.
    """
    cap = stations.select("station_id", "capacity")
    return flow.join(cap, "station_id").select(
        "station_id",
        "day",
        "net",
        "capacity",
        F.when(F.col("capacity") > 0, F.col("net") / F.col("capacity")).alias("net_share_of_capacity"),
    )


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest start stations: rank, station id and trip rows.

    Ties are broken by station id in binary text order.  Spark plans the
    ordered limit as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition.
    """
    counts = (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = counts.orderBy(F.col("trips").desc(), F.col("station_id").asc()).limit(k)
    order = Window.orderBy(F.col("trips").desc(), F.col("station_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "station_id", "trips"
    )


def member_trip_summary(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Per members row: trips taken and total riding seconds, by natural member id.

    Trips are aggregated per member id before the join, so only one row per
    member id crosses the shuffle.  Members without trips get 0 and 0.
    """
    per_member = (
        trips.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration_sec").alias("riding_sec"))
    )
    return members.join(per_member, "member_id", "left").select(
        "dw_member_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.col("riding_sec"), F.lit(0)).cast("long").alias("riding_sec"),
    )


def daily_trips_by_rider_type(trips: DataFrame) -> DataFrame:
    """Trips per UTC day and rider type, the type trimmed and lower-cased."""
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(
            utc_day("start_date").alias("trip_date"),
            normalised_label("subscriber_type").alias("rider_type"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def extract_deadline(trip_date: Column) -> Column:
    """When the scheduled load of ``trip_date`` runs: 05:00 UTC on the next day."""
    micros = (F.unix_date(trip_date).cast("long") + F.lit(1)) * F.lit(DAY_MICROS) + F.lit(
        5 * 3_600_000_000
    )
    return F.timestamp_micros(micros)


def missed_by_daily_extract(trips: DataFrame) -> DataFrame:
    """Per trip day: rows landed, and rows landed after that day's 05:00 UTC load."""
    with_day = trips.where(F.col("start_date").isNotNull()).select(
        utc_day("start_date").alias("trip_date"), "landed_at"
    )
    late = F.col("landed_at") > extract_deadline(F.col("trip_date"))
    return with_day.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def day_range(spark, first: dt.date | str, last: dt.date | str, name: str = "trip_date") -> DataFrame:
    """One row per day of the inclusive range, generated by Spark."""
    a, b = as_date(first), as_date(last)
    return spark.range((b - a).days + 1).select(
        F.date_add(F.lit(a), F.col("id").cast("int")).alias(name)
    )


def empty_days(trips: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Days of ``[first, last]`` on which no trip started (the day gate would fail)."""
    busy = (
        trips_on_days(trips, first, last)
        .select(utc_day("start_date").alias("trip_date"))
        .distinct()
    )
    return day_range(trips.sparkSession, first, last).join(busy, "trip_date", "left_anti")
