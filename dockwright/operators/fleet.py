"""Where the bikes are: moves between trips, and the stock that a station needs when its day opens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwright.functions.dates import utc_day
from dockwright.operators.sequence import with_next_value

BIKE_RELOCATIONS_SQL = """
WITH t AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC NULLS LAST, start_date DESC,
    bike_number DESC NULLS LAST, end_station_id DESC NULLS LAST, start_station_id DESC NULLS LAST) AS rn
  FROM trips WHERE trip_id IS NOT NULL AND start_date IS NOT NULL),
n AS (
  SELECT bike_number, trip_id, LAG(end_station_id) OVER w AS from_station_id, start_station_id AS to_station_id
  FROM t WHERE rn = 1 AND bike_number IS NOT NULL
  WINDOW w AS (PARTITION BY bike_number ORDER BY start_date, trip_id))
SELECT * FROM n WHERE from_station_id <> to_station_id
"""

STATION_OPENING_STOCK_SQL = """
WITH t AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC NULLS LAST, start_date DESC NULLS LAST,
    end_date DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST) AS rn
  FROM trips WHERE trip_id IS NOT NULL),
e AS (
  SELECT start_station_id AS station_id, start_date AS moment, 1 AS taken, 0 AS brought FROM t WHERE rn = 1
  UNION ALL
  SELECT end_station_id, end_date, 0, 1 FROM t WHERE rn = 1),
i AS (
  SELECT station_id, CAST(timezone('UTC', moment) AS DATE) AS day, moment, SUM(taken) AS taken, SUM(brought) AS brought
  FROM e WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY station_id, moment),
c AS (
  SELECT *, COALESCE(SUM(taken - brought) OVER (PARTITION BY station_id, day ORDER BY moment
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gone FROM i)
SELECT station_id, day, GREATEST(MAX(gone + taken), 0) AS bikes_needed, GREATEST(MAX(brought - gone), 0) AS docks_needed
FROM c GROUP BY station_id, day
"""


def _latest(trips: DataFrame, *columns: str) -> DataFrame:
    """``trip_id`` and ``columns`` of each trip's last landed row; ties go to the greatest values, in this order."""
    newest = F.max(F.struct("landed_at", *columns)).alias("row")
    return trips.where("trip_id is not null").groupBy("trip_id").agg(newest).select("trip_id", *(f"row.{c}" for c in columns))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """A row for each time that a bike's next trip starts at another station than its last one ended.

    Trips without an id, a start or a bike take no part.  A trip without the
    station in question says nothing about a move, and no earlier trip is asked
    instead.  The trips of a bike are sorted in ranges, so a bike with very many
    of them is spread over tasks.
    """
    rides = _latest(trips.where("start_date is not null"), "start_date", "bike_number", "end_station_id", "start_station_id")
    rides = rides.where("bike_number is not null").withColumn("ride", F.struct("trip_id", "start_station_id"))
    pairs = with_next_value(rides, ["bike_number"], ["start_date", "trip_id"], "ride", "later")
    moved = pairs.where(F.col("end_station_id") != F.col("later.start_station_id"))
    return moved.select(
        "bike_number",
        "later.trip_id",
        F.col("end_station_id").alias("from_station_id"),
        F.col("later.start_station_id").alias("to_station_id"),
    )


def station_opening_stock(trips: DataFrame) -> DataFrame:
    """Per station and UTC day: bikes and free docks needed at midnight, so that no rider finds it empty or full.

    That is the greatest lead of bikes taken over bikes brought during the day,
    and the reverse; what happens at the same instant counts against the station.
    A trip's start and end count separately, each where its station and time are known.

    Leads are added up within minutes first, then over the minutes of a day, so
    a window holds the instants of a minute or at most 1,440 minutes.
    """
    rides = _latest(trips, "start_date", "end_date", "start_station_id", "end_station_id")
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("at"), F.lit(1).alias("taken")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_date").alias("at"), F.lit(0).alias("taken")),
    )
    events = rides.select(F.inline(ends)).where("station_id is not null and at is not null")
    instants = events.groupBy("station_id", "at").agg(F.sum("taken").alias("taken"), F.sum(1 - F.col("taken")).alias("brought"))
    instants = instants.withColumn("day", utc_day("at")).withColumn("minute", F.floor(F.unix_micros("at") / 60_000_000))

    def gone_before(net, order: str, *group: str):
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(net).over(earlier), F.lit(0))

    net = F.col("taken") - F.col("brought")
    instants = instants.withColumn("gone", gone_before(net, "at", "station_id", "day", "minute"))
    minutes = instants.groupBy("station_id", "day", "minute").agg(
        F.sum(net).alias("net"),
        F.max(F.col("gone") + F.col("taken")).alias("bikes"),
        F.max(F.col("brought") - F.col("gone")).alias("docks"),
    )
    minutes = minutes.withColumn("gone", gone_before(F.col("net"), "minute", "station_id", "day"))
    return minutes.groupBy("station_id", "day").agg(
        F.greatest(F.max(F.col("gone") + F.col("bikes")), F.lit(0)).alias("bikes_needed"),
        F.greatest(F.max(F.col("docks") - F.col("gone")), F.lit(0)).alias("docks_needed"),
    )
