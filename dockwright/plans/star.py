"""The star schema around trips: a fact by day, and the station and member dimensions that its keys refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import plus_hours, utc_day, utc_wall_clock
from dockwright.session import cut_lineage
from dockwright.sources.writes import table_overwrite

#: The key of the dimension row that stands for a missing or unknown station or member.
PLACEHOLDER = -1

TRIP_STAR_SQL = """
WITH t AS (
  SELECT *, timezone('UTC', start_date) AS moment, ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC NULLS LAST,
    start_date DESC NULLS LAST, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST,
    member_id DESC NULLS LAST, duration_sec DESC NULLS LAST) AS rn
  FROM trips WHERE trip_id IS NOT NULL),
e AS (
  SELECT trip_id, 'start' AS role, start_station_id AS station_id, moment FROM t WHERE rn = 1
  UNION ALL SELECT trip_id, 'end', end_station_id, moment FROM t WHERE rn = 1),
v AS (
  SELECT trip_id, role, dw_station_id,
    ROW_NUMBER() OVER (PARTITION BY trip_id, role ORDER BY start_dttm DESC, dw_station_id) AS rn
  FROM e JOIN station_versions s ON s.station_id = e.station_id AND s.start_dttm <= e.moment
    AND (s.end_dttm IS NULL OR e.moment < s.end_dttm + INTERVAL 24 HOUR)),
m AS (SELECT member_id, MIN(dw_member_id) AS dw_member_id FROM members GROUP BY member_id)
SELECT t.trip_id, CAST(t.moment AS DATE) AS trip_date, COALESCE(a.dw_station_id, -1) AS start_station_key,
  COALESCE(b.dw_station_id, -1) AS end_station_key, COALESCE(m.dw_member_id, -1) AS member_key, duration_sec
FROM t LEFT JOIN v a ON a.trip_id = t.trip_id AND a.role = 'start' AND a.rn = 1
LEFT JOIN v b ON b.trip_id = t.trip_id AND b.role = 'end' AND b.rn = 1
LEFT JOIN m ON m.member_id = t.member_id WHERE t.rn = 1
"""


def _station_keys(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """``(trip_id, start_station_key, end_station_key)`` of the versions valid when each trip started."""
    roles = F.array(*(F.struct(F.lit(r).alias("role"), F.col(f"{r}_station_id").alias("station_id")) for r in ("start", "end")))
    ends = trips.select("trip_id", utc_wall_clock("start_date").alias("at"), F.inline(roles))
    valid = (F.col("start_dttm") <= F.col("at")) & (F.col("end_dttm").isNull() | (F.col("at") < plus_hours("end_dttm", 24)))
    matched = ends.join(versions.select("station_id", "dw_station_id", "start_dttm", "end_dttm"), "station_id").where(valid)

    def latest(role: str) -> Column:
        best = F.max(F.when(F.col("role") == role, F.struct("start_dttm", (-F.col("dw_station_id")).alias("minus_key"))))
        return (-best["minus_key"]).alias(f"{role}_station_key")

    return matched.groupBy("trip_id").agg(latest("start"), latest("end"))


def trip_fact(trips: DataFrame, versions: DataFrame, members: DataFrame) -> DataFrame:
    """One row per trip id, from its last landed row, with the keys of its stations and member.

    A station's key is that of its version valid when the trip started (of
    several the latest, then the smallest key).  Whatever is missing or unknown
    has the placeholder's key.
    """
    columns = ["start_date", "start_station_id", "end_station_id", "member_id", "duration_sec"]
    newest = trips.where("trip_id is not null").groupBy("trip_id").agg(F.max(F.struct("landed_at", *columns)).alias("row"))
    rides = cut_lineage(newest.select("trip_id", *(f"row.{c}" for c in columns)))
    people = members.where("member_id is not null").groupBy("member_id").agg(F.min("dw_member_id").alias("member_key"))
    keyed = rides.join(_station_keys(rides, versions), "trip_id", "left").join(people, "member_id", "left")
    keys = (F.coalesce(k, F.lit(PLACEHOLDER)).cast("bigint").alias(k) for k in ("start_station_key", "end_station_key", "member_key"))
    return keyed.select("trip_id", utc_day("start_date").alias("trip_date"), *keys, "duration_sec")


def _with_placeholder(dimension: DataFrame, key: str) -> DataFrame:
    row = [PLACEHOLDER if f.name == key else None for f in dimension.schema]
    return dimension.unionByName(dimension.sparkSession.createDataFrame([tuple(row)], dimension.schema))


def load_trip_star(trips: DataFrame, versions: DataFrame, members: DataFrame, root: str) -> None:
    """Write ``station_dim``, ``member_dim`` and, by day, ``trip_fact`` under ``root``.

    The fact is published only if every key in it is in its dimension;
    otherwise ``ValueError`` names the column.
    """
    spark = trips.sparkSession
    table_overwrite(_with_placeholder(versions, "dw_station_id"), f"{root}/station_dim")
    table_overwrite(_with_placeholder(members, "dw_member_id"), f"{root}/member_dim")
    fact = cut_lineage(trip_fact(trips, versions, members))
    for column, table, key in (
        ("start_station_key", "station_dim", "dw_station_id"),
        ("end_station_key", "station_dim", "dw_station_id"),
        ("member_key", "member_dim", "dw_member_id"),
    ):
        known = spark.read.parquet(f"{root}/{table}").select(F.col(key).alias(column))
        if not fact.select(column).distinct().join(known, column, "left_anti").isEmpty():
            raise ValueError(f"trip fact: {column} has keys that {table} lacks")
    table_overwrite(fact, f"{root}/trip_fact", ["trip_date"])
