"""Point-in-time lookups: which version or period was valid when a trip started.

Each trip is matched with the candidate rows of its own key (a station's
dimension versions, a member's membership periods), the valid candidates
are kept, and one aggregation per trip picks the latest valid start (ties to
the smallest surrogate key) with ``max_by``.  The aggregation is combined
map-side, so no window sort is needed, and a trip with no valid candidate
keeps a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import plus_hours, utc_day, utc_wall_clock

STATION_VERSION_ASOF_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, start_date, start_station_id FROM trips
  WHERE trip_id IS NOT NULL AND start_date IS NOT NULL AND start_station_id IS NOT NULL),
c AS (
  SELECT t.trip_id, t.start_date, t.start_station_id, v.dw_station_id,
         ROW_NUMBER() OVER (PARTITION BY t.trip_id, t.start_date, t.start_station_id
                            ORDER BY v.start_dttm DESC NULLS LAST, v.dw_station_id) AS rn
  FROM t LEFT JOIN station_versions v
    ON v.station_id = t.start_station_id
   AND v.start_dttm <= timezone('UTC', t.start_date)
   AND (v.end_dttm IS NULL OR timezone('UTC', t.start_date) < v.end_dttm + INTERVAL 24 HOUR))
SELECT trip_id, start_date, start_station_id, dw_station_id FROM c WHERE rn = 1
"""

MEMBER_PLAN_AT_TRIP_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id, start_date, member_id FROM trips
  WHERE trip_id IS NOT NULL AND start_date IS NOT NULL AND member_id IS NOT NULL),
p AS (
  SELECT m.member_id, s.dw_membership_id, s.plan, s.start_dttm, s.end_dttm
  FROM members m JOIN memberships s ON s.dw_member_id = m.dw_member_id
  WHERE s.start_dttm IS NOT NULL),
c AS (
  SELECT t.trip_id, t.start_date, t.member_id, p.plan,
         ROW_NUMBER() OVER (PARTITION BY t.trip_id, t.start_date, t.member_id
                            ORDER BY p.start_dttm DESC NULLS LAST, p.dw_membership_id) AS rn
  FROM t LEFT JOIN p
    ON p.member_id = t.member_id
   AND CAST(p.start_dttm AS DATE) <= CAST(timezone('UTC', t.start_date) AS DATE)
   AND (p.end_dttm IS NULL OR CAST(timezone('UTC', t.start_date) AS DATE) <= CAST(p.end_dttm AS DATE)))
SELECT trip_id, start_date, member_id, plan FROM c WHERE rn = 1
"""


def _latest_valid(candidates: DataFrame, keys: list[str], value: str, start: str, tie: str) -> DataFrame:
    """Per key: ``value`` of the row with the latest ``start``, ties to the smallest ``tie``."""
    rank = F.struct(F.col(start), -F.col(tie))
    return candidates.groupBy(*keys).agg(F.max_by(F.col(value), rank).alias(value))


def station_version_asof(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """For each distinct (trip_id, start_date, start_station_id): the valid dimension version.

    A version is valid at the trip's start (as UTC wall-clock time) when it
    started no later and its last day, plus 24 hours, is after the start (or
    it is open).  Adaptive execution broadcasts the history, a catalogue,
    where it is small, and splits the trips of a busy station where it is not.
    """
    keys = ["trip_id", "start_date", "start_station_id"]
    t = trips.where(
        F.col("trip_id").isNotNull() & F.col("start_date").isNotNull() & F.col("start_station_id").isNotNull()
    ).select(*keys, utc_wall_clock("start_date").alias("_t"))
    v = versions.select(
        F.col("station_id").alias("_station"),
        F.col("dw_station_id"),
        F.col("start_dttm").alias("_vs"),
        F.col("end_dttm").alias("_ve"),
    )
    valid = (
        (F.col("_station") == F.col("start_station_id"))
        & (F.col("_vs") <= F.col("_t"))
        & (F.col("_ve").isNull() | (F.col("_t") < plus_hours("_ve", 24)))
    )
    matched = t.join(v, valid, "left")
    return _latest_valid(matched, keys, "dw_station_id", "_vs", "dw_station_id")


def _month_index(day_col):
    return F.year(day_col) * F.lit(12) + F.month(day_col) - F.lit(1)


def member_plan_at_trip(trips: DataFrame, members: DataFrame, memberships: DataFrame) -> DataFrame:
    """For each distinct (trip_id, start_date, member_id): the plan held on the trip's day.

    Candidates are the membership periods of every member record carrying
    the trip's natural member id.  A period is valid when its start day is
    on or before the trip's UTC day and its end day (if any) on or after.

    Members and memberships grow with the data, so they are joined by key.
    Each period is laid over the calendar months it covers within the trips'
    months, and trips join on (member id, month): a trip meets only periods
    covering its month, and one member's trips spread over as many join keys
    as months.
    """
    keys = ["trip_id", "start_date", "member_id"]
    t = trips.where(
        F.col("trip_id").isNotNull() & F.col("start_date").isNotNull() & F.col("member_id").isNotNull()
    ).select(*keys, utc_day("start_date").alias("_day"))
    t = t.withColumn("_month", _month_index(F.col("_day")))
    span = t.agg(F.min("_month"), F.max("_month")).first()
    if span[0] is None:
        return t.select(*keys, F.lit(None).cast("string").alias("plan")).limit(0)
    first_month, last_month = int(span[0]), int(span[1])
    periods = (
        members.select(F.col("dw_member_id"), F.col("member_id").alias("_member"))
        .join(memberships.where(F.col("start_dttm").isNotNull()), "dw_member_id")
        .select(
            "_member",
            "dw_membership_id",
            "plan",
            F.col("start_dttm").alias("_ps"),
            F.to_date("start_dttm").alias("_pd0"),
            F.to_date("end_dttm").alias("_pd1"),
        )
        .where(F.col("_pd1").isNull() | (F.col("_pd1") >= F.col("_pd0")))
    )
    lo = F.greatest(_month_index(F.col("_pd0")), F.lit(first_month))
    hi = F.least(F.coalesce(_month_index(F.col("_pd1")), F.lit(last_month)), F.lit(last_month))
    periods = periods.where(lo <= hi).withColumn("_pmonth", F.explode(F.sequence(lo, hi)))
    valid = (
        (F.col("_member") == F.col("member_id"))
        & (F.col("_pmonth") == F.col("_month"))
        & (F.col("_pd0") <= F.col("_day"))
        & (F.col("_pd1").isNull() | (F.col("_day") <= F.col("_pd1")))
    )
    matched = t.join(periods, valid, "left")
    return _latest_valid(matched, keys, "plan", "_ps", "dw_membership_id")
