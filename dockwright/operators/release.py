"""The trip log without what tells who rode.

Ids are left out, and a rider's area, birth year and gender are published only
where at least five members share all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members that have to share their details for them to be published.
LEAST_MEMBERS = 5
AREA_CHARS = 3
DETAILS = ("zip_area", "member_birth_year", "member_gender")
OPEN_COLUMNS = ("start_date", "duration_sec", "start_station_id", "end_station_id", "subscriber_type")
#: Keys over which rows without any detail are spread.
SPREAD = 1024

TRIPS_PUBLIC_RELEASE_SQL = """
WITH t AS (SELECT *, substr(ltrim(zip_code, ' '), 1, 3) AS zip_area FROM trips),
g AS (
  SELECT zip_area, member_birth_year, member_gender FROM t
  GROUP BY ALL HAVING COUNT(DISTINCT member_id) >= 5)
SELECT t.start_date, t.duration_sec, t.start_station_id, t.end_station_id, t.subscriber_type,
       g.zip_area, g.member_birth_year, g.member_gender
FROM t LEFT JOIN g ON t.zip_area IS NOT DISTINCT FROM g.zip_area
 AND t.member_birth_year IS NOT DISTINCT FROM g.member_birth_year
 AND t.member_gender IS NOT DISTINCT FROM g.member_gender
"""


def public_release(trips: DataFrame, least_members: int = LEAST_MEMBERS) -> DataFrame:
    """One row per trip row, without ids of riders, trips or bikes, and with details that single nobody out.

    ``zip_area`` is the start of the postal code.  Rows with equal details (null
    equals null) form a group; where it has fewer than ``least_members`` different
    members, all three details are null.  Trips without a member count for no
    member, and repeated rows make no group safer.
    """
    area = F.substring(F.ltrim("zip_code"), 1, AREA_CHARS).alias("zip_area")
    rows = trips.select(*OPEN_COLUMNS, area, *DETAILS[1:], "member_id")
    known = [F.col(c).isNotNull() for c in DETAILS]
    detailed = rows.where((known[0] | known[1] | known[2]) & F.col("member_id").isNotNull())
    safe = detailed.groupBy(*DETAILS).agg(F.countDistinct("member_id").alias("members")).where(F.col("members") >= least_members)
    safe = safe.select(*(F.col(c).alias(f"safe_{c}") for c in DETAILS), F.lit(0).alias("safe_part"))
    # Rows without any detail, most trips of casual riders, have nothing to hide: they match no group and are
    # spread over many join keys.
    part = F.when(known[0] | known[1] | known[2], 0).otherwise(1 + F.pmod(F.xxhash64("start_date", "duration_sec"), F.lit(SPREAD)))
    same = F.col("part") == F.col("safe_part")
    for c in DETAILS:
        same = same & F.col(c).eqNullSafe(F.col(f"safe_{c}"))
    joined = rows.withColumn("part", part).join(safe, same, "left")
    return joined.select(*OPEN_COLUMNS, *(F.col(f"safe_{c}").alias(c) for c in DETAILS))
