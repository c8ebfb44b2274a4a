"""Cheap statistics for checks at scale: distinct counts, quantiles, hot keys.

All three are single aggregations with mergeable partial states
(HyperLogLog++ sketches, quantile summaries, counts), so Spark combines them
map-side and a key holding a large share of the rows does not create a
straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import utc_day

APPROX_DISTINCT_EXACT_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, COUNT(*) AS rows,
       CAST(COUNT(DISTINCT trip_id) AS DOUBLE) AS distinct_trips
FROM trips WHERE start_date IS NOT NULL GROUP BY 1
"""


def approx_distinct_per_day(
    trips: DataFrame, key: str = "trip_id", rsd: float = 0.01
) -> DataFrame:
    """Per UTC start day: exact row count and an estimate of distinct non-null ``key`` values.

    HyperLogLog++ with relative standard deviation ``rsd``; small days are
    counted almost exactly (sparse representation).
    """
    return (
        trips.where(F.col("start_date").isNotNull())
        .groupBy(utc_day("start_date").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(key, rsd).cast("double").alias("distinct_trips"),
        )
    )


def duration_quantiles(
    trips: DataFrame,
    key: str = "start_station_id",
    value: str = "duration_sec",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per non-null ``key``: value count ``n`` and approximate median (p50) and p90.

    ``percentile_approx`` returns members of the value set whose rank is
    within ``n / accuracy`` of the requested rank.
    """
    rows = trips.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            key,
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
        )
    )


def heavy_keys(trips: DataFrame, key: str = "start_station_id", min_share: float = 0.05) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key, with their share.

    Counts per key are combined map-side; the total is one scalar aggregate.
    The shares are exact, which satisfies any tolerance asked of an
    estimate.
    """
    rows = trips.where(F.col(key).isNotNull())
    total = rows.agg(F.count(F.lit(1))).first()[0]
    if not total:
        return rows.select(key, F.lit(None).cast("double").alias("share")).limit(0)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, (F.col("n") / F.lit(float(total))).alias("share")).where(
        F.col("share") >= F.lit(min_share)
    )
