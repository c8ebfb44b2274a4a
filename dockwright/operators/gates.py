"""Row-count gates: a load publishes a day only when these pass.

Each gate returns its outcome as a small DataFrame (``row_count``,
``passed``) rather than raising, so a caller can report every failing day
at once; ``require`` turns an outcome into an exception.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import as_date, days_frame

DAY_COUNT_CHECK_SQL = """
WITH fact AS (
  SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id
  FROM trips WHERE start_date IS NOT NULL GROUP BY 1, 2),
checked AS (SELECT * FROM (VALUES (DATE '2018-01-02'), (DATE '2018-04-01')) AS t(check_day))
SELECT c.check_day, COUNT(f.trip_date) AS row_count, COUNT(f.trip_date) > 0 AS passed
FROM checked c LEFT JOIN fact f ON f.trip_date = c.check_day
GROUP BY c.check_day
"""

TABLE_COUNT_CHECK_SQL = """
SELECT COUNT(*) AS row_count, COUNT(*) > 0 AS passed
FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
"""


class GateFailed(RuntimeError):
    """A row-count gate did not pass; nothing for the gated day is published."""


def day_count_check(fact: DataFrame, days: Iterable[dt.date | str], date_col: str = "trip_date") -> DataFrame:
    """One row per checked day: fact rows of that day and whether there are any."""
    wanted = sorted({as_date(d) for d in days})
    spark = fact.sparkSession
    checked = days_frame(spark, wanted, "check_day")
    counts = (
        fact.where(F.col(date_col).isin(wanted))
        .groupBy(F.col(date_col).alias("check_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return checked.join(counts, "check_day", "left").select(
        "check_day",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.col("n"), F.lit(0)) > 0).alias("passed"),
    )


def table_count_check(table: DataFrame) -> DataFrame:
    """One row: the table's row count and whether it is non-empty."""
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > 0).alias("passed")
    )


def require(outcome: DataFrame, what: str) -> None:
    """Raise ``GateFailed`` listing every failed row of a gate outcome (one row per checked day)."""
    failed = outcome.where(~F.col("passed")).collect()
    if failed:
        raise GateFailed(f"{what}: gate failed for {[r.asDict() for r in failed]}")
