"""Streaming refresh of the daily-totals data mart.

The load records each published day in the published-days table.
``mart_refresh`` reads that table as a stream (Structured Streaming file
source, ``availableNow`` trigger): every micro-batch holds the days
published since the previous refresh, and for those days only it

* recomputes the daily totals (trips per day, the sum of the fact's
  ``total_trips``) into the ``bike_trips_daily`` table, and
* rewrites the matching partitions of the mart (``trip_date``,
  ``number_of_trips_daily``), partitioned by ``trip_date``.

Progress is kept in the checkpoint folder: a refresh with nothing newly
published does nothing, a restart continues with the days not yet
refreshed, and a republished day is refreshed again with its latest totals.
A replayed micro-batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockwright import schemas
from dockwright.operators import facts
from dockwright.plans.warehouse import PUBLISHED_DAYS, Warehouse, read_fact
from dockwright.sources.writes import on_days_of, read_partitioned, replace_days, table_exists


# SQL (DuckDB) for the mart after the days 2018-01-01 to 2018-01-03 were published.
MART_REFRESH_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, COUNT(trip_id) AS number_of_trips_daily
FROM trips WHERE CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-01-03'
GROUP BY 1
"""


def read_mart(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.mart, schemas.DAILY_TOTALS, "trip_date").select(
        "trip_date", "number_of_trips_daily"
    )


def _refresh_days(wh: Warehouse):
    def refresh(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.select("trip_date").distinct()
        totals = facts.totals_from_fact(on_days_of(read_fact(spark, wh), days, "trip_date"))
        replace_days(totals, wh.daily_totals, "trip_date")
        stored = read_partitioned(spark, wh.daily_totals, schemas.DAILY_TOTALS, "trip_date")
        mart = on_days_of(stored, days, "trip_date").select("trip_date", "number_of_trips_daily")
        replace_days(mart, wh.mart, "trip_date")

    return refresh


def mart_refresh(spark: SparkSession, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Refresh the mart for every day published since the last run; returns the mart."""
    if table_exists(spark, wh.published_days):
        published = (
            spark.readStream.schema(PUBLISHED_DAYS)
            .option("maxFilesPerTrigger", 1000)
            .parquet(wh.published_days)
        )
        query = (
            published.writeStream.foreachBatch(_refresh_days(wh))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return read_mart(spark, wh)
