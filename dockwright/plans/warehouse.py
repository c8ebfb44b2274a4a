"""The daily warehouse load, its backfill, and the published-days table.

``warehouse_load`` loads one run day end to end:

1. land the sources: the station catalogue replaces the raw stations table,
   the region list is kept as a dated copy and replaces the raw regions
   table, and the day's trips replace that day's partition of the raw trips
   table (partitioned by UTC start day);
2. write the day's trip start times and station names, once each, into a
   table partitioned by day;
3. build the daily fact for the day and the station dimension (with the
   stations it rejects), then gate them: the day must have fact rows and the
   dimension must not be empty;
4. only if both gates pass: replace the day's fact partition, replace the
   dimension and its reject table, and finally record the day in the
   published-days table.

Every write replaces exactly what it covers, so rerunning a day, or loading
days in any order, leaves the same tables.  A failed gate raises
``GateFailed`` before the fact or the published days are touched.

``backfill`` does the same for an inclusive range of days in one pass: one
scan of the range, one aggregation, dynamic partition overwrite of the days
that have rows, and publication of the days whose gate passes; failing days
are reported and keep their partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright import schemas
from dockwright.functions.dates import as_date, days_between, days_frame
from dockwright.operators import facts, gates
from dockwright.sources import tables
from dockwright.sources.writes import (
    day_partition_write,
    read_partitioned,
    read_snapshots,
    replace_days,
    table_overwrite,
    with_start_day,
)

# SQL (DuckDB) for the fact rows a load of 2018-01-02 and a backfill of
# 2018-01-01 to 2018-01-03 leave in the fact table.
WAREHOUSE_LOAD_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id,
       COUNT(trip_id) AS total_trips, CAST(SUM(duration_sec) AS BIGINT) AS sum_duration_sec,
       AVG(duration_sec) AS avg_duration_sec
FROM trips WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
GROUP BY 1, 2
"""

BACKFILL_SQL = """
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id,
       COUNT(trip_id) AS total_trips, CAST(SUM(duration_sec) AS BIGINT) AS sum_duration_sec,
       AVG(duration_sec) AS avg_duration_sec
FROM trips WHERE CAST(timezone('UTC', start_date) AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-01-03'
GROUP BY 1, 2
"""

PUBLISHED_DAYS = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("trip_date", T.DateType()),
    ]
)

PARTITIONED_TRIPS = T.StructType(
    [
        T.StructField("start_date", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_day", T.DateType()),
    ]
)

RAW_TRIPS = T.StructType(list(schemas.TRIPS.fields) + [T.StructField("start_day", T.DateType())])


@dataclass(frozen=True)
class Warehouse:
    """Locations of the warehouse's tables under one root folder."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_stations(self) -> str:
        return self._p("raw", "stations")

    @property
    def raw_regions(self) -> str:
        return self._p("raw", "regions")

    @property
    def region_snapshots(self) -> str:
        return self._p("landing", "regions")

    @property
    def raw_trips(self) -> str:
        return self._p("raw", "trips")

    @property
    def partitioned_trips(self) -> str:
        return self._p("staging", "partitioned_table")

    @property
    def fact(self) -> str:
        return self._p("dwh", "facts_trips_daily")

    @property
    def dimension(self) -> str:
        return self._p("dwh", "dim_stations")

    @property
    def dimension_rejects(self) -> str:
        return self._p("dwh", "dim_station_rejects")

    @property
    def published_days(self) -> str:
        return self._p("control", "published_days")

    @property
    def daily_totals(self) -> str:
        return self._p("dm", "bike_trips_daily")

    @property
    def mart(self) -> str:
        return self._p("dm", "sum_total_trips_daily")


@dataclass(frozen=True)
class Sources:
    """The three sources of the load, as DataFrames (JDBC, CSV or table reads)."""

    stations: DataFrame
    regions: DataFrame
    trips: DataFrame


def sources_from_folder(spark: SparkSession, folder: str) -> Sources:
    """Sources read from a folder of Parquet tables (``stations``, ``regions``, ``trips``)."""
    return Sources(
        stations=tables.stations(spark, folder),
        regions=tables.regions(spark, folder),
        trips=tables.trips(spark, folder),
    )


@dataclass
class BackfillResult:
    """Days of a backfill that were published and days whose gate failed."""

    published: list[dt.date] = field(default_factory=list)
    failed: list[dt.date] = field(default_factory=list)


def read_fact(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.fact, schemas.DAILY_FACT, "trip_date").select(
        *[f.name for f in schemas.DAILY_FACT.fields]
    )


def read_raw_trips(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.raw_trips, RAW_TRIPS, "start_day")


def read_published(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_partitioned(spark, wh.published_days, PUBLISHED_DAYS, "trip_date")


def _land_catalogues(spark: SparkSession, sources: Sources, wh: Warehouse, days: list[dt.date]) -> None:
    table_overwrite(sources.stations, wh.raw_stations)
    # One dated copy of the region list per run day, then the raw table from the latest copy.
    copies = sources.regions.select(
        F.explode(F.array(*[F.lit(d) for d in days])).alias("snapshot_date"), *sources.regions.columns
    )
    replace_days(copies, wh.region_snapshots, "snapshot_date")
    latest = read_snapshots(spark, wh.region_snapshots, schemas.REGIONS).where(
        F.col("snapshot_date") == F.lit(max(days))
    )
    table_overwrite(latest.drop("snapshot_date"), wh.raw_regions)


def _dimension(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    stations = spark.read.schema(schemas.STATIONS).parquet(wh.raw_stations)
    regions = spark.read.schema(schemas.REGIONS).parquet(wh.raw_regions)
    # Reused for the gate and the write; recomputable from the raw tables.
    dim = facts.dimension_join(stations, regions).persist()
    rejects = facts.dim_station_rejects(stations, regions)
    return dim, rejects


def _publish(spark: SparkSession, wh: Warehouse, days: list[dt.date]) -> None:
    if not days:
        return
    rows = days_frame(spark, days, "trip_date").select(
        F.current_timestamp().alias("published_at"), "trip_date"
    )
    replace_days(rows, wh.published_days, "trip_date")


def warehouse_load(spark: SparkSession, sources: Sources, wh: Warehouse, day: dt.date | str) -> DataFrame:
    """Load run day ``day`` end to end; returns the day's fact rows read back."""
    d = as_date(day)
    _land_catalogues(spark, sources, wh, [d])

    day_trips = with_start_day(facts.day_slice(sources.trips, d))
    day_partition_write(day_trips, wh.raw_trips, "start_day", d)
    raw_day = read_raw_trips(spark, wh).where(F.col("start_day") == F.lit(d))
    day_partition_write(
        raw_day.select("start_date", "start_station_name", "start_day"), wh.partitioned_trips, "start_day", d
    )

    fact = facts.daily_fact(raw_day.drop("start_day"), d).persist()
    dim, rejects = _dimension(spark, wh)
    gates.require(gates.day_count_check(fact, [d]), f"fact rows of {d}")
    gates.require(gates.table_count_check(dim), "station dimension")

    day_partition_write(fact, wh.fact, "trip_date", d)
    table_overwrite(dim, wh.dimension)
    table_overwrite(rejects, wh.dimension_rejects)
    _publish(spark, wh, [d])
    fact.unpersist()
    dim.unpersist()
    return read_fact(spark, wh).where(F.col("trip_date") == F.lit(d))


def backfill(
    spark: SparkSession,
    sources: Sources,
    wh: Warehouse,
    first: dt.date | str,
    last: dt.date | str,
) -> BackfillResult:
    """Load every day of ``[first, last]`` in one pass; gates per day, publication of passing days.

    A day without trips in this delivery fails, even where an earlier load left
    rows of it; those rows stay as they are.
    """
    days = days_between(first, last)
    _land_catalogues(spark, sources, wh, days)

    range_trips = with_start_day(facts.trips_on_days(sources.trips, days[0], days[-1]))
    replace_days(range_trips, wh.raw_trips, "start_day")
    delivered = [r["start_day"] for r in range_trips.select("start_day").distinct().collect()]
    raw = read_raw_trips(spark, wh).where(F.col("start_day").isin(delivered))
    replace_days(raw.select("start_date", "start_station_name", "start_day"), wh.partitioned_trips, "start_day")

    fact = facts.daily_fact(raw.drop("start_day"), days[0], days[-1]).persist()
    dim, rejects = _dimension(spark, wh)
    gates.require(gates.table_count_check(dim), "station dimension")
    outcome = gates.day_count_check(fact, days).collect()
    passed = sorted(r["check_day"] for r in outcome if r["passed"])
    failed = sorted(r["check_day"] for r in outcome if not r["passed"])

    if passed:
        replace_days(fact.where(F.col("trip_date").isin(passed)), wh.fact, "trip_date")
    table_overwrite(dim, wh.dimension)
    table_overwrite(rejects, wh.dimension_rejects)
    _publish(spark, wh, passed)
    fact.unpersist()
    dim.unpersist()
    return BackfillResult(published=passed, failed=failed)
