"""Validation and de-duplication of raw trip deliveries.

* ``trips_quarantine`` / ``quarantine_trips``: rule checks with one reason
  per failed rule; valid rows and quarantined rows go to separate tables.
* ``trips_dedupe``: drop exact repeats (batches loaded more than once).
* ``latest_per_trip``: one row per trip id, the latest delivery winning.
* ``daily_fact_clean``: the daily fact on the latest version of each trip.

De-duplication is an aggregation: exact repeats meet by a hash of the whole row,
the deliveries of a trip by its id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.operators.facts import daily_fact, trips_on_days

# Validation rules of raw trips: (reason, SQL predicate that flags the row).
TRIP_RULES: list[tuple[str, str]] = [
    ("missing_trip_id", "trip_id IS NULL"),
    ("missing_start", "start_date IS NULL"),
    ("missing_start_station", "start_station_id IS NULL"),
    ("missing_duration", "duration_sec IS NULL"),
    ("negative_duration", "duration_sec < 0"),
    ("end_before_start", "end_date < start_date"),
]

TRIPS_QUARANTINE_SQL = """
SELECT trip_id, landed_at, 'missing_trip_id' AS reason FROM trips WHERE trip_id IS NULL
UNION ALL SELECT trip_id, landed_at, 'missing_start' FROM trips WHERE start_date IS NULL
UNION ALL SELECT trip_id, landed_at, 'missing_start_station' FROM trips WHERE start_station_id IS NULL
UNION ALL SELECT trip_id, landed_at, 'missing_duration' FROM trips WHERE duration_sec IS NULL
UNION ALL SELECT trip_id, landed_at, 'negative_duration' FROM trips WHERE duration_sec < 0
UNION ALL SELECT trip_id, landed_at, 'end_before_start' FROM trips WHERE end_date < start_date
"""

TRIPS_DEDUPE_SQL = "SELECT DISTINCT * FROM trips"

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT reason, COUNT(*) AS rows FROM ({TRIPS_QUARANTINE_SQL}) q GROUP BY reason
"""

DAILY_FACT_CLEAN_SQL = """
WITH latest AS (
  SELECT * FROM trips WHERE trip_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY landed_at DESC) = 1)
SELECT CAST(timezone('UTC', start_date) AS DATE) AS trip_date, start_station_id,
       COUNT(*) AS total_trips, CAST(SUM(duration_sec) AS BIGINT) AS sum_duration_sec,
       AVG(duration_sec) AS avg_duration_sec
FROM latest WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
GROUP BY 1, 2
"""


def _failed_reasons(rules: list[tuple[str, str | Column]]) -> Column:
    flags = F.array(
        *[F.when(F.expr(p) if isinstance(p, str) else p, F.lit(reason)) for reason, p in rules]
    )
    return F.filter(flags, lambda r: r.isNotNull())


def trips_quarantine(trips: DataFrame, rules: list[tuple[str, str | Column]] = TRIP_RULES) -> DataFrame:
    """One row per failed rule per trips row: ``trip_id``, ``landed_at``, ``reason``."""
    return trips.select(
        "trip_id", "landed_at", F.explode(_failed_reasons(rules)).alias("reason")
    )


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per failed reason, from ``trips_quarantine`` output or a stored quarantine table."""
    col = "reason" if "reason" in quarantined.columns else None
    rows = quarantined if col else quarantined.select(F.explode("reasons").alias("reason"))
    return rows.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_trips(
    trips: DataFrame,
    clean_target: str,
    quarantine_target: str,
    rules: list[tuple[str, str | Column]] = TRIP_RULES,
) -> DataFrame:
    """Write valid rows to ``clean_target`` and failing rows, with reasons, to ``quarantine_target``.

    The rules are evaluated once: the tagged rows are checkpointed and both
    tables are written from them.  Returns the rows per failed reason (from
    the stored quarantine table), the report a load prints beside it.
    """
    from dockwright.session import cut_lineage
    from dockwright.sources.writes import read_table, table_overwrite

    tagged = cut_lineage(trips.withColumn("reasons", _failed_reasons(rules)))
    table_overwrite(tagged.where(F.size("reasons") == 0).drop("reasons"), clean_target)
    table_overwrite(tagged.where(F.size("reasons") > 0), quarantine_target)
    return reason_counts(read_table(trips.sparkSession, quarantine_target))


def trips_dedupe(trips: DataFrame) -> DataFrame:
    """Each distinct trips row once; rows equal in every column (nulls equal) are repeats.

    Few rows are repeats, so they are not looked for before the shuffle: that would
    hold nearly all rows of an input split in memory at once.
    """
    return trips.repartition(*trips.columns).distinct()


def latest_per_trip(trips: DataFrame, key: str = "trip_id", version: str = "landed_at") -> DataFrame:
    """One row per non-null ``key``: a row with the greatest ``version``.

    When different rows share the greatest ``version``, their contents decide,
    so the same rows always give the same result.
    """
    cols = trips.columns
    # Structs are ordered by their first field, then by the next.
    newest = F.max(F.struct(F.col(version).alias("_version"), *cols)).alias("_row")
    latest = trips.where(F.col(key).isNotNull()).groupBy(key).agg(newest)
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def daily_fact_clean(trips: DataFrame, day: dt.date | str) -> DataFrame:
    """The daily fact of ``day`` over the latest version of each trip.

    Only trips having some row on ``day`` can have their latest version on
    it, so those ids are found first (a pushed-down day scan) and only their
    versions are de-duplicated, instead of the whole table.
    """
    ids = trips_on_days(trips, day).where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    versions = trips.where(F.col("trip_id").isNotNull()).join(ids, "trip_id", "left_semi")
    latest = latest_per_trip(versions)
    return daily_fact(latest, day)
