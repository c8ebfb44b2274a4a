"""Upsert of delivered rows into a stored table keyed by an id, the latest delivery winning.

Plain Parquet has no MERGE statement, so the merge rewrites only what it
must.  The table is partitioned by day (``start_day`` for trips).  Rows with a
new id are appended to their day; only days that lose a row, as a later delivery
replaces it, are read and written again.  Every id keeps the row with the greatest
version (``landed_at``).

Most ids of a batch are new and come once, so whole rows are not sorted by id.
Hashes of the ids tell which ones are contested: those that the batch has more than
once or that are stored already.  Only their rows are compared.

Where an id's rows may lie is looked up in an index beside the table, named
like it with ``_key_days`` added: a hash of each id with its days.  Days that an
id has left stay in it, which costs a needless look but loses nothing, and a
batch's days are added before the table changes, so a job that stops midway can
be run again.  The table must only be written by upserts, or the index be removed
so that the next upsert builds it anew.

Applying a batch again changes nothing, and applying batches in version
order gives the same table as applying them all at once.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.operators.cleaning import latest_per_trip
from dockwright.session import cut_lineage
from dockwright.sources.writes import (
    by_partition,
    day_partition_write,
    read_partitioned,
    read_table,
    replace_days,
    table_append,
    table_exists,
    utc_day,
)


@dataclass
class MergeCounts:
    """Rows of one upsert batch: merged (with an id) and left out (without)."""

    merged: int
    skipped_without_key: int


def _key_days(rows: DataFrame, key: str, day_col: str) -> DataFrame:
    return rows.select(F.xxhash64(key).alias("key_hash"), F.col(day_col).alias("day"))


def _known_days(ids: DataFrame, stored: DataFrame, index: str, key: str, day_col: str) -> DataFrame:
    """Rows ``(key_hash, day)`` of the index for some ids; an index that is missing is built."""
    spark = ids.sparkSession
    if not table_exists(spark, index):
        table_append(_key_days(stored, key, day_col).distinct(), index)
    known = read_table(spark, index, _key_days(stored, key, day_col).schema)
    return cut_lineage(known.join(ids, "key_hash", "left_semi"))


def _days(rows: DataFrame, day_col: str) -> set:
    return {r[0] for r in rows.select(day_col).distinct().collect()}


def _on(days: Collection, day_col: str) -> Column:
    """Whether a row is on one of the days, of which one may be null."""
    named = F.col(day_col).isin([d for d in days if d is not None])
    return F.when(F.col(day_col).isNull(), F.lit(None in days)).otherwise(named)


def upsert_latest(
    batch: DataFrame,
    target: str,
    schema: T.StructType,
    key: str = "trip_id",
    version: str = "landed_at",
    ts_col: str = "start_date",
    day_col: str = "start_day",
) -> MergeCounts:
    """Merge ``batch`` into the day-partitioned table at ``target``: update matched ids, insert new ones."""
    spark = batch.sparkSession
    cols = [f.name for f in schema.fields]
    full = T.StructType(list(schema.fields) + [T.StructField(day_col, T.DateType())])
    rows = batch.select(*cols, utc_day(ts_col).alias(day_col)).persist()
    counts = rows.agg(
        F.count(key).alias("merged"), (F.count(F.lit(1)) - F.count(key)).alias("skipped")
    ).first()
    incoming = rows.where(F.col(key).isNotNull())

    index = f"{target.rstrip('/')}_key_days"
    ids = incoming.groupBy(F.xxhash64(key).alias("key_hash")).agg(F.count(F.lit(1)).alias("n")).persist()
    ids.count()
    if table_exists(spark, target):
        stored = read_partitioned(spark, target, full, day_col).select(*cols, day_col)
        known = _known_days(ids.select("key_hash"), stored, index, key, day_col)
    else:
        stored = spark.createDataFrame([], full)
        known = _key_days(stored, key, day_col)
    # Kept with its size, so that Spark sends it to the tasks when it is small instead of shuffling whole rows.
    contested = ids.where("n > 1").select("key_hash").union(known.select("key_hash")).distinct().persist()
    contested.count()

    def of_contested(table: DataFrame, how: str) -> DataFrame:
        return table.join(contested, F.xxhash64(table[key]) == contested["key_hash"], how)

    single = of_contested(incoming, "left_anti")
    old = cut_lineage(of_contested(stored.where(_on(_days(known, "day"), day_col)), "left_semi"))
    # Of equal rows the stored one wins, as its flag is greater.
    rivals = old.withColumn("_stored", F.lit(True)).union(of_contested(incoming, "left_semi").withColumn("_stored", F.lit(False)))
    latest = cut_lineage(latest_per_trip(rivals, key, version))
    winners, changed = latest.where("_stored").drop("_stored"), latest.where(~F.col("_stored")).drop("_stored")
    lost = old.exceptAll(winners).persist()
    replaced = _days(lost, day_col)
    rewrite = _on(replaced, day_col)
    new = single.union(changed)
    if replaced:
        # Stored rows that stay are written back by the tasks that read them, without a shuffle.
        stay = stored.where(rewrite).join(lost.select(key), key, "left_anti").select(*cols, day_col)
        again = winners.join(lost.select(key), key, "left_semi").select(*cols, day_col)
        added = cut_lineage(by_partition(new.union(again).where(rewrite), [day_col]))
        emptied = replaced - _days(stay.union(added), day_col)

    table_append(_key_days(single, key, day_col).union(_key_days(changed, key, day_col).subtract(known)), index)
    table_append(new.where(~rewrite), target, [day_col])
    if replaced:
        replace_days(stay.union(added), target, day_col, grouped=True)
        # Partitions whose rows all moved to another day are cleared explicitly.
        for d in emptied:
            day_partition_write(added.limit(0), target, day_col, d)
    for cached in (rows, ids, contested, lost):
        cached.unpersist()
    return MergeCounts(counts["merged"], counts["skipped"])
