"""Write patterns of the warehouse tables.

A target is either a path (anything containing ``/`` or ``:``, e.g. an
object-store or HDFS folder) holding a Parquet table, or the name of a
table in the session catalog.

* ``table_overwrite`` / ``table_append``: replace or add rows, creating the
  table if missing.
* ``partitioned_create`` / ``partitioned_insert``: a table of chosen columns
  partitioned by the UTC day of a timestamp; inserts go to each row's own
  day partition.
* ``replace_days``: replace the day partitions that the given rows cover
  (dynamic partition overwrite); days without rows are left alone.
* ``day_partition_write``: replace exactly one day's partition, including
  with no rows (which clears it).
* ``dated_snapshot`` / ``read_snapshots``: one stored copy of a table per run
  day, and all copies read back with their day.

Partition replacement touches only the partition folders being written, so a
rerun of a day rewrites that day and nothing else.  Partitioned writes first
rebalance the rows by the partition column (the ``rebalance`` hint), so each
day is written as a few files; adaptive execution splits a day that holds a
large share of the rows across several tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.functions.dates import as_date, utc_day

#: Name that Spark gives the folder of rows whose partition column is null.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def is_path(target: str) -> bool:
    return "/" in target or ":" in target


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether a path or catalog table exists."""
    if not is_path(target):
        return spark.catalog.tableExists(target)
    try:
        spark.read.parquet(target).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by this module (path or catalog name)."""
    if not is_path(target):
        return spark.table(target)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write (few files per partition)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def table_overwrite(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table with ``df`` (all partitions), creating it if missing."""
    w = by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if is_path(target):
        w.parquet(target)
    else:
        w.format("parquet").saveAsTable(target)


def table_append(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Add ``df``'s rows without de-duplication, creating the table if missing."""
    df = by_partition(df, partition_by)
    w = df.write.mode("append")
    if is_path(target):
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
    elif df.sparkSession.catalog.tableExists(target):
        cols = df.sparkSession.table(target).columns
        df.select(*cols).write.insertInto(target)
    else:
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format("parquet").saveAsTable(target)


def with_start_day(df: DataFrame, ts_col: str = "start_date", day_col: str = "start_day") -> DataFrame:
    """Add ``day_col`` = UTC date of ``ts_col`` (null when the timestamp is null)."""
    return df.withColumn(day_col, utc_day(ts_col))


def partitioned_create(
    df: DataFrame,
    target: str,
    ts_col: str = "start_date",
    columns: Sequence[str] = ("start_date", "start_station_name"),
    day_col: str = "start_day",
) -> None:
    """Create or replace a table of ``columns`` partitioned by the UTC day of ``ts_col``."""
    rows = df.select(*columns, utc_day(ts_col).alias(day_col))
    table_overwrite(rows, target, [day_col])


def partitioned_insert(
    df: DataFrame,
    target: str,
    ts_col: str = "start_date",
    columns: Sequence[str] = ("start_date", "start_station_name"),
    day_col: str = "start_day",
) -> None:
    """Append rows into the day partitions of their own UTC day; other partitions untouched."""
    rows = df.select(*columns, utc_day(ts_col).alias(day_col))
    table_append(rows, target, [day_col])


def replace_days(df: DataFrame, target: str, date_col: str, grouped: bool = False) -> None:
    """Replace the partitions of every ``date_col`` value present in ``df``.

    Partitions of days without rows in ``df`` keep their contents.  ``grouped`` says
    that the rows of a day lie in few tasks already, so they are not rebalanced.
    """
    df = df if grouped else by_partition(df, [date_col])
    if is_path(target):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(date_col)
            .parquet(target)
        )
        return
    spark = df.sparkSession
    if not spark.catalog.tableExists(target):
        df.write.format("parquet").partitionBy(date_col).saveAsTable(target)
        return
    cols = [c for c in spark.table(target).columns]
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*cols).write.insertInto(target, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def day_partition_write(df: DataFrame, target: str, date_col: str, day: dt.date | str | None) -> None:
    """Replace exactly the partition ``date_col = day`` with ``df``'s rows of that day.

    ``df`` may or may not carry ``date_col``; rows of other days are
    ignored.  Writing no rows clears the day.  Other days are untouched and
    the table is created if missing.  The day ``None`` is the partition of the
    rows without a day.
    """
    d = None if day is None else as_date(day)
    rows = df.where(F.col(date_col).eqNullSafe(F.lit(d))).drop(date_col) if date_col in df.columns else df
    if is_path(target):
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{date_col}={d.isoformat() if d else NO_DAY}")
        return
    spark = df.sparkSession
    if not spark.catalog.tableExists(target):
        empty = rows.limit(0).withColumn(date_col, F.lit(d).cast("date"))
        empty.write.format("parquet").partitionBy(date_col).saveAsTable(target)
    cols = [c for c in spark.table(target).columns if c != date_col]
    view = f"_day_partition_rows_{abs(hash((target, d))) % 10**9}"
    rows.select(*cols).createOrReplaceTempView(view)
    value = f"DATE '{d.isoformat()}'" if d else "NULL"
    spark.sql(
        f"INSERT OVERWRITE TABLE {target} PARTITION ({date_col} = {value}) "
        f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def read_partitioned(
    spark: SparkSession, target: str, schema: T.StructType, date_col: str
) -> DataFrame:
    """Read a day-partitioned path table with ``date_col`` typed as DATE."""
    if not is_path(target):
        return spark.table(target)
    fields = [f for f in schema.fields if f.name != date_col]
    full = T.StructType(fields + [T.StructField(date_col, T.DateType())])
    return spark.read.schema(full).parquet(target)


def on_days_of(table: DataFrame, rows: DataFrame, date_col: str) -> DataFrame:
    """``table``'s rows on the days that ``rows`` have, read from the partitions of those days alone.

    The days are few (one value each), so they are named in the filter.
    """
    days = [r[0] for r in rows.select(date_col).distinct().collect()]
    named = F.col(date_col).isin([d for d in days if d is not None])
    return table.where(named | F.col(date_col).isNull() if None in days else named)


def dated_snapshot(df: DataFrame, root: str, day: dt.date | str, date_col: str = "snapshot_date") -> None:
    """Store ``df`` as the copy of run day ``day``; retaking a day replaces its copy."""
    day_partition_write(df, root, date_col, day)


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType, date_col: str = "snapshot_date") -> DataFrame:
    """All stored copies, each row with its ``snapshot_date``."""
    snaps = read_partitioned(spark, root, schema, date_col)
    return snaps.select(date_col, *[f.name for f in schema.fields if f.name != date_col])
