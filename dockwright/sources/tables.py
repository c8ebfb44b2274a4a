"""Reading the source and warehouse tables stored as Parquet.

A folder holds one ``<name>.parquet`` per table.  Each read selects the
declared columns in declared order and casts them to the declared types, so
extra columns in a wider delivery are ignored and column pruning still
reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, declared order and types."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, conformed to its declared schema if it has one."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = schemas.BY_NAME.get(name)
    return conform(df, schema) if schema is not None else df


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "regions")


def station_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_versions")


def members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members")


def memberships(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "memberships")
