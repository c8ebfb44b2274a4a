"""Repairs of keys: missing station ids of trips, and members registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.text import case_folded

MEMBER_KEY_MERGE_SQL = """
WITH s AS (SELECT dw_member_id AS old_id, MIN(dw_member_id) OVER (PARTITION BY member_id) AS new_id FROM members)
SELECT p.dw_membership_id, COALESCE(s.new_id, p.dw_member_id) AS dw_member_id,
       p.plan, p.start_dttm, p.end_dttm, p.price_cents
FROM memberships p LEFT JOIN s ON s.old_id = p.dw_member_id
"""


def fill_station_ids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``trips`` with missing station ids taken from the catalogue by the name that the trip carries.

    Names are equal without spaces at either end and without regard to letter
    case.  A name that several stations have, or none, fills nothing, and ids
    that are present stay.  All rows and columns are kept.
    """
    named = stations.where("name is not null").groupBy(case_folded(F.trim("name")).alias("named"))
    unique = named.agg(F.count("*").alias("stations"), F.min("station_id").alias("found")).where("stations = 1")
    columns = trips.columns
    for end in ("start", "end"):
        station, name = f"{end}_station_id", f"{end}_station_name"
        # Only rows to repair have a key.
        wanted = F.when(F.col(station).isNull(), case_folded(F.trim(name)))
        joined = trips.withColumn("wanted", wanted).join(unique, F.col("wanted") == F.col("named"), "left")
        trips = joined.withColumn(station, F.coalesce(station, "found")).select(*columns)
    return trips


def merge_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per ``member_id``, and the keys of the records that it replaces.

    The record with the smallest ``dw_member_id`` survives as it is.  The second
    frame has ``replaced_id`` and ``surviving_id`` of all others.  Records
    without a ``member_id`` are persons of their own.
    """
    record = F.min_by(F.struct(*members.columns), "dw_member_id").alias("record")
    merged = members.groupBy("member_id", F.when(F.col("member_id").isNull(), F.col("dw_member_id"))).agg(record).select("record.*")
    survivors = merged.select("member_id", F.col("dw_member_id").alias("surviving_id"))
    replaced = members.join(survivors, "member_id").where("dw_member_id != surviving_id")
    return merged, replaced.select(F.col("dw_member_id").alias("replaced_id"), "surviving_id")


def follow_merged_keys(table: DataFrame, replaced: DataFrame, key: str = "dw_member_id") -> DataFrame:
    """``table`` with replaced keys exchanged for the surviving ones; null and unknown keys stay."""
    joined = table.join(replaced, F.col(key) == F.col("replaced_id"), "left")
    return joined.withColumn(key, F.coalesce("surviving_id", key)).select(*table.columns)
