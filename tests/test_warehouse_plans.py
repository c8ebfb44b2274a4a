"""The audit run and the star schema load: what they store beside their results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockwright import schemas
from dockwright.operators import fleet
from dockwright.plans import audit, star
from dockwright.sources import tables


def _trips(spark, rows):
    """Made-up trips ``(id, bike, from, start minute, to, end minute)`` of one day."""
    day = dt.datetime(2018, 1, 5, tzinfo=dt.timezone.utc)

    def at(minute):
        return None if minute is None else day + dt.timedelta(minutes=minute)

    names = ["trip_id", "bike_number", "start_station_id", "start_date", "end_station_id", "end_date", "landed_at"]
    values = [dict(zip(names, (i, bike, a, at(s), b, at(e), at(9_999)))) for i, bike, a, s, b, e in rows]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schemas.TRIPS) for v in values], schemas.TRIPS)


def test_every_finding_is_stored_and_clean_audits_are_reported(spark, medium_dir, scratch_dir):
    sources = [read(spark, medium_dir) for read in (tables.members, tables.memberships, tables.station_versions)]
    report = audit.audit_warehouse(*sources, f"{scratch_dir}/findings").collect()
    stored = spark.read.parquet(f"{scratch_dir}/findings").groupBy("audit", "table_name", "key_column").count().collect()
    assert {r[:3]: r.findings for r in report if r.findings} == {r[:3]: r["count"] for r in stored}
    empty = audit.audit_warehouse(*(s.limit(0) for s in sources), f"{scratch_dir}/none").collect()
    assert len(report) == len(empty) == 10 and all(r.passed and r.findings == 0 for r in empty)


def test_dimensions_have_a_placeholder_and_hold_every_key_of_the_fact(spark, small_dir, scratch_dir):
    trips, versions, members = (read(spark, small_dir) for read in (tables.trips, tables.station_versions, tables.members))
    star.load_trip_star(trips, versions.where("dw_station_id % 2 = 0"), members, scratch_dir + "/star")
    fact, stations, people = (spark.read.parquet(f"{scratch_dir}/star/{t}") for t in ("trip_fact", "station_dim", "member_dim"))
    assert stations.where("dw_station_id = -1").count() == people.where("dw_member_id = -1").count() == 1
    assert fact.where("start_station_key = -1").count() > 0
    keys = fact.select(F.explode(F.array("start_station_key", "end_station_key")).alias("dw_station_id"))
    assert keys.join(stations, "dw_station_id", "left_anti").isEmpty()


def test_a_fact_with_unknown_keys_is_not_published(spark, small_dir, scratch_dir, monkeypatch):
    sources = [read(spark, small_dir) for read in (tables.trips, tables.station_versions, tables.members)]
    faulty = star.trip_fact(*sources).withColumn("member_key", F.lit(-5).cast("bigint"))
    monkeypatch.setattr(star, "trip_fact", lambda *_: faulty)
    with pytest.raises(ValueError, match="member_key"):
        star.load_trip_star(*sources, scratch_dir + "/star")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(scratch_dir + "/star/trip_fact")


def test_a_bike_is_moved_only_between_two_known_stations(spark):
    trips = _trips(spark, [
        ("a", 1, "x", 0, "y", 5), ("b", 1, "z", 10, None, 15), ("c", 1, "x", 20, "x", 25), ("d", 1, "x", 30, "x", 35),
        ("e", None, "x", 0, "y", 5), ("f", None, "x", 9, "y", 15), ("g", 2, "q", 8, "q", 9),
    ])
    assert [tuple(r) for r in fleet.bike_relocations(trips).collect()] == [(1, "b", "y", "z")]


def test_opening_stock_adds_up_over_minutes_and_within_an_instant(spark):
    trips = _trips(spark, [
        ("a", 1, "x", 0, "y", 60), ("b", 2, "x", 0.5, "y", 60), ("c", 3, "y", 60, "x", 90), ("d", 4, "x", 100, None, 101),
        ("e", 5, None, 7, "z", 1_441),
    ])
    got = {(r.station_id, r.day.day): (r.bikes_needed, r.docks_needed) for r in fleet.station_opening_stock(trips).collect()}
    assert got == {("x", 5): (2, 0), ("y", 5): (1, 2), ("z", 6): (0, 1)}
