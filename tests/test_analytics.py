"""Queries without an exact SQL statement: checked against brute force or held-out accuracy."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from dockwright import jobs
from dockwright.operators import learn, scd2
from dockwright.sources import tables
from tests.compare import duck_rows


def _folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    folder = _folder(scale)
    got = {r["trip_date"].isoformat(): (r["rows"], r["distinct_trips"])
           for r in jobs.approx_distinct_trips_daily(spark, folder).collect()}
    _, exact = duck_rows(
        "SELECT CAST(timezone('UTC', start_date) AS DATE), COUNT(*), COUNT(DISTINCT trip_id) "
        "FROM trips WHERE start_date IS NOT NULL GROUP BY 1", folder)
    assert len(got) == len(exact)
    for (day, rows, distinct) in exact:
        g_rows, g_distinct = got[day]
        assert g_rows == rows
        assert abs(g_distinct - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_ranks(spark, scale):
    folder = _folder(scale)
    _, rows = duck_rows(
        "SELECT start_station_id, duration_sec FROM trips "
        "WHERE start_station_id IS NOT NULL AND duration_sec IS NOT NULL", folder)
    values = defaultdict(list)
    for (station, d), k in rows.items():
        values[station].extend([d] * k)
    got = {r["start_station_id"]: r for r in jobs.duration_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for station, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[station]
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (station, q, v)
            tol = 0.01 * n + 1
            assert any(abs(rank - q * n) <= tol for rank in ranks), (station, q, v, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_start_stations(spark, scale):
    folder = _folder(scale)
    _, rows = duck_rows(
        "SELECT start_station_id, COUNT(*) FROM trips WHERE start_station_id IS NOT NULL GROUP BY 1", folder)
    counts = {s: n for (s, n) in rows}
    total = sum(counts.values())
    got = {r["start_station_id"]: r["share"] for r in jobs.heavy_start_stations(spark, folder).collect()}
    for s, n in counts.items():
        share = n / total
        if share >= 0.055:
            assert s in got
        if share < 0.045:
            assert s not in got
        if s in got:
            assert abs(got[s] - share) <= 0.005


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(members) for members in groups.values() for x in members}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_station_components_match_union_find(spark, scale):
    folder = _folder(scale)
    _, rows = duck_rows(
        "SELECT start_station_id, end_station_id FROM trips WHERE start_station_id IS NOT NULL "
        "AND end_station_id IS NOT NULL AND start_station_id <> end_station_id", folder)
    expected = _union_find_components(list(rows))
    got = {r["station_id"]: r["component"] for r in jobs.station_components(spark, folder).collect()}
    assert got == expected


def test_station_components_chain(spark):
    # A long chain needs several propagation rounds; also a separate pair.
    edges = [(f"s{i:02d}", f"s{i + 1:02d}") for i in range(12)] + [("x1", "x2")]
    trips = spark.createDataFrame(edges, "start_station_id string, end_station_id string")
    from dockwright.operators.graph import station_components

    got = {r["station_id"]: r["component"] for r in station_components(trips).collect()}
    assert got == _union_find_components(edges)


def test_trip_duration_model_does_not_overfit(spark):
    # On the sample tables duration does not depend on the start-time features,
    # so the held-out error must stay at the level of predicting the mean.
    folder = _folder("sf0.01")
    rows = {r["split"]: r for r in jobs.trip_duration_model(spark, folder).collect()}
    assert set(rows) == {"train", "test"}
    test = rows["test"]
    assert test["rows"] > 1000
    assert test["rmse"] <= 1.01 * test["baseline_rmse"]


def test_trip_duration_model_learns_planted_signal(spark):
    # Made-up trips whose duration depends on station, hour and rider type.
    import datetime as dt
    import random

    from dockwright.schemas import TRIPS

    rnd = random.Random(3)
    rows = []
    base = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(6000):
        station = f"{rnd.randrange(20)}"
        start = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 60))
        rider = rnd.choice(["Subscriber", "customer ", None])
        seconds = 200 * (1 + int(station) % 5) * (3 if rider == "customer " else 1)
        seconds = int(seconds * (2 if start.hour >= 18 else 1) * rnd.uniform(0.9, 1.1))
        rows.append((str(i), seconds, start, None, station, start + dt.timedelta(seconds=seconds),
                     None, "1", 7, None, rider, None, 1980, "Male", "No", start))
    trips = spark.createDataFrame(rows, TRIPS)
    got = {r["split"]: r for r in learn.trip_duration_model(trips).collect()}
    assert got["test"]["rmse"] < 0.5 * got["test"]["baseline_rmse"]


def test_trips_of_a_busy_station_stay_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    # Made-up examples: nine of ten start at one station, and joins do not turn into broadcasts by themselves.
    examples = spark.range(0, 4000, 1, 8).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99).cast("string").alias("start_station_id"),
        F.col("id").cast("double").alias("label"),
    )
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:
        spark.conf.set(name, "-1")
    try:
        encoded = learn._encode(examples, learn._station_encoding(examples), 0.0)
        tasks = encoded.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.sum("station_mean"))
        sizes = [r["n"] for r in tasks.collect()]
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert sum(sizes) == 4000
    assert max(sizes) <= 1000


def test_station_demand_forecast(spark):
    folder = _folder("sf0.01")
    trips = tables.trips(spark, folder)
    forecast = jobs.station_demand_forecast(spark, folder).collect()
    _, last_days = duck_rows(
        "SELECT DISTINCT start_station_id, (SELECT MAX(CAST(timezone('UTC', start_date) AS DATE)) FROM trips "
        "WHERE start_station_id IS NOT NULL) FROM trips "
        "WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL", folder)
    import datetime as dt

    expected = {s: (dt.date.fromisoformat(d) + dt.timedelta(days=1)) for (s, d) in last_days}
    assert {r["start_station_id"]: r["forecast_date"] for r in forecast} == expected
    assert all(r["predicted_departures"] >= 0 for r in forecast)
    bt = learn.demand_backtest(trips).first()
    assert bt["rows"] > 0
    assert bt["model_mae"] <= bt["yesterday_mae"]


def test_scd2_merge_properties(spark):
    folder = _folder("sf0.01")
    history = tables.station_versions(spark, folder)
    current = jobs.current_station_attributes(spark, folder)
    merged = jobs.scd2_station_merge(spark, folder)
    m = merged.collect()
    ids = [r["dw_station_id"] for r in m]
    assert len(ids) == len(set(ids))
    catalogue = {r["station_id"]: r for r in current.collect()}
    opens = defaultdict(list)
    for r in m:
        if r["end_dttm"] is None:
            opens[r["station_id"]].append(r)
    # Every catalogue station has exactly one open version, with its current attributes.
    assert set(opens) == set(catalogue)
    for sid, versions in opens.items():
        assert len(versions) == 1
        v, c = versions[0], catalogue[sid]
        assert (v["station_name"], v["region_name"], v["capacity"]) == (
            c["station_name"], c["region_name"], c["capacity"])
    # Closed history rows are kept unchanged.
    closed_before = {tuple(r) for r in history.where("end_dttm IS NOT NULL").collect()}
    assert closed_before <= {tuple(r) for r in m}
    # Applying the same catalogue again on the same day changes nothing.
    latest = history.agg({"start_dttm": "max"}).first()[0]
    import datetime as dt

    day = latest.date() + dt.timedelta(days=1)
    again = scd2.scd2_merge(merged, current, day).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, m), key=repr)


def test_station_components_long_chain_converges(spark):
    # A path of 150 stations, numbered so the smallest id sits at one end.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(149)]
    trips = spark.createDataFrame(edges, "start_station_id string, end_station_id string")
    from dockwright.operators.graph import station_components

    got = {r["station_id"]: r["component"] for r in station_components(trips).collect()}
    assert got == {f"n{i:03d}": "n000" for i in range(150)}
