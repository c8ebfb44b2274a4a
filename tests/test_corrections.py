"""Change log, nightly reloads, public release and key repairs on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

from dockwright import jobs
from dockwright.functions.text import case_folded
from dockwright.operators import changes, release, reloads, repairs
from dockwright.operators.cleaning import latest_per_trip
from dockwright.schemas import MEMBERSHIPS, STATIONS, TRIPS
from dockwright.sources import tables, writes
from tests.test_plans import plan_of

UTC = dt.timezone.utc


def _trips(spark, rows):
    """A trips frame of dicts; columns that a row does not name are null."""
    filled = [tuple({"bike_number": 1, "landed_at": dt.datetime(2018, 1, 2, tzinfo=UTC), **r}.get(f.name) for f in TRIPS.fields) for r in rows]
    return spark.createDataFrame(filled, TRIPS)


def _at(day, hour=0, micros=0):
    return dt.datetime(2018, 1, day, hour, microsecond=micros, tzinfo=UTC)


def test_change_log_follows_every_delivery_and_reports_unclear_trips(spark):
    first = {"trip_id": "1", "duration_sec": 5, "landed_at": _at(1)}
    rows = [
        first, first,
        {**first, "duration_sec": 7, "zip_code": "x", "landed_at": _at(2)},
        {**first, "zip_code": "x ", "start_date": _at(1, 3, 120), "landed_at": _at(3)},
        {"trip_id": "2", "landed_at": _at(1)}, {"trip_id": "2", "duration_sec": 1, "landed_at": _at(1)}, {"trip_id": "2", "landed_at": _at(4)},
        {"trip_id": "3", "landed_at": _at(1)}, {"trip_id": "3", "landed_at": _at(2)},
        {"landed_at": _at(1)}, {"duration_sec": 9, "landed_at": _at(2)},
    ]
    log, left_out = changes.change_log(_trips(spark, rows))
    got = {(r.trip_id, r.landed_at.day, r.changed_column): (r.old_value, r.new_value) for r in log.collect()}
    assert got == {
        ("1", 2, "duration_sec"): ("5", "7"), ("1", 2, "zip_code"): (None, "x"),
        ("1", 3, "duration_sec"): ("7", "5"), ("1", 3, "zip_code"): ("x", "x "),
        ("1", 3, "start_date"): (None, "2018-01-01 03:00:00.000120"),
    }
    assert [tuple(r) for r in left_out.collect()] == [("2", 3)]


def test_change_log_of_a_trip_delivered_very_often(spark):
    rows = [{"trip_id": "1", "duration_sec": i, "landed_at": _at(1, 0, i)} for i in range(3000)]
    log, _ = changes.change_log(_trips(spark, rows).repartition(5))
    assert Counter((int(r.old_value), int(r.new_value)) for r in log.collect()) == Counter((i, i + 1) for i in range(2999))


def test_reloads_add_versions_and_change_none(spark, medium_dir, scratch_dir):
    trips, target = tables.trips(spark, medium_dir), f"{scratch_dir}/versions"
    stored = set()
    for until in (_at(9, 5), _at(9, 5), _at(20, 12), None, None):
        seen = trips if until is None else trips.where(trips.landed_at <= until)
        now = [tuple(r) for r in reloads.publish_reloads(seen, target, until).collect()]
        assert stored <= set(now) and len(set(now)) == len(now)
        stored = set(now)
    at_once = {tuple(r) for r in reloads.publish_reloads(trips, f"{scratch_dir}/at_once").collect()}
    assert stored == at_once
    assert reloads.publish_reloads(trips.limit(0), f"{scratch_dir}/none").count() == 0


def test_a_row_landing_at_the_time_of_a_load_is_in_time(spark, scratch_dir):
    rows = [{"trip_id": "1", "start_date": _at(1), "landed_at": at} for at in (_at(2, 5), _at(2, 5, 1), _at(1, 1))]
    got = reloads.publish_reloads(_trips(spark, rows), f"{scratch_dir}/versions").orderBy("revision").collect()
    assert [(r.loaded_at.day, r.revision, r.number_of_trips_daily) for r in got] == [(2, 1, 2), (3, 2, 3)]


def test_no_small_group_is_released(spark, medium_dir):
    trips = tables.trips(spark, medium_dir)
    members = defaultdict(set)
    details = trips.selectExpr("substr(ltrim(zip_code), 1, 3)", "member_birth_year", "member_gender", "member_id").collect()
    for *group, member in details:
        members[tuple(group)].add(member)
    released = release.public_release(trips)
    shown = Counter(tuple(r)[-3:] for r in released.collect())
    assert all(len(members[g] - {None}) >= 5 for g in shown if any(v is not None for v in g))
    assert sum(shown.values()) == len(details)
    assert not {"trip_id", "member_id", "bike_number", "zip_code"} & set(released.columns)


def test_case_folding_matches_unicode_for_every_letter(spark):
    # Letters newer than Python's tables are left out.
    letters = [c for c in map(chr, range(1, 0x20000)) if unicodedata.category(c) not in ("Cn", "Cs", "Co")]
    frame = spark.createDataFrame([(c,) for c in letters], "c string")
    groups, expected = defaultdict(set), defaultdict(set)
    for r in frame.select("c", case_folded("c").alias("folded")).collect():
        groups[r.folded].add(r.c)
        expected[r.c.casefold()].add(r.c)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def _expected_repair(trips, stations):
    named = defaultdict(list)
    for s in stations:
        if s["name"] is not None:
            named[s["name"].strip(" ").casefold()].append(s["station_id"])
    out = Counter()
    for t in map(dict, trips):
        for end in ("start", "end"):
            found = named.get((t[f"{end}_station_name"] or "\0").strip(" ").casefold(), [])
            if t[f"{end}_station_id"] is None and len(found) == 1:
                t[f"{end}_station_id"] = found[0]
        out[t["trip_id"], t["landed_at"], t["start_station_id"], t["end_station_id"]] += 1
    return out


def test_station_repair_matches_a_plain_lookup(spark):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        trips, stations = ([r.asDict() for r in t(spark, folder).collect()] for t in (tables.trips, tables.stations))
        got = jobs.trips_station_repair(spark, folder)
        assert got.columns == TRIPS.fieldNames()
        assert Counter((r.trip_id, r.landed_at, r.start_station_id, r.end_station_id) for r in got.collect()) == _expected_repair(trips, stations)


def test_station_names_are_matched_by_folded_case(spark):
    names = [("1", " Straße 5"), ("2", "Zoë"), ("3", "Twice"), ("4", "TWICE "), ("5", None), ("6", "a  b")]
    stations = spark.createDataFrame([(i, n, *[None] * 6) for i, n in names], STATIONS)
    carried = ["STRASSE 5", "zoe", "ZOË", "twice", None, "a b", "", "A  B "]
    trips = _trips(spark, [{"trip_id": str(i), "start_station_name": n, "end_station_name": "zoë", "end_station_id": "kept"} for i, n in enumerate(carried)])
    got = {r.trip_id: (r.start_station_id, r.end_station_id) for r in repairs.fill_station_ids(trips, stations).collect()}
    assert [got[str(i)] for i in range(8)] == [(s, "kept") for s in ("1", None, "2", None, None, None, None, "6")]


def test_merging_members_again_changes_nothing(spark):
    members = spark.createDataFrame([(5, 1, 1990), (2, 1, None), (9, 1, 1991), (3, 2, None)], "dw_member_id long, member_id long, birth_year long")
    rows = [(i, k, "Annual", None, None, 1) for i, k in enumerate([5, 2, 9, 3, None, 77, 5])]
    memberships = spark.createDataFrame(rows, MEMBERSHIPS)
    merged, replaced = repairs.merge_members(members)
    assert sorted(map(tuple, merged.collect())) == [(2, 1, None), (3, 2, None)]
    assert sorted(map(tuple, replaced.collect())) == [(5, 2), (9, 2)]
    moved = repairs.follow_merged_keys(memberships, replaced)
    assert [r.dw_member_id for r in moved.orderBy("dw_membership_id").collect()] == [2, 2, 2, 3, None, 77, 2]
    for again in (repairs.merge_members(members)[1], repairs.merge_members(merged)[1]):
        assert sorted(map(str, repairs.follow_merged_keys(moved, again).collect())) == sorted(map(str, moved.collect()))


def test_only_partitions_of_the_given_days_are_read(spark, scratch_dir):
    days = [(dt.date(2018, 1, d), d) for d in range(1, 9)] + [(None, 0)]
    table = spark.createDataFrame(days, "trip_date date, n int")
    writes.replace_days(table, f"{scratch_dir}/days", "trip_date")
    stored = writes.read_partitioned(spark, f"{scratch_dir}/days", table.schema, "trip_date")
    for some in ([2, 5], [0, 3], [0]):
        read = writes.on_days_of(stored, table.where(table.n.isin(some)), "trip_date")
        assert sorted(r.n for r in read.collect()) == some
        assert len(read.inputFiles()) >= len(some) and "PartitionFilters: []" not in plan_of(read)


def test_the_latest_version_does_not_depend_on_the_order_of_rows(spark):
    rows = [{"trip_id": "1", "duration_sec": n, "zip_code": z, "landed_at": _at(3)} for n in (4, None, 9, 2) for z in ("b", None, "a")]
    found = {str(latest_per_trip(_trips(spark, some).repartition(3)).collect()) for some in (rows, rows[::-1], rows[5:] + rows[:5])}
    assert len(found) == 1
