"""Edge cases on small rows built by the tests: nulls, ties, boundaries, hot keys."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from dockwright.functions.keys import is_warehouse_key
from dockwright.operators import audits, facts, gates, periods
from dockwright.operators.sequence import with_next_value
from dockwright.schemas import TRIPS

UTC = dt.timezone.utc


def rows(df):
    return Counter(tuple(r) for r in df.collect())


# --- duplicates and orphans -----------------------------------------------------------


def test_duplicate_keys_nulls_and_exact_text(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "A", "b", "c", "c ", None, None]], "k string")
    assert rows(audits.duplicate_keys(df, "k")) == Counter({("a",): 1, (None,): 1})


def test_duplicate_keys_ignoring_case_and_accents(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "A", "b", "c", "c ", None, None, "é", "E"]], "k string")
    got = {(r["k"].lower() if r["k"] else None, r["n"]) for r in audits.duplicate_keys(df, "k", True, "UNICODE_CI_AI").collect()}
    assert got == {("a", 3), (None, 2), ("é", 2)} or got == {("a", 3), (None, 2), ("e", 2)}


def test_duplicate_keys_composite(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (None, None), (None, None)], "a int, b string")
    assert rows(audits.duplicate_keys(df, "a, b", with_count=True)) == Counter({(1, "x", 2): 1, (None, None, 2): 1})


def test_orphan_keys_skip_nulls_and_repeated_parents(spark):
    main = spark.createDataFrame([(v,) for v in [1, 2, 9, 9, None, None]], "dw_customer_id int")
    check = spark.createDataFrame([(v,) for v in [1, 1, 2, 3, None]], "dw_customer_id int")
    assert rows(audits.orphan_keys(main, check, "dw_customer_id")) == Counter({(9, 2): 1})


def test_orphan_keys_plan_is_an_anti_join_after_aggregation(spark):
    main = spark.createDataFrame([(1,), (2,)], "k int")
    check = spark.createDataFrame([(1,)], "k int")
    plan = audits.orphan_keys(main, check, "k")._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan


def test_orphan_keys_missing_column_raises(spark):
    main = spark.createDataFrame([(1,)], "a int")
    check = spark.createDataFrame([(1,)], "b int")
    with pytest.raises(ValueError):
        audits.orphan_keys(main, check, "a")


@pytest.mark.parametrize(
    "name,ok",
    [("dw_customer_id", True), ("DW_customer_id", True), ("dwid", True), ("dwell_grid", True),
     ("DW_CUSTOMER_ID", False), ("customer_id", False), ("dw_customer_key", False)],
)
def test_warehouse_key_names(name, ok):
    assert is_warehouse_key(name) is ok


def test_key_audit_raises_without_shared_key(spark):
    a = spark.createDataFrame([(1,)], "dw_a_id int")
    b = spark.createDataFrame([(1,)], "dw_b_id int")
    with pytest.raises(ValueError):
        audits.key_audit([("a", a, "b", b)]).collect()


def test_key_audit_every_shared_key(spark):
    main = spark.createDataFrame([(1, 5, "x"), (2, 6, "y"), (2, 7, "z")], "dw_a_id int, dw_b_id int, note string")
    check = spark.createDataFrame([(1, 5), (3, 7)], "dw_a_id int, dw_b_id int")
    got = rows(audits.key_audit([("m", main, "c", check)]))
    assert got == Counter({("m", "c", "dw_a_id", "2", 2): 1, ("m", "c", "dw_b_id", "6", 1): 1})


# --- periods ----------------------------------------------------------------------------


def _d(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


PERIODS = [
    (1, _d(1), _d(10)), (1, _d(11), _d(20)),
    (2, _d(1), _d(10)), (2, _d(10), _d(20)),
    (3, _d(1), _d(15)), (3, _d(10), _d(20)),
    (4, _d(1), _d(10)), (4, _d(12), _d(20)),
    (5, _d(1), _d(31)), (5, _d(5), _d(6)), (5, _d(20), _d(25)),
    (6, _d(1), None), (6, _d(10), _d(20)),
    (7, _d(1), _d(10, 12)), (7, _d(11, 6), _d(20)),
    (8, _d(1), _d(10)), (8, _d(1), _d(10)),
    (9, _d(1), _d(10)),
    (10, None, _d(15)), (10, _d(10), _d(20)),
    (None, _d(1), _d(10)), (None, _d(5), _d(20)),
]


@pytest.fixture
def history(spark):
    return spark.createDataFrame(PERIODS, "k int, start_dttm timestamp_ntz, end_dttm timestamp_ntz")


def test_period_overlaps_fixture(history):
    got = rows(periods.period_overlaps(history, "k"))
    assert got == Counter({
        (3, _d(1), _d(15), _d(10)): 1,
        (5, _d(1), _d(31), _d(5)): 1,
        (8, _d(1), _d(10), _d(1)): 1,
        (10, None, _d(15), _d(10)): 1,
        (None, _d(1), _d(10), _d(5)): 1,
    })


def test_period_gaps_fixture(history):
    got = rows(periods.period_gaps(history, "k"))
    assert got == Counter({(4, _d(1), _d(10), _d(12)): 1, (5, _d(5), _d(6), _d(20)): 1})


def test_period_report_is_overlaps_plus_gaps(history):
    report = periods.period_report(history, "k").collect()
    assert Counter(r["issue"] for r in report) == Counter({"overlap": 5, "gap": 2})
    assert {(r["k"], r["start_date"]) for r in report if r["issue"] == "gap"} == {(4, "2024-01-01"), (5, "2024-01-05")}
    assert any(r["start_date"] is None for r in report)


def test_period_report_composite_key(spark):
    df = spark.createDataFrame(
        [("a", 1, _d(1), _d(10)), ("a", 1, _d(5), _d(20)), ("a", 2, _d(1), _d(10)), ("a", 2, _d(15), _d(20))],
        "s string, n int, start_dttm timestamp_ntz, end_dttm timestamp_ntz",
    )
    got = {(r["s"], r["n"], r["issue"]) for r in periods.period_report(df, ["s", "n"]).collect()}
    assert got == {("a", 1, "overlap"), ("a", 2, "gap")}


def test_period_inverted(spark):
    df = spark.createDataFrame(
        [(1, 1, None, _d(2)), (2, 1, _d(5), _d(2)), (3, 1, _d(5), None), (4, 1, _d(1), _d(1))],
        "id int, k int, start_dttm timestamp_ntz, end_dttm timestamp_ntz",
    )
    got = {(r["id"], r["problem"]) for r in periods.period_inverted(df, "id", "k").collect()}
    assert got == {(1, "missing_start"), (2, "end_before_start")}


def _brute_next(data):
    """The multiset of (key, start, end, next start) by sorting each key's rows."""
    groups = defaultdict(list)
    for k, s, e in data:
        groups[k].append((s, e))
    key_nf = lambda v: (v is not None, v if v is not None else 0)  # nulls first
    out = Counter()
    for k, items in groups.items():
        items.sort(key=lambda p: (key_nf(p[0]), key_nf(p[1])))
        for i, (s, e) in enumerate(items):
            out[(k, s, e, items[i + 1][0] if i + 1 < len(items) else None)] += 1
    return out


def test_next_value_across_ranges_with_a_hot_key(spark):
    rnd = random.Random(11)
    data = []
    for i in range(3000):
        # One key (and the null key) holds most rows, so it spans many ranges.
        k = rnd.choice([7] * 6 + [None] * 2 + list(range(20)))
        s = rnd.choice([None] + list(range(50)))
        e = rnd.choice([None] + list(range(60)))
        data.append((k, s, e))
    df = spark.createDataFrame(data, "k int, s int, e int").repartition(5)
    expected = _brute_next(data)
    assert rows(with_next_value(df, ["k"], ["s", "e"], "s", "nxt")) == expected


def test_next_value_single_row_and_empty(spark):
    one = spark.createDataFrame([(1, 5, 6)], "k int, s int, e int")
    assert rows(with_next_value(one, ["k"], ["s", "e"], "s", "nxt")) == Counter({(1, 5, 6, None): 1})
    assert with_next_value(one.limit(0), ["k"], ["s", "e"], "s", "nxt").count() == 0


def _brute_pairs(data):
    out = set()
    for i, (k1, id1, s1, e1) in enumerate(data):
        for k2, id2, s2, e2 in data[i + 1:]:
            if k1 is None or k1 != k2 or s1 is None or s2 is None:
                continue
            if (e2 is None or s1 < e2) and (e1 is None or s2 < e1):
                out.add((k1, min(id1, id2), max(id1, id2)))
    return out


def test_overlap_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    data = []
    base = dt.datetime(2017, 6, 1)
    for i in range(400):
        k = rnd.choice([1, 1, 1, 2, 3, None])
        s = None if rnd.random() < 0.05 else base + dt.timedelta(days=rnd.randrange(400), hours=rnd.choice([0, 12]))
        e = None if rnd.random() < 0.1 else (s or base) + dt.timedelta(days=rnd.randrange(-5, 90))
        data.append((k, i, s, e))
    df = spark.createDataFrame(data, "k int, dw_membership_id int, start_dttm timestamp_ntz, end_dttm timestamp_ntz")
    expected = _brute_pairs(data)
    got = [tuple(r) for r in periods.period_overlap_pairs(df, "k", "dw_membership_id").collect()]
    assert set(got) == expected
    assert len(got) == len(expected)


def test_overlap_pairs_ties_touching_and_open(spark):
    base = dt.datetime(2018, 1, 1)
    d = lambda n: base + dt.timedelta(days=n)
    data = [
        (1, 1, d(0), d(10)), (1, 2, d(0), d(10)),   # identical periods overlap
        (1, 3, d(10), d(20)),                        # touches 1 and 2: no overlap
        (1, 4, d(5), None),                          # open: overlaps 1, 2, 3 and later ones
        (1, 5, d(30), d(31)), (1, 6, d(3), d(2)),    # an inverted period overlaps nothing after it
        (2, 7, d(0), d(0)),                          # zero length
    ]
    df = spark.createDataFrame(data, "k int, dw_membership_id int, start_dttm timestamp_ntz, end_dttm timestamp_ntz")
    assert {tuple(r) for r in periods.period_overlap_pairs(df, "k", "dw_membership_id").collect()} == _brute_pairs(data)


def _brute_islands(data, tol=dt.timedelta(hours=24)):
    groups = defaultdict(list)
    for k, s, e in data:
        if k is None or s is None or (e is not None and e < s):
            continue
        groups[k].append((s, e))
    out = Counter()
    for k, items in groups.items():
        n = len(items)
        parent = list(range(n))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for i in range(n):
            for j in range(i + 1, n):
                (s1, e1), (s2, e2) = items[i], items[j]
                linked = (e2 is None or s1 <= e2 + tol) and (e1 is None or s2 <= e1 + tol)
                if linked:
                    parent[find(i)] = find(j)
        comps = defaultdict(list)
        for i in range(n):
            comps[find(i)].append(items[i])
        for members in comps.values():
            end = None if any(e is None for _, e in members) else max(e for _, e in members)
            out[(k, min(s for s, _ in members), end, len(members))] += 1
    return out


def test_islands_match_brute_force(spark):
    rnd = random.Random(9)
    base = dt.datetime(2018, 1, 1)
    data = []
    for _ in range(1500):
        # Key 1 holds most rows, so it spans several ranges.
        k = rnd.choice([1] * 8 + [2, 3, 4, None])
        s = None if rnd.random() < 0.03 else base + dt.timedelta(days=rnd.randrange(900), hours=rnd.choice([0, 6, 18]))
        e = None if rnd.random() < 0.01 else (s or base) + dt.timedelta(days=rnd.randrange(-3, 6))
        data.append((k, s, e))
    df = spark.createDataFrame(data, "k int, start_dttm timestamp_ntz, end_dttm timestamp_ntz").repartition(3)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = rows(periods.period_islands(df, "k"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == _brute_islands(data)


def test_islands_carry_across_many_ranges(spark):
    # One long chain of touching periods for one key: a single island spread over every range.
    base = dt.datetime(2018, 1, 1)
    data = [(5, base + dt.timedelta(days=i), base + dt.timedelta(days=i, hours=30)) for i in range(400)]
    data += [(6, base, None), (6, base + dt.timedelta(days=900), base + dt.timedelta(days=901))]
    df = spark.createDataFrame(data, "k int, start_dttm timestamp_ntz, end_dttm timestamp_ntz")
    got = rows(periods.period_islands(df, "k"))
    assert got == _brute_islands(data)


def test_active_keys_daily_counts_each_key_once(spark):
    df = spark.createDataFrame(
        [(1, _d(2), _d(4)), (1, _d(3), None), (2, _d(1), _d(1, 12)), (3, _d(5), _d(2)), (None, _d(1), None)],
        "k int, start_dttm timestamp_ntz, end_dttm timestamp_ntz",
    )
    got = {r["day"].day: r["active_members"] for r in periods.active_keys_daily(df, "k", "2024-01-01", "2024-01-06").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}


# --- daily fact, gates and the dimension ---------------------------------------------------


def _trip(tid, start, station, duration):
    return (tid, duration, start, None, station, None, None, None, 1, None, None, None, None, None, None,
            dt.datetime(2018, 1, 5, tzinfo=UTC))


@pytest.fixture
def fixture_trips(spark):
    t = lambda *a: dt.datetime(*a, tzinfo=UTC)
    data = [
        _trip("t1", t(2018, 1, 1), "s1", 100),
        _trip("t2", t(2018, 1, 1, 23, 59, 59, 999999), "s1", 300),
        _trip(None, t(2018, 1, 1, 12), "s1", 500),
        _trip("t4", t(2018, 1, 1, 8), "s2", None),
        _trip("t5", t(2018, 1, 1, 9), None, 60),
        _trip("t6", t(2018, 1, 2), "s1", 40),
        _trip("t7", None, "s1", 10),
    ]
    return spark.createDataFrame(data, TRIPS)


def test_daily_fact_fixture(fixture_trips):
    got = {(r["start_station_id"], r["total_trips"], r["sum_duration_sec"], r["avg_duration_sec"])
           for r in facts.daily_fact(fixture_trips, "2018-01-01").collect()}
    assert got == {("s1", 2, 900, 300.0), ("s2", 1, None, None), (None, 1, 60, 60.0)}
    got2 = {(r["start_station_id"], r["total_trips"]) for r in facts.daily_fact(fixture_trips, "2018-01-02").collect()}
    assert got2 == {("s1", 1)}


def test_daily_fact_day_filter_is_pushed_to_the_scan(spark, small_dir):
    from dockwright.sources import tables

    plan = facts.daily_fact(tables.trips(spark, small_dir), "2018-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan


def test_daily_fact_does_not_depend_on_session_zone(spark, fixture_trips):
    before = {tuple(r) for r in facts.daily_fact(fixture_trips, "2018-01-01").collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = {tuple(r) for r in facts.daily_fact(fixture_trips, "2018-01-01").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_totals_and_gates(fixture_trips):
    totals = {r["trip_date"].day: r["number_of_trips_daily"] for r in facts.daily_totals(fixture_trips).collect()}
    assert totals == {1: 4, 2: 1}
    fact = facts.daily_fact(fixture_trips)
    outcome = {r["check_day"].day: (r["row_count"], r["passed"])
               for r in gates.day_count_check(fact, ["2018-01-01", "2018-01-03"]).collect()}
    assert outcome == {1: (3, True), 3: (0, False)}
    with pytest.raises(gates.GateFailed):
        gates.require(gates.day_count_check(fact, ["2018-01-03"]), "day")


def test_dimension_join_matches_text_exactly(spark):
    stations = spark.createDataFrame(
        [("s1", "Alpha", "3", 15), ("s2", "Beta", "03", 20), ("s3", "Gamma", None, 10),
         ("s4", "Delta", "n/a", 5), ("s5", "Echo", "5", None), ("s6", "Fox", " 3", 1), ("s7", "Golf", "", 2)],
        "station_id string, name string, region_id string, capacity long",
    )
    regions = spark.createDataFrame([(3, "North"), (5, "South"), (7, "West")], "region_id long, name string")
    assert rows(facts.dimension_join(stations, regions)) == Counter(
        {("s1", "Alpha", "North", 15): 1, ("s5", "Echo", "South", None): 1}
    )
    rejects = {(r["station_id"], r["reason"]) for r in facts.dim_station_rejects(stations, regions).collect()}
    assert rejects == {("s2", "unknown_region"), ("s3", "missing_region"), ("s4", "unknown_region"),
                       ("s6", "unknown_region"), ("s7", "unknown_region")}


def test_rider_type_trims_any_white_space(spark):
    t = dt.datetime(2018, 1, 1, 9, tzinfo=UTC)
    data = [_trip(str(i), t, "s1", 10) for i in range(5)]
    types = ["Subscriber", "subscriber ", "\tSUBSCRIBER ", "Customer", None]
    data = [row[:10] + (ty,) + row[11:] for row, ty in zip(data, types)]
    df = spark.createDataFrame(data, TRIPS)
    got = {(r["rider_type"], r["trips"]) for r in facts.daily_trips_by_rider_type(df).collect()}
    assert got == {("subscriber", 3), ("customer", 1), (None, 1)}


def test_next_value_carries_a_struct(spark):
    data = [(k, s, f"p{k}{s}") for k in (1, 1, 1, 2, 2, None) for s in range(40)]
    df = spark.createDataFrame(data, "k int, s int, plan string")
    df = df.selectExpr("k", "s", "named_struct('s', s, 'plan', plan) AS v")
    got = rows(with_next_value(df, ["k"], ["s"], "v", "nxt").selectExpr("k", "s", "nxt.s", "nxt.plan"))
    # Rows with the same key and order are interchangeable, so a row's plan follows from its order.
    copies = Counter(k for k in (1, 1, 1, 2, 2, None))
    expected = Counter()
    for k, n in copies.items():
        order = [s for s in range(40) for _ in range(n)]
        expected.update((k, s, t, None if t is None else f"p{k}{t}") for s, t in zip(order, order[1:] + [None]))
    assert got == expected


def test_member_plan_at_trip_matches_brute_force(spark):
    from dockwright.operators.asof import member_plan_at_trip
    from dockwright.schemas import MEMBERS, MEMBERSHIPS

    rnd = random.Random(4)
    members = [(1, 100), (2, 100), (3, 200), (4, 300)]  # member 100 has two records
    periods = []
    for pid in range(60):
        dw = rnd.choice([1, 2, 3, 4, 9])
        s = None if rnd.random() < 0.05 else dt.datetime(2017, 6, 1) + dt.timedelta(days=rnd.randrange(400), hours=rnd.choice([0, 18]))
        e = None if rnd.random() < 0.2 else (s or dt.datetime(2018, 1, 1)) + dt.timedelta(days=rnd.randrange(-10, 120))
        periods.append((pid, dw, rnd.choice(["Annual", "Monthly", " monthly", None]), s, e, 100))
    trips = []
    for i in range(300):
        start = dt.datetime(2018, 1, 1, tzinfo=UTC) + dt.timedelta(hours=rnd.randrange(24 * 150))
        trips.append(_trip(f"t{i % 250}", start, "s1", 10)[:11] + (rnd.choice([100, 200, 300, 400, None]),) + _trip("x", start, "s", 1)[12:])
    m_df = spark.createDataFrame([(a, b, None, None, None, None, None) for a, b in members], MEMBERS)
    p_df = spark.createDataFrame(periods, MEMBERSHIPS)
    t_df = spark.createDataFrame(trips, TRIPS)
    got = {(r["trip_id"], r["start_date"], r["member_id"]): r["plan"] for r in member_plan_at_trip(t_df, m_df, p_df).collect()}

    expected = {}
    for t in trips:
        tid, start, mid = t[0], t[2], t[11]
        if tid is None or start is None or mid is None:
            continue
        day = start.astimezone(UTC).date()
        dws = {dw for dw, m in members if m == mid}
        best = None
        for pid, dw, plan, s, e, _ in periods:
            if dw in dws and s is not None and s.date() <= day and (e is None or day <= e.date()):
                rank = (s, -pid)
                if best is None or rank > best[0]:
                    best = (rank, plan)
        expected[(tid, start.replace(tzinfo=None), mid)] = best[1] if best else None
    got = {(k[0], k[1].replace(tzinfo=None) if k[1].tzinfo else k[1], k[2]): v for k, v in got.items()}
    assert got == expected
