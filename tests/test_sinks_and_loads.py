"""Sinks, the daily load, backfill, mart refresh and streams, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockwright import schemas
from dockwright.operators import facts
from dockwright.operators.cleaning import latest_per_trip
from dockwright.operators.gates import GateFailed
from dockwright.plans import mart, warehouse
from dockwright.sources import merge, tables, writes

UTC = dt.timezone.utc


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _stations(spark):
    # Made-up station rows with awkward text: empty, null, spaces, quotes, newlines, accents.
    data = [
        ("1", "", "A1", "3", 10, 37.1, -122.1, True),
        ("2", None, None, None, None, None, None, None),
        ("3", " padded ", "B 2", " 3", 0, 1 / 3, -0.0, False),
        ("4", 'Comma, "quoted"\nand newline', "C3", "03", 5, 1e-300, 123456.789012345, None),
        ("5", "Zoë Ñandú", "D4", "n/a", 7, float("nan"), 2.5, True),
    ]
    return spark.createDataFrame(data, schemas.STATIONS)


def test_partitioned_create_then_insert_gives_every_row_twice(spark, scratch_dir, small_dir):
    day = facts.day_slice(tables.trips(spark, small_dir), "2018-01-02")
    target = f"{scratch_dir}/pt"
    writes.partitioned_create(day, target)
    writes.partitioned_insert(day, target)
    back = writes.read_partitioned(spark, target, warehouse.PARTITIONED_TRIPS, "start_day")
    assert back.count() == 2 * day.count()
    assert {r[0] for r in back.select("start_day").distinct().collect()} == {dt.date(2018, 1, 2)}


def test_day_partition_write_replaces_only_its_day(spark, scratch_dir):
    target = f"{scratch_dir}/totals"
    days = [(dt.date(2018, 1, d), d * 10) for d in (1, 2, 3)]
    df = spark.createDataFrame(days, "trip_date date, number_of_trips_daily long")
    writes.replace_days(df, target, "trip_date")
    writes.day_partition_write(df.where("trip_date = '2018-01-02'").withColumn("number_of_trips_daily", F.lit(99)), target, "trip_date", "2018-01-02")
    writes.day_partition_write(df.limit(0), target, "trip_date", "2018-01-03")
    back = writes.read_partitioned(spark, target, schemas.DAILY_TOTALS, "trip_date")
    assert rows(back.select("trip_date", "number_of_trips_daily")) == Counter(
        {(dt.date(2018, 1, 1), 10): 1, (dt.date(2018, 1, 2), 99): 1}
    )


def test_dated_snapshots_keep_one_copy_per_day(spark, scratch_dir):
    regions = spark.createDataFrame([(1, "North"), (2, "South")], schemas.REGIONS)
    root = f"{scratch_dir}/snaps"
    for d in ("2018-01-01", "2018-01-02", "2018-01-02"):
        writes.dated_snapshot(regions, root, d)
    back = writes.read_snapshots(spark, root, schemas.REGIONS)
    assert back.count() == 4


def test_catalog_tables_overwrite_append_and_day_write(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1), 1), (dt.date(2018, 1, 2), 2)], "trip_date date, n long")
    spark.sql("DROP TABLE IF EXISTS dw_test_days")
    writes.replace_days(df, "dw_test_days", "trip_date")
    writes.day_partition_write(df.limit(0), "dw_test_days", "trip_date", "2018-01-02")
    assert rows(spark.table("dw_test_days").select("n", "trip_date")) == Counter({(1, dt.date(2018, 1, 1)): 1})
    spark.sql("DROP TABLE IF EXISTS dw_test_plain")
    writes.table_append(df, "dw_test_plain")
    writes.table_append(df, "dw_test_plain")
    assert spark.table("dw_test_plain").count() == 4
    writes.table_overwrite(df, "dw_test_plain")
    assert spark.table("dw_test_plain").count() == 2


def _delivery(tid, landed, duration, start=dt.datetime(2018, 1, 2, 8, tzinfo=UTC)):
    return (tid, duration, start, "n", "1", None, None, "2", 7, None, "Subscriber", None, None, None, None, landed)


def test_upsert_latest_wins_and_reapplying_changes_nothing(spark, scratch_dir):
    t = lambda d: dt.datetime(2018, 1, d, 6, tzinfo=UTC)
    target = f"{scratch_dir}/raw"
    b1 = spark.createDataFrame([_delivery("a", t(3), 10), _delivery("b", t(3), 20), _delivery(None, t(3), 1)], schemas.TRIPS)
    b2 = spark.createDataFrame(
        [_delivery("a", t(5), 11), _delivery("c", t(5), 30),
         _delivery("b", t(6), 21, start=dt.datetime(2018, 1, 4, tzinfo=UTC))],  # moved to another day
        schemas.TRIPS,
    )
    counts = merge.upsert_latest(b1, target, schemas.TRIPS)
    assert (counts.merged, counts.skipped_without_key) == (2, 1)
    merge.upsert_latest(b2, target, schemas.TRIPS)
    first = rows(writes.read_partitioned(spark, target, schemas.TRIPS, "start_day").select("trip_id", "duration_sec"))
    merge.upsert_latest(b2, target, schemas.TRIPS)
    again = rows(writes.read_partitioned(spark, target, schemas.TRIPS, "start_day").select("trip_id", "duration_sec"))
    assert first == again == Counter({("a", 11): 1, ("b", 21): 1, ("c", 30): 1})


def test_upsert_rewrites_only_days_that_lose_a_row(spark, scratch_dir):
    landed = lambda d: dt.datetime(2018, 1, d, 6, tzinfo=UTC)
    other_day = dt.datetime(2018, 1, 3, 9, tzinfo=UTC)
    target = f"{scratch_dir}/raw"
    stored = lambda: writes.read_partitioned(spark, target, schemas.TRIPS, "start_day")
    files_of = lambda day: set(stored().where(F.col("start_day") == day).select(F.input_file_name()).toPandas().iloc[:, 0])
    first = [_delivery("a", landed(4), 10), _delivery("b", landed(4), 20), _delivery("c", landed(4), 30, other_day)]
    merge.upsert_latest(spark.createDataFrame(first, schemas.TRIPS), target, schemas.TRIPS)
    kept, replaced = files_of("2018-01-02"), files_of("2018-01-03")
    # New trips on both days, one of them twice, and a correction on the second day.
    later = [_delivery("d", landed(5), 40), _delivery("d", landed(6), 41), _delivery("e", landed(5), 50, other_day),
             _delivery("c", landed(5), 31, other_day), _delivery("b", landed(3), 19)]
    merge.upsert_latest(spark.createDataFrame(later, schemas.TRIPS), target, schemas.TRIPS)
    assert rows(stored().select("trip_id", "duration_sec")) == Counter([("a", 10), ("b", 20), ("c", 31), ("d", 41), ("e", 50)])
    assert kept < files_of("2018-01-02") and not replaced & files_of("2018-01-03")


def test_upsert_run_again_after_a_stop_before_the_old_rows_went(spark, scratch_dir):
    landed = lambda d: dt.datetime(2018, 1, d, 6, tzinfo=UTC)
    target = f"{scratch_dir}/raw"
    moved = spark.createDataFrame([_delivery("a", landed(5), 11, dt.datetime(2018, 1, 4, tzinfo=UTC))], schemas.TRIPS)
    merge.upsert_latest(spark.createDataFrame([_delivery("a", landed(3), 10)], schemas.TRIPS), target, schemas.TRIPS)
    # What a stopped run leaves: the index and the new row, but also the old one.
    with_day = writes.with_start_day(moved)
    writes.table_append(with_day.select(F.xxhash64("trip_id").alias("key_hash"), F.col("start_day").alias("day")), f"{target}_key_days")
    writes.table_append(with_day, target, ["start_day"])
    merge.upsert_latest(moved, target, schemas.TRIPS)
    stored = writes.read_partitioned(spark, target, schemas.TRIPS, "start_day")
    assert rows(stored.select("trip_id", "duration_sec")) == Counter({("a", 11): 1})


def test_upsert_finds_ids_of_a_table_without_an_index(spark, small_dir, scratch_dir):
    trips = latest_per_trip(tables.trips(spark, small_dir)).where("start_date is not null")
    target = f"{scratch_dir}/plain"
    writes.replace_days(writes.with_start_day(trips), target, "start_day")
    later = trips.limit(20).withColumn("start_date", F.expr("start_date + interval 40 days"))
    later = later.withColumn("landed_at", F.expr("landed_at + interval 1 year")).cache()
    for _ in range(2):
        merge.upsert_latest(later, target, schemas.TRIPS)
        stored = writes.read_partitioned(spark, target, schemas.TRIPS, "start_day").select(*schemas.TRIPS.fieldNames())
        assert stored.count() == trips.count() and stored.intersect(later).count() == 20


def test_upsert_moves_a_trip_whose_missing_start_is_corrected(spark, scratch_dir):
    first = spark.createDataFrame([_delivery("a", dt.datetime(2018, 1, 3, tzinfo=UTC), 10, start=None)], schemas.TRIPS)
    later = spark.createDataFrame([_delivery("a", dt.datetime(2018, 1, 5, tzinfo=UTC), 11)], schemas.TRIPS)
    spark.sql("DROP TABLE IF EXISTS dw_test_upsert")
    for target in (f"{scratch_dir}/corrected", "dw_test_upsert"):
        merge.upsert_latest(first, target, schemas.TRIPS)
        merge.upsert_latest(later, target, schemas.TRIPS)
        stored = writes.read_partitioned(spark, target, schemas.TRIPS, "start_day").select("trip_id", "duration_sec", "start_day")
        assert rows(stored) == Counter({("a", 11, dt.date(2018, 1, 2)): 1})


def test_warehouse_load_reruns_and_order(spark, scratch_dir, small_dir):
    sources = warehouse.sources_from_folder(spark, small_dir)
    a = warehouse.Warehouse(f"{scratch_dir}/a")
    b = warehouse.Warehouse(f"{scratch_dir}/b")
    for d in ("2018-01-01", "2018-01-02", "2018-01-01"):
        warehouse.warehouse_load(spark, sources, a, d)
    for d in ("2018-01-02", "2018-01-01"):
        warehouse.warehouse_load(spark, sources, b, d)
    fa, fb = rows(warehouse.read_fact(spark, a)), rows(warehouse.read_fact(spark, b))
    assert fa == fb
    assert fa == rows(facts.daily_fact(tables.trips(spark, small_dir), "2018-01-01", "2018-01-02"))
    raw = warehouse.read_raw_trips(spark, a).drop("start_day")
    assert rows(raw) == rows(facts.trips_on_days(tables.trips(spark, small_dir), "2018-01-01", "2018-01-02"))
    pt = spark.read.parquet(a.partitioned_trips)
    assert pt.count() == raw.count()
    published = {r["trip_date"] for r in warehouse.read_published(spark, a).collect()}
    assert published == {dt.date(2018, 1, 1), dt.date(2018, 1, 2)}


def test_failed_gate_leaves_fact_and_publication_unchanged(spark, scratch_dir, small_dir):
    sources = warehouse.sources_from_folder(spark, small_dir)
    wh = warehouse.Warehouse(f"{scratch_dir}/w")
    warehouse.warehouse_load(spark, sources, wh, "2018-01-02")
    before = rows(warehouse.read_fact(spark, wh))
    with pytest.raises(GateFailed):
        warehouse.warehouse_load(spark, sources, wh, "2018-06-01")
    assert rows(warehouse.read_fact(spark, wh)) == before
    assert {r["trip_date"] for r in warehouse.read_published(spark, wh).collect()} == {dt.date(2018, 1, 2)}


def test_backfill_equals_daily_loads_and_reports_empty_days(spark, scratch_dir, small_dir):
    sources = warehouse.sources_from_folder(spark, small_dir)
    bf = warehouse.Warehouse(f"{scratch_dir}/bf")
    one = warehouse.Warehouse(f"{scratch_dir}/one")
    result = warehouse.backfill(spark, sources, bf, "2018-03-30", "2018-04-02")
    assert result.failed == [dt.date(2018, 4, 1), dt.date(2018, 4, 2)]
    assert result.published == [dt.date(2018, 3, 30), dt.date(2018, 3, 31)]
    warehouse.backfill(spark, sources, bf, "2018-03-30", "2018-04-02")
    for d in ("2018-03-31", "2018-03-30"):
        warehouse.warehouse_load(spark, sources, one, d)
    assert rows(warehouse.read_fact(spark, bf)) == rows(warehouse.read_fact(spark, one))


def test_backfill_fails_a_loaded_day_that_is_now_empty(spark, scratch_dir, small_dir):
    sources = warehouse.sources_from_folder(spark, small_dir)
    wh = warehouse.Warehouse(f"{scratch_dir}/w")
    warehouse.backfill(spark, sources, wh, "2018-01-01", "2018-01-02")
    before, published = rows(warehouse.read_fact(spark, wh)), rows(warehouse.read_published(spark, wh))
    emptied = warehouse.Sources(sources.stations, sources.regions, facts.trips_on_days(sources.trips, "2018-01-01", "2018-01-01"))
    result = warehouse.backfill(spark, emptied, wh, "2018-01-01", "2018-01-02")
    assert (result.published, result.failed) == ([dt.date(2018, 1, 1)], [dt.date(2018, 1, 2)])
    assert rows(warehouse.read_fact(spark, wh)) == before
    second = [r for r in published if dt.date(2018, 1, 2) in r]
    assert second and [r for r in rows(warehouse.read_published(spark, wh)) if dt.date(2018, 1, 2) in r] == second


def test_mart_refresh_is_incremental(spark, scratch_dir, small_dir):
    sources = warehouse.sources_from_folder(spark, small_dir)
    wh = warehouse.Warehouse(f"{scratch_dir}/m")
    ckpt = f"{scratch_dir}/m_ckpt"
    warehouse.warehouse_load(spark, sources, wh, "2018-01-01")
    first = rows(mart.mart_refresh(spark, wh, ckpt))
    assert [k[0] for k in first] == [dt.date(2018, 1, 1)]
    assert rows(mart.mart_refresh(spark, wh, ckpt)) == first
    warehouse.warehouse_load(spark, sources, wh, "2018-01-02")
    warehouse.warehouse_load(spark, sources, wh, "2018-01-01")
    after = rows(mart.mart_refresh(spark, wh, ckpt))
    expected = rows(facts.daily_totals(facts.trips_on_days(tables.trips(spark, small_dir), "2018-01-01", "2018-01-02")))
    assert after == expected


def _land(spark, trips, landing, weeks):
    week = F.date_trunc("week", F.col("landed_at"))
    for w in weeks:
        trips.where(week == F.lit(w)).coalesce(1).write.mode("append").parquet(landing)


def test_quarantine_splits_rows_and_counts_reasons(spark, scratch_dir, small_dir):
    from dockwright.operators import cleaning

    trips = tables.trips(spark, small_dir)
    counts = {r["reason"]: r["rows"] for r in cleaning.quarantine_trips(
        trips, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine").collect()}
    clean = writes.read_table(spark, f"{scratch_dir}/clean")
    bad = writes.read_table(spark, f"{scratch_dir}/quarantine")
    assert clean.count() + bad.count() == trips.count()
    assert counts == {r["reason"]: r["rows"] for r in cleaning.reason_counts(cleaning.trips_quarantine(trips)).collect()}
    assert rows(clean) == rows(trips.exceptAll(bad.drop("reasons")))


def test_broadcast_only_under_the_row_limit(spark):
    from dockwright.functions.sizing import broadcast_if_small

    small = spark.range(10)
    big_side = spark.range(100000).withColumnRenamed("id", "k")
    joined_small = big_side.join(broadcast_if_small(small, 100), big_side.k == small.id)
    joined_capped = big_side.join(broadcast_if_small(small, 5), big_side.k == small.id)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in joined_small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in joined_capped._jdf.queryExecution().executedPlan().toString()
        assert joined_small.count() == joined_capped.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
