"""Physical plans: filters reach the scan, partitions are pruned, no needless work."""

from __future__ import annotations

import datetime as dt

from dockwright import jobs, schemas
from dockwright.operators import cleaning, facts, periods
from dockwright.sources import tables, writes


def plan_of(df) -> str:
    spark = df.sparkSession
    wide = {"spark.sql.debug.maxToStringFields": "1000", "spark.sql.maxMetadataStringLength": "10000"}
    previous = {k: spark.conf.get(k, None) for k in wide}
    for k, v in wide.items():
        spark.conf.set(k, v)
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_day_slice_pushes_the_day_range(spark, small_dir):
    plan = plan_of(jobs.day_slice(spark, small_dir))
    assert "GreaterThanOrEqual(start_date,2018-01-02" in plan
    assert "LessThan(start_date,2018-01-03" in plan


def test_daily_fact_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.daily_fact(spark, small_dir))
    assert "ReadSchema: struct<trip_id:string,duration_sec:bigint,start_date:timestamp,start_station_id:string>" in plan


def test_mart_day_slice_prunes_partitions(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/totals"
    writes.replace_days(facts.daily_totals(tables.trips(spark, small_dir)), target, "trip_date")
    totals = writes.read_partitioned(spark, target, schemas.DAILY_TOTALS, "trip_date")
    plan = plan_of(facts.mart_day_slice(totals, dt.date(2018, 1, 2)))
    assert "PartitionFilters: [isnotnull(trip_date" in plan
    assert "(trip_date#" in plan and "= 2018-01-02)]" in plan


def test_orphan_check_aggregates_before_the_anti_join(spark, small_dir):
    for job in (jobs.membership_member_orphans, jobs.trip_member_orphans, jobs.trip_station_orphans):
        plan = plan_of(job(spark, small_dir))
        anti = plan.index("LeftAnti")
        assert "HashAggregate" in plan[anti:], job.__name__


def test_period_report_uses_one_window(spark, small_dir):
    plan = plan_of(periods.period_report(tables.memberships(spark, small_dir), "dw_member_id"))
    assert plan.count("Window [") == 1


def test_station_flow_scans_trips_once(spark, small_dir):
    plan = plan_of(jobs.station_day_flow(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_repeats_are_dropped_after_the_shuffle_only(spark, small_dir):
    # Dropped before it as well, an input split's rows would be held in memory all at once.
    after, before = plan_of(cleaning.trips_dedupe(tables.trips(spark, small_dir))).split("Exchange ")
    assert "HashAggregate" in after
    assert "Aggregate" not in before
