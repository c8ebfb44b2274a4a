"""Each batch job equals the SQL that states its result, on two sample scales."""

from __future__ import annotations

import pytest

from dockwright import jobs
from dockwright.operators import asof, audits, changes, cleaning, facts, fleet, gates, periods, release, reloads, repairs
from dockwright.plans import audit, star
from tests.compare import assert_same

CASES = {
    "day_slice": (jobs.day_slice, facts.DAY_SLICE_SQL),
    "daily_fact": (jobs.daily_fact, facts.DAILY_FACT_FOR_DAY_SQL),
    "daily_totals": (jobs.daily_totals, facts.DAILY_TOTALS_SQL),
    "mart_day_slice": (jobs.mart_day_slice, facts.MART_DAY_SLICE_SQL),
    "dimension_join": (jobs.dimension_join, facts.DIMENSION_JOIN_SQL),
    "dim_station_rejects": (jobs.dim_station_rejects, facts.DIM_STATION_REJECTS_SQL),
    "day_count_check": (jobs.day_count_check, gates.DAY_COUNT_CHECK_SQL),
    "table_count_check": (jobs.table_count_check, gates.TABLE_COUNT_CHECK_SQL),
    "region_daily_trips": (jobs.region_daily_trips, facts.REGION_DAILY_TRIPS_SQL),
    "station_day_flow": (jobs.station_day_flow, facts.STATION_DAY_FLOW_SQL),
    "top_start_stations": (jobs.top_start_stations, facts.TOP_START_STATIONS_SQL),
    "station_rebalancing_need": (jobs.station_rebalancing_need, facts.STATION_REBALANCING_NEED_SQL),
    "member_trip_summary": (jobs.member_trip_summary, facts.MEMBER_TRIP_SUMMARY_SQL),
    "daily_trips_by_rider_type": (jobs.daily_trips_by_rider_type, facts.DAILY_TRIPS_BY_RIDER_TYPE_SQL),
    "missed_by_daily_extract": (jobs.missed_by_daily_extract, facts.MISSED_BY_DAILY_EXTRACT_SQL),
    "empty_days": (jobs.empty_days, facts.EMPTY_DAYS_SQL),
    "duplicate_trip_ids": (jobs.duplicate_trip_ids, audits.TRIP_ID_DUPLICATES_SQL),
    "station_name_duplicates_ci": (jobs.station_name_duplicates_ci, audits.STATION_NAME_DUPLICATES_CI_SQL),
    "bike_start_duplicates": (jobs.bike_start_duplicates, audits.BIKE_START_DUPLICATES_SQL),
    "membership_member_orphans": (jobs.membership_member_orphans, audits.MEMBERSHIP_MEMBER_ORPHANS_SQL),
    "warehouse_key_audit": (jobs.warehouse_key_audit, audits.KEY_AUDIT_SQL),
    "trip_station_orphans": (jobs.trip_station_orphans, audits.TRIP_STATION_ORPHANS_SQL),
    "trip_member_orphans": (jobs.trip_member_orphans, audits.TRIP_MEMBER_ORPHANS_SQL),
    "membership_next_start": (jobs.membership_next_start, periods.MEMBERSHIP_NEXT_START_SQL),
    "membership_overlaps": (jobs.membership_overlaps, periods.MEMBERSHIP_OVERLAPS_SQL),
    "membership_gaps": (jobs.membership_gaps, periods.MEMBERSHIP_GAPS_SQL),
    "membership_report": (jobs.membership_report, periods.MEMBERSHIP_REPORT_SQL),
    "station_history_report": (jobs.station_history_report, periods.STATION_HISTORY_REPORT_SQL),
    "membership_inverted": (jobs.membership_inverted, periods.MEMBERSHIP_INVERTED_SQL),
    "membership_overlap_pairs": (jobs.membership_overlap_pairs, periods.MEMBERSHIP_OVERLAP_PAIRS_SQL),
    "membership_islands": (jobs.membership_islands, periods.MEMBERSHIP_ISLANDS_SQL),
    "membership_active_daily": (jobs.membership_active_daily, periods.MEMBERSHIP_ACTIVE_DAILY_SQL),
    "open_period_conflicts": (jobs.open_period_conflicts, periods.OPEN_PERIOD_CONFLICTS_SQL),
    "membership_plan_changes": (jobs.membership_plan_changes, periods.MEMBERSHIP_PLAN_CHANGES_SQL),
    "station_version_asof": (jobs.station_version_asof, asof.STATION_VERSION_ASOF_SQL),
    "member_plan_at_trip": (jobs.member_plan_at_trip, asof.MEMBER_PLAN_AT_TRIP_SQL),
    "trips_quarantine": (jobs.trips_quarantine, cleaning.TRIPS_QUARANTINE_SQL),
    "trips_dedupe": (jobs.trips_dedupe, cleaning.TRIPS_DEDUPE_SQL),
    "daily_fact_clean": (jobs.daily_fact_clean, cleaning.DAILY_FACT_CLEAN_SQL),
    "trip_change_log": (jobs.trip_change_log, changes.TRIP_CHANGE_LOG_SQL),
    "nightly_reload_history": (jobs.nightly_reload_history, reloads.NIGHTLY_RELOAD_HISTORY_SQL),
    "trips_public_release": (jobs.trips_public_release, release.TRIPS_PUBLIC_RELEASE_SQL),
    "member_key_merge": (jobs.member_key_merge, repairs.MEMBER_KEY_MERGE_SQL),
    "member_churn_monthly": (jobs.member_churn_monthly, periods.MEMBER_CHURN_MONTHLY_SQL),
    "bike_relocations": (jobs.bike_relocations, fleet.BIKE_RELOCATIONS_SQL),
    "station_opening_stock": (jobs.station_opening_stock, fleet.STATION_OPENING_STOCK_SQL),
    "warehouse_audit": (jobs.warehouse_audit, audit.WAREHOUSE_AUDIT_SQL),
    "trip_star_load": (jobs.trip_star_load, star.TRIP_STAR_SQL),
    "quarantine_reason_counts": (jobs.quarantine_reason_counts, cleaning.QUARANTINE_REASON_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same(job(spark, folder), sql, folder)


ZONE_SENSITIVE = [
    "daily_fact", "daily_totals", "station_day_flow", "missed_by_daily_extract", "station_version_asof",
    "member_plan_at_trip", "membership_report", "trip_change_log", "nightly_reload_history", "daily_trips_by_rider_type", "empty_days",
    "station_opening_stock", "trip_star_load",
]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_job_matches_sql_in_another_session_zone(spark, name):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    job, sql = CASES[name]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, folder), sql, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
