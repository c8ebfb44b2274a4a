"""Ready-to-run jobs over a folder of source tables.

Each job takes the ``SparkSession`` and the folder holding the Parquet
tables (``trips.parquet``, ``stations.parquet``, ...), reads what it needs
and returns the result as a lazy DataFrame; nothing is collected.  The run
day and ranges default to the load's schedule: the daily load covers
2018-01-01 to 2018-01-03 and the sample run day is 2018-01-02.  Call the
operators in ``dockwright.operators`` directly for other days or tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwright import schemas
from dockwright.operators import (
    approx,
    asof,
    audits,
    changes,
    cleaning,
    facts,
    fleet,
    gates,
    graph,
    learn,
    periods,
    release,
    reloads,
    repairs,
    scd2,
)
from dockwright.sources import tables

# SQL (DuckDB) stating what the landing-file and partitioned-table jobs return.
CSV_EXPORT_SQL = """
SELECT * FROM trips WHERE CAST(timezone('UTC', start_date) AS DATE) = DATE '2018-01-02'
"""

PARTITIONED_CREATE_SQL = """
SELECT start_date, start_station_name, CAST(timezone('UTC', start_date) AS DATE) AS start_day FROM trips
"""

# The daily load's schedule window and its sample run day.
RUN_DAY = dt.date(2018, 1, 2)
FIRST_DAY = dt.date(2018, 1, 1)
LAST_DAY = dt.date(2018, 1, 3)
# Trips start in the first quarter of 2018.
TRIP_PERIOD = (dt.date(2018, 1, 1), dt.date(2018, 3, 31))


# --- warehouse models --------------------------------------------------------


def day_slice(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """All columns of the trips that started on ``day`` (UTC)."""
    return facts.day_slice(tables.trips(spark, source_dir), day)


def daily_fact(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """The daily fact for ``day``: trips, total and mean duration per start station."""
    return facts.daily_fact(tables.trips(spark, source_dir), day)


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per UTC start day over the whole trip table."""
    return facts.daily_totals(tables.trips(spark, source_dir))


def mart_day_slice(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """The mart row of ``day``: the day and its number of trips."""
    totals = facts.daily_totals(facts.trips_on_days(tables.trips(spark, source_dir), day))
    return facts.mart_day_slice(totals, day)


def dimension_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station dimension: stations with their region name."""
    return facts.dimension_join(tables.stations(spark, source_dir), tables.regions(spark, source_dir))


def dim_station_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations the dimension drops, with the reason, stored beside the dimension and read back."""
    from dockwright.session import work_dir
    from dockwright.sources import writes

    stations, regions = tables.stations(spark, source_dir), tables.regions(spark, source_dir)
    root = work_dir(spark, "dwh")
    writes.table_overwrite(facts.dimension_join(stations, regions), f"{root}/dim_stations")
    writes.table_overwrite(facts.dim_station_rejects(stations, regions), f"{root}/dim_station_rejects")
    return writes.read_table(spark, f"{root}/dim_station_rejects")


def day_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day gate on the daily fact for the run day and for a day after the trip period."""
    days = [RUN_DAY, TRIP_PERIOD[1] + dt.timedelta(days=1)]
    trips = tables.trips(spark, source_dir)
    on_checked_days = None
    for d in days:
        p = facts.starts_on_days("start_date", d)
        on_checked_days = p if on_checked_days is None else on_checked_days | p
    fact = facts.daily_fact(trips.where(on_checked_days))
    return gates.day_count_check(fact, days)


def table_count_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: the station dimension is not empty."""
    return gates.table_count_check(dimension_join(spark, source_dir))


def region_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per day and region (daily fact over all days joined to the dimension)."""
    fact = facts.daily_fact(tables.trips(spark, source_dir))
    return facts.region_daily_trips(fact, dimension_join(spark, source_dir))


def station_day_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and net change per station and day."""
    return facts.station_day_flow(tables.trips(spark, source_dir))


def station_rebalancing_need(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net change of bikes per catalogue station against its docks."""
    flow = facts.station_day_flow(tables.trips(spark, source_dir))
    return facts.station_rebalancing_need(flow, tables.stations(spark, source_dir))


def top_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest start stations."""
    return facts.top_start_stations(tables.trips(spark, source_dir), 10)


def member_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and riding seconds per member record."""
    return facts.member_trip_summary(tables.trips(spark, source_dir), tables.members(spark, source_dir))


def daily_trips_by_rider_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per day and normalised rider type."""
    return facts.daily_trips_by_rider_type(tables.trips(spark, source_dir))


def missed_by_daily_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per trip day that landed after the day's 05:00 UTC load."""
    return facts.missed_by_daily_extract(tables.trips(spark, source_dir))


def empty_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of the trip period (and the two days after it) without any trip."""
    last = TRIP_PERIOD[1] + dt.timedelta(days=2)
    return facts.empty_days(tables.trips(spark, source_dir), TRIP_PERIOD[0], last)


# --- key audits ----------------------------------------------------------------


def duplicate_trip_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids delivered more than once."""
    return audits.duplicate_keys(tables.trips(spark, source_dir), "trip_id")


def station_name_duplicates_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose names collide ignoring case and accents."""
    return audits.name_collisions(tables.stations(spark, source_dir), "station_id", "name")


def bike_start_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same bike starting two trips at the same instant."""
    return audits.duplicate_keys(
        tables.trips(spark, source_dir), ["bike_number", "start_date"], with_count=True
    )


def membership_member_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member keys of memberships that the member table lacks."""
    return audits.orphan_keys(
        tables.memberships(spark, source_dir), tables.members(spark, source_dir), "dw_member_id"
    )


def warehouse_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan check for every shared warehouse key of the member and station tables."""
    members = tables.members(spark, source_dir)
    memberships = tables.memberships(spark, source_dir)
    versions = tables.station_versions(spark, source_dir)
    return audits.key_audit(
        [
            ("memberships", memberships, "members", members),
            ("members", members, "station_versions", versions),
            ("members", members, "memberships", memberships),
        ]
    )


def trip_station_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station ids on trips missing from the station catalogue."""
    return audits.trip_station_orphans(tables.trips(spark, source_dir), tables.stations(spark, source_dir))


def trip_member_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member ids on trips that no member record carries."""
    return audits.trip_member_orphans(tables.trips(spark, source_dir), tables.members(spark, source_dir))


# --- period audits -------------------------------------------------------------


def membership_next_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every membership period with the start of the member's next period."""
    return periods.next_period_start(tables.memberships(spark, source_dir), "dw_member_id")


def membership_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership periods ending after the member's next period starts."""
    return periods.period_overlaps(tables.memberships(spark, source_dir), "dw_member_id")


def membership_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership periods followed by a break of more than one day."""
    return periods.period_gaps(tables.memberships(spark, source_dir), "dw_member_id")


def membership_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlaps and gaps of membership periods in one table."""
    return periods.period_report(tables.memberships(spark, source_dir), "dw_member_id")


def station_history_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlaps and gaps in the station dimension's history, by natural station id."""
    return periods.period_report(tables.station_versions(spark, source_dir), "station_id")


def membership_inverted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership periods without a start or ending before they start."""
    return periods.period_inverted(
        tables.memberships(spark, source_dir), "dw_membership_id", "dw_member_id"
    )


def membership_overlap_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every overlapping pair of a member's membership periods."""
    return periods.period_overlap_pairs(
        tables.memberships(spark, source_dir), "dw_member_id", "dw_membership_id"
    )


def membership_islands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members' periods merged into continuous spans of coverage."""
    return periods.period_islands(tables.memberships(spark, source_dir), "dw_member_id")


def membership_active_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with an active membership on each day of the trip period."""
    return periods.active_keys_daily(
        tables.memberships(spark, source_dir), "dw_member_id", *TRIP_PERIOD
    )


def member_churn_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per month who let their membership lapse for over 30 days, and who came back."""
    return periods.churn_monthly(tables.memberships(spark, source_dir), "dw_member_id")


def membership_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan renewals and changes between members' consecutive membership periods."""
    return periods.plan_changes(tables.memberships(spark, source_dir))


def open_period_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with more than one open-ended membership."""
    return periods.open_period_conflicts(tables.memberships(spark, source_dir), "dw_member_id")


# --- point-in-time lookups -----------------------------------------------------


def station_version_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station dimension version valid when each trip started."""
    return asof.station_version_asof(
        tables.trips(spark, source_dir), tables.station_versions(spark, source_dir)
    )


def member_plan_at_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The membership plan each subscriber held on the trip's day."""
    return asof.member_plan_at_trip(
        tables.trips(spark, source_dir),
        tables.members(spark, source_dir),
        tables.memberships(spark, source_dir),
    )


# --- cleaning -------------------------------------------------------------------


def trips_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips split into a clean and a quarantine table; the quarantined rows, one per failed rule.

    The reason counts are returned by ``cleaning.quarantine_trips`` and also
    registered as ``quarantine_reason_counts``.
    """
    from dockwright.session import work_dir
    from dockwright.sources import writes

    root = work_dir(spark, "trips_quarantine")
    cleaning.quarantine_trips(tables.trips(spark, source_dir), f"{root}/clean", f"{root}/quarantine")
    stored = writes.read_table(spark, f"{root}/quarantine")
    return stored.select("trip_id", "landed_at", F.explode("reasons").alias("reason"))


def trips_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips without exact repeats."""
    return cleaning.trips_dedupe(tables.trips(spark, source_dir))


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw trips failing each validation rule (``reason``, ``rows``)."""
    return cleaning.reason_counts(cleaning.trips_quarantine(tables.trips(spark, source_dir)))


def daily_fact_clean(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """The daily fact of ``day`` over the latest version of each trip."""
    return cleaning.daily_fact_clean(tables.trips(spark, source_dir), day)


def trip_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each corrected re-delivery of a trip changed, column by column.

    Trips whose deliveries have no known order go to a table of their own beside the log.
    """
    from dockwright.session import work_dir
    from dockwright.sources import writes

    root = work_dir(spark, "trip_changes")
    log, left_out = changes.change_log(tables.trips(spark, source_dir))
    writes.table_overwrite(left_out, f"{root}/left_out")
    writes.table_overwrite(log, f"{root}/changes")
    return writes.read_table(spark, f"{root}/changes", log.schema)


def trips_station_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """All trips in a new table, with missing station ids filled in from the station names."""
    from dockwright.session import work_dir
    from dockwright.sources import writes

    target = work_dir(spark, "repaired_trips")
    repaired = repairs.fill_station_ids(tables.trips(spark, source_dir), tables.stations(spark, source_dir))
    writes.table_overwrite(repaired, target)
    return writes.read_table(spark, target, schemas.TRIPS)


def member_key_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memberships under the surviving keys of members registered twice.

    The merged members and the replaced keys go to tables of their own.
    """
    from dockwright.session import work_dir
    from dockwright.sources import writes

    root = work_dir(spark, "merged_members")
    merged, replaced = repairs.merge_members(tables.members(spark, source_dir))
    writes.table_overwrite(merged, f"{root}/members")
    writes.table_overwrite(replaced, f"{root}/replaced_keys")
    stored = writes.read_table(spark, f"{root}/replaced_keys", replaced.schema)
    return repairs.follow_merged_keys(tables.memberships(spark, source_dir), stored)


def trips_public_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip log without ids, and with rider details only where at least five members share them."""
    return release.public_release(tables.trips(spark, source_dir))


def nightly_reload_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each day's total that the nightly loads published, late trips included."""
    from dockwright.session import work_dir

    return reloads.publish_reloads(tables.trips(spark, source_dir), work_dir(spark, "day_versions"))


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes that were moved between two trips: the next one starts elsewhere than the last one ended."""
    return fleet.bike_relocations(tables.trips(spark, source_dir))


def station_opening_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs when a day opens."""
    return fleet.station_opening_stock(tables.trips(spark, source_dir))


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit of the member and station tables in one run, with its number of findings.

    The findings go to a table of their own.
    """
    from dockwright.plans.audit import audit_warehouse
    from dockwright.session import work_dir

    sources = (table(spark, source_dir) for table in (tables.members, tables.memberships, tables.station_versions))
    return audit_warehouse(*sources, f"{work_dir(spark, 'audit')}/findings")


def trip_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact of the star schema, loaded with its station and member dimensions."""
    from dockwright.plans.star import load_trip_star
    from dockwright.session import work_dir
    from dockwright.sources import writes

    root = work_dir(spark, "trip_star")
    sources = (table(spark, source_dir) for table in (tables.trips, tables.station_versions, tables.members))
    load_trip_star(*sources, root)
    return writes.read_partitioned(spark, f"{root}/trip_fact", schemas.TRIP_FACT, "trip_date").select(*schemas.TRIP_FACT.fieldNames())


# --- approximate statistics ----------------------------------------------------


def approx_distinct_trips_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and estimated distinct trip ids per day."""
    return approx.approx_distinct_per_day(tables.trips(spark, source_dir))


def duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of duration per start station."""
    return approx.duration_quantiles(tables.trips(spark, source_dir))


def heavy_start_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start stations carrying at least 5% of the trips."""
    return approx.heavy_keys(tables.trips(spark, source_dir), "start_station_id", 0.05)


# --- graph, learning and history maintenance -----------------------------------


def station_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of stations connected by trips."""
    return graph.station_components(tables.trips(spark, source_dir))


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the trip duration model."""
    return learn.trip_duration_model(tables.trips(spark, source_dir))


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day departures forecast per station."""
    return learn.station_demand_forecast(tables.trips(spark, source_dir))


def station_demand_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast accuracy on the last seven days held out, against naive forecasts."""
    return learn.demand_backtest(tables.trips(spark, source_dir))


def current_station_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue as dimension attributes; region name null when the key matches none."""
    s = tables.stations(spark, source_dir).alias("s")
    r = tables.regions(spark, source_dir).alias("r")
    return s.join(r, F.col("s.region_id") == F.col("r.region_id").cast("string"), "left").select(
        F.col("s.station_id").alias("station_id"),
        F.col("s.name").alias("station_name"),
        F.col("r.name").alias("region_name"),
        F.col("s.capacity").alias("capacity"),
    )


def scd2_station_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station history after merging the current catalogue, effective the day after its latest start."""
    history = tables.station_versions(spark, source_dir)
    latest = history.agg(F.max("start_dttm")).first()[0]
    day = (latest.date() + dt.timedelta(days=1)) if latest else RUN_DAY
    return scd2.scd2_merge(history, current_station_attributes(spark, source_dir), day)


# --- end-to-end loads -------------------------------------------------------------


def warehouse_load(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """Load ``day`` into a new warehouse under the checkpoint root; returns its fact rows."""
    from dockwright.plans.warehouse import Warehouse, sources_from_folder
    from dockwright.plans.warehouse import warehouse_load as load
    from dockwright.session import work_dir

    wh = Warehouse(work_dir(spark, "warehouse"))
    return load(spark, sources_from_folder(spark, source_dir), wh, day)


def backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the schedule window into a new warehouse; returns the fact table."""
    from dockwright.plans.warehouse import Warehouse, read_fact, sources_from_folder
    from dockwright.plans.warehouse import backfill as run_backfill
    from dockwright.session import work_dir

    wh = Warehouse(work_dir(spark, "warehouse"))
    run_backfill(spark, sources_from_folder(spark, source_dir), wh, FIRST_DAY, LAST_DAY)
    return read_fact(spark, wh)


def mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the schedule window, then refresh the mart from the published days."""
    from dockwright.plans.mart import mart_refresh as refresh
    from dockwright.plans.warehouse import Warehouse, sources_from_folder
    from dockwright.plans.warehouse import backfill as run_backfill
    from dockwright.session import work_dir

    root = work_dir(spark, "warehouse")
    wh = Warehouse(root)
    run_backfill(spark, sources_from_folder(spark, source_dir), wh, FIRST_DAY, LAST_DAY)
    return refresh(spark, wh, f"{root}/_checkpoints/mart_refresh")


# --- landing files and partitioned tables --------------------------------------------


def csv_export(spark: SparkSession, source_dir: str, day: dt.date = RUN_DAY) -> DataFrame:
    """Export ``day``'s trips as CSV shards into a new landing folder; returns the shards read back."""
    from dockwright import schemas
    from dockwright.session import work_dir
    from dockwright.sources import files

    folder = files.csv_export(
        facts.day_slice(tables.trips(spark, source_dir), day), work_dir(spark, "landing"), day, shards=4
    )
    return files.read_csv(spark, folder, schemas.TRIPS)


def partitioned_create(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip start times and station names in a new table partitioned by start day, read back."""
    from dockwright.plans.warehouse import PARTITIONED_TRIPS
    from dockwright.session import work_dir
    from dockwright.sources import writes

    target = work_dir(spark, "partitioned_table")
    writes.partitioned_create(tables.trips(spark, source_dir), target)
    return writes.read_partitioned(spark, target, PARTITIONED_TRIPS, "start_day")
