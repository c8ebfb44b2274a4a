"""Declared schemas of the bike-share sources and warehouse tables.

Sources are read against these schemas (CSV by position, never inferred);
the warehouse outputs use the column names and types listed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("duration_sec", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("bike_number", T.LongType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("member_birth_year", T.LongType()),
        T.StructField("member_gender", T.StringType()),
        T.StructField("bike_share_for_all_trip", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("has_kiosk", T.BooleanType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

STATION_VERSIONS = T.StructType(
    [
        T.StructField("dw_station_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("start_dttm", T.TimestampNTZType()),
        T.StructField("end_dttm", T.TimestampNTZType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("dw_member_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("dw_station_id", T.LongType()),
        T.StructField("signup_at", T.TimestampNTZType()),
    ]
)

MEMBERSHIPS = T.StructType(
    [
        T.StructField("dw_membership_id", T.LongType()),
        T.StructField("dw_member_id", T.LongType()),
        T.StructField("plan", T.StringType()),
        T.StructField("start_dttm", T.TimestampNTZType()),
        T.StructField("end_dttm", T.TimestampNTZType()),
        T.StructField("price_cents", T.LongType()),
    ]
)

DAILY_FACT = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("total_trips", T.LongType()),
        T.StructField("sum_duration_sec", T.LongType()),
        T.StructField("avg_duration_sec", T.DoubleType()),
    ]
)

DIM_STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("capacity", T.LongType()),
    ]
)

DAILY_TOTALS = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("number_of_trips_daily", T.LongType()),
    ]
)

BY_NAME = {
    "trips": TRIPS,
    "stations": STATIONS,
    "regions": REGIONS,
    "station_versions": STATION_VERSIONS,
    "members": MEMBERS,
    "memberships": MEMBERSHIPS,
}

TRIP_FACT = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_date", T.DateType()),
        T.StructField("start_station_key", T.LongType()),
        T.StructField("end_station_key", T.LongType()),
        T.StructField("member_key", T.LongType()),
        T.StructField("duration_sec", T.LongType()),
    ]
)
