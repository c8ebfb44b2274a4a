"""Calendar helpers for instants (TIMESTAMP) and wall-clock values (TIMESTAMP_NTZ).

A trip's day is the UTC calendar date of its ``start_date``.  These helpers
compute it from the instant's microseconds, so the result does not depend on
the session time zone, and they turn run days into timestamp ranges that
Spark pushes down to the Parquet scan as row-group filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
UTC = dt.timezone.utc


def as_date(day: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO text (``yyyy-MM-dd``) for a run day."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_start(day: dt.date | str) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    whole_days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(F.round(whole_days).cast("int"))


def starts_on_days(ts: Column | str, first: dt.date | str, last: dt.date | str | None = None) -> Column:
    """Predicate: the instant falls on a UTC day in ``[first, last]``.

    Written as a half-open timestamp range so it reaches the scan as
    ``PushedFilters`` and prunes row groups.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = day_start(first)
    hi = day_start(as_date(last if last is not None else first) + dt.timedelta(days=1))
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def day_lit(day: dt.date | str) -> Column:
    """A run day as a DATE literal."""
    return F.lit(as_date(day))


def plus_hours(ts: Column | str, hours: int) -> Column:
    """Add an exact number of hours, keeping the time of day (not ``date_add``)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col + F.make_dt_interval(hours=F.lit(hours))


def days_between(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """The inclusive list of days of a load range (one entry per day)."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def format_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date or timestamp; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) of an instant, whatever the session zone.

    Used to compare instants with wall-clock validity periods stored as
    TIMESTAMP_NTZ.  Computed from the epoch microseconds, so it is exact.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    rem = F.pmod(micros, F.lit(DAY_MICROS))
    days = F.round((micros - rem) / F.lit(DAY_MICROS)).cast("int")
    secs = rem.cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(18,0)")
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        days=days, secs=secs.cast("decimal(18,6)")
    )


def utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, whatever the session zone; null stays null."""
    micros = F.pmod(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts), F.lit(1_000_000)).cast("string")
    return F.concat(F.substring(utc_wall_clock(ts).cast("string"), 1, 19), F.lit("."), F.lpad(micros, 6, "0"))


def days_frame(spark, days, name: str = "trip_date"):
    """A one-column DataFrame of the given days, built on the JVM (no Python rows)."""
    values = [F.lit(as_date(d)) for d in days]
    if not values:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(F.explode(F.array(*values)).alias(name))
