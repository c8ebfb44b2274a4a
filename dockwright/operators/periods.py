"""Audits of validity-period (history) tables.

A history table holds rows of a key with ``start_dttm`` and ``end_dttm``;
periods of one key are meant to follow each other with the next start one
day after the previous end.  The audits report:

* ``next_period_start``: each period with the start of the key's next period
  (ordered by start, then end, nulls first; null keys form one group).
* ``period_overlaps`` / ``period_gaps`` / ``period_report``: neighbouring
  periods that overlap (end after the next start) or leave a break of more
  than 24 hours.  Only neighbours are compared.
* ``period_inverted``: periods with no start or ending before they start.
* ``period_overlap_pairs``: every overlapping pair of a key's periods, in
  time proportional to the pairs.
* ``period_islands``: a key's periods merged into continuous coverage.
* ``active_keys_daily``: distinct keys covered on each day of a range.
* ``open_period_conflicts``: keys with more than one open-ended period.

The neighbour lookups use ``with_next_value`` so that one key holding a
large share of the rows is still split across tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import as_date, format_day, plus_hours
from dockwright.functions.text import normalised_label
from dockwright.operators.facts import day_range
from dockwright.operators.islands import label_islands
from dockwright.operators.pairs import overlapping_pairs
from dockwright.operators.sequence import with_next_value

START, END = "start_dttm", "end_dttm"

# DuckDB SQL for the membership audits, used by the test suite as an oracle.
MEMBERSHIP_NEXT_START_SQL = """
SELECT dw_member_id, start_dttm, end_dttm,
       LEAD(start_dttm) OVER (PARTITION BY dw_member_id
                              ORDER BY start_dttm NULLS FIRST, end_dttm NULLS FIRST) AS next_start_date
FROM memberships
"""

MEMBERSHIP_OVERLAPS_SQL = f"""
SELECT * FROM ({MEMBERSHIP_NEXT_START_SQL}) t WHERE end_dttm > next_start_date
"""

MEMBERSHIP_GAPS_SQL = f"""
SELECT * FROM ({MEMBERSHIP_NEXT_START_SQL}) t WHERE end_dttm + INTERVAL 24 HOUR < next_start_date
"""

MEMBERSHIP_REPORT_SQL = f"""
SELECT dw_member_id, strftime(start_dttm, '%Y-%m-%d') AS start_date,
       strftime(end_dttm, '%Y-%m-%d') AS end_date,
       strftime(next_start_date, '%Y-%m-%d') AS next_start_date,
       CASE WHEN end_dttm > next_start_date THEN 'overlap' ELSE 'gap' END AS issue
FROM ({MEMBERSHIP_NEXT_START_SQL}) t
WHERE end_dttm > next_start_date OR end_dttm + INTERVAL 24 HOUR < next_start_date
"""

STATION_HISTORY_REPORT_SQL = """
SELECT station_id, strftime(start_dttm, '%Y-%m-%d') AS start_date,
       strftime(end_dttm, '%Y-%m-%d') AS end_date,
       strftime(next_start_date, '%Y-%m-%d') AS next_start_date,
       CASE WHEN end_dttm > next_start_date THEN 'overlap' ELSE 'gap' END AS issue
FROM (SELECT station_id, start_dttm, end_dttm,
             LEAD(start_dttm) OVER (PARTITION BY station_id
                                    ORDER BY start_dttm NULLS FIRST, end_dttm NULLS FIRST) AS next_start_date
      FROM station_versions) t
WHERE end_dttm > next_start_date OR end_dttm + INTERVAL 24 HOUR < next_start_date
"""

MEMBERSHIP_INVERTED_SQL = """
SELECT dw_membership_id, dw_member_id, start_dttm, end_dttm,
       CASE WHEN start_dttm IS NULL THEN 'missing_start' ELSE 'end_before_start' END AS problem
FROM memberships WHERE start_dttm IS NULL OR end_dttm < start_dttm
"""

MEMBERSHIP_OVERLAP_PAIRS_SQL = """
SELECT a.dw_member_id, a.dw_membership_id AS membership_a, b.dw_membership_id AS membership_b
FROM memberships a JOIN memberships b
  ON a.dw_member_id = b.dw_member_id AND a.dw_membership_id < b.dw_membership_id
WHERE a.start_dttm IS NOT NULL AND b.start_dttm IS NOT NULL
  AND (b.end_dttm IS NULL OR a.start_dttm < b.end_dttm)
  AND (a.end_dttm IS NULL OR b.start_dttm < a.end_dttm)
"""

MEMBERSHIP_ISLANDS_SQL = """
WITH r AS (
  SELECT dw_member_id, start_dttm, end_dttm FROM memberships
  WHERE dw_member_id IS NOT NULL AND start_dttm IS NOT NULL
    AND (end_dttm IS NULL OR end_dttm >= start_dttm)),
w AS (
  SELECT *,
    MAX(end_dttm) OVER (PARTITION BY dw_member_id ORDER BY start_dttm
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
    MAX(CASE WHEN end_dttm IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY dw_member_id ORDER BY start_dttm
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_open
  FROM r),
b AS (
  SELECT *, SUM(CASE WHEN prev_open IS NULL THEN 1
                     WHEN prev_open = 1 THEN 0
                     WHEN start_dttm > prev_end + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY dw_member_id ORDER BY start_dttm
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM w)
SELECT dw_member_id, MIN(start_dttm) AS island_start,
       CASE WHEN COUNT(*) = COUNT(end_dttm) THEN MAX(end_dttm) END AS island_end,
       COUNT(*) AS periods
FROM b GROUP BY dw_member_id, island
"""

MEMBERSHIP_ACTIVE_DAILY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) AS t(d))
SELECT days.day, COUNT(DISTINCT m.dw_member_id) AS active_members
FROM days LEFT JOIN memberships m
  ON m.dw_member_id IS NOT NULL AND m.start_dttm IS NOT NULL
 AND (m.end_dttm IS NULL OR m.end_dttm >= m.start_dttm)
 AND CAST(m.start_dttm AS DATE) <= days.day
 AND (m.end_dttm IS NULL OR days.day <= CAST(m.end_dttm AS DATE))
GROUP BY days.day
"""

MEMBER_CHURN_MONTHLY_SQL = """
WITH r AS (
  SELECT DISTINCT dw_member_id AS m, start_dttm AS s, end_dttm AS e FROM memberships
  WHERE dw_member_id IS NOT NULL AND start_dttm IS NOT NULL AND (end_dttm IS NULL OR end_dttm >= start_dttm)),
lapses AS (
  SELECT DISTINCT a.m, a.e FROM r a WHERE a.e IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM r b WHERE b.m = a.m AND b.s <= a.e + INTERVAL 720 HOUR AND (b.e IS NULL OR b.e > a.e))),
returns AS (SELECT l.m, MIN(r.s) AS s FROM lapses l JOIN r ON r.m = l.m AND r.s > l.e GROUP BY l.m, l.e),
c AS (SELECT CAST(date_trunc('month', e) AS DATE) AS month, COUNT(DISTINCT m) AS churned FROM lapses GROUP BY 1),
b AS (SELECT CAST(date_trunc('month', s) AS DATE) AS month, COUNT(DISTINCT m) AS returned FROM returns GROUP BY 1)
SELECT COALESCE(c.month, b.month) AS month, COALESCE(churned, 0) AS churned, COALESCE(returned, 0) AS returned
FROM c FULL JOIN b ON c.month = b.month
"""

MEMBERSHIP_PLAN_CHANGES_SQL = """
WITH n AS (
  SELECT dw_member_id, dw_membership_id, plan, price_cents,
         LEAD(dw_membership_id) OVER w AS next_membership_id,
         LEAD(plan) OVER w AS next_plan,
         LEAD(price_cents) OVER w AS next_price_cents,
         LEAD(start_dttm) OVER w AS next_start
  FROM memberships WHERE dw_member_id IS NOT NULL AND start_dttm IS NOT NULL
  WINDOW w AS (PARTITION BY dw_member_id ORDER BY start_dttm, end_dttm NULLS FIRST, dw_membership_id))
SELECT dw_member_id, dw_membership_id AS from_membership_id, next_membership_id AS to_membership_id,
       plan AS from_plan, next_plan AS to_plan, CAST(next_start AS DATE) AS changed_on,
       CASE WHEN lower(trim(plan)) IS NOT DISTINCT FROM lower(trim(next_plan)) THEN 'renewal' ELSE 'change' END AS kind,
       next_price_cents - price_cents AS price_change_cents
FROM n WHERE next_membership_id IS NOT NULL
"""

OPEN_PERIOD_CONFLICTS_SQL = """
SELECT dw_member_id, COUNT(*) AS open_periods FROM memberships
WHERE end_dttm IS NULL GROUP BY dw_member_id HAVING COUNT(*) >= 2
"""


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def next_period_start(
    df: DataFrame, keys: str | Sequence[str], start: str = START, end: str = END
) -> DataFrame:
    """Keys, start, end and ``next_start_date``: the start of the key's following period."""
    keys = _keys(keys)
    base = df.select(*keys, start, end)
    return with_next_value(base, keys, [start, end], start, "next_start_date")


def period_findings(
    df: DataFrame,
    keys: str | Sequence[str],
    start: str = START,
    end: str = END,
    tolerance_hours: int = 24,
) -> DataFrame:
    """``next_period_start`` plus ``issue``: 'overlap', 'gap' or null when clean.

    Both comparisons are strict, so a row cannot be both: an overlap ends
    after the next start, a gap ends more than ``tolerance_hours`` before it
    (time of day kept).  A null end or a key's last period is never reported.
    """
    nxt = next_period_start(df, keys, start, end)
    e, n = F.col(end), F.col("next_start_date")
    issue = F.when(e > n, F.lit("overlap")).when(plus_hours(e, tolerance_hours) < n, F.lit("gap"))
    return nxt.withColumn("issue", issue)


def period_overlaps(df: DataFrame, keys: str | Sequence[str], start: str = START, end: str = END) -> DataFrame:
    """Periods that end after the key's next period starts."""
    f = period_findings(df, keys, start, end)
    return f.where(F.col("issue") == "overlap").drop("issue")


def period_gaps(
    df: DataFrame,
    keys: str | Sequence[str],
    start: str = START,
    end: str = END,
    tolerance_hours: int = 24,
) -> DataFrame:
    """Periods followed by a break of more than ``tolerance_hours`` before the next one."""
    f = period_findings(df, keys, start, end, tolerance_hours)
    return f.where(F.col("issue") == "gap").drop("issue")


def period_report(df: DataFrame, keys: str | Sequence[str], start: str = START, end: str = END) -> DataFrame:
    """Both findings in one table, dates as ``yyyy-MM-dd`` text and the kind of issue."""
    keys = _keys(keys)
    f = period_findings(df, keys, start, end)
    return f.where(F.col("issue").isNotNull()).select(
        *keys,
        format_day(start).alias("start_date"),
        format_day(end).alias("end_date"),
        format_day("next_start_date").alias("next_start_date"),
        "issue",
    )


def period_inverted(
    df: DataFrame, id_col: str, keys: str | Sequence[str], start: str = START, end: str = END
) -> DataFrame:
    """Malformed periods: 'missing_start', or 'end_before_start' when both are set."""
    problem = F.when(F.col(start).isNull(), F.lit("missing_start")).when(
        F.col(end) < F.col(start), F.lit("end_before_start")
    )
    return (
        df.select(id_col, *_keys(keys), start, end, problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def plan_changes(
    memberships: DataFrame,
    key: str = "dw_member_id",
    id_col: str = "dw_membership_id",
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Each member's consecutive membership periods as transitions of plan.

    Periods with a member and a start are ordered by start, end (nulls
    first) and id; every period with a successor gives one row: the two
    period ids, both plans as delivered, the day the next period starts,
    ``kind`` ('renewal' when the plans match ignoring case and surrounding
    spaces, else 'change') and the change of price.
    """
    rows = memberships.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        key, id_col, start, end, "plan", "price_cents",
        F.struct(F.col(id_col).alias("id"), F.col("plan").alias("plan"),
                 F.col("price_cents").alias("price"), F.col(start).alias("start")).alias("_this"),
    )
    nxt = with_next_value(rows, [key], [start, end, id_col], "_this", "_next").where(F.col("_next").isNotNull())
    same_plan = normalised_label("plan").eqNullSafe(normalised_label(F.col("_next.plan")))
    return nxt.select(
        key,
        F.col(id_col).alias("from_membership_id"),
        F.col("_next.id").alias("to_membership_id"),
        F.col("plan").alias("from_plan"),
        F.col("_next.plan").alias("to_plan"),
        F.to_date(F.col("_next.start")).alias("changed_on"),
        F.when(same_plan, F.lit("renewal")).otherwise(F.lit("change")).alias("kind"),
        (F.col("_next.price") - F.col("price_cents")).alias("price_change_cents"),
    )


def open_period_conflicts(df: DataFrame, key: str, end: str = END) -> DataFrame:
    """Keys (null is one value) with at least two open-ended periods, and how many."""
    return (
        df.where(F.col(end).isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_periods"))
        .where(F.col("open_periods") >= 2)
    )


def period_overlap_pairs(
    df: DataFrame,
    key: str,
    id_col: str,
    start: str = START,
    end: str = END,
) -> DataFrame:
    """Every pair of one key's periods that overlap, not only neighbours.

    Two periods overlap when each starts before the other ends (touching is
    not overlapping; an open end is later than any time).  Each pair is
    reported once with ``<id>_a < <id>_b``.  The work is proportional to the
    number of pairs found (see ``pairs.overlapping_pairs``): no key's
    periods are paired wholesale.
    """
    prefix = _pair_prefix(id_col)
    found = overlapping_pairs(df, key, id_col, start, end)
    return found.select(
        key, F.col("id_a").alias(f"{prefix}_a"), F.col("id_b").alias(f"{prefix}_b")
    )


def _pair_prefix(id_col: str) -> str:
    name = id_col[3:] if id_col.startswith("dw_") else id_col
    return name[:-3] if name.endswith("_id") else name


def period_islands(
    df: DataFrame,
    key: str,
    start: str = START,
    end: str = END,
    tolerance_hours: int = 24,
) -> DataFrame:
    """Merge one key's overlapping or nearly contiguous periods into islands of coverage.

    Periods are linked when each starts no later than ``tolerance_hours``
    after the other ends; chains of links form one island.  Rows with a null
    key or start, or ending before they start, are left out.  Output: key,
    ``island_start``, ``island_end`` (null when any period is open) and
    ``periods`` (rows in the island).  A key with very many periods is split
    across tasks.
    """
    rows = df.where(
        F.col(key).isNotNull()
        & F.col(start).isNotNull()
        & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
    ).select(key, start, end)
    labelled = label_islands(rows, key, start, end, dt.timedelta(hours=tolerance_hours))
    return labelled.groupBy(key, "_island_part", "_island_idx").agg(
        F.min(start).alias("island_start"),
        F.when(F.count(F.lit(1)) == F.count(end), F.max(end)).alias("island_end"),
        F.count(F.lit(1)).alias("periods"),
    ).select(key, "island_start", "island_end", "periods")


def churn_monthly(
    df: DataFrame, key: str, start: str = START, end: str = END, tolerance_hours: int = 720
) -> DataFrame:
    """Per calendar month, keys whose coverage lapsed in it and keys that came back in it.

    A key lapses at the end of a span of coverage that no period continues
    within ``tolerance_hours``, and returns with its next span.  Months with
    neither are left out.  Rows are used as in ``period_islands``.
    """
    spans = period_islands(df, key, start, end, tolerance_hours)
    firsts = spans.groupBy(key).agg(F.min("island_start").alias("first"))
    returned = F.when(F.col("island_start") > F.col("first"), F.col("island_start"))
    events = spans.join(firsts, key).select(
        key,
        F.inline(
            F.array(
                F.struct(F.col("island_end").alias("at"), F.lit(True).alias("lapse")),
                F.struct(returned.alias("at"), F.lit(False).alias("lapse")),
            )
        ),
    )
    # Each key once a month and kind, so that the count of a month is a plain sum.
    monthly = events.where("at is not null").select(key, F.trunc("at", "month").alias("month"), "lapse").distinct()
    return monthly.groupBy("month").agg(
        F.count_if("lapse").alias("churned"), F.count_if(~F.col("lapse")).alias("returned")
    )


def active_keys_daily(
    df: DataFrame,
    key: str,
    first: dt.date | str,
    last: dt.date | str,
    start: str = START,
    end: str = END,
    out: str = "active_members",
) -> DataFrame:
    """Distinct keys holding a period that covers each day of ``[first, last]`` (0 included).

    A row covers day d when ``date(start) <= d <= date(end)`` (open end: no
    upper bound); rows ending before they start cover nothing.  Each period
    is expanded only over its days inside the requested range, so the work
    is bounded by (periods x report days) and needs no per-key ordering.
    """
    a, b = as_date(first), as_date(last)
    lo = F.greatest(F.to_date(start), F.lit(a))
    hi = F.least(F.coalesce(F.to_date(end), F.lit(b)), F.lit(b))
    covered = (
        df.where(
            F.col(key).isNotNull()
            & F.col(start).isNotNull()
            & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
        )
        .select(key, lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select(key, F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    counts = covered.groupBy("day").agg(F.countDistinct(key).alias(out))
    return day_range(df.sparkSession, a, b, "day").join(counts, "day", "left").select(
        "day", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)
    )
