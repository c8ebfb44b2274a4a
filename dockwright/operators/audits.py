"""Key audits: duplicate keys and referential integrity.

* ``duplicate_keys``: key values (one or several columns) held by two or
  more rows.  Nulls are one value.  An optional collation compares text
  keys ignoring case and accents.
* ``orphan_keys``: non-null key values of a main table that a check table
  lacks, with the number of main rows holding each.
* ``key_audit``: ``orphan_keys`` for every warehouse key column
  (``dw...id``) that pairs of tables share, in one findings table.
* Trip-specific checks built on them: station ids and member ids on trips
  that the catalogues do not carry, and name collisions in the station list.

Every audit aggregates before it joins: the main table is reduced to one
row per key value with its count (combined map-side), so only distinct keys
cross the shuffle, and a key held by a third of the rows costs no more than
any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.functions.keys import is_warehouse_key, shared_key_columns
from dockwright.functions.text import CASE_ACCENT_INSENSITIVE, collation_key

TRIP_ID_DUPLICATES_SQL = """
SELECT trip_id FROM trips GROUP BY trip_id HAVING COUNT(*) >= 2
"""

BIKE_START_DUPLICATES_SQL = """
SELECT bike_number, start_date, COUNT(*) AS n FROM trips
GROUP BY bike_number, start_date HAVING COUNT(*) >= 2
"""

STATION_NAME_DUPLICATES_CI_SQL = """
WITH k AS (SELECT station_id, name, lower(strip_accents(name)) AS folded
           FROM stations WHERE name IS NOT NULL),
g AS (SELECT folded, COUNT(*) AS n FROM k GROUP BY folded HAVING COUNT(*) >= 2)
SELECT k.station_id, k.name, g.n FROM k JOIN g USING (folded)
"""

MEMBERSHIP_MEMBER_ORPHANS_SQL = """
SELECT m.dw_member_id, COUNT(*) AS n FROM memberships m
WHERE m.dw_member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members c WHERE c.dw_member_id = m.dw_member_id)
GROUP BY m.dw_member_id
"""

KEY_AUDIT_SQL = """
SELECT 'memberships' AS main_table, 'members' AS check_table, 'dw_member_id' AS key_column,
       CAST(dw_member_id AS VARCHAR) AS key_value, COUNT(*) AS n
FROM memberships m WHERE dw_member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members c WHERE c.dw_member_id = m.dw_member_id)
GROUP BY dw_member_id
UNION ALL
SELECT 'members', 'station_versions', 'dw_station_id', CAST(dw_station_id AS VARCHAR), COUNT(*)
FROM members m WHERE dw_station_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM station_versions c WHERE c.dw_station_id = m.dw_station_id)
GROUP BY dw_station_id
UNION ALL
SELECT 'members', 'memberships', 'dw_member_id', CAST(dw_member_id AS VARCHAR), COUNT(*)
FROM members m WHERE dw_member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM memberships c WHERE c.dw_member_id = m.dw_member_id)
GROUP BY dw_member_id
"""

TRIP_STATION_ORPHANS_SQL = """
WITH used AS (
  SELECT 'start' AS role, start_station_id AS station_id FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT 'end', end_station_id FROM trips WHERE end_station_id IS NOT NULL)
SELECT role, station_id, COUNT(*) AS n FROM used
WHERE station_id NOT IN (SELECT station_id FROM stations)
GROUP BY role, station_id
"""

TRIP_MEMBER_ORPHANS_SQL = """
SELECT member_id, COUNT(*) AS n FROM trips
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
GROUP BY member_id
"""


def _names(cols: str | Sequence[str]) -> list[str]:
    if isinstance(cols, str):
        return [c.strip() for c in cols.split(",")]
    return list(cols)


def duplicate_keys(
    df: DataFrame,
    keys: str | Sequence[str],
    with_count: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Key values held by at least two rows, each listed once.

    ``keys`` is a column name, a comma-separated list or a sequence of names
    (a composite key).  Two nulls are the same value.  With ``collation``
    (e.g. ``UNICODE_CI_AI``) text keys are compared under that collation.
    With ``with_count`` a column ``n`` gives the number of rows.
    """
    names = _names(keys)
    group: list[Column] = []
    for n in names:
        c = F.col(n)
        if collation is not None and isinstance(df.schema[n].dataType, T.StringType):
            c = collation_key(c, collation)
        group.append(c.alias(n))
    counted = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return counted if with_count else counted.drop("n")


def name_collisions(
    df: DataFrame,
    id_col: str,
    name_col: str,
    collation: str = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """Rows whose name equals another row's name under ``collation`` (nulls ignored).

    Returns the id, the name unchanged and ``n``, the size of its group.
    """
    named = df.where(F.col(name_col).isNotNull()).select(
        id_col, name_col, collation_key(name_col, collation).alias("_folded")
    )
    groups = (
        named.groupBy("_folded").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )
    return named.join(groups, "_folded").select(id_col, name_col, "n")


def _absent(counts: DataFrame, present: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``counts`` (one per key, with ``n``) whose key ``present`` lacks.

    ``n > 0`` is always true for a counted group; having it in the join
    condition keeps the anti join above the aggregation (the optimizer
    would otherwise push it below), so only one row per key value crosses
    the join's shuffle instead of every row of the main table.
    """
    c, p = counts.alias("_c"), present.alias("_p")
    cond = None
    for k in keys:
        eq = F.col(f"_c.{k}") == F.col(f"_p.{k}")
        cond = eq if cond is None else cond & eq
    return c.join(p, cond & (F.col("_c.n") > 0), "left_anti")


def orphan_keys(main: DataFrame, check: DataFrame, key: str) -> DataFrame:
    """Non-null ``key`` values of ``main`` that ``check`` lacks, with ``n`` main rows each.

    Null keys are never reported; repeated keys in ``check`` have no effect.
    One direction only (main to check).  Raises if either table lacks the
    column.
    """
    for name, table in (("main", main), ("check", check)):
        if key not in table.columns:
            raise ValueError(f"{name} table has no column {key!r}")
    counts = (
        main.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    present = check.select(key).where(F.col(key).isNotNull())
    return _absent(counts, present, [key])


def key_audit(
    pairs: Iterable[tuple[str, DataFrame, str, DataFrame]],
    is_key=is_warehouse_key,
) -> DataFrame:
    """Run ``orphan_keys`` for every key column each (main, check) pair shares.

    ``pairs`` holds ``(main_name, main_df, check_name, check_df)``.  Key
    columns are those present with the same spelling in both tables that
    pass ``is_key`` (default: ``dw`` prefix in any case, lower-case ``id``
    suffix).  Raises if a pair shares no key column.  Output columns:
    main_table, check_table, key_column, key_value (as text), n.
    """
    parts = []
    for main_name, main, check_name, check in pairs:
        cols = shared_key_columns(main, check, is_key)
        if not cols:
            raise ValueError(f"{main_name} and {check_name} share no warehouse key column")
        for col in cols:
            parts.append(
                orphan_keys(main, check, col).select(
                    F.lit(main_name).alias("main_table"),
                    F.lit(check_name).alias("check_table"),
                    F.lit(col).alias("key_column"),
                    F.col(col).cast("string").alias("key_value"),
                    F.col("n"),
                )
            )
    if not parts:
        raise ValueError("no table pairs to audit")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_station_orphans(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips as start or end that the catalogue lacks (exact text)."""
    used = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("role"), F.col("start_station_id").alias("station_id")),
                F.struct(F.lit("end").alias("role"), F.col("end_station_id").alias("station_id")),
            )
        )
    ).where(F.col("station_id").isNotNull())
    counts = used.groupBy("role", "station_id").agg(F.count(F.lit(1)).alias("n"))
    return _absent(counts, stations.select("station_id"), ["station_id"]).select("role", "station_id", "n")


def trip_member_orphans(trips: DataFrame, members: DataFrame) -> DataFrame:
    """Non-null member ids on trips that no member record carries, with trip rows each."""
    return orphan_keys(trips, members, "member_id")
