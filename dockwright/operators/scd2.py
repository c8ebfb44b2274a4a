"""Type-2 slowly changing dimension merge of the station catalogue into its history.

Given the history (``station_versions``: one row per version with
``start_dttm`` and ``end_dttm``, null end = open) and the current catalogue,
``scd2_merge`` returns the new history as of an effective day:

* a station whose latest open version has the current attributes keeps it;
* a station whose attributes changed gets its open version closed (last day
  = the day before the effective day) and a new open version starting on
  the effective day;
* a new station gets a new open version;
* a station that left the catalogue has its open version closed;
* extra open versions of one station (a data error) are closed as well;
* closed versions are never touched.

Applying the same catalogue again on the same day changes nothing.  The
merge is one full outer join on the station key and one aggregation of the
open versions, both partitioned by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.functions.dates import as_date
from dockwright.session import cut_lineage


def scd2_merge(
    history: DataFrame,
    current: DataFrame,
    effective_day: dt.date | str,
    key: str = "station_id",
    attributes: Sequence[str] = ("station_name", "region_name", "capacity"),
    surrogate: str = "dw_station_id",
    start: str = "start_dttm",
    end: str = "end_dttm",
) -> DataFrame:
    """The history after merging ``current`` (key + attributes) as of ``effective_day``."""
    attributes = list(attributes)
    day = as_date(effective_day)
    eff = F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")
    close_at = F.expr(f"TIMESTAMP_NTZ '{(day - dt.timedelta(days=1)).isoformat()} 00:00:00'")
    cols = history.columns

    closed = history.where(F.col(end).isNotNull())
    opens = history.where(F.col(end).isNull())
    rank = F.struct(F.col(start), -F.col(surrogate))
    latest_open = opens.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v")
    ).select(F.col(key).alias("_k"), "_v")

    cur = current.select(F.col(key).alias("_ck"), *[F.col(a).alias(f"_c_{a}") for a in attributes])
    both = latest_open.join(cur, F.col("_k") == F.col("_ck"), "full_outer")
    same = None
    for a in attributes:
        c = F.col("_v")[a].eqNullSafe(F.col(f"_c_{a}"))
        same = c if same is None else same & c
    has_open = F.col("_k").isNotNull()
    has_current = F.col("_ck").isNotNull()
    keep_open = has_open & has_current & same

    # A closed version ends the day before the effective day (never before it starts).
    closed_end = F.when(F.col(start) > close_at, F.col(start)).otherwise(close_at)

    # Latest open versions: kept as they are, or closed.
    kept_or_closed = both.where(has_open).select(
        *[F.col("_v")[c].alias(c) for c in cols], keep_open.alias("_keep")
    )
    kept_or_closed = kept_or_closed.withColumn(
        end, F.when(F.col("_keep"), F.col(end)).otherwise(closed_end)
    ).drop("_keep")

    # Other open versions of the same station: closed.
    extra_open = opens.join(
        latest_open.select(F.col("_k").alias(key), F.col("_v")[surrogate].alias("_latest")), key
    ).where(F.col(surrogate) != F.col("_latest")).drop("_latest")
    extra_open = extra_open.withColumn(end, closed_end)

    # New versions for new or changed stations, with fresh surrogate keys in key order.  They are stored at once,
    # as keys given anew at each reading could differ.
    max_id = history.agg(F.max(surrogate)).first()[0] or 0
    new_rows = both.where(has_current & ~F.coalesce(keep_open, F.lit(False))).orderBy("_ck").select(
        (F.lit(max_id + 1) + F.monotonically_increasing_id()).alias(surrogate),
        F.col("_ck").alias(key),
        *[F.col(f"_c_{a}").alias(a) for a in attributes],
        eff.alias(start),
        F.lit(None).cast(history.schema[end].dataType).alias(end),
    )
    new_rows = cut_lineage(new_rows.select(*[F.col(c).cast(history.schema[c].dataType) for c in cols]))
    return (
        closed.select(*cols)
        .unionByName(kept_or_closed.select(*cols))
        .unionByName(extra_open.select(*cols))
        .unionByName(new_rows)
    )
