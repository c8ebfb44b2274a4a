"""What corrected re-deliveries of a row changed, column by column.

The deliveries of a trip are its distinct rows in the order in which they
landed; each is compared with the one before.  Only trips with several rows,
a few hundredths of the table, take part in the comparison, and the rows of a
trip delivered very often are spread over tasks by ``sequence.with_next_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright import schemas
from dockwright.functions.dates import utc_text
from dockwright.operators.sequence import with_next_value
from dockwright.session import cut_lineage


def _change_sql(column: str, dtype: T.DataType) -> str:
    text = "CAST({} AS VARCHAR)" if dtype != T.TimestampType() else "strftime(timezone('UTC', {}), '%Y-%m-%d %H:%M:%S.%f')"
    old, new = text.format(f"old_{column}"), text.format(column)
    return (
        f"SELECT trip_id, landed_at, '{column}' AS changed_column, {old} AS old_value, {new} AS new_value "
        f"FROM pairs WHERE old_landed_at IS NOT NULL AND {column} IS DISTINCT FROM old_{column}"
    )


_COMPARED = [f for f in schemas.TRIPS.fields if f.name not in ("trip_id", "landed_at")]

TRIP_CHANGE_LOG_SQL = f"""
WITH deliveries AS (SELECT DISTINCT * FROM trips WHERE trip_id IS NOT NULL),
unclear AS (SELECT trip_id FROM deliveries GROUP BY trip_id, landed_at HAVING COUNT(*) > 1),
pairs AS (
  SELECT *, {", ".join(f"LAG({f.name}) OVER w AS old_{f.name}" for f in [*_COMPARED, schemas.TRIPS["landed_at"]])}
  FROM deliveries WHERE trip_id NOT IN (SELECT trip_id FROM unclear)
  WINDOW w AS (PARTITION BY trip_id ORDER BY landed_at))
{" UNION ALL ".join(_change_sql(f.name, f.dataType) for f in _COMPARED)}
"""


def _text(field: T.StructField) -> Column:
    return utc_text(field.name) if field.dataType == T.TimestampType() else F.col(field.name).cast("string")


def change_log(rows: DataFrame, key: str = "trip_id", version: str = "landed_at") -> tuple[DataFrame, DataFrame]:
    """Changes between the deliveries of each ``key``, and the keys that are left out.

    The first frame has a row per changed value: key, ``version`` of the later
    delivery, ``changed_column``, ``old_value`` and ``new_value`` as text
    (instants in UTC with microseconds, null staying null).  Exact repeats
    change nothing, and rows without a key take no part.  If different rows of a
    key share a version, their order is unknown: the key is left out, and the
    second frame names it with its number of distinct rows.
    """
    columns = [f for f in rows.schema.fields if f.name not in (key, version)]
    keyed = rows.where(F.col(key).isNotNull())
    several = keyed.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key)
    delivered = keyed.join(several, key, "left_semi").select(key, version, F.array(*map(_text, columns)).alias("values"))
    delivered = cut_lineage(delivered.distinct())
    moments = delivered.groupBy(key, version).agg(F.count("*").alias("rows"))
    counts = moments.groupBy(key).agg(F.sum("rows").alias("rows"), F.max("rows").alias("at_once"))
    unclear = counts.where("at_once > 1").select(key, "rows")

    ordered = delivered.join(unclear, key, "left_anti").withColumn("delivery", F.struct(version, "values"))
    pairs = with_next_value(ordered, [key], [version], "delivery", "later").where("later is not null")
    changes = [
        F.struct(
            F.lit(f.name).alias("changed_column"),
            F.col("values")[i].alias("old_value"),
            F.col("later.values")[i].alias("new_value"),
        )
        for i, f in enumerate(columns)
    ]
    changed = F.filter(F.array(*changes), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select(key, F.col(f"later.{version}").alias(version), F.inline(changed)), unclear
