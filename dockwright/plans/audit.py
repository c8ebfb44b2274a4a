"""All audits of the warehouse tables in one run, with a table of findings and a report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.operators.audits import duplicate_keys, orphan_keys
from dockwright.operators.periods import period_findings
from dockwright.sources.writes import read_table, table_overwrite


def _duplicates_sql(table: str, key: str) -> str:
    return f"""SELECT 'duplicate' AS audit, '{table}' AS table_name, '{key}' AS key_column, COUNT(*) AS findings
FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1)"""


def _orphans_sql(table: str, key: str, check: str) -> str:
    return f"""SELECT 'orphan', '{table}', '{key}', COUNT(DISTINCT {key}) FROM {table} m
WHERE NOT EXISTS (SELECT 1 FROM {check} c WHERE c.{key} = m.{key})"""


def _periods_sql(audit: str, table: str, key: str, fault: str) -> str:
    return f"""SELECT '{audit}', '{table}', '{key}', COUNT(*) FROM (SELECT end_dttm, LEAD(start_dttm) OVER (
PARTITION BY {key} ORDER BY start_dttm NULLS FIRST, end_dttm NULLS FIRST) AS next_start FROM {table}) WHERE {fault}"""


WAREHOUSE_AUDIT_SQL = "SELECT *, findings = 0 AS passed FROM ({})".format(
    "\nUNION ALL\n".join([
        _duplicates_sql("members", "dw_member_id"),
        _duplicates_sql("members", "member_id"),
        _duplicates_sql("memberships", "dw_membership_id"),
        _duplicates_sql("station_versions", "dw_station_id"),
        _orphans_sql("memberships", "dw_member_id", "members"),
        _orphans_sql("members", "dw_station_id", "station_versions"),
        _periods_sql("overlap", "memberships", "dw_member_id", "end_dttm > next_start"),
        _periods_sql("overlap", "station_versions", "station_id", "end_dttm > next_start"),
        _periods_sql("gap", "memberships", "dw_member_id", "end_dttm + INTERVAL 24 HOUR < next_start"),
        _periods_sql("gap", "station_versions", "station_id", "end_dttm + INTERVAL 24 HOUR < next_start"),
    ])
)


def audit_warehouse(members: DataFrame, memberships: DataFrame, station_versions: DataFrame, target: str) -> DataFrame:
    """Run every audit, store each finding in ``target`` and return one row per audit.

    A finding is a key value held by several rows (``duplicate``), a key value
    that the table it refers to lacks (``orphan``), or a period that ends after
    the key's next one starts (``overlap``) or more than a day before it
    (``gap``).  ``target`` gets ``(audit, table_name, key_column, key_value)``,
    the value as text.  The report has ``findings``, their number, and ``passed``;
    audits that found nothing are in it too.
    """
    tables = {"members": members, "memberships": memberships, "station_versions": station_versions}
    audits = [
        ("duplicate", table, key, duplicate_keys(tables[table], key))
        for table, key in (
            ("members", "dw_member_id"),
            ("members", "member_id"),
            ("memberships", "dw_membership_id"),
            ("station_versions", "dw_station_id"),
        )
    ]
    audits += [
        ("orphan", "memberships", "dw_member_id", orphan_keys(memberships, members, "dw_member_id")),
        ("orphan", "members", "dw_station_id", orphan_keys(members, station_versions, "dw_station_id")),
    ]
    for table, key in (("memberships", "dw_member_id"), ("station_versions", "station_id")):
        periods = period_findings(tables[table], key)
        audits += [(issue, table, key, periods.where(F.col("issue") == issue)) for issue in ("overlap", "gap")]

    names = ["audit", "table_name", "key_column"]
    found = [
        rows.select(*(F.lit(v).alias(n) for n, v in zip(names, audit)), F.col(audit[2]).cast("string").alias("key_value"))
        for *audit, rows in audits
    ]
    table_overwrite(reduce(DataFrame.unionAll, found), target)

    spark = members.sparkSession
    stored = read_table(spark, target, found[0].schema).groupBy(*names).agg(F.count("*").alias("n"))
    every = spark.createDataFrame([audit[:3] for audit in audits], "audit string, table_name string, key_column string")
    report = every.join(stored, names, "left").withColumn("findings", F.coalesce("n", F.lit(0)))
    return report.select(*names, "findings", (F.col("findings") == 0).alias("passed"))
