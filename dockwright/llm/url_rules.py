"""Allow and block rules for URLs, matched by a sorted sweep.

A rule is ``host/path``: it fits the host and all its subdomains when the URL's
path starts with the rule's path.  Host names are turned round (``www.example.com``
becomes ``com.example.www.``), so everything under a rule's host is one interval
of the sorted keys and intervals are nested or apart.  Rules and URLs are sorted
together; the sweep keeps the rules whose interval is open on a stack, and each
URL takes the longest of them whose path fits.

Rows are dealt into key ranges cut at sampled URL keys.  A URL key ends in a
hash of the whole URL, so the URLs of one busy host spread over several ranges;
a rule goes to every range that its interval touches.  Only the URL text and
its id are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Sampled keys for each range; ranges then differ little in size.
KEYS_PER_RANGE = 100
_END = "\U0010ffff"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules as ``(rule, verdict)`` rows from a list such as ``[("example.com/en/", "block")]``."""
    return spark.createDataFrame(rules, "rule string, verdict string")


def _range_starts(keys: DataFrame, ranges: int) -> list[str]:
    """Keys that cut the rows into about equal ranges, from a sample of fixed expected size."""
    rows = keys.count()
    share = min(1.0, ranges * KEYS_PER_RANGE / max(rows, 1))
    sample = sorted(row[0] for row in keys.sample(share, seed=7).collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts of the URL rows in a sorted stream of rules and URLs."""
    place, open_rules = None, []
    for batch in batches:
        table, found = batch.to_pydict(), []
        rows = zip(table["range"], table["key"], table["host"], table["path"], table["rule"], table["verdict"], strict=True)
        for part, key, host, path, rule, verdict in rows:
            if part != place:
                place, open_rules = part, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, path, rule, verdict))
                continue
            fits = [r for r in open_rules if path.startswith(r[1])] if open_rules else []
            best = max(fits, key=lambda r: (len(r[2]), len(r[0]), r[3] == "block"), default=(None,) * 4)
            found.append((best[2], best[3]))
        urls = batch.filter(pa.compute.is_null(batch.column("rule")))
        columns = [urls.column(name) for name in ("id", "host", "path")]
        columns += [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "host", "path", "rule", "verdict"])


def judge_urls(
    urls: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    ranges: int | None = None,
) -> DataFrame:
    """One row ``(id, host, path, rule, verdict)`` for each URL row.

    ``rules`` has ``(rule, verdict)``; the longest fitting rule wins, of two
    equal rules with different verdicts ``block``.  Without a fitting rule,
    ``rule`` is null and ``verdict`` is ``default``.  A URL that is null or has
    no ``://`` has an empty host and path and fits no rule.  Rules that are null
    or have no host are ignored.  Repeated rows and null ids are judged like
    others; further columns are ignored.  ``ranges`` defaults to the session's
    number of shuffle partitions.
    """
    ranges = ranges or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    link = F.col(url_col).cast("string")
    swept = urls.select(F.col(id_col).alias("id"), url_host(link).alias("host"), url_path(link).alias("path")).withColumn(
        "key", F.concat(_host_key(F.col("host")), F.lit("\0"), F.hex(F.xxhash64("path", "id")))
    )
    starts = _range_starts(swept.select("key"), ranges)

    @F.pandas_udf(T.IntegerType())
    def range_of(keys):
        return keys.map(lambda key: bisect_right(starts, key))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def ranges_of(keys):
        return keys.map(lambda key: list(range(bisect_left(starts, key), bisect_right(starts, key + _END) + 1)))

    parts = rules.where(F.col("rule").rlike("^[^/]")).select(
        F.translate(F.substring_index("rule", "/", 1), UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("path"),
        "rule",
        "verdict",
    )
    opened = parts.withColumn("key", _host_key(F.col("host"))).withColumn("range", F.explode(ranges_of("key")))
    nothing = F.lit(None).cast("string")
    both = swept.withColumns({"range": range_of("key"), "rule": nothing, "verdict": nothing}).unionByName(
        opened.withColumn("id", F.lit(None).cast(swept.schema["id"].dataType))
    )
    ordered = both.repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("rule").isNull())
    id_type = swept.schema["id"].dataType.simpleString()
    judged = ordered.mapInArrow(_sweep, f"id {id_type}, host string, path string, rule string, verdict string")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
