"""Overlapping pairs of periods, found in time proportional to the pairs.

Two periods of one key overlap when each starts before the other ends.  For
the earlier-starting period ``a`` of such a pair (ties broken by id), the
partners are exactly the periods of the key whose start lies in
``[start_a, end_a)``, i.e. a contiguous run of the key's periods sorted by
start.  So:

1. Every period contributes a *start* event at its start and a *query*
   event at its end (an open end queries past every start of its key).
   Events are range-partitioned and sorted by (key, time, kind, id), with a
   query sorting before a start at the same time (starts are strictly
   earlier than the end).
2. A vectorised Arrow pass counts, for every event, the start events before
   it in the global order; per-range totals (one row per range, bounded by
   the partition count) give each range its offset.  A period's own start
   event then has global position ``p``; its query event sees ``q`` starts
   before it; its partners sit at positions ``p + 1 .. q - 1``.
3. Each period is expanded over exactly those positions and joined with
   the start events on the position, an equi-join on a key spread evenly
   over all tasks.

Nothing pairs all periods of a key; a key holding most periods is split
over ranges like any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.session import cut_lineage

# Query time of an open end: after every real start (with a later kind too).
_FAR = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
_QUERY, _START, _OPEN_QUERY = 0, 1, 2


def _local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per range: the number of start events in it."""
    part = TaskContext.get().partitionId()
    total = 0
    for b in batches:
        total += int(pc.sum(pc.equal(b.column("kind"), _START)).as_py() or 0)
    yield pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int32()), "starts": pa.array([total], pa.int64())}
    )


def _positions(offsets: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = offsets.get(part, 0)
        for b in batches:
            is_start = pc.equal(b.column("kind"), _START).to_numpy(zero_copy_only=False).astype(np.int64)
            before = seen + np.cumsum(is_start) - is_start  # starts strictly before each event
            seen += int(is_start.sum())
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(before, pa.int64())],
                names=list(b.schema.names) + ["before"],
            )

    return run


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """``(key, id_a, id_b)`` for every overlapping pair of one key's periods, ``id_a < id_b``.

    Rows with a null key or start take no part; a null end is open.
    ``id_col`` must identify a period.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
        F.col(key).alias("k"), F.col(id_col).alias("id"), F.col(start).alias("s"), F.col(end).alias("e")
    )
    far = F.lit(_FAR).cast(df.schema[start].dataType)
    events = rows.select(
        "k",
        "id",
        "s",
        "e",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("t"), F.lit(_START).alias("kind")),
                F.struct(
                    F.coalesce(F.col("e"), far).alias("t"),
                    F.when(F.col("e").isNull(), F.lit(_OPEN_QUERY)).otherwise(F.lit(_QUERY)).alias("kind"),
                ),
            )
        ).alias("ev"),
    ).select("k", "id", "s", "e", F.col("ev.t").alias("t"), F.col("ev.kind").alias("kind"))
    order = [F.col(c).asc() for c in ("k", "t", "kind", "id")]
    ranged = cut_lineage(events.repartitionByRange(*order).sortWithinPartitions(*order))
    counts = ranged.mapInArrow(_local_counts, "part int, starts long").collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["part"]):
        offsets[r["part"]] = running
        running += r["starts"]
    schema = T.StructType(list(ranged.schema.fields) + [T.StructField("before", T.LongType())])
    placed = cut_lineage(ranged.mapInArrow(_positions(offsets), schema))

    starts = placed.where(F.col("kind") == _START).select(
        "k", F.col("before").alias("pos"), F.col("id").alias("id_b"), F.col("e").alias("e_b")
    )
    first = placed.where(F.col("kind") == _START).select("k", "id", "s", F.col("before").alias("p"))
    last = placed.where(F.col("kind") != _START).select("k", "id", F.col("before").alias("q"))
    spans = first.join(last, ["k", "id"]).where(F.col("q") - F.col("p") >= 2)
    wanted = spans.select(
        "k", F.col("id").alias("id_a"), F.col("s").alias("s_a"),
        F.explode(F.sequence(F.col("p") + 1, F.col("q") - 1)).alias("pos"),
    )
    pairs = wanted.join(starts, ["k", "pos"]).where(F.col("e_b").isNull() | (F.col("s_a") < F.col("e_b")))
    return pairs.select(
        F.col("k").alias(key),
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
    )
