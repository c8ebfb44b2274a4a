"""Islands of coverage (gaps-and-islands) that stay balanced when one key holds most rows.

Within each key, periods sorted by start form islands: a period starts a
new island when it starts more than ``tolerance`` after the latest end of
all earlier periods of the key (an open end never ends).  The usual plan is
a window per key with a running maximum, which puts every row of a key in
one task.  ``label_islands`` splits the work instead:

1. ``repartitionByRange`` on (key, start) gives balanced, globally ordered
   ranges; a hot key spans several ranges.  The ranges are checkpointed so
   both passes below read the same rows in the same order.
2. A vectorised Arrow pass summarises each range: its first and last key,
   the latest end of its last key, and what a carried-in end would change in
   its first key's islands.
3. The summaries (one row per range, bounded by the partition count, not by
   the data) are combined in range order into the coverage carried into
   each range: the latest end and the island id of the same key from the
   ranges before it.
4. A second Arrow pass labels every row with its island id, using the carry
   of its range.

The islands are then one algebraic aggregation per island id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.session import cut_lineage

OPEN = np.iinfo(np.int64).max  # an open end, later than any time

_SUMMARY = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("first_key", T.StringType()),
        T.StructField("last_key", T.StringType()),
        T.StructField("first_start", T.LongType()),
        T.StructField("first_last_break_start", T.LongType()),
        T.StructField("last_max_end", T.LongType()),
        T.StructField("last_idx", T.LongType()),
    ]
)


def _micros(arr: pa.Array) -> np.ndarray:
    """Timestamp micros as int64 (nulls as OPEN), no time-zone conversion."""
    ints = arr.cast(pa.int64())
    return pc.fill_null(ints, OPEN).to_numpy(zero_copy_only=False)


def _key_text(arr: pa.Array, i: int):
    """One key as text (null stays None): the form summaries and carries compare."""
    return arr.slice(i, 1).cast(pa.string())[0].as_py()


def _same_as_previous(keys: pa.Array, prev_text, has_prev: bool) -> np.ndarray:
    """Element-wise null-safe: key equals the key of the row before it.

    Row 0 is compared with ``prev_text`` (the previous batch's last key) when
    ``has_prev``; otherwise it starts a new key.
    """
    n = len(keys)
    same = np.zeros(n, dtype=bool)
    if n > 1:
        a, b = keys.slice(1), keys.slice(0, n - 1)
        eq = pc.fill_null(pc.equal(a, b), False)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b))
        same[1:] = pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    if n and has_prev:
        same[0] = _key_text(keys, 0) == prev_text
    return same


class _Unset:
    pass


_UNSET = _Unset()


class _RangeScan:
    """Walks one sorted range batch by batch with vectorised steps, carrying the running state."""

    def __init__(self, tol: int, carry: tuple | None):
        self.tol = tol
        self.key = _UNSET  # key of the last row seen
        self.run_max = None  # latest end so far in that key (OPEN if open)
        self.idx = -1  # local island counter
        self.in_first = True  # still inside the range's first key
        self.carry = carry  # (key, latest end, island part, island idx) or None
        self.carry_done = carry is None
        self.first_key = _UNSET
        self.first_start = None
        self.first_last_break_start = None

    def step(self, keys: pa.Array, starts: np.ndarray, ends: np.ndarray):
        n = len(keys)
        same = _same_as_previous(keys, self.key, self.key is not _UNSET)
        if self.key is _UNSET:
            self.first_key = _key_text(keys, 0)
            self.first_start = int(starts[0])
        seg = np.cumsum(~same)  # segment number within the batch (0 = continues the last key)
        # Running maximum of the end within each segment, seeded by the carried maximum.
        seeded = ends.copy()
        cont = seg == 0
        if cont.any() and self.run_max is not None:
            seeded[np.argmax(cont)] = max(int(seeded[np.argmax(cont)]), self.run_max)
        cm = pd.Series(seeded).groupby(seg).cummax().to_numpy()
        prev_max = np.empty(n, dtype=np.int64)
        prev_max[1:] = cm[:-1]
        has_prev = np.r_[False, same[1:]]
        if n and same[0] and self.run_max is not None:
            prev_max[0] = self.run_max
            has_prev[0] = True
        local_break = ~has_prev | ((prev_max != OPEN) & (starts > prev_max + self.tol) & has_prev)
        idxs = self.idx + np.cumsum(local_break)

        # Rows of the range's first key: before the first new segment of the range.
        if self.in_first:
            first_rows = np.cumsum(~same) == (0 if self.key is not _UNSET else 1)
        else:
            first_rows = np.zeros(n, dtype=bool)
        carried = np.zeros(n, dtype=bool)
        if first_rows.any():
            inner_breaks = first_rows & local_break & has_prev
            if inner_breaks.any():
                self.first_last_break_start = int(starts[inner_breaks][-1])
            if not self.carry_done and self.carry[0] == self.first_key:
                c_max = self.carry[1]
                surv = first_rows & local_break & (c_max != OPEN) & (starts > (c_max + self.tol if c_max != OPEN else 0))
                if surv.any():
                    cut = int(np.argmax(surv))
                    carried[:cut] = first_rows[:cut]
                    self.carry_done = True
                else:
                    carried = first_rows.copy()
            elif not self.carry_done:
                self.carry_done = True
        if not first_rows.all():
            self.in_first = False
            self.carry_done = True

        self.key = _key_text(keys, n - 1)
        self.idx = int(idxs[-1])
        self.run_max = int(cm[-1])
        return idxs, carried


def _summarise(key: str, start: str, end: str, tol: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        scan = _RangeScan(tol, None)
        last_key = _UNSET
        for b in batches:
            if b.num_rows == 0:
                continue
            scan.step(b.column(key), _micros(b.column(start)), _micros(b.column(end)))
            last_key = scan.key
        if last_key is _UNSET:
            return
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "part": part,
                    "first_key": scan.first_key,
                    "last_key": last_key,
                    "first_start": scan.first_start,
                    "first_last_break_start": scan.first_last_break_start,
                    "last_max_end": scan.run_max,
                    "last_idx": scan.idx,
                }
            ],
            schema=pa.schema(
                [
                    ("part", pa.int32()),
                    ("first_key", pa.string()),
                    ("last_key", pa.string()),
                    ("first_start", pa.int64()),
                    ("first_last_break_start", pa.int64()),
                    ("last_max_end", pa.int64()),
                    ("last_idx", pa.int64()),
                ]
            ),
        )

    return run


def _carries(summaries: list[dict], tol: int) -> dict[int, tuple]:
    """Per range: the (key, latest end, island part, island idx) carried into it."""
    out: dict[int, tuple] = {}
    carry = None
    for s in sorted(summaries, key=lambda r: r["part"]):
        part = s["part"]
        c_in = carry if carry is not None and carry[0] == s["first_key"] else None
        if c_in is not None:
            out[part] = c_in
        single = s["first_key"] == s["last_key"]
        if not single:
            carry = (s["last_key"], s["last_max_end"], part, s["last_idx"])
            continue
        if c_in is None:
            carry = (s["last_key"], s["last_max_end"], part, s["last_idx"])
            continue
        c_max = c_in[1]
        survives = c_max != OPEN and (
            s["first_start"] > c_max + tol
            or (s["first_last_break_start"] is not None and s["first_last_break_start"] > c_max + tol)
        )
        new_max = OPEN if OPEN in (c_max, s["last_max_end"]) else max(c_max, s["last_max_end"])
        island = (part, s["last_idx"]) if survives else (c_in[2], c_in[3])
        carry = (s["last_key"], new_max, island[0], island[1])
    return out


def _label(key: str, start: str, end: str, tol: int, carries: dict[int, tuple]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        carry = carries.get(part)
        scan = _RangeScan(tol, carry)
        for b in batches:
            if b.num_rows == 0:
                continue
            idxs, carried = scan.step(b.column(key), _micros(b.column(start)), _micros(b.column(end)))
            island_part = np.where(carried, carry[2] if carry else part, part).astype(np.int32)
            island_idx = np.where(carried, carry[3] if carry else 0, idxs).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                list(b.columns) + [pa.array(island_part), pa.array(island_idx)],
                names=list(b.schema.names) + ["_island_part", "_island_idx"],
            )

    return run


def label_islands(df: DataFrame, key: str, start: str, end: str, tolerance: dt.timedelta) -> DataFrame:
    """``df`` (rows with non-null key and start) plus an island id (``_island_part``, ``_island_idx``)."""
    tol = int(tolerance / dt.timedelta(microseconds=1))
    order = [F.col(key).asc_nulls_first(), F.col(start).asc()]
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    summaries = ranged.mapInArrow(_summarise(key, start, end, tol), _SUMMARY).collect()
    carries = _carries([r.asDict() for r in summaries], tol)
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("_island_part", T.IntegerType()), T.StructField("_island_idx", T.LongType())]
    )
    return ranged.mapInArrow(_label(key, start, end, tol, carries), schema)
