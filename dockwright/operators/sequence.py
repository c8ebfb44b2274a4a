"""Following-row lookups that stay balanced when one key holds most rows.

``LEAD(value) OVER (PARTITION BY keys ORDER BY order)`` puts every row of a
key in one task.  When a single key (or the null key) carries a large share
of a table, that task becomes the whole job.  ``with_next_value`` computes
the same column without that limit:

1. ``repartitionByRange`` on (keys, order) splits the table into balanced,
   globally ordered ranges; a hot key is spread over several ranges.
2. Within each range the rows are sorted and a vectorised Arrow pass takes
   each row's successor when it has the same key.  The last row of each range
   is marked as a tail and the first as a head.
3. The heads form a table with one row per range (bounded by the number of
   partitions, not by the data), which is broadcast to give every tail the
   head of the next non-empty range.

The partitioned result is checkpointed to the shared checkpoint folder, so
the range shuffle runs once and the lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwright.session import cut_lineage

_PART = "__range_part"
_HEAD = "__range_head"
_TAIL = "__range_tail"


def _same_keys(cols_a: Sequence[pa.Array], cols_b: Sequence[pa.Array]) -> pa.Array:
    """Element-wise null-safe equality of several key columns."""
    same = None
    for a, b in zip(cols_a, cols_b):
        eq = pc.fill_null(pc.equal(a, b), False)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b))
        col_same = pc.or_(eq, both_null)
        same = col_same if same is None else pc.and_(same, col_same)
    return same


def _shift_within_range(key_names: Sequence[str], value_name: str):
    """Arrow function computing each row's successor value inside one sorted range."""

    def emit(batch: pa.RecordBatch, nxt: pa.Array, head: bool, tail: bool, part: int) -> pa.RecordBatch:
        n = batch.num_rows
        heads = [False] * n
        if head and n:
            heads[0] = True
        tails = [False] * n
        if tail and n:
            tails[-1] = True
        arrays = list(batch.columns) + [
            nxt,
            pa.array([part] * n, pa.int32()),
            pa.array(heads, pa.bool_()),
            pa.array(tails, pa.bool_()),
        ]
        names = list(batch.schema.names) + ["__next", _PART, _HEAD, _TAIL]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches):
        part = TaskContext.get().partitionId()
        pending = None  # last row of the previous batch, waiting for its successor
        first = True
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if pending is not None:
                batch = pa.Table.from_batches([pending, batch]).combine_chunks().to_batches()[0]
            n = batch.num_rows
            keys = [batch.column(k) for k in key_names]
            value = batch.column(value_name)
            same = _same_keys([k.slice(0, n - 1) for k in keys], [k.slice(1) for k in keys])
            if same is None:
                same = pa.array([True] * (n - 1), pa.bool_())
            nxt = pc.if_else(same, value.slice(1), pa.nulls(n - 1, value.type))
            if n > 1:
                yield emit(batch.slice(0, n - 1), nxt, first, False, part)
                first = False
            pending = batch.slice(n - 1)
        if pending is not None:
            yield emit(pending, pa.nulls(1, pending.column(value_name).type), first, True, part)

    return run


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row in (keys, order) order within the same key.

    Ordering is ascending with nulls first on every column; null keys form
    one group.  The last row of each key gets null.  Rows tied on all order
    columns are interchangeable: the multiset of results does not depend on
    how ties are broken.
    """
    keys, order = list(keys), list(order)
    sort_cols: list[Column] = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    value_type = df.schema[value].dataType
    out_schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("__next", value_type, True),
            T.StructField(_PART, T.IntegerType(), False),
            T.StructField(_HEAD, T.BooleanType(), False),
            T.StructField(_TAIL, T.BooleanType(), False),
        ]
    )
    shifted = ranged.mapInArrow(_shift_within_range(keys, value), out_schema)
    shifted = cut_lineage(shifted)

    head_keys = [f"__head_key_{i}" for i in range(len(keys))]
    heads = shifted.where(F.col(_HEAD)).select(
        F.col(_PART), *[F.col(k).alias(h) for k, h in zip(keys, head_keys)], F.col(value).alias("__head_value")
    )
    # One row per non-empty range: the head of the range that follows it.
    following = Window.orderBy(_PART)
    bridge = heads.select(
        F.col(_PART),
        *[F.lead(h).over(following).alias(h) for h in head_keys],
        F.lead("__head_value").over(following).alias("__head_value"),
        F.lead(_PART).over(following).alias("__next_part"),
    ).where(F.col("__next_part").isNotNull())

    joined = shifted.join(F.broadcast(bridge), _PART, "left")
    same_key = None
    for k, h in zip(keys, head_keys):
        c = F.col(k).eqNullSafe(F.col(h))
        same_key = c if same_key is None else same_key & c
    fixed = F.when(F.col(_TAIL) & same_key, F.col("__head_value")).otherwise(F.col("__next"))
    return joined.select(*[F.col(c) for c in df.columns], fixed.alias(out))

