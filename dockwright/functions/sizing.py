"""Size-checked broadcast joins.

A join side is broadcast only after its row count has been measured and
found under a limit; beyond the limit the join is left to Spark's
sort-merge join (with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default cap on rows of a broadcast side (catalogue-sized tables).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
