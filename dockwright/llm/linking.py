"""From shared bucket keys to classes of similar items.

Banded signatures put similar items into common buckets.  ``link`` finds the
classes that verified links between bucket mates form, without writing out all
pairs of a bucket:

1. Every member of a bucket is compared with one other, the bucket's leader.
   The links that hold give first classes.
2. Only members of different classes that no leader has linked are still open.
   They get a second signature, whose bands are far more selective, so that
   items which are merely related seldom meet again.  In those buckets, members
   are compared with a leader once more, and then members of different classes
   with each other.

A bucket of a thousand copies costs a thousand comparisons, and a bucket of a
thousand related but different items costs little more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.operators.graph import connected_components
from dockwright.session import store

Verify = Callable[[DataFrame], DataFrame]


def _members(buckets: DataFrame) -> DataFrame:
    """``(key, node, leader)`` of all buckets with several members; the greatest node leads."""
    # Dealt by key once, for both the leaders and the join with them.
    buckets = buckets.repartition("key")
    leaders = buckets.groupBy("key").agg(F.max("node").alias("leader"), F.count("*").alias("n"))
    # Few buckets are shared, so their leaders are hashed and the many other rows need no sorting.
    shared = leaders.where("n > 1").select("key", "leader").hint("shuffle_hash")
    return store(buckets.join(shared, "key").select("key", "node", "leader"), "members")


def _led(members: DataFrame) -> DataFrame:
    """Pairs of each member and its leader."""
    pairs = members.where(F.col("node") != F.col("leader"))
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, node, component)`` of members that their leader did not settle, where these are of several classes."""
    followers = members.where(F.col("node") != F.col("leader")).join(classes, "node", "left")
    placed = followers.select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(mixed.select("key"), "key")


def link(buckets: DataFrame, verify: Verify, sharper: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of every item with at least one verified link.

    ``buckets`` has distinct rows ``(key, node)``.  ``verify`` takes
    distinct pairs ``(a, b)`` and returns those that hold; the pairs of its first
    call name every item that shares a bucket.  ``sharper`` takes items (``node``)
    and returns their buckets by the more selective signature.
    """
    members = _members(buckets)
    links = store(verify(_led(members)), "links")
    classes = connected_components(links)
    unsettled = store(_open(members, classes).select("node").distinct(), "unsettled")
    if unsettled.isEmpty():
        return classes

    members = _members(sharper(unsettled))
    links = links.union(store(verify(_led(members)), "links"))
    classes = connected_components(links)
    rest = store(_open(members, classes), "rest")
    left, right = rest.alias("l"), rest.alias("r")
    apart = (F.col("l.key") == F.col("r.key")) & (F.col("l.component") < F.col("r.component"))
    pairs = left.join(right, apart).select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
    more = store(verify(pairs.distinct()), "links")
    return classes if more.isEmpty() else connected_components(links.union(more))
