"""Connected components, and the station graph they are reported for.

Stations are nodes; every trip between two different stations is an
undirected edge.  The component of a node is the smallest node id reachable
from it.

Components are found by rewriting the edge list until it is a set of stars.
One round has two steps.  First every node hands its larger neighbours to the
smallest node it knows; then it hands its smaller neighbours, and itself, to
that node.  Both steps keep the components as they are and never add edges,
and the depth of the graph shrinks by a factor each round, so a path of any
order finishes after about logarithmically many rounds.  Each round is two
aggregations joined back to the edges; its result is stored in the
shared folder, so a lost executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.session import store


def trip_edges(trips: DataFrame, src: str = "start_station_id", dst: str = "end_station_id") -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b`` between different non-null stations."""
    e = trips.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    return e.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    ).distinct()


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    """Link each neighbour above a node to the smallest node that the node knows."""
    both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("lo"))
    return (
        both.join(least, "node")
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("hi"), "lo")
        .distinct()
    )


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    """Link each node, and its neighbours below it, to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("least")).select("lo", "least")
    return moved.union(least).toDF("hi", "lo").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list ``(a, b)``.

    ``component`` is the smallest node id connected to the node.  Edges from a
    node to itself and edges with a null end are ignored; repeated edges count
    once.
    """
    stars = store(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct(),
        "edges",
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen:
            break
        seen = state
        stars = store(_hand_over_smaller(_hand_over_larger(stars)), "edges")
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def station_components(trips: DataFrame) -> DataFrame:
    """Per station on at least one trip edge: the smallest station id in its component."""
    comps = connected_components(trip_edges(trips))
    return comps.select(F.col("node").alias("station_id"), "component")
