"""A Merkle tree over a table of documents: digests, roots, and a proof for every row.

Rows are the leaves, ordered by id inside their group (such as their source).
Every 16 neighbours become one parent, up to one root a group, and the groups'
roots likewise become the root of the table.  A row's proof is the digests beside
its way to the root: whoever holds the root can tell by them whether a row is
the one that was recorded.

The tree is walked by time-forward processing.  Nodes are labelled by level and
place and visited in the order of their labels.  On the way up a node sends its
digest to its parent's label; on the way back, in reverse order, it sends each
child the proof from there on.  The messages wait in a priority queue by label.
Its outer part is Spark's sorted shuffle, which spills to disk and hands each
task whole blocks of three levels (4,096 nodes at most); inside a block it is a
heap.  A group of any size is thus spread over many tasks, and a tree of a
billion rows takes three shuffles each way.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwright.session import cut_lineage

FAN = 16
#: Levels that one block holds, and its number of nodes at the lowest.
BLOCK_LEVELS = 3
BLOCK = FAN**BLOCK_LEVELS


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of some columns: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(size: int) -> int:
    """Levels above the nodes of a block, in a tree with ``size`` such nodes."""
    return next(level for level in range(BLOCK_LEVELS + 1) if FAN**level >= min(size, BLOCK))


def received(digests: Sequence[str], levels: int) -> dict[tuple[int, int], list[str]]:
    """What each inner node of a block gets from its children, by ``(level, place)`` in that order."""
    queue = [(1, at // FAN, at, digest) for at, digest in enumerate(digests)] if levels else []
    inbox: dict[tuple[int, int], list[str]] = {}
    while queue:
        level, place, _, digest = heapq.heappop(queue)
        inbox.setdefault((level, place), []).append(digest)
        complete = not queue or queue[0][:2] != (level, place)
        if complete and level < levels:
            heapq.heappush(queue, (level + 1, place // FAN, place, digest_of(inbox[level, place])))
    return inbox


def ways_up(digests: Sequence[str], levels: int, above: list[str]) -> list[list[str]]:
    """For each lowest node of a block: the digests left of it, right of it, then the same of its parent, and so on.

    ``above`` is that list for the block's own root.
    """
    ways = {(levels, 0): above}
    for (level, place), children in reversed(received(digests, levels).items()):
        way = ways.pop((level, place))
        for slot in range(len(children)):
            beside = ["".join(children[:slot]), "".join(children[slot + 1 :])]
            ways[level - 1, place * FAN + slot] = beside + way
    return [ways[0, at] for at in range(len(digests))]


def fold(digest: str, way: Sequence[str]) -> str:
    """The root that follows from a leaf's digest and the digests beside its way up."""
    for left, right in zip(way[::2], way[1::2]):
        digest = digest_of([left, digest, right])
    return digest


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``at``, their place inside ``tree`` from 0, and ``size``, the tree's number of nodes."""
    keys = ["tree", *order]
    # Ranges split a large tree over many tasks; a row's number holds the number of its range.
    ranges = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = cut_lineage(ranges.withColumn("row", F.monotonically_increasing_id())).withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    at = (F.col("row") + F.col("shift")).alias("at")
    return rows.join(parts, ["tree", "part"]).select(*nodes.columns, at, "size")


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))


def _climb(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    size = nodes["size"][0].as_py()
    levels, digests = _levels(size), nodes["digest"].to_pylist()
    root = digest_of(received(digests, levels)[levels, 0]) if levels else digests[0]
    return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "size": [-(-size // BLOCK)], "digest": [root]})


def _steps(leaves: DataFrame) -> list[DataFrame]:
    """The leaves of all trees, the roots of their blocks, the roots of those, and at last one root a tree."""
    steps, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(steps) == 1:
        blocks = _by_block(steps[-1].select("tree", "at", "size", "digest"))
        steps.append(cut_lineage(blocks.applyInArrow(_climb, "tree string, at bigint, size bigint, digest string")))
        largest = -(-largest // BLOCK)
    return steps


def _descend(finish: Callable[[pa.Table, list[list[str]]], pa.Table]):
    """Hand each node of a block its way up; ``finish`` makes the block's rows of it."""

    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        levels = _levels(nodes["size"][0].as_py())
        ways = ways_up(nodes["digest"].to_pylist(), levels, above["way"][0].as_py())
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
        return finish(nodes, ways)

    return run


def _pass_on(nodes: pa.Table, ways: list[list[str]]) -> pa.Table:
    return nodes.select(["tree", "at", "subroot", "root"]).append_column("way", pa.array(ways, pa.list_(pa.string())))


def _deliver(steps: list[DataFrame], messages: DataFrame, finish: Callable, schema: str) -> DataFrame:
    """Send ``messages`` for the trees' roots down to the leaves, and return what ``finish`` makes there."""

    def down(step: DataFrame, finish: Callable, schema: str) -> DataFrame:
        above = messages.groupBy("tree", F.col("at").alias("block"))
        return _by_block(step).cogroup(above).applyInArrow(_descend(finish), schema)

    for step in reversed(steps[1:-1]):
        messages = down(step, _pass_on, "tree string, at bigint, subroot string, root string, way array<string>")
    return down(steps[0], finish, schema)


def _subroot_messages(nodes: pa.Table, ways: list[list[str]]) -> pa.Table:
    return pa.table(
        {
            "tree": nodes["name"],
            "at": pa.array([0] * len(nodes), pa.int64()),
            "subroot": nodes["digest"],
            "root": nodes["root"],
            "way": pa.array(ways, pa.list_(pa.string())),
        }
    )


def _leaf_rows(keep_proofs: bool):
    def finish(nodes: pa.Table, ways: list[list[str]]) -> pa.Table:
        shown = pc.coalesce(nodes["presented"], nodes["digest"]).to_pylist()
        columns = {
            "id": nodes["id"],
            "leaf": nodes["digest"],
            "subroot": nodes["subroot"],
            "root": nodes["root"],
            "proof_sha256": pa.array([digest_of(way) for way in ways], pa.string()),
            "folded_root": pa.array(map(fold, shown, ways), pa.string()),
        }
        if keep_proofs:
            columns["proof"] = pa.array(ways, pa.list_(pa.string()))
        return pa.table(columns)

    return finish


def manifest(
    docs: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    presented: Column | None = None,
    keep_proofs: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``columns`` are what a leaf's digest covers.  ``presented`` is the digest of
    the row that somebody shows as the recorded one, null for the leaf itself;
    folding it with the proof gives ``folded_root``, and ``verified`` tells
    whether that is the root.  ``keep_proofs`` adds ``proof``, the digests left
    and right of the way up, level by level.

    Rows without a group form a group of their own, before all others; rows
    without an id come first in their group, and rows with equal ids are ordered
    by their digests.  An empty table gives no rows.  Other columns are ignored.
    """
    leaf = row_digest([F.col(f"`{c}`") for c in columns])
    leaves = docs.select(
        # Tree names are never null and sort like the groups, the null group first.
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        F.col(f"`{id_col}`").alias("id"),
        leaf.alias("digest"),
        (F.lit(None).cast("string") if presented is None else presented).alias("presented"),
    )
    # Digests are made once: the ranges of the next step are found by a sample of them.
    steps = _steps(cut_lineage(_placed(cut_lineage(leaves), ["id", "digest"])))
    message = "tree string, at bigint, subroot string, root string, way array<string>"
    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _steps(_placed(groups, ["name"]))
    top = upper[-1].select(
        "tree", "at", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
        F.array().cast("array<string>").alias("way"),
    )
    messages = cut_lineage(_deliver(upper, top, _subroot_messages, message))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    rows = _deliver(steps, messages, _leaf_rows(keep_proofs), schema + (", proof array<string>" if keep_proofs else ""))
    return rows.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))
