"""Near-duplicate documents by weighted MinHash with thrown darts.

A document is the multiset of its five-word runs; two documents are near
duplicates when the weighted Jaccard similarity of these multisets is at least
0.8.  Near duplicates of near duplicates fall into one class.

Signatures are drawn by dart throwing.  Each element (a hashed run of words)
owns a fixed random stream of darts over the plane of weight and rank, every
dart aimed at one signature coordinate.  A document receives the darts that lie
below its weights, and each coordinate keeps the one of the lowest rank.  Two
documents keep the same dart with a probability equal to their similarity.
Only darts under a rank limit are drawn; the limit follows from the document's
total weight so that about ``t * (ln t + 3)`` darts fall whatever its length,
and a document with an empty coordinate draws again under twice the limit.

Signatures are cut into bands, and documents that share a band form a bucket.
Inside a bucket every pair is compared by the share of equal coordinates, as
whole arrays and in blocks of bounded size.  That share only decides clear cases.
Members with an unclear pair that could still join two parts of their bucket are
compared once more, by the exact similarity of their whole texts; no other text
is moved.  Only links that join two parts of a group leave a task, so a thousand
near copies give a thousand rows.  All links are merged into classes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.functions.sizing import broadcast_if_small
from dockwright.operators.graph import connected_components
from dockwright.session import cut_lineage

RUN_WORDS = 5
SIMILARITY = 0.8
#: Coordinates of a signature; the first ``BANDS * ROWS`` also make up the bands.
SIZE = 128
#: Equal coordinates from which a pair is surely similar, and below which surely not: at a similarity
#: of 0.8 either limit is crossed about once in a million pairs.
SURE, POSSIBLE = 122, 80
BANDS = 16
ROWS = 5
#: Members of a bucket that are compared with each other, or with as many others, at a time.
BLOCK = 2_000
WORD_CACHE = 500_000
CHUNK_CHARS = 4_000_000
#: Texts to compare exactly that are looked up by broadcast; more are looked up by a shuffle.
BROADCAST_NODES = 500_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_WORD = re.compile(r"\w+")


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that nearby inputs give unrelated outputs."""
    x = x + _GOLDEN
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hash of each word, remembered while the vocabulary stays small."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def elements(texts: list[str | None], hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hashed five-word run and its number of occurrences, sorted, for all texts.

    Case and punctuation are ignored.  A text of fewer words is one run, filled
    up with empty words, so texts without any word are equal to each other.
    At most 65,536 texts are taken at a time.
    """
    words = [_WORD.findall((text or "").lower()) for text in texts]
    words = [w if len(w) >= RUN_WORDS else w + [""] * (RUN_WORDS - len(w)) for w in words]
    sizes = np.fromiter(map(len, words), np.int64, count=len(words))
    word = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, count=sizes.sum())
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), sizes)
    n = len(word) - RUN_WORDS + 1
    runs = word[:n].copy()
    for i in range(1, RUN_WORDS):
        runs = runs * _GOLDEN + word[i : i + n]
    inside = owner[:n] == owner[RUN_WORDS - 1 :]
    both = np.sort((owner[:n][inside] << np.uint64(48)) | (_mix(runs[inside]) >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    counts = np.diff(np.append(first, len(both)))
    return (both[first] >> np.uint64(48)).astype(np.int64), both[first] & np.uint64(0xFFFFFFFFFFFF), counts


def signatures(owner: np.ndarray, ids: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The lowest dart of each of ``size`` coordinates, a row for each owner 0, 1, ...

    Weights are covered by cells of width 1, 2, 4, ..., each with its own
    stream of darts, so a frequent element costs a few cells rather than one
    draw per occurrence.
    """
    limits = size * (np.log(size) + 3.0) / np.bincount(owner, weights)
    lowest = np.full(len(limits) * size, _EMPTY)
    parts, floor = [], 0
    for level in range(int(weights.max()).bit_length()):
        reach = weights > floor
        width = np.full(reach.sum(), float(1 << level))
        parts.append((owner[reach], _mix(ids[reach] ^ np.uint64(level << 48)), width, (weights[reach] - floor) / width))
        floor += 1 << level
    cells = [np.concatenate(part) for part in zip(*parts, strict=True)]
    while len(cells[0]):
        row, stream, width, top = cells
        rank = np.zeros(len(row))
        while len(row):
            stream = _mix(stream)
            rank = rank - np.log(((stream >> np.uint64(11)) + 0.5) / 2.0**53) / width
            live = rank <= limits[row]
            row, stream, width, top, rank = row[live], stream[live], width[live], top[live], rank[live]
            dart = _mix(stream ^ _GOLDEN)
            hit = (dart & _LOW) / 2.0**32 < top
            dart = _mix(dart[hit])
            order = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            at = row[hit] * size + ((dart & _LOW) % np.uint64(size)).astype(np.int64)
            np.minimum.at(lowest, at, order | (dart >> np.uint64(32)))
        short = lowest.reshape(-1, size).max(axis=1) == _EMPTY
        limits = limits * 2
        cells = [part[short[cells[0]]] for part in cells]
    return lowest.reshape(-1, size)


def _chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts, about ``CHUNK_CHARS`` together, so that work arrays stay small."""
    chunk, held = [], 0
    for text in texts:
        chunk.append(text)
        held += len(text or "")
        if held >= CHUNK_CHARS or len(chunk) == 10_000:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band keys and coordinates, folded to 32 bits, of each text."""
    hashes = _WordHashes()
    for batch in batches:
        keys, folded = [np.empty(0, np.uint64)], []
        for chunk in _chunks(batch.column("text").to_pylist()):
            lowest = signatures(*elements(chunk, hashes), SIZE)
            bands = lowest[:, : BANDS * ROWS].reshape(len(chunk), BANDS, ROWS)
            key = np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                key = _mix(key) ^ bands[:, :, row]
            keys.append(_mix(key).ravel())
            folded += [row.tobytes() for row in _mix(lowest).astype(np.uint32)]
        offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS)
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).view(np.int64)))
        columns = [batch.column("id"), batch.column("node"), lists, pa.array(folded, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "node", "keys", "signature"])


def similarity(a: str | None, b: str | None, hashes: dict[str, int] | None = None) -> float:
    """Weighted Jaccard similarity of the five-word runs of two texts."""
    owner, ids, counts = elements([a, b], _WordHashes() if hashes is None else hashes)
    split = np.searchsorted(owner, 1)
    _, at_a, at_b = np.intersect1d(ids[:split], ids[split:], assume_unique=True, return_indices=True)
    common = np.minimum(counts[:split][at_a], counts[split:][at_b]).sum()
    return float(common / (counts.sum() - common))


def joining_links(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of similar items that suffice to join all that any pairs join.

    ``alike`` tells which of some items are similar to one.  The first item of a
    pair has been reached by an earlier pair, or begins a part.
    """
    left = np.arange(count)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = alike(at, left)
            yield from ((int(at), int(other)) for other in left[hit])
            queue += left[hit].tolist()
            left = left[~hit]


def compare_signatures(rows: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Joining links between surely similar signatures, and the rows that some unclear pair could join to another part."""

    def equal(at: int, others: np.ndarray | slice) -> np.ndarray:
        return np.count_nonzero(rows[others] == rows[at], axis=1)

    links = list(joining_links(len(rows), lambda at, others: equal(at, others) >= SURE))
    part, unclear = np.arange(len(rows)), np.zeros(len(rows), bool)
    for a, b in links:
        part[b] = part[a]
    for at in range(len(rows) - 1):
        open_pairs = (equal(at, slice(at + 1, None)) >= POSSIBLE) & (part[at + 1 :] != part[at])
        unclear[at + 1 :] |= open_pairs
        unclear[at] |= open_pairs.any()
    return links, np.flatnonzero(unclear)


def compare_texts(texts: list[str | None], hashes: dict[str, int]) -> list[tuple[int, int]]:
    """Joining links between texts by their exact similarity."""
    parts, done = [], 0
    for chunk in _chunks(texts):
        owner, ids, counts = elements(chunk, hashes)
        parts.append((owner + done, ids, counts))
        done += len(chunk)
    owner, ids, counts = (np.concatenate(part) for part in zip(*parts, strict=True))
    totals = np.bincount(owner, counts)
    # Runs of words that only one text has are never common.
    _, ids, texts_with = np.unique(ids, return_inverse=True, return_counts=True)
    shared = texts_with[ids] > 1
    owner, ids, counts = owner[shared], ids[shared], counts[shared]
    starts, weights = np.searchsorted(owner, np.arange(len(texts) + 1)), np.zeros(len(texts_with), counts.dtype)

    def alike(at: int, others: np.ndarray) -> np.ndarray:
        own = slice(starts[at], starts[at + 1])
        weights[ids[own]] = counts[own]
        common = np.bincount(owner, np.minimum(weights[ids], counts), len(texts))[others]
        weights[ids[own]] = 0
        return common / (totals[at] + totals[others] - common) >= SIMILARITY

    return list(joining_links(len(texts), alike))


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list, list]]:
    """The last two columns of each run of rows with equal values in the first ``keys`` columns."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    for _, group in groupby(rows(), key=lambda row: row[:keys]):
        *_, nodes, values = zip(*group, strict=True)
        yield list(nodes), list(values)


def _link_by_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sure links ``(a, b)`` inside each group, and its members ``a`` to compare exactly, with a ``mates`` key."""
    for nodes, signed in _groups(batches, 3):
        links, unclear = compare_signatures(np.frombuffer(b"".join(signed), np.uint32).reshape(-1, SIZE))
        again = sorted(nodes[i] for i in unclear)
        # Equal sets of members, met in several buckets, have the same key and are compared once.
        mates = xxhash.xxh64_intdigest("".join(again)) >> 1
        a = pa.array([nodes[i] for i, _ in links] + again, pa.string())
        b = pa.array([nodes[i] for _, i in links] + [None] * len(again), pa.string())
        yield pa.RecordBatch.from_arrays([a, b, pa.array([None] * len(links) + [mates] * len(again), pa.int64())], ["a", "b", "mates"])


def _link_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` inside each group of rows with equal ``mates``."""
    hashes = _WordHashes()
    for nodes, texts in _groups(batches, 1):
        links = compare_texts(texts, hashes)
        yield pa.RecordBatch.from_arrays([pa.array([nodes[link[i]] for link in links], pa.string()) for i in (0, 1)], ["a", "b"])


def _links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the ``nodes`` that share a band and are similar; ``texts`` has each node's text."""
    buckets = nodes.select(F.explode("keys").alias("key"), "node")
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is cut into blocks, and each pair of blocks is a group of its own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", "key"), F.col("blocks")).cast("int")
    members = buckets.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
    spread = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = spread.select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    signed = groups.join(nodes.select("node", "signature"), "node").select("key", "low", "high", "node", "signature")
    place = ("key", "low", "high")
    dealt = signed.repartition(*place).sortWithinPartitions(*place)
    found = cut_lineage(dealt.mapInArrow(_link_by_signature, "a string, b string, mates bigint").distinct())
    sure, unclear = found.where("mates is null").select("a", "b"), found.where("mates is not null").select("mates", F.col("a").alias("node"))
    wanted = broadcast_if_small(unclear.select("node").distinct(), BROADCAST_NODES)
    looked_up = texts.select("node", "text").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    groups = unclear.join(looked_up, "node").select("mates", "node", "text").repartition("mates").sortWithinPartitions("mates")
    return sure.union(groups.mapInArrow(_link_by_text, "a string, b string")).distinct()


def _text_key(text_col: str) -> Column:
    return F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def _classes(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows ``(id, node)``, and per node ``(node, first_id, component)``; a node is a distinct text."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _text_key(text_col).alias("node"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(
        texts.mapInArrow(_sign, f"id {id_type}, node string, keys array<bigint>, signature binary")
    )
    nodes = signed.groupBy("node").agg(
        F.min("id").alias("first_id"), F.first("keys").alias("keys"), F.first("signature").alias("signature")
    )
    linked = connected_components(_links(nodes, texts))
    placed = nodes.select("node", "first_id").join(linked, "node", "left")
    return signed.select("id", "node"), placed.withColumn("component", F.coalesce("component", "node"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, class_id)`` per document; ``class_id`` is the smallest id in its class.

    Equal texts are one node of the search, so large groups of copies cost no
    comparisons.  A null text counts as an empty one, and all texts without a
    word form one class.  Rows with a null id take part; ``class_id`` is null
    where a whole class has no id.  Repeated rows are returned as often as
    given.  Other columns are ignored.
    """
    rows, placed = _classes(docs, id_col, text_col)
    named = placed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = placed.join(named, "component").select("node", "class_id")
    return rows.join(classes, "node").select(F.col("id").alias(id_col), "class_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each class of near duplicates, all columns kept.

    The row with the smallest id stays; rows without an id stay only where the
    whole class has none.
    """
    _, placed = _classes(docs, id_col, text_col)
    first = F.struct(F.col("first_id").isNull(), "first_id", "node")
    stay = placed.groupBy("component").agg(F.min(first).alias("_stay")).select(
        F.col("_stay.first_id").alias("stay_id"), F.col("_stay.node").alias("stay_key")
    )
    # Rows travel as one column, so that no column of theirs can clash with the names used here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row, F.col(id_col).alias("id"), _text_key(text_col).alias("key"))
    same = F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("key") == F.col("stay_key"))
    return keyed.join(stay, same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
