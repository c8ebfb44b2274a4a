"""Packing tokenised documents into training sequences of fixed length.

Documents are turned into token ids, each closed by an end token; a document
longer than a sequence is cut into full pieces, with the remainder first.
Pieces are dealt evenly over tasks of bounded size, and each task packs its own:
every piece first goes, longest first, into the sequence with the least room
that still takes it.  A local search then works on the sequences with room left.
It moves a piece, exchanges one piece for another, or one for two, whenever that
raises the sum of squared fills.  Full sequences get fuller and poor ones drain
until they are empty.  A task wastes less than a few sequences, out of tens of
thousands.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
PIECES_PER_TASK = 50_000
#: How the byte-level vocabulary splits a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
#: White space of this length is encoded by itself: the word pattern would run out of memory for it.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}+")


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str, word_pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a byte-level vocabulary, from a file with base64 bytes and a rank on each line."""
    with open(vocabulary, encoding="ascii") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding(
        "byte_level", pat_str=word_pattern, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)}
    )


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Token ids of a text of any length, without an end token."""
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
        # The last character of a run belongs to the word after it.
        end = run.end() - (run.end() < len(text))
        parts.append(load_encoding(vocabulary).encode_to_numpy(text[at : run.start()], allowed_special="all"))
        parts.append(load_encoding(vocabulary, r"\s+").encode_to_numpy(text[run.start() : end]))
        at = end
    parts.append(load_encoding(vocabulary).encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(parts)


def tokenized_pieces(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Rows ``(id, piece, start, length, ids)``; ``ids`` holds little-endian unsigned 32-bit token ids.

    ``vocabulary`` is the path of a rank file that every executor has.  A null or
    empty text is one piece holding the end token alone.  Null ids and repeated
    rows are cut like others; further columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, piece, start, length, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = encode(text.as_py() or "", vocabulary)
                tokens = np.append(tokens, END_TOKEN).astype("<u4")
                edges = [0, *range(len(tokens) % size or size, len(tokens) + 1, size)] if len(tokens) > size else [0, len(tokens)]
                for number, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    owner.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            columns = [batch.column("id").take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(cut, f"id {id_type}, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of the pieces in each sequence; longest first, into the least room that is enough."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need = lengths[i]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = size, len(bins)
            bins.append([i])
        if room > need:
            with_room[room - need].append(at)
            rooms |= 1 << (room - need)
    return bins


class _Search:
    """Local search over the sequences that have room left."""

    def __init__(self, bins: list[list[int]], lengths: list[int], size: int):
        self.bins, self.lengths, self.size = bins, lengths, size
        self.fill = [sum(lengths[i] for i in b) for b in bins]
        self.offers: dict[int, set[tuple[int, tuple[int, ...]]]] = defaultdict(set)
        self.sums = 0  # bit n is set while a piece, or two of one sequence, of n tokens are on offer
        for at in range(len(bins)):
            if self.fill[at] < size:
                self._offer(at, True)

    def _offer(self, at: int, add: bool) -> None:
        """Put the pieces and pairs of a sequence on offer, or take them back."""
        by_length = {self.lengths[i]: i for i in self.bins[at]}
        single = sorted(by_length.items())
        groups = [(n, (i,)) for n, i in single]
        groups += [(n + m, (i, j)) for k, (n, i) in enumerate(single) for m, j in single[k + 1 :]]
        for total, group in groups:
            if add:
                self.offers[total].add((at, group))
                self.sums |= 1 << total
            else:
                self.offers[total].discard((at, group))
                if not self.offers[total]:
                    self.sums &= ~(1 << total)

    def _exchange(self, at: int) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
        """The other sequence, what it gives and what it gets, for the largest gain of ``at``."""
        room, best = self.size - self.fill[at], (0, None)
        for given, piece in {0: (), **{self.lengths[i]: (i,) for i in self.bins[at]}}.items():
            reach = self.sums & ((1 << (given + room + 1)) - 1)
            while (total := reach.bit_length() - 1) - given > best[0]:
                fuller = self.fill[at] + total - given
                partner = next(((o, g) for o, g in self.offers[total] if o != at and self.fill[o] < fuller), None)
                if partner:
                    best = (total - given, (partner[0], partner[1], piece))
                    break
                reach ^= 1 << total
            if best[0] == room:
                break
        return best[1]

    def run(self) -> list[list[int]]:
        """Sequences after exchanges until none raises the sum of squared fills."""
        queue = sorted((at for at, f in enumerate(self.fill) if f < self.size), key=self.fill.__getitem__)
        while queue:
            at = queue.pop()
            while 0 < self.fill[at] < self.size and (found := self._exchange(at)):
                other, taken, given = found
                for b in (at, other):
                    self._offer(b, False)
                self.bins[at] = [i for i in self.bins[at] if i not in given] + list(taken)
                self.bins[other] = [i for i in self.bins[other] if i not in taken] + list(given)
                for b in (at, other):
                    self.fill[b] = sum(self.lengths[i] for i in self.bins[b])
                    if self.fill[b] < self.size:
                        self._offer(b, True)
        return [b for b in self.bins if b]


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Indexes of the pieces in each sequence; every length is 1 to ``size``."""
    return _Search(best_fit(lengths, size), lengths, size).run()


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Needs a column ``length`` of 1 to ``size``; all other columns are carried
    along.  ``pieces`` is read twice and must give the same rows each time.
    """
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(kept).schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_pylist()
        first = TaskContext.get().partitionId() << 32
        order, sequence, offset = [], [], []
        for number, members in enumerate(pack_lengths(lengths, size)):
            at = 0
            for i in members:
                order.append(i)
                sequence.append(first + number)
                offset.append(at)
                at += lengths[i]
        packed = table.take(pa.array(order)).append_column("sequence_id", pa.array(sequence, pa.int64()))
        yield from packed.append_column("offset", pa.array(offset, pa.int64())).to_batches()

    return pieces.select(kept).repartition(tasks).mapInArrow(pack, f"{schema}, sequence_id bigint, offset bigint")
