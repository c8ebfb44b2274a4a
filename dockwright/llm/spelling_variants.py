"""Words of a corpus grouped with their spelling variants.

Two words are near when one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is at least
twice as frequent; following forms leads to the word's root.

Near words are found by their neighbourhoods.  Every word's edits are generated
and looked up in Bloom filters of the vocabulary, one for each word length,
which every task holds.  Only edits that a filter knows are written out as text
and joined with the vocabulary, which removes the false ones.  Of two near words
one alone generates the other: the longer one by a deletion, or, of two equally
long ones, the one whose differing letter comes first by a replacement.

Filters are blocked: a word sets a few bits of one 64-bit block.  A word's hash is
the exclusive or of one hash for each place and letter, so an edit's hash
follows from the word's in one step, without building the edited text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwright.session import cut_lineage

#: Distinct words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 500_000
BITS_PER_WORD = 32
BITS_SET = 5
#: Blocks of all filters together take 32 MB at most.  With more than 8 million words, more edits pass the
#: filters in vain, and the join removes them.
MAX_BLOCKS = 1 << 22
#: Words of this length or more share a filter.
LAST_LENGTH = 64
#: Letters, and edits of one place, that a task holds at once.
HELD_AT_ONCE = 1 << 18
#: More than most alphabets have.
LETTERS = 128


def count_words(
    docs: DataFrame,
    pattern: str,
    respelt: Callable[[str, set[str]], dict[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts.

    Words are what ``pattern`` matches after the letters A to Z are lower-cased.
    ``respelt`` takes a document's id as text and its words, and names those to
    count under another spelling, or under an empty one for not at all.  Null
    texts have no words.
    """
    words = re.compile(pattern)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            batch = pa.RecordBatch.from_arrays(columns, ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                # Lower case of bytes changes A to Z alone.
                found = words.findall(text.encode().lower().decode())
                counts.update(found)
                for word, other in respelt(doc, set(found)).items() if respelt else ():
                    n = found.count(word)
                    counts[word] -= n
                    counts[other] += n
                if len(counts) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    texts = docs.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc"), F.col(text_col).cast("string").alias("text")
    )
    parts = texts.where("text is not null").mapInArrow(count, "word string, n bigint")
    return parts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _letter_hashes(places: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
    return _mixed((np.asarray(places, np.uint64) << np.uint64(21) | codes.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15))


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of equally long words, given as rows of code points."""
    return np.bitwise_xor.reduce(_letter_hashes(np.arange(codes.shape[1]), codes), axis=1)


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros_like(hashes)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


@dataclass(frozen=True)
class WordFilters:
    """For each word length, the blocks of its Bloom filter; and the letters that words have, in order."""

    by_length: dict[int, np.ndarray]
    letters: np.ndarray

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        blocks = self.by_length.get(min(length, LAST_LENGTH))
        if blocks is None:
            return np.zeros(hashes.shape, bool)
        at, bits = _block_and_bits(hashes, len(blocks))
        return blocks[at] & bits == bits


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places in the list and code points of the words of each length, a bounded number at once."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, HELD_AT_ONCE // max(LETTERS, int(length)))
        for start in range(0, len(at), step):
            some = at[start : start + step]
            codes = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32)
            yield int(length), some, codes.reshape(len(some), length)


def build_filters(words: DataFrame) -> WordFilters:
    """Bloom filters of the words in column ``word``, made by tasks and joined by block."""
    length = F.least(F.length("word"), F.lit(LAST_LENGTH))
    counts = {r["length"]: r["n"] for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    share = min(1.0, MAX_BLOCKS / max(1, sum(counts.values()) * BITS_PER_WORD / 64))
    blocks = {length: max(1, int(n * share * BITS_PER_WORD / 64)) for length, n in counts.items()}

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, codes in _by_length(batch["word"].to_pylist()):
                shard = min(length, LAST_LENGTH)
                at, bits = _block_and_bits(word_hashes(codes), blocks[shard])
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array(np.full(len(at), shard, np.int32)), "block": at, "bits": bits.view(np.int64)}
                )

    parts = words.select("word").mapInArrow(set_bits, "shard int, block bigint, bits bigint")
    # One row a block, so at most MAX_BLOCKS and one for each length.
    filled = parts.groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {shard: np.zeros(n, np.uint64) for shard, n in blocks.items()}
    for shard, rows in filled.groupby("shard"):
        filters[shard][rows["block"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    return WordFilters(filters, np.array(sorted(ord(r["letter"]) for r in letters.collect() if r["letter"]), np.uint32))


def known_edits(codes: np.ndarray, filters: WordFilters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``codes``, equally long words, with an edit that a filter knows, and the edits' code points."""
    length = codes.shape[1]
    hashes = _letter_hashes(np.arange(length), codes)
    before = np.bitwise_xor.accumulate(hashes, axis=1)
    whole = before[:, -1]
    # Letters after a deleted one move up by a place.
    moved = _letter_hashes(np.arange(length - 1), codes[:, 1:])
    after = np.zeros_like(whole)
    for place in reversed(range(length)):
        rest = after ^ before[:, place - 1] if place else after
        # Of equal letters side by side, only the first is deleted.
        fresh = codes[:, place] != codes[:, place - 1] if place else True
        hit = np.flatnonzero(filters.may_hold(length - 1, rest) & fresh)
        if len(hit):
            yield hit, np.delete(codes[hit], place, axis=1)
        if place:
            after = after ^ moved[:, place - 1]
    for place in range(length):
        others = (whole ^ hashes[:, place])[:, None] ^ _letter_hashes(place, filters.letters)
        hit, letter = np.nonzero(filters.may_hold(length, others) & (codes[:, place, None] < filters.letters))
        if len(hit):
            edited = codes[hit]
            edited[:, place] = filters.letters[letter]
            yield hit, edited


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two near words of ``words``, in both directions."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            for length, at, codes in _by_length(texts):
                for hit, edited in known_edits(codes, filters.value):
                    width = edited.shape[1]
                    joined = edited.tobytes().decode("utf-32-le")
                    edits = [joined[i : i + width] for i in range(0, len(joined), width)]
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at[hit])).columns, pa.array(edits)], ["word", "n", "edit"])

    edits = words.select("word", "n").mapInArrow(probe, "word string, n bigint, edit string")
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    ways = [
        F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
        for word, near, n in (("word", "edit", "edit_n"), ("edit", "word", "n"))
    ]
    return pairs.select(F.inline(F.array(*ways)))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of all words with a form, by following every pointer's pointer until none moves."""
    links = cut_lineage(forms)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(links.join(further, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``words`` (``word``, its frequency ``n``) with ``form``, ``root``, ``n_near`` and ``form_n``.

    ``n_near`` is the number of near words.  ``form`` is the one of greatest
    ``n``, of several the first by code points, and null unless that is at least
    twice the word's own; ``form_n`` is its frequency.  ``root`` is where forms
    lead, and the word itself where it has none.  Each word is expected once;
    an empty table gives no rows.
    """
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    placed = cut_lineage(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _with_roots(placed.where("form is not null").select("word", F.col("form").alias("root")))
    return placed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
