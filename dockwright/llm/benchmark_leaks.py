"""Benchmark items that leaked into training documents, found by BM25.

Test items are cut into entries of bounded length and put into an inverted
index: for each word the entries that hold it, with the word's share of the
entry's own BM25 score.  Every training document is read in overlapping
passages; a passage is a query, and all entries that it scores at least half as
high as the entry itself are retrieved.

Retrieval follows block-max WAND: entries lie in blocks, and for each word the
index knows the largest share that it has in a block.  The sum of these shares
bounds what a passage can reach in a block; only the entries of blocks that can
reach the threshold are scored.

A retrieved item counts as leaked when both its question and its answer (its
last sentence) overlap the text around the passage in runs of three words.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ENTRY_WORDS = 48
#: A passage is two steps long and starts at each step.
STEP_WORDS = 32
THRESHOLD = 0.5
OVERLAP = 0.6
RUN_WORDS = 3
BLOCK_ENTRIES = 8
#: Items indexed at a time; a larger benchmark takes several passes over the documents.
ITEMS_PER_INDEX = 1_000
#: Bytes of texts, and steps of them, looked at together; a longer text is looked at alone.
BYTES_AT_ONCE = 2_000_000
STEPS_AT_ONCE = 2_000
K1, B = 1.2, 0.75

#: Marks that are no part of a word at its start or end.
PUNCTUATION = string.punctuation + "¿¡«»„“”‘’…–—"
_LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?:])\s+(\S.*)$")


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text: between white space, in lower case, without marks at either end."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    return pa.ListArray.from_arrays(words.offsets, pc.utf8_trim(words.values, PUNCTUATION))


def words_of(text: str) -> list[str]:
    """The words of one text; bare marks are left out."""
    return [word for word in split_words(pa.array([text], pa.string())).values.to_pylist() if word]


def _runs(words: list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _share(part: list[str], words: list[str]) -> float:
    """Share of the runs of ``part`` that ``words`` has too; 1 for an empty part."""
    size = min(RUN_WORDS, len(part))
    runs = _runs(part, size)
    return len(runs & _runs(words, size)) / len(runs) if part else 1.0


class ItemIndex:
    """Inverted index over benchmark items, with block maxima."""

    def __init__(self, items: list[tuple[object, str]]):
        self.parts, entries = {}, []
        for number, (item, text) in enumerate(items):
            split = _LAST_SENTENCE.match(text.strip())
            question, answer = split.groups() if split else (text, "")
            self.parts[number] = (item, words_of(question), words_of(answer))
            words = words_of(text)
            pieces = max(1, round(len(words) / ENTRY_WORDS))
            edges = [len(words) * i // pieces for i in range(pieces + 1)]
            entries += [(number, Counter(words[a:b])) for a, b in zip(edges, edges[1:], strict=False) if a < b]
        self.entry_item = [number for number, _ in entries]
        held = Counter(word for _, counts in entries for word in counts)
        mean = sum(c.total() for _, c in entries) / max(len(entries), 1)
        self.blocks = -(-len(entries) // BLOCK_ENTRIES)
        self.words = {word: i for i, word in enumerate(held)}
        self.word_array = pa.array(self.words, pa.string())
        self.postings: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in held]
        # The last row stands for words that no item has.
        self.block_max = np.zeros((len(held) + 1, self.blocks), np.float32)
        for entry, (_, counts) in enumerate(entries):
            norm, block = K1 * (1 - B + B * counts.total() / mean), entry // BLOCK_ENTRIES
            rarity = {w: math.log(1 + (len(entries) - held[w] + 0.5) / (held[w] + 0.5)) for w in counts}
            score = {w: rarity[w] * n * (K1 + 1) / (n + norm) for w, n in counts.items()}
            whole = sum(score.values())
            for word, part in score.items():
                at, share = self.words[word], part / whole
                self.postings[at][block].append((entry, share))
                self.block_max[at, block] = max(self.block_max[at, block], share)

    def score(self, words: set[int], blocks: list[int]) -> list[tuple[int, float]]:
        """Entries of some blocks that have at least the threshold's share of their own score in ``words``."""
        scores: dict[int, float] = defaultdict(float)
        for word in words:
            postings = self.postings[word]
            for block in blocks:
                for entry, share in postings.get(block, ()):
                    scores[entry] += share
        return [(entry, score) for entry, score in scores.items() if score >= THRESHOLD]


def _passages(index: ItemIndex, texts: pa.ListArray) -> Iterator[tuple[int, int, list[tuple[int, float]]]]:
    """Text number, first word, and entries retrieved, of every passage that retrieves any."""
    unknown = len(index.words)
    ids = pc.fill_null(pc.index_in(texts.flatten(), value_set=index.word_array), unknown).to_numpy().astype(np.int64)
    sizes = pc.list_value_length(texts).to_numpy()
    # Steps are numbered through all texts, with an empty one after each text.
    steps = -(-sizes // STEP_WORDS) + 1
    base, start = np.cumsum(steps) - steps, np.cumsum(sizes) - sizes
    known = np.flatnonzero(ids < unknown)
    if not len(known):
        return
    owner = np.repeat(np.arange(len(sizes)), sizes)[known]
    step = base[owner] + (known - start[owner]) // STEP_WORDS
    step, word = np.divmod(np.unique(step * unknown + ids[known]), unknown)
    first = np.flatnonzero(np.diff(step, prepend=-1))
    edges = np.append(first, len(step))
    reach = np.zeros((steps.sum() + 1, index.blocks), np.float32)
    for i in range(0, len(first), STEPS_AT_ONCE):
        part = first[i : i + STEPS_AT_ONCE]
        shares = index.block_max[word[part[0] : edges[min(i + STEPS_AT_ONCE, len(first))]]]
        reach[step[part]] = np.add.reduceat(shares, part - part[0], axis=0)
    live = reach[:-1] + reach[1:] >= THRESHOLD - 1e-4
    for at in np.flatnonzero(live.any(axis=1)).tolist():
        low, high = np.searchsorted(step, [at, at + 2])
        if entries := index.score(set(word[low:high].tolist()), np.flatnonzero(live[at]).tolist()):
            text = int(np.searchsorted(base, at, side="right")) - 1
            yield text, (at - int(base[text])) * STEP_WORDS, entries


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts have a bounded size together."""
    start = held = 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
        if row > start and held + size > BYTES_AT_ONCE:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def leaks_in(index: ItemIndex, texts: pa.Array) -> list[tuple[int, object, float, float, float]]:
    """Text number, item, best score, and overlap of question and answer, for each item found in a text."""
    words = split_words(texts)
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    for text, start, entries in _passages(index, words) if index.blocks else ():
        for entry, score in entries:
            key = text, index.entry_item[entry]
            best, first, _ = found.get(key, (0.0, start, start))
            found[key] = max(best, score), first, start + 2 * STEP_WORDS
    rows = []
    for (text, number), (score, first, last) in found.items():
        item, question, answer = index.parts[number]
        margin = 2 * (len(question) + len(answer))
        around = [w for w in words[text].values[max(0, first - margin) : last + margin].to_pylist() if w]
        shares = [_share(part, around) for part in (question, answer)]
        if min(shares) >= OVERLAP:
            rows.append((text, item, score, *shares))
    return rows


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Rows ``(id, item_id, score, question_overlap, answer_overlap)``, one for each leaked item of a document row.

    Items without words are ignored; repeated items count once, and items with
    equal ids but different texts are searched for separately.  Null texts hold
    nothing; a document row without an id is reported with a null id.  Further
    columns are ignored.  The items are indexed ``ITEMS_PER_INDEX`` at a time,
    so an index that is sent to the executors has a bounded size.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    tests = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    tests = tests.where(F.col("text").rlike(r"(?U)\w")).distinct()
    passes = -(-tests.count() // ITEMS_PER_INDEX) or 1
    types = [frame.schema[0].dataType.simpleString() for frame in (texts, tests)]
    schema = f"id {types[0]}, item {types[1]}, score double, question_overlap double, answer_overlap double"
    item_type = to_arrow_type(tests.schema["item"].dataType)
    found = None
    for number in range(passes):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).orderBy("item", "text")
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(r.item, r.text) for r in part.collect()]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in (portion for batch in batches for portion in _portions(batch)):
                rows = leaks_in(index.value, batch.column("text"))
                at, item, *figures = zip(*rows, strict=True) if rows else [()] * 5
                columns = [batch.column("id").take(pa.array(at, pa.int64())), pa.array(item, item_type)]
                columns += [pa.array(values, pa.float64()) for values in figures]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "question_overlap", "answer_overlap"])

        leaks = texts.mapInArrow(search, schema)
        found = leaks if found is None else found.union(leaks)
    return found.withColumnsRenamed({"id": id_col, "item": item_id})


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns kept.

    Rows are judged by their text, so of two texts with the same id the clean one
    stays.  Null texts and ids stay.
    """
    text = F.col(text_col).cast("string")
    # Rows travel as one column, so that no column of theirs can clash with the names used here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row, text.alias("text"), F.md5(F.coalesce(text, F.lit(""))).alias("text_key"))
    found = find_leaks(keyed, items, "text_key", "text").select("text_key").distinct()
    return keyed.join(found, "text_key", "left_anti").select("row.*")
