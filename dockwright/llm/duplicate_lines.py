"""Near-duplicate lines across a corpus, keeping one line of each group.

Lines are compared as sets of seven-character shingles, in lower case and without
white space at either end; two lines are alike from a Jaccard similarity of 0.8.
Lines of less than 24 characters are compared among themselves, by three-character
shingles.  Lines without a word always stay.  Equal lines are one node.

The MinHash signature of a line is its five smallest shingle hashes, and each
choice of three of them is a band: alike lines nearly always share one.  Lines
with a common band are compared on all their shingles, and links are merged into
groups.  Where many related lines meet in a band, a second, sharper signature
tells which of them are worth comparing (see ``linking``).  The first line of a
group, by document id and position, stays; the others go.

Long lines take their first signature from the shingles that begin a word, others
from all shingles; in between both are used, so that alike lines always have a
signature of the same kind.  Everything is built-in column functions.

Texts are far larger than signatures.  So the signed lines are stored without their
text, and of the texts only those of lines that share a band are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.llm.linking import link
from dockwright.session import store

SHINGLE_CHARS = 7
#: Shingles of the word-start signature are longer: shorter ones are common to unrelated lines.
START_CHARS = 12
SIMILARITY_PERCENT = 80
#: Shorter lines are compared by shorter shingles, of which they have more.
SHORT_BELOW = 24
SHORT_SHINGLE_CHARS = 3
SMALLEST_HASHES = 5
BAND_HASHES = 3
WHITE_SPACE = " \t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u2000\u2001\u2002\u2003\u2009\u200a\u202f\u3000"
#: Lines with fewer spaces have a signature of all shingles, with more of word starts.
ALL_SHINGLES_BELOW = 12
WORD_STARTS_FROM = 8
#: The sharper signature: a sample of shingle hashes, and bands of its smallest ones in several random orders.
SAMPLE_HASHES = 64
SHARP_BANDS = 40
SHARP_BAND_HASHES = 14
#: Rows of 64 marks each that tell which lines to look up: some 20 MB at most, however many lines there are.
MARK_ROWS = 1 << 19


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once: a lambda's argument is a value, a column is computed at each use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(line: Column, pattern: str) -> Column:
    """Hashes of what the pattern's group finds."""
    return F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(1)), lambda s: F.xxhash64(s))


def _shingles(line: Column) -> Column:
    """Hashes of a line's shingles, in order."""
    short, every = (_found(line, f"(?=(.{{{n}}}))") for n in (SHORT_SHINGLE_CHARS, SHINGLE_CHARS))
    # In a line of single-byte characters shingles are cut by position, which is faster and gives the same hashes.
    starts = F.sequence(F.lit(1), F.length(line) - (SHINGLE_CHARS - 1))

    def pieces(characters: Column) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.substring(characters, i, F.lit(SHINGLE_CHARS))))

    single_bytes = F.octet_length(line) == F.length(line)
    return F.when(F.length(line) < SHORT_BELOW, short).when(single_bytes, _once(line.cast("binary"), pieces)).otherwise(every)


def _word_starts(line: Column) -> Column:
    return _found(line, f" (?=(.{{{START_CHARS}}}))")


def _smallest(ordered: str, n: int = SMALLEST_HASHES) -> Column:
    """The ``n`` smallest different hashes of a sorted column."""
    # Repeats are rare, so a few more than ``n`` nearly always hold enough different ones.
    few = F.array_distinct(F.slice(ordered, 1, n + 3))
    return F.slice(F.when(F.size(few) >= n, few).otherwise(F.array_distinct(ordered)), 1, n)


def _bands(hashes: str) -> Column:
    """Band keys of a column of smallest hashes.  Missing hashes leave shorter bands, and none without any."""
    chosen = combinations(range(SMALLEST_HASHES), BAND_HASHES)
    keys = [F.when(F.size(hashes) > band[0], F.xxhash64(*(F.get(hashes, F.lit(i)) for i in band))) for band in chosen]
    return F.coalesce(F.array_compact(F.array(*keys)), F.array().cast("array<bigint>"))


def _raw_lines(docs: DataFrame, id_col: str, text_col: str, change: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Rows ``(spot, raw)`` of all lines of the changed texts; a spot is a document and a position."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"))
    lines = docs.select(doc.alias("doc"), F.posexplode(F.split(change(text), "\n")).alias("at", "raw"))
    return lines.select(F.struct("doc", "at").alias("spot"), "raw")


def _trimmed(raw: Column) -> Column:
    return F.btrim(raw, F.lit(WHITE_SPACE))


def _signed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``(spot, node, all_hashes, start_hashes)`` of the lines with a word, stored in the shared folder."""
    # Lower case is set once a text: expressions on a line are repeated wherever the line is used.
    lines = _raw_lines(docs, id_col, text_col, F.lower).where(F.col("raw").rlike(r"[\p{L}\p{N}]"))
    lines = lines.select("spot", F.explode(F.array(_trimmed(F.col("raw")))).alias("line"))
    spaces = F.size(F.split("line", " ")) - 1
    hashed = lines.select(
        "spot",
        F.unhex(F.md5("line")).alias("node"),
        F.sort_array(F.when(spaces < ALL_SHINGLES_BELOW, _shingles(F.col("line")))).alias("all"),
        F.sort_array(F.when(spaces >= WORD_STARTS_FROM, _word_starts(F.col("line")))).alias("starts"),
    )
    signed = hashed.select("spot", "node", _smallest("all").alias("all_hashes"), _smallest("starts").alias("start_hashes"))
    return store(signed, "signed_lines")


def _marked(raw_lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """All lines at the wanted spots and a few others, found without a shuffle of the lines."""
    hashed = F.xxhash64("spot")
    row, bit = F.pmod(hashed, F.lit(MARK_ROWS)).alias("row"), F.shiftrightunsigned(hashed, 58).cast("int").alias("bit")
    marks = wanted.select(row, bit).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    lines = raw_lines.select("spot", "raw", row, bit).join(F.broadcast(marks), "row")
    return lines.where(F.getbit("marks", F.col("bit")) == 1).select("spot", "raw")


def _line_texts(pairs: DataFrame, nodes: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Rows ``(node, line)`` of the lines in some pairs, each read where it first stands."""
    numbers = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    wanted = store(nodes.select("number", F.col("first").alias("spot")).join(numbers, "number"), "wanted_lines")
    lines = _marked(raw_lines, wanted).select("spot", _trimmed(F.lower("raw")).alias("line"))
    texts = lines.join(wanted, "spot").groupBy("number").agg(F.first("line").alias("line"))
    return store(texts.withColumnRenamed("number", "node"), "line_texts")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of lines whose shingle sets are similar enough."""
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    # Sets are far larger than lines, so they are made after the joins.  Exploded, they are made once a pair and
    # not at each use.
    sets = F.struct(*(F.array_distinct(_shingles(F.col(f"line_{x}"))).alias(x) for x in "ab"))
    both = both.select("a", "b", F.explode(F.array(sets)).alias("sets"))
    common, total = F.size(F.array_intersect("sets.a", "sets.b")), F.size("sets.a") + F.size("sets.b")
    return both.where((100 + SIMILARITY_PERCENT) * common >= SIMILARITY_PERCENT * total).select("a", "b")


def _sharp_buckets(texts: DataFrame) -> DataFrame:
    """Buckets of lines by bands that only alike lines tend to share."""
    ordered = texts.select("node", F.sort_array(_shingles(F.col("line"))).alias("ordered"))
    # Exploded, the sample is made once a line and not once a band.
    sampled = ordered.select("node", F.explode(F.array(_smallest("ordered", SAMPLE_HASHES))).alias("sample"))
    orders = sampled.select("node", "sample", F.explode(F.sequence(F.lit(1), F.lit(SHARP_BANDS))).alias("order"))
    reordered = F.sort_array(F.transform("sample", lambda h: F.xxhash64(h, F.col("order"))))
    return orders.select(F.xxhash64("order", F.slice(reordered, 1, SHARP_BAND_HASHES)).alias("key"), "node")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``(doc, at)`` of the lines to drop; ``doc`` has the document's ``id`` and a ``text_key``."""
    signed = _signed_lines(docs, id_col, text_col)
    distinct = (
        signed.groupBy("node").agg(
            F.min("spot").alias("first"),
            F.count("*").alias("copies"),
            F.first("all_hashes").alias("all_hashes"),
            F.first("start_hashes").alias("start_hashes"),
        )
    )
    # Buckets hold a line once a band, so they name it by a number, half as long as its digest.  The number's
    # first bits are the magnitude of its copies, so that the greatest number in a bucket is a frequent line.
    magnitude = F.shiftleft(F.length(F.bin("copies")).cast("bigint"), 57)
    nodes = store(distinct.withColumn("number", magnitude + F.monotonically_increasing_id()), "distinct_lines")
    bands = F.concat(_bands("all_hashes"), _bands("start_hashes"))
    buckets = nodes.select(F.explode(F.array_distinct(bands)).alias("key"), F.col("number").alias("node"))
    texts: list[DataFrame] = []

    def verify(pairs: DataFrame) -> DataFrame:
        # The first pairs hold every line that shares a bucket.
        if not texts:
            texts.append(_line_texts(pairs, nodes, _raw_lines(docs, id_col, text_col)))
        return _alike(pairs, texts[0])

    def sharper(nodes: DataFrame) -> DataFrame:
        return _sharp_buckets(texts[0].join(nodes, "node"))

    linked = link(buckets, verify, sharper)

    placed = nodes.select("node", "number", "first", "copies").join(linked.withColumnRenamed("node", "number"), "number", "left")
    groups = placed.where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "number"))
    kept = groups.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = groups.join(kept, "component").select("node", "kept")
    every = signed.select("spot", "node").join(repeated, "node")
    return every.where(F.col("spot") != F.col("kept")).select("spot.doc", "spot.at")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with near-duplicate lines removed from the text column, and ``dropped_lines``, their number.

    All other columns and all rows stay; a text that loses every line is empty,
    and a null text stays null.  Rows with equal id and text count as one
    document and get the same text.  Documents without an id come last when the
    line to keep is chosen.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc.id", "doc.text_key").agg(F.collect_set("at").alias("gone"))
    # Rows travel as one column, so that no column of theirs can clash with the names used here.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row, F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key"))
    joined = keyed.join(gone, same, "left")

    def without_gone(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # Split after the join, so that a text is shuffled once.
    rest = _once(F.split(F.col("row")[text_col].cast("string"), "\n"), without_gone)
    cleaned = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(rest)
    dropped = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint")
    others = [(cleaned if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*others, dropped.alias("dropped_lines"))
