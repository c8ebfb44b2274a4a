"""Quality rules: fixed limits, and robust outliers within language and source.

Every text is summed up by counts of words, symbols, repeated lines and repeated
five-word windows.  Fixed limits reject texts that are too short or too
repetitive.  The rest is judged against its peers: for each language and source
the centre and covariance of the transformed counts are estimated by minimum
covariance determinant, and texts at a large Mahalanobis distance are rejected.
The spread allowed is that of the peers, plus what chance alone gives a text of
its length.  Where a source has too few texts to tell what is normal, its texts
are judged among all of their language, or else among all texts.

The estimate starts from medians and then repeats concentration steps: take the
three quarters of the group that lie nearest, and estimate centre and covariance
from them again.  Outliers so lose their influence on what counts as normal.
Each step is an aggregation per group; only estimates, one row per group, pass
from step to step.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
#: Words that one repeated window marks.
REPEAT_WORDS = 2 * WINDOW_WORDS
#: Smallest variance of a feature; it only keeps the covariance invertible.
TINY = 1e-6
#: Words of ordinary text added to each text, so that short texts do not stray by chance.
PRIOR_WORDS, PRIOR_LENGTH = 30, 5.0
NEAREST_SHARE = 0.75
STEPS = 4
#: Squared distance beyond which a text is an outlier: one in 100,000 for four normal features.
LIMIT = 28.5
#: Median of the squared distance for four normal features.
MEDIAN_DISTANCE = 3.357
#: Quartiles of a normal feature are this many standard deviations apart.
QUARTILES_APART = 1.349
#: Smaller groups say too little about what is normal; their texts are judged in the next larger group.
MIN_GROUP = 40


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice, from a column ``words``."""
    last = F.size(words) - WINDOW_WORDS
    window = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    return F.when(last >= 0, window)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of each text added; null texts have no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words, "_lines": lines, "_symbols": F.regexp_count(text, F.lit(SYMBOLS))})
    windows = split.withColumn("_windows", _repeated_words(F.col("_words")))
    # Most texts repeat no window; only the others are searched for places.
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    windows = windows.withColumn("_placed", F.when(repeats, placed))

    def seen_twice(x: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1), F.get("_placed", i + 1)
        return F.coalesce(before["h"] == x["h"], F.lit(False)) | F.coalesce(after["h"] == x["h"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_placed", seen_twice), lambda x: x["i"]))
    found = windows.withColumn("_starts", starts)
    # A window covers the words up to the next one's start, five at most.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return found.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("_symbols").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").cast("bigint").alias("n_lines"),
    )


def _features() -> dict[str, Column]:
    words = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH
    return {
        "word_length": chars / words,
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _chance() -> tuple[Column, ...]:
    """Variance of each feature by chance alone: the root of a share among n things varies by 1 / 4n."""
    words = F.col("n_words") + PRIOR_WORDS
    chars = F.col("word_chars") + PRIOR_WORDS * PRIOR_LENGTH
    return F.lit(0.0), 0.25 / chars, 0.25 / (F.col("n_lines") + 5), 0.25 * REPEAT_WORDS / words


def _moments(rows: DataFrame) -> DataFrame:
    """Per group the mean ``m_i`` of each feature and the covariances ``c_i_j``."""
    size = range(len(FEATURES))
    sums = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)]
    return rows.groupBy("group").agg(*sums)


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis ``distance`` to their group's estimate, by a Cholesky factor ``l_i_j``."""
    joined, total = rows.join(estimates, "group", "left"), F.lit(0.0)
    for i, feature in enumerate(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.col(f"chance_{i}") + TINY if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            joined = joined.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
        rest = F.col(feature) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return joined.withColumn("distance", total).select(*rows.columns, "distance")


def _nearest(rows: DataFrame) -> DataFrame:
    """The share of each group with the smallest distances."""
    limit = rows.groupBy("group").agg(F.percentile_approx("distance", F.lit(NEAREST_SHARE), F.lit(1000)).alias("_limit"))
    return rows.join(limit, "group").where(F.col("distance") <= F.col("_limit"))


def _with_group(rows: DataFrame, peers: DataFrame, levels: int) -> DataFrame:
    """``rows`` with the smallest of their ``groups`` that has enough peers, or else the last, as ``group``."""
    enough = cut_lineage(peers.groupBy("group").count().where(F.col("count") >= MIN_GROUP).select("group"))
    for i in range(levels - 1):
        rows = rows.join(enough.toDF(f"_group_{i}"), F.col("groups")[i] == F.col(f"_group_{i}"), "left")
    return rows.withColumn("group", F.coalesce(*(F.col(f"_group_{i}") for i in range(levels - 1)), F.col("groups")[levels - 1]))


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: ``id``, the counts of ``text_counts``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` is true below ten words or when more than a fifth of the
    words are in repeated windows; such texts take no part in the estimates and
    are not kept.  Others are kept unless they are outliers of their group; a group
    with few texts is widened by leaving out the last of ``group_cols``, and so on.  Null
    group values form groups like any other.  Repeated rows and null ids are
    judged like others.  Further columns are ignored.
    """
    # From the smallest group of a text to all texts; the number keeps groups of different width apart.
    widths = range(len(group_cols), -1, -1)
    named = [F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)]
    groups = F.array(*(F.concat(F.lit(f"{n} "), F.to_json(F.struct(*named[:n])) if n else F.lit("")) for n in widths))
    counted = text_counts(docs.select(F.col(id_col).alias("id"), groups.alias("groups"), F.col(text_col).alias("text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    chance = {f"chance_{i}": variance for i, variance in enumerate(_chance())}
    rows = cut_lineage(counted.drop("text").withColumns(_features() | chance | {"base_failed": failed}))
    peers = rows.where(~F.col("base_failed")).select(F.explode("groups").alias("group"), *FEATURES, *chance)

    quartiles = (F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(1000)).alias(f"mid_{f}") for f in FEATURES)
    middle = peers.groupBy("group").agg(*quartiles)
    apart = sum(
        (F.col(f) - F.col(f"mid_{f}")[1]) ** 2
        / (((F.col(f"mid_{f}")[2] - F.col(f"mid_{f}")[0]) / QUARTILES_APART) ** 2 + F.col(f"chance_{i}") + TINY)
        for i, f in enumerate(FEATURES)
    )
    near = _nearest(peers.join(middle, "group").withColumn("distance", apart).select(*peers.columns, "distance"))
    estimates = cut_lineage(_moments(near))
    for _ in range(STEPS):
        estimates = cut_lineage(_moments(_nearest(_distances(peers, estimates))))

    # The nearest part of a group is narrower than the whole; its median distance shows by how much.
    spread = _distances(peers, estimates).groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", F.lit(0.5), F.lit(1000)) / MEDIAN_DISTANCE).alias("wider"),
        F.count("*").alias("peers"),
    )
    judged = _distances(_with_group(rows, peers, len(widths)), estimates).join(spread, "group", "left")
    usual = F.coalesce((F.col("distance") <= LIMIT * F.col("wider")) | (F.col("peers") < MIN_GROUP), F.lit(True))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        F.col("id").alias(id_col), *counts, "base_failed", "distance", (~F.col("base_failed") & usual).alias("kept")
    )
