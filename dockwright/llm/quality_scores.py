"""Text quality from compression with good and bad dictionaries.

Two zstandard dictionaries are built from pieces of labelled good and bad texts.
A text is cut into pieces of the same length and each piece is compressed with
either dictionary: good text packs smaller with the good one.  The difference of
the compressed sizes, normalised by their sum, and the compression ratio reached
(repetitive text packs far too well) go through a logistic curve, fitted on
labelled texts that neither dictionary has seen, which gives the probability
that a text is good.

Fitting uses a bounded number of labelled texts; scoring compresses every text
in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwright.session import cut_lineage

PIECE_BYTES = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Labelled texts of each class that take part in fitting, half for the dictionary and half for the curve.
FIT_TEXTS = 4_000
#: Pieces of each class that a dictionary is built from.
FIT_PIECES = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the logistic curve; ``None`` dictionaries score every text ``prior``."""

    bad: bytes | None
    good: bytes | None
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)
    prior: float = 0.5

    def scorer(self):
        """A function from a text to its probability of being good."""
        if self.good is None:
            return lambda text: self.prior
        features = _features(self.bad, self.good)

        def score(text: str | None) -> float:
            at = sum(w * x for w, x in zip(self.weights, (1.0, *features(text)), strict=True))
            return 1.0 / (1.0 + math.exp(-max(-60.0, min(60.0, at))))

        return score


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _features(bad: bytes, good: bytes):
    """A function from a text to the normalised size difference and the log compression ratio."""
    compressors = []
    for data in (bad, good):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **options).compress)
    with_bad, with_good = compressors

    def features(text: str | None) -> tuple[float, float]:
        pieces = _pieces(text)
        if not pieces:
            return 0.0, 0.0
        n_bad, n_good = sum(len(with_bad(p)) for p in pieces), sum(len(with_good(p)) for p in pieces)
        return (n_bad - n_good) / (n_bad + n_good), math.log(n_good / sum(map(len, pieces)))

    return features


def _dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary of the pieces; where they are too few to train one, the pieces themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, ...]:
    """Weights of a constant and the columns of ``x``, by Newton steps."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    a = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    w, penalty = np.zeros(a.shape[1]), ridge * len(x)
    for _ in range(25):
        p = 1 / (1 + np.exp(-a @ w))
        hessian = (a * (p * (1 - p) + 1e-6)[:, None]).T @ a + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, a.T @ (p - y) + penalty * w)
    slopes = w[1:] / scale
    return (float(w[0] - slopes @ mean), *map(float, slopes))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """A model from the texts whose id has a label 1 (good) or 0 (bad).

    Ids that are null or labelled both ways are left out; of an id with several
    texts all are used.  Which labelled ids take part is decided by a hash of the
    id.  Without texts of both classes every score is 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id"))
    known = known.agg(F.min(label_col).alias("label"), F.max(label_col).alias("_high")).where("label = _high")
    order = F.xxhash64("id")
    chosen = [known.where(F.col("label") == q).orderBy(order, "id").limit(FIT_TEXTS) for q in (0, 1)]
    chosen = chosen[0].union(chosen[1]).select("id", "label", (F.pmod(order, F.lit(2)) == 0).alias("for_curve"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # At most 2 * FIT_TEXTS short rows are broadcast.
    sample = cut_lineage(texts.join(F.broadcast(chosen), "id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                yield pa.RecordBatch.from_arrays([pa.array(_pieces(text.as_py()), pa.binary())], ["piece"])

    dictionaries = []
    for label in (0, 1):
        part = sample.where((F.col("label") == label) & ~F.col("for_curve")).select("text")
        pieces = part.mapInArrow(cut, "piece binary").orderBy(F.xxhash64("piece"), "piece").limit(FIT_PIECES)
        dictionaries.append(_dictionary([bytes(row.piece) for row in pieces.collect()]))
    bad, good = dictionaries
    if not (bad and good):
        return QualityModel(None, None)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _features(bad, good)
        for batch in batches:
            x = np.array([features(text.as_py()) for text in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(x[:, 0]), pa.array(x[:, 1])], ["y", "a", "b"])

    curve = sample.where("for_curve").select(F.col("label").cast("double").alias("label"), "text")
    rows = np.array(curve.mapInArrow(measure, "y double, a double, b double").collect()).reshape(-1, 3)
    if len(np.unique(rows[:, 0])) < 2:
        return QualityModel(None, None)
    return QualityModel(bad, good, _logistic(rows[:, 1:], rows[:, 0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null and empty texts are scored like other short ones."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = model.scorer()
        for batch in texts:
            yield pa.array([of(text.as_py()) for text in batch], pa.float64())

    return score(text.cast("string"))


def trained_on(id_column: Column) -> Column:
    """Whether labels of this id may be learned from; the other third is held out."""
    return F.crc32(id_column.cast("string").cast("binary")) % 3 != 1
