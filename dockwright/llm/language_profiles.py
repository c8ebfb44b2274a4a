"""The language of a text, by the ranks of its most frequent n-grams.

A profile is a list of n-grams of letters by falling frequency.  Each language
has one, counted over its training texts; a text's own profile is compared with
all of them.  Their distance is how far each n-gram of the text is out of place
in the language's list, with the length of the list for n-grams that it lacks.
The nearest language is the prediction.

N-grams have one to three letters and may start or end with the space beside a
word.  Three code points fit one 64-bit number, so n-grams are counted exactly
and without text objects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of a profile.
PROFILE_GRAMS = 300
#: Code points that are counted at once, which bounds the memory that a very long text takes.  A word across
#: two parts counts as two.
CHUNK_CHARS = 1 << 20
CODE_BITS = 21
SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of n-grams by language: a row for each of the sorted ``grams``, a column for each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@cache
def _letter_codes() -> np.ndarray:
    """For each code point, that of its letter in lower case, or of a space if it is no letter."""
    surrogates = range(0xD800, 0xE000)
    return np.array(
        [ord(c.lower()[0]) if i not in surrogates and (c := chr(i)).isalpha() else SPACE for i in range(0x110000)], np.int64
    )


def _word_codes(text: str) -> np.ndarray:
    """Code points of a text's words in lower case, with one space before, between and after them."""
    codes = _letter_codes()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    spaces = codes == SPACE
    return codes[~spaces | np.append(True, ~spaces[:-1])]


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, in order, and how often each occurs; none for a text without a letter."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(text), CHUNK_CHARS):
        codes = _word_codes(text[start : start + CHUNK_CHARS])
        if len(codes) < 3:
            continue
        # A space inside three letters would join two words.
        triples = (codes[:-2] << 2 * CODE_BITS | codes[1:-1] << CODE_BITS | codes[2:])[codes[1:-1] != SPACE]
        found = np.concatenate([codes[codes != SPACE], codes[:-1] << CODE_BITS | codes[1:], triples])
        new, n = np.unique(found, return_counts=True)
        if len(grams):
            new, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = new, n
    return grams, counts


def profile(text: str) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first, ties by code point."""
    grams, counts = count_grams(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pandas()
        for language, texts in rows.groupby("lang")["text"]:
            # Joined by a space, like words, so no n-gram spans two texts.
            grams, counts = count_grams(" ".join(texts))
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams), pa.string()), "gram": grams, "n": counts})


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of all languages that a table of texts names.

    Rows without a language or a letter teach nothing.  Equal texts count as
    often as they occur.  A table that teaches nothing gives no languages.
    """
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts = texts.dropna().mapInArrow(_count_batches, "lang string, gram bigint, n bigint")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_GRAMS)
    # At most PROFILE_GRAMS rows a language.
    rows = ranked.select("lang", "gram", "rank").toPandas()
    languages, grams = sorted(rows["lang"].unique()), np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), -1, np.int32)
    places = {language: i for i, language in enumerate(languages)}
    ranks[np.searchsorted(grams, rows["gram"].to_numpy(np.int64)), rows["lang"].map(places).to_numpy(np.int64)] = rows["rank"]
    return LanguageProfiles(languages, grams, ranks)


def distances(own: np.ndarray, profiles: LanguageProfiles) -> np.ndarray:
    """Mean out-of-place distance of a text's profile to each language, from 0 to 1."""
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    ranks = profiles.ranks[at]
    known = (profiles.grams[at] == own)[:, None] & (ranks >= 0)
    out_of_place = np.where(known, np.abs(ranks - np.arange(len(own))[:, None]), PROFILE_GRAMS)
    return out_of_place.mean(axis=0) / PROFILE_GRAMS


def predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    """``lang_pred``, the nearest language, and ``score``, from 0 to 1.

    The score tells how near the language is, and 0 means that no n-gram is
    shared.  Equally near languages go by name.  Texts that are null or have no
    letter are ``und`` with score 0, as are all texts where no language was learned.
    """

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            own = profile(text or "")
            if not profiles.languages or not len(own):
                found.append(("und", 0.0))
                continue
            apart = distances(own, profiles)
            best = int(apart.argmin())
            found.append((profiles.languages[best], 1.0 - float(apart[best])))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text.cast("string"))
