"""The Merkle manifest, language prediction and spelling variants against plain versions, on made-up tables."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockwright.llm import language_profiles, merkle_manifest, spelling_variants

COLUMNS = ("doc_id", "source", "text")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root, and for each node the digests left and right of its way up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places):
            run = nodes[at // 16 * 16 : at // 16 * 16 + 16]
            way.append((run[: at % 16], run[at % 16 + 1 :]))
        nodes = [_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], ways


def _expected_manifest(rows):
    def leaf(row):
        return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [_tree([r[2] for r in sorted(groups[name])]) for name in names]
    root, upper = _tree([subroot for subroot, _ in trees])
    return sorted(
        (doc_id or -1, digest, subroot, root, _hash("".join("".join(a + b) for a, b in way + above)))
        for name, (subroot, ways), above in zip(names, trees, upper)
        for (_, _, digest, doc_id), way in zip(sorted(groups[name]), ways)
    )


def _manifest_rows(spark):
    small = [(i, random.Random(i).choice(["b", "é", "", None]), f"text {i}") for i in range(90)]
    odd = [(90, "lone", None), (91, "twice", "x"), (91, "twice", "x"), (None, "twice", "no id"), (92, "z" * 50, "")]
    return small + odd


def test_manifest_matches_a_plain_tree(spark):
    rows = _manifest_rows(spark) + [(1000 + i, "large", str(i)) for i in range(4100)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, text string, tree string, leaf string")
    got = merkle_manifest.manifest(docs.repartition(7), COLUMNS).collect()
    assert all(r.verified for r in got)
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == _expected_manifest(rows)


def test_manifest_shows_a_changed_row(spark):
    docs = spark.createDataFrame(_manifest_rows(spark), "doc_id long, source string, text string")
    shown = F.when(F.col("doc_id") % 3 == 0, merkle_manifest.row_digest([F.col("doc_id"), F.col("source"), F.upper("text")]))
    got = merkle_manifest.manifest(docs, COLUMNS, presented=shown, keep_proofs=True).collect()
    # Row 90 has no text to change.
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 90, 3))
    assert all(merkle_manifest.fold(r.leaf, r.proof) == r.root for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, text string")
    (row,) = merkle_manifest.manifest(docs, COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _hash("")
    assert merkle_manifest.manifest(docs.limit(0), COLUMNS).collect() == []


# Made-up languages: words of different syllables.
SYLLABLES = {"aa": ("ka", "lo", "mi", "ter"), "bb": ("ßu", "ör", "chen", "dri"), "cc": ("яж", "що", "ка", "ми")}


def _sentence(language: str, seed: int, words: int) -> str:
    rand = random.Random(seed)
    return " ".join("".join(rand.choices(SYLLABLES[language], k=rand.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    taught = [(_sentence(name, i, 40), name) for name in SYLLABLES for i in range(30)] + [(None, "aa"), ("lost", None), ("12 #", "dd")]
    profiles = language_profiles.learn_profiles(spark.createDataFrame(taught, "text string, lang string"))
    assert profiles.languages == sorted(SYLLABLES)
    unseen = [(name, _sentence(name, 1000 + i, 12)) for name in SYLLABLES for i in range(20)]
    odd = [("und", None), ("und", ""), ("und", "42 * 7!\n"), ("bb", _sentence("bb", 1, 12).upper())]
    frame = spark.createDataFrame(unseen + odd, "expected string, text string")
    found = frame.select("expected", language_profiles.predict_language(F.col("text"), profiles).alias("p")).collect()
    assert all(r.p.lang_pred == r.expected and 0 <= r.p.score <= 1 for r in found)


def test_no_language_is_learned_from_an_empty_table(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    profiles = language_profiles.learn_profiles(empty)
    docs = spark.createDataFrame([("some text",)], "text string")
    assert docs.select(language_profiles.predict_language(docs.text, profiles).alias("p")).first().p.lang_pred == "und"


def test_ngrams_are_counted_like_plain_text(monkeypatch):
    text = "Ab, ab\nßa 1 a"
    words = " ab ab ßa a "
    expected = Counter(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    expected = Counter({g: n for g, n in expected.items() if g != " " and g[1:-1] != " "})

    def read(gram: int) -> str:
        codes = [gram >> shift & (1 << 21) - 1 for shift in (42, 21, 0)]
        return "".join(chr(c) for c in codes if c)

    grams, counts = language_profiles.count_grams(text)
    assert {read(int(g)): n for g, n in zip(grams, counts)} == expected
    long = "one two " * 50
    whole = language_profiles.profile(long)
    monkeypatch.setattr(language_profiles, "CHUNK_CHARS", 80)
    assert list(language_profiles.profile(long)) == list(whole)


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected_variants(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("blocks", [1 << 22, 4])
def test_spelling_variants_match_a_comparison_of_all_words(spark, monkeypatch, blocks):
    # With four blocks, filters let nearly all edits through, and the join has to remove them.
    monkeypatch.setattr(spelling_variants, "MAX_BLOCKS", blocks)
    rand = random.Random(5)
    counts = {"".join(rand.choices("abé", k=rand.randint(1, 7))): rand.randint(1, 60) for _ in range(400)}
    counts |= {"a" * 80: 1, "a" * 81: 2, "a" * 82: 4, "a" * 40 + "b" + "a" * 40: 9}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = spelling_variants.spelling_variants(words).collect()
    assert {r.word: tuple(r)[1:] for r in got} == _expected_variants(counts) and len(got) == len(counts)
    assert spelling_variants.spelling_variants(words.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_AT_ONCE", 10)
    texts = [None, "", "Été ÉTÉ été", "a-b a_b", "x" * 50_000 + " end"] + [f"{c} drop {c}" for c in string.ascii_letters]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def respelt(doc_id, words):
        return {"drop": ""} if int(doc_id) % 2 else {"drop": "kept"} if "drop" in words else {}

    got = {r.word: r.n for r in spelling_variants.count_words(docs, "[A-Za-zÀ-ÿ]+", respelt).collect()}
    expected = Counter()
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
        expected.update("kept" if w == "drop" else w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if w != "drop" or i % 2 == 0)
    assert got == expected
