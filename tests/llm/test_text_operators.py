"""Text operators on small made-up tables, with odd rows: nulls, repeats, empty texts and clashing columns."""

from __future__ import annotations

import gzip
import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockwright.llm import (
    benchmark_leaks,
    duplicate_lines,
    licence_scan,
    linking,
    near_duplicates,
    outlier_rules,
    packing,
    private_data,
    quality_scores,
    url_rules,
    web_archives,
)

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "van", "dru") for b in ("sen", "po", "rit", "gal", "um", "ixe", "ora")]


def _prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _docs(spark, texts):
    rows = [(i, text, "en", "s", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string")


def test_urls_match_a_plain_search_for_the_longest_rule(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = [
        "https://www.example.com/en/1?x", "http://m.EXAMPLE.com/en/2", "http://badexample.com/en/", "http://a.net/es/1#t",
        "http://a.net/en", None, "", "no scheme", "http://com", "http://example.com", "http://example.com/en/2",
    ] * 3

    def expected(url):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [
            (len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)
        ]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for ranges in (1, 5):
        got = url_rules.judge_urls(frame, url_rules.rule_table(spark, rules), ranges=ranges).collect()
        assert sorted(map(tuple, got)) == [(i, *expected(url)) for i, url in enumerate(urls)]


def test_archives_give_back_every_payload(spark, scratch_dir):
    blank = "a\r\n\r\nWARC/1.1\r\n\r\n" * 30
    pages = [(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "u", ""), (5, "u", "é" * 999), (6, "u", blank), (6, "u", blank)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_archives(frame, f"{scratch_dir}/warc", segment_bytes=100, chunk_bytes=7)
    rows = web_archives.read_archives(spark, f"{scratch_dir}/warc").collect()
    assert len(rows) == len(pages) and all(r.complete for r in rows)
    html = {str(i): (h or "").encode() for i, _, h in pages}
    assert {r.page_id: bytes(r.payload) for r in rows if r.record_type == "response"} == {k: html[k] for k in "2456"}
    assert sorted((r.page_id, r.refers_to) for r in rows if r.record_type == "revisit") == [("1", "2"), ("3", "4"), ("6", "6")]
    assert all(r.payload_bytes == len(html[r.page_id]) for r in rows)


def _records(*records: tuple[str, bytes]) -> bytes:
    """A made-up archive of ``(header lines, block)`` records."""
    parts = [f"WARC/1.1\r\n{head}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block for head, block in records]
    return b"".join(part + b"\r\n\r\n" for part in parts)


def _read(spark, folder, data: bytes):
    Path(folder).mkdir(exist_ok=True)
    Path(folder, "made-up.warc.gz").write_bytes(gzip.compress(data))
    return web_archives.read_archives(spark, str(folder)).collect()


def test_damaged_and_foreign_archives(spark, scratch_dir):
    http = b"HTTP/1.1 200 OK\r\n\r\nhello"
    whole = "WARC-Type: response\r\nWARC-Record-ID: <a>"
    first = "WARC-Type: response\r\nWARC-Record-ID: <b>\r\nWARC-Segment-Number: 1"
    revisit = "WARC-Type: revisit\r\nWARC-Record-ID: <c>"
    rows = _read(spark, f"{scratch_dir}/1", _records((whole, http), (first, http), (revisit, b"HTTP/1.1 200 OK\r\n\r\n")))
    assert sorted((r.record_type, r.complete, r.payload and bytes(r.payload), r.payload_bytes) for r in rows if r.complete) == [
        ("response", True, b"hello", 5), ("revisit", True, None, None),
    ]
    assert [(r.record_type, r.payload) for r in rows if not r.complete] == [("response", None)]
    with pytest.raises(Exception, match="ends inside a record"):
        _read(spark, f"{scratch_dir}/2", _records((whole, http), (whole, http * 9))[:-20])


def test_near_duplicates_form_classes(spark):
    base = _prose(1, 300)
    near = base.replace(" ", " zz ", 2)
    docs = _docs(spark, [base, _prose(2), near, base, None, "", "...", _prose(3)])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 4, 7: 7}
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 7] and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_stages_keep_columns_of_any_name(spark):
    names = ["_text_key", "text_key", "row", "id", "key", "stay_id", "_stay_key"]
    docs = _docs(spark, [_prose(1), _prose(1), _prose(2), None]).drop("key")
    docs = docs.select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    items = spark.createDataFrame([(1, _prose(9, 30) + ". " + _prose(8, 9))], "item_id long, text string")
    for kept, ids in ((near_duplicates.keep_one_of_each(docs), [0, 2, 3]), (benchmark_leaks.without_leaks(docs, items), [0, 1, 2, 3])):
        assert kept.columns == docs.columns
        assert sorted(kept.collect(), key=lambda r: r.doc_id) == [r for r in docs.collect() if r.doc_id in ids]


def test_pairs_near_the_limit_are_judged_by_their_whole_texts(spark):
    texts, alike = [], {}
    for i in range(40):
        words = _prose(1000 + i, 300).split()
        # New words at the end: the similarity is just above the limit for even pairs, just below for odd ones.
        kept = 268 if i % 2 == 0 else 264
        texts += [" ".join(words), " ".join(words[:kept] + [f"new{k}" for k in range(300 - kept)])]
        alike[2 * i + 1] = near_duplicates.similarity(*texts[-2:]) >= 0.8
    assert sum(alike.values()) == 20
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(_docs(spark, texts)).collect()}
    assert {i: got[i] == i - 1 for i in alike} == alike


def test_signatures_estimate_weighted_similarity():
    a = _prose(4, 400)
    b = a[: len(a) * 9 // 10] + _prose(5, 40)
    rows = near_duplicates.signatures(*near_duplicates.elements([a, b, "one"], near_duplicates._WordHashes()), 2048)
    assert abs((rows[0] == rows[1]).mean() - near_duplicates.similarity(a, b)) < 0.05


def test_repeated_lines_keep_the_first(spark):
    line, other = _prose(6, 30), _prose(7, 30)
    near = line[:-3] + "xyz"
    docs = _docs(spark, [f"{line}\nshort\n--", f"{other}\n{near}\nshort\nshorts\n--", line, None, ""])
    got = {r.doc_id: (r.text, r.dropped_lines) for r in duplicate_lines.drop_repeated_lines(docs).collect()}
    assert got == {0: (f"{line}\nshort\n--", 0), 1: (f"{other}\nshorts\n--", 2), 2: ("", 1), 3: (None, 0), 4: ("", 0)}


def _shingles(line: str) -> set[str]:
    n = 3 if len(line) < 24 else 7
    return {line[i : i + n] for i in range(len(line) - n + 1)}


def _alike(a: str, b: str) -> float:
    return len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b))


def _edited(line: str, rand: random.Random) -> str:
    """``line`` with letters replaced here and there, as long as it stays alike."""
    found = line
    while True:
        at = rand.randrange(len(found))
        further = found[:at] + rand.choice("xyz") + found[at + 1 :]
        if _alike(line, further) < 0.8:
            return found
        found = further


def test_nearly_all_alike_lines_are_found(spark):
    rand = random.Random(3)
    lines = [_prose(5000 + i, rand.choice([7, 12, 20, 60, 100])) for i in range(300)]
    pairs = [(line, _edited(line, rand)) for line in lines]
    assert sum(_alike(a, b) for a, b in pairs) / len(pairs) < 0.87
    cleaned = duplicate_lines.drop_repeated_lines(_docs(spark, [line for pair in pairs for line in pair]))
    dropped = {r.doc_id for r in cleaned.where("dropped_lines > 0").collect()}
    assert all(i % 2 for i in dropped) and len(dropped) >= 0.95 * len(pairs)


def test_related_lines_are_not_merged_and_alike_ones_among_them_are(spark):
    # Three hundred versions of one line, each with a third or so of its words exchanged, and near copies of some.
    rand = random.Random(4)
    base = _prose(4, 60).split()
    related = [" ".join(rand.choice(WORDS) if rand.random() < 0.3 else w for w in base) for _ in range(300)]
    copies = [line[:-4] + "wxyz" for line in related[:40]]
    cleaned = duplicate_lines.drop_repeated_lines(_docs(spark, related + copies)).collect()
    dropped = {r.doc_id for r in cleaned if r.dropped_lines}
    alike = {j for j in range(300) if any(_alike(related[i], related[j]) >= 0.8 for i in range(j))}
    assert len(dropped & set(range(300, 340))) >= 38 and dropped - set(range(300, 340)) <= alike


def test_lines_match_whatever_white_space_and_columns_surround_them(spark):
    rows = [(1, "All rights reserved.\nfoo bar", 5, "k"), (2, "all rights reserved.\r\n\tfoo bar\n\u2003", 6, "k"), (None, "foo bar", 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone long, text_key string")
    cleaned = duplicate_lines.drop_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "dropped_lines"]
    got = {r.doc_id: (r.text, r.gone, r.dropped_lines) for r in cleaned.collect()}
    assert got == {1: (rows[0][1], 5, 0), 2: ("\u2003", 6, 2), None: ("", 7, 1)}
    assert duplicate_lines.drop_repeated_lines(docs.limit(0)).collect() == []


def test_few_shared_buckets_come_back_in_few_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    buckets = spark.createDataFrame([(k, 10 * k + i) for k in range(5) for i in range(2)] + [(9, 90)], "key long, node long")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        members = linking._members(buckets)
        assert {tuple(r) for r in members.collect()} == {(k, 10 * k + i, 10 * k + 1) for k in range(5) for i in range(2)}
        assert members.rdd.getNumPartitions() <= 10
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_only_texts_of_lines_to_compare_are_looked_up(spark):
    docs = _docs(spark, [_prose(9000 + i, 30) for i in range(200)])
    raw_lines = duplicate_lines._raw_lines(docs, "doc_id", "text")
    spots = raw_lines.withColumn("number", F.col("spot.doc.id")).withColumnRenamed("spot", "first")
    looked_up = duplicate_lines._marked(raw_lines, spots.where("number in (3, 150)").select(F.col("first").alias("spot")))
    assert {3, 150} <= {r.id for r in looked_up.select("spot.doc.id").collect()} and looked_up.count() < 10
    texts = duplicate_lines._line_texts(spark.createDataFrame([(3, 150)], "a long, b long"), spots, raw_lines)
    assert {(r.node, r.line) for r in texts.collect()} == {(i, _prose(9000 + i, 30).lower()) for i in (3, 150)}


def test_licences_are_found_by_line(spark):
    docs = _docs(spark, [f"{_prose(8)}\nReleased under the MIT license", _prose(9), None, "Licensed under CC BY-NC 4.0."])
    got = {(r.doc_id, r.licence) for r in licence_scan.find_licences(docs).collect()}
    assert got == {(0, "MIT"), (3, "CC-BY-NC-4.0")}


def test_versions_of_a_licence_are_told_apart(spark):
    notice = (
        "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General"
        " Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n"
        "# (at your option) any later version."
    )
    docs = _docs(spark, [notice, notice.replace("version 2", "version 3").replace("software; ", "software: ").replace("Foundation;", "Foundation,")])
    got = {(r.doc_id, r.licence) for r in licence_scan.find_licences(docs).collect()}
    assert got == {(0, "GPL-2.0"), (1, "GPL-3.0")}


def test_text_counts_match_plain_python(spark):
    texts = [None, "", "a b", "a b c d e a b c d e f", "x\nx\n \n\ny #$", "w " * 40, _prose(10) + " " + _prose(10), "é è ü"]

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    rows = outlier_rules.judge_texts(_docs(spark, texts)).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: expected(t) for i, t in enumerate(texts)}


def test_outliers_of_a_group_are_rejected(spark):
    docs = _docs(spark, [_prose(i, 100 + i) for i in range(60)] + ["#$%* ".join(_prose(99).split())])
    kept = {r.doc_id: r.kept for r in outlier_rules.judge_texts(docs).collect()}
    assert not kept.pop(60) and all(kept.values())


def test_a_few_symbols_more_than_the_peers_have_are_an_outlier(spark):
    words = _prose(98, 300).split()
    some = " ".join(w + " #" if i % 5 == 0 else w for i, w in enumerate(words))
    docs = _docs(spark, [_prose(i, 250 + i) for i in range(60)] + [some])
    kept = {r.doc_id: r.kept for r in outlier_rules.judge_texts(docs).collect()}
    assert not kept.pop(60) and all(kept.values())


def test_texts_of_small_sources_are_judged_by_their_language(spark):
    rows = [(i, _prose(i, 100 + i), "en", f"s{i % 20}") for i in range(60)] + [(60, "#$%* ".join(_prose(99).split()), "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in outlier_rules.judge_texts(docs).collect()}
    assert not kept.pop(60) and all(kept.values())


def test_leaked_items_are_found_and_clean_texts_are_not(spark):
    items = [(i, f"{_prose(100 + i, 20)}. {_prose(200 + i, 8)}.") for i in range(30)] + [(99, None)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    docs = _docs(spark, [_prose(1), f"{_prose(2)} {items[3][1].upper()} {_prose(3)}", None, "", items[7][1]])
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, tests).collect()} == {(1, 3), (4, 7)}
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, tests).collect()} == {0, 2, 3}
    for kind in ("int", "string"):
        found = benchmark_leaks.find_leaks(docs, tests.select(F.col("item_id").cast(kind), "text"))
        assert {(r.doc_id, int(r.item_id)) for r in found.collect()} == {(1, 3), (4, 7)}


def test_long_texts_are_searched_alone_and_whole(spark, monkeypatch):
    item = f"{_prose(7, 20)}. {_prose(8, 8)}."
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = _docs(spark, [_prose(1, 9_000) + " " + item, _prose(2), item, None, _prose(3, 9_000), item]).coalesce(1)
    monkeypatch.setattr(benchmark_leaks, "BYTES_AT_ONCE", 2_000)
    sizes = [b.num_rows for b in benchmark_leaks._portions(docs.toArrow().combine_chunks().to_batches()[0])]
    assert sizes == [1, 3, 1, 1]
    assert sorted(r.doc_id for r in benchmark_leaks.find_leaks(docs, tests).collect()) == [0, 2, 5]


def test_quality_model_tells_unseen_texts_apart(spark):
    texts = [_prose(i) if i % 2 else "!! ".join(_prose(i).upper().split()) for i in range(200)] + [None]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    model = quality_scores.fit_quality_model(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_scores.quality_score(docs.text, model)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(120, 200)) and 0 <= scores[200] <= 1
    assert quality_scores.fit_quality_model(docs, labels.limit(0)).good is None


def test_private_data_patterns_and_repeats():
    # Made-up addresses, numbers and keys.
    text = "mail a@b.example.com_x@y.org ip 1.2.3.4 or 1.2.3.999 card 4111 1111 1111 1111 call +1 (555) 010-2030 version 4.0"
    spans = private_data.pattern_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [
        ("email", "a@b.example.com"), ("email", "_x@y.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-2030"),
    ]
    padded = "+1 555" + "." * 2000 + "0102030"
    assert private_data.pattern_spans(padded) == [(0, len(padded), "phone")]
    zeros = "0" * 5_000
    assert private_data.pattern_spans(f"{zeros}1.2.3.{zeros}") == [(0, 10_006, "ip")]
    assert private_data.pattern_spans(f"{zeros}1.2.3.{zeros}256") == []
    secret = "token = 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b and in 2021 we sold 12 of them"
    found = private_data.model_spans(secret, [], private_data.train_entity_model())
    assert [(k, secret[a:b]) for a, b, k in found] == [("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]


@pytest.fixture
def vocabulary():
    return os.environ["TOKENIZER_DIR"]


def test_white_space_of_any_length_is_encoded(vocabulary):
    reference = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    for space in (" " * 1_500_000, "\n " * 60_000, " \n" * 60_000, "\t" * 100_000, " " * 99_999):
        for text in (space, f"a b{space}c", f"{space}<|endoftext|>{space}", f"{space}\x1c{space}1"):
            ids = packing.encode(text, f"{vocabulary}/byte_bpe_50k.tiktoken").tolist()
            assert ids == reference.encode(text, add_special_tokens=False).ids


def test_packed_pieces_cover_every_token(spark, vocabulary):
    texts = [_prose(i, 30 * i) for i in range(25)] + [None, "", "a <|endoftext|> b"]
    pieces = packing.tokenized_pieces(_docs(spark, texts), f"{vocabulary}/byte_bpe_50k.tiktoken").cache()
    rows = packing.pack_pieces(pieces).collect()
    reference = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        ids = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == i)
        expected = [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        assert ids == b"".join(n.to_bytes(4, "little") for n in expected)
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024 and len(used) <= sum(r.length for r in rows) / 1024 + 2
