"""Jobs over a folder of corpus tables, one function of ``(spark, source_dir)`` each.

Every job applies an operator of this package to a whole table and returns one
row per document, page or piece, keyed by its id.
"""

from __future__ import annotations

import os
import string
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwright.llm import (
    benchmark_leaks,
    duplicate_lines,
    language_profiles,
    licence_scan,
    merkle_manifest,
    near_duplicates,
    outlier_rules,
    packing,
    private_data,
    quality_scores,
    spelling_variants,
    url_rules,
    web_archives,
)
from dockwright.session import cut_lineage, work_dir

#: Crawl policy: which hosts and sections may be used.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the crawl policy allows each page's URL, and by which rule."""
    return url_rules.judge_urls(_table(spark, source_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payload digests and revisit links of all pages after a round trip through WARC files."""
    folder = work_dir(spark, "archives")
    web_archives.write_archives(_table(spark, source_dir, "pages"), folder)
    pages = web_archives.read_archives(spark, folder)
    content = F.coalesce("payload", F.lit(b""))
    return pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        F.when(F.col("payload").isNull(), F.col("payload_digest"))
        .otherwise(web_archives.base32_sha1(content))
        .alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from two thirds of the labels."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels")
    model = quality_scores.fit_quality_model(docs, labels.where(quality_scores.trained_on(F.col("doc_id"))))
    scored = docs.select(
        "doc_id",
        (~quality_scores.trained_on(F.col("doc_id"))).alias("held_out"),
        quality_scores.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how well question and answer match."""
    return benchmark_leaks.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens, with a checksum of its ids.

    ``vocabulary`` defaults to the byte-level vocabulary in the folder that
    ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.tokenized_pieces(docs, vocabulary)
    # Packing needs no ids, so only their checksum is kept and shuffled.
    return packing.pack_pieces(cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences."""
    return pack_documents(_table(spark, source_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without lines that nearly repeat an earlier one, and how many went."""
    cleaned = duplicate_lines.drop_repeated_lines(_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "text", "dropped_lines")


def stated_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document states, with the closeness to the known notice."""
    return licence_scan.find_licences(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts of each document, and whether it passes the fixed limits and looks like its peers."""
    return outlier_rules.judge_texts(_table(spark, source_dir, "documents"))


def _span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of personal data in each document, with counts of those in a fixed form."""
    found = private_data.find_private_data(_table(spark, source_dir, "documents"))
    kinds = F.transform("pattern_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
        for kind in private_data.PATTERN_KINDS
    ]
    digest = F.sha2(_span_list("pattern_spans").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), _span_list("spans").alias("spans"))


#: What the leaf of a document covers in the manifest.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Merkle tree of all documents, with every fifth one or so tampered with to see that it shows.

    Tampering lower-cases the letters A to Z of the text.
    """
    docs = _table(spark, source_dir, "documents")
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = merkle_manifest.row_digest([text if c == "text" else F.col(c) for c in MANIFEST_COLUMNS])
    shown = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, tampered)
    return merkle_manifest.manifest(docs, MANIFEST_COLUMNS, presented=shown)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_profiles.predict_language(F.col("text"), profiles).alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


#: A word: letters of Latin alphabets.
WORD = "[A-Za-z\u00C0-\u00FF]+"
WORD_CHARS = 5
WORD_COUNT = 3


def _slips(doc_id: str, words: set[str]) -> dict[str, str]:
    """About one in 97 of a document's words, without one of its letters."""
    start = zlib.crc32(f"{doc_id}:".encode())
    drawn = ((word, zlib.crc32(word.encode(), start)) for word in words)
    return {word: word[: n % len(word)] + word[n % len(word) + 1 :] for word, n in drawn if n % 97 == 0}


def spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of all documents with their more frequent spellings, after slips were put into some.

    Words have at least five letters and occur at least three times.
    """
    words = spelling_variants.count_words(_table(spark, source_dir, "documents"), WORD, _slips)
    return spelling_variants.spelling_variants(words.where((F.length("word") >= WORD_CHARS) & (F.col("n") >= WORD_COUNT)))
