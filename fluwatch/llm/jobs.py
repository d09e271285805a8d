"""Runnable jobs over a folder of text tables (``<table>.parquet``).

Each takes a Spark session and the folder and returns a summary with one row per
document or page.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluwatch.llm.collocations import find_collocations
from fluwatch.llm.host_reputation import Rule, filter_urls
from fluwatch.llm.latent_leaks import add_leaks
from fluwatch.llm.license_rules import scan_licenses
from fluwatch.llm.packing import pack
from fluwatch.llm.pii_votes import FIXED, KINDS, add_spans, learn_patterns
from fluwatch.llm.quality_rules import STATISTICS, apply_quality_rules
from fluwatch.llm.repeated_spans import remove_repeats
from fluwatch.llm.shingle_links import shingle_components
from fluwatch.llm.simhash_anchors import near_duplicate_groups
from fluwatch.llm.token_counts import add_token_counts, unigram_scores
from fluwatch.llm.warc_revisits import read_archive, resolve_revisits, write_archive
from fluwatch.session import new_run_dir

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]

# Closes each document in packed sequences.
END_ID = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def low_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    out = apply_quality_rules(read(spark, folder, "documents").select("doc_id", "text"), low_quality_labels(spark, folder))
    return out.select("doc_id", *STATISTICS, "base_failed", "kept", "failed_rule")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_bound")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives without repeated payloads, and list the archives' records."""
    pages = read(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "utf-8").alias("payload"))
    path = new_run_dir(spark, "archives")
    write_archive(resolve_revisits(records), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_archive(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, and counts of the fixed kinds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = add_spans(docs, learn_patterns(docs)).select("doc_id", F.inline(F.array(F.struct("spans"))))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["fixed"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(FIXED)],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return add_token_counts(docs, unigram_scores(tokenizer_path("piece_bpe_32k.model"))).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return add_leaks(docs, read(spark, folder, "benchmark")).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language."""
    return find_collocations(read(spark, folder, "documents"))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents with mostly the same word shingles, for every document."""
    return shingle_components(read(spark, folder, "documents"))
