"""Corpus jobs: functions of a session and a folder of stored tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    bpe_counts,
    decontamination,
    licences,
    mixing,
    near_duplicates,
    quality_ledger,
    repeated_passages,
    site_lines,
    surrogates,
    warc_archives,
)
from larder.llm.common import documents
from larder.plans.workspace import new_run_folder


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document, under the current policy."""
    entries = quality_ledger.ledger(documents(spark, folder))
    return entries.select(
        "row.doc_id",
        *quality_ledger.MEASURES,
        (~quality_ledger.verdict("base")).alias("base_failed"),
        quality_ledger.verdict("v1").alias("kept"),
        "failures",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    return mixing.document_shares(documents(spark, folder))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    counted = bpe_counts.token_counts(documents(spark, folder).select("doc_id", "text"), definition)
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose three-word shingles agree to 85 percent over links."""
    how = near_duplicates.Similarity(shingle_words=3, percent=85, bands=36)
    found = near_duplicates.near_duplicates(documents(spark, folder), how)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its site repeats."""
    cleaned = site_lines.drop_site_lines(documents(spark, folder))
    return cleaned.select("row.doc_id", "row.source", "text", "n_lines", "n_dropped")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the number of agreeing words."""
    return decontamination.leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def declared_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document declares."""
    return licences.licence_scan(documents(spark, folder)).select("row.doc_id", "licences", "sentences")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, duplicates as revisits."""
    path = new_run_folder(spark, "archives")
    warc_archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    pages = warc_archives.read_archives(spark, path)
    stored_here = F.col("type") == "response"
    return pages.select(
        "page_id",
        F.when(stored_here, F.octet_length("payload")).otherwise(F.col("length")).cast("long").alias("payload_bytes"),
        F.when(stored_here, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by surrogates.

    The secret key is the setting ``spark.larder.surrogateKey``; without one the
    job fails, since anybody could test guesses against a key that is known.
    """
    key = spark.conf.get("spark.larder.surrogateKey", None)
    if not key:
        raise ValueError("set spark.larder.surrogateKey to the secret key of the surrogates")
    return surrogates.with_surrogates(documents(spark, folder), key).select("row.doc_id", "text", "n_replaced")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when strings of 200 bytes found twice are removed."""
    cleaned = repeated_passages.without_repeats(documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
