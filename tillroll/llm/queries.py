"""The corpus jobs with their production parameters: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    archives, mixing, near_duplicates, packing, phrases, quality, repeated_lines, rules, token_files, toxicity,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token ids and read their index back."""
    files = token_files.write_token_files(read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_index(files)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity."""
    return toxicity.classify_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality."""
    return quality.classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return rules.quality_ledger(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_documents(read(spark, folder, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read their records back."""
    packages = archives.write_archives(read(spark, folder, "pages"))
    records = archives.read_records(archives.list_records(packages), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that documents share; digests of what is left."""
    kept = repeated_lines.drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that stick together most."""
    return phrases.collocations(read(spark, folder, "documents"))
