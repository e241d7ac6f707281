"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, documents, folder of the tables) and returns a DataFrame, which is written as
Parquet and read back for the next stage.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import read, tokenizer_path
from tillroll.llm.rules import passing
from tillroll.llm.storage import discard, materialize
from tillroll.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels, finds toxic."""
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return passing(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out text so that the sources meet the target weights."""
    return mix(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in as few sequences as possible."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_rules),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        kept = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if name != STAGES[0][0]:
            discard(docs)
        docs = kept
    return STAGES[-1][1](spark, docs, sf_dir)
