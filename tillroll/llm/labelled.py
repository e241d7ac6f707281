"""Labelled documents to train classifiers on, apart from those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by checksum of the id; a null id is held out, too."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text, label and fold (0 to 3) of about ``most`` labelled documents that aren't held out.

    Labels that are null are left out; if a document has several, the highest counts.  The sample takes
    ids by hash, so it is the same in each run.  It is small by its bound, so it is broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
    known = known.agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)).cast("int").alias("fold")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "label", fold)
