"""Lines that many documents share, dropped everywhere but in one document.

Boilerplate such as menus and notices comes back line by line.  The index of lines is a set of sorted runs
of line hashes in levels, as in a log-structured merge tree: every batch of documents is merge-joined with
the runs to find the lines that no earlier batch had, and adds these as a run of its own.  Runs of a level
are merged into one of the next from time to time, so a batch meets few runs however many came before it.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import delete_folder, discard, materialize, new_folder

LEAST_CHARS, LEAST_DOCS = 40, 5
BATCHES = 6
#: So many runs of a level are merged into one of the next.
FANOUT = 3
#: A line is known by two 64-bit hashes of its key.
KEY = ["key", "key_too"]
_GAPS = " \t\n\x0b\x0c\r"


class LineRuns:
    """Lines by hash, each with the document that keeps it.

    A run is a table bucketed and sorted by hash, so joining it moves only the other side.
    """

    def __init__(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.folders: dict[str, str] = {}

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        self.folders[name] = new_folder(self.spark, "line-run")
        # one task per bucket, so that a bucket is one sorted file
        placed = lines.select(*KEY, "keeper").repartition(self.buckets, *KEY)
        writer = placed.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", self.folders[name])
        writer.saveAsTable(name)
        return name

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash is in no run."""
        for level in self.levels:
            for run in level:
                lines = lines.join(self.spark.table(run).hint("merge"), KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add ``lines`` (unseen, each once) as a run, and merge levels that are full."""
        self.levels[0].append(self._write(lines))
        for at, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            if at + 1 == len(self.levels):
                self.levels.append([])
            self.levels[at + 1].append(self._write(self._union(level)))
            self.levels[at] = []
            self._drop(level)

    def _union(self, runs: list[str]) -> DataFrame:
        found = self.spark.table(runs[0])
        for run in runs[1:]:
            found = found.unionByName(self.spark.table(run))
        return found

    def _drop(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")
            delete_folder(self.spark, self.folders.pop(run))

    def close(self) -> DataFrame:
        """All lines with their keepers; the runs are gone afterwards."""
        runs = [run for level in self.levels for run in level]
        found = materialize(self._union(runs), "line-keepers")
        self._drop(runs)
        self.levels = [[]]
        return found


def _row(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and a number made of both."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select("doc_id", text).withColumn("row", F.xxhash64("text", "doc_id"))


def _lower(text: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per line whose key has ``least_chars`` code points: row, doc_id, its number nth and two hashes.

    ``docs`` has doc_id, text and row.  The key is the line without white space at its ends, A to Z in
    lower case.
    """
    lines = docs.select("row", "doc_id", F.posexplode(F.split(_lower(F.col("text")), "\n")).alias("nth", "line"))
    keys = lines.where(F.length("line") >= least_chars).withColumn("line", F.btrim("line", F.lit(_GAPS)))
    return keys.where(F.length("line") >= least_chars).select(
        "row", "doc_id", "nth", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key_too")
    )


def repeated_lines(docs: DataFrame, least_chars: int, least_docs: int, batches: int) -> DataFrame:
    """Per document (row) the numbers of the lines that it loses, ascending.

    Batches of documents are taken from the largest doc_ids down, so the first batch that has a line
    also has the document that keeps it.
    """
    lines = materialize(line_keys(docs, least_chars), "line-keys")
    shared = lines.groupBy(*KEY).agg(F.count_distinct("row").alias("n")).where(F.col("n") >= least_docs)
    shares = [k / batches for k in range(1, batches)]
    bounds = lines.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") < b, F.lit(True)).cast("int") for b in sorted(set(bounds))), F.lit(0))
    repeated = materialize(lines.join(shared.drop("n"), KEY).withColumn("batch", batch), "repeated-lines")
    discard(lines)
    runs = LineRuns(docs.sparkSession)
    for k in range(len(set(bounds)) + 1):
        own = repeated.where(F.col("batch") == k).groupBy(*KEY).agg(F.max("doc_id").alias("keeper"))
        runs.add(runs.unseen(own))
    lost = repeated.join(runs.close(), KEY).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("row").agg(F.sort_array(F.collect_set("nth")).alias("lost"))


def drop_repeated_lines(
    docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS, batches: int = BATCHES
) -> DataFrame:
    r"""Drop the lines that at least ``least_docs`` documents share, but for those of the last such document.

    ``docs`` has doc_id and text; other columns are ignored.  Texts are split at ``\n``; a null text is one
    empty line.  Lines are compared without white space at their ends and without the case of A to Z; those
    shorter than ``least_chars`` code points stay.  The document with the largest doc_id (null is the least)
    keeps all its copies of the line.  Repeated rows are one document, unlike texts with one doc_id are
    several, and all that share the largest doc_id keep the line.

    Returned per row of ``docs``: doc_id, text (the other lines, joined by ``\n``), n_lines (before) and
    n_dropped.
    """
    texts = _row(docs)
    found = texts.join(repeated_lines(texts, least_chars, least_docs, batches), "row", "left")
    lines, lost = F.split("text", "\n"), F.coalesce("lost", F.array().cast("array<int>"))
    split = found.select("doc_id", "text", lines.alias("lines"), lost.alias("lost"))
    # what lies between two lost lines stays
    before = lambda i: F.when(i == 0, -1).otherwise(F.get("lost", i - 1))
    after = lambda i: F.coalesce(F.get("lost", i), F.size("lines"))
    parts = F.transform(
        F.sequence(F.lit(0), F.size("lost")), lambda i: F.slice("lines", before(i) + 2, after(i) - before(i) - 1)
    )
    text = F.when(F.size("lost") == 0, F.col("text")).otherwise(F.array_join(F.flatten(parts), "\n"))
    return split.select(
        "doc_id", text.alias("text"), F.size("lines").cast("bigint").alias("n_lines"), F.size("lost").cast("bigint").alias("n_dropped")
    )
