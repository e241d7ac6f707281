"""Corpora as binary files of token ids.

Ids are replaced by their frequency rank (0: the commonest), so that most take one byte, and written
byte-aligned: a control byte holds the byte lengths of four ranks, two bits each, apart from the data
bytes.  Reading looks the lengths of all control bytes up in a table and gathers the ranks with numpy.

A file holds, little-endian: the magic ``TLTK0001``, the numbers of documents, ids and data bytes
(int64 each), the doc_ids (int64), a byte per document that is 1 if its doc_id is null, the ids per
document (int64), the control bytes and the data bytes.  ``ranks.bin`` beside the files lists the ids
by rank (uint32).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import text_encoder
from tillroll.llm.storage import discard, materialize, new_folder, open_file, write_file

MAGIC = b"TLTK0001"
#: Byte length of each of the four ranks that a control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack_ranks`` wrote."""
    size = LENGTHS[control].reshape(-1)[:n]
    at = np.cumsum(size) - size
    ranks = np.zeros(n, "<u4")
    for byte in range(4):
        longer = np.flatnonzero(size > byte)
        if not len(longer):
            break
        ranks[longer] |= data[at[longer] + byte].astype("<u4") << np.uint32(8 * byte)
    return ranks


def _tokenize(tokenizer: str, end_id: int, ids_per_file: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, block, docs, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), "<u4")
            narrow = ids.astype("<u2") if not len(ids) or ids.max() < 65536 else ids
            return pd.DataFrame(
                {
                    "part": [part],
                    "block": [block],
                    "doc_ids": [[None if pd.isna(x) else int(x) for x in docs]],
                    "counts": [[len(x) // 4 for x in texts]],
                    "id_bytes": [narrow.itemsize],
                    "ids": [narrow.tobytes()],
                }
            )

        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                for doc, ids in zip(rows.doc_id, encoder.encode(rows.text.tolist())):
                    docs.append(doc)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= ids_per_file:
                        yield row()
                        block, docs, texts, held = block + 1, [], [], 0
        if docs:
            yield row()

    return run


def _count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for size, ids in zip(batch.id_bytes, batch.ids):
            more = np.bincount(np.frombuffer(ids, f"<u{size}"), minlength=len(seen))
            more[: len(seen)] += seen
            seen = more
    at = np.flatnonzero(seen)
    yield pd.DataFrame({"id": at, "n": seen[at]})


def _write(folder: str, by_id: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")
                control, data = pack_ranks(by_id[ids])
                null = np.array([x is None or x != x for x in row.doc_ids], np.uint8)
                docs = np.array([0 if n else x for x, n in zip(row.doc_ids, null)], "<i8")
                path = f"{folder}/{row.part:07d}-{row.block:07d}-{uuid.uuid4().hex}.bin"
                head = np.array([len(docs), len(ids), len(data)], "<i8")
                counts = np.array(row.counts, "<i8")
                write_file(path, MAGIC, *(x.tobytes() for x in (head, docs, null, counts)), control, data)
                yield pd.DataFrame({"path": [path], "part": row.part, "block": row.block, "n_ids": len(ids)})

    return run


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int = 0, ids_per_file: int = 4_000_000
) -> DataFrame:
    """Write the ids of all texts, ascending by doc_id, and return the list of files.

    ``docs`` has doc_id and text; further columns are ignored.  Each text is encoded with the
    ``tokenizers`` file ``tokenizer`` and closed with ``end_id``; a null text counts as empty.  Rows
    with a null doc_id come first; rows of one doc_id stay apart, in the order of their texts.  An
    empty table gives no file.

    Returned per file: path, start (ids in all files before it), n_ids.  Names sort as doc_ids do.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = materialize(
        ordered.mapInPandas(
            _tokenize(tokenizer, end_id, ids_per_file),
            "part int, block int, doc_ids array<bigint>, counts array<bigint>, id_bytes int, ids binary",
        ),
        "token-ids",
    )
    # as many rows as the vocabulary has ids
    counts = blocks.select("id_bytes", "ids").mapInPandas(_count_ids, "id bigint, n bigint")
    ranked = counts.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy()
    by_id = np.zeros(int(ranked.max()) + 1 if len(ranked) else 1, np.uint32)
    by_id[ranked] = np.arange(len(ranked), dtype=np.uint32)
    folder = new_folder(docs.sparkSession, "token-files")
    write_file(f"{folder}/ranks.bin", ranked.astype("<u4").tobytes())
    files = materialize(
        blocks.mapInPandas(_write(folder, by_id), "path string, part int, block int, n_ids bigint"), "token-file-list"
    )
    discard(blocks)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids")


@lru_cache(maxsize=4)
def _ids_by_rank(path: str) -> np.ndarray:
    with open_file(path) as file:
        return np.frombuffer(file.read(), "<u4")


def read_token_file(path: str) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """doc_ids, ids per document and all ids of one file."""
    with open_file(path) as file:
        found = file.read()
    if found[:8] != MAGIC:
        raise ValueError(f"{path} is not a token file")
    n_docs, n, n_data = np.frombuffer(found, "<i8", 3, 8)
    at = 32
    docs = np.frombuffer(found, "<i8", n_docs, at)
    null = np.frombuffer(found, np.uint8, n_docs, at := at + 8 * n_docs)
    counts = np.frombuffer(found, "<i8", n_docs, at := at + n_docs)
    control = np.frombuffer(found, np.uint8, -(-n // 4), at := at + 8 * n_docs)
    data = np.frombuffer(found, np.uint8, n_data, at + len(control))
    ids = _ids_by_rank(f"{path.rpartition('/')[0]}/ranks.bin")[unpack_ranks(control, data, n)]
    return [None if x else d for d, x in zip(docs.tolist(), null)], counts, ids


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch.path, batch.start):
            docs, counts, ids = read_token_file(path)
            ends, raw = counts.cumsum(), memoryview(ids.astype("<u4").tobytes())
            crc = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
            docs = pd.array(docs, "Int64")
            yield pd.DataFrame({"doc_id": docs, "start": start + ends - counts, "n_tokens": counts, "ids_crc32": crc})


def read_token_index(files: DataFrame) -> DataFrame:
    """Read all files and return per document where its ids start, how many they are and their checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned CRC-32 of the
    ids as little-endian unsigned 32-bit integers.
    """
    # with a stated number Spark doesn't merge the short list of files into one task
    spread = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInPandas(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
