"""Packing documents into as few training sequences as possible.

Sequences of one make-up are planned together: the plan needs only how many pieces there are of each
length, at most as many numbers as a sequence has tokens, whatever the size of the corpus.  First the
reduction of Martello and Toth fixes sequences that dominate every other use of their longest piece
(an exact fit, or the best that can still join it); best fit, longest first, packs the rest.  Each piece
then finds its sequence from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import text_encoder
from tillroll.llm.storage import materialize

#: Lengths in a sequence with their number, and how many such sequences there are.
Group = tuple[list[tuple[int, int]], int]


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Group]:
    """Take from ``counts`` (pieces per length) all sequences that an optimal packing may hold.

    For the longest piece, with at most two more beside it, one set of partners may be at least as
    good as any other: nothing fits; an exact fit; the longest partner when no two fit; the longest
    partner when it is no shorter than the best two together; the best two when no other two could
    replace both.  Such sets are fixed for all their copies at once.
    """
    fixed: list[Group] = []

    def fix(*lengths: int) -> None:
        need = Counter(lengths)
        times = min(int(counts[x]) // n for x, n in need.items())
        for x, n in need.items():
            counts[x] -= n * times
        fixed.append((sorted(need.items(), reverse=True), times))

    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1  # partners are other pieces
            room = capacity - longest
            fitting = np.flatnonzero(counts[: room + 1])
            least = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3].tolist()
            best = int(fitting[-1]) if len(fitting) else 0
            chosen: tuple[int, ...] | None = None
            if not best:
                chosen = ()
            elif best == room or len(least) < 2 or sum(least[:2]) > room:
                chosen = (best,)
            elif len(least) < 3 or sum(least) > room:
                below = np.searchsorted(fitting, room - fitting, "right") - 1
                same = (below >= 0) & (fitting[below] == fitting) & (counts[fitting] < 2)
                below = below - same
                second = np.where(below >= 0, fitting[below], -capacity)
                at = int(np.argmax(fitting + second))
                pair = sorted((int(fitting[at]), int(second[at])), reverse=True)
                above = fitting[fitting > pair[1]]
                two = np.repeat(above[:2], np.minimum(counts[above[:2]], 2))[:2]
                if best >= sum(pair):
                    chosen = (best,)
                elif best == pair[0] and (len(two) < 2 or two.sum() > room):
                    chosen = tuple(pair)
            counts[longest] += 1
            if chosen is None:
                break
            fix(longest, *chosen)
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Pack the pieces of ``counts``, longest first, each into the fullest sequence that has room."""
    open_groups: dict[int, list[Group]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in open_groups if r >= length) if left else ():
            each, kept = room // length, []
            for lengths, times in open_groups.pop(room):
                full = min(times, left // each)
                last = min(left - full * each, each - 1) if full < times else 0
                left -= full * each + last
                for n, repeats in ((each, full), (last, 1 if last else 0)):
                    if repeats:
                        more = (lengths + [(length, n)], repeats)
                        open_groups.setdefault(room - n * length, []).append(more)
                if rest := times - full - (last > 0):
                    kept.append((lengths, rest))
            if kept:
                open_groups.setdefault(room, []).extend(kept)
            if not left:
                break
        each = capacity // length
        for n, repeats in ((each, left // each), (left % each, 1)):
            if n and repeats:
                open_groups.setdefault(capacity - n * length, []).append(([(length, n)], repeats))
    return [g for groups in open_groups.values() for g in groups]


def plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as runs of ranks.

    A run says that the pieces of ``length`` from rank ``first`` on fill sequences from ``sequence``
    on, ``each`` pieces a sequence, from place ``offset`` on.
    """
    counts = counts.astype(np.int64).copy()
    groups = reduce_by_dominance(counts, capacity) + best_fit(counts, capacity)
    runs, used, sequence = [], Counter(), 0
    for lengths, times in groups:
        offset = 0
        for length, each in lengths:
            runs.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    found = pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")
    return found.sort_values(["length", "first"], ignore_index=True)


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        seen, block = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows, out = batch.iloc[at : at + 500], []
                for doc, ids in zip(rows.doc_id, encoder.encode(rows.text.tolist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        n = len(own) // 4
                        out.append((doc, piece, start, n, zlib.crc32(own), block, seen[n]))
                        seen[n] += 1
                named = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"]
                found = pd.DataFrame(out, columns=named)
                yield found.astype({"doc_id": "Int64"})

    return run


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Cut the ids of each text into pieces of ``capacity``; the last may be shorter.

    A null text counts as empty and gives one piece that holds only ``end_id``.  ``nth`` numbers the
    pieces of a length within ``block``, the task that made them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        _pieces(tokenizer, end_id, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, block int, nth bigint",
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Give every piece of every document a sequence and a place in it.

    ``docs`` has doc_id and text; other columns are ignored, repeated rows and null doc_ids are packed
    like any other, an empty table gives no row.  Returned per piece: doc_id, piece, start, length,
    ids_crc32 (unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers), sequence_id and
    offset.  Sequences have no gaps and at most ``capacity`` ids.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    sizes = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    runs = {name: column.to_numpy() for name, column in plan(counts, capacity).items()}
    # ranks restart with each length, so a length and a rank make one sortable number
    step = int(counts.max()) + 1
    keys = runs["length"] * step + runs["first"]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * step + rank.to_numpy(), "right") - 1
        sequence, nth = np.divmod(rank.to_numpy() - runs["first"][run], runs["each"][run])
        offset = runs["offset"][run] + nth * length.to_numpy()
        return pd.DataFrame({"sequence_id": runs["sequence"][run] + sequence, "offset": offset})

    ranked = pieces.join(sizes.select("block", "length", "before"), ["block", "length"])
    return ranked.withColumn("place", place("length", F.col("before") + F.col("nth"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"
    )
