"""What conversations have in common: the tree of their beginnings.

Conversations that start with the same turns share nodes of the tree; a model that reads a shared beginning
once saves its text for all others.  The different conversations are sorted and cut into shards.  Each task
packs those of one shard into a double array (a node's BASE plus the number of a turn is the node after that
turn, whose CHECK names its parent) and follows them through it.  Only nodes on the borders between shards
are known to two or more of them; their sums are merged afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import discard, materialize

#: Stands for a missing conv_id while nodes are built: it sorts last.
_NO_ID = 2**63 - 1
#: Bytes by which a turn is known.  One more of these, all ones, closes a path, so that longer paths come first.
_KEY = 16
_COLUMNS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, node string, parent string"
)


class DoubleArray:
    """A trie over small numbers in two arrays: ``base[s] + code`` is a child of ``s`` if its ``check`` is ``s``."""

    #: Free cells that are tried for a node with several children, and the most children for which that is done.
    TRIES = 256

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = 0
        self.free, self.end = 1, 1

    def _reserve(self, size: int) -> None:
        if size > len(self.base):
            more = 2 * size - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def add_children(self, node: int, codes: np.ndarray) -> None:
        """Place all children of a node; ``codes`` ascend."""
        steps, at = codes - codes[0], self.end
        self._reserve(self.end + self.TRIES + int(steps[-1]) + 1)
        if len(codes) <= self.TRIES:
            cells = self.free + np.flatnonzero(self.check[self.free : self.free + self.TRIES] < 0)
            fits = (self.check[cells[:, None] + steps] < 0).all(axis=1)
            if fits.any():
                at = int(cells[fits.argmax()])
        self.base[node] = at - codes[0]
        self.check[at + steps] = node
        self.end = max(self.end, at + int(steps[-1]) + 1)
        while self.check[self.free] >= 0:
            self.free += 1
            self._reserve(self.free + 1)

    def follow(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The node after each turn, all at once."""
        found = self.base[nodes] + codes
        if (self.check[found] != nodes).any():
            raise KeyError("a turn that the trie doesn't hold")
        return found


def pack_trie(codes: np.ndarray, first: np.ndarray) -> DoubleArray:
    """The trie of sorted sequences; sequence i is ``codes[first[i] : first[i + 1]]``."""
    trie, length = DoubleArray(), np.diff(first)
    nodes, alive = np.zeros(len(length), np.int64), np.flatnonzero(length)
    depth = 0
    while len(alive):
        parents, turns = nodes[alive], codes[first[alive] + depth]
        # sequences of one beginning are neighbours, and so are those that go on with the same turn
        new = np.flatnonzero((np.diff(parents, prepend=-1) != 0) | (np.diff(turns, prepend=-1) != 0))
        starts = np.flatnonzero(np.diff(parents[new], prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(new))):
            trie.add_children(int(parents[new[a]]), np.sort(turns[new[a:b]]))
        nodes[alive] = trie.follow(parents, turns)
        depth += 1
        alive = alive[length[alive] > depth]
    return trie


def shard_nodes(rows: pd.DataFrame, before: bytes | None, last: bytes | None) -> pd.DataFrame:
    """The nodes of one shard with their sums.

    ``rows`` has path, chars, copies, least and ends_sha256 of different conversations, sorted by path.
    ``before`` and ``last`` are the last paths of the shard before and of this one, if others follow.
    Nodes on them get a name, by which they are merged.  What counts nodes (children, leaves, and the one
    reading of each text that isn't saved) is counted only in the first shard that has the node.
    """
    paths = [p[:-_KEY] for p in rows.path]
    first = np.concatenate([[0], np.cumsum([len(p) // _KEY for p in paths])])
    keys, codes = np.unique(np.frombuffer(b"".join(paths), f"V{_KEY}"), return_inverse=True)
    trie = pack_trie(codes, first)
    size = len(trie.check)
    least, n_convs, chars, depths = np.full(size, _NO_ID), np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    text_chars = np.concatenate([np.zeros(0, np.int64), *rows.chars]).astype(np.int64)
    copies, own_least = rows.copies.to_numpy(np.int64), rows.least.to_numpy(np.int64)
    nodes, alive, levels, depth = np.zeros(len(rows), np.int64), np.arange(len(rows)), [], 0
    while len(alive):
        at = nodes[alive]
        np.add.at(n_convs, at, copies[alive])
        np.minimum.at(least, at, own_least[alive])
        levels.append(at[np.diff(at, prepend=-1) != 0])
        depths[at] = depth
        alive = alive[np.diff(first)[alive] > depth]
        places = first[alive] + depth
        nodes[alive] = trie.follow(nodes[alive], codes[places])
        chars[nodes[alive]] = text_chars[places]
        depth += 1

    number = {key.tobytes(): code for code, key in enumerate(keys)} if before or last else {}
    names: dict[int, str] = {}
    counted = np.ones(size, bool)
    for path in (before, last):
        node, name, at = 0, hashlib.md5(), 0
        while path is not None:
            names[node] = name.hexdigest()
            counted[node] &= path is not before
            key = path[at : at + _KEY]
            code = number.get(key, -1)
            child = trie.base[node] + code
            if code < 0 or at + _KEY >= len(path) or not 0 < child < size or trie.check[child] != node:
                break
            name.update(key)
            node, at = int(child), at + _KEY

    n_children, n_leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    saved = (n_convs - counted) * chars
    for level in reversed(levels):
        n_leaves[level] += counted[level] & (n_children[level] == 0)
        if level[0]:  # all but the root
            parents = trie.check[level]
            np.add.at(n_children, parents, counted[level])
            np.add.at(n_leaves, parents, n_leaves[level])
            np.add.at(saved, parents, saved[level])
    found = np.concatenate(levels)
    parents = trie.check[found]
    ends = pd.Series(rows.ends_sha256.to_numpy(), index=nodes)
    out = pd.DataFrame(
        {
            "conv_id": least[found],
            "depth": depths[found],
            "parent_conv_id": least[parents],
            "n_convs": n_convs[found],
            "n_children": n_children[found],
            "n_leaves": n_leaves[found],
            "saved_tokens": saved[found],
            "ends_sha256": ends.reindex(found).to_numpy(),
        }
    )
    out["node"] = [names.get(n) for n in found.tolist()]
    out["parent"] = [names.get(p) if n else None for n, p in zip(found.tolist(), parents.tolist())]
    return out


def _build(borders: list[bytes]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def nodes() -> pd.DataFrame:
            rows = pd.concat(held, ignore_index=True)
            shard = int(rows.shard[0])
            last = borders[shard] if shard < len(borders) else None
            return shard_nodes(rows, borders[shard - 1] if shard else None, last)

        held: list[pd.DataFrame] = []
        for frame in frames:
            for shard, rows in frame.groupby("shard", sort=False):
                if held and held[0].shard.iloc[0] != shard:
                    yield nodes()
                    held = []
                held.append(rows)
        if held:
            yield nodes()

    return run


def _digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest the ids of each sequence as they stream by."""
    known, digest = None, hashlib.sha256()
    for frame in frames:
        out = []
        for sequence, ids in frame.groupby("sequence", sort=False).conv_id:
            text = ",".join(map(str, ids)).encode()
            if sequence == known:
                digest.update(b"," + text)
                continue
            if known:
                out.append((known, digest.hexdigest()))
            known, digest = sequence, hashlib.sha256(text)
        yield pd.DataFrame(out, columns=["sequence", "ends_sha256"])
    if known:
        yield pd.DataFrame({"sequence": [known], "ends_sha256": digest.hexdigest()})


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id: its turns (role and text, null as empty), by turn (null first), then role and text."""
    fields = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(fields)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree of beginnings of ``conversations``.

    ``conversations`` has conv_id and turns, an array of (role, text) in order; other columns are ignored.
    Null roles and texts count as empty, null turns as none.  Two turns are one if role and text are equal.
    Rows count one by one, also if a conv_id repeats.  An empty table gives no node.  A conversation is one
    row, and the ids of equal conversations stream through one task, as their digest needs them in order.

    Returned per node: conv_id (the least of the conversations that start with it; null if none has one),
    depth (its turns; the root has none), parent_conv_id (that of the node one turn shorter), n_convs,
    n_children, n_leaves (nodes without children from it down), saved_tokens (code points that needn't be
    read again from it down: each node's last text for all its conversations but one) and ends_sha256 (of
    the conv_ids, ascending and joined by commas, that end at it).
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    part = lambda t, field: F.coalesce(t[field], F.lit(""))
    key = lambda t: F.md5(F.concat(F.length(part(t, "role")).cast("string"), F.lit(":"), part(t, "role"), part(t, "text")))
    path = F.unhex(F.concat(F.array_join(F.transform(turns, key), ""), F.lit("ff" * _KEY)))
    chars = F.transform(turns, lambda t: F.length(part(t, "text")))
    sequences = conversations.select("conv_id", path.alias("path"), chars.alias("chars")).withColumn("sequence", F.md5("path"))
    sequences = materialize(sequences, "turn-paths")

    ids = sequences.where("conv_id IS NOT NULL").select("sequence", "conv_id")
    ends = ids.repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInPandas(
        _digest_ids, "sequence string, ends_sha256 string"
    )
    different = sequences.groupBy("sequence").agg(
        F.first("path").alias("path"),
        F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.min("conv_id"), F.lit(_NO_ID)).alias("least"),
    )
    different = materialize(different.join(ends, "sequence", "left"), "conversations")
    # digests are as good as random, so the first few are a sample; the borders are conversations themselves
    n_borders = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1
    borders = sorted(bytes(r.path) for r in different.orderBy("sequence").limit(n_borders).select("path").collect())

    @F.pandas_udf("int")
    def shard_of(path: pd.Series) -> pd.Series:
        return path.map(lambda p: bisect_left(borders, p)).astype("int32")

    sharded = different.withColumn("shard", shard_of("path")).repartition("shard").sortWithinPartitions("shard", "path")
    nodes = materialize(sharded.drop("sequence").mapInPandas(_build(borders), _COLUMNS), "prefix-nodes")
    discard(sequences, different)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("node IS NOT NULL").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_id"))
    every = nodes.where("node IS NULL").unionByName(merged, allowMissingColumns=True).join(parents, "parent", "left")
    parent_id = F.when(F.col("depth") > 0, F.coalesce("merged_id", "parent_conv_id"))
    return every.select(
        F.nullif("conv_id", F.lit(_NO_ID)).alias("conv_id"),
        "depth",
        F.nullif(parent_id, F.lit(_NO_ID)).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
