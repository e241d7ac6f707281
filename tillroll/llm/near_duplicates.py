"""Documents whose sets of word shingles are alike: a similarity join over a MinHash forest.

Every text has a string of labels in each of a few trees, the minima of its hashed shingles.  A tree is these
strings as sorted numbers, so texts below one node share the first bits of theirs.  Matches are looked for at
the full depth first: there, texts with a common prefix are nearly equal.  Each is verified against one of
them, and those within half the allowed distance form a ball, in which all are linked to each other without
a comparison.  Then the prefix is shortened until pairs at the threshold are found with the target recall,
and texts of different balls that share it are compared exactly, in blocks inside the tasks.

Texts that are equal are one class from the start and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import discard, materialize
from tillroll.llm.words import batches, mixed, shingle_hashes
from tillroll.operators.graph import connected_components

WIDTH, THRESHOLD, RECALL = 5, 0.8, 0.999
#: Trees, labels in each, and bits of a label.
TREES, DEPTH, LABEL_BITS = 16, 6, 10
#: Shingles of the texts of one prefix that are compared with each other at a time (8 bytes each).
BLOCK = 500_000


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which a pair at the threshold meets in some tree with the target recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def tree_labels(texts: list[str], width: int, trees: int = TREES, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Per text and tree its string of labels as one number, the first label in the highest bits; and its shingles."""
    seeds = mixed(np.arange(1, trees * depth + 1, dtype=np.uint64)) | np.uint64(1)
    out, sizes = np.zeros((len(texts), trees), np.int64), np.zeros(len(texts), np.int64)
    for at, some in batches(texts):
        runs, first = shingle_hashes(some, width)
        sizes[at : at + len(some)] = np.diff(first)
        for k, seed in enumerate(seeds):
            least = mixed(np.minimum.reduceat(runs * seed, first[:-1]))
            own = out[at : at + len(some), k // depth]
            own[:] = own << LABEL_BITS | (least >> np.uint64(64 - LABEL_BITS)).astype(np.int64)
    return out, sizes


def _sketch(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = frame.iloc[at : at + 1000]
                labels, sizes = tree_labels(rows.text.tolist(), width)
                ids = rows.doc_id.astype("Int64")
                yield pd.DataFrame({"doc_id": ids, "text_key": rows.text_key, "labels": list(labels), "size": sizes})

    return run


def _shingles(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows, sets = frame.iloc[at : at + 1000], []
                for _, some in batches(rows.text.tolist()):
                    runs, first = shingle_hashes(some, width)
                    sets += [np.unique(runs[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pd.DataFrame({"node": rows.node, "shingles": sets})

    return run


def _within(similarity: float):
    """Keep the texts whose shingles are at least so similar to those of their leader."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept, leader, known = [], None, np.zeros(0)
            for shingles, other in zip(frame.shingles, frame.leading):
                if other is not leader and other != leader:
                    leader, known = other, np.frombuffer(other, np.uint64)
                own = np.frombuffer(shingles, np.uint64)
                common = len(np.intersect1d(own, known, assume_unique=True))
                kept.append(common >= similarity * (len(own) + len(known) - common) * (1 - 1e-12))
            yield frame.loc[np.array(kept, bool), ["node", "ball"]]

    return run


def common_shingles(sets: list[np.ndarray], firsts: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of ``sets`` (sorted, without repeats) with common elements: first, second, their number.

    With ``firsts`` only pairs whose first is among that many sets.
    """
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0]), np.array([1]), np.array([n])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(np.diff(values[order], prepend=values[order[0]] - np.uint64(1)))
    sizes = np.diff(np.append(starts, len(values)))
    group = np.empty(len(values), np.int64)
    group[order] = np.repeat(np.arange(len(starts)), sizes)
    owners, out, at = owner[order], [], 0
    for i, s in enumerate(sets[:firsts]):
        mine = group[at : at + len(s)]
        at += len(s)
        mine = mine[sizes[mine] > 1]
        n = sizes[mine]
        places = np.repeat(starts[mine] - (n.cumsum() - n), n) + np.arange(n.sum())
        common = np.bincount(owners[places], minlength=len(sets))
        later = np.flatnonzero(common[i + 1 :]) + i + 1
        out.append((np.full(len(later), i), later, common[later]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _compare(threshold: float, shift: int):
    """Compare the texts that meet; per text with links: their number and the least text it is linked to."""

    def links(rows: list[tuple]) -> tuple[np.ndarray, ...] | None:
        if len(rows) < 2:
            return None
        tree, across = rows[0][0], rows[0][3]
        sides, node, ball, copies = (np.array([r[k] for r in rows]) for k in (4, 5, 6, 7))
        sets = [np.frombuffer(r[9], np.uint64) for r in rows]
        size = np.array([len(s) for s in sets])
        a, b, common = common_shingles(sets, int((sides == sides[0]).sum()) if across else None)
        near = (common >= threshold * (size[a] + size[b] - common) * (1 - 1e-12)) & (ball[a] != ball[b])
        if across:
            near &= sides[a] != sides[b]
        a, b = a[near], b[near]
        if tree and len(a):  # a pair counts in the first tree where it meets
            prefixes = np.array([r[8][:tree] for r in rows]) >> shift
            new = ~(prefixes[a] == prefixes[b]).any(axis=1)
            a, b = a[new], b[new]
        if not len(a):
            return None
        n = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        root = node.copy()
        while True:
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            if (root == before).all():
                break
        linked = np.flatnonzero(n)
        return node[linked], n[linked].astype(np.int64), root[linked]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False, name=None):
                if held and held[-1][:4] != row[:4]:
                    out.append(links(held))
                    held = []
                held.append(row)
            if out := [x for x in out if x]:
                yield pd.DataFrame(dict(zip(("node", "links", "root"), map(np.concatenate, zip(*out)))))
        if last := links(held):
            yield pd.DataFrame(dict(zip(("node", "links", "root"), last)))

    return run


def _balls(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """node and ball: texts that are within half the allowed distance of the text that names their ball.

    A text joins the least one with which it shares all labels of a tree, if that isn't in a ball itself.
    """
    groups = members.groupBy("tree", "label").agg(F.min("node").alias("ball"), F.count(F.lit(1)).alias("n")).where("n > 1")
    joined = members.join(groups.drop("n"), ["tree", "label"]).groupBy("node").agg(F.min("ball").alias("ball"))
    joined = materialize(joined, "nearly-equal")
    leaders = joined.where("node = ball").select("ball").join(sets.select(F.col("node").alias("ball"), F.col("shingles").alias("leading")), "ball")
    pairs = joined.where("node != ball").join(sets, "node").join(leaders, "ball")
    pairs = pairs.select("node", "ball", "shingles", "leading")
    balls = materialize(pairs.mapInPandas(_within((1 + threshold) / 2), "node bigint, ball bigint"), "balls")
    discard(joined)
    return balls


def _meetings(members: DataFrame) -> DataFrame:
    """Who is compared with whom among the texts of each prefix: one row per text and block that it is in.

    If most texts are in one ball, they needn't be compared with each other: they are dealt to blocks once, and
    all others visit them there.  The others also meet among themselves, in pairs of blocks.
    """
    per_ball = members.groupBy("tree", "prefix", "ball").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("who"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("who_too")
    )
    groups = per_ball.groupBy("tree", "prefix").agg(
        F.sum("n").alias("n"), F.sum("size").alias("all_size"), F.max(F.struct("n", "ball", "size")).alias("most"),
        F.bit_xor("who").alias("who"), F.bit_xor("who_too").alias("who_too"),
    )
    # the same texts often meet in many trees: the first of those is enough
    met = groups.where("n > most.n").groupBy("n", "all_size", "most", "who", "who_too").agg(F.min(F.struct("tree", "prefix")).alias("at"))
    members = members.join(met.select("at.*", "n", "all_size", "most"), ["tree", "prefix"])
    majority = 2 * F.col("most.n") > F.col("n")
    home = majority & (F.col("ball") == F.col("most.ball"))
    home_size = F.when(majority, F.col("most.size")).otherwise(0)
    place = F.xxhash64("node")
    homes, blocks = F.ceil(home_size / BLOCK).cast("int"), F.greatest(F.ceil((F.col("all_size") - home_size) / BLOCK), F.lit(1)).cast("int")
    block = F.pmod(place, blocks).cast("int")

    def at(first, second, across, side):
        return F.struct(first.cast("int").alias("low"), second.cast("int").alias("high"), across.cast("boolean").alias("across"), side.cast("int").alias("side"))

    among = F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: at(F.least(block, o), F.greatest(block, o), block != o, block))
    visits = F.transform(F.sequence(F.lit(1), homes), lambda h: at(-h, -h, F.lit(True), F.lit(0)))
    own = -1 - F.pmod(place, F.greatest(homes, F.lit(1)))
    stays = F.array(at(own, own, F.lit(True), F.lit(1)))
    where = F.when(home, stays).when(homes > 0, F.concat(among, visits)).otherwise(among)
    found = members.select("tree", "prefix", "node", "ball", F.explode(where).alias("at")).select("tree", "prefix", "node", "ball", "at.*")
    return found.withColumn("pair", F.shiftleft(F.col("low").cast("bigint"), 32) + F.col("high")).drop("low", "high")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH, recall: float = RECALL) -> DataFrame:
    """Per document its class of near duplicates and the number of documents it is linked to.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``; classes are what links connect.  ``docs`` has doc_id and text; other columns are
    ignored.  A null text counts as empty; texts without words are linked to each other, texts of fewer
    than ``width`` words to those of the same words.  Repeated rows are copies of each other.

    Returned per row of ``docs``: doc_id, class_id (the least doc_id of the class; if it has none, or
    another class has that name, a number of its own), n_links (other documents at or above the threshold, equal texts included) and
    text_key (the MD5 of its text).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.md5("text"))
    sketched = texts.mapInPandas(_sketch(width), "doc_id bigint, text_key string, labels array<bigint>, size bigint")
    sketches = materialize(sketched, "sketches")
    classes = sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels"), F.first("size").alias("size")
    )
    # ids may repeat, so a text is known by a number made from it
    classes = materialize(classes.withColumn("node", F.xxhash64("text_key")), "text-classes")

    shift = LABEL_BITS * (DEPTH - prefix_length(threshold, recall))
    members = classes.select("node", "size", F.posexplode("labels").alias("tree", "label")).withColumn("prefix", F.shiftright("label", shift))
    shared = members.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = materialize(members.join(shared.drop("n"), ["tree", "prefix"]), "candidates")

    # one row of each candidate text: that of its least doc_id
    wanted = classes.join(candidates.select("node").distinct(), "node", "left_semi")
    wanted = wanted.select("node", "text_key", F.coalesce("least", "node").alias("id"))
    own = texts.select("text", "text_key", F.coalesce("doc_id", F.xxhash64("text_key")).alias("id"))
    found = own.join(wanted, ["text_key", "id"]).dropDuplicates(["text_key", "id"])
    sets = materialize(found.select("node", "text").mapInPandas(_shingles(width), "node bigint, shingles binary"), "shingles")

    balls = _balls(candidates, sets, threshold)
    members = candidates.select("tree", "prefix", "node", "size").join(balls, "node", "left").withColumn("ball", F.coalesce("ball", "node"))
    meetings = materialize(_meetings(members), "meetings")
    group = ["tree", "prefix", "pair", "across"]
    compared = (
        meetings.join(classes.select("node", "copies", "labels"), "node")
        .join(sets, "node")
        .select(*group, "side", "node", "ball", "copies", "labels", "shingles")
        .repartition(*group)
        .sortWithinPartitions(*group, "side")
        .mapInPandas(_compare(threshold, shift), "node bigint, links bigint, root bigint")
    )
    compared = materialize(compared, "links")
    discard(candidates, sets, meetings)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    edges = compared.where("node != root").select(F.col("node").alias("src"), F.col("root").alias("dst"))
    labels = connected_components(edges.unionByName(balls.select(F.col("node").alias("src"), F.col("ball").alias("dst"))))

    in_ball = balls.unionByName(balls.select(F.col("ball").alias("node"), "ball").distinct())
    in_ball = in_ball.join(classes.select("node", "copies"), "node")
    sizes = in_ball.groupBy("ball").agg(F.sum("copies").alias("ball_copies"))
    in_ball = in_ball.join(sizes, "ball").select("node", "ball_copies")
    found = classes.join(links, "node", "left").join(in_ball, "node", "left").join(labels, "node", "left").select(
        "text_key",
        "least",
        F.coalesce("component", "node").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("ball_copies", "copies") - 1).alias("n_links"),
    )
    found = materialize(found, "found-classes")
    discard(classes, balls, compared)
    # of classes with the same least doc_id, one is named by it
    named = found.groupBy("class").agg(F.min("least").alias("class_id")).where("class_id IS NOT NULL")
    named = materialize(named.groupBy("class_id").agg(F.min("class").alias("class")), "class-names")
    found = found.join(named, "class", "left").withColumn("class_id", F.coalesce("class_id", "class"))
    return sketches.select("doc_id", "text_key").join(found, "text_key").select("doc_id", "class_id", "n_links", "text_key")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """Keep one document of each class of near duplicates, that with the least doc_id.

    ``docs`` has doc_id and text; all columns stay.  Of equal texts with that doc_id one stays.
    """
    classes = near_duplicates(docs, threshold, width)
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    key = F.md5(F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.xxhash64(key)).alias("id"), key.alias("text_key"))
    first = first.select(F.coalesce("doc_id", F.xxhash64("text_key")).alias("id"), "text_key")
    return rows.join(first, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")
