"""Word sequences that occur together more often than their parts would by chance.

Every place in the corpus where a word starts is a suffix.  Suffixes are routed by their leading words, so
that all that begin alike meet in one task, where a multikey three-way quicksort orders pointers to them:
the pointers whose word equals the pivot's are the occurrences of one phrase, and are sorted on by their
next word.  A part that is too small to hold a frequent phrase is abandoned.

Leading pairs are counted first.  A suffix ends where its next pair of words is rare, as no frequent phrase
goes on there, so most of the corpus is never sent.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import materialize
from tillroll.llm.words import batches, mixed, word_hashes

MOST_WORDS, LEAST_COUNT, TOP = 5, 100, 2000
#: Pairs or suffixes, and different words, that a task gathers before it sends them on.
HELD, WORDS_HELD = 500_000, 200_000
#: Words of the corpus for each group of suffixes that are sorted together.
GROUP_WORDS = 2_000_000
#: The filter of frequent pairs has two to this power bits (8 MB), whatever the size of the corpus.
FILTER_BITS = 26
#: A to Z in lower case; what ends a piece as a line feed, a tab as a space.
_FOLD = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class Words:
    """The words of some texts: a hash that depends on the language, too, and the piece each stands in."""

    def __init__(self, texts: list[bytes], languages: np.ndarray) -> None:
        texts = [t.translate(_FOLD) for t in texts]
        plain, first = word_hashes(texts)
        self.hashes = mixed(plain ^ np.repeat(languages, np.diff(first)))
        self.text = np.repeat(np.arange(len(texts)), np.diff(first))
        self.joined = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.joined, np.uint8)
        change = np.flatnonzero(np.diff((raw == 32) | (raw == 10), prepend=True))
        self.starts, self.ends = change[::2], change[1::2]
        self.piece = np.cumsum(raw == 10)[self.starts]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word and the next, and whether both stand in one piece."""
        together = np.append(self.piece[1:] == self.piece[:-1], False)
        return pair_hash(self.hashes, np.append(self.hashes[1:], np.uint64(0))), together


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(31) + second)


def _language(name: str) -> int:
    return int.from_bytes(hashlib.md5(name.encode("utf-8", "surrogatepass")).digest()[:8], "little")


def _words(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[Words, list[str]]]:
    known: dict[str, int] = {}
    for frame in frames:
        languages = frame.lang.tolist()
        for lang in set(languages) - known.keys():
            known[lang] = _language(lang)
        for at, some in batches(frame.text.tolist()):
            own = languages[at : at + len(some)]
            yield Words(some, np.array([known[x] for x in own], np.uint64)), own


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[int, list] = {}

    def rows() -> pd.DataFrame:
        names = ["word", "lang", "spelling", "n"]
        return pd.DataFrame([(w, *r) for w, r in held.items()], columns=names)

    for words, languages in _words(frames):
        found, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
        for word, i, count in zip(found.view(np.int64).tolist(), at.tolist(), n.tolist()):
            if row := held.get(word):
                row[2] += count
            else:
                spelling = words.joined[words.starts[i] : words.ends[i]].decode("utf-8", "replace")
                held[word] = [languages[words.text[i]], spelling, count]
        if len(held) >= WORDS_HELD:
            yield rows()
            held.clear()
    yield rows()


def _by_group(groups: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of equal numbers in a sorted array: number, start and end."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return zip(groups[starts].tolist(), starts.tolist(), np.append(starts[1:], len(groups)).tolist())


def _count_pairs(group_bits: int):
    """Count pairs by hash; a group holds those whose first ``group_bits`` bits are equal."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def rows() -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            groups = (pairs >> np.uint64(64 - group_bits)).astype(np.int64)
            out = [(g, pairs[a:b].tobytes(), n[a:b].astype("<u4").tobytes()) for g, a, b in _by_group(groups)]
            return pd.DataFrame(out, columns=["group", "pairs", "counts"])

        for words, _ in _words(frames):
            pairs, together = words.pairs()
            held.append(pairs[together])
            if sum(map(len, held)) >= HELD:
                yield rows()
                held.clear()
        yield rows()

    return run


def _gathered(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group, which are neighbours, as one frame."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for key, rows in frame.groupby(keys, sort=False):
            if held and tuple(held[0][keys].iloc[0]) != key:
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def _filter_part(group_bits: int, least: int):
    """The part of the filter that belongs to each group: a bit for each hash beginning with a frequent pair."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(frames, ["group"]):
            pairs, place = np.unique(np.frombuffer(b"".join(rows.pairs), np.uint64), return_inverse=True)
            n = np.bincount(place, np.frombuffer(b"".join(rows.counts), "<u4"))
            bits = (pairs[n >= least] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            part = np.zeros(1 << (FILTER_BITS - group_bits), bool)
            part[bits & (len(part) - 1)] = True
            yield pd.DataFrame({"group": rows.group.iloc[:1], "bits": [np.packbits(part).tobytes()]})

    return run


def _route_suffixes(frequent, group_bits: int, most: int):
    """Send pairs by their hash and longer suffixes by their first three words, equal ones of a task together."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(np.frombuffer(frequent.value, np.uint8)).view(bool)
        held: list[np.ndarray] = []

        def rows() -> Iterator[pd.DataFrame]:
            suffixes = np.concatenate([np.zeros((0, most), np.uint64), *held])
            pair = pair_hash(suffixes[:, 0], suffixes[:, 1])
            yield from _packed(2, pair, pair, suffixes[:, :2])
            longer = suffixes[:, 2] != 0
            suffixes, third = suffixes[longer], pair_hash(pair[longer], suffixes[longer, 2])
            whole = third
            for k in range(3, most):
                whole = pair_hash(whole, suffixes[:, k])
            yield from _packed(3, third, whole, suffixes)

        def _packed(least_words: int, route: np.ndarray, whole: np.ndarray, suffixes: np.ndarray) -> Iterator[pd.DataFrame]:
            _, at, n = np.unique(whole, return_index=True, return_counts=True)
            groups = (route[at] >> np.uint64(64 - group_bits)).astype(np.int64)
            order = np.argsort(groups, kind="stable")
            suffixes, n = suffixes[at[order]], n[order].astype("<u4")
            sizes = (suffixes != 0).sum(axis=1).astype(np.uint8)
            out = []
            for g, a, b in _by_group(groups[order]):
                own = suffixes[a:b]
                out.append((least_words, g, sizes[a:b].tobytes(), own[own != 0].tobytes(), n[a:b].tobytes()))
            yield pd.DataFrame(out, columns=["least_words", "group", "sizes", "words", "counts"])

        for words, _ in _words(frames):
            pairs, together = words.pairs()
            goes_on = together & bits[pairs >> np.uint64(64 - FILTER_BITS)]
            at = np.flatnonzero(goes_on)
            suffixes = np.zeros((len(at), most), np.uint64)
            suffixes[:, 0] = words.hashes[at]
            alive = np.arange(len(at))
            for k in range(1, most):
                suffixes[alive, k] = words.hashes[at[alive] + k]
                alive = alive[goes_on[at[alive] + k]]
            held.append(suffixes)
            if sum(map(len, held)) >= HELD:
                yield from rows()
                held.clear()
        yield from rows()

    return run


def count_phrases(suffixes: np.ndarray, weights: np.ndarray, least: int, least_words: int = 1) -> list[tuple[list[int], int]]:
    """All phrases of ``least_words`` words or more that begin at least ``least`` suffixes, with their counts.

    A row of ``suffixes`` holds the words of one, closed by zeros; ``weights`` says how often it occurs.
    """
    found, depths = [], suffixes.shape[1]
    parts = [(np.arange(len(suffixes)), 0)]
    while parts:
        at, depth = parts.pop()
        if weights[at].sum() < least:
            continue
        words = suffixes[at, depth]
        pivot = words[len(words) // 2]
        parts += [(at[words < pivot], depth), (at[words > pivot], depth)]
        if not pivot:  # these suffixes end here
            continue
        same = at[words == pivot]
        n = int(weights[same].sum())
        if n >= least:
            if depth + 1 >= least_words:
                found.append((suffixes[same[0], : depth + 1].view(np.int64).tolist(), n))
            if depth + 1 < depths:
                parts.append((same, depth + 1))
    return found


def _sort_suffixes(least: int, most: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(frames, ["least_words", "group"]):
            sizes, words, n = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("sizes", "u1"), ("words", "<u8"), ("counts", "<u4")))
            suffixes = np.zeros((len(sizes), most), np.uint64)
            suffixes[np.arange(most) < sizes[:, None]] = words
            found = count_phrases(suffixes, n.astype(np.int64), least, int(rows.least_words.iloc[0]))
            yield pd.DataFrame(found, columns=["words", "n"])

    return run


def frequent_phrases(texts: DataFrame, n_words: int, least: int = LEAST_COUNT, most: int = MOST_WORDS) -> DataFrame:
    """words (their hashes) and n of all phrases of two to ``most`` words that occur at least ``least`` times.

    ``texts`` has text and lang, ``n_words`` is about how many words they hold.
    """
    spark = texts.sparkSession
    group_bits = min(20, max(6, math.ceil(math.log2(max(1, n_words / GROUP_WORDS)))))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = texts.mapInPandas(_count_pairs(group_bits), "group int, pairs binary, counts binary")
    counted = counted.repartition(tasks, "group").sortWithinPartitions("group")
    parts = counted.mapInPandas(_filter_part(group_bits, least), "group int, bits binary").collect()  # FILTER_BITS
    size = 1 << (FILTER_BITS - group_bits - 3)
    bits = bytearray(size << group_bits)
    for group, part in parts:
        bits[group * size : (group + 1) * size] = part
    routed = texts.mapInPandas(
        _route_suffixes(spark.sparkContext.broadcast(bytes(bits)), group_bits, most),
        "least_words int, group int, sizes binary, words binary, counts binary",
    )
    keys = ["least_words", "group"]
    return routed.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInPandas(
        _sort_suffixes(least, most), "words array<bigint>, n bigint"
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_WORDS, top: int = TOP) -> DataFrame:
    r"""The phrases of each language that stick together most.

    ``docs`` has text and lang; other columns are ignored.  A null text is empty, a null lang ``und``.
    Texts are split at ``.,;:!?`` and line ends into pieces and at white space into words; A to Z count as
    lower case.  A phrase is two to ``most`` words in a row in one piece.  It needs ``least`` occurrences,
    and may not be part of a longer phrase that is as frequent.  Cut in two after k words, its parts would
    meet by chance l * r / n times; the score is 1000 times its count over that, rounded down, at the cut
    where it is lowest (the first of these).  Repeated rows count; an empty table gives no phrase.

    Returned per language for the first ``top`` phrases by score, count (both descending) and spelling:
    lang, rank, phrase, a (its count), l and r (those of its parts), n (words of the language) and score.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = texts.mapInPandas(_count_words, "word bigint, lang string, spelling string, n bigint")
    spelled = [F.first(c).alias(c) for c in ("lang", "spelling")]
    words = materialize(counted.groupBy("word").agg(*spelled, F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    phrases = materialize(frequent_phrases(texts, n_words, least, most), "phrases")

    # a phrase in a longer one that is as frequent is also in one that is longer by a word
    shorter = F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1)))
    covered = phrases.where(F.size("words") > 2).select(shorter.alias("words"), "n").distinct()
    kept = phrases.join(covered, ["words", "n"], "left_anti")

    frequent = words.where(F.col("n") >= least)
    parts = phrases.unionByName(frequent.select(F.array("word").alias("words"), "n"))
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"head": F.slice("words", 1, F.col("k")), "rest": F.slice("words", F.col("k") + 1, most)})
    cuts = cuts.join(parts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head")
    cuts = cuts.join(parts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    first = frequent.select(F.col("word").alias("first"), "lang").join(totals, "lang")
    cuts = cuts.withColumn("first", F.get("words", F.lit(0))).join(first, "first")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "l", "r")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide["n"] * wide["total"], wide["l"] * wide["r"])
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("words", "n", "lang", "total").agg(best)

    placed = kept.select("words", F.posexplode("words").alias("at", "word")).join(frequent.select("word", "spelling"), "word")
    spellings = placed.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("spelled"))
    spellings = spellings.select("words", F.array_join("spelled.spelling", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = scored.join(spellings, "words").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score",
    )
