"""Fingerprints of documents from spot signatures.

A spot signature is a very common word with the next content words after it.  Running text is full of
such spots; menus, tables and lists have few, so the signatures follow what a page says.  A fingerprint
is the set of a text's signatures as a string.  Fingerprints are compared by Jaccard similarity; the
sizes of two sets alone bound it, so most pairs are settled without looking inside.  The search for alike
ones splits them by size, so that each part needs only the one below it, and meets there by signatures.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import materialize
from tillroll.llm.words import batches, mixed, word_hashes

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he in is it not of on or that the their they this to was were "
    "which will with you aber als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht "
    "sich sie sind und von wie zu zum au aux avec ce ces dans de du elle en est et il ils je la le les mais ne nous ou où "
    "par pas pour que qui sa se ses son sur un une vous al como con del el ella ellos está las lo los más no o para pero "
    "por si sin su sus te una y"
).split()
#: Content words that follow an anchor in a signature.
CHAIN = 2
_PUNCTUATION = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else c for c in range(256))
_ANCHOR_HASHES = np.sort(word_hashes([w.encode() for w in ANCHORS])[0])


def signatures(texts: list[str], chain: int = CHAIN) -> list[np.ndarray]:
    """The sorted spot signatures of each text, as 32-bit numbers.

    Case and ASCII punctuation don't matter.  A text without any spot gets one signature of all its
    bytes, so that only equal ones of that kind are alike.
    """
    out: list[np.ndarray] = []
    for _, some in batches([t.lower() for t in texts]):
        words, first = word_hashes([t.translate(_PUNCTUATION) for t in some])
        text = np.repeat(np.arange(len(some)), np.diff(first))
        at = np.minimum(np.searchsorted(_ANCHOR_HASHES, words), len(_ANCHOR_HASHES) - 1)
        anchor = _ANCHOR_HASHES[at] == words
        content = np.flatnonzero(~anchor)
        spots = np.flatnonzero(anchor)
        following = np.searchsorted(content, spots)
        whole = following + chain <= len(content)
        spots, following = spots[whole], following[whole]
        whole = text[content[following + chain - 1]] == text[spots] if len(spots) else np.zeros(0, bool)
        spots, following = spots[whole], following[whole]
        found = words[spots]
        for k in range(chain):
            found = mixed(found * np.uint64(31) + words[content[following + k]])
        short = (found >> np.uint64(32)).astype("<u4")
        cuts = np.searchsorted(text[spots], np.arange(len(some) + 1))
        for k, raw in enumerate(some):
            own = np.unique(short[cuts[k] : cuts[k + 1]])
            if not len(own):
                own = (word_hashes([raw.hex().encode()])[0] >> np.uint64(32)).astype("<u4") if raw else np.zeros(1, "<u4")
            out.append(own)
    return out


def encode_set(values: np.ndarray) -> str:
    """A sorted set of 32-bit numbers as text."""
    return base64.b64encode(values.astype("<u4").tobytes()).decode()


def decode_set(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 if it is below ``least``.

    The smaller size over the larger is the most it can be; below ``least`` the sets aren't compared.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    found = common / (len(a) + len(b) - common)
    return found if found >= least else 0.0


def fingerprint_rows(rows: pd.DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]]) -> pd.DataFrame:
    """What ``fingerprint_texts`` does, for some rows inside a task."""
    sets = {column: signatures(rows[column].fillna("").tolist()) for column in columns}
    out = rows.drop(columns=list(columns))
    for column, name in columns.items():
        if name:
            out[name] = [encode_set(s) for s in sets[column]]
    for name, (a, b) in pairs.items():
        out[name] = [jaccard(x, y) for x, y in zip(sets[a], sets[b])]
    return out


def _fingerprint(columns: dict[str, str], pairs: dict[str, tuple[str, str]]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                yield fingerprint_rows(frame.iloc[at : at + 500], columns, pairs)

    return run


def fingerprint_texts(
    docs: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Replace text columns by their fingerprints and add how alike some are.

    ``columns`` maps each text column to the name of its fingerprint, or to "" if only its likeness is
    wanted.  ``pairs`` maps the name of a likeness, from 0 to 1, to two text columns.  All other columns
    stay.  Null texts count as empty; equal texts have equal fingerprints.
    """
    pairs = pairs or {}
    added = [n for n in (*columns.values(), *pairs) if n]
    if clash := set(added) & (set(docs.columns) - columns.keys()):
        raise ValueError(f"columns named like added ones: {sorted(clash)}")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in columns]
    added = [f"`{n}` string" for n in columns.values() if n] + [f"`{n}` double" for n in pairs]
    return docs.mapInPandas(_fingerprint(columns, pairs), ", ".join(kept + added))


def alike_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of different fingerprints with a Jaccard similarity of at least ``least``.

    ``prints`` has doc_id and fingerprint, as ``fingerprint_texts`` makes it; other columns and null
    fingerprints are ignored.  Documents with equal fingerprints are compared once, under the least doc_id
    among them (null if they have none).

    Two sets that are alike enough share one of their rarest signatures: each has at most ``1 - least`` of
    its own without the other.  So a set is looked up by only that many, and common signatures,
    which would bring unlike sets together, are hardly ever among them.

    Returned: doc_id and other_id (of the smaller set and the larger one) and similarity.
    """
    if not 0 < least < 1:
        raise ValueError("least must be between 0 and 1")
    raw = F.unbase64("fingerprint")
    signature = lambda at: F.conv(F.hex(F.substring(raw, at, F.lit(4))), 16, 10).cast("bigint")
    sets = prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    sets = materialize(
        sets.select(
            F.md5("fingerprint").alias("key"), "doc_id",
            F.transform(F.sequence(F.lit(1), F.length(raw), F.lit(4)), signature).alias("signatures"),
        ),
        "signature-sets",
    )
    spots = sets.select("key", F.explode("signatures").alias("signature"))
    counts = spots.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
    ranked = spots.join(counts, "signature").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("spots"))
    size = F.size("spots")
    looked_up = F.slice("spots", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    ranked = ranked.select("key", size.alias("size"), F.explode(looked_up).alias("spot")).where("spot.n > 1")
    ranked = materialize(ranked.select("key", "size", "spot.signature"), "rare-signatures")

    # sizes of alike sets are less than a part apart
    part = F.log("size") / -math.log(least)
    parts = F.sequence(F.floor(part), F.floor(part + 1 + 1e-9))
    small = ranked.select("signature", F.explode(parts).alias("part"), F.struct("size", "key").alias("small"))
    large = ranked.select("signature", F.floor(part).alias("part"), F.struct("size", "key").alias("large"))
    met = small.join(large, ["part", "signature"]).where(
        (F.col("small") < F.col("large")) & (F.col("small.size") >= F.col("large.size") * least - 1e-9)
    )
    pairs = met.select(F.col("small.key").alias("small"), F.col("large.key").alias("large")).distinct()
    a = sets.select(F.col("key").alias("small"), "doc_id", F.col("signatures").alias("own"))
    b = sets.select(F.col("key").alias("large"), F.col("doc_id").alias("other_id"), F.col("signatures").alias("others"))
    common = F.size(F.array_intersect("own", "others"))
    similarity = common / (F.size("own") + F.size("others") - common)
    compared = pairs.join(a, "small").join(b, "large").select("doc_id", "other_id", similarity.alias("similarity"))
    return compared.where(F.col("similarity") >= least - 1e-12)
