"""A quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosting import Trees, fit_trees
from tillroll.llm.labelled import held_out, training_rows
from tillroll.llm.words import batches, mixed, word_hashes

#: About how many labelled documents the trees are fitted to.
MOST_LABELLED = 20_000
#: Kinds of characters whose shares of a text are features; letters beyond ASCII are bytes from 128 on.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&", "|<>{}[]\\/=_^~+", "\"'()-", "\n"]
FEATURES = [
    "bytes", "words", "lower", "upper", "digits", "stops", "exclamations", "symbols", "markup", "quotes", "line_feeds",
    "other_letters", "word_length", "distinct_words", "commonest_word", "distinct_pairs", "distinct_lines",
]
_KIND_OF = np.zeros((256, len(_KINDS) + 1))
for _k, _some in enumerate(_KINDS):
    _KIND_OF[[ord(c) for c in _some], _k] = 1
_KIND_OF[128:, -1] = 1


def statistics(texts: list[str]) -> np.ndarray:
    """The ``FEATURES`` of each text; those of an empty text are all 0."""
    out = np.zeros((len(texts), len(FEATURES)))
    for at, some in batches(texts):
        words, first = word_hashes(some)
        for k, raw in enumerate(some):
            own = words[first[k] : first[k + 1]]
            if not len(own):
                continue
            kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND_OF / len(raw)
            times = np.unique(own, return_counts=True)[1]
            pairs = len(np.unique(own[1:] + mixed(own[:-1]))) / max(1, len(own) - 1)
            lines = [line for line in raw.split(b"\n") if line]
            more = [len(raw) / len(own), len(times) / len(own), times.max() / len(own), pairs, len(set(lines)) / max(1, len(lines))]
            out[at + k] = [np.log(len(raw)), np.log(len(own)), *kinds, *more]
    return out


def quality(text: Column, model: Trees) -> Column:
    """The score (0 to 1) of each whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(model.probability(statistics(some.tolist())))

    return score(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Trees:
    """Fit the trees to about ``most`` labelled documents that aren't held out."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame(statistics(frame.text.tolist()), columns=FEATURES)
            yield found.assign(doc_id=frame.doc_id.to_numpy(), label=frame.label.to_numpy())

    rows = training_rows(docs, labels, "quality", most).mapInPandas(
        run, ", ".join(f"{f} double" for f in FEATURES) + ", doc_id bigint, label int"
    )
    found = rows.toPandas().sort_values(["doc_id", *FEATURES])  # as many rows as the sample
    return fit_trees(found[FEATURES].to_numpy(float), found.label.to_numpy(float))


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score all documents for quality.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (0 or 1); other columns are ignored.
    A null text counts as empty.  Without usable labels every document gets the same score.

    Returned per row of ``docs``: doc_id, held_out (its label wasn't used), score (higher: better) and
    predicted (1 from ``threshold`` on).
    """
    model = fit_quality(docs, labels)
    scored = docs.select("doc_id", quality(F.col("text"), model).alias("score"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
