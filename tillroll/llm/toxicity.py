"""A toxicity classifier: boosted trees over dense features, with calibrated scores.

Two lexicons give the main features: a fixed one of insults, and one learned from labelled documents, of
words and word beginnings that toxic texts have much more often.  Word beginnings catch inflected and
compound forms.  The trees see how dense such words are, how close they stand to "you" in four languages,
and the rates of capitals, punctuation and obfuscated words, never the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from tillroll.llm.labelled import held_out, training_rows
from tillroll.llm.storage import materialize
from tillroll.llm.words import batches, beginning_hashes, word_hashes

#: About how many labelled documents the lexicon and the trees are fitted to.
MOST_LABELLED = 20_000
#: Insults in English, German, French and Spanish.
INSULTS = (
    "arsehole asshole bastard bitch clown crap cretin disgusting dumb filthy fool freak idiot idiots imbecile jerk loser "
    "losers moron morons pathetic pig scum scumbag shit shut stupid sucker trash ugly vermin worthless wretch "
    "abschaum arsch arschloch blöd dreck drecksack dumm dummkopf ekelhaft hure idioten miststück scheiße schwein trottel "
    "versager abruti con connard connasse crétin débile imbécile merde minable ordure pourriture putain salaud salope "
    "basura cabrón cerdo escoria estúpido gilipollas idiota inútil mierda patético pendejo perdedor puta tonto"
).split()
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()
FEATURES = [
    "insults", "any_insult", "near_you", "learned", "learned_most", "learned_strong", "strong_words", "capitals",
    "exclamations", "punctuation", "obfuscated", "words",
]
#: Lengths in bytes of the word beginnings that are looked at.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words between an insult and "you" that still count as close.
NEAR = 5
#: A term is learned if so many toxic documents have it, and its weight is so high; strong ones count apart.
LEAST_DOCUMENTS, LEAST_WEIGHT, STRONG = 3, 1.5, 3.0

_SPACES = bytes(32 if chr(c) in ".,;:!?\"()[]" else c for c in range(256))
#: Digits and signs that stand in for letters.
_PLAIN = bytes.maketrans(b"013457@$!", b"oieastasi")
_UPPER, _LETTER, _SIGN = (np.zeros(256, bool) for _ in range(3))
_UPPER[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SIGN[list(b"0123456789*@$#!_")] = True


def _known(words: list[str]) -> np.ndarray:
    return np.sort(word_hashes([w.encode() for w in words])[0])


_INSULTS, _SECOND_PERSON = _known(INSULTS), _known(SECOND_PERSON)


def _find(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


@dataclass
class Lexicon:
    """Terms by hash, ascending, each with the log of how much commoner it is in toxic documents."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, hashes: list[np.ndarray]) -> np.ndarray:
        """Per word the highest weight of the word and its beginnings, or 0."""
        best = np.zeros(len(hashes[0]))
        for some in hashes:
            at = _find(some, self.terms)
            hit = np.flatnonzero(at >= 0)
            best[hit] = np.maximum(best[hit], self.weights[at[hit]])
        return best


def _per_text(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``x`` from each place in ``first`` up to the next."""
    return np.add.reduceat(x.astype(float), first)


def features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """The ``FEATURES`` of each text; those of a text without words are all 0."""
    out = np.zeros((len(texts), len(FEATURES)))
    for at, some in batches(texts):
        low = [t.lower().translate(_SPACES) for t in some]
        hashes, first = beginning_hashes(low, BEGINNINGS)
        n = np.diff(first)
        full = np.flatnonzero(n)
        if not len(full):
            continue
        start, words = first[:-1][full], n[full]
        insult = _find(hashes[0], _INSULTS) >= 0
        weight = lexicon.weigh(hashes)
        strong = weight >= STRONG
        you = np.flatnonzero(_find(hashes[0], _SECOND_PERSON) >= 0)
        near = np.zeros(len(insult), bool)
        if len(you):
            bad = np.flatnonzero(insult | strong)
            text = np.repeat(np.arange(len(some)), n)
            after = np.searchsorted(you, bad)
            for beside in (you[np.minimum(after, len(you) - 1)], you[np.maximum(after - 1, 0)]):
                near[bad[(np.abs(beside - bad) <= NEAR) & (text[beside] == text[bad])]] = True
        raw = np.frombuffer(b"\n".join(some) + b"\n", np.uint8)
        from_byte = np.concatenate([[0], np.cumsum([len(t) + 1 for t in some])[:-1]])[full]
        letter, sign = _LETTER[raw], _SIGN[raw]
        hidden = np.zeros(len(raw), bool)
        hidden[1:-1] = letter[:-2] & sign[1:-1] & letter[2:]
        hidden_insult = (_find(word_hashes([t.translate(_PLAIN) for t in low])[0], _INSULTS) >= 0) & ~insult
        letters = np.maximum(_per_text(letter, from_byte), 1)
        insults, strong_words = _per_text(insult, start), _per_text(strong, start)
        out[at + full] = np.stack(
            [
                insults / words,
                np.log1p(insults),
                _per_text(near, start) / words,
                _per_text(weight, start) / words,
                np.maximum.reduceat(weight, start),
                strong_words / words,
                np.log1p(strong_words),
                _per_text(_UPPER[raw], from_byte) / letters,
                _per_text(raw == 33, from_byte) / words,
                _per_text((raw > 32) & ~letter, from_byte) / words,
                (_per_text(hidden, from_byte) + _per_text(hidden_insult, start)) / words,
                np.log(words),
            ],
            axis=1,
        )
    return out


def _count_terms(only: np.ndarray | None):
    """Count the documents of each fold that have a term; ``only``: some terms, ascending."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fold, rows in frame.groupby("fold"):
                found = []
                for _, some in batches(rows.text.tolist()):
                    hashes, first = beginning_hashes([t.lower().translate(_SPACES) for t in some], BEGINNINGS)
                    text = np.repeat(np.arange(len(some)), np.diff(first))
                    for h in hashes:
                        own = np.flatnonzero(h != 0 if only is None else _find(h, only) >= 0)
                        own = own[np.argsort(h[own], kind="stable")]  # by term, then by text
                        again = (np.diff(h[own]) == 0) & (np.diff(text[own]) == 0)
                        found.append(np.delete(h[own], np.flatnonzero(again)))
                terms, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"term": terms.view(np.int64), "fold": fold, "n": n})

    return run


def _term_counts(rows: DataFrame, only: np.ndarray | None = None) -> DataFrame:
    counted = rows.select("text", "fold").mapInPandas(_count_terms(only), "term bigint, fold int, n bigint")
    return counted.groupBy("term").agg(*(F.sum(F.when(F.col("fold") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)))


def learn_lexicons(rows: DataFrame) -> list[Lexicon]:
    """Learn five lexicons from labelled rows: one without each fold, then one from all.

    Documents are scored for training with the lexicon that hasn't seen them.  What comes to the driver
    is bounded by the labelled sample: the terms that several of its toxic documents share.
    """
    folds = [f"n{k}" for k in range(4)]
    sizes = {(r.label, r.fold): r.n for r in rows.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic = _term_counts(rows.where("label = 1")).where(f"{' + '.join(folds)} >= {LEAST_DOCUMENTS}").toPandas()
    terms = np.sort(toxic.term.to_numpy(np.int64).view(np.uint64))
    toxic = toxic.set_index("term").loc[terms.view(np.int64), folds].to_numpy(float)
    clean = _term_counts(rows.where("label = 0"), terms).toPandas().set_index("term")
    clean = clean.reindex(terms.view(np.int64), fill_value=0)[folds].to_numpy(float)
    out = []
    for without in (0, 1, 2, 3, None):
        used = [k for k in range(4) if k != without]
        n_toxic, n_clean = (sum(sizes.get((label, k), 0) for k in used) for label in (1, 0))
        has, lacks = toxic[:, used].sum(axis=1), clean[:, used].sum(axis=1)
        weight = np.log((has + 0.5) / (n_toxic + 1)) - np.log((lacks + 0.5) / (n_clean + 1))
        kept = (has >= LEAST_DOCUMENTS) & (weight >= LEAST_WEIGHT)
        out.append(Lexicon(terms[kept], weight[kept]))
    return out


@dataclass
class ToxicityModel:
    """All that scoring needs: the lexicon, the trees and the calibration of their scores."""

    lexicon: Lexicon
    trees: Trees
    calibrate: Isotonic

    def score(self, texts: list[str]) -> np.ndarray:
        return self.calibrate(self.trees.probability(features(texts, self.lexicon)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit lexicon, trees and calibration to about ``most`` labelled documents that aren't held out.

    Scores are calibrated on predictions for folds that neither the trees nor the lexicon had seen.
    """
    rows = materialize(training_rows(docs, labels, "toxic", most), "toxicity-sample")
    lexicons = learn_lexicons(rows)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fold, part in frame.groupby("fold"):
                found = pd.DataFrame(features(part.text.tolist(), lexicons[fold]), columns=FEATURES)
                yield found.assign(doc_id=part.doc_id.to_numpy(), label=part.label.to_numpy(), fold=fold)

    schema = ", ".join(f"{f} double" for f in FEATURES) + ", doc_id bigint, label int, fold int"
    found = rows.mapInPandas(run, schema).toPandas().sort_values(["doc_id", *FEATURES])  # as many rows as the sample
    x, y, fold = found[FEATURES].to_numpy(float), found.label.to_numpy(float), found.fold.to_numpy()
    unseen = np.zeros(len(y))
    for k in range(4):
        unseen[fold == k] = fit_trees(x[fold != k], y[fold != k]).probability(x[fold == k])
    return ToxicityModel(lexicons[-1], fit_trees(x, y), fit_isotonic(unseen, y))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1) of each whole text; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series(model.score(some.tolist()))

    return score(F.coalesce(text, F.lit("")))


def classify_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score all documents for toxicity.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1); other columns are ignored.  A
    null text counts as empty.  Without usable labels every document gets the same score.

    Returned per row of ``docs``: doc_id, held_out (its label wasn't used), score (higher: likelier toxic)
    and predicted (1 from ``threshold`` on).
    """
    model = fit_toxicity(docs, labels)
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
