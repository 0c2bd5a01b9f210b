"""A document quality classifier: naive Bayes features under a linear support vector machine.

A text is read as the shapes of its words: runs of lower-case letters, capitals
and digits become ``a``, ``A`` and ``9``, other signs stay, and a word equal to
the one before it is ``=``.  The features are n-grams of one to three shapes,
each at up to four levels of how much of the text it covers.  They depend on how
a text is written, not on its language or subject.

Each present feature counts with its log-count ratio between good and bad
documents.  A hinge-loss model over these is fitted by dual coordinate descent,
and a logistic curve turns its margin into the probability of a good document.

The model is fitted on at most ``max_fit`` labelled rows, drawn by hash, so the
driver's part is bounded.  Scoring needs one pass over the texts and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import whole

BUCKETS = 1 << 18  # hashed features
MAX_FIT = 20_000  # labelled rows that a model is fitted on, at most
LEVELS = (0.0, 0.03, 0.15, 0.5)  # shares of the text's words from which a feature's levels count
HELD_FOLDS = 5  # one labelled row in so many is kept for the logistic curve
PENALTY = 1.0  # upper bound of the dual variables
EPOCHS = 20

_RUNS = [(re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"), (re.compile(r"\d+"), "9"), (re.compile(r"(\W)\1+"), r"\1\1")]


@lru_cache(maxsize=1 << 17)
def _shape(word: str) -> int:
    for pattern, sign in _RUNS:
        word = pattern.sub(sign, word)
    return crc32(word.encode())


def features(text: str) -> np.ndarray:
    """Sorted distinct feature numbers of a text; one reserved number for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(1, np.int32)
    shapes = np.fromiter(map(_shape, words), np.uint64, len(words))
    same = np.fromiter((a == b for a, b in zip(words, words[1:])), bool, len(words) - 1)
    shapes[1:][same] = 1
    found = []
    grams = np.zeros(0, np.uint64)
    for n in (1, 2, 3):
        if len(shapes) < n:
            break
        grams = shapes if n == 1 else grams[:-1] * np.uint64(0x9E3779B97F4A7C15) + shapes[n - 1 :]
        kinds, counts = np.unique(grams, return_counts=True)
        for level, share in enumerate(LEVELS):
            mixed = (kinds[counts >= share * len(grams)] + np.uint64(4 * n + level)) * np.uint64(0xD6E8FEB86659FD93)
            found.append(mixed >> np.uint64(46))
    return np.unique(np.concatenate(found)).astype(np.int32)


@dataclass
class QualityModel:
    """Feature weights and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        margins = np.array([_margin(self.weights, r) for r in rows], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def score(self, text: Column) -> Column:
        """Probability of a good document, 0 to 1 (NULL text: as an empty one)."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probability(map(features, texts)), dtype="float64")

        return scored(whole(text))


def _margin(weights: np.ndarray, row: np.ndarray) -> float:
    return weights[row].sum() / np.sqrt(len(row))


def fit_rows(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit a model on feature rows and their labels (True: good)."""
    if good.all() or not good.any():  # one class or no rows: its share is all that is known
        return QualityModel(np.zeros(BUCKETS), 0.0, 3.0 if len(good) and good.all() else -3.0 if len(good) else 0.0)
    count = {c: np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == c]), minlength=BUCKETS) + 1.0 for c in (True, False)}
    ratio = np.log(count[True] / count[True].sum()) - np.log(count[False] / count[False].sum())

    fold = np.arange(len(rows)) % HELD_FOLDS == 0
    if len(set(good[fold])) < 2 or len(set(good[~fold])) < 2:
        fold = np.zeros(len(rows), bool)
    plane = _dual_descent([r for r, f in zip(rows, fold) if not f], good[~fold], ratio)
    weights = plane * ratio
    judged = fold if fold.any() else ~fold
    margins = np.array([_margin(weights, r) for r, f in zip(rows, judged) if f])
    return QualityModel(weights, *_logistic(margins, good[judged]))


def _dual_descent(rows: list[np.ndarray], good: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Hinge-loss weights of the scaled features: one dual variable a row, solved in turn."""
    plane, duals, rng = np.zeros(len(ratio)), np.zeros(len(rows)), np.random.default_rng(0)
    sign = np.where(good, 1.0, -1.0)
    values = [ratio[r] / np.sqrt(len(r)) for r in rows]
    norms = [max(v @ v, 1e-12) for v in values]
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * (plane[rows[i]] @ values[i]) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), PENALTY)
            if new != duals[i]:
                plane[rows[i]] += (new - duals[i]) * sign[i] * values[i]
                duals[i] = new
    return plane


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by damped Newton steps with smoothed targets."""
    n1, n0 = good.sum(), (~good).sum()
    aim = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - aim) + 1e-3 * w)
    return float(w[0]), float(w[1])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the rows that a model must not learn from: one in ``folds``, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_fit: int = MAX_FIT) -> QualityModel:
    """Fit on the labelled documents that are not held out, at most ``max_fit`` of them.

    Labels without ``doc_id`` or ``quality`` are ignored, repeated ones count
    once.  Without any usable label every text scores one half.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    drawn = known.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(max_fit)

    @F.pandas_udf("array<int>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = sample.select("doc_id", "quality", described(whole(F.col("text"))).alias("f")).toPandas()
    found = sorted(zip(found["doc_id"], found["quality"], found["f"].map(tuple)))
    return fit_rows([np.array(f, np.int32) for _, _, f in found], np.array([q == 1 for _, q, _ in found], bool))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score`` for every row of ``docs``."""
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
