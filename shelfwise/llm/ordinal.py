"""Cumulative-link regression of ordered grades on hashed text features.

A text's score is the sum of its features' weights. Ordered thresholds cut the
score into grades: the chance of a grade above ``k`` is the logistic function of
the score less threshold ``k``. All thresholds share the weights, so every
graded text teaches every threshold.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
#: A feature counts only if so many of the graded texts have it.
LEAST_TEXTS = 5
#: Features that take part in a fit unless its caller says otherwise.
STRONGEST = 4096
#: Letters that stand for the stem of a longer word.
STEM = 5
SHARES = (0.0, 0.05, 0.25, 0.5)
_WORD = re.compile(r"[^\W\d_]+")
_LOWER, _UPPER = re.compile(r"[a-zß-öø-ÿ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def text_features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text.

    They are its distinct words and the beginnings of longer ones, which
    inflected forms share, and how large a share of its words has each
    shape (such as capitals with marks behind) or repeats the word before.
    """
    text = text or ""
    features = set(_WORD.findall(text.lower()))
    features.update([f"{word[:STEM]}*" for word in features if len(word) > STEM])
    words = text.split()
    shapes = Counter(_UPPER.sub("A", _LOWER.sub("a", text)).split())
    shapes["="] = sum(map(str.__eq__, words, words[1:]))
    for shape, n in shapes.items():
        features.update(f"{shape} {share}" for share in SHARES if n > share * len(words))
    return np.fromiter((zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for f in features), np.int32)


@dataclass(frozen=True)
class OrdinalModel:
    """Grades in rising order, a threshold between each two, and a weight per bucket."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pd.Series) -> np.ndarray:
        """For each text, the chance of a grade above each threshold."""
        scores = np.array([self.weights[text_features(t)].sum(dtype=np.float64) for t in texts])
        return _logistic(scores.reshape(-1, 1) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _slopes(scores: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood by each text's score and by each threshold."""
    at = np.arange(len(ranks))
    tails = _logistic(scores[:, None] - thresholds)
    tails = np.hstack([np.ones((len(ranks), 1)), tails, np.zeros((len(ranks), 1))])
    slopes = tails * (1 - tails)
    below, above = slopes[at, ranks], slopes[at, ranks + 1]
    chance = np.maximum(tails[at, ranks] - tails[at, ranks + 1], 1e-12)
    by_threshold = (np.bincount(ranks, below / chance, minlength=tails.shape[1])
                    - np.bincount(ranks + 1, above / chance, minlength=tails.shape[1]))
    return (above - below) / chance, by_threshold[1:-1]


def _fit(rows: list[np.ndarray], ranks: np.ndarray, n_grades: int, penalty: float,
         steps: int, strongest: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Thresholds and sparse weights by accelerated proximal gradient steps.

    Features are scaled by how many texts have them, and an absolute penalty
    leaves weight only on those that tell grades apart. The ``strongest`` ones
    at the start take part; None stands for all.
    """
    n = len(rows)
    buckets, columns = np.unique(np.concatenate(rows), return_inverse=True)
    row_of = np.repeat(np.arange(n), [len(r) for r in rows])
    seen = np.bincount(columns)
    scale = np.sqrt(seen)
    share = np.array([(ranks > k).mean() for k in range(n_grades - 1)])
    thresholds = np.log((1 - share) / share)
    by_score, _ = _slopes(np.zeros(n), thresholds, ranks)
    pull = np.where(seen >= LEAST_TEXTS, np.abs(np.bincount(columns, by_score[row_of]) / scale), -1)
    chosen = np.zeros(len(buckets), bool)
    chosen[np.argsort(-pull, kind="stable")[:strongest]] = True
    chosen &= pull >= 0
    if not chosen.any():
        return thresholds, np.zeros(BUCKETS, np.float32)
    own = chosen[columns]
    row_of, columns = row_of[own], (np.cumsum(chosen) - 1)[columns[own]]
    buckets, scale = buckets[chosen], scale[chosen]

    def scores_of(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_of, (weights / scale)[columns], minlength=n)

    def back(by_text: np.ndarray) -> np.ndarray:
        return np.bincount(columns, by_text[row_of], minlength=len(buckets)) / scale

    spread = np.ones(len(buckets))  # largest eigenvalue of the features' products, by power iteration
    for _ in range(20):
        spread = back(scores_of(spread / np.linalg.norm(spread)))
    step = 1 / (0.5 * 1.1 * np.linalg.norm(spread))
    weights = ahead = np.zeros(len(buckets))
    pace = 1.0
    for _ in range(steps):
        by_score, by_threshold = _slopes(scores_of(ahead), thresholds, ranks)
        moved = ahead - step * back(by_score)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        weights, pace = moved, next_pace
        thresholds = np.maximum.accumulate(thresholds - 2 * by_threshold / n)
    out = np.zeros(BUCKETS, np.float32)
    out[buckets] = weights / scale
    return thresholds, out


def fit_ordinal(docs: DataFrame, ratings: DataFrame, *, max_rows: int = 6000, penalty: float = 0.1,
                steps: int = 500, strongest: int | None = STRONGEST) -> OrdinalModel:
    """Learn from the texts that ``ratings`` (``doc_id``, ``grade``) names.

    Fits on at most ``max_rows`` ratings, those with the smallest hashed ids;
    null ids and grades are passed over. Tasks turn texts into features, so the
    driver holds a few kilobytes for each. Of the features, those ``strongest``
    take part that alone go best with the grades (None: all). If all grades are alike, or there are
    none, the model predicts that grade (or 0) for every text.
    """
    sample = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
              .select(F.col("doc_id").alias("rated"), F.col("grade").cast("double").alias("grade"))
              .orderBy(F.xxhash64("rated"), "rated", "grade").limit(max_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [text_features(t) for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("rated"))
            .select("grade", "text").mapInPandas(features, "grade double, features array<int>").toPandas())
    grades, ranks = np.unique(rows["grade"].to_numpy(float), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(tuple(grades.tolist()) or (0.0,), np.empty(0), np.zeros(BUCKETS, np.float32))
    order = np.lexsort([rows["features"].map(len), rows["features"].map(sum), ranks])  # same sums on each run
    texts = [np.asarray(rows["features"].iloc[i], np.int64) for i in order]
    thresholds, weights = _fit(texts, ranks[order], len(grades), penalty, steps, strongest)
    return OrdinalModel(tuple(grades.tolist()), thresholds, weights)


def with_grades(docs: DataFrame, model: OrdinalModel, expected: str, tail: str, above: float) -> DataFrame:
    """Add the column ``expected``, the mean predicted grade, and ``tail``, the chance of a grade above ``above``.

    Only ``text`` is used; null counts as empty. Columns of these names in the
    input are replaced, all others and all rows are kept.
    """
    kept = docs.drop(expected, tail)
    grades = np.array(model.grades)
    level = int((grades <= above).sum())  # grades at or below
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB of weights

    @F.pandas_udf("expected double, tail double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        tails = shared.value.tails(texts)
        whole = np.hstack([np.ones((len(texts), 1)), tails, np.zeros((len(texts), 1))])
        return pd.DataFrame({"expected": grades[0] + tails @ np.diff(grades), "tail": whole[:, level]})

    return kept.withColumn("_found", predict("text")).select(
        *[F.col(f"`{c}`") for c in kept.columns],
        F.col("_found.expected").alias(expected), F.col("_found.tail").alias(tail))
