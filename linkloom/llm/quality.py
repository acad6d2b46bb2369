"""Score document quality with a Bradley-Terry model trained on pairwise preferences.

A document's strength is linear in its text features, and the probability of preferring one document to another is the
sigmoid of their strength difference. Strengths are only relative, so the filter threshold is a corpus-wide quantile.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.binding import with_column_once
from linkloom.llm.batches import iter_text_bytes, map_texts
from linkloom.llm.selection import hash_sample

# Documents scoring at or above this value pass the filter.
MIN_QUALITY_SCORE = 0.3

# Byte classes whose frequencies are used as features: letters of any script, uppercase letters, digits, newlines,
# prose punctuation, exclamation and question marks, other symbols and control characters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes([*range(9), *range(14, 32), 127]),
)
_BYTE_CLASS_MATRIX = np.array(
    [[code in members for code in range(256)] for members in _BYTE_CLASSES], np.float64
)

# Smooth the ratios with a pseudocount of typical words, so very short texts are not mistaken for low quality.
_PRIOR_WORDS, _BYTES_PER_WORD = 5, 6

_QUANTILES = 1000
_NEWTON_STEPS = 50
_BYTES_PER_SLICE = 1 << 22


@dataclass(frozen=True)
class QualityModel:
    """A linear quality model with feature ``weights`` and a strength ``threshold`` at the given corpus ``quantile``."""

    weights: tuple[float, ...]
    threshold: float = 0.0
    quantile: float = 0.0

    def strength(self, text: Column) -> Column:
        """Compute the Bradley-Terry strength. The difference of two strengths is the log-odds of the preference."""
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    math.fsum(_extract_features(text) * weights)
                    for text in iter_text_bytes(texts)
                ],
                pa.float64(),
            )

        return map_texts(text, compute_strengths, "double", _BYTES_PER_SLICE)

    def score(self, text: Column) -> Column:
        """Scale the strength to [0, 1], mapping the threshold to ``MIN_QUALITY_SCORE``. Null is treated as empty."""
        return MIN_QUALITY_SCORE / (
            MIN_QUALITY_SCORE
            + (1 - MIN_QUALITY_SCORE) * F.exp(self.threshold - self.strength(text))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return rows scoring at least ``MIN_QUALITY_SCORE``, with all columns. Each row is scored on its own text."""
        scored = with_column_once(
            docs.select(F.struct("*").alias("row")),
            "score",
            self.score(F.col("row.text")),
        )
        return scored.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
    n_pairs: int = 100_000,
    penalty: float = 1e-4,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality``), where 0 is low quality and higher grades are preferred.

    The weights are fitted with a ridge ``penalty`` on ``n_pairs`` preference pairs, drawn from a hash sample of at most
    ``max_examples`` labelled documents. The threshold is a quantile of the strengths of all ``docs``: ``reject_share``
    if given, otherwise the one that best separates the low-quality examples from the rest.

    Labels with nulls or no matching document are ignored. Rows with the same id count once, with their mean grade.
    With fewer than two distinct grades there are no preference pairs, and the model keeps every document.
    """
    features, grades = _collect_labelled_examples(docs, labels, max_examples, seed)
    if len(np.unique(grades)) < 2:
        return QualityModel((0.0,) * len(_extract_features(b"")), threshold=-1.0)
    winners, losers = _sample_preference_pairs(
        grades, n_pairs, np.random.default_rng(seed)
    )
    weights = fit_preferences(features[winners] - features[losers], penalty)
    model = QualityModel(tuple(weights.tolist()))

    # Features are bounded, so rounded strengths have low cardinality and exact quantiles need little memory.
    probabilities = (
        np.linspace(0, 1, _QUANTILES + 1).tolist()
        if reject_share is None
        else [reject_share]
    )
    strengths = docs.select(F.round(model.strength(F.col("text")), 3).alias("strength"))
    quantiles = np.array(
        strengths.agg(F.percentile("strength", probabilities)).first()[0]
    )
    if reject_share is not None:
        return replace(model, threshold=float(quantiles[0]), quantile=reject_share)
    threshold = _find_best_threshold(
        quantiles, features @ weights, grades > grades.min()
    )
    return replace(
        model,
        threshold=threshold,
        quantile=float(np.interp(threshold, quantiles, probabilities)),
    )


def fit_preferences(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Fit weights by Newton's method, minimizing regularized mean logistic loss on winner-minus-loser features."""
    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - differences.T @ error_prob / len(error_prob)
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences / len(
            error_prob
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _extract_features(text: bytes) -> np.ndarray:
    """Extract language-independent features from the full text, each in [0, 1]."""
    words = text.lower().split()
    lines = text.splitlines()
    n_words = len(words) + _PRIOR_WORDS
    n_bytes = len(text) + _PRIOR_WORDS * _BYTES_PER_WORD
    counts = Counter(words)
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    byte_ratios[0] += _PRIOR_WORDS * (_BYTES_PER_WORD - 1) / n_bytes
    text_stats = (
        min(math.log1p(len(words)) / 12, 1),
        min(n_bytes / n_words / 20, 1),
        (len(words) - len(counts)) / n_words,
        max(counts.values(), default=0) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        (len(words[1:]) - len(set(pairwise(words)))) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    )
    return np.concatenate([byte_ratios, np.sqrt(byte_ratios), text_stats])


def _collect_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and grades of at most ``limit`` documents, ordered by id."""

    def extract_batch_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_features(text) for text in iter_text_bytes(texts)],
            pa.list_(pa.float64()),
        )

    mean_grades = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("grade"))
        .dropna()
    )
    sampled = hash_sample(
        mean_grades.join(docs.select("doc_id").distinct(), "doc_id"), limit, seed
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    featurized = examples.withColumn(
        "features",
        map_texts(
            F.col("text"), extract_batch_features, "array<double>", _BYTES_PER_SLICE
        ),
    )
    table = (
        featurized.groupBy("doc_id", "grade")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return (
        values.reshape(len(table), len(_extract_features(b""))),
        table["grade"].to_numpy(),
    )


def _sample_preference_pairs(
    grades: np.ndarray, n_pairs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample winner and loser indices uniformly from all pairs of examples with different grades."""
    order = np.argsort(grades, kind="stable")
    n_lower = np.searchsorted(grades[order], grades)
    winners = rng.choice(len(grades), n_pairs, p=n_lower / n_lower.sum())
    return winners, order[rng.integers(n_lower[winners])]


def _find_best_threshold(
    quantiles: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> float:
    """Return the midpoint of adjacent ``quantiles`` with the fewest misclassifications; on ties, the most central."""
    thresholds = (quantiles[1:] + quantiles[:-1]) / 2
    positives = np.sort(strengths[is_positive])
    negatives = np.sort(strengths[~is_positive])
    errors = (
        np.searchsorted(positives, thresholds)
        + len(negatives)
        - np.searchsorted(negatives, thresholds)
    )
    best = thresholds[errors == errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])
