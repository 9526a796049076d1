"""A quality classifier based on Bradley-Terry ranking.

A document's *strength* is a weighted sum of its features. The probability that one document is
preferred to another is the logistic function of their difference in strength. Weights are fitted
on a bounded sample of preference pairs. This only determines a relative order, so the
classification threshold is set at a quantile of the strengths of all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, floor, lit

from tallyhouse.llm.common.arrays import offsets_of
from tallyhouse.llm.common.optimize import minimize
from tallyhouse.llm.common.sampling import sample_by_id
from tallyhouse.llm.common.tasks import Columns, with_batch_columns
from tallyhouse.llm.quality.labels import resolve_quality_labels
from tallyhouse.llm.quality.statistics import count_lines
from tallyhouse.storage.scratch import materialize

MAX_PAIRS = 20_000

# (numerator, denominator) counts. Each feature is the square root of their ratio.
_RATIO_FEATURES = (
    ("capitals", "word_chars"),
    ("digits", "word_chars"),
    ("symbols", "word_chars"),
    ("exclamations", "word_chars"),
    ("punctuation", "word_chars"),
    ("separator_words", "words"),
    ("capitalized_words", "words"),
    ("notice_words", "words"),
    ("echoed_words", "words"),
    ("repeat_words", "words"),
    ("finished_lines", "lines"),
    ("duplicate_lines", "lines"),
    ("words", "word_chars"),
    ("lines", "words"),
)
N_FEATURES = len(_RATIO_FEATURES) + 1

_PENALTY = 1e-3

# Quantization step. Features lie in [0, 1], so the number of distinct strengths is bounded.
_STRENGTH_STEP = 1 / 1024


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> "Ranker":
        """Minimize logistic loss on pairwise feature differences. Empty input gives zero weights."""
        differences = winners - losers
        n_pairs = max(1, len(differences))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = differences @ weights
            loss = (
                np.logaddexp(0, -margins).sum() / n_pairs
                + _PENALTY * (weights @ weights) / 2
            )
            misrank_probs = np.exp(-np.logaddexp(0, margins))
            return loss, _PENALTY * weights - misrank_probs @ differences / n_pairs

        return cls(tuple(minimize(objective, N_FEATURES).tolist()))

    def strength(self) -> Column:
        """Return an expression that computes the quantized strength from ``features``."""
        raw_strength = sum(
            col("features")[i] * weight for i, weight in enumerate(self.weights)
        )
        return floor(raw_strength / _STRENGTH_STEP) * _STRENGTH_STEP


def with_features(docs: DataFrame) -> DataFrame:
    """Add a ``features`` column computed solely from each document's full text."""
    return with_batch_columns(docs, _features, "features array<double>")


def fit_ranker_from_preferences(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner_id`` and ``loser_id``.

    ``doc_features`` has ``doc_id`` and ``features``. Pairs with an unknown document are ignored.
    """
    pairs = sample_by_id(preferences, max_pairs, "winner_id", "loser_id")
    features_by_id = doc_features.groupBy("doc_id").agg(F.min("features"))
    for side in ("winner", "loser"):
        pairs = pairs.join(
            features_by_id.toDF(f"{side}_id", f"{side}_features"), f"{side}_id"
        )
    sample = pairs.select("winner_features", "loser_features").toArrow()
    return Ranker.fit(*map(_to_feature_matrix, sample.columns))


def fit_ranker_from_labels(labelled: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on ``max_pairs`` pairs of a positive (``quality`` 1) and a negative (0) row."""
    samples = (
        sample_by_id(labelled.filter(labelled.quality == q), max_pairs) for q in (1, 0)
    )
    matrices = [
        _to_feature_matrix(sample.select("features").toArrow()["features"])
        for sample in samples
    ]
    n_pairs = max_pairs if all(map(len, matrices)) else 0
    rng = np.random.default_rng(0)
    return Ranker.fit(
        *(rng.permutation(np.resize(x, (n_pairs, N_FEATURES))) for x in matrices)
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` for every row.

    The score is the probability of being preferred to a document at the ``reject_share`` quantile
    of strength. ``predicted`` is 1 if the score is at least 0.5. The default quantile maximizes
    accuracy on ``labels``. Weights are fitted on at most ``max_pairs`` documents per label.

    Null text is treated as empty, and identical texts get the same score. Unless both classes are
    present in the labels, all documents get the same strength and a score of 0.5.
    """
    doc_features = with_features(docs.select("doc_id", "text")).drop("text")
    quality_labels = resolve_quality_labels(labels)
    labelled = materialize(
        doc_features.join(quality_labels, "doc_id", "left"), "features"
    )
    ranked = labelled.withColumn(
        "strength", fit_ranker_from_labels(labelled, max_pairs).strength()
    )
    score = 1 / (1 + exp(strength_quantile(ranked, reject_share) - col("strength")))
    predicted = (score >= 0.5).cast("int")
    return ranked.select(
        "doc_id", "strength", score.alias("score"), predicted.alias("predicted")
    )


def strength_quantile(ranked: DataFrame, quantile: float | None = None) -> float:
    """Return the strength threshold as close to ``quantile`` as ties allow.

    If ``quantile`` is omitted, use the middle of the range of thresholds that misclassify the
    fewest rows with a ``quality`` label. Counts are computed over all rows, without sampling.
    """
    quality = col("quality") if quantile is None else lit(None)
    histogram = ranked.groupBy("strength").agg(
        count("*"), count_if(quality == 1), count_if(quality == 0)
    )
    strengths, *counts = map(
        np.asarray, histogram.toArrow().sort_by("strength").columns
    )
    if len(strengths) < 2:
        return float(strengths.sum())
    thresholds = np.hstack(
        (strengths[0], (strengths[:-1] + strengths[1:]) / 2, strengths[-1] + 1)
    )
    rows_below, positives_below, negatives_below = map(offsets_of, counts)
    if quantile is not None:
        return float(
            thresholds[np.abs(rows_below - quantile * rows_below[-1]).argmin()]
        )
    net_errors = positives_below - negatives_below
    optimal = thresholds[net_errors == net_errors.min()]
    return float(optimal[np.abs(optimal - (optimal[0] + optimal[-1]) / 2).argmin()])


def _features(texts: Sequence[bytes]) -> Columns:
    totals = count_lines(texts).per_text()
    ratios = [
        totals[num] / np.maximum(totals[denom], 1) for num, denom in _RATIO_FEATURES
    ]
    features = np.sqrt(np.column_stack([*ratios, 1 / (1 + totals["words"])]))
    offsets = np.arange(len(texts) + 1) * N_FEATURES
    return {"features": pa.ListArray.from_arrays(offsets, features.ravel())}


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
