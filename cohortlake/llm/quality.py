"""A quality classifier that ranks documents with a Bradley-Terry model.

A document's strength is a linear function of its features, and the probability that one document
is preferred to another is the logistic function of their strength difference. The weights minimise
the logistic loss over preference pairs. Pairs carry no information about absolute quality, so the
acceptance threshold is set at a quantile of the strengths across the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exp, floor, xxhash64

from cohortlake.llm.support.corpus import Batches, Corpus
from cohortlake.llm.support.workspace import Workspace
from cohortlake.llm.text_features import (
    FEATURES,
    to_feature_matrix,
    extract_text_features,
)

MAX_EXAMPLES = 50_000

# Each feature's effect is piecewise linear, with knots at these quantiles of the training pairs.
_KNOT_QUANTILES = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
_RIDGE_PENALTY = 1e-6
_MIN_PAIRS = 5_000
# Quantiles are estimated from a histogram with this many bins per unit of strength.
_BINS_PER_UNIT = 128


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model. ``knots`` has one column of breakpoints per feature."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> Self:
        """Fit on the features of preference pairs. With no pairs, all strengths are zero."""
        if len(winners) == 0:
            return cls(np.zeros((2, len(FEATURES))), np.zeros(len(FEATURES)))
        knots = np.quantile(
            np.vstack([winners, losers]), _KNOT_QUANTILES, axis=0
        ).astype(np.float32)
        differences = _encode_piecewise_linear(winners, knots)
        differences -= _encode_piecewise_linear(losers, knots)
        return cls(knots, _minimise_pair_loss(differences))

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute the strength of each feature row."""
        return (_encode_piecewise_linear(features, self.knots) * self.weights).sum(
            axis=1
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    reject_share: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score all documents with a ranker trained to prefer ``label`` 1 over ``label`` 0.

    Training pairs come from at most ``max_examples`` labelled documents, sampled by id hash. The
    threshold is the ``reject_share`` quantile of all document strengths. It defaults to the
    quantile that misclassifies the fewest examples, so a clean corpus does not lose a fixed
    fraction of its documents.

    Returns ``doc_id``, ``strength``, ``score`` (the probability of being preferred to a document
    at the threshold) and ``accepted`` (a score of at least 0.5). Ties get the same result.

    Null and empty texts are scored normally, and long texts are not truncated. Labels that are
    null, not 0 or 1, or conflicting are ignored; unless both classes remain, all documents are
    accepted. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. Empty input returns no rows.
    """
    workspace = Workspace(docs.sparkSession)
    features = workspace.store(extract_text_features(Corpus(docs)))
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled = features.join(mean_labels.filter("label IN (0, 1)"), "doc_id")
    examples = _sample_by_hash(labelled, ["doc_id"], max_examples)
    feature_matrix = to_feature_matrix(examples["features"])
    is_positive = examples["label"].to_numpy() == 1
    winner_indices, loser_indices = _sample_pairs(is_positive)
    ranker = Ranker.fit(feature_matrix[winner_indices], feature_matrix[loser_indices])
    ranked = workspace.finish(_score_documents(features, ranker))
    thresholds, cdf = _estimate_quantiles(ranked)
    if len(winner_indices) == 0:
        reject_share = 0.0
    elif reject_share is None:
        reject_share = cdf[
            _find_best_threshold(
                thresholds, ranker.strengths(feature_matrix), is_positive
            )
        ]
    return _apply_threshold(ranked, thresholds, cdf, reject_share)


def classify_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score documents like :func:`classify_quality`, training on explicit preference pairs.

    Uses at most ``max_pairs`` pairs of ``winner_id`` and ``loser_id``. Duplicate pairs count once
    per occurrence; pairs that reference an unknown document are ignored.
    """
    workspace = Workspace(docs.sparkSession)
    features = workspace.store(extract_text_features(Corpus(docs)))
    pair_features = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pair_features = pair_features.join(
            features.toDF(f"{side}_id", side), f"{side}_id"
        )
    pairs = _sample_by_hash(pair_features, ["winner_id", "loser_id"], max_pairs)
    ranker = Ranker.fit(
        to_feature_matrix(pairs["winner"]), to_feature_matrix(pairs["loser"])
    )
    ranked = workspace.finish(_score_documents(features, ranker))
    return _apply_threshold(ranked, *_estimate_quantiles(ranked), reject_share)


def _sample_by_hash(df: DataFrame, key_columns: list[str], limit: int) -> pa.Table:
    """Collect the ``limit`` rows with the smallest hashes, prefiltering to keep the sort small."""
    hashed = df.withColumn("draw", xxhash64(*key_columns) / 2.0**64 + 0.5)
    candidates = hashed.filter(col("draw") <= (1.1 * limit + 100) / max(df.count(), 1))
    return candidates.orderBy("draw", *key_columns).limit(limit).toArrow()


def _sample_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair positive and negative example indices, sampling evenly within each class."""
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    num_pairs = (
        max(len(is_positive), _MIN_PAIRS) if len(positives) and len(negatives) else 0
    )
    return np.resize(positives, num_pairs), np.random.default_rng(0).permutation(
        np.resize(negatives, num_pairs)
    )


def _encode_piecewise_linear(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position in every knot interval, clipped to [0, 1]."""
    encoded = features[:, None, :] - knots[:-1]
    encoded /= np.maximum(np.diff(knots, axis=0), 1e-6)
    return encoded.clip(0, 1, out=encoded).reshape(len(features), knots[:-1].size)


def _minimise_pair_loss(differences: np.ndarray) -> np.ndarray:
    """Minimise the ridge-penalised mean logistic loss using Newton's method with step halving."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (differences @ weights.astype(np.float32)).astype(np.float64)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).mean()
            + _RIDGE_PENALTY / 2 * weights @ weights
        )

    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    while True:
        misrank_prob = np.exp(-np.logaddexp(0, compute_margins(weights))).astype(
            np.float32
        )
        gradient = _RIDGE_PENALTY * weights - misrank_prob @ differences / num_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / num_pairs
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(num_features), gradient
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - new_loss < 1e-7:
            return weights


def _score_documents(features: DataFrame, ranker: Ranker) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = ranker.strengths(to_feature_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strengths})

    return features.mapInArrow(score_batches, "doc_id long, strength double")


def _estimate_quantiles(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending candidate thresholds and the fraction of documents below each.

    Strengths are bounded by the L1 norm of the weights, which limits the histogram size.
    """
    histogram = (
        ranked.groupBy(floor(col("strength") * _BINS_PER_UNIT)).count().collect()
    )
    bins, counts = np.array(sorted(histogram) or [(0, 1)]).T
    midpoints = (
        np.concatenate([bins[:1] - _BINS_PER_UNIT, bins, bins[-1:] + _BINS_PER_UNIT])
        + 0.5
    )
    thresholds = (midpoints[:-1] + midpoints[1:]) / 2 / _BINS_PER_UNIT
    return thresholds, np.concatenate([[0], counts.cumsum() / counts.sum()])


def _find_best_threshold(
    thresholds: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> int:
    """Return the index of the threshold with the fewest errors, breaking ties by largest margin."""
    positives = np.sort(strengths[is_positive])
    negatives = np.sort(strengths[~is_positive])
    errors = positives.searchsorted(thresholds) - negatives.searchsorted(thresholds)
    sorted_strengths = np.concatenate([[-np.inf], np.sort(strengths), [np.inf]])
    upper_indices = sorted_strengths.searchsorted(thresholds)
    margins = np.minimum(
        sorted_strengths[upper_indices] - thresholds,
        thresholds - sorted_strengths[upper_indices - 1],
    )
    return np.lexsort((-margins, errors))[0]


def _apply_threshold(
    ranked: DataFrame, thresholds: np.ndarray, cdf: np.ndarray, reject_share: float
) -> DataFrame:
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    threshold = float(thresholds[cdf.searchsorted(reject_share, "right") - 1])
    scored = ranked.withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
    return scored.withColumn("accepted", col("score") >= 0.5)
