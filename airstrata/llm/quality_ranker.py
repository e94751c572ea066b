"""A document quality classifier trained on pairwise preferences.

``fit_ranker`` fits a Bradley-Terry model on a bounded sample of pairs. ``with_strength`` scores
every document, ``quantile_threshold`` finds the strength at a corpus-wide quantile, and
``with_quality_decision`` marks the documents above it as kept. Only a histogram is ever shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    xxhash64,
)

from airstrata.llm.bradley_terry import fit_weights
from airstrata.llm.hashing import iter_texts
from airstrata.llm.text_features import N_FEATURES, STYLE_FEATURES, text_features

ROWS_PER_LABEL = 4_000
PAIRS_PER_DOCUMENT = 8
MAX_PAIRS = ROWS_PER_LABEL * PAIRS_PER_DOCUMENT
PASS_SCORE = 0.7
HISTOGRAM_BINS = 1 << 17


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the decision boundary that best separates training winners and losers."""

    weights: np.ndarray
    boundary: float

    @property
    def bin_width(self) -> float:
        """Bin width that covers all strengths in ``HISTOGRAM_BINS`` bins for features in [0, 1]."""
        return max(float(np.abs(self.weights).sum()), 1.0) / HISTOGRAM_BINS


def preferences_from_labels(
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    partners: int = PAIRS_PER_DOCUMENT,
    doc_id: str = "doc_id",
    label: str = "quality",
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0), ignoring other labels.

    At most ``rows_per_label`` ids per label are sampled by hash. Each id in the larger class is
    paired round-robin with up to ``partners`` ids from the other class.
    """

    def sample_ids(label_value: int) -> pa.ChunkedArray:
        ids = (
            labels.filter(col(label) == label_value).select(doc_id).dropna().distinct()
        )
        return ids.orderBy(xxhash64(doc_id), doc_id).limit(rows_per_label).toArrow()[0]

    positives = sample_ids(1)
    negatives = sample_ids(0)
    shape = max(len(positives), len(negatives)), min(
        len(positives), len(negatives), partners
    )
    indices, offsets = np.indices(shape).reshape(2, -1)
    pairs = {
        "winner": positives.take(indices % len(positives)),
        "loser": negatives.take((indices + offsets) % len(negatives)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    penalty: float = 1e-4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids, sampled by hash.

    ``max_pairs`` limits how much data is broadcast and collected. Pairs that reference a missing
    document or one with no words are skipped. If an id has multiple texts, one is chosen
    deterministically. With no usable pairs, the ranker scores all documents equally.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(xxhash64("winner", "loser"), "winner", "loser").limit(
        max_pairs
    )
    referenced_ids = pairs.select(explode(array("winner", "loser")).alias("id"))

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_features, iter_texts(texts)), pa.list_(pa.float32()))

    sample = (
        documents.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(referenced_ids), "id", "left_semi")
        .groupBy("id")
        .agg(F.max(extract_features("text")).alias("features"))
        .toArrow()
        .drop_null()
        .sort_by("id")
    )
    pair_indices = [
        pc.index_in(ids, sample["id"].combine_chunks()) for ids in pairs.toArrow()
    ]
    winners, losers = (
        column.to_numpy()
        for column in pa.table(pair_indices, ["won", "lost"]).drop_null()
    )
    if len(winners) == 0:
        return Ranker(np.zeros(N_FEATURES), -math.inf)
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_FEATURES)
    # Leave the small word features unscaled so that regularization favors the style features.
    scale = np.ones(N_FEATURES)
    scale[:STYLE_FEATURES] = features[:, :STYLE_FEATURES].std(axis=0) + 0.05
    weights = fit_weights(features / scale, winners, losers, penalty) / scale
    strengths = features @ weights
    return Ranker(weights, _find_best_threshold(strengths[winners], strengths[losers]))


def _find_best_threshold(
    winner_strengths: np.ndarray, loser_strengths: np.ndarray
) -> float:
    """Return the midpoint between adjacent strengths that minimizes misclassifications."""
    unique_strengths = np.unique(np.concatenate([winner_strengths, loser_strengths]))
    thresholds = np.concatenate(
        [[-math.inf], (unique_strengths[:-1] + unique_strengths[1:]) / 2]
    )
    costs = np.searchsorted(np.sort(winner_strengths), thresholds) - np.searchsorted(
        np.sort(loser_strengths), thresholds
    )
    return float(thresholds[costs.argmin()])


def with_strength(
    documents: DataFrame, ranker: Ranker, text: str = "text"
) -> DataFrame:
    """Add or replace ``strength``, which depends only on the text and is null if it has no words."""
    weights = ranker.weights

    @arrow_udf("double")
    def compute_strength(texts: pa.Array) -> pa.Array:
        feature_rows = map(text_features, iter_texts(texts))
        return pa.array(
            (None if row is None else row @ weights for row in feature_rows),
            pa.float64(),
        )

    return documents.withColumn("strength", compute_strength(text))


def quantile_threshold(
    scored_df: DataFrame, ranker: Ranker, quantile: float | None = None
) -> float:
    """Return the strength threshold at the given quantile. Tied documents stay above it.

    By default the quantile is estimated as the fraction of the corpus below the ranker's decision
    boundary. Unlike a fixed quantile, this rejects nothing from a corpus that is already clean.
    """
    bin_width = ranker.bin_width
    histogram = scored_df.groupBy(
        floor(col("strength") / bin_width).alias("bin")
    ).count()
    bins, counts = (
        column.to_numpy() for column in histogram.toArrow().drop_null().sort_by("bin")
    )
    if len(bins) == 0:
        return 0.0
    if quantile is None:
        quantile = (
            counts[(bins + 0.5) * bin_width < ranker.boundary].sum() / counts.sum()
        )
    n_rejected_bins = np.searchsorted(
        counts.cumsum() / counts.sum(), quantile, side="right"
    )
    cut_points = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    return float(cut_points[n_rejected_bins] * bin_width)


def with_quality_decision(
    scored_df: DataFrame, threshold: float, pass_score: float = PASS_SCORE
) -> DataFrame:
    """Add or replace ``score``, from 0 to 1, and ``kept``, which is ``score >= pass_score``.

    The score is the Bradley-Terry win probability against a baseline strength, chosen so that a
    document at ``threshold`` scores ``pass_score``. Null text or text with no words scores 0.
    Duplicate rows get the same result.
    """
    baseline = threshold - math.log(pass_score / (1 - pass_score))
    score = coalesce(1 / (1 + exp(baseline - col("strength"))), lit(0.0))
    return scored_df.withColumns({"score": score, "kept": score >= pass_score})
