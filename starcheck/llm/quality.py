"""Document quality ranking with a Bradley-Terry model and a quantile threshold.

A text's *strength* is linear in its features, and it is preferred to another with probability
`sigmoid(strength - other_strength)`, so training minimizes logistic loss on feature differences.
Pairwise preferences only determine strengths up to an additive constant, so the classification
threshold is defined as a quantile of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lit, xxhash64, zip_with

from starcheck.functions.keys import quoted
from starcheck.llm.arrays import sizes_to_offsets
from starcheck.llm.batches import map_text_chunks
from starcheck.llm.columns import sanitized_text_column
from starcheck.llm.text_features import NUM_FEATURES, text_features
from starcheck.llm.training import (
    list_array_to_matrix,
    matrix_to_list_array,
    get_consistent_labels,
    fit_linear,
    logistic_loss,
)
from starcheck.operators.skew import computed_join
from starcheck.runtime import compact_checkpoint

# Strengths are clipped and quantized so that their exact histogram stays small.
STEPS_PER_UNIT = 256
MAX_STRENGTH = 64


@dataclass(frozen=True)
class QualityRanker:
    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> pa.Array:
        clipped = np.clip(
            text_features(texts) @ self.weights, -MAX_STRENGTH, MAX_STRENGTH
        )
        return pa.array(np.round(clipped * STEPS_PER_UNIT) / STEPS_PER_UNIT)


def preferences_from_labels(sample: DataFrame, *, max_pairs: int = 8000) -> DataFrame:
    """Sample up to `max_pairs` (preferred, other) text pairs from a `labelled_sample`.

    Label 1 is preferred to label 0, and examples are sampled evenly within each label. The result
    is empty unless both labels are present.
    """
    sample = compact_checkpoint(sample)
    examples = sample.select("example", "label").toArrow().sort_by("example")
    positives, negatives = (
        np.flatnonzero(examples["label"].to_numpy() == label) for label in (1, 0)
    )
    num_pairs = min(max_pairs, len(positives) * len(negatives))
    rng = np.random.default_rng(0)
    sampled_ids = {
        name: examples["example"].take(rng.permutation(np.resize(indices, num_pairs)))
        for name, indices in (("winner", positives), ("loser", negatives))
    }
    pairs = sample.sparkSession.createDataFrame(pa.table(sampled_ids))
    texts = sample.select("example", "text").hint("merge")
    return (
        pairs.join(texts.toDF("winner", "preferred"), "winner")
        .join(texts.toDF("loser", "other"), "loser")
        .select("preferred", "other")
    )


def fit_ranker(
    preferences: DataFrame, *, max_pairs: int = 8000, ridge: float = 0.1
) -> QualityRanker:
    """Fit a ranker on up to `max_pairs` (preferred, other) text pairs, sampled by hash.

    Feature differences are collected to the driver; the texts stay on the executors. With no
    pairs, all strengths are zero.
    """
    text_cols = ("preferred", "other")

    def extract_features(name: str) -> Column:
        return map_text_chunks(
            lambda t: matrix_to_list_array(text_features(t)),
            "array<float>",
            sanitized_text_column(name),
        )

    sample = (
        preferences.select(
            xxhash64(*text_cols).alias("draw"),
            *[extract_features(c).alias(c) for c in text_cols],
        )
        .select(
            "draw",
            zip_with(*text_cols, lambda preferred, other: preferred - other).alias(
                "difference"
            ),
        )
        .orderBy("draw")
        .limit(max_pairs)
        .toArrow()
    )
    return QualityRanker(
        fit_linear(
            list_array_to_matrix(sample["difference"], NUM_FEATURES),
            logistic_loss,
            ridge,
        )
    )


def rank_documents(
    docs: DataFrame, ranker: QualityRanker, *, text: str = "text"
) -> DataFrame:
    """Add or replace the `strength` column, without a shuffle.

    Null text is treated as empty and has strength 0. Identical texts have equal strengths.
    """
    return docs.withColumn(
        "strength",
        map_text_chunks(ranker.strengths, "double", sanitized_text_column(text)),
    )


def find_best_quantile(
    ranked: DataFrame, labels: DataFrame, label: str, *, doc_id: str = "doc_id"
) -> float:
    """Return the cutoff quantile of all ranked rows that minimizes errors against the labels.

    Ties go to the threshold closest to the midpoint of the tied thresholds. Returns 0 if there
    are no labels.
    """
    strengths = ranked.select(col(quoted(doc_id)).alias("example"), "strength")
    labelled = computed_join(
        strengths, get_consistent_labels(labels, label, doc_id), "example", "left"
    )
    thresholds, (rows_below, positives_below, negatives_below) = _candidate_thresholds(
        labelled, lit(True), col("label") == 1, col("label") == 0
    )
    if not negatives_below[-1]:
        return 0.0
    errors = positives_below + negatives_below[-1] - negatives_below
    best = np.flatnonzero(errors == errors.min())
    midpoint = (thresholds[best[0]] + thresholds[best[-1]]) / 2
    return float(
        rows_below[best[np.abs(thresholds[best] - midpoint).argmin()]] / rows_below[-1]
    )


def classify_by_quantile(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add `score` and `predicted`, predicting 0 for the bottom `quantile` of rows by strength.

    `score` is the probability of being preferred to a document at the threshold. Rows with equal
    strength get the same prediction, chosen to best match the quantile. `ranked` is read twice.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("the quantile must be from 0 to 1")
    thresholds, (rows_below,) = _candidate_thresholds(ranked, lit(True))
    threshold = float(
        thresholds[np.abs(rows_below - quantile * rows_below[-1]).argmin()]
    )
    score = 1 / (1 + exp(threshold - col("strength")))
    return ranked.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _candidate_thresholds(
    ranked: DataFrame, *conditions: Column
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return thresholds below, between and above the distinct strengths, with cumulative counts.

    For each condition, the counts give the number of matching rows below each threshold.
    """
    count_exprs = [
        count_if(condition).alias(f"rows_{i}") for i, condition in enumerate(conditions)
    ]
    histogram = (
        ranked.groupBy("strength").agg(*count_exprs).toArrow().sort_by("strength")
    )
    strengths, *bin_counts = (column.to_numpy() for column in histogram.columns)
    padded = np.concatenate([strengths[:1] - 2, strengths, strengths[-1:] + 2])
    thresholds = (padded[:-1] + padded[1:]) / 2 if len(strengths) else np.zeros(1)
    return thresholds, [sizes_to_offsets(counts) for counts in bin_counts]
