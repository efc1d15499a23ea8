"""Shared training utilities for the scorers: bounded stratified sampling and a linear solver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from starcheck.frames import union_all
from starcheck.functions.keys import quoted
from starcheck.llm.arrays import sigmoid
from starcheck.llm.batches import to_list_array
from starcheck.llm.columns import sanitized_text_column
from starcheck.operators.skew import computed_join
from starcheck.runtime import compact_checkpoint

# A loss function maps margins to per-example losses and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def get_consistent_labels(
    labels: DataFrame, label: str, doc_id: str = "doc_id"
) -> DataFrame:
    """Return one (example, label) row per id whose labels are all 0 or all 1, ignoring nulls."""
    parsed_labels = labels.select(
        col(quoted(doc_id)).alias("example"),
        col(quoted(label)).try_cast("int").alias("label"),
    )
    return (
        parsed_labels.filter("example IS NOT NULL AND label IN (0, 1)")
        .groupBy("example")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    per_class: int = 3000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample up to `per_class` full texts per label, as (example, label, weight, text).

    Sampling is by id hash, so it is deterministic across runs. Duplicate ids are reduced to one
    example, keeping the text that sorts last. `weight` is the number of labelled ids that each
    example represents.
    """
    valid_labels = compact_checkpoint(get_consistent_labels(labels, label, doc_id))
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    sampled_labels = union_all(
        valid_labels.filter(col("label") == value)
        .withColumn("weight", lit(max(class_counts.get(value, 0) / per_class, 1.0)))
        .orderBy(xxhash64("example"))
        .limit(per_class)
        for value in (0, 1)
    )
    texts = docs.select(
        col(quoted(doc_id)).alias("example"), sanitized_text_column(text).alias("text")
    )
    sampled_texts = computed_join(texts, sampled_labels, "example")
    return sampled_texts.groupBy("example", "label", "weight").agg(
        F.max("text").alias("text")
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of floats per row."""
    return to_list_array(
        matrix.astype(np.float32).ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )


def list_array_to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), width).astype(np.float64)


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(signed_features: np.ndarray, loss: Loss, ridge: float) -> np.ndarray:
    """Find `w` minimizing `sum(loss(signed_features @ w)) + ridge * |w|^2 / 2` by Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return loss(signed_features @ weights)[0].sum() + ridge * weights @ weights / 2

    weights = np.zeros(signed_features.shape[1])
    while True:
        _, slopes, curvatures = loss(signed_features @ weights)
        gradient = slopes @ signed_features + ridge * weights
        is_active = curvatures > 1e-9
        scaled = signed_features[is_active] * np.sqrt(curvatures[is_active, None])
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        prev_objective = objective(weights)
        while (new_objective := objective(weights - step)) > prev_objective:
            step /= 2
        weights -= step
        if not prev_objective - new_objective > 1e-7 * prev_objective:
            return weights


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, loss: Loss, ridge: float
) -> np.ndarray:
    """Return fitted feature weights followed by the intercept. Positive scores predict label 1."""
    with_intercept = np.column_stack([features, np.ones(len(features))])
    with_intercept *= 2.0 * labels[:, None] - 1
    return fit_linear(with_intercept, loss, ridge)
