"""Exact top-k search with coarse-to-fine pruning on segment means and standard deviations.

For two vectors split into segments of `n` components, the squared distance is at least the sum over
segments of `n * ((mean - mean')^2 + (std - std')^2)` (Hwang, Han and Ahn, 2012). These statistics
preserve the norm, so they also give an upper bound on the inner product. Smaller segments tighten
the bound, and exact scores are computed only for candidates that are not pruned at any level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from starcheck.functions.keys import quoted
from starcheck.llm.arrays import concat_ranges, segment_ids
from starcheck.runtime import checkpoint_and_count

METRICS = ("inner_product", "squared_distance")
_REFINEMENT_FACTOR = 4
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    metric: str = "inner_product",
    exclude_own_id: bool = True,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return the top `k` vectors for each query, as (query_id, rank, vec_id, score).

    Ties go to the smaller id. Scores are exact longs, clamped on overflow, if both inputs hold
    integers, and doubles otherwise. Both inputs are partitioned into blocks of about `block_values`
    components, and a task holds one block of each, so nothing is collected or broadcast.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows are kept in `vectors` but deduplicated in `queries`, and
    queries with the same id share a ranking. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema[vector].dataType.elementType for df in (queries, vectors)
    ]
    value_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_df, n_query_blocks = _assign_blocks(
        queries, vec_id, vector, value_type, block_values
    )
    corpus_df, n_corpus_blocks = _assign_blocks(
        vectors, vec_id, vector, value_type, block_values
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str, n_other_blocks: int
    ):
        other_block_ids = explode(sequence(lit(0), lit(n_other_blocks - 1)))
        replicated = df.withColumnRenamed("block", block_col).withColumn(
            other_block_col, other_block_ids
        )
        return replicated.groupBy("query_block", "vector_block")

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, corpus_block, k, metric, exclude_own_id)

    query_id_type, vec_id_type = (dict(df.dtypes)["id"] for df in (query_df, corpus_df))
    candidates = (
        group_by_tile(query_df, "query_block", "vector_block", n_corpus_blocks)
        .cogroup(
            group_by_tile(corpus_df, "vector_block", "query_block", n_query_blocks)
        )
        .applyInArrow(
            search,
            f"query_id {query_id_type}, vec_id {vec_id_type}, score {value_type}",
        )
    )
    score_order = desc("score") if metric == "inner_product" else asc("score")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Non-finite components become null."""
    return transform(
        vector, lambda x: when(_is_finite(x), floor(x.cast("double") * scale))
    )


def segment_statistics(vectors: np.ndarray, segment_size: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distance is the lower bound."""
    padded = np.pad(
        vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % segment_size)]
    )
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_size, segment_size
    )
    return math.sqrt(segment_size) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


class SegmentIndex:
    """A block of vectors with segment statistics. `merits` returns similarities (higher is better)."""

    def __init__(self, vectors: np.ndarray, metric: str):
        self.vectors = vectors
        self.by_distance = metric == "squared_distance"
        self.norms = np.square(vectors.astype(np.float64)).sum(axis=1)
        self.sizes = [2]
        while self.sizes[0] * _REFINEMENT_FACTOR <= vectors.shape[1]:
            self.sizes.insert(0, self.sizes[0] * _REFINEMENT_FACTOR)
        self.levels = self.statistics(vectors)

    def statistics(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [segment_statistics(vectors, size) for size in self.sizes]

    def merits(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if self.by_distance:
            return -np.square(self.vectors[candidates] - query).sum(axis=1)
        return self.vectors[candidates] @ query

    def survivors(
        self,
        query: np.ndarray,
        query_levels: list[np.ndarray],
        candidates: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Prune `candidates` to the row indices that could be in the top `k`, including ties."""
        query_norm = np.square(query_levels[0]).sum()
        threshold = -np.inf
        for level, query_stats in zip(self.levels, query_levels, strict=True):
            if len(candidates) <= k:
                break
            norm_sums = self.norms[candidates] + query_norm
            bounds = level.take(candidates, axis=0) @ query_stats
            if self.by_distance:
                bounds = 2 * bounds - norm_sums
            top_candidates = candidates[np.argpartition(bounds, -k)[-k:]]
            threshold = max(threshold, float(self.merits(query, top_candidates).min()))
            candidates = candidates[
                bounds + _ROUNDING_TOLERANCE * norm_sums >= threshold
            ]
        return candidates


def _is_finite(value: Column) -> Column:
    return F.abs(value.cast("double")) < math.inf


def _assign_blocks(
    df: DataFrame, vec_id: str, vector: str, value_type: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows, with `copies` and `block` columns, and the block count."""
    valid_df = df.select(
        col(quoted(vec_id)).alias("id"),
        col(quoted(vector)).cast(f"array<{value_type}>").alias("vector"),
    ).filter(col("id").isNotNull() & forall("vector", _is_finite))
    distinct_df, n_rows = checkpoint_and_count(
        valid_df.groupBy("id", "vector").agg(count("*").alias("copies"))
    )
    width = distinct_df.agg(F.max(F.size("vector"))).first()[0] or 1
    n_blocks = max(1, math.ceil(n_rows * width / block_values))
    return (
        distinct_df.withColumn("block", pmod(F.hash("id", "vector"), lit(n_blocks))),
        n_blocks,
    )


def _search_tile(
    queries: pa.Table, corpus: pa.Table, k: int, metric: str, exclude_own_id: bool
) -> pa.Table:
    corpus = corpus.sort_by("id")
    query_vectors, corpus_vectors = _to_matrices(queries["vector"], corpus["vector"])
    index = SegmentIndex(corpus_vectors, metric)
    ids = corpus["id"].to_numpy()
    copies = np.minimum(corpus["copies"].to_numpy(), k)
    query_levels = index.statistics(query_vectors)

    query_indices, match_indices, scores = [], [], []
    for i, query_id in enumerate(queries["id"].to_numpy()):
        candidates = (
            np.flatnonzero(ids != query_id) if exclude_own_id else np.arange(len(ids))
        )
        candidates = index.survivors(
            query_vectors[i], [level[i] for level in query_levels], candidates, k
        )
        similarities = index.merits(query_vectors[i], candidates)
        if similarities.dtype == object:
            similarities = np.clip(similarities, -_INT64_INFO.max, _INT64_INFO.max)
        top_indices = np.argsort(-similarities, kind="stable")[:k]
        top_indices = np.repeat(top_indices, copies[candidates[top_indices]])[:k]
        query_indices += [i] * len(top_indices)
        match_indices += candidates[top_indices].tolist()
        scores += (
            np.abs(similarities[top_indices])
            if index.by_distance
            else similarities[top_indices]
        ).tolist()
    return pa.table(
        {
            "query_id": queries["id"].take(pa.array(query_indices, pa.int64())),
            "vec_id": corpus["id"].take(pa.array(match_indices, pa.int64())),
            "score": pa.array(scores, corpus["vector"].type.value_type),
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, using Python ints if int64 could overflow."""
    sizes = [pc.list_value_length(column).to_numpy() for column in columns]
    values = [pc.list_flatten(column).to_numpy() for column in columns]
    width = max(int(arr.max(initial=1)) for arr in sizes)
    max_abs = max(
        float(np.abs(arr.astype(np.float64)).max(initial=0)) for arr in values
    )
    may_overflow = (
        values[0].dtype.kind == "i"
        and width * (2 * max_abs) ** 2 >= _INT64_INFO.max / 2
    )
    matrices = []
    for column_sizes, column_values in zip(sizes, values, strict=True):
        matrix = np.zeros((len(column_sizes), width), column_values.dtype)
        matrix[segment_ids(column_sizes), concat_ranges(0, column_sizes)] = (
            column_values
        )
        matrices.append(matrix.astype(object) if may_overflow else matrix)
    return matrices
