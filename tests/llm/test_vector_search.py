import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcheck.llm.vector_search import (
    METRICS,
    SegmentIndex,
    quantize,
    segment_statistics,
    top_k,
)
from tests.llm.corpora import make_docs_df, with_clashing_columns
from tests.support.tables import to_multiset

LONG_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(queries, rows, k, metric):
    for query_id, query in queries:
        candidates = [
            (vec_id, np.array(vector)) for vec_id, vector in rows if vec_id != query_id
        ]
        if metric == "inner_product":
            scored = [
                (-(vector @ query), vec_id, vector @ query)
                for vec_id, vector in candidates
            ]
        else:
            scored = [
                (d := ((vector - query) ** 2).sum(), vec_id, d)
                for vec_id, vector in candidates
            ]
        for rank, (_, vec_id, score) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize(
    "schema, scale", [(LONG_VECTOR_SCHEMA, 1), (DOUBLE_VECTOR_SCHEMA, 0.25)]
)
def test_blockwise_top_k_matches_brute_force_including_ties(
    spark, metric, schema, scale
):
    vectors = np.random.default_rng(0).integers(-3, 4, (400, 19)) * scale
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    rows += rows[:7]
    queries = rows[:400:10]
    input_dfs = [
        make_docs_df(spark, records, schema)
        for records in (queries + queries[:2], rows)
    ]
    result_df = top_k(*input_dfs, 7, metric=metric, block_values=600)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(queries, rows, 7, metric)
    )


def test_lower_bounds_tighten_with_resolution_and_never_exceed_distance():
    left, right = np.random.default_rng(1).normal(size=(2, 500, 32))
    bounds = [
        np.square(segment_statistics(left, size) - segment_statistics(right, size)).sum(
            axis=1
        )
        for size in (32, 8, 2)
    ]
    assert (
        np.diff([*bounds, np.square(left - right).sum(axis=1)], axis=0) > -1e-9
    ).all()


@pytest.mark.parametrize("metric", METRICS)
def test_prunes_most_vectors_before_exact_scoring(metric):
    vectors = np.random.default_rng(2).normal(size=(5000, 64)).cumsum(axis=1)
    index = SegmentIndex(vectors, metric)
    query_stats = [level[0] for level in index.levels]
    assert 10 <= len(index.survivors(vectors[0], query_stats, np.arange(5000), 10)) < 50


def test_top_k_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [*enumerate([[0.5, -0.3], [1.0], [], *invalid_vectors]), (None, [1.0, 1.0])]
    df = with_clashing_columns(
        make_docs_df(spark, rows, DOUBLE_VECTOR_SCHEMA), "id vector block rank score"
    )
    df = df.withColumn("embedding", quantize(col("embedding"), 4))
    assert to_multiset(top_k(df, df)) == to_multiset(
        [
            (0, 1, 1, 8),
            (0, 2, 2, 0),
            (1, 1, 0, 8),
            (1, 2, 2, 0),
            (2, 1, 0, 0),
            (2, 2, 1, 0),
        ]
    )
    assert top_k(df, df.limit(0)).count() == top_k(df.limit(0), df).count() == 0


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    df = make_docs_df(
        spark,
        enumerate([[2**30, 1], [2**30, 2], [2**30, 3], [2**60, 0]]),
        LONG_VECTOR_SCHEMA,
    )
    result_df = top_k(df.filter("vec_id = 0"), df, 2)
    assert to_multiset(result_df) == to_multiset(
        [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 3)]
    )
