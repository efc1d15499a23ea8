import numpy as np
import pytest

from starcheck.llm import quality
from starcheck.llm.arrays import sigmoid
from starcheck.llm.training import fit_linear, labelled_sample, logistic_loss
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support.tables import to_multiset

PAIRS_SCHEMA = "preferred string, other string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def spoiled(seed, corrupt_fraction, num_words=60):
    """Generate synthetic text with the given fraction of its words corrupted."""
    tokens = words(seed, num_words)
    return " ".join(
        word + "$$$" * (i < corrupt_fraction * num_words)
        for i, word in enumerate(tokens)
    )


def test_logistic_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[rng.random(20_000) > sigmoid(differences @ weights)] *= -1
    assert fit_linear(differences, logistic_loss, 1e-3) == pytest.approx(
        weights, abs=0.08
    )


def test_ranker_generalizes_preferences_to_unseen_texts(spark):
    pairs = [
        (spoiled(n, n % 4 / 4), spoiled(-n, (n % 4 + 1) / 4)) for n in range(1, 300)
    ]
    ranker = quality.fit_ranker(
        make_docs_df(spark, [*pairs, (None, None), ("a", "a")], PAIRS_SCHEMA)
    )
    texts = [spoiled(1000 + step, step / 3) for step in range(4)]
    corrupt_tail_text = f"{generate_text(1, 2000)} {spoiled(2, 1, 40_000)}"
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, [*texts, corrupt_tail_text, *EDGE_CASE_TEXTS]),
        "strength",
    )
    strengths = [
        row.strength for row in quality.rank_documents(docs_df, ranker).collect()
    ]
    assert strengths[0] > strengths[1] > strengths[2] > strengths[3]
    assert (
        strengths[4] < strengths[1]
        and strengths[5:7] == [0, 0]
        and np.isfinite(strengths).all()
    )


@pytest.mark.parametrize(
    "quantile, rejected", [(0, 0), (0.2, 2), (0.3, 2), (0.5, 6), (1, 10)]
)
def test_threshold_uses_nearest_quantile_without_splitting_ties(
    spark, quantile, rejected
):
    strengths = [-3.0, -1.0, 0.5, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 64.0]
    ranked_df = make_docs_df(
        spark, enumerate(strengths), "doc_id bigint, strength double"
    )
    rows = quality.classify_by_quantile(ranked_df, quantile).collect()
    assert [row.predicted for row in rows] == [0] * rejected + [1] * (10 - rejected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_best_quantile_includes_unlabelled_rows(spark):
    ranked_df = make_docs_df(
        spark, [(n, float(n)) for n in range(10)], "doc_id bigint, strength double"
    )
    labels_df = make_docs_df(
        spark, [(0, 0), (1, 0), (6, 1), (9, 1), (77, 0)], LABELS_SCHEMA
    )
    assert quality.find_best_quantile(ranked_df, labels_df, "quality") == 0.4
    assert quality.find_best_quantile(ranked_df, labels_df.limit(0), "quality") == 0


def test_sample_is_capped_per_class_and_skips_null_or_conflicting_labels(spark):
    labels = [(n, 1) for n in range(20)] + [(20, 0), (20, 0)]
    labels += [(21, 0), (21, 1), (22, None), (None, 0)]
    docs_df = make_docs_df(
        spark, [*((n, "text") for n in [*range(23), 20, None]), (20, None)]
    )
    sample_df = labelled_sample(
        docs_df, make_docs_df(spark, labels, LABELS_SCHEMA), "quality", per_class=5
    )
    assert to_multiset(sample_df.drop("example")) == {
        (1, 4.0, "text"): 5,
        (0, 1.0, "text"): 1,
    }
    assert quality.preferences_from_labels(sample_df).count() == 5
    assert quality.preferences_from_labels(sample_df.filter("label = 1")).count() == 0
