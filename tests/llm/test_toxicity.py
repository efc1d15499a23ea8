"""Toxicity scoring tests. All sentences are synthetic, with mild insults in place of real abuse."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcheck.llm.batches import to_list_array
from starcheck.llm.sentences import split_sentences
from starcheck.llm.string_kernel import DECAY, MAX_SKIPPED, Landmarks
from starcheck.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    generate_text,
    with_clashing_columns,
    words,
)

SAMPLE_SCHEMA = "example bigint, label int, text string"
INSULTS = ["blockhead", "nincompoop", "dimwitted", "scoundrel"]


def make_toxic_text(seed, insult):
    tokens = words(seed, 9)
    tokens.insert(random.Random(seed).randrange(9), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, 1, make_toxic_text(n, INSULTS[n % 4])) for n in range(200)]
    rows += [(n, 0, generate_text(n, 10)) for n in range(200, 800)]
    train_df = make_docs_df(spark, [*rows, (800, 1, ""), (801, 0, "")], SAMPLE_SCHEMA)
    return fit_toxicity(train_df.selectExpr("*", "1.0D AS weight"))


def test_kernel_matches_brute_force_subsequence_counts():
    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for positions in combinations(range(len(padded)), 3):
            if (skipped := positions[2] - positions[0] - 2) <= MAX_SKIPPED:
                weights[tuple(padded[pos] for pos in positions)] += DECAY**skipped
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    def kernel(left, right):
        return sum(weight * right.get(key, 0) for key, weight in left.items()) ** 3

    landmark_words = [*INSULTS, "a", "léléba"]
    queries = [*words(1, 40), "a", "aaaa", "漢字", "blokhead"]
    landmarks = Landmarks(pa.array(landmark_words))
    expected = [
        [kernel(vectorize(word), vectorize(landmark)) for landmark in landmark_words]
        for word in queries
    ]
    assert landmarks.kernel(pa.array(queries)) == pytest.approx(np.array(expected))
    gram_matrix = landmarks.kernel(landmarks.words)
    features = gram_matrix @ landmarks.nystrom_map()
    assert features @ features.T == pytest.approx(gram_matrix)


def test_splits_texts_into_sentences_and_words():
    texts = ["One t.w-o. A b!\nX y É z end", "", "12 !", "p q", "r"]
    assert to_list_array(*split_sentences(pa.array(texts))).to_pylist() == [
        [["one", "two"], ["abxyéz"], ["end"]],
        [],
        [],
        [["p", "q"]],
        [["r"]],
    ]


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "B.l.o.c.k.h.e.a.d",
        "d i m w i t t e d",
        "scoun*drel",
        "nincompooop",
        "blockheead",
    ]
    toxic = [
        make_toxic_text(1000 + n, insult)
        for n, insult in enumerate([*INSULTS, *obfuscated])
    ]
    clean = [generate_text(2000 + n, 10) for n in range(200)]
    rows = score_toxicity(make_numbered_docs_df(spark, toxic + clean), model).collect()
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)


def test_handles_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = ". ".join(generate_text(n, 10) for n in range(5000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text,
        ". ".join([long_text, *INSULTS * 100]),
    ]
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, texts), "score predicted words"
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in rows] == [0] * (len(texts) - 1) + [1]
    assert all(0 <= row.score <= 1 for row in rows) and rows[-2].score == rows[-3].score
