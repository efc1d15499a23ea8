import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcheck.llm.repeated_text import remove_repeated_text
from starcheck.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support.tables import to_multiset, get_physical_plan, read_rows


def brute_force(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in rows:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), tuple(map(tuple, spans.tolist())), retained_bytes


def assert_matches_brute_force(docs_df, rows, length=50, **options):
    actual = remove_repeated_text(docs_df, length=length, **options).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), retained_bytes)
        for doc_id, size, spans, retained_bytes in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, length))


@settings(max_examples=500)
@given(st.lists(st.sampled_from([1, 2, 2**31 - 1]), max_size=80))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_sample_corpus_matches_brute_force_and_reuses_shuffle(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_matches_brute_force(docs_df, rows)
    result_df = remove_repeated_text(docs_df)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 30)
    long_text = generate_text(2, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (120, "a" * 70),
        (-5, passage[:50]),
        (1, f"{passage} {passage}"),
        (2, f"<{passage[60:105]}>"),
        (3, "é" + passage[20:] + "è"),
        (3, "é" + passage[20:] + "è"),
        (4, generate_text(3, 30) + passage),
        (4, passage[:90] + generate_text(3, 30)),
        (None, passage + generate_text(4, 30)),
        (5, generate_text(4, 30)),
        (6, long_text),
        (2**62, long_text[5:]),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows), "doc key start spans kept n_bytes"
    )
    assert_matches_brute_force(docs_df, rows)


def test_high_frequency_passage_is_split_across_tasks(spark):
    passage = generate_text(0, 60)
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {replace_random_words(passage, n, n % 3)} {generate_text(n % 7, 6)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(
        make_docs_df(spark, rows[::-1]), rows, slice_bytes=4000, hot_runs=50
    )


@pytest.mark.parametrize("length", [1, 9, 17])
def test_random_repeats_match_brute_force_across_window_lengths(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)]
    assert_matches_brute_force(make_docs_df(spark, rows), rows, length, slice_bytes=500)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(make_docs_df(spark, rows), rows)
