import re

import pytest

from starcheck.llm.decontamination import decontaminate, find_benchmark_items
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support.tables import to_multiset, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
PARAMETRIZE_INDEX_BYTES = pytest.mark.parametrize("index_bytes", [1 << 20, 64])


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force(texts, items, threshold):
    shingles_by_item = {
        item_id: shingles(item_text)
        for item_id, item_text in items
        if shingles(item_text)
    }
    return {
        (doc_id, item_id, len(doc_shingles & item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in shingles_by_item.items()
        if len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    }


def matches(result_df):
    return {
        (row.doc_id, m.item_id, m.shared)
        for row in result_df.collect()
        for m in row.matches
    }


@pytest.mark.parametrize("threshold, index_bytes", [(0.8, 1 << 20), (0.5, 12_000)])
def test_matches_brute_force_across_item_sizes(spark, threshold, index_bytes):
    sizes = [5, 6, 9, 14, 24, 40, 70, 150, 400] * 4
    items = [
        (item_id, generate_text(item_id, size)) for item_id, size in enumerate(sizes)
    ]
    texts = []
    for item_id, size in enumerate(sizes):
        tokens = words(item_id, size)
        for excerpt in (tokens, tokens[: round(size * 0.85)], tokens[size // 3 :]):
            texts.append(
                " ".join(
                    [
                        generate_text(-item_id - 1, 300),
                        *excerpt,
                        generate_text(1000 + item_id, 50),
                    ]
                )
            )
        texts.append(
            " ".join(
                [*tokens[size // 2 :], generate_text(2000, 500), *tokens[: size // 2]]
            )
        )
    texts.append(
        f"{generate_text(3000, 30_000)} “{items[1][1].upper()}!” {generate_text(3001, 30_000)}"
    )

    result_df = find_benchmark_items(
        make_numbered_docs_df(spark, texts),
        make_docs_df(spark, items, ITEMS_SCHEMA),
        threshold=threshold,
        index_bytes=index_bytes,
    )
    assert (
        matches(result_df)
        == brute_force(texts, items, threshold)
        >= {(len(texts) - 1, 1, 2)}
    )


@PARAMETRIZE_INDEX_BYTES
def test_handles_edge_case_texts_in_documents_and_benchmark(spark, index_bytes):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "two words"),
        (20, "two words"),
        (None, generate_text(1, 9)),
    ]
    texts = [*EDGE_CASE_TEXTS, "Two words.", "two words and more", generate_text(1, 20)]
    input_dfs = make_numbered_docs_df(spark, texts), make_docs_df(
        spark, items, ITEMS_SCHEMA
    )
    result_df = find_benchmark_items(*input_dfs, index_bytes=index_bytes)
    assert matches(result_df) == brute_force(texts, items, 0.8)
    assert [len(row.matches) for row in result_df.collect()][-3:] == [1, 0, 1]


def test_large_benchmark_join_handles_document_and_item_skew(spark, no_broadcast):
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(300)]
    texts = [generate_text(1, 90)] * 100 + [
        f"{generate_text(n, 60)} {items[2][1]}" for n in range(400, 500)
    ]
    texts += [generate_text(n, 60) for n in range(500, 600)] + [None]
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, texts), "doc _digest _found _salt _hash a.b"
    )
    result_df = find_benchmark_items(
        docs_df, make_docs_df(spark, items, ITEMS_SCHEMA), index_bytes=16_000
    )
    assert result_df.columns == [*docs_df.columns, "matches"]
    assert to_multiset(result_df.drop("matches")) == to_multiset(docs_df)
    assert matches(result_df) == brute_force(texts, items, 0.8)


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(2, 40)),
        (2, generate_text(2, 40)),
        (None, None),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows), "matches _matches _found item_id a.b"
    )
    clean_df = decontaminate(
        docs_df, make_docs_df(spark, [(7, generate_text(1, 12))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and to_multiset(clean_df) == to_multiset(
        docs_df.collect()[1:]
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


@PARAMETRIZE_INDEX_BYTES
def test_empty_tables(spark, index_bytes):
    docs_df = make_numbered_docs_df(spark, [generate_text(1, 9)])
    items_df = make_docs_df(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    assert (
        decontaminate(docs_df, items_df.limit(0), index_bytes=index_bytes).count() == 1
    )
    assert (
        decontaminate(docs_df.limit(0), items_df, index_bytes=index_bytes).count() == 0
    )
