"""End-to-end query and pipeline tests: held-out accuracy, injected bad records and empty tables."""

import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcheck.llm import queries
from starcheck.llm.sentence_pieces import decode_ids
from starcheck.sources.tables import scan_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.tables import assert_matches_sql, to_multiset, read_rows

CLASSIFIER_CASES = [
    (queries.quality_scores, "quality", 1, 3),
    (queries.toxicity_scores, "toxic", 0, 5),
]


def in_fold(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.nearest_embeddings,
        queries.near_duplicate_classes,
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(spark, medium_dir, query)


@pytest.mark.parametrize("query, label, fold, folds", CLASSIFIER_CASES)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, fold, folds
):
    labels = read_rows(medium_dir, "labels")
    flipped_labels = [
        row | {label: 1 - row[label]} if in_fold(row["doc_id"], fold, folds) else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    with ThreadPoolExecutor() as pool:
        rows, rows_after_flip = pool.map(
            lambda data_dir: query(spark, str(data_dir)).collect(),
            [medium_dir, tmp_path],
        )

    assert to_multiset(rows) == to_multiset(rows_after_flip)
    assert all(row.held_out == in_fold(row.doc_id, fold, folds) for row in rows)
    ground_truth = {row["doc_id"]: row[label] for row in labels}
    held_out = [
        (ground_truth[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in ground_truth
    ]
    recalls = [
        mean(y_pred == class_id for y_true, y_pred in held_out if y_true == class_id)
        for class_id in (0, 1)
    ]
    assert mean(recalls) > 0.8


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == in_fold(row.doc_id, 2, 4) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        mean(row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_empty_tables_return_no_rows_and_unlabelled_texts_are_scored(
    spark, tmp_path_factory
):
    empty_corpus_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    documents = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_dir = write_corpus(tmp_path_factory.mktemp("odd"), documents=documents)
    classifier_queries = [queries.quality_scores, queries.toxicity_scores]
    empty_input_queries = [
        corpus_pipeline.run,
        queries.nearest_embeddings,
        queries.secret_findings,
        *classifier_queries,
    ]
    with ThreadPoolExecutor() as pool:
        counts = pool.map(
            lambda query: query(spark, empty_corpus_dir).count(), empty_input_queries
        )
        quality_rows, toxicity_rows = pool.map(
            lambda query: query(spark, edge_case_dir).collect(), classifier_queries
        )
    assert set(counts) == {0}
    assert [row.predicted for row in quality_rows] == [1] * len(documents)
    assert [row.predicted for row in toxicity_rows] == [0] * len(documents)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    clean_docs = {n: generate_text(n, 200) for n in range(20)} | {
        20: generate_text(20, 30_000),
        None: generate_text(21, 50),
    }
    benchmark_text = generate_text(100, 25)
    dirty_docs = {
        30: "12 345 !!!",
        31: None,
        32: clean_docs[1],
        33: replace_random_words(clean_docs[2], 0, 2),
        34: f"{generate_text(101, 900)} {benchmark_text} {generate_text(102, 900)}",
        # This token is not a real credential.
        35: f"{generate_text(103, 40)} token=Zq7r2LmX9vKd4TnB and",
    }
    rows = [
        (doc_id, text, "made up" if doc_id else None, None, text and len(text))
        for doc_id, text in [
            *clean_docs.items(),
            *dirty_docs.items(),
            (3, clean_docs[3]),
        ]
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs_df = with_clashing_columns(
        scan_table(spark, data_dir, "documents"), "score ids _before key"
    )
    columns, dropped_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_ids, docs_df = to_multiset(docs_df.select("doc_id")), spark.read.parquet(
            str(tmp_path / name)
        )
        dropped_by_stage.append(
            sorted(
                doc_id
                for (doc_id,) in input_ids - to_multiset(docs_df.select("doc_id"))
            )
        )

    assert dropped_by_stage == [[30, 31], [3, 32, 33], [34], [], []]
    expected = clean_docs | {35: f"{generate_text(103, 40)} [REDACTED] and"}
    decoded_df = decode_ids(docs_df, queries.default_piece_model()).select(
        "doc_id", "decoded", "n_chars"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
