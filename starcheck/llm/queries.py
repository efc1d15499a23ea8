"""Queries that run each corpus operator on a full table with production settings.

The data directory holds the `documents`, `labels`, `benchmark`, `embeddings` and `conversations`
tables. Large outputs are summarized as counts and SHA-256 digests, so runs are cheap to compare.
Trained operators hold out and flag one fold of the documents so their accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starcheck.llm import chat, quality
from starcheck.llm.decontamination import find_benchmark_items
from starcheck.llm.language_id import fit_languages, identify_languages
from starcheck.llm.near_duplicates import JaccardJoin, cluster_near_duplicates
from starcheck.llm.repeated_text import remove_repeated_text
from starcheck.llm.secret_scan import RULES, find_secrets
from starcheck.llm.sentence_pieces import PieceModel, load_piece_model, round_trip_texts
from starcheck.llm.toxicity import fit_toxicity, score_toxicity
from starcheck.llm.training import labelled_sample
from starcheck.llm.vector_search import quantize, top_k
from starcheck.operators.skew import lookup_join
from starcheck.runtime import compact_checkpoint
from starcheck.sources.tables import scan_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find benchmark items with at least 80% containment of 5-word shingles."""
    docs_with_matches = find_benchmark_items(
        _read_documents(spark, data_dir), scan_table(spark, data_dir, "benchmark")
    )
    return docs_with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        _array_size("matches").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        _join_with_commas(col("matches.item_id")).alias("items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, thresholded at the corpus quantile that best fits training labels."""
    held_out = _in_fold(1, 3)
    docs = _read_documents(spark, data_dir)
    labels = scan_table(spark, data_dir, "labels").filter(~held_out)
    ranker = quality.fit_ranker(
        quality.preferences_from_labels(labelled_sample(docs, labels, "quality"))
    )
    ranked = compact_checkpoint(quality.rank_documents(docs, ranker).drop("text"))
    scored = quality.classify_by_quantile(
        ranked, quality.find_best_quantile(ranked, labels, "quality")
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    vectors = scan_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("embedding")
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return _join_with_commas(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    rule_kinds = [rule.kind for rule in RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in rule_kinds],
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    return remove_repeated_text(_read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_digests(turns: DataFrame, turns_per_segment: int = 256) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the output.

    Conversations with more than `turns_per_segment` turns are formatted and parsed in segments
    across tasks. Only their plain text is reassembled, since SHA-256 digests cannot be combined.
    """
    keyed = turns.select(
        "conv_id", "turn", "role", "text", xxhash64("conv_id").alias("key")
    )
    long_conversations = (
        keyed.groupBy("key").count().filter(col("count") > turns_per_segment)
    )
    unsegmented = _round_trip_turns(
        lookup_join(keyed, long_conversations, "key", "left_anti"), None
    )
    segments = _round_trip_turns(
        lookup_join(keyed, long_conversations, "key", "left_semi"), turns_per_segment
    )

    sorted_segments = sort_array(collect_list(struct("segment", "lines", "trained")))
    bos_length = len(chat.BOS_TOKEN)
    reassembled = segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        *[
            array_join(sorted_segments[name], "").alias(name)
            for name in ("lines", "trained")
        ],
        (bos_length + F.sum(col("formatted_chars") - bos_length)).alias(
            "formatted_chars"
        ),
    )
    return reassembled.unionByName(unsegmented.drop("segment")).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    held_out = _in_fold(2, 4)
    docs = scan_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose word-trigram Jaccard similarity is >= 0.9."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), JaccardJoin(width=3, threshold=0.9)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    held_out = _in_fold(0, 5)
    docs = _read_documents(spark, data_dir)
    labels = scan_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity(labelled_sample(docs, labels, "toxic")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    return round_trip_texts(
        _read_documents(spark, data_dir), default_piece_model()
    ).select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        sha2(_join_with_commas(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load PIECE_MODEL_FILE from `model_dir`, which defaults to $TOKENIZER_DIR."""
    return load_piece_model(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents", ["doc_id", "text"])


def _round_trip_turns(turns: DataFrame, turns_per_segment: int | None) -> DataFrame:
    """Format and parse each segment into `lines` (role and text) and `trained` (loss-span text)."""
    formatted = col("formatted")
    segments = chat.format_conversations(turns, turns_per_segment=turns_per_segment)
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    return segments.withColumn("turns", chat.parse_turns(formatted)).select(
        "conv_id",
        "segment",
        _array_size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        chat.extract_trained_text(formatted, col("loss_spans")).alias("trained"),
        length(formatted).cast("bigint").alias("formatted_chars"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")


def _join_with_commas(array: Column) -> Column:
    return array_join(array.cast("array<string>"), ",")
