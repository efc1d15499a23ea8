"""Join-based `containment` search for item sets too large to fit in a task's memory.

MinHash signatures for items and documents are computed on executors and joined on equal hashes. A
fixed-size Bloom filter drops most non-matching hashes before the shuffle; its false positive rate
rises as it saturates, but it has no false negatives. Only documents with a candidate match are
exploded into shingle rows, and identical texts are verified once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from starcheck.llm.arrays import sizes_to_offsets, mix64
from starcheck.llm.batches import to_list_array, map_text_chunks, to_struct_array
from starcheck.llm.columns import with_struct_fields
from starcheck.llm.containment import (
    ContainmentRule,
    split_into_blocks,
    size_partitions,
)
from starcheck.operators.skew import computed_join, lookup_join
from starcheck.runtime import checkpoint, compact_checkpoint

# A hash's upper 32 bits select a filter word; the 6 bits at each offset select a bit in that word.
_BLOOM_BIT_OFFSETS = (0, 6, 12, 18)


def join_containment(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, filter_bytes: int
) -> DataFrame:
    """Return (doc, item_id, shared, containment) for (id, text) items found in (doc, text) rows.

    Rows with the same `doc` must have the same text, and are reported once.
    """
    signatures = checkpoint(_build_item_signatures(items, rule))
    postings = signatures.select("item", explode("minima").alias("minimum"))
    partitions = [
        size for (size,) in signatures.select("partition").distinct().collect()
    ]
    probes = _block_min_hashes(
        texts, rule, partitions, _build_bloom_filter(postings, filter_bytes)
    )
    collisions = lookup_join(compact_checkpoint(probes), postings, "minimum")
    candidates = compact_checkpoint(collisions.select("doc", "item").distinct())

    def build_shingle_lists(chunk: pa.Array) -> pa.Array:
        shingles, offsets = rule.shingle_sets(chunk)
        return to_list_array(shingles.view(np.int64), offsets)

    candidate_docs = computed_join(
        texts, candidates, "doc", "left_semi"
    ).dropDuplicates(["doc"])
    shingles_col = map_text_chunks(build_shingle_lists, "array<bigint>", col("text"))
    doc_shingles = candidate_docs.select("doc", explode(shingles_col).alias("shingle"))
    item_shingles = lookup_join(
        candidates, signatures.select("item", "id", "shingles"), "item"
    ).select(
        "doc",
        "item",
        "id",
        F.size("shingles").alias("of"),
        explode("shingles").alias("shingle"),
    )
    containment = (col("shared") / col("of")).alias("containment")
    return (
        item_shingles.join(doc_shingles.hint("merge"), ["doc", "shingle"])
        .groupBy("doc", "item", "id", "of")
        .agg(count("*").alias("shared"))
        .select("doc", col("id").alias("item_id"), "shared", containment)
        .filter(col("containment") >= rule.threshold)
    )


def _build_item_signatures(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return non-empty items with a surrogate key, shingles, size partition and MinHash values."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = rule.shingle_sets(texts)
        partitions = size_partitions(np.diff(offsets))
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in rule.multipliers()
        ]
        keys = _join_keys(np.column_stack(min_hashes), partitions[non_empty, None])
        return to_struct_array(
            shingles=to_list_array(shingles.view(np.int64), offsets),
            partition=partitions,
            minima=to_list_array(
                keys.ravel().view(np.int64),
                sizes_to_offsets(non_empty * len(min_hashes)),
            ),
        )

    schema = "shingles array<bigint>, partition bigint, minima array<bigint>"
    signatures = with_struct_fields(
        items, map_text_chunks(compute_signatures, schema, col("text"))
    ).drop("text")
    return signatures.withColumn("item", monotonically_increasing_id()).filter(
        "size(shingles) > 0"
    )


def _block_min_hashes(
    texts: DataFrame, rule: ContainmentRule, partitions: list[int], bloom: np.ndarray
) -> DataFrame:
    """Return the distinct (doc, minimum) rows across all blocks that pass the Bloom filter."""

    def compute_probe_keys(chunk: pa.Array) -> pa.Array:
        shingles, offsets = rule.shingles(chunk)
        key_parts = [np.zeros(0, np.uint64)]
        doc_index_parts = [np.zeros(0, np.int64)]
        for size in partitions:
            blocks, doc_indices = split_into_blocks(shingles, offsets, size)
            for multiplier in rule.multipliers():
                keys = _join_keys((blocks * multiplier).min(axis=0), size)
                passes_filter = _might_contain(bloom, keys)
                key_parts.append(keys[passes_filter])
                doc_index_parts.append(doc_indices[passes_filter])
        doc_indices = np.concatenate(doc_index_parts)
        keys_by_doc = np.concatenate(key_parts)[np.argsort(doc_indices)].view(np.int64)
        return to_list_array(
            keys_by_doc,
            sizes_to_offsets(np.bincount(doc_indices, minlength=len(chunk))),
        )

    min_hashes = map_text_chunks(compute_probe_keys, "array<bigint>", col("text"))
    return texts.select("doc", explode(min_hashes).alias("minimum")).distinct()


def _join_keys(min_hashes: np.ndarray, partitions: np.ndarray | int) -> np.ndarray:
    """Rehash MinHash values, which skew toward zero, into uniform keys salted by size partition."""
    return mix64(min_hashes + mix64(np.atleast_1d(partitions)))


def _build_bloom_filter(postings: DataFrame, size_bytes: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words in Spark, collecting at most one row per word."""
    words = np.zeros(max(size_bytes // 8, 1), np.int64)
    word_index = (shiftrightunsigned("minimum", 32) % len(words)).alias("word")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((minimum >> {offset}) & 63))"
        for offset in _BLOOM_BIT_OFFSETS
    )
    nonzero_words = (
        postings.groupBy(word_index)
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom[(keys >> 32) % len(bloom)]
    return np.all(
        [words >> (keys >> offset & 63) & 1 for offset in _BLOOM_BIT_OFFSETS], axis=0
    )
