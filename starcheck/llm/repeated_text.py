"""Exact substring deduplication across documents, using a sharded suffix array.

Spark partitions suffixes so that any two with a common prefix of the required length land in the
same shard (see `anchors`). Each shard is sorted with the difference-cover algorithm, and adjacent
suffixes are compared byte by byte, so hash collisions cannot cause false matches.

A passage shared by many documents would skew its shard, so its group is split into slices. Each
slice resolves its own duplicates, and only its first occurrences are compared across slices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starcheck.functions.keys import quoted
from starcheck.llm.anchors import find_candidate_spans
from starcheck.llm.arrays import find_runs, concat_ranges, segment_ids
from starcheck.llm.batches import buffers, to_struct_array
from starcheck.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count_for_bytes,
    pack_records,
    reduce_buckets,
)
from starcheck.llm.suffix_array import same_prefix_as_previous, suffix_array
from starcheck.llm.words import Words
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RANGE_COLUMNS = ("doc", "text_hash", "start", "end")
# Small groups are pooled into shards of this fraction of a slice, so sorting fits in the CPU cache.
_POOLED_SHARE = 1 / 8


def remove_repeated_text(
    docs: DataFrame,
    *,
    length: int = 50,
    slice_bytes: int = 2 << 20,
    hot_runs: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that occurs in a document with a smaller id.

    Returns one row per input row: the integer id, `n_bytes`, `removed` (maximal removed byte
    ranges, end exclusive) and `kept` (the remaining bytes, which may split a multibyte character).
    Matches are found in the original input and never cross document boundaries. `slice_bytes`
    limits how much text a task sorts at once, and `hot_runs` is the frequency threshold for hot
    passages; neither affects the result.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id cannot be ordered, so they are excluded from matching and
    keep all their text. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = docs.select(
        col(quoted(doc_id)).cast("bigint").alias("doc"),
        coalesce(col(quoted(text)).cast("binary"), lit(b"")).alias("text"),
    )
    candidate_spans = checkpoint(
        find_candidate_spans(texts.filter("doc IS NOT NULL"), length, hot_runs)
    )
    total_bytes = candidate_spans.agg(_sum_span_bytes()).first()[0] or 1

    # Both joins below reuse one shuffle of the texts. Null ids are keyed by text hash to avoid skew.
    keyed = texts.withColumn("key", coalesce("doc", xxhash64("text")))
    sharded = _assign_shards(
        candidate_spans, total_bytes, slice_bytes
    ).withColumnRenamed("doc", "key")
    fragments = keyed.join(sharded.hint("merge"), "key").select(
        "shard",
        "sliced",
        "doc",
        xxhash64("text").alias("text_hash"),
        "start",
        substring("text", col("start") + 1, col("end") - col("start")).alias("piece"),
    )
    num_buckets = bucket_count_for_bytes(total_bytes * length)
    matches = fragments.groupBy("shard").applyInArrow(
        lambda s: _search_shard(s, length, num_buckets), PACKED_SCHEMA
    )
    duplicate_spans = (
        reduce_buckets(
            matches,
            _match_dtype(length),
            _merge_slices,
            ", ".join(f"{n} bigint" for n in _RANGE_COLUMNS),
        )
        .groupBy(col("doc").alias("key"))
        .agg(
            sort_array(collect_list(struct("start", "end", "text_hash"))).alias("spans")
        )
    )

    remove_spans_udf = arrow_udf(
        _remove_spans, "removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return (
        keyed.join(duplicate_spans.hint("merge"), "key", "left")
        .withColumn("cut", remove_spans_udf("text", xxhash64("text"), "spans"))
        .select(
            col("doc").alias(doc_id),
            octet_length("text").cast("bigint").alias("n_bytes"),
            "cut.*",
        )
    )


def _sum_span_bytes() -> Column:
    return F.sum(col("end") - col("start")).alias("bytes")


def _assign_shards(spans: DataFrame, total_bytes: int, slice_bytes: int) -> DataFrame:
    """Assign a dedicated shard to each large group or slice of one, and pool the small groups."""
    pool_bytes = slice_bytes * _POOLED_SHARE
    num_pools = math.ceil(total_bytes / pool_bytes)
    large_groups = (
        spans.groupBy("group").agg(_sum_span_bytes()).filter(col("bytes") > pool_bytes)
    )
    num_slices = ceil(col("bytes") / slice_bytes)
    shard = when(
        num_slices.isNull(), pmod(xxhash64("group"), lit(num_pools))
    ).otherwise(xxhash64("group", pmod(xxhash64("doc", "start"), num_slices)))
    return lookup_join(spans, checkpoint(large_groups), "group", "left").select(
        "doc",
        "start",
        "end",
        shard.alias("shard"),
        (num_slices > 1).eqNullSafe(True).alias("sliced"),
    )


def _match_dtype(length: int) -> np.dtype:
    """Return the record dtype for a confirmed duplicate range or an unresolved (`open`) window."""
    return np.dtype(
        [
            *((name, "i8") for name in _RANGE_COLUMNS),
            ("open", "?"),
            ("window", f"S{length}"),
        ]
    )


def _search_shard(shard: pa.Table, length: int, num_buckets: int) -> pa.Table:
    """Find a shard's duplicate ranges, and the windows that may occur earlier in other slices."""
    shard = shard.group_by(shard.column_names, use_threads=False).aggregate([])
    fragments = shard["piece"].combine_chunks().dictionary_encode()
    fragment_ids = fragments.indices.to_numpy()
    doc_ids = shard["doc"].to_numpy()
    data, offsets = buffers(fragments.dictionary)
    min_doc_ids = np.full(len(offsets) - 1, doc_ids.max())
    np.minimum.at(min_doc_ids, fragment_ids, doc_ids)
    earliest_doc_ids = _earliest_documents(data, offsets, min_doc_ids, length)

    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)[fragment_ids]
    rows = segment_ids(window_counts)
    positions = concat_ranges(offsets[fragment_ids], window_counts)
    is_duplicate = earliest_doc_ids[positions] < doc_ids[rows]
    buffer_to_doc_shift = shard["start"].to_numpy() - offsets[fragment_ids]

    def build_matches(indices: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        matches = np.zeros(len(indices), _match_dtype(length))
        matches["doc"], matches["text_hash"] = doc_ids[rows[indices]], shard[
            "text_hash"
        ].take(rows[indices])
        matches["start"] = positions[indices] + buffer_to_doc_shift[rows[indices]]
        matches["end"] = matches["start"] + counts + length - 1
        return matches

    starts, sizes = find_runs(rows, is_duplicate)
    confirmed = build_matches(starts[is_duplicate[starts]], sizes[is_duplicate[starts]])
    batches = [
        pack_records(
            confirmed, np.full(len(confirmed), shard["shard"][0].as_py() % num_buckets)
        )
    ]
    if len(
        first_occurrences := np.flatnonzero(
            ~is_duplicate & shard["sliced"].to_numpy()[rows]
        )
    ):
        unresolved = build_matches(first_occurrences, 1)
        window_starts = positions[first_occurrences]
        unresolved["open"] = True
        unresolved["window"] = (
            sliding_window_view(data, length)[window_starts].view(f"S{length}").ravel()
        )
        hashes = Words(
            data,
            window_starts,
            window_starts + length,
            np.array([0, len(window_starts)]),
        ).hashes()
        batches.append(pack_records(unresolved, hashes % num_buckets))
    return pa.Table.from_batches(batches)


def _earliest_documents(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the smallest document id with the same `length`-byte window."""
    suffixes = suffix_array(data.astype(np.int16) + 1)
    fragment_ids = segment_ids(np.diff(offsets)).astype(np.int32)[suffixes]
    has_full_window = suffixes + length <= offsets[1:][fragment_ids]
    suffixes = suffixes[has_full_window]
    fragment_ids = fragment_ids[has_full_window]
    starts = np.flatnonzero(~same_prefix_as_previous(data, suffixes, length))
    earliest_doc_ids = np.zeros(len(data), np.int64)
    sizes = np.diff(starts, append=len(suffixes))
    earliest_doc_ids[suffixes] = np.repeat(
        np.minimum.reduceat(doc_ids[fragment_ids], starts), sizes
    )
    return earliest_doc_ids


def _merge_slices(_: int, found: np.ndarray) -> pa.RecordBatch:
    """Return confirmed ranges, plus unresolved windows seen in an earlier document in any slice.

    Each slice emits a given window for only one document, however many documents contain it.
    """
    unresolved = found[found["open"]]
    unresolved = unresolved.take(np.argsort(unresolved["window"]))
    starts, sizes = find_runs(unresolved["window"])
    is_duplicate = unresolved["doc"] > np.repeat(
        np.minimum.reduceat(unresolved["doc"], starts), sizes
    )
    duplicates = np.concatenate([found[~found["open"]], unresolved[is_duplicate]])
    return pa.record_batch({name: duplicates[name].copy() for name in _RANGE_COLUMNS})


def _remove_spans(texts: pa.Array, text_hashes: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted ranges where they overlap or are adjacent, then remove them."""
    removed_spans, deduplicated_texts = [], []
    for text, text_hash, doc_matches in zip(
        texts, text_hashes.to_pylist(), found, strict=True
    ):
        content = text.as_py()
        spans = []
        parts = []
        cursor = 0
        for match in doc_matches.as_py() or ():
            if match["text_hash"] != text_hash:
                continue
            if match["start"] > cursor or not spans:
                parts.append(content[cursor : match["start"]])
                spans.append({"start": match["start"]})
            cursor = spans[-1]["end"] = max(cursor, match["end"])
        removed_spans.append(spans)
        deduplicated_texts.append(b"".join([*parts, content[cursor:]]))
    return to_struct_array(
        removed=pa.array(removed_spans, _SPANS_TYPE),
        kept=pa.array(deduplicated_texts, pa.binary()),
    )
