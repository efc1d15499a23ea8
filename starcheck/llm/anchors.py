"""Partition the suffixes of a corpus so that those with a common prefix share a group.

A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of
its substrings of half that length, so equal windows have equal anchors, and adjacent windows
usually share one. A window's *group* is the first document containing its anchor. As a result,
equal windows share a group, a copied passage stays in one span, and a window whose anchor occurs in
no other document cannot be a duplicate. Hash collisions can add candidate spans but never drop one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starcheck.llm.arrays import (
    run_start_mask,
    read_uint64_windows,
    find_runs,
    find_all_matches,
    keep_first_bytes,
    mix64,
    odd_multipliers,
    concat_ranges,
    segment_ids,
)
from starcheck.llm.batches import buffers, iter_text_chunks
from starcheck.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count,
    pack_records,
    reduce_buckets,
    build_records,
)

MAX_HOT_ANCHORS = 500_000
MAX_SPAN_WINDOWS = 1 << 16
_TILE_BYTES = 1 << 15
_CHUNK_BYTES = 8 << 20
_HOT_ANCHOR_MIN_COUNT = 4
_RUN_DTYPE = np.dtype(
    [("anchor", "u4"), ("doc", "i8"), ("start", "i4"), ("windows", "i4")]
)
_SHARED_RUN_DTYPE = np.dtype(
    [("group", "i8"), ("doc", "i8"), ("start", "i4"), ("windows", "i4")]
)


def find_candidate_spans(
    texts_df: DataFrame, length: int, hot_threshold: int
) -> DataFrame:
    """Return (doc, group, start, end) byte ranges of (doc, text) rows that may contain duplicates.

    An anchor with at least `hot_threshold` runs would skew its bucket, so hot anchors are detected
    and assigned a group up front. Any beyond MAX_HOT_ANCHORS are processed as regular anchors.
    """
    num_buckets = bucket_count(texts_df)
    hot_anchors, hot_groups = _find_hot_anchors(texts_df, length, hot_threshold)

    def partition_by_document(runs: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        fields = {name: runs[name] for name in ("doc", "start", "windows")}
        return pack_records(
            build_records(_SHARED_RUN_DTYPE, group=groups, **fields),
            mix64(runs["doc"]) % num_buckets,
        )

    def partition_by_anchor(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchors, runs in _iter_anchor_runs(batches, length):
            bucket_ids = (anchors >> 32) % num_buckets
            # Spread hot runs by document across dedicated buckets, keyed by hot anchor index.
            run_idx, hot_idx = find_all_matches(hot_anchors, anchors)
            bucket_ids[run_idx] = (
                num_buckets + mix64(runs["doc"][run_idx]) % num_buckets
            )
            runs["anchor"][run_idx] = hot_idx
            yield pack_records(runs, bucket_ids)

    def assign_groups(bucket_id: int, runs: np.ndarray) -> pa.RecordBatch:
        if bucket_id >= num_buckets:
            return partition_by_document(runs, hot_groups[runs["anchor"]])
        runs = runs.take(np.argsort(runs["anchor"]))
        starts, sizes = find_runs(runs["anchor"])
        min_docs = np.minimum.reduceat(runs["doc"], starts)
        is_shared = min_docs < np.maximum.reduceat(runs["doc"], starts)
        groups = np.repeat(min_docs[is_shared], sizes[is_shared])
        return partition_by_document(
            runs.take(concat_ranges(starts[is_shared], sizes[is_shared])), groups
        )

    grouped_df = reduce_buckets(
        texts_df.mapInArrow(partition_by_anchor, PACKED_SCHEMA),
        _RUN_DTYPE,
        assign_groups,
        PACKED_SCHEMA,
    )
    schema = "doc bigint, group bigint, start bigint, end bigint"
    return reduce_buckets(
        grouped_df, _SHARED_RUN_DTYPE, lambda _, runs: _merge_runs(runs, length), schema
    )


def _find_hot_anchors(
    texts_df: DataFrame, length: int, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors that repeat most within chunks, sorted, along with their groups."""

    def count_frequent_anchors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchors, runs in _iter_anchor_runs(batches, length):
            order = np.argsort(anchors)
            starts, sizes = find_runs(anchors[order])
            min_docs = np.minimum.reduceat(runs["doc"][order], starts)
            counts = {
                "anchor": anchors[order[starts]].view(np.int64),
                "runs": sizes,
                "doc": min_docs,
            }
            yield pa.record_batch(counts).filter(sizes >= _HOT_ANCHOR_MIN_COUNT)

    hot_table = (
        texts_df.mapInArrow(
            count_frequent_anchors, "anchor bigint, runs bigint, doc bigint"
        )
        .groupBy("anchor")
        .agg(F.sum("runs").alias("runs"), F.min("doc").alias("doc"))
        .filter(col("runs") >= hot_threshold)
        .orderBy(desc("runs"), "anchor")
        .limit(MAX_HOT_ANCHORS)
        .toArrow()
    )
    anchors = hot_table["anchor"].to_numpy().view(np.uint64)
    order = np.argsort(anchors)
    return anchors[order], hot_table["doc"].to_numpy()[order]


def _iter_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (anchors, runs) per text chunk. A run is consecutive windows with the same anchor."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            data, offsets = buffers(batch["text"][chunk])
            start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            is_run_start = np.zeros(len(data) + 1, bool)
            is_run_start[offsets] = is_run_start[start_limits] = True
            num_windows = len(data) - length + 1
            if num_windows <= 0:
                continue
            anchors = []
            for tile_start in range(0, num_windows, _TILE_BYTES):
                min_hashes = _window_min_hashes(
                    data[tile_start : tile_start + _TILE_BYTES + length - 1], length
                )
                tile_mask = is_run_start[tile_start : tile_start + len(min_hashes)]
                tile_mask |= run_start_mask(min_hashes)
                anchors.append(min_hashes[tile_mask])
            starts = np.flatnonzero(is_run_start[:num_windows])
            doc_idx = segment_ids(np.diff(np.searchsorted(starts, offsets)))
            in_bounds = starts < start_limits[doc_idx]
            anchors = mix64(np.concatenate(anchors)[in_bounds])
            doc_idx = doc_idx[in_bounds]
            yield anchors, build_records(
                _RUN_DTYPE,
                anchor=anchors,
                doc=batch["doc"][chunk].to_numpy()[doc_idx],
                start=starts[in_bounds] - offsets[doc_idx],
                windows=np.diff(starts, append=num_windows)[in_bounds],
            )


def _window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash of the half-length substrings in each window of `data`."""
    ngram_size = (length + 1) // 2
    uint64_windows = read_uint64_windows(data).copy()
    num_ngrams = len(data) - ngram_size + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    offsets = range(0, ngram_size, 8)
    for offset, multiplier in zip(offsets, odd_multipliers(len(offsets)), strict=True):
        hashes ^= hashes >> 32
        hashes += keep_first_bytes(
            uint64_windows[offset : offset + num_ngrams], ngram_size - offset
        )
        hashes *= multiplier
    width, target_width = 1, length - ngram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _merge_runs(runs: np.ndarray, length: int) -> pa.RecordBatch:
    """Merge runs with overlapping bytes within each (doc, group) into spans of bounded size."""
    runs = runs.take(np.lexsort((runs["start"], runs["group"], runs["doc"])))
    # Shift each (doc, group) into a disjoint range so that one running maximum covers them all.
    shift = np.cumsum(run_start_mask(runs["doc"], runs["group"])) << 33
    starts = runs["start"] + shift
    ends = np.maximum.accumulate(starts + runs["windows"])
    first_idx = np.flatnonzero(starts >= np.concatenate([[0], ends[:-1]]) + length)
    start = starts[first_idx] - shift[first_idx]
    end = np.maximum.reduceat(ends, first_idx) - shift[first_idx]

    split_counts = -((start - end) // MAX_SPAN_WINDOWS)
    span_idx = segment_ids(split_counts)
    start = start[span_idx] + MAX_SPAN_WINDOWS * concat_ranges(0, split_counts)
    end = np.minimum(end[span_idx], start + MAX_SPAN_WINDOWS) + length - 1
    run_idx = first_idx[span_idx]
    return pa.record_batch(
        {
            "doc": runs["doc"][run_idx],
            "group": runs["group"][run_idx],
            "start": start,
            "end": end,
        }
    )
