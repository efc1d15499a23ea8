"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join. A set whose prefix contains only shingles
exclusive to it cannot match another set, so it is pruned without being shuffled. The remaining sets
go through `prefix_join`. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from starcheck.frames import unique_column_name
from starcheck.functions.keys import quoted
from starcheck.llm.arrays import find_runs, mix64, segment_sums
from starcheck.llm.batches import (
    iter_text_chunks,
    to_list_array,
    map_text_chunks,
    release_memory,
    to_struct_array,
)
from starcheck.llm.columns import sanitized_text_column, with_struct_fields
from starcheck.llm.components import connected_components
from starcheck.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count,
    pack_records,
    reduce_buckets,
    build_records,
)
from starcheck.llm.prefix_join import min_overlap, join_similar_sets
from starcheck.llm.words import split_on_whitespace, sorted_sets
from starcheck.operators.skew import computed_join, lookup_join
from starcheck.runtime import compact_checkpoint

_SET_KEY = ["key", "check", "size"]
_TOKEN_OWNER_DTYPE = np.dtype([("token", "u8"), ("owner", "i8")])
_MULTIPLE_OWNERS = 0
# Extra fraction of the hash range to scan for exclusive shingles, beyond what a prefix covers.
# Sets with too few exclusive shingles in that range are not pruned and go through the full join.
_PRUNING_MARGIN = 0.2


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose `width`-word shingle sets have similarity >= `threshold`.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than `width` words
    forms a single shingle. A text that is null or has no words has no shingles and no links.

    `max_matches` caps the number of prefix tokens a set may require its candidates to share, and
    `block_sets` is the approximate number of sets per join block. Neither affects the result.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    block_sets: int = 1024

    def __post_init__(self):
        if (
            min(self.width, self.max_matches, self.block_sets) < 1
            or not 0 < self.ratio <= 1
        ):
            raise ValueError("the threshold must be in (0, 1], and all else positive")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `n_links` of each row.

    `component_id` is the minimum id in the row's connected component, including its own. `n_links`
    counts the other rows linked directly to it. Links depend only on text: duplicate rows are
    linked, but sharing an id does not create a link. Rows with null ids are linked normally, but a
    null id never labels a cluster. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_clusters(docs, join, doc_id, text, count_links=True).select(
        col("id").alias(doc_id),
        col("size").alias("n_shingles"),
        coalesce("first.id", "id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    join: JaccardJoin = JaccardJoin(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_near_duplicates` cluster, unchanged.

    Null ids sort last. Rows with the same id and text are deduplicated. Rows with no words are
    always kept.
    """
    id_hash_col, text_hash_col, keep_col = (
        unique_column_name(name, docs) for name in ("_id", "_text", "_stays")
    )
    clustered = _assign_clusters(docs, join, doc_id, text, count_links=False).filter(
        "size > 0"
    )
    is_representative = col("id").eqNullSafe(col("first.id")) & (
        col("text_hash") == col("first.text_hash")
    )
    duplicate_keys = compact_checkpoint(
        clustered.groupBy(
            xxhash64("id").alias(id_hash_col), col("text_hash").alias(text_hash_col)
        )
        .agg(bool_or(is_representative).alias(keep_col), count("*").alias("rows"))
        .filter(~col(keep_col) | (col("rows") > 1))
    )
    join_keys = [id_hash_col, text_hash_col]
    keyed_docs = docs.withColumns(
        {
            id_hash_col: xxhash64(quoted(doc_id)),
            text_hash_col: xxhash64(sanitized_text_column(text)),
        }
    )
    unique_docs = lookup_join(keyed_docs, duplicate_keys, join_keys, "left_anti")
    representative_copies = lookup_join(
        keyed_docs, duplicate_keys.filter(col(keep_col)), join_keys, "left_semi"
    )
    return unique_docs.union(representative_copies.dropDuplicates(join_keys)).drop(
        *join_keys
    )


def _assign_clusters(
    docs: DataFrame, join: JaccardJoin, doc_id: str, text: str, count_links: bool
) -> DataFrame:
    """Return each row's id, text hash, set size, cluster representative (`first`) and `links`."""
    texts = docs.select(
        col(quoted(doc_id)).alias("id"), sanitized_text_column(text).alias("text")
    )
    fingerprinted = _with_shingle_sets(texts, join.width, keep_shingles=False)
    doc_fingerprints = compact_checkpoint(
        fingerprinted.withColumn("text_hash", xxhash64("text")).drop("text")
    )
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "text_hash")
    sets = compact_checkpoint(
        doc_fingerprints.filter("size > 0")
        .groupBy(*_SET_KEY)
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    candidate_sets = compact_checkpoint(_find_candidate_sets(texts, sets, join))
    edges = compact_checkpoint(
        join_similar_sets(
            candidate_sets, join.ratio, join.max_matches, join.block_sets, count_links
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = compact_checkpoint(
        sets.join(link_counts.hint("merge"), "node")
        .join(connected_components(edges).hint("merge"), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    representatives = linked_sets.groupBy("root").agg(
        F.min("first").alias("class_first")
    )
    clusters = computed_join(
        linked_sets.select("node", "root", "links"), representatives, "root"
    )
    assignments = sets.join(clusters.hint("merge"), "node", "left").select(
        *_SET_KEY,
        coalesce("class_first", "first").alias("first"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
    )
    clustered = computed_join(
        doc_fingerprints, assignments.filter("links > 0"), _SET_KEY, "left"
    )
    return clustered.withColumn("first", coalesce("first", sort_key))


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sorted shingle sets, their offsets and a hash key for each set."""
    shingles, offsets = sorted_sets(*split_on_whitespace(texts).shingles(width))
    return shingles, offsets, segment_sums(shingles, offsets).view(np.int64)


def _with_shingle_sets(texts: DataFrame, width: int, keep_shingles: bool) -> DataFrame:
    def compute_fingerprints(chunk: pa.Array) -> pa.Array:
        shingles, offsets, keys = _shingle_sets(chunk, width)
        checksums = segment_sums(mix64(shingles), offsets).view(np.int64)
        extra_fields = (
            {"shingles": to_list_array(shingles.view(np.int64), offsets)}
            if keep_shingles
            else {}
        )
        return to_struct_array(
            key=keys, check=checksums, size=np.diff(offsets), **extra_fields
        )

    schema = (
        "key bigint, check bigint, size bigint"
        + ", shingles array<bigint>" * keep_shingles
    )
    return with_struct_fields(
        texts, map_text_chunks(compute_fingerprints, schema, col("text"))
    )


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return the sets that may have a match, recomputing shingles from one document per set."""
    max_overlap = col("size") - coalesce("own", lit(0))
    candidate_keys = (
        sets.join(_count_exclusive_shingles(texts, join).hint("merge"), "key", "left")
        .filter(max_overlap >= min_overlap(col("size"), join.ratio))
        .select(
            xxhash64("first.id").alias("id_hash"), "first.text_hash", "node", "copies"
        )
    )
    keyed_texts = texts.withColumns(
        {"id_hash": xxhash64("id"), "text_hash": xxhash64("text")}
    )
    candidate_texts = computed_join(
        keyed_texts, candidate_keys, ["id_hash", "text_hash"]
    ).dropDuplicates(["node"])
    candidate_sets = _with_shingle_sets(candidate_texts, join.width, keep_shingles=True)
    return candidate_sets.select("node", "size", "copies", "shingles")


def _count_exclusive_shingles(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return, per set key, a lower bound on the number of shingles found in no other set."""
    num_buckets = bucket_count(texts)
    max_hash = min(int((1 - join.threshold + _PRUNING_MARGIN) * 2**64), 2**64 - 1)

    def bucket_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], 4 << 20):
                shingles, offsets, keys = _shingle_sets(batch["text"][rows], join.width)
                in_range = shingles <= max_hash
                tokens = shingles[in_range] % (num_buckets << 32)
                owners = np.repeat(keys, np.diff(offsets))[in_range]
                token_owners = _resolve_token_owners(
                    build_records(_TOKEN_OWNER_DTYPE, token=tokens, owner=owners)
                )
                yield pack_records(token_owners, token_owners["token"] >> 32)
        release_memory()

    def count_by_owner(_: int, records: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(
            _resolve_token_owners(records)["owner"], return_counts=True
        )
        return pa.record_batch({"key": keys, "own": counts}).filter(
            keys != _MULTIPLE_OWNERS
        )

    packed = texts.select("text").mapInArrow(bucket_tokens, PACKED_SCHEMA)
    partial_counts = reduce_buckets(
        packed, _TOKEN_OWNER_DTYPE, count_by_owner, "key bigint, own bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("own").alias("own"))


def _resolve_token_owners(records: np.ndarray) -> np.ndarray:
    """Deduplicate by token, marking tokens shared by several sets with `_MULTIPLE_OWNERS`."""
    records = records.take(np.argsort(records["token"]))
    starts, _ = find_runs(records["token"])
    owners = records["owner"]
    is_exclusive = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    deduplicated = records.take(starts)
    deduplicated["owner"][~is_exclusive] = _MULTIPLE_OWNERS
    return deduplicated
