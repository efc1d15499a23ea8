"""Exact nearest-name search within edit distance 2, without an all-pairs comparison.

Each reference name is split into segments. Two edits affect at most two segments, so a matching
query name is identical outside some pair of segments and can be found by an equi-join on that text
(the pigeonhole filter of Li et al., "Pass-Join", 2011). Names that share this blocking key form a
block. A block that is oversized on either side is split recursively on the excluded segments, until
it is small enough or only two characters remain. Blocking never drops a true match.

Distance 1 needs a twelfth of the probes of distance 2 and resolves most typos, so it runs first.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from starcheck.frames import union_all
from starcheck.functions.keys import is_non_null_key
from starcheck.operators.joins import find_orphans
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint, shuffle_partitions

# Number of segments per name, keyed by the maximum edit distance.
SEGMENTS_BY_EDIT_DISTANCE = {1: 3, 2: 6}


def find_nearest_names(
    names_df: DataFrame,
    reference_df: DataFrame,
    name_col: str,
    within: Sequence[str],
    block_size: int = 128,
) -> DataFrame:
    """For each distinct name, find the closest reference name with the same `within` values.

    Returns `name_col`, the `within` columns, `nearest` and `distance`, the Levenshtein distance in
    code points. Ties are broken by code point order. `nearest` and `distance` are null if there is
    no match within two edits. Rows with a null in `name_col` or any `within` column are ignored.
    """
    columns = [name_col, *within]

    def dedupe_and_assign_ids(df: DataFrame, side: str) -> DataFrame:
        return checkpoint(
            _repartition_distinct(
                df.select(*columns).filter(is_non_null_key(columns))
            ).select(
                monotonically_increasing_id().alias(side),
                col(name_col).alias(f"{side}_name"),
                struct(lit(0).alias("_"), *within).alias(f"{side}_scope"),
            )
        )

    query_df = dedupe_and_assign_ids(names_df, "asked")
    reference_df = dedupe_and_assign_ids(reference_df, "known")
    one_edit_matches = checkpoint(
        _find_nearest_matches(query_df, reference_df, 1, block_size)
    )
    best_matches = one_edit_matches.union(
        _find_nearest_matches(
            find_orphans(query_df, one_edit_matches, "asked"),
            reference_df,
            2,
            block_size,
        )
    )
    return query_df.join(best_matches.hint("merge"), "asked", "left").select(
        col("asked_name").alias(name_col),
        *[col("asked_scope")[name].alias(name) for name in within],
        "best.nearest",
        "best.distance",
    )


def _find_nearest_matches(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Return `best` (distance, nearest) for each query name with a match within `max_edits`."""

    def init_blocks(df: DataFrame, side: str) -> DataFrame:
        blocking_key = xxhash64(f"{side}_scope").alias("block")
        return df.select(side, blocking_key, col(f"{side}_name").alias("rest"))

    pairs = _candidates(
        init_blocks(query_df, "asked"),
        init_blocks(reference_df, "known"),
        max_edits,
        block_size,
    )
    name_pairs = lookup_join(
        lookup_join(checkpoint(pairs.distinct()), reference_df, "known"),
        query_df,
        "asked",
    )
    distance = levenshtein("asked_name", "known_name", max_edits).alias("distance")
    return (
        name_pairs.filter("asked_scope = known_scope")
        .select(
            "asked", struct(distance, col("known_name").alias("nearest")).alias("best")
        )
        .filter("best.distance >= 0")
        .groupBy("asked")
        .agg(F.min("best").alias("best"))
    )


def _candidates(
    probes: DataFrame, index: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Return candidate (`asked`, `known`) id pairs, including every pair within `max_edits`."""
    candidate_dfs = []
    while True:
        index = _split_blocks(
            index,
            _gap_combinations(max_edits, edited=False),
            SEGMENTS_BY_EDIT_DISTANCE[max_edits],
        )
        probes = _split_blocks(
            probes,
            _gap_combinations(max_edits, edited=True),
            SEGMENTS_BY_EDIT_DISTANCE[max_edits],
        )
        blocks = checkpoint(_find_shared_blocks(probes, index, max_edits, block_size))
        probes, index = (
            checkpoint(lookup_join(side, blocks, "block")) for side in (probes, index)
        )

        leaf_index = index.filter("NOT crowded").select(
            "known", "block", col("rest").alias("theirs")
        )
        # Size estimates ignore the explode into blocks, so force a sort-merge join over a broadcast.
        pairs = probes.filter("NOT crowded").join(leaf_index.hint("merge"), "block")
        matches = pairs.filter(levenshtein("rest", "theirs", max_edits) >= 0)
        candidate_dfs.append(matches.select("asked", "known"))
        if blocks.filter("crowded").isEmpty():
            return union_all(candidate_dfs)
        probes, index = (
            _repartition_distinct(side.filter("crowded").drop("crowded"))
            for side in (probes, index)
        )


def _find_shared_blocks(
    probes: DataFrame, index: DataFrame, max_edits: int, block_size: int
) -> DataFrame:
    """Return the blocks present on both sides, flagging oversized, splittable ones as `crowded`."""
    combined_df = union_all(
        [probes.select("block"), index.select("block", length("rest").alias("n"))]
    )
    index_count = count("n")
    probe_count = count("*") - index_count
    needs_split = (greatest(index_count, probe_count) > block_size) & (
        F.max("n") > max_edits
    )
    block_flags = combined_df.groupBy("block").agg(
        needs_split.alias("crowded"),
        (least(index_count, probe_count) > 0).alias("shared"),
    )
    return block_flags.filter("shared").drop("shared")


def _repartition_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate with a fixed partition count. Rows explode later, so AQE must not coalesce."""
    return df.repartition(shuffle_partitions(df.sparkSession), *df.columns).distinct()


def _gap_combinations(max_edits: int, edited: bool) -> list[tuple[int, ...]]:
    """Enumerate the pairs of gaps to exclude, each as (start segment, end segment, length delta).

    Reference names have zero deltas. In an edited name, separate gaps contain one edit each, while
    adjacent segments form a single gap that may contain both. Distance 1 needs only one gap.
    """
    one_edit_deltas, two_edit_deltas = (
        (range(-1, 2), range(-2, 3)) if edited else ([0], [0])
    )
    if max_edits == 1:
        ends = range(1, SEGMENTS_BY_EDIT_DISTANCE[max_edits] + 1)
        return [
            (end - 1, end, delta, end, end, 0)
            for end, delta in product(ends, one_edit_deltas)
        ]
    gaps = []
    for first, second in combinations(range(SEGMENTS_BY_EDIT_DISTANCE[max_edits]), 2):
        end = second + 1
        if second == first + 1:
            gaps += [(first, end, delta, end, end, 0) for delta in two_edit_deltas]
        else:
            gaps += [
                (first, first + 1, a, second, end, b)
                for a, b in product(one_edit_deltas, one_edit_deltas)
            ]
    return gaps


def _split_blocks(
    df: DataFrame, gaps: list[tuple[int, ...]], num_segments: int
) -> DataFrame:
    """Explode by gap pair, hashing text outside the gaps into `block`; gap text becomes `rest`."""
    gap_array = expr(f"array({', '.join(f'struct{gap_pair}' for gap_pair in gaps)})")
    fields = ["start1", "end1", "change1", "start2", "end2", "change2"]
    delta1 = col("change1")
    delta2 = col("change2")
    reference_length = col("length") - delta1 - delta2

    def segment_offset(segment_col: str) -> Column:
        return floor(reference_length * col(segment_col) / num_segments).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring("rest", start + 1, end - start)

    start1 = segment_offset("start1")
    end1 = segment_offset("end1") + delta1
    start2 = segment_offset("start2") + delta1
    end2 = segment_offset("end2") + delta1 + delta2
    key_parts = [
        slice_text(lit(0), start1),
        slice_text(end1, start2),
        slice_text(end2, col("length")),
    ]
    return (
        df.withColumn("length", length("rest"))
        .select("*", inline(gap_array).alias(*fields))
        .filter((reference_length >= 0) & (end1 >= start1) & (end2 >= start2))
        .withColumns(
            {
                "block": xxhash64(
                    "block", reference_length, "start1", "end2", *key_parts
                ),
                "rest": concat(slice_text(start1, end1), slice_text(start2, end2)),
            }
        )
        .select(*df.columns)
    )
