"""Exact set-similarity self-join with adaptive prefix filtering (Wang, Li and Feng, 2012).

With tokens sorted by ascending frequency, two similar sets share a token in their minimal prefixes.
Extending both prefixes by one token raises the required overlap by one, so a longer prefix trades
more postings for fewer verifications. Each set uses the prefix length with the lowest cost.

Sets that share prefix tokens are grouped into *families*, which are partitioned into blocks of
bounded size. Each task joins a pair of blocks (a *tile*). Set pairs are never materialized as rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starcheck.llm.columns import let
from starcheck.llm.set_tiles import TILE_RESULT_SCHEMA, join_tile
from starcheck.operators.skew import computed_join
from starcheck.runtime import compact_checkpoint

# Minimum weight of a set in tokens, so a block is bounded in both set count and token count.
_MIN_SET_WEIGHT = 1024


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of tokens a set must share with another to reach `threshold`."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return call_function("div", scaled, lit(threshold.denominator))


def join_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    max_matches: int,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Self-join distinct (node, size, copies, shingles) sets on Jaccard similarity.

    Returns (node, root, links) edges with the same connected components as the similarity graph.
    If `count_links` is set, a node's `links` sum to the total `copies` of its similar sets.
    """
    prefixes = compact_checkpoint(adaptive_prefixes(sets, threshold, max_matches))
    prefixes_with_leaders = _with_leaders(prefixes)
    members = compact_checkpoint(
        prefixes_with_leaders.join(sets.drop("size").hint("merge"), "node")
    )
    oversized_groups = _find_oversized_groups(members, block_sets)
    # Jaccard distance is a metric, so sets within half the allowed distance of any one set are all
    # linked to each other. For connectivity alone, a link to one member is enough.
    if count_links:
        families = _assign_families(
            members, _majority_token_centres(oversized_groups), (1 + threshold) / 2
        )
    else:
        families = _assign_families(
            members, _central_set_centres(oversized_groups), threshold
        )
    block_assignments = compact_checkpoint(_assign_blocks(families, block_sets))

    core_edges = block_assignments.filter("family.core").select(
        "node", "root", (col("family_copies") - col("copies")).alias("links")
    )
    tile_edges = (
        _tiles(members, block_assignments)
        .groupBy("tile")
        .applyInArrow(
            lambda tile: join_tile(tile.drop_columns("tile"), threshold),
            TILE_RESULT_SCHEMA,
        )
    )
    return tile_edges.unionByName(core_edges)


def adaptive_prefixes(
    sets: DataFrame, threshold: Fraction, max_matches: int
) -> DataFrame:
    """Return each set's prefix, without its exclusive tokens, and the required prefix `matches`.

    A prefix that hits `p` postings and requires `m` matches yields at most `p / m` candidates, each
    costing the set's size to verify. Sets whose minimal prefix is entirely exclusive are pruned.
    """
    tokens = sets.select("node", "size", explode("shingles").alias("token"))
    token_counts = (
        tokens.groupBy("token")
        .agg((count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    ranked = (
        computed_join(tokens, token_counts, "token")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("others", "token"))).alias("ranked"))
        .withColumn("overlap", min_overlap(col("size"), threshold).cast("int"))
        .withColumn("spare", F.size("ranked") - col("overlap"))
        .filter("spare >= 0")
    )

    def count_postings(start: Column | int, length: Column) -> Column:
        posting_counts = F.slice("ranked.others", start, length)
        return aggregate(posting_counts, lit(0.0), lambda acc, x: acc + x)

    def choose_match_count(base_postings: Column) -> Column:
        def estimate_cost(matches: Column) -> Column:
            total_postings = base_postings + count_postings(col("spare") + 1, matches)
            return struct(
                total_postings + total_postings / matches * col("size"),
                matches.alias("matches"),
            )

        match_counts = sequence(lit(1), least(lit(max_matches), "overlap"))
        return array_min(transform(match_counts, estimate_cost))["matches"]

    return ranked.withColumn(
        "matches", let(count_postings(1, col("spare")), choose_match_count)
    ).select(
        "node",
        "size",
        "matches",
        F.slice("ranked.token", 1, col("spare") + col("matches")).alias("prefix"),
        (col("overlap") - col("matches")).alias("behind_prefix"),
        (count_postings(1, F.size("ranked")) / col("size")).alias("centrality"),
    )


def _with_leaders(prefixes: DataFrame) -> DataFrame:
    """Add `leader`, the minimum node sharing a prefix token. Drop tokens found in only one prefix."""
    postings = prefixes.select("node", explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.min("node").alias("leader"), count("*").alias("sets")
    )
    node_leaders = (
        computed_join(postings, token_stats.filter("sets > 1").drop("sets"), "token")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"), collect_list("token").alias("prefix"))
    )
    return node_leaders.join(prefixes.drop("prefix").hint("merge"), "node")


def _required_block_count(block_sets: int) -> Column:
    return ceil(
        F.sum(greatest("size", lit(_MIN_SET_WEIGHT))) / (block_sets * _MIN_SET_WEIGHT)
    )


def _find_oversized_groups(members: DataFrame, block_sets: int) -> DataFrame:
    """Return sets in leader groups exceeding one block, with group size and `most_central` node."""
    group_stats = members.groupBy("leader").agg(
        _required_block_count(block_sets).alias("blocks"),
        count("*").alias("crowd"),
        max_by("node", "centrality").alias("most_central"),
    )
    return computed_join(members, group_stats.filter("blocks > 1"), "leader")


def _central_set_centres(oversized_groups: DataFrame) -> DataFrame:
    return oversized_groups.filter("node = most_central").select(
        "leader", col("shingles").alias("centre")
    )


def _majority_token_centres(oversized_groups: DataFrame) -> DataFrame:
    """Return each group's centre: the tokens found in more than half of its sets.

    A centre is always smaller than twice the group's mean set size.
    """
    return (
        oversized_groups.select("leader", "crowd", explode("shingles").alias("token"))
        .groupBy("leader", "crowd", "token")
        .count()
        .filter("2 * count > crowd")
        .groupBy("leader")
        .agg(collect_list("token").alias("centre"))
    )


def _assign_families(
    members: DataFrame, centres: DataFrame, core_threshold: Fraction
) -> DataFrame:
    """Group sets into families by leader, splitting off a *core* family around each centre.

    A set is in the core if its similarity to the centre is at least `core_threshold`. A core needs
    no self-join, which avoids quadratic cost on large groups of near-duplicates.
    """

    def meets_core_threshold(intersection_size: Column) -> Column:
        union_size = col("size") + F.size("centre") - intersection_size
        return (
            intersection_size * core_threshold.denominator
            >= union_size * core_threshold.numerator
        )

    intersection_size = F.size(array_intersect("centre", "shingles")).cast("bigint")
    is_core = col("centre").isNotNull() & let(intersection_size, meets_core_threshold)
    return computed_join(members, centres, "leader", "left").select(
        "node",
        "size",
        "copies",
        "prefix",
        struct("leader", is_core.alias("core")).alias("family"),
    )


def _assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    members = compact_checkpoint(members)
    family_stats = members.groupBy("family").agg(
        _required_block_count(block_sets).alias("blocks"),
        F.min("node").alias("root"),
        F.sum("copies").alias("family_copies"),
    )
    block = struct("family", pmod(xxhash64("node"), col("blocks")).alias("number"))
    return computed_join(members, family_stats, "family").withColumn("block", block)


def _tiles(members: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate each set to one tile per block of every family it shares a prefix token with."""
    postings = places.withColumn("token", explode("prefix"))
    token_families = postings.select(
        "token", col("family").alias("host"), "blocks"
    ).distinct()
    candidate_families = (
        computed_join(
            postings.select("node", "block", "token"), token_families, "token"
        )
        .filter("host != block.family OR NOT host.core")
        .drop("token")
        .distinct()
    )
    target_block = struct(col("host").alias("family"), "number")
    first_block = least("block", target_block)
    second_block = greatest("block", target_block)
    return (
        candidate_families.join(members.hint("merge"), "node")
        .withColumn("number", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            struct(first_block.alias("first"), second_block.alias("second")).alias(
                "tile"
            ),
            (col("block") == first_block).alias("in_first"),
            (col("block") == second_block).alias("in_second"),
            *("node", "size", "copies", "behind_prefix", "prefix", "shingles"),
        )
    )
