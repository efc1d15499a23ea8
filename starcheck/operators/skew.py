"""Skew-aware equi-joins that handle hot keys on either side."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starcheck.frames import create_local_df, union_with_label, unique_column_name
from starcheck.functions.keys import Key, is_non_null_key, key_columns, quoted
from starcheck.operators.sketches import frequent_values
from starcheck.runtime import (
    checkpoint,
    checkpoint_and_measure,
    fits_broadcast,
    shuffle_partitions,
)

FILTERING_JOINS = ("left_semi", "left_anti")
JOIN_TYPES = ("inner", "left", *FILTERING_JOINS)
MAX_HOT_KEYS = 10_000
# Several salt buckets may hash to the same task, so keep them small enough not to overload it.
SALTS_PER_HOT_SHARE = 4


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: Key,
    how: str = "inner",
    derived: bool = False,
) -> DataFrame:
    """Compute `fact.join(lookup, key, how)`, handling key skew on either side.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling the fact.
    Otherwise, one scan of the join keys detects hot keys. Their rows are salted, and only matching
    rows on the other side are replicated, once per salt. A `derived` fact, such as an aggregate,
    is checkpointed before that scan to avoid recomputing it.
    """
    keys = key_columns(key)
    lookup = _prune_lookup(lookup, keys, how)
    if fits_broadcast(lookup):
        return fact.join(broadcast(lookup), keys, how)
    # Semi and anti joins need only the keys, which may fit in a broadcast once deduplicated.
    join_fn = computed_join if how in FILTERING_JOINS else shuffled_join
    return join_fn(checkpoint(fact) if derived else fact, lookup, keys, how)


def computed_join(
    fact: DataFrame, lookup: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but first checkpoint an expensive lookup and measure its size."""
    keys = key_columns(key)
    lookup = _prune_lookup(lookup, keys, how)
    lookup, lookup_size = checkpoint_and_measure(
        lookup.distinct() if how in FILTERING_JOINS else lookup
    )
    if fits_broadcast(lookup, lookup_size):
        return fact.join(broadcast(lookup), keys, how)
    return shuffled_join(fact, lookup, keys, how)


def shuffled_join(
    fact: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup_join`, for a lookup that has no null keys and is too large to broadcast."""
    if how in FILTERING_JOINS:
        salt_counts = _hot_key_salt_counts({"fact": fact}, keys)
        return _salted_join(fact, lookup, keys, how, salt_counts)
    salt_counts = _hot_key_salt_counts({"fact": fact, "lookup": lookup}, keys)
    if how == "left" and salt_counts["lookup"]:
        # A replicated fact row may match under only some salts, so find unmatched rows separately.
        lookup_keys = lookup.select(*keys).distinct()
        unmatched_df = _salted_join(
            fact, lookup_keys, keys, "left_anti", {"fact": salt_counts["fact"]}
        )
        matched_df = _salted_join(fact, lookup, keys, "inner", salt_counts)
        return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return _salted_join(fact, lookup, keys, how, salt_counts)


def collapse_hot_duplicates(df: DataFrame, weight_col: str) -> DataFrame:
    """Collapse duplicates that would cause skew. `weight_col` counts the rows each represents."""
    weighted_df = df.withColumn(weight_col, lit(1).cast("bigint"))
    hot_hashes = _hot_key_salt_counts({"rows": df}, df.columns)["rows"]
    if not hot_hashes:
        return weighted_df
    is_hot = xxhash64(*df.columns).isin(list(hot_hashes))
    collapsed_df = (
        df.filter(is_hot).groupBy(*df.columns).agg(count("*").alias(weight_col))
    )
    return weighted_df.filter(~is_hot).unionByName(collapsed_df)


def _prune_lookup(lookup: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Drop lookup rows with null keys and, for semi and anti joins, all non-key columns."""
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}, not {how!r}")
    lookup = lookup.filter(is_non_null_key(keys))
    return lookup.select(*keys) if how in FILTERING_JOINS else lookup


def _hot_key_salt_counts(
    sides: dict[str, DataFrame], keys: list[str]
) -> dict[str, dict[int, int]]:
    """Return the number of salt buckets for each hot key, by join side and key hash.

    A key is hot if it would fill half a shuffle partition. Each side has at most MAX_HOT_KEYS.
    """
    hash_expr = xxhash64(*keys).alias("hash")
    hashes_df = union_with_label(
        {name: df.select(hash_expr) for name, df in sides.items()}, "side"
    )
    hot_share = 1 / min(2 * shuffle_partitions(hashes_df.sparkSession), MAX_HOT_KEYS)

    salt_counts = {name: {} for name in sides}
    frequent_keys = frequent_values(hashes_df, "hash", hot_share, by=["side"])
    for side, key_hash, row_count, total_count in frequent_keys.collect():
        hot_threshold = math.ceil(total_count * hot_share)
        if row_count > hot_threshold:
            salt_counts[side][key_hash] = math.ceil(
                SALTS_PER_HOT_SHARE * row_count / hot_threshold
            )
    return salt_counts


def _salted_join(
    fact: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: dict[str, dict[int, int]],
) -> DataFrame:
    """Join on salted keys, pairing each fact salt bucket with every lookup salt bucket of its key.

    Always uses a sort-merge join, the only strategy that spills instead of running out of memory.
    """
    fact_salt_counts = salt_counts["fact"]
    lookup_salt_counts = salt_counts.get("lookup", {})
    if not fact_salt_counts and not lookup_salt_counts:
        return fact.join(lookup.hint("merge"), keys, how)
    temp_names = ("_hash", "_salt", "_fact_slice", "_lookup_slice")
    hash_col, salt_col, *bucket_cols = (
        unique_column_name(name, fact, lookup) for name in temp_names
    )
    hot_keys_df = create_local_df(
        fact.sparkSession,
        [
            (key_hash, fact_salt_counts.get(key_hash), lookup_salt_counts.get(key_hash))
            for key_hash in fact_salt_counts | lookup_salt_counts
        ],
        "hash bigint, fact_slices int, lookup_slices int",
    ).toDF(hash_col, *bucket_cols)

    def salt_and_replicate(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(name, lit(1)) for name in (bucket_col, other_bucket_col)
        )
        return (
            df.withColumn(salt_col, _salt(df))
            .join(broadcast(hot_keys_df), xxhash64(*keys) == col(hash_col), "left")
            .withColumn(bucket_col, pmod(salt_col, num_buckets))
            .withColumn(other_bucket_col, explode(sequence(lit(0), num_replicas - 1)))
            .drop(salt_col, hash_col)
        )

    salted_lookup = salt_and_replicate(lookup, *reversed(bucket_cols)).hint("merge")
    return (
        salt_and_replicate(fact, *bucket_cols)
        .join(salted_lookup, [*keys, *bucket_cols], how)
        .drop(*bucket_cols)
    )


def _salt(df: DataFrame) -> Column:
    """Return a salt that is deterministic across task retries, regardless of row order.

    Includes the input partition id so that large groups of identical rows are also distributed.
    """
    hashable_cols = [
        quoted(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return F.hash(spark_partition_id(), *hashable_cols)
