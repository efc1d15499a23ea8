"""Approximate statistics that scan every row but never shuffle a large table in full."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    rand,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from starcheck.frames import union_all
from starcheck.functions.keys import Key, is_non_null_key, key_columns
from starcheck.functions.measures import coalesce_zero, ratio, total

# 2^14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
REGISTER_BITS = 14
# The error of a frequent-items sketch is at most 3.5 / counters times the total row count.
COUNTERS_PER_KEY = 8


def _merge_group() -> Column:
    """Return a grouping key for a two-level merge, so no task gets every partition's sketch."""
    return floor(spark_partition_id() / 1000).alias("_merge_group")


def key_sketch(key: Key, where: Column | None = None) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null keys, pre-hashed so empty strings count."""
    condition = is_non_null_key(key) if where is None else is_non_null_key(key) & where
    return hll_sketch_agg(when(condition, xxhash64(*key_columns(key))), REGISTER_BITS)


def estimate_distinct_keys(sketch_col: str) -> Column:
    """Merge a group's `key_sketch` values and estimate its distinct key count."""
    return coalesce_zero(hll_sketch_estimate(hll_union_agg(sketch_col)))


def approx_key_profile(rows: DataFrame, key: Key) -> DataFrame:
    """Return one row with `keyed_rows`, `approx_keys` and `approx_copies` (mean rows per key)."""
    partial_sketches = rows.groupBy(_merge_group()).agg(
        count_if(is_non_null_key(key)).alias("rows"), key_sketch(key).alias("sketch")
    )
    return partial_sketches.agg(
        total("rows").alias("keyed_rows"),
        estimate_distinct_keys("sketch").alias("approx_keys"),
    ).withColumn("approx_copies", ratio("keyed_rows", "approx_keys"))


def frequent_values(
    rows: DataFrame, column: str, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find values estimated to make up at least `min_share` of the non-null rows per `by` group.

    Returns `key_value`, `approx_rows` and the exact `keyed_rows`, at most 1 / `min_share` rows per
    group. Frequencies are never underestimated, and overestimated by at most `min_share` / 3.
    """
    top_k = math.ceil(1 / min_share)
    num_counters = lit(top_k * COUNTERS_PER_KEY)
    partial_sketches = (
        rows.filter(col(column).isNotNull())
        .groupBy(*by, _merge_group())
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col(column), num_counters).alias(
                "sketch"
            ),
        )
    )
    # Combining zero sketches raises an error, so group by a constant to handle empty input.
    merged_sketches = partial_sketches.groupBy(*by, lit(True)).agg(
        total("rows").alias("keyed_rows"),
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return merged_sketches.select(
        *by, inline(top_items).alias("key_value", "approx_rows"), "keyed_rows"
    ).filter(col("approx_rows") >= col("keyed_rows") * min_share)


def approx_join_size(
    fact: DataFrame, lookup: DataFrame, key: Key, tolerance: float = 0.05
) -> DataFrame:
    """Estimate inner join size as one row of `fact_rows`, `approx_joined_rows` and `approx_fanout`.

    Each key column is scanned once; counting a stored fact table reads only its file footers.
    Lookup keys are counted exactly, and fact rows are sampled with probability `p` before the
    shuffle. With at most `m` lookup rows per key, the variance is at most `m / p` times the true
    size. `p` is chosen so that six standard errors fit within `tolerance` of that size or of
    `fact_rows`, whichever is larger. About `m * (6 / tolerance)^2` fact rows are shuffled,
    regardless of table size or skew.
    """
    keys = key_columns(key)
    lookup_counts = (
        lookup.filter(is_non_null_key(keys))
        .groupBy(*keys)
        .agg(count("*").alias("_copies"))
    )
    fact_count = fact.agg(count("*")).scalar()
    sample_size = lookup_counts.agg(F.max("_copies")).scalar() * (6 / tolerance) ** 2
    sample_fraction = least(
        try_divide(coalesce_zero(sample_size), fact_count), lit(1.0)
    )
    sampling_df = fact.select(
        *keys, rand(0).alias("_draw"), sample_fraction.alias("_chance")
    )
    weighted_sample = sampling_df.filter("_draw < _chance").select(
        *keys, (1 / col("_chance")).alias("_weight")
    )
    grouped = union_all([weighted_sample, lookup_counts]).groupBy(*keys)
    pair_counts = grouped.agg((F.sum("_weight") * F.sum("_copies")).alias("pairs"))
    return (
        pair_counts.agg(
            F.round(total("pairs")).cast("bigint").alias("approx_joined_rows")
        )
        .select(fact_count.alias("fact_rows"), "approx_joined_rows")
        .withColumn("approx_fanout", ratio("approx_joined_rows", "fact_rows"))
    )
