"""Sorting and ranking operators that avoid shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    hour,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    when,
)

from starcheck.frames import create_local_df
from starcheck.functions.keys import Key, key_columns
from starcheck.functions.measures import coalesce_zero, total
from starcheck.runtime import checkpoint


def order_by_impact(
    df: DataFrame, measure: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort by `measure` descending with nulls last, then by `tiebreakers` ascending."""
    return df.orderBy(*_impact_order(measure, tiebreakers))


def top_by_impact(
    df: DataFrame, measure: str, tiebreakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of `order_by_impact`, with a 1-based rank in `place`."""
    sort_order = _impact_order(measure, tiebreakers)
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(limit).select(rank.alias("place"), "*")


def cumulative_sum_by_impact(
    df: DataFrame, measure: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Rank all rows by impact and compute the cumulative sum of the integer `measure`.

    Adds `place` (rank), `sum_through` (inclusive running total) and `sum_after` (remaining total).
    Range partitions are ranked in parallel, then offset by the count and sum of preceding ones.
    """
    sort_order = _impact_order(measure, tiebreakers)
    # Range boundaries are sampled, so checkpoint to keep them identical across both reads.
    partitioned_df = df.repartitionByRange(*sort_order)
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(count("*"), total(measure)).collect()
    )

    offsets, running_count, running_sum = [], 0, 0
    for partition_id, row_count, partition_sum in sorted(partition_stats):
        offsets.append((partition_id, running_count, running_sum))
        running_count = running_count + row_count
        running_sum = running_sum + partition_sum
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range int, _rows bigint, _sum bigint"
    )

    window = Window.partitionBy("_range").orderBy(*sort_order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .select(
            *df.columns,
            (col("_rows") + row_number().over(window)).alias("place"),
            (col("_sum") + F.sum(coalesce_zero(measure)).over(window)).alias(
                "sum_through"
            ),
        )
        .withColumn("sum_after", running_sum - col("sum_through"))
    )


def max_row_per_key(df: DataFrame, key: Key, order_cols: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Supports streaming.

    Uses an aggregate instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    keys = key_columns(key)
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner")
    )
    return max_df.select(*keys, "_winner.*").select(*df.columns)


def with_next_event_time(
    events: DataFrame, key: Key, time_col: str, condition: Column, output_col: str
) -> DataFrame:
    """Return events not matching `condition`, with the time of the key's next match, if any.

    A window partitioned by key alone would send a hot key to a single task, so it is partitioned by
    key and hour. Events with no later match in their hour fall back to an aggregate of later hours.
    """
    keys = key_columns(key)
    match_time = when(condition, col(time_col))
    hourly_keys = [*keys, "_hour"]
    events = events.withColumn(
        "_hour", unix_date(to_date(time_col)) * 24 + hour(time_col)
    )
    cross_hour_window = Window.partitionBy(*keys).orderBy(desc("_hour"))
    cross_hour_window = cross_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    fallback_df = (
        events.groupBy(*hourly_keys)
        .agg(F.min(match_time).alias("_first"))
        .select(*hourly_keys, F.min("_first").over(cross_hour_window).alias("_carried"))
    )
    # Matching events sort last among equal timestamps, so only strictly later matches are counted.
    hourly_window = Window.partitionBy(*hourly_keys).orderBy(desc(time_col), condition)
    next_in_hour = F.min(match_time).over(
        hourly_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.join(fallback_df, hourly_keys)
        .withColumn(output_col, coalesce(next_in_hour, "_carried"))
        .filter(~condition)
        .drop("_hour", "_carried")
    )


def _impact_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc, tiebreakers)]
