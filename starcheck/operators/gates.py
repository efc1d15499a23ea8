"""Data quality gates that stop a load before invalid rows are published.

Each gate returns one row with `passed` and the supporting counts. By default it runs eagerly and
raises `GateFailed` on failure; with `enforce=False` it returns a lazy result instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from starcheck.errors import GateFailed
from starcheck.frames import create_local_df
from starcheck.functions.keys import Key, is_non_null_key
from starcheck.functions.measures import total, sum_if
from starcheck.operators.fanout import (
    measure_join_fanout,
    count_rows_by_key,
    match_count,
)
from starcheck.operators.keys import key_profile


def assert_unique_key(rows: DataFrame, key: Key, enforce: bool = True) -> DataFrame:
    """Require one row per key. Any null key fails the check; an empty table passes."""
    result = key_profile(rows, key).select(
        "total_cnt",
        "distinct_cnt",
        "null_key_cnt",
        (col("total_cnt") == col("distinct_cnt")).alias("passed"),
    )
    return (
        _enforce_check(result, "the business key is repeated or null")
        if enforce
        else result
    )


def assert_no_fanout(
    fact: DataFrame, dim: DataFrame, key: Key, enforce: bool = True
) -> DataFrame:
    """Require every fact row to match exactly one row of `dim`.

    Comparing total row counts is not enough, since dropped and duplicated rows can cancel out.
    """
    result = measure_join_fanout(fact, dim, key).select(
        "fact_rows",
        "joined_rows",
        "unmatched_rows",
        "multi_match_rows",
        ((col("unmatched_rows") == 0) & (col("multi_match_rows") == 0)).alias("passed"),
    )
    return (
        _enforce_check(result, "the join loses or multiplies fact rows")
        if enforce
        else result
    )


def assert_no_orphans(
    fact: DataFrame, master: DataFrame, key: Key, enforce: bool = True
) -> DataFrame:
    """Require every fact row's key to exist in the master table."""
    is_orphan = match_count(key, "master") == 0
    counts = count_rows_by_key(fact, {"master": master}, key).agg(
        total("fact_rows").alias("checked_rows"),
        sum_if(is_orphan, "fact_rows").alias("orphan_rows"),
        count_if(is_orphan & is_non_null_key(key)).alias("orphan_keys"),
    )
    result = counts.withColumn("passed", col("orphan_rows") == 0)
    return (
        _enforce_check(result, "rows refer to keys that the master lacks")
        if enforce
        else result
    )


def _enforce_check(result: DataFrame, message: str) -> DataFrame:
    row = result.first()
    counts = row.asDict()
    if not counts.pop("passed"):
        raise GateFailed(message, counts)
    return create_local_df(result.sparkSession, [row], result.schema)
