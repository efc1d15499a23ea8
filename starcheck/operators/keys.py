"""Detect and classify duplicate business keys.

Values are compared exactly. When grouping by key, null is treated as a single key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, struct, when

from starcheck.frames import union_with_label
from starcheck.functions.keys import Key, is_non_null_key, key_columns
from starcheck.functions.measures import coalesce_zero, total, sum_if
from starcheck.operators.ranking import order_by_impact
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint


def count_rows(rows: DataFrame) -> DataFrame:
    """Return one row with the 64-bit row count, `row_cnt`."""
    return rows.agg(count("*").alias("row_cnt"))


def count_rows_per_key(rows: DataFrame, key: Key) -> DataFrame:
    """Return each key with its row count, `cnt`."""
    return rows.groupBy(*key_columns(key)).agg(count("*").alias("cnt"))


def key_profile(rows: DataFrame, key: Key) -> DataFrame:
    """Return one row of exact key statistics.

    The columns are `total_cnt`, `distinct_cnt` (non-null keys), `null_key_cnt` and `max_copies`.
    """
    return count_rows_per_key(rows, key).agg(
        total("cnt").alias("total_cnt"),
        count_if(is_non_null_key(key)).alias("distinct_cnt"),
        sum_if(~is_non_null_key(key), "cnt").alias("null_key_cnt"),
        coalesce_zero(F.max("cnt")).alias("max_copies"),
    )


def max_multiplicity(rows: DataFrame, key: Key) -> DataFrame:
    """Return one row with `max_copies`, the highest row count of any key (0 for an empty table)."""
    return key_profile(rows, key).select("max_copies")


def duplicate_keys(rows: DataFrame, key: Key) -> DataFrame:
    """Return duplicate keys with their row count, `cnt`, most frequent first."""
    return order_by_impact(
        count_rows_per_key(rows, key).filter("cnt > 1"), "cnt", key_columns(key)
    )


def count_key_variants(rows: DataFrame, key: Key) -> DataFrame:
    """Return each key with its row count, `cnt`, and distinct row count, `variants`."""
    row_counts = count_rows_per_key(rows, rows.columns)
    return row_counts.groupBy(*key_columns(key)).agg(
        F.sum("cnt").alias("cnt"), count("*").alias("variants")
    )


def classify_duplicates(rows: DataFrame, key: Key) -> DataFrame:
    """Return duplicate keys with `cnt`, `variants` and `kind`.

    'exact_copy' suggests that a load was rerun; 'conflict' means that the values differ.
    """
    kind = when(col("variants") == 1, "exact_copy").otherwise("conflict")
    return count_key_variants(rows, key).filter("cnt > 1").withColumn("kind", kind)


def find_column_conflicts(rows: DataFrame, key: Key) -> DataFrame:
    """Return one row per non-null key and `column_name` with conflicting values, including null.

    Reports `value_cnt`, `usual_value` (the most frequent value, as a string), `usual_rows` and
    `other_rows`. Ties are broken by code point order, with nulls last.
    """
    keys = key_columns(key)
    value = col("value")
    frequency = col("cnt")
    string_cols = [
        col(name).cast("string") for name in rows.columns if name not in keys
    ]
    return (
        count_rows_per_key(rows.filter(is_non_null_key(keys)), rows.columns)
        .select(*keys, "cnt", *string_cols)
        .unpivot([*keys, "cnt"], None, "column_name", "value")
        .groupBy(*keys, "column_name", value)
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy(*keys, "column_name")
        .agg(
            count("*").alias("value_cnt"),
            F.min(struct(-frequency, value.isNull(), value))["value"].alias(
                "usual_value"
            ),
            F.max(frequency).alias("usual_rows"),
            (F.sum(frequency) - F.max(frequency)).alias("other_rows"),
        )
        .filter("value_cnt > 1")
    )


def key_multiplicity_histogram(rows: DataFrame, key: Key) -> DataFrame:
    """Count non-null keys by their number of rows. A spike at n suggests a load appended n times."""
    return (
        count_key_variants(rows.filter(is_non_null_key(key)), key)
        .groupBy(col("cnt").alias("copies"))
        .agg(
            count("*").alias("key_cnt"),
            count_if(col("variants") == 1).alias("exact_key_cnt"),
        )
        .withColumn("surplus_rows", col("key_cnt") * (col("copies") - 1))
    )


def deduplicate_and_split_conflicts(
    rows: DataFrame, key: Key
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate keys whose rows are identical, and separate the rest for manual review.

    The second DataFrame holds every row of the other keys, with `reason` 'conflict' or 'null_key'.
    """
    keys = key_columns(key)
    row_struct = struct(*rows.columns)
    deduplicated = checkpoint(
        rows.filter(is_non_null_key(keys))
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias("_variants"), F.min(row_struct).alias("_row"))
        .filter("_variants = 1")
        .select("_row.*")
    )
    reason = when(is_non_null_key(keys), "conflict").otherwise("null_key")
    rejected = lookup_join(rows, deduplicated, keys, "left_anti")
    return deduplicated, rejected.select(*rows.columns, reason.alias("reason"))


def diff_key_versions(
    old: DataFrame, new: DataFrame, key: Key, columns: Sequence[str]
) -> DataFrame:
    """Find non-null keys whose versions (distinct `columns` values) differ between `old` and `new`.

    Returns the key, `old_rows`, `new_rows` and `shared_versions`. Exact duplicates are not a change.
    """
    keys = key_columns(key)
    combined = union_with_label(
        {"old": old.select(*keys, *columns), "new": new.select(*keys, *columns)},
        "_side",
    )
    versions = (
        combined.filter(is_non_null_key(keys))
        .groupBy(*keys, *columns)
        .agg(
            *[
                count_if(col("_side") == side).alias(f"{side}_rows")
                for side in ("old", "new")
            ]
        )
    )
    is_shared = (col("old_rows") > 0) & (col("new_rows") > 0)
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            count_if(is_shared).alias("shared_versions"),
            bool_and(is_shared).alias("_same"),
        )
        .filter(~col("_same"))
        .drop("_same")
    )
