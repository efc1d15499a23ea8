"""Measure how much of a fact table's amount is covered by its master tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from starcheck.frames import union_with_label
from starcheck.functions.keys import Key, key_columns
from starcheck.functions.measures import (
    round_to_units,
    coalesce_zero,
    ratio,
    total,
    sum_if,
)
from starcheck.operators.joins import find_orphans
from starcheck.operators.ranking import order_by_impact
from starcheck.runtime import checkpoint

SHARE_DECIMALS = 4


def sales_summary(
    fact: DataFrame, by: Sequence[str], amount_col: str, unit: int = 1_000_000
) -> DataFrame:
    """Sum the amount per `by` group as `amt_m`, in whole `unit`s, largest first. Keeps null groups."""
    totals = fact.groupBy(*by).agg(
        round_to_units(F.sum(amount_col), unit).alias("amt_m")
    )
    return order_by_impact(totals, "amt_m", by)


def orphan_impact(
    fact: DataFrame, master: DataFrame, key: Key, by: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum the amount with no matching master row as `amt`, per key and `by` group, largest first."""
    group_cols = list(dict.fromkeys([*key_columns(key), *by]))
    totals = fact.groupBy(*group_cols).agg(F.sum(amount_col).alias("amt"))
    return order_by_impact(
        find_orphans(totals, master, key, derived=True), "amt", group_cols
    )


def with_unclassified_share(df: DataFrame) -> DataFrame:
    """Add `unclassified_share`, the ratio of `unclassified_amt` to `total_amt`."""
    share = ratio("unclassified_amt", "total_amt", SHARE_DECIMALS)
    return df.withColumn("unclassified_share", share)


def unclassified_share(fact: DataFrame, class_col: str, amount_col: str) -> DataFrame:
    """Return one row with the null-class amount, the total (null if no amounts) and their ratio."""
    return with_unclassified_share(
        fact.agg(
            sum_if(col(class_col).isNull(), amount_col).alias("unclassified_amt"),
            F.sum(amount_col).alias("total_amt"),
        )
    )


def unclassified_by_period(
    fact: DataFrame,
    period_col: str,
    class_col: str,
    amount_col: str,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the unclassified amount and share per period, plus any `extra` named aggregates."""
    return with_unclassified_share(
        fact.groupBy(period_col).agg(
            total(amount_col).alias("total_amt"),
            sum_if(col(class_col).isNull(), amount_col).alias("unclassified_amt"),
            *[measure.alias(name) for name, measure in (extra or {}).items()],
        )
    )


def reconcile_totals(
    before: DataFrame,
    after: DataFrame,
    amount_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Reconcile row counts and amounts between two builds of a fact table.

    Returns one row with `scope` 'total' and one with scope 'group' per `by` group, because groups
    can differ even when the totals match. For pre-aggregated facts, `weight` names the row count
    column.
    """
    row_weight = col(weight) if weight else lit(1)
    columns = [*by, row_weight.alias("rows"), col(amount_col).alias("amt")]
    combined = union_with_label(
        {"before": before.select(*columns), "after": after.select(*columns)}, "_side"
    )
    measures = {
        f"{measure}_{side}": sum_if(col("_side") == side, measure)
        for measure in ("rows", "amt")
        for side in ("before", "after")
    }
    totals = combined.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    scopes = {"total": totals}
    if by:
        groups = checkpoint(totals)
        scopes = {
            "group": groups,
            "total": groups.agg(*[total(m).alias(m) for m in measures]),
        }
    row_counts_match = col("rows_before") == col("rows_after")
    return (
        union_with_label(scopes, "scope")
        .withColumn("amt_diff", col("amt_after") - col("amt_before"))
        .withColumn("balanced", row_counts_match & (col("amt_diff") == 0))
    )


def compare_rows(
    stored: DataFrame,
    expected: DataFrame,
    by: Sequence[str],
    amount_col: str,
    weight: str | None = None,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each side's row count and amount, `shared_rows` and a `stale` flag per `by` group.

    Full rows are compared as multisets with null-safe equality, which detects changes even when
    all totals match. Both sides must have the same column types. `weight` names a column holding
    each row's multiplicity. Inputs that are already co-partitioned on the non-null
    `partition_cols` are compared without being reshuffled.
    """
    sides = {"stored": stored, "due": expected}
    compare_cols = [
        name for name in stored.columns if name not in (weight, *partition_cols)
    ]
    # Struct equality treats null fields as equal. The hash only speeds up sorting.
    row_key = xxhash64(*compare_cols).alias("_hash"), struct(*compare_cols).alias(
        "_row"
    )
    stored_counts, expected_counts = (
        df.groupBy(*partition_cols, *compare_cols)
        .agg(F.sum(weight or lit(1)).alias(f"_{side}"))
        .select(*row_key, *partition_cols, f"_{side}")
        for side, df in sides.items()
    )
    joined = stored_counts.join(
        expected_counts.hint("merge"), ["_hash", *partition_cols, "_row"], "full"
    )
    counts = joined.select(
        "_row.*", *[coalesce_zero(f"_{side}").alias(f"_{side}") for side in sides]
    )
    groups = counts.groupBy(*by).agg(
        *[F.sum(f"_{side}").alias(f"{side}_rows") for side in sides],
        F.sum(least("_stored", "_due")).alias("shared_rows"),
        *[
            total(col(amount_col) * col(f"_{side}")).alias(f"{side}_amt")
            for side in sides
        ],
    )
    return groups.withColumn(
        "stale", col("shared_rows") < greatest("stored_rows", "due_rows")
    )
