"""Measure join fan-out and dropped fact rows without running the join.

A key with f fact rows and d dimension rows produces f * d joined rows. All metrics are therefore
derived from per-key counts, which need one pre-aggregated shuffle regardless of the fan-out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from starcheck.frames import aggregate_records, union_all
from starcheck.functions.keys import Key, is_non_null_key, key_columns
from starcheck.functions.measures import coalesce_zero, ratio, total, sum_if
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint

RATIO_DECIMALS = 3


def count_rows_by_key(
    fact: DataFrame,
    other_tables: Mapping[str, DataFrame],
    key: Key,
    amount_col: str | None = None,
) -> DataFrame:
    """Count each table's rows for every key found in any of them, including null keys.

    Returns `fact_rows`, `fact_amt` (0 without `amount_col`) and `<name>_rows` per other table.
    """
    keys = key_columns(key)
    fact_amount = col(amount_col) if amount_col else lit(0)
    sides = [fact.select(*keys, fact_amount.alias("_amount"))]
    sides += [df.select(*keys) for df in other_tables.values()]
    tagged = union_all(df.withColumn("_side", lit(i)) for i, df in enumerate(sides))
    counts = [
        count_if(col("_side") == i).alias(f"{name}_rows")
        for i, name in enumerate(["fact", *other_tables])
    ]
    return tagged.groupBy(*keys).agg(*counts, total("_amount").alias("fact_amt"))


def match_count(key: Key, side: str) -> Column:
    """Return the number of `side` rows matching each fact row, given `count_rows_by_key` output."""
    return when(is_non_null_key(key), col(f"{side}_rows")).otherwise(0)


def measure_join_fanout(
    fact: DataFrame, dim: DataFrame, key: Key, amount_col: str | None = None
) -> DataFrame:
    """Return one row comparing the row count and amount before and after an inner join to `dim`."""
    matches = match_count(key, "dim")
    return (
        count_rows_by_key(fact, {"dim": dim}, key, amount_col)
        .agg(
            total("fact_rows").alias("fact_rows"),
            total(matches * col("fact_rows")).alias("joined_rows"),
            sum_if(matches == 0, "fact_rows").alias("unmatched_rows"),
            sum_if(matches > 1, "fact_rows").alias("multi_match_rows"),
            total("fact_amt").alias("fact_amt"),
            total(matches * col("fact_amt")).alias("joined_amt"),
        )
        .withColumn("fanout", ratio("joined_rows", "fact_rows", RATIO_DECIMALS))
        .withColumn("amt_ratio", ratio("joined_amt", "fact_amt", RATIO_DECIMALS))
    )


def summarize_load_health(
    staging: DataFrame,
    dims: Mapping[str, DataFrame],
    fact: DataFrame,
    key: Key,
    amount_col: str,
) -> DataFrame:
    """Return one row of staging, dimension and joined view metrics per named dimension `state`."""
    sides = {f"dim{i}": df for i, df in enumerate(dims.values())}

    def build_record(state: str, side: str) -> Column:
        dim_rows = col(f"{side}_rows")
        matches = match_count(key, side)
        view_rows = total(matches * col("fact_rows"))
        view_amt = total(matches * col("fact_amt"))
        return struct(
            lit(state).alias("state"),
            total("stg_rows").alias("stg_total"),
            count_if(match_count(key, "stg") > 0).alias("stg_distinct"),
            total(dim_rows).alias("dim_total"),
            count_if(matches > 0).alias("dim_distinct"),
            coalesce_zero(F.max(dim_rows)).alias("dim_max_dup"),
            total("fact_rows").alias("fct_rows"),
            view_rows.alias("view_rows"),
            ratio(view_rows, total("fact_rows"), RATIO_DECIMALS).alias("fanout"),
            ratio(view_amt, total("fact_amt"), RATIO_DECIMALS).alias("amt_ratio"),
            (total(dim_rows) == count_if(matches > 0)).alias("key_unique"),
        )

    key_counts = count_rows_by_key(fact, {"stg": staging, **sides}, key, amount_col)
    return aggregate_records(key_counts, list(map(build_record, dims, sides)))


def check_stage_cardinality(
    stages: Mapping[str, DataFrame], fact: DataFrame, key: Key
) -> DataFrame:
    """Check row counts for each dimension stage in load order, then for the joined 'view'.

    A stage should have one row per non-null key. The view joins the last stage to the fact table
    and should have one row per matched fact row. `first_bad` flags the earliest stage with excess
    rows, which identifies the load to investigate.
    """
    sides = {f"stage{i}": df for i, df in enumerate(stages.values())}
    counts = [
        (total(f"{side}_rows"), count_if(match_count(key, side) > 0)) for side in sides
    ]
    matches = match_count(key, list(sides)[-1])
    counts.append((total(matches * col("fact_rows")), sum_if(matches > 0, "fact_rows")))

    records, upstream_failed = [], lit(False)
    for stage_no, (stage, (actual, expected)) in enumerate(
        zip([*stages, "view"], counts), start=1
    ):
        records.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                actual.alias("row_cnt"),
                expected.alias("expected_cnt"),
                (actual - expected).alias("surplus_rows"),
                ((actual > expected) & ~upstream_failed).alias("first_bad"),
            )
        )
        upstream_failed = upstream_failed | (actual > expected)
    return aggregate_records(count_rows_by_key(fact, sides, key), records)


def fanout_by_key(
    fact: DataFrame, dim: DataFrame, key: Key, amount_col: str
) -> DataFrame:
    """Return the keys that fan out, with `fact_rows`, `copies`, `surplus_rows` and `surplus_amt`."""
    extra_matches = col("dim_rows") - 1
    return (
        count_rows_by_key(fact, {"dim": dim}, key, amount_col)
        .filter((col("fact_rows") > 0) & (match_count(key, "dim") > 1))
        .select(
            *key_columns(key),
            "fact_rows",
            col("dim_rows").alias("copies"),
            (col("fact_rows") * extra_matches).alias("surplus_rows"),
            (col("fact_amt") * extra_matches).alias("surplus_amt"),
        )
    )


def joined_totals(
    fact: DataFrame, dims: Mapping[str, DataFrame], key: Key, by: str, amount_col: str
) -> DataFrame:
    """Compare totals per dimension attribute `by` across several versions of a dimension.

    Returns `<name>_rows` and `<name>_amt` for the fact table's inner join with each of `dims`.
    """
    keys = key_columns(key)
    tagged = union_all(
        dim.select(*keys, by, lit(1).alias(f"_in_{name}")) for name, dim in dims.items()
    )
    dim_counts = tagged.groupBy(*keys, by).agg(
        *[count(f"_in_{name}").alias(f"_in_{name}") for name in dims]
    )
    totals = fact.groupBy(*keys).agg(
        count("*").alias("_rows"), F.sum(amount_col).alias("_amt")
    )
    measures = [
        total(col(f"_{measure}") * col(f"_in_{name}")).alias(f"{name}_{measure}")
        for measure in ("rows", "amt")
        for name in dims
    ]
    return (
        lookup_join(dim_counts, checkpoint(totals), keys, derived=True)
        .groupBy(by)
        .agg(*measures)
    )
