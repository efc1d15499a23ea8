"""Low-cost approximate checks that show where exact checks are needed on very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcheck.operators import sketches
from starcheck.reports.keys import JOIN_KEYS, run_foreign_key_checks, run_table_checks


def approx_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rows per key in each growing table. A dimension well above 1 has duplicates."""
    growing_tables = [name for name in JOIN_KEYS if name != "map_atc_group"]
    return run_table_checks(
        spark, data_dir, growing_tables, sketches.approx_key_profile
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row counts of the joins that build the two fact tables, to within 5%."""
    return run_foreign_key_checks(
        spark, data_dir, ["orders_dim", "sales_master"], sketches.approx_join_size
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fact table's hot keys: all with at least 1% of its rows, and none below 0.5%."""
    fact_tables = ["raw_market_sales", "fct_order_line"]
    return run_table_checks(
        spark, data_dir, fact_tables, sketches.frequent_values, min_share=0.0075
    )
