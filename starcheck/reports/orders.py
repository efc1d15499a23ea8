"""Reports that diagnose inflated order totals across the order view, dimension and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, ltrim, translate, when

from starcheck.functions.measures import coalesce_zero, ratio, total
from starcheck.model import ORDER_LINE_CONTENT, order_view
from starcheck.operators import fanout
from starcheck.operators.joins import find_orphans
from starcheck.operators.keys import count_rows_per_key, diff_key_versions
from starcheck.operators.ranking import top_by_impact
from starcheck.operators.repeats import summarize_reloaded_rows
from starcheck.sources.tables import scan_table, scan_tables

ORDER_VIEW = "v_order_customer"


def order_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to the current dimension and register the temp view `v_order_customer`."""
    order_lines, dim = scan_tables(spark, data_dir, "fct_order_line", "dim_customer")
    order_view(order_lines, dim).createOrReplaceTempView(ORDER_VIEW)
    return scan_table(spark, None, ORDER_VIEW)


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the dimension join's row and amount fan-out, and count the order lines it drops."""
    order_lines, dim = scan_tables(spark, data_dir, "fct_order_line", "dim_customer")
    return fanout.measure_join_fanout(order_lines, dim, "cust_code", "amt")


def dim_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize staging, dimension and order view in one record, before and after a refresh."""
    staging, dim, order_lines = _scan_order_tables(spark, data_dir)
    dim_versions = {"current": dim, "refreshed": staging}
    return fanout.summarize_load_health(
        staging, dim_versions, order_lines, "cust_code", "amt"
    )


def trace_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the first stage (staging, dimension or order view) with more rows than expected."""
    staging, dim, order_lines = _scan_order_tables(spark, data_dir)
    return fanout.check_stage_cardinality(
        {"staging": staging, "dimension": dim}, order_lines, "cust_code"
    )


def fanout_top_keys(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the customers whose duplicate dimension rows add the most rows to the order view."""
    order_lines, dim = scan_tables(spark, data_dir, "fct_order_line", "dim_customer")
    key_fanout = fanout.fanout_by_key(order_lines, dim, "cust_code", "amt")
    top_keys = top_by_impact(key_fanout, "surplus_rows", ["cust_code"], count)
    return top_keys.withColumnRenamed("fact_rows", "line_cnt")


def region_amount_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's reported order amount with its amount after a dimension refresh."""
    staging, dim, order_lines = _scan_order_tables(spark, data_dir)
    dim_versions = {"reported": dim, "refreshed": staging}
    totals = fanout.joined_totals(
        order_lines, dim_versions, "cust_code", "region", "amt"
    )
    inflation = ratio("reported_amt", "refreshed_amt", fanout.RATIO_DECIMALS)
    return totals.withColumn("amt_ratio", inflation)


def dim_staging_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that a refresh would add, drop or change, with their order line counts.

    'overlap' means the tables share some, but not all, versions of the customer record.
    """
    staging, dim, order_lines = _scan_order_tables(spark, data_dir)
    status = (
        when(col("old_rows") == 0, "only_staging")
        .when(col("new_rows") == 0, "only_dim")
        .when(col("shared_versions") == 0, "changed")
        .otherwise("overlap")
    )
    return (
        diff_key_versions(dim, staging, "cust_code", ["cust_name", "region"])
        .join(count_rows_per_key(order_lines, "cust_code"), "cust_code", "left")
        .select(
            "cust_code",
            status.alias("status"),
            col("new_rows").alias("stg_rows"),
            col("old_rows").alias("dim_rows"),
            coalesce_zero("cnt").alias("line_cnt"),
        )
    )


def customer_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for order line customer codes that are missing from staging.

    The order fact excludes these lines. Many codes differ only by dropped leading zeros or added
    whitespace. `meant_code` is null unless exactly one customer matches after normalizing both.
    """
    order_lines, staging = scan_tables(
        spark, data_dir, "fct_order_line", "stg_customer"
    )
    normalized_code = ltrim(translate("cust_code", " \t\n\r", ""), lit("0")).alias(
        "digits"
    )
    unambiguous_codes = (
        staging.groupBy(normalized_code)
        .agg(
            F.min("cust_code").alias("meant_code"),
            F.max("cust_code").alias("last_code"),
        )
        .filter("meant_code = last_code AND digits <> ''")
    )
    order_totals = order_lines.groupBy("cust_code").agg(
        F.count("*").alias("line_cnt"), total("amt").alias("amt")
    )
    return (
        find_orphans(
            order_totals.filter("cust_code IS NOT NULL"),
            staging,
            "cust_code",
            derived=True,
        )
        .select("*", normalized_code)
        .join(unambiguous_codes, "digits", "left")
        .select("cust_code", "meant_code", "line_cnt", "amt")
    )


def reloaded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly loads that reloaded existing order lines, with the duplicated amount."""
    order_lines = scan_table(spark, data_dir, "fct_order_line")
    reload_summary = summarize_reloaded_rows(
        order_lines, "loaded_at", ORDER_LINE_CONTENT, "amt"
    )
    return reload_summary.withColumnRenamed("row_cnt", "line_cnt")


def _scan_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(
        spark, data_dir, "stg_customer", "dim_customer", "fct_order_line"
    )
