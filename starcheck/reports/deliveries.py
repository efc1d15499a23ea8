"""Market data delivery reports: duplicate deliveries and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from starcheck.functions.measures import ratio, total
from starcheck.functions.periods import is_month, month_index, month_index_from_date
from starcheck.model import SALE_CONTENT
from starcheck.operators.repeats import find_overlapping_batches, find_duplicate_batches
from starcheck.sources.tables import scan_table


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier deliveries and the amount each one double-counts."""
    sales = scan_table(spark, data_dir, "raw_market_sales")
    return find_duplicate_batches(sales, "delivery_id", SALE_CONTENT, "filled_amt")


def overlapping_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates of earlier deliveries, including partial or slightly corrected ones."""
    sales = scan_table(spark, data_dir, "raw_market_sales")
    return find_overlapping_batches(sales, "delivery_id", SALE_CONTENT, "filled_amt")


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of each month's amount received, by arrival lag in months.

    Validating a month too early shows false drops caused by late-arriving rows. Sales with no
    arrival timestamp are counted last, in a row where `months_after` is null.
    """
    sales = scan_table(spark, data_dir, "raw_market_sales")
    datekey = col("datekey")
    arrivals = (
        sales.groupBy(
            datekey, month_index_from_date(col("received_at")).alias("received")
        )
        .agg(count("*").alias("sale_rows"), total("filled_amt").alias("amt"))
        .filter(is_month(datekey))
    )
    month_window = Window.partitionBy(datekey)
    running_total = F.sum("amt").over(month_window.orderBy(asc_nulls_last("received")))
    return arrivals.select(
        datekey,
        (col("received") - month_index(datekey)).alias("months_after"),
        "sale_rows",
        "amt",
        ratio(running_total, F.sum("amt").over(month_window)).alias("share_so_far"),
    )
