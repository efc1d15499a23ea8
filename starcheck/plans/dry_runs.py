"""Dry runs that preview what a load would publish for the given input tables.

Each function runs the real load against a new scratch warehouse in the cluster's shared folder and
returns the stored result, leaving the live warehouse untouched. Some run their load twice to show
that it is idempotent. If a quality gate rejects a load, the result is what readers would still see.

The workbook and feed loads also accept a real upload directory as `data_dir`.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starcheck import schemas
from starcheck.errors import LoadRejectedError
from starcheck.frames import union_with_label
from starcheck.functions.measures import total
from starcheck.model import (
    CLASS_MAP_UPLOAD,
    MANUFACTURER_UPLOAD,
    PRODUCT_UPLOAD,
    Masters,
)
from starcheck.operators.conform import profile_columns
from starcheck.operators.loads import create_table
from starcheck.plans import (
    batch,
    coverage_history,
    feeds,
    holds,
    market,
    masters,
    orders,
)
from starcheck.plans.staging import copy_to_scratch_warehouse
from starcheck.sources.tables import has_table, scan_table, scan_tables
from starcheck.sources.warehouse import Warehouse

STAGING_TABLES = {
    "stg_product_master": schemas.PRODUCT,
    "map_atc_group": schemas.CLASS_MAP,
    "raw_market_sales": schemas.SALE,
}


def staging_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the market staging tables, and profile every stored column."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        for name, schema in STAGING_TABLES.items():
            create_table(
                warehouse.table(name), schema, scan_table(spark, data_dir, name)
            )
    profiles = {
        name: profile_columns(warehouse.table(name).read()) for name in STAGING_TABLES
    }
    return union_with_label(profiles, "table_name")


def customer_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after a full refresh, unchanged if the load is rejected."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "dim_customer")
    for _ in range(2):
        with suppress(LoadRejectedError):
            orders.refresh_customer_dim(
                warehouse, scan_table(spark, data_dir, "stg_customer")
            )
    return warehouse.table(orders.CUSTOMER_DIM).read()


def dim_copy_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated customer dimension, with conflicting and null keys quarantined."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "dim_customer")
    orders.repair_customer_dim(warehouse)
    return warehouse.table(orders.CUSTOMER_DIM).read()


def daily_order_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact published by the daily batch; empty if staging fails validation."""
    warehouse = Warehouse.scratch(spark)
    staging, order_lines = scan_tables(
        spark, data_dir, "stg_customer", "fct_order_line"
    )
    fact = warehouse.table(orders.ORDER_FACT)
    create_table(fact, orders.ORDER_FACT_SCHEMA)
    with suppress(LoadRejectedError):
        orders.load_daily_orders(warehouse, staging, order_lines)
    return fact.read()


def market_fact_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market fact after a full rebuild, partitioned by period."""
    warehouse = Warehouse.scratch(spark)
    sales = scan_table(spark, data_dir, "raw_market_sales")
    for _ in range(2):
        market.rebuild_market_fact(warehouse, sales, Masters.scan(spark, data_dir))
    return warehouse.table(market.MARKET_FACT).read()


def master_patch_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market fact after inserting requested products missing from the master."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "stg_product_master")
    requests, sales, class_map = scan_tables(
        spark, data_dir, "product_master_patch", "raw_market_sales", "map_atc_group"
    )
    market.patch_and_rebuild(
        warehouse, requests, sales, class_map, later_requests=[requests]
    )
    return warehouse.table(market.MARKET_FACT).read()


def stored_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the stored fact after merging all master requests, and after a rebuild."""
    warehouse = _warehouse_with_market_fact(spark, data_dir)
    masters.merge_master_requests(
        warehouse, scan_table(spark, data_dir, "product_master_patch")
    )
    drift = market.fact_drift(warehouse)
    market.rebuild_stored_fact(warehouse)
    return union_with_label(
        {"patched": drift, "rebuilt": market.fact_drift(warehouse)}, "state"
    )


def delivery_hold_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales by period after loading, holding resent deliveries, and releasing them."""
    warehouse = _warehouse_with_market_fact(spark, data_dir)
    stages = {"loaded": holds.reconcile_sales_by_period(warehouse)}
    lookups = Masters.stored(warehouse)
    holds.hold_deliveries(warehouse, lookups, holds.hold_resent)
    stages["held"] = holds.reconcile_sales_by_period(warehouse)
    holds.release_deliveries(warehouse, lookups)
    return union_with_label(
        stages | {"released": holds.reconcile_sales_by_period(warehouse)}, "stage"
    )


def learned_delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's most anomalous feature and the number of rows held by screening.

    `sale_rows` counts the rows remaining in the raw sales table, from which the fact is rebuilt.
    """
    warehouse = copy_to_scratch_warehouse(spark, data_dir, feeds.RAW_SALES)
    holds.hold_unusual(warehouse, scan_table(spark, data_dir, "stg_product_master"))
    tables = {"sale_rows": feeds.RAW_SALES, "held_rows": feeds.HELD_SALES}
    counts = (
        union_with_label(
            {label: warehouse.table(name).read() for label, name in tables.items()},
            "place",
        )
        .groupBy("delivery_id")
        .agg(*[count_if(col("place") == label).alias(label) for label in tables])
    )
    return warehouse.table(holds.DELIVERY_VERDICTS).read().join(counts, "delivery_id")


def product_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master after upserting all requests, with each row's merge action."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "stg_product_master")
    masters.merge_master_requests(
        warehouse, scan_table(spark, data_dir, "product_master_patch")
    )
    return warehouse.table(masters.PRODUCT_MASTER).read()


def product_master_load(
    spark: SparkSession, data_dir: str, load_date: int = 260505
) -> DataFrame:
    """Return product staging loaded from each manufacturer's workbook, with a yymmdd load date."""
    warehouse = _run_in_scratch_warehouse(
        masters.load_master_or_keep, spark, data_dir, PRODUCT_UPLOAD, load_date
    )
    return warehouse.table(PRODUCT_UPLOAD.table).read()


def manufacturer_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturer staging loaded from each desk's workbook."""
    warehouse = _run_in_scratch_warehouse(
        masters.load_master_or_keep, spark, data_dir, MANUFACTURER_UPLOAD
    )
    return warehouse.table(MANUFACTURER_UPLOAD.table).read()


def atc_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class map loaded from its workbook, or the existing map if no upload is usable."""
    existing_tables = (
        ["map_atc_group"] if has_table(spark, data_dir, "map_atc_group") else []
    )
    warehouse = copy_to_scratch_warehouse(spark, data_dir, *existing_tables)
    masters.load_master_or_keep(warehouse, data_dir, CLASS_MAP_UPLOAD)
    return warehouse.table(CLASS_MAP_UPLOAD.table).read().drop("source_file")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all product workbook versions as strings, with file and row number."""
    warehouse = _run_in_scratch_warehouse(
        masters.archive_product_workbooks, spark, data_dir
    )
    return (
        warehouse.table(masters.WORKBOOK_ARCHIVE).read().drop("modified_at", "remark")
    )


def rejected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected product workbooks, each with a reason to report to its owner."""
    warehouse = _run_in_scratch_warehouse(
        masters.archive_product_workbooks, spark, data_dir
    )
    return warehouse.table(masters.WORKBOOK_ARCHIVE_REJECTS).read()


def checked_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the older sheets' pack sizes and unit prices as numbers, each with its cast status."""
    sheets = scan_table(spark, data_dir, "product_sheet_rows")
    cast_table = _run_in_scratch_warehouse(
        masters.convert_sheet_numbers, spark, sheets
    ).table(masters.SHEET_NUMBERS)
    return cast_table.read().select(
        *schemas.SHEET_ROW_KEY,
        "pack_size",
        col("pack_size_status").alias("pack_status"),
        "unit_price",
        col("unit_price_status").alias("price_status"),
    )


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, successful and failed casts of the older sheets' pack sizes and unit prices."""
    sheets = scan_table(spark, data_dir, "product_sheet_rows")
    warehouse = _run_in_scratch_warehouse(masters.convert_sheet_numbers, spark, sheets)
    return warehouse.table(masters.SHEET_CAST_COUNTS).read()


def market_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales ingested from the feed, each with its source file."""
    raw_table = _run_in_scratch_warehouse(
        feeds.load_market_feed, spark, data_dir
    ).table(feeds.RAW_SALES)
    return raw_table.read().drop("delivery_id", "received_at")


def market_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed lines, with source file and reason, to report to the vendor."""
    return (
        _run_in_scratch_warehouse(feeds.load_market_feed, spark, data_dir)
        .table(feeds.FEED_QUARANTINE)
        .read()
    )


def monthly_market_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's quality check result after the monthly batch ingests the feed."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, feeds.RAW_SALES)
    market.load_month(warehouse, data_dir, Masters.scan(spark, data_dir))
    metrics = [
        "fact_rows",
        "total_amt",
        "orphan_rows",
        "unclassified_amt",
        "unclassified_share",
    ]
    return (
        warehouse.table(market.PERIOD_QUALITY)
        .read()
        .select("datekey", *metrics, "passed")
    )


def unclassified_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's recorded unclassified amount, broken down by reason."""
    sales = scan_table(spark, data_dir, "raw_market_sales")
    warehouse = _run_in_scratch_warehouse(
        market.record_period_quality, spark, sales, Masters.scan(spark, data_dir)
    )
    return (
        warehouse.table(market.PERIOD_QUALITY)
        .read()
        .drop("fact_rows", "orphan_rows", "passed")
    )


def market_fact_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by period and class for a fact built from the uploaded master workbooks."""
    sales = scan_table(spark, data_dir, "raw_market_sales")
    warehouse = _run_in_scratch_warehouse(
        market.rebuild_from_uploads, spark, data_dir, sales
    )
    return (
        warehouse.table(market.MARKET_FACT)
        .read()
        .groupBy("datekey", "item_class_group")
        .agg(count("*").alias("fact_rows"), total("filled_amt").alias("amt"))
    )


def approx_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sold and orphan products by month, by year and overall."""
    sales, master = scan_tables(
        spark, data_dir, "raw_market_sales", "stg_product_master"
    )
    warehouse = _run_in_scratch_warehouse(
        coverage_history.summarize_months, spark, sales, master
    )
    return coverage_history.roll_up_coverage(warehouse)


def warehouse_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's status for a batch that is stopped after its first load and resumed."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "dim_customer")
    batch.run_batch(warehouse, data_dir, "dry-run", stop_after="customer_dim")
    statuses = batch.run_batch(warehouse, data_dir, "dry-run")
    return batch.batch_report(warehouse, "dry-run", statuses)


def _warehouse_with_market_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = copy_to_scratch_warehouse(spark, data_dir, *STAGING_TABLES)
    market.rebuild_stored_fact(warehouse)
    return warehouse


def _run_in_scratch_warehouse(
    load_fn: Callable, spark: SparkSession, *args
) -> Warehouse:
    """Run `load_fn(warehouse, *args)` on a new scratch warehouse and return the warehouse."""
    warehouse = Warehouse.scratch(spark)
    load_fn(warehouse, *args)
    return warehouse
