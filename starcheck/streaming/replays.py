"""Replay a stored table through a streaming job to inspect the output or alerts it would produce.

The table is written to a scratch directory in several batches. The job is started and stopped for
each batch, so every batch after the first resumes from the job's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id

from starcheck.model import Masters
from starcheck.operators.loads import estimate_bucket_count
from starcheck.plans.market import MARKET_FACT
from starcheck.plans.masters import PRODUCT_MASTER
from starcheck.plans.staging import copy_to_scratch_warehouse
from starcheck.runtime import freeze_plan, scratch_folder, small_splits
from starcheck.sources.filesystem import FileSystem
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming import load_runs, market, masters, orders
from starcheck.streaming.micro_batches import Stream, read_landing_stream

REPLAY_BATCHES = 3


def replay(
    warehouse: Warehouse,
    data_dir: str,
    table_name: str,
    job: Callable[..., Stream],
    *job_args,
    batches: int = REPLAY_BATCHES,
) -> None:
    """Stream all rows of an input table through `job(warehouse, stream, *job_args)`.

    Rows are batched round-robin, so adjacent rows and duplicates arrive separately and out of order.
    """
    spark = warehouse.spark
    temp_dir = scratch_folder(spark)
    # Every scan must use the same partitioning, or the generated row IDs would differ.
    with small_splits(spark):
        source_df = freeze_plan(scan_table(spark, data_dir, table_name))
    batched_df = source_df.withColumn("batch", monotonically_increasing_id() % batches)

    fs = FileSystem(spark, temp_dir)
    fs.make_folder(f"{temp_dir}/landed")
    stream = job(
        warehouse,
        read_landing_stream(spark, f"{temp_dir}/landed", table_name),
        *job_args,
    )
    for batch_id in range(batches):
        # A partitioned write would sort each task's rows in memory; one scan per batch avoids that.
        batch_df = batched_df.filter(col("batch") == batch_id).drop("batch")
        observation = Observation()
        batch_df.observe(observation, count("*").alias("rows")).write.parquet(
            f"{temp_dir}/waiting/{batch_id}"
        )
        if observation.get["rows"]:
            fs.move(f"{temp_dir}/waiting/{batch_id}", f"{temp_dir}/landed/{batch_id}")
            stream.catch_up()


def stream_market_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market fact table built by classifying streamed sales."""
    warehouse = Warehouse.scratch(spark)
    lookups = Masters.scan(spark, data_dir)
    replay(warehouse, data_dir, "raw_market_sales", market.classify_sales, lookups)
    return warehouse.table(MARKET_FACT).read()


def stream_unclassified_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period's unclassified share after replaying all sales."""
    warehouse = Warehouse.scratch(spark)
    lookups = Masters.scan(spark, data_dir)
    replay(warehouse, data_dir, "raw_market_sales", market.track_unclassified, lookups)
    return warehouse.table(market.UNCLASSIFIED_NOW).read()


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products flagged as missing from the master, with their impact and sales timing."""
    warehouse = Warehouse.scratch(spark)
    master_df = scan_table(spark, data_dir, "stg_product_master")
    replay(warehouse, data_dir, "raw_market_sales", market.watch_orphans, master_df)
    return warehouse.table(market.ORPHAN_WATCH).read()


def stream_duplicate_key_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key alerts raised as rows are appended to the customer dimension."""
    warehouse = Warehouse.scratch(spark)
    replay(warehouse, data_dir, "dim_customer", orders.watch_duplicate_keys)
    return warehouse.table(orders.KEY_ALERTS).read().drop("raised_by")


def stream_daily_region_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals by day and region, deduplicating reloaded order lines."""
    warehouse = Warehouse.scratch(spark)
    customers_df = scan_table(spark, data_dir, "stg_customer")
    replay(
        warehouse, data_dir, "fct_order_line", orders.total_daily_orders, customers_df
    )
    return warehouse.table(orders.DAILY_REGION_ORDERS).read()


def stream_failed_truncate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for runs in the load log that copied data after a failed truncate."""
    warehouse = Warehouse.scratch(spark)
    replay(warehouse, data_dir, "load_log", load_runs.watch_failed_truncates)
    return warehouse.table(load_runs.TRUNCATE_ALERTS).read()


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product master after upserting all change requests."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, "stg_product_master")
    replay(warehouse, data_dir, "product_master_patch", masters.apply_master_requests)
    return warehouse.table(PRODUCT_MASTER).read()


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product rows from each folder's latest usable workbook after replaying all uploads."""
    warehouse = Warehouse.scratch(spark)
    num_buckets = estimate_bucket_count(scan_table(spark, data_dir, "upload_files"))
    replay(
        warehouse, data_dir, "upload_files", masters.load_product_workbooks, num_buckets
    )
    return warehouse.table(masters.UPLOADED_PRODUCTS).read().drop("folder")
