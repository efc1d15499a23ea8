"""Tests for the side outputs and failure recovery of load pipelines."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from starcheck import schemas
from starcheck.errors import LoadFailed, LoadRejectedError
from starcheck.frames import create_local_df
from starcheck.model import (
    CLASS_MAP_UPLOAD,
    PRODUCT_COLUMNS,
    PRODUCT_UPLOAD,
    Masters,
    market_fact,
    market_fact_by_period,
)
from starcheck.plans import batch, dry_runs, feeds, market, masters, orders
from starcheck.plans.staging import import_tables
from starcheck.reports.deliveries import period_completeness
from starcheck.sources.step_log import read_step_log
from starcheck.sources.tables import scan_table, scan_tables
from tests.support import awkward
from tests.support.stops import SimulatedCrash, stop_at_publish
from tests.support.tables import to_multiset, get_physical_plan, settings, write_tables


def stored(warehouse, table_name, *columns):
    return to_multiset(warehouse.table(table_name).read().select(*columns or "*"))


def test_daily_batch_reconciles_row_counts_and_rejects_invalid_dimension(
    spark, warehouse, awkward_dir
):
    staging_df, duplicated_dim_df, lines_df = scan_tables(
        spark, awkward_dir, "stg_customer", "dim_customer", "fct_order_line"
    )
    orders.load_daily_orders(warehouse, staging_df, lines_df)
    compare_message = (
        read_step_log(warehouse).filter("step = 'Compare'").first().message
    )
    assert compare_message == "order_lines=13, joined_rows=10, left_out=3"

    with pytest.raises(LoadRejectedError) as exc_info:
        orders.load_daily_orders(warehouse, duplicated_dim_df, lines_df)
    assert [step.status for step in exc_info.value.steps] == ["Failed", "Skipped"]
    assert warehouse.table(orders.ORDER_FACT).version_number() == 1


def test_fact_rebuild_rejects_dimension_with_duplicate_keys(
    spark, warehouse, awkward_dir
):
    import_tables(warehouse, awkward_dir, ["dim_customer"])
    with pytest.raises(LoadRejectedError):
        orders.rebuild_order_fact(
            warehouse, scan_table(spark, awkward_dir, "fct_order_line")
        )
    assert not warehouse.table(orders.ORDER_FACT).exists()


def test_dimension_repair_reconciles_row_counts_after_crash_and_rerun(
    warehouse, awkward_dir
):
    import_tables(warehouse, awkward_dir, ["dim_customer"])
    with stop_at_publish(orders.CUSTOMER_DIM), pytest.raises(LoadFailed):
        orders.repair_customer_dim(warehouse)
    assert stored(warehouse, orders.CUSTOMER_DIM) == to_multiset(awkward.DIMENSION)

    first_run = orders.repair_customer_dim(warehouse)
    rerun = orders.repair_customer_dim(warehouse)
    assert (first_run[0].message, first_run[2].message) == (
        "6 rows",
        "quarantined=8, removed=4",
    )
    assert (rerun[0].message, rerun[2].message) == (
        "6 rows",
        "quarantined=0, removed=0",
    )
    reasons = stored(warehouse, orders.CUSTOMER_QUARANTINE, "cust_code", "reason")
    assert reasons == {
        ("004", "conflict"): 2,
        ("007", "conflict"): 2,
        (None, "null_key"): 4,
    }


@pytest.mark.parametrize("published", [False, True])
def test_incremental_load_is_exactly_once_after_crash(
    spark, warehouse, awkward_dir, published
):
    df = scan_table(spark, awkward_dir, "fct_order_line")
    assert (
        orders.catch_up_order_lines(warehouse, df.filter("year(loaded_at) = 2025")) == 3
    )
    with stop_at_publish(orders.ORDER_LINES, published), pytest.raises(SimulatedCrash):
        orders.catch_up_order_lines(warehouse, df)

    assert orders.catch_up_order_lines(warehouse, df) == (0 if published else 10)
    assert stored(warehouse, orders.ORDER_LINES, *df.columns) == to_multiset(
        awkward.ORDER_LINES
    )
    assert stored(warehouse, orders.ORDER_LINES, "load_no") == {(0,): 3, (1,): 10}


def test_overwrite_matches_rebuild_and_writes_only_affected_periods(
    spark, warehouse, awkward_dir
):
    sales_df = scan_table(spark, awkward_dir, "raw_market_sales")
    lookups = Masters.scan(spark, awkward_dir)
    new_sales_df = sales_df.filter("filled_amt IN (20, 40, 5) OR datekey = ''")
    market.rebuild_market_fact(warehouse, sales_df.exceptAll(new_sales_df), lookups)
    fact_table = warehouse.table(market.MARKET_FACT)
    folders_before = set(fact_table.live().folders)

    for _ in range(2):
        market.replace_market_periods(warehouse, sales_df, new_sales_df, lookups)
    assert to_multiset(fact_table.read()) == to_multiset(market_fact(sales_df, lookups))
    rewritten = {
        folder.partition for folder in set(fact_table.live().folders) - folders_before
    }
    assert rewritten == {"202603", "20260101", "~null", "~"}


def test_period_read_uses_partition_pruning(spark, warehouse, awkward_dir):
    sales_df = scan_table(spark, awkward_dir, "raw_market_sales")
    lookups = Masters.scan(spark, awkward_dir)
    market.rebuild_market_fact(warehouse, sales_df, lookups)
    facts = market_fact(sales_df, lookups).collect()
    for datekey in ["20260101", "2026-03-01", "", None]:
        period_df = market.read_market_period(warehouse, datekey)
        assert to_multiset(period_df) == to_multiset(
            [r for r in facts if r.datekey == datekey]
        )
        assert len(period_df.inputFiles()) == 1

    january_df = (
        warehouse.table(market.MARKET_FACT).read().filter("datekey = '20260101'")
    )
    assert re.search(r"PartitionFilters: \[[^]]*_part", get_physical_plan(january_df))
    assert to_multiset(january_df) == to_multiset(
        [r for r in facts if r.datekey == "20260101"]
    )
    scan = january_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_skewed_period_is_split_by_post_join_row_count(spark, threshold):
    sales_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 20)) AS datekey",
        "if(id % 3 = 0, 'Copied', 'Plain') AS product",
        "'Maker' AS manufacturer",
        "1L AS filled_amt",
    )
    products_df = create_local_df(
        spark, [("Copied", None, None, None, None)] * 20, schemas.PRODUCT
    )
    lookups = Masters(products_df, create_local_df(spark, [], schemas.CLASS_MAP))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        fact_df = market_fact_by_period(sales_df, lookups)
        row_counts = [
            row[1] for row in fact_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(row_counts) == 660_000 and max(row_counts) < 1.2 * min(row_counts)
    assert len(row_counts) == min(spark.sparkContext.defaultParallelism, 13)


def test_completeness_includes_sales_with_null_arrival_time(spark, tmp_path):
    sales = [
        ("20260101", "P", "M", 30, 1, awkward.JAN),
        ("20260101", "P", "M", 70, 2, None),
    ]
    df = period_completeness(spark, write_tables(tmp_path, raw_market_sales=sales))
    assert to_multiset(df.drop("datekey")) == to_multiset(
        [(0, 1, 30, 0.3), (None, 1, 70, 1.0)]
    )


def test_master_load_records_rejected_workbooks_and_rejects_empty_input(
    warehouse, awkward_dir, tmp_path
):
    masters.load_master(warehouse, awkward_dir, PRODUCT_UPLOAD, 260505)
    loaded_rows = stored(warehouse, PRODUCT_UPLOAD.table)
    rejects = (
        masters.rejected_workbooks_table(warehouse, PRODUCT_UPLOAD).read().collect()
    )
    assert {row.source_file.split("/")[2]: row.reason for row in rejects} == {
        "empty": "unreadable",
        "torn": "unreadable",
        "renamed": "missing_header",
        "titled": "missing_header",
    }

    masters.load_master(warehouse, awkward_dir, PRODUCT_UPLOAD, 260505)
    with pytest.raises(LoadRejectedError, match="empty load"):
        masters.load_master(
            warehouse, write_tables(tmp_path / "nothing"), PRODUCT_UPLOAD, 260505
        )
    assert stored(warehouse, PRODUCT_UPLOAD.table) == loaded_rows


def test_existing_class_map_is_preserved_when_no_upload_is_valid(spark, tmp_path):
    bad_uploads = [(f"{CLASS_MAP_UPLOAD.folder}/map.xlsx", awkward.JAN, b"")]
    data_dir = write_tables(
        tmp_path, map_atc_group=awkward.CLASS_MAP, upload_files=bad_uploads
    )
    assert to_multiset(dry_runs.atc_master_load(spark, data_dir)) == to_multiset(
        awkward.CLASS_MAP
    )


def test_merge_master_requests_is_idempotent(spark, warehouse, awkward_dir):
    import_tables(warehouse, awkward_dir, [masters.PRODUCT_MASTER])
    requests_df = scan_table(spark, awkward_dir, "product_master_patch")
    with stop_at_publish(masters.PRODUCT_MASTER), pytest.raises(LoadFailed):
        masters.merge_master_requests(warehouse, requests_df)
    assert stored(warehouse, masters.PRODUCT_MASTER) == to_multiset(awkward.MASTER)

    masters.merge_master_requests(warehouse, requests_df)
    merged_rows = stored(warehouse, masters.PRODUCT_MASTER, *PRODUCT_COLUMNS)
    masters.merge_master_requests(warehouse, requests_df)
    assert stored(warehouse, masters.PRODUCT_MASTER, *PRODUCT_COLUMNS) == merged_rows
    assert stored(warehouse, masters.REJECTED_REQUESTS, "patch_id") == {(6,): 1}


@pytest.mark.parametrize(
    "table", [feeds.RAW_SALES, feeds.FEED_QUARANTINE, feeds.FEED_LEDGER]
)
def test_feed_files_load_exactly_once_regardless_of_crash_point(
    warehouse, awkward_dir, table
):
    with stop_at_publish(table), pytest.raises(LoadFailed):
        feeds.load_market_feed(warehouse, awkward_dir)
    for _ in range(2):
        feeds.load_market_feed(warehouse, awkward_dir)

    assert stored(warehouse, feeds.RAW_SALES).total() == 7
    assert stored(warehouse, feeds.FEED_QUARANTINE).total() == 8
    assert stored(warehouse, feeds.FEED_LEDGER) == to_multiset(
        [("market/2026-04/a.csv", 6, 8, 3), ("market/2026-04/_b.csv", 1, 0, 0)]
    )


def test_feed_files_are_reloaded_after_raw_table_reimport(warehouse, awkward_dir):
    feeds.load_market_feed(warehouse, awkward_dir)
    import_tables(warehouse, awkward_dir, [feeds.RAW_SALES])
    feeds.load_market_feed(warehouse, awkward_dir)
    assert stored(warehouse, feeds.RAW_SALES).total() == len(awkward.SALES) + 7
    assert stored(warehouse, feeds.FEED_QUARANTINE).total() == 8


def test_monthly_batch_is_idempotent_after_crash(spark, warehouse, awkward_dir):
    lookups = Masters.scan(spark, awkward_dir)
    with stop_at_publish(market.MARKET_FACT), pytest.raises(LoadFailed):
        market.load_month(warehouse, awkward_dir, lookups)
    market.load_month(warehouse, awkward_dir, lookups)
    snapshots = {table.name: to_multiset(table.read()) for table in warehouse.tables()}

    market.load_month(warehouse, awkward_dir, lookups)
    assert {
        table.name: to_multiset(table.read()) for table in warehouse.tables()
    } == snapshots
    assert [amount for *_, amount in snapshots[market.ORPHAN_PRODUCTS]] == [
        5,
        4,
        3,
        -7,
        None,
    ]
    assert snapshots[market.PERIOD_QUALITY].total() == 3


def test_batch_does_not_republish_after_post_publish_crash(warehouse, awkward_dir):
    with stop_at_publish(orders.ORDER_FACT, published=True), pytest.raises(
        ExceptionGroup
    ):
        batch.run_batch(warehouse, awkward_dir, "monday")
    statuses = batch.run_batch(warehouse, awkward_dir, "monday")

    report_df = batch.batch_report(warehouse, "monday", statuses)
    assert to_multiset(report_df.select("status", "times_published")) == {
        ("Succeeded", 1): 3
    }
    batch.run_batch(warehouse, awkward_dir, "tuesday", stop_after="customer_dim")
    assert [table.version_number() for table in warehouse.tables()] == [2, 1, 1]


def test_batch_reads_only_versions_published_since_first_attempt(
    warehouse, awkward_dir
):
    batch.run_batch(warehouse, awkward_dir, "monday", stop_after="customer_dim")
    with patch.object(
        warehouse.files, "read_text", wraps=warehouse.files.read_text
    ) as read_spy:
        for _ in range(2):
            batch.run_batch(
                warehouse, awkward_dir, "tuesday", stop_after="customer_dim"
            )
    manifest_paths = [
        path for (path,), _ in read_spy.call_args_list if "/versions/" in path
    ]
    assert {path.rpartition("/")[2] for path in manifest_paths} == {"0000000002.json"}

    batch.run_batch(warehouse, awkward_dir, "monday", stop_after="customer_dim")
    assert warehouse.table(orders.CUSTOMER_DIM).version_number() == 2
