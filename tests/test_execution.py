"""Spark execution: predicate pushdown, column pruning, JVM-only plans and scratch storage."""

import re
from types import SimpleNamespace

import pytest

from starcheck.operators.repeats import find_unloaded_batches
from starcheck.reports import keys, market, masters, orders, orphans
from starcheck.runtime import shared_folder
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Warehouse
from tests.support.tables import get_physical_plan, settings


@pytest.fixture(autouse=True)
def full_plan_texts(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_brand_sales_summary_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(market.brand_sales_summary(spark, small_dir))
    assert (
        "EqualTo(datekey,20260101)" in plan
        and "StringContains(product,Quorvexil)" in plan
    )


def test_backfill_scans_only_from_first_missing_batch(spark, awkward_dir):
    lines = scan_table(spark, awkward_dir, "fct_order_line")
    loaded_df = lines.filter("loaded_at IS NULL OR month(loaded_at) <> 3")
    missing_df = find_unloaded_batches(lines, loaded_df, "loaded_at")
    assert "GreaterThanOrEqual(loaded_at,2026-03-01T00:00)" in get_physical_plan(
        missing_df
    )
    assert missing_df.count() == 2


def test_scans_prune_unused_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(orphans.orphan_impact(spark, small_dir)),
    )
    assert read_schemas == [
        "product:string,manufacturer:string,filled_amt:bigint",
        "product:string",
    ]


@pytest.mark.parametrize(
    "report", [orders.join_fanout, orders.dim_load_health, orders.trace_stages]
)
def test_fanout_is_measured_with_one_shuffle_and_no_join(spark, small_dir, report):
    plan = get_physical_plan(report(spark, small_dir))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "report",
    [
        keys.fanout_gate,
        market.class_movement,
        masters.conform_sheet_rows,
        masters.search_master,
    ],
)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_dir, report
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report(spark, small_dir))
    )


def test_order_view_is_registered_as_temp_view(spark, awkward_dir):
    view = orders.order_customer_view(spark, awkward_dir)
    assert spark.sql(f"SELECT count(*) FROM {orders.ORDER_VIEW}").first() == (
        view.count(),
    )
    assert spark.catalog.getTable(orders.ORDER_VIEW).isTemporary


def test_scratch_warehouse_uses_shared_folder(spark):
    assert Warehouse.scratch(spark).root.startswith(shared_folder(spark))


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    assert "starcheck-" in shared_folder(make_stub_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))
