"""Daily and monthly pipelines over the persisted warehouse, with all quality gates enforced.

A failed gate raises `LoadRejectedError` with its counts. The previously published fact table
stays readable, and the step log records the gate results and any skipped steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcheck.errors import format_counts
from starcheck.model import Masters, order_view
from starcheck.operators.gates import (
    assert_no_fanout,
    assert_no_orphans,
    assert_unique_key,
)
from starcheck.operators.loads import quarantine_orphans, rebuild_table
from starcheck.plans.feeds import RAW_SALES, require_finished_feed
from starcheck.plans.market import rebuild_market_fact
from starcheck.plans.masters import PRODUCT_MASTER
from starcheck.plans.orders import CUSTOMER_DIM, ORDER_FACT
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.warehouse import Warehouse

STORED_LINES = "fct_order_line"
# Table name -> (master table, foreign key column, quarantine reason for orphan rows).
FOREIGN_KEYS = {
    STORED_LINES: (CUSTOMER_DIM, "cust_code", "no_customer"),
    RAW_SALES: (PRODUCT_MASTER, "product", "no_master"),
}


def run_daily(warehouse: Warehouse) -> list[Step]:
    """Publish the order fact if the dimension key is unique and each line matches one customer."""
    order_lines, customers = (
        warehouse.table(name).read() for name in (STORED_LINES, CUSTOMER_DIM)
    )
    with StepLog(warehouse, "daily", ["unique_key", "no_fanout", "publish"]) as log:
        log.succeeded(
            "unique_key",
            _format_verdict_counts(assert_unique_key(customers, "cust_code")),
        )
        log.succeeded(
            "no_fanout",
            _format_verdict_counts(
                assert_no_fanout(order_lines, customers, "cust_code")
            ),
        )
        published_count = rebuild_table(
            order_view(order_lines, customers), warehouse.table(ORDER_FACT)
        )
        log.succeeded("publish", f"{published_count} rows")
    return log.steps


def run_monthly(warehouse: Warehouse) -> list[Step]:
    """Publish the market fact if every sale has a match in the product master."""
    sales = warehouse.table(RAW_SALES).read()
    masters = Masters.stored(warehouse)
    with StepLog(warehouse, "monthly", ["no_orphans", "publish"]) as log:
        log.succeeded(
            "no_orphans",
            _format_verdict_counts(
                assert_no_orphans(sales, masters.products, "product")
            ),
        )
        log.succeeded(
            "publish", f"{rebuild_market_fact(warehouse, sales, masters)} rows"
        )
    return log.steps


SCHEDULES = {"daily": run_daily, "monthly": run_monthly}


def quarantine_unmatched(warehouse: Warehouse) -> list[Step]:
    """Move order lines and sales with no matching customer or product to `<table>_quarantine`."""
    with StepLog(warehouse, "quarantine", list(FOREIGN_KEYS)) as log:
        require_finished_feed(warehouse)
        for name, (master_name, key, reason) in FOREIGN_KEYS.items():
            table, quarantine = warehouse.table(name), warehouse.table(
                f"{name}_quarantine"
            )
            master_df = warehouse.table(master_name).read()
            log.succeeded(
                name,
                f"{quarantine_orphans(table, master_df, key, quarantine, reason)} rows",
            )
    return log.steps


def _format_verdict_counts(gate_result: DataFrame) -> str:
    return format_counts(gate_result.drop("passed").first().asDict())
