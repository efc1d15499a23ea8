"""Loads for the customer dimension and the order fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcheck import schemas
from starcheck.errors import format_counts
from starcheck.model import order_view
from starcheck.operators.gates import assert_unique_key
from starcheck.operators.keys import deduplicate_and_split_conflicts
from starcheck.operators.loads import append_load, ensure_table, full_refresh
from starcheck.operators.repeats import find_unloaded_batches
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.warehouse import Warehouse

CUSTOMER_DIM = "dim_customer"
CUSTOMER_QUARANTINE = "dim_customer_quarantine"
ORDER_LINES = "fct_order_line_nightly"
ORDER_FACT = "fct_order"
ORDER_FACT_SCHEMA = f"order_no string, {schemas.CUSTOMER}, qty bigint, amt bigint"


def refresh_customer_dim(
    warehouse: Warehouse, staging: DataFrame, load_id: str | None = None
) -> list[Step]:
    """Overwrite the dimension from staging, unless the snapshot is empty or has invalid keys."""
    return full_refresh(
        staging, warehouse.table(CUSTOMER_DIM), "cust_code", load_id=load_id
    )


def rebuild_order_fact(
    warehouse: Warehouse, order_lines: DataFrame, load_id: str | None = None
) -> list[Step]:
    """Overwrite the order fact with the order lines joined to the stored customer dimension.

    The unique key check prevents join fan-out. Lines without a customer are dropped and counted.
    """
    fact = warehouse.table(ORDER_FACT)
    with StepLog(warehouse, ORDER_FACT, ["Check", "Join", "Compare", "Publish"]) as log:
        customers = warehouse.table(CUSTOMER_DIM).read()
        assert_unique_key(customers, "cust_code")
        log.succeeded("Check", "the dimension's key is unique")

        draft = fact.draft(order_view(order_lines, customers), load_id=load_id)
        log.succeeded("Join", f"{draft.written_rows} rows")

        input_count = order_lines.count()
        joined_count = draft.written_rows
        counts = {
            "order_lines": input_count,
            "joined_rows": joined_count,
            "left_out": input_count - joined_count,
        }
        log.succeeded("Compare", format_counts(counts))

        fact.publish(draft)
        log.succeeded("Publish", f"version {draft.number}")
    return log.steps


def load_daily_orders(
    warehouse: Warehouse, staging: DataFrame, order_lines: DataFrame
) -> list[Step]:
    """Run the daily batch. If the dimension refresh is rejected, the fact is left unchanged."""
    with StepLog(
        warehouse, "daily_orders", ["Refresh dimension", "Rebuild fact"]
    ) as log:
        refresh_customer_dim(warehouse, staging)
        log.succeeded("Refresh dimension", CUSTOMER_DIM)
        rebuild_order_fact(warehouse, order_lines)
        log.succeeded("Rebuild fact", ORDER_FACT)
    return log.steps


def repair_customer_dim(warehouse: Warehouse) -> list[Step]:
    """Remove exact duplicates from the customer dimension without reloading from staging.

    Rows with a null `cust_code`, and conflicting rows that share one, are quarantined.
    """
    dim = warehouse.table(CUSTOMER_DIM)
    with StepLog(
        warehouse, "dim_repair", ["Collapse", "Check", "Quarantine", "Publish"]
    ) as log:
        customers = dim.read()
        deduplicated_df, invalid_df = deduplicate_and_split_conflicts(
            customers, "cust_code"
        )
        draft = dim.draft(deduplicated_df)
        log.succeeded("Collapse", f"{draft.written_rows} rows")

        assert_unique_key(dim.read(draft), "cust_code")
        log.succeeded("Check", "the business key is unique")

        quarantine = ensure_table(
            warehouse.table(CUSTOMER_QUARANTINE), invalid_df.schema
        )
        quarantined_count = append_load(
            invalid_df, quarantine, load_id=f"repair-{draft.number}"
        )
        removed_count = customers.count() - draft.written_rows - quarantined_count
        log.succeeded(
            "Quarantine",
            format_counts({"quarantined": quarantined_count, "removed": removed_count}),
        )

        dim.publish(draft)
        log.succeeded("Publish", f"version {draft.number}")
    return log.steps


def catch_up_order_lines(warehouse: Warehouse, order_lines: DataFrame) -> int:
    """Append the nightly batches that are not yet loaded, and return the appended row count.

    A batch is all lines sharing a `loaded_at` value, including null. Each stored line gets a
    zero-based `load_no`. Load state is derived from the table itself, so an interrupted run cannot
    leave state and data out of sync.
    """
    table = ensure_table(
        warehouse.table(ORDER_LINES), f"{schemas.ORDER_LINE}, load_no int"
    )
    new_lines = find_unloaded_batches(order_lines, table.read(), "loaded_at")
    return append_load(
        new_lines.withColumn("load_no", lit(table.version_number() - 1)), table
    )
