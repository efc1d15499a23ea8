"""Warehouse batch orchestration: runs loads in order and can safely restart at any point."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starcheck.errors import LoadRejectedError
from starcheck.frames import create_local_df, union_with_label
from starcheck.functions.measures import total
from starcheck.model import Masters
from starcheck.plans import market, orders
from starcheck.sources.step_log import FAILED, SKIPPED, SUCCEEDED, StepLog
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Table, Warehouse


class Load(NamedTuple):
    """A step whose `run(warehouse, data_dir, load_id)` publishes `table` after `needs` succeeds."""

    run: Callable[[Warehouse, str, str], object]
    table: str
    amount: str | None = None
    needs: str | None = None


def _load_customer_dim(warehouse: Warehouse, data_dir: str, load_id: str) -> None:
    staging_df = scan_table(warehouse.spark, data_dir, "stg_customer")
    orders.refresh_customer_dim(warehouse, staging_df, load_id)


def _load_order_fact(warehouse: Warehouse, data_dir: str, load_id: str) -> None:
    order_lines_df = scan_table(warehouse.spark, data_dir, "fct_order_line")
    orders.rebuild_order_fact(warehouse, order_lines_df, load_id)


def _load_market_fact(warehouse: Warehouse, data_dir: str, load_id: str) -> None:
    sales_df = scan_table(warehouse.spark, data_dir, "raw_market_sales")
    market.rebuild_market_fact(
        warehouse, sales_df, Masters.scan(warehouse.spark, data_dir), load_id
    )


LOADS = {
    "customer_dim": Load(_load_customer_dim, orders.CUSTOMER_DIM),
    "order_fact": Load(
        _load_order_fact, orders.ORDER_FACT, "amt", needs="customer_dim"
    ),
    "market_fact": Load(_load_market_fact, market.MARKET_FACT, "filled_amt"),
}


def run_batch(
    warehouse: Warehouse, data_dir: str, batch_id: str, stop_after: str | None = None
) -> dict[str, str]:
    """Run the pending loads for `batch_id` and return each load's status.

    A load is complete once its table has a version tagged with the batch id. The tag is written as
    part of the publish, so a restart never repeats or misses a load. A failure skips only dependent
    loads. Quality gate rejections are only recorded; other errors are also raised at the end.
    """
    statuses, errors = {}, []
    with StepLog(warehouse, f"batch {batch_id}", list(LOADS)) as log:
        for name, load in LOADS.items():
            if _count_published_versions(warehouse.table(load.table), batch_id):
                status, message = SUCCEEDED, "finished by an earlier start"
            elif load.needs and statuses[load.needs] != SUCCEEDED:
                status, message = SKIPPED, f"{load.needs} did not succeed"
            else:
                try:
                    load.run(warehouse, data_dir, batch_id)
                    status, message = SUCCEEDED, f"published {load.table}"
                except LoadRejectedError as rejection:
                    status, message = FAILED, str(rejection)
                except Exception as error:
                    status, message = FAILED, str(error)
                    errors.append(error)
            log.record(name, status, message)
            statuses[name] = status
            if name == stop_after:
                break
    if errors:
        raise ExceptionGroup(f"loads of batch {batch_id} broke down", errors)
    return statuses


def batch_report(
    warehouse: Warehouse, batch_id: str, statuses: dict[str, str]
) -> DataFrame:
    """Report each load's status, table row count, total amount and publish count for this batch."""
    reports = {}
    for name, status in statuses.items():
        load = LOADS[name]
        table = warehouse.table(load.table)
        if table.exists():
            amounts_df = table.read().select(load.amount or lit(0)).toDF("amount")
        else:
            amounts_df = create_local_df(warehouse.spark, [], "amount bigint")
        reports[name] = amounts_df.agg(
            lit(status).alias("status"),
            count("*").alias("stored_rows"),
            (total("amount") if load.amount else lit(None))
            .cast("bigint")
            .alias("stored_amt"),
            lit(_count_published_versions(table, batch_id)).alias("times_published"),
        )
    return union_with_label(reports, "load_name")


def _count_published_versions(table: Table, batch_id: str) -> int:
    start_version = _versions_at_start(table.warehouse, batch_id).get(table.name, 0)
    return sum(
        version.load_id == batch_id for version in table.history(after=start_version)
    )


def _versions_at_start(warehouse: Warehouse, batch_id: str) -> dict[str, int]:
    """Return each table's version at batch start, persisting the result on the first call.

    Only later versions can belong to this batch.
    """
    path = f"{warehouse.root}/_log/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}.json"
    if not warehouse.files.exists(path):
        tables = [warehouse.table(load.table) for load in LOADS.values()]
        versions = {table.name: table.version_number() for table in tables}
        warehouse.files.create_text(path, json.dumps(versions))
    return json.loads(warehouse.files.read_text(path))
