"""Registry of streaming jobs and the warehouse lookup tables they depend on.

A job reads its lookups at startup. Restart it to pick up a newer master or dimension table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from starcheck.model import PRODUCT_UPLOAD, Masters
from starcheck.plans.masters import PRODUCT_MASTER
from starcheck.plans.orders import CUSTOMER_DIM
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming import load_runs, market, masters, orders
from starcheck.streaming.micro_batches import Stream, read_landing_stream
from starcheck.streaming.upload_inbox import WorkbookInbox


class StreamJob(NamedTuple):
    """A streaming job with its input source and an optional lookup loader.

    `reads` names the input table whose schema the Parquet files use, or is None for raw workbooks.
    """

    job: Callable[..., Stream]
    reads: str | None
    lookup: Callable[[Warehouse], object] | None = None

    def build(self, warehouse: Warehouse, landing_path: str) -> Stream:
        if self.reads is None:
            inbox = WorkbookInbox(warehouse, landing_path, PRODUCT_UPLOAD.folder)
            return replace(self.job(warehouse, inbox.stream()), poll=inbox.poll)
        stream_df = read_landing_stream(warehouse.spark, landing_path, self.reads)
        return self.job(
            warehouse, stream_df, *([self.lookup(warehouse)] if self.lookup else [])
        )


def _stored(table_name: str) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.table(table_name).read()


STREAM_JOBS = {
    "market-fact": StreamJob(market.classify_sales, "raw_market_sales", Masters.stored),
    "unclassified": StreamJob(
        market.track_unclassified, "raw_market_sales", Masters.stored
    ),
    "orphans": StreamJob(
        market.watch_orphans, "raw_market_sales", _stored(PRODUCT_MASTER)
    ),
    "duplicate-keys": StreamJob(orders.watch_duplicate_keys, "dim_customer"),
    "daily-orders": StreamJob(
        orders.total_daily_orders, "fct_order_line", _stored(CUSTOMER_DIM)
    ),
    "failed-truncates": StreamJob(load_runs.watch_failed_truncates, "load_log"),
    "master-requests": StreamJob(masters.apply_master_requests, "product_master_patch"),
    "workbooks": StreamJob(masters.load_product_workbooks, "upload_files"),
    "workbook-folder": StreamJob(masters.load_product_workbooks, None),
}
