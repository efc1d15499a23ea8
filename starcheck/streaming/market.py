"""Streaming jobs for market sales. Late-arriving sales always count toward their original period.

Running totals are stored in the target tables, so these jobs are stateless apart from their offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starcheck.functions.measures import ratio, total
from starcheck.model import MARKET_FACT, Masters, market_fact_by_period, market_totals
from starcheck.operators.coverage import SHARE_DECIMALS, unclassified_by_period
from starcheck.operators.joins import find_orphans
from starcheck.operators.loads import (
    merge_aggregates,
    append_load,
    estimate_bucket_count,
    hash_partition_expr,
    ensure_table,
)
from starcheck.plans.market import PERIOD_PARTITION_COL
from starcheck.runtime import checkpoint
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming.micro_batches import Stream, foreach_batch_idempotent

UNCLASSIFIED_NOW = "unclassified_now"
ORPHAN_WATCH = "orphan_watch"


def classify_sales(warehouse: Warehouse, sales: DataFrame, masters: Masters) -> Stream:
    """Classify incoming sales and append them to the market fact table."""
    schema = (
        "datekey string, product string, brand string, manufacturer string, atc string,"
        " ingredient string, item_class_group string, filled_amt bigint"
    )
    table = ensure_table(warehouse.table(MARKET_FACT), schema, PERIOD_PARTITION_COL)

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        append_load(
            market_fact_by_period(batch_df, masters), table, load_id, arranged=True
        )

    return foreach_batch_idempotent(sales, table, "classify_sales", append_batch)


def track_unclassified(
    warehouse: Warehouse, sales: DataFrame, masters: Masters
) -> Stream:
    """Maintain fact row count, amount and unclassified share per period in `unclassified_now`."""
    schema = (
        "datekey string, fact_rows bigint, total_amt bigint, unclassified_amt bigint,"
        " unclassified_share double"
    )
    table = ensure_table(warehouse.table(UNCLASSIFIED_NOW), schema)
    sums = {
        name: total(name) for name in ("fact_rows", "total_amt", "unclassified_amt")
    }
    share = ratio(sums["unclassified_amt"], sums["total_amt"], SHARE_DECIMALS)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        totals_df = unclassified_by_period(
            market_totals(batch_df, masters, by=["datekey"]),
            "datekey",
            "item_class_group",
            "filled_amt",
            extra={"fact_rows": sums["fact_rows"]},
        )
        merge_aggregates(
            totals_df, table, "datekey", {**sums, "unclassified_share": share}, load_id
        )

    return foreach_batch_idempotent(sales, table, "track_unclassified", merge_batch)


def watch_orphans(warehouse: Warehouse, sales: DataFrame, master: DataFrame) -> Stream:
    """Track products missing from the master in `orphan_watch`, starting at their first sale."""
    key_cols = ["product", "manufacturer"]
    schema = (
        "product string, manufacturer string, sale_rows bigint, amt bigint,"
        " first_received_at timestamp_ntz, last_received_at timestamp_ntz"
    )
    partition_expr = hash_partition_expr(key_cols, estimate_bucket_count(master))
    table = ensure_table(warehouse.table(ORPHAN_WATCH), schema, partition_expr)
    merge_exprs = {
        "sale_rows": F.sum("sale_rows"),
        "amt": F.sum("amt"),
        "first_received_at": F.min("first_received_at"),
        "last_received_at": F.max("last_received_at"),
    }

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        totals_df = batch_df.groupBy(*key_cols).agg(
            count("*").alias("sale_rows"),
            F.sum("filled_amt").alias("amt"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        orphans_df = checkpoint(
            find_orphans(totals_df, master, "product", derived=True)
        )
        merge_aggregates(orphans_df, table, key_cols, merge_exprs, load_id)

    return foreach_batch_idempotent(sales, table, "watch_orphans", merge_batch)
