"""Ingestion of market sales feed files into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_diff

from starcheck import schemas
from starcheck.errors import GateFailed
from starcheck.frames import union_all
from starcheck.model import MARKET_FEED_FOLDER
from starcheck.operators.joins import find_orphans
from starcheck.operators.loads import (
    TRUNCATE_LOAD_ID,
    append_load,
    ensure_table,
    truncate_tables,
)
from starcheck.operators.ranking import cumulative_sum_by_impact
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint, checkpoint_and_count
from starcheck.sources.feeds import parse_feed
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.uploads import list_uploads
from starcheck.sources.warehouse import Warehouse

RAW_SALES = "raw_market_sales"
RAW_SALES_SCHEMA = f"{schemas.INPUT_TABLES[RAW_SALES]}, source_file string"
HELD_SALES = "held_sales"
CLEARED_DELIVERIES = "cleared_deliveries"
FEED_QUARANTINE = "market_feed_quarantine"
FEED_QUARANTINE_SCHEMA = "source_file string, line string, reason string"
FEED_LEDGER = "market_feed_files"
FEED_LEDGER_SCHEMA = (
    "source_file string, good_lines bigint, bad_lines bigint, failed_conversions bigint"
)


def load_market_feed(warehouse: Warehouse, uploads: str) -> list[Step]:
    """Append valid lines from each new '.csv' file to the raw table, and quarantine invalid ones.

    A file counts as loaded once it is recorded with its line counts in `market_feed_files`, which
    is written last. A run interrupted before then is retried under the same load ID and replaces
    its earlier appends, so every file is ingested exactly once. Each file is one delivery, with its
    modification time as `received_at` and an ID higher than all earlier deliveries. Truncating the
    raw table causes all files to be ingested again.
    """
    raw_table = ensure_table(warehouse.table(RAW_SALES), RAW_SALES_SCHEMA)
    quarantine = ensure_table(warehouse.table(FEED_QUARANTINE), FEED_QUARANTINE_SCHEMA)
    ledger = ensure_table(warehouse.table(FEED_LEDGER), FEED_LEDGER_SCHEMA)
    if ledger.live().folders and raw_table.live().load_id == TRUNCATE_LOAD_ID:
        reset_feed_ledger(warehouse)
    load_id = _pending_load_id(warehouse)
    is_valid = col("reason").isNull()

    with StepLog(
        warehouse, "market_feed", ["Parse", "Append", "Quarantine", "Record"]
    ) as log:
        files = list_uploads(warehouse.spark, uploads, MARKET_FEED_FOLDER)
        csv_files = files.filter(col("file_path").endswith(".csv"))
        loaded_files = ledger.read().select(col("source_file").alias("file_path"))
        new_files = find_orphans(csv_files, loaded_files, "file_path")
        lines, line_count = checkpoint_and_count(parse_feed(new_files, schemas.SALE))
        log.succeeded("Parse", f"{line_count} lines")
        if line_count == 0:
            log.skip_rest("nothing new was delivered")
            return log.steps

        sales = lookup_join(
            lines.filter(is_valid),
            _assign_delivery_ids(warehouse, new_files),
            "source_file",
        )
        log.succeeded("Append", f"{append_load(sales, raw_table, load_id)} rows")
        log.succeeded(
            "Quarantine",
            f"{append_load(lines.filter(~is_valid), quarantine, load_id)} lines",
        )

        counts = lines.groupBy("source_file").agg(
            count_if(is_valid).alias("good_lines"),
            count_if(~is_valid).alias("bad_lines"),
            count_if(col("reason") == "bad_number").alias("failed_conversions"),
        )
        log.succeeded("Record", f"{append_load(counts, ledger)} files")
    return log.steps


def reset_feed_ledger(warehouse: Warehouse) -> None:
    """Reset feed state so the next load reingests all files. Use when the raw rows are lost."""
    for name in (HELD_SALES, CLEARED_DELIVERIES, FEED_QUARANTINE, FEED_LEDGER):
        if warehouse.table(name).exists():
            truncate_tables(warehouse, name)


def require_finished_feed(warehouse: Warehouse) -> None:
    """Block raw table rewrites until an interrupted load has been rerun to replace its appends."""
    load_id = _pending_load_id(warehouse)
    pending_count = sum(
        folder.load_id == load_id
        for folder in warehouse.table(RAW_SALES).live().folders
    )
    if pending_count:
        raise GateFailed(
            "a stopped feed load must be run again first", {"folders": pending_count}
        )


def _pending_load_id(warehouse: Warehouse) -> str:
    return f"feed-{warehouse.table(FEED_LEDGER).version_number()}"


def _assign_delivery_ids(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Number new files in arrival order, returning `source_file`, `delivery_id`, `received_at`."""
    tables = map(warehouse.table, (RAW_SALES, HELD_SALES, CLEARED_DELIVERIES))
    used_ids = union_all(
        table.read().select("delivery_id") for table in tables if table.exists()
    )
    max_id = used_ids.agg(F.max("delivery_id")).first()[0] or 0
    sort_key = timestamp_diff(
        "SECOND", "modified_at", lit("2000-01-01").cast("timestamp_ntz")
    )
    files_to_rank = files.select(
        "file_path", "modified_at", sort_key.alias("earliness")
    )
    return checkpoint(
        cumulative_sum_by_impact(files_to_rank, "earliness", ["file_path"]).select(
            col("file_path").alias("source_file"),
            (max_id + col("place")).alias("delivery_id"),
            col("modified_at").alias("received_at"),
        )
    )
