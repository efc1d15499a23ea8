"""Workbook loads and change request merges for manually maintained master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcheck.errors import LoadRejectedError
from starcheck.model import (
    PRODUCT_COLUMNS,
    PRODUCT_UPLOAD,
    MasterUpload,
    get_latest_requests,
)
from starcheck.operators.conform import (
    count_cast_statuses,
    checked_cast,
    conform_schema,
    add_load_date,
)
from starcheck.operators.joins import find_orphans
from starcheck.operators.loads import (
    ensure_table,
    full_refresh,
    patch_master,
    rebuild_table,
)
from starcheck.runtime import checkpoint
from starcheck.schemas import SHEET_ROW_KEY
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.uploads import list_uploads
from starcheck.sources.warehouse import Table, Warehouse
from starcheck.sources.workbooks import read_workbooks

PRODUCT_MASTER = PRODUCT_UPLOAD.table
REJECTED_REQUESTS = "rejected_master_requests"
WORKBOOK_ARCHIVE = "product_workbook_rows"
WORKBOOK_ARCHIVE_REJECTS = "product_workbook_rejects"
SHEET_NUMBERS = "product_sheet_numbers"
SHEET_CAST_COUNTS = "product_sheet_cast_counts"
NUMERIC_COLUMNS = {"pack_size": "bigint", "unit_price": "double"}


def rejected_workbooks_table(warehouse: Warehouse, upload: MasterUpload) -> Table:
    return warehouse.table(f"{upload.table}_rejects")


def load_master(
    warehouse: Warehouse,
    uploads: str,
    upload: MasterUpload,
    load_date: int | None = None,
) -> list[Step]:
    """Overwrite a master table with the workbook selected from each of its folders in `uploads`.

    Rejected workbooks are recorded with a reason in `<table>_rejects`, with no fallback to another
    file. If no rows remain, the existing table is kept and `LoadRejectedError` is raised.
    """
    with StepLog(warehouse, f"{upload.table}_upload", ["Read", "Replace"]) as log:
        sheets = upload.read_picks(warehouse.spark, uploads)
        rejected_count = rebuild_table(
            sheets.rejected, rejected_workbooks_table(warehouse, upload)
        )
        log.succeeded("Read", f"{rejected_count} workbooks rejected")

        master_df = conform_schema(sheets.rows, upload.columns)
        if load_date is not None:
            master_df = add_load_date(master_df, load_date)
        copy_step, *_ = full_refresh(master_df, warehouse.table(upload.table))
        log.succeeded("Replace", copy_step.message)
    return log.steps


def load_master_or_keep(
    warehouse: Warehouse,
    uploads: str,
    upload: MasterUpload,
    load_date: int | None = None,
) -> bool:
    """Run `load_master`, keeping existing rows on rejection. Return whether the load succeeded."""
    column_defs = [f"{name} string" for name in upload.columns]
    audit_column_defs = [] if load_date is None else ["create_date int"]
    try:
        load_master(warehouse, uploads, upload, load_date)
    except LoadRejectedError:
        ensure_table(
            warehouse.table(upload.table), ", ".join(column_defs + audit_column_defs)
        )
        return False
    return True


def archive_product_workbooks(warehouse: Warehouse, uploads: str) -> list[Step]:
    """Archive rows from all product workbook versions, and record workbooks that yield no rows."""
    with StepLog(warehouse, "workbook_archive", ["Store rows", "List rejects"]) as log:
        files = list_uploads(warehouse.spark, uploads, PRODUCT_UPLOAD.folder)
        sheets = read_workbooks(files, PRODUCT_UPLOAD.layout)
        archived_count = rebuild_table(sheets.rows, warehouse.table(WORKBOOK_ARCHIVE))
        log.succeeded("Store rows", f"{archived_count} rows")

        rejected_count = rebuild_table(
            sheets.rejected, warehouse.table(WORKBOOK_ARCHIVE_REJECTS)
        )
        log.succeeded("List rejects", f"{rejected_count} workbooks")
    return log.steps


def convert_sheet_numbers(warehouse: Warehouse, sheets: DataFrame) -> list[Step]:
    """Cast pack sizes and unit prices to numbers, and store the results and cast status counts."""
    table = warehouse.table(SHEET_NUMBERS)
    with StepLog(warehouse, "sheet_numbers", ["Convert", "Count"]) as log:
        cast_df = checked_cast(
            sheets.select(*SHEET_ROW_KEY, *NUMERIC_COLUMNS), NUMERIC_COLUMNS
        )
        log.succeeded("Convert", f"{rebuild_table(cast_df, table)} rows")

        counts = count_cast_statuses(table.read(), list(NUMERIC_COLUMNS))
        rebuild_table(counts, warehouse.table(SHEET_CAST_COUNTS))
        log.succeeded("Count", f"see {SHEET_CAST_COUNTS}")
    return log.steps


def add_missing_products(warehouse: Warehouse, requests: DataFrame) -> int:
    """Insert each missing product's latest request into the master. Return its new row count."""
    table = warehouse.table(PRODUCT_MASTER)
    patched = patch_master(table.read(), get_latest_requests(requests), "product")
    return rebuild_table(patched, table, table.live().partition_by)


def merge_master_requests(warehouse: Warehouse, requests: DataFrame) -> list[Step]:
    """Upsert each product's latest request into the master, replacing all rows for that product.

    Adds `action` ('inserted', 'replaced' or 'kept') and the `patch_id` of the applied request.
    Requests with a null product are quarantined in `rejected_master_requests`.
    """
    table = warehouse.table(PRODUCT_MASTER)
    with StepLog(warehouse, "master_requests", ["Set aside", "Merge"]) as log:
        invalid_df = requests.filter("product IS NULL").withColumn(
            "reason", lit("null_product")
        )
        rejected_count = rebuild_table(
            invalid_df.distinct(), warehouse.table(REJECTED_REQUESTS)
        )
        log.succeeded("Set aside", f"{rejected_count} requests")

        master = table.read().drop("action", "patch_id")
        latest_df = checkpoint(
            get_latest_requests(requests).select(*PRODUCT_COLUMNS, "patch_id")
        )
        existing_keys = master.select(
            "product", lit("replaced").alias("action")
        ).distinct()
        upserts = latest_df.join(existing_keys, "product", "left").fillna(
            {"action": "inserted"}
        )
        unchanged = find_orphans(master, latest_df, "product").withColumn(
            "action", lit("kept")
        )
        merged = unchanged.unionByName(upserts, allowMissingColumns=True)
        log.succeeded(
            "Merge", f"{rebuild_table(merged, table, table.live().partition_by)} rows"
        )
    return log.steps
