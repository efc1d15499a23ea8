"""Pre-load checks for manually maintained master data: workbooks, legacy sheets and the master.

The workbook reports also accept an actual upload directory as `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starcheck.model import MANUFACTURER_UPLOAD, PRODUCT_COLUMNS, PRODUCT_UPLOAD
from starcheck.operators import conform, filters
from starcheck.operators.coverage import orphan_impact
from starcheck.operators.keys import diff_key_versions
from starcheck.schemas import SHEET_COLUMNS, SHEET_ROW_KEY
from starcheck.sources import workbooks
from starcheck.sources.tables import scan_table
from starcheck.sources.uploads import list_uploads


def search_master(
    spark: SparkSession, data_dir: str, product_like: str = "%vexil%"
) -> DataFrame:
    """Return the master rows whose product matches a case-insensitive SQL `LIKE` pattern."""
    master = scan_table(spark, data_dir, "stg_product_master")
    return filters.search_master(master, "product", product_like, ignore_case=True)


def list_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks in upload storage, excluding lock files, backups and unrelated files."""
    workbook_files = workbooks.list_workbooks(list_uploads(spark, data_dir))
    return workbook_files.select(
        "file_path", "folder", "file_name", "size_bytes", "modified_at"
    )


def workbook_pick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which workbook a load would select per master folder and whether it is the latest."""
    return workbooks.audit_picks(list_uploads(spark, data_dir, "masters"))


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown headers, missing headers and unreadable files for all product workbooks."""
    files = list_uploads(spark, data_dir, PRODUCT_UPLOAD.folder)
    return workbooks.check_headers(files, PRODUCT_UPLOAD.layout)


def master_upload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that loading the uploaded workbooks would add, drop or change."""
    uploaded = PRODUCT_UPLOAD.read_picks(spark, data_dir).rows
    master = scan_table(spark, data_dir, "stg_product_master")
    key, *attributes = PRODUCT_COLUMNS
    status = when(col("old_rows") == 0, "added").when(col("new_rows") == 0, "dropped")
    return diff_key_versions(master, uploaded, key, attributes).select(
        key,
        status.otherwise("changed").alias("status"),
        col("new_rows").alias("upload_rows"),
        col("old_rows").alias("master_rows"),
    )


def unknown_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturers with sales but no row in the uploaded master, largest amount first."""
    manufacturers = MANUFACTURER_UPLOAD.read_picks(spark, data_dir).rows
    sales = scan_table(spark, data_dir, "raw_market_sales")
    return orphan_impact(sales, manufacturers, "manufacturer", [], "filled_amt")


def conform_sheet_rows(
    spark: SparkSession, data_dir: str, load_date: int = 260505
) -> DataFrame:
    """Conform the legacy product sheets to the fixed string schema and add a yymmdd load date."""
    sheets = scan_table(spark, data_dir, "product_sheet_rows")
    layout = PRODUCT_UPLOAD.layout
    required_cols = list(layout.required.values())
    optional_cols = list(layout.optional.values())
    conformed = conform.conform_schema(
        sheets, required_cols, optional_cols, keep=SHEET_ROW_KEY
    )
    return conform.add_load_date(conformed, load_date)


def cell_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cell types per sheet and column, flagging mixed types that break schema inference."""
    sheets = scan_table(spark, data_dir, "product_sheet_rows")
    return conform.profile_cell_types(sheets, SHEET_COLUMNS, by=["sheet_id"])
