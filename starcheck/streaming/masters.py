"""Streaming jobs that maintain the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcheck.functions.text import parent_folder
from starcheck.model import PRODUCT_UPLOAD, get_latest_requests
from starcheck.operators.loads import (
    append_load,
    estimate_bucket_count,
    hash_partition_expr,
    ensure_table,
    rebuild_table,
    upsert,
)
from starcheck.operators.skew import lookup_join
from starcheck.plans.masters import PRODUCT_MASTER
from starcheck.runtime import checkpoint
from starcheck.sources.uploads import is_under_folder
from starcheck.sources.warehouse import Warehouse
from starcheck.sources.workbooks import newest_first_sort_key, read_workbooks
from starcheck.streaming.micro_batches import Stream, foreach_batch_idempotent

UPLOADED_PRODUCTS = "stg_product_upload"
CURRENT_WORKBOOKS = "stg_product_upload_files"
REJECTED_WORKBOOKS = "stg_product_upload_rejects"


def apply_master_requests(warehouse: Warehouse, requests: DataFrame) -> Stream:
    """Upsert incoming change requests into the product master, recording each `patch_id`.

    The streaming state holds the latest request per product, so a late or redelivered request never
    overwrites a newer one. A large master is hash-partitioned by product at startup, so that each
    batch rewrites only the affected buckets.
    """
    table = warehouse.table(PRODUCT_MASTER)
    master_df = table.read()
    current_partition_expr = table.live().partition_by
    partition_expr = current_partition_expr or hash_partition_expr(
        "product", estimate_bucket_count(master_df)
    )
    if "patch_id" not in master_df.columns:
        rebuild_table(
            master_df.withColumn("patch_id", lit(None).cast("bigint")),
            table,
            partition_expr,
        )
    elif partition_expr != current_partition_expr:
        rebuild_table(master_df, table, partition_expr)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        upsert(checkpoint(batch_df), table, "product", load_id)

    return foreach_batch_idempotent(
        get_latest_requests(requests), table, "apply_master_requests", upsert_batch
    )


def load_product_workbooks(
    warehouse: Warehouse, files: DataFrame, buckets: int = 64
) -> Stream:
    """Maintain the rows of each folder's latest valid product workbook in `stg_product_upload`.

    The current file is tracked in a separate table because it may have no rows. Invalid or older
    uploads never replace existing data; invalid ones are logged in `stg_product_upload_rejects`.
    """
    partition_expr = hash_partition_expr("folder", buckets)
    columns_ddl = ", ".join(
        f"{name} string" for name in PRODUCT_UPLOAD.layout.required.values()
    )
    staging_table = ensure_table(
        warehouse.table(UPLOADED_PRODUCTS),
        f"folder string, source_file string, row_no int, {columns_ddl}",
        partition_expr,
    )
    current_files_table = ensure_table(
        warehouse.table(CURRENT_WORKBOOKS),
        "folder string, source_file string, modified_at timestamp_ntz",
        partition_expr,
    )
    rejects_table = ensure_table(
        warehouse.table(REJECTED_WORKBOOKS),
        "source_file string, reason string, detail string",
    )
    join_keys = ["source_file", "modified_at"]

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        result = read_workbooks(batch_df, PRODUCT_UPLOAD.layout)
        append_load(result.rejected, rejects_table, load_id)

        folder = parent_folder(col("source_file")).alias("folder")
        valid_files_df = result.files.filter("reason IS NULL").select(
            folder, *join_keys
        )
        latest_df = checkpoint(
            current_files_table.read(
                partitions=current_files_table.partitions_of(valid_files_df)
            )
            .unionByName(valid_files_df)
            .groupBy("folder")
            .agg(
                F.min(newest_first_sort_key(col("source_file")))["name"].alias(
                    "source_file"
                ),
                F.max("modified_at").alias("modified_at"),
            )
            .join(valid_files_df, join_keys, "left_semi")
        )
        upsert(latest_df, current_files_table, "folder")
        upsert(
            lookup_join(result.rows, latest_df, join_keys),
            staging_table,
            "folder",
            load_id,
            latest_df,
        )

    product_files_df = files.filter(is_under_folder(PRODUCT_UPLOAD.folder))
    return foreach_batch_idempotent(
        product_files_df, staging_table, "load_product_workbooks", load_batch
    )
