"""Ingest a live upload folder as a stream.

Spark's file source processes each path once and ignores names that start with '_' or '.'. Users do
upload such names, and also overwrite existing workbooks. This module therefore polls the folder and
copies each new file version to an inbox of Parquet files, which a stream can read and replay even
after the source file has changed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starcheck.operators.joins import find_orphans
from starcheck.runtime import checkpoint_and_count
from starcheck.schemas import INPUT_TABLES
from starcheck.sources.uploads import list_uploads, with_content
from starcheck.sources.warehouse import Warehouse
from starcheck.sources.workbooks import list_workbooks
from starcheck.streaming.micro_batches import read_landing_stream

UPLOADS = "upload_files"


class WorkbookInbox:
    """Warehouse landing area for workbook versions found under `subfolder` of `uploads`."""

    def __init__(self, warehouse: Warehouse, uploads: str, subfolder: str):
        self._spark = warehouse.spark
        self._files = warehouse.files
        self._uploads, self._below = uploads, subfolder
        self._waiting = f"{warehouse.root}/_inbox/waiting"
        self._landed = f"{warehouse.root}/_inbox/landed"
        self._files.make_folder(self._landed)

    def stream(self) -> DataFrame:
        return read_landing_stream(self._spark, self._landed, UPLOADS)

    def poll(self) -> int:
        """Atomically ingest files with a new (path, modification time) and return their count."""
        reader = self._spark.read.schema(INPUT_TABLES[UPLOADS])
        ingested_df = reader.parquet(self._landed, recursiveFileLookup=True)
        listing_df = list_workbooks(
            list_uploads(self._spark, self._uploads, self._below)
        )
        new_df, count = checkpoint_and_count(
            find_orphans(listing_df, ingested_df, ["file_path", "modified_at"])
        )
        if count:
            batch_id = uuid.uuid4().hex
            with_content(new_df).select(*ingested_df.columns).write.parquet(
                f"{self._waiting}/{batch_id}"
            )
            self._files.move(
                f"{self._waiting}/{batch_id}", f"{self._landed}/{batch_id}"
            )
        return count
