"""Upload storage, backed by a filesystem folder or an `upload_files` table of binary content.

Both are exposed as a file listing with `file_path`, `modified_at` and `size_bytes`. Filter the
listing first, then call `with_content` to read the files.
"""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, least, length, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcheck.frames import create_local_df, union_all
from starcheck.runtime import checkpoint
from starcheck.sources import folder_io
from starcheck.sources.filesystem import FileSystem
from starcheck.sources.tables import has_table, scan_table

cloudpickle.register_pickle_by_value(folder_io)

FILE_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)
FILE_CHUNK_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, start bigint, content binary"
)


def is_under_folder(folder: str) -> Column:
    """Return whether `file_path` is under `folder` at any depth, matching whole path segments."""
    return col("file_path").startswith(
        f"{folder.strip('/')}/" if folder.strip("/") else ""
    )


def list_uploads(
    spark: SparkSession, location: str | None, subfolder: str = ""
) -> DataFrame:
    """List the uploads at `location`, optionally limited to `subfolder`. Paths are relative."""
    if location is None or has_table(spark, location, "upload_files"):
        files_df = scan_table(spark, location, "upload_files").where(
            is_under_folder(subfolder)
        )
        return files_df.withColumn("size_bytes", length("content").cast("bigint"))
    if not FileSystem(spark, location).exists(location):
        raise FileNotFoundError(location)
    return _list_folder(spark, location, subfolder.strip("/"))


def with_content(files: DataFrame, chunk_bytes: int | None = None) -> DataFrame:
    """Return `file_path`, `modified_at`, `start` and `content` for the listed files.

    If `chunk_bytes` is set, large text files on a filesystem are split into line-aligned chunks
    that are read in parallel. The first chunk of each file has `start` 0.
    """
    if "content" in files.columns:
        return files.select(
            "file_path", "modified_at", lit(0).alias("start"), "content"
        )
    size = greatest("size_bytes", lit(1))
    step = lit(chunk_bytes) if chunk_bytes else size
    chunks_df = (
        files.withColumn("start", explode(sequence(lit(0), size - 1, step)))
        .withColumn("end", least(col("start") + step, "size_bytes"))
        .repartition(task_slots(files.sparkSession), "file_path", "start")
    )
    return map_files(chunks_df, folder_io.read_pieces, FILE_CHUNK_SCHEMA)


def map_files(files: DataFrame, func, schema: str, **kwargs) -> DataFrame:
    """Apply `func` with `mapInArrow`, passing it the output `schema` as an Arrow schema."""
    struct = StructType.fromDDL(schema)
    return files.mapInArrow(
        partial(func, schema=to_arrow_schema(struct), **kwargs), struct
    )


def task_slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _list_folder(spark: SparkSession, location: str, subfolder: str) -> DataFrame:
    """List a filesystem folder breadth-first on the executors.

    Spark's built-in file sources skip empty files and names starting with '_' or '.'. Users do
    upload such files, and omitting them would make a load select or report the wrong files.
    """
    root = (
        location if re.match(r"\w+:/", location) else Path(location).absolute().as_uri()
    )
    folders_df = create_local_df(spark, [(subfolder,)], "file_path string")
    file_dfs = []
    while not folders_df.isEmpty():
        repartitioned_df = folders_df.repartition(task_slots(spark), "file_path")
        entries_df = checkpoint(
            map_files(
                repartitioned_df, folder_io.list_entries, FILE_ENTRY_SCHEMA, root=root
            )
        )
        file_dfs.append(entries_df.where(~col("is_folder")))
        folders_df = entries_df.where("is_folder").select("file_path")
    return union_all(file_dfs).drop("is_folder").withColumn("root", lit(root))
