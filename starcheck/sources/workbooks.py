"""Find uploaded workbooks and read them into string columns using a declared layout.

Workbooks are not splittable, so reads are parallelized per file. Python only decodes the cells;
header matching, file validation and column mapping are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    when,
)

from starcheck.functions.text import file_name, parent_folder
from starcheck.operators.names import check_name_contract
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint, estimated_bytes
from starcheck.sources import xlsx
from starcheck.sources.uploads import map_files, task_slots, with_content

cloudpickle.register_pickle_by_value(xlsx)

SHEET_PART_SCHEMA = (
    "source_file string, modified_at timestamp_ntz, error string, header array<string>,"
    " part_no int, rows array<struct<row_no: int, cells: array<string>>>"
)
SPLIT_BYTES = 128 << 20


@dataclass(frozen=True)
class WorkbookLayout:
    """The required and optional headers of a workbook type, mapped to output column names."""

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)


class WorkbookReadResult(NamedTuple):
    """Parsed rows and per-file validation results.

    Both DataFrames have `source_file` and `modified_at`. `rows` adds `row_no` and the layout's
    columns. `files` has one row per workbook, with `reason` and `detail` set if it was rejected.
    """

    rows: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.filter("reason IS NOT NULL").select(
            "source_file", "reason", "detail"
        )


def is_workbook(name: Column) -> Column:
    """Match names ending in '.xlsx' (case-sensitive), excluding Excel's '~$' lock files."""
    return name.endswith(".xlsx") & ~name.startswith("~$")


def list_workbooks(files: DataFrame) -> DataFrame:
    """Filter a file listing to workbooks and add `folder` and `file_name`."""
    return _with_path_columns(files).filter(is_workbook(col("file_name")))


def pick_workbook(files: DataFrame) -> DataFrame:
    """Select the first workbook by name in each folder, regardless of listing order.

    File names change every month, so loads are not configured with a fixed name.
    """
    workbooks_df = list_workbooks(files)
    first_paths_df = workbooks_df.groupBy("folder").agg(
        F.min("file_path").alias("file_path")
    )
    return lookup_join(workbooks_df, first_paths_df, "file_path", "left_semi")


def audit_picks(files: DataFrame) -> DataFrame:
    """Return `eligible_files`, `picked_file`, `newest_file` and `stale` for each folder.

    `stale` is true if the picked file is not the newest.
    """
    name = col("file_name")
    is_eligible = is_workbook(name)
    newest_file = F.min(when(is_eligible, newest_first_sort_key(name)))
    return (
        _with_path_columns(files)
        .groupBy("folder")
        .agg(
            count_if(is_eligible).alias("eligible_files"),
            F.min(when(is_eligible, name)).alias("picked_file"),
            newest_file["name"].alias("newest_file"),
        )
        .withColumn("stale", ~col("picked_file").eqNullSafe(col("newest_file")))
    )


def newest_first_sort_key(name: Column) -> Column:
    """Return a sort key that orders by `modified_at` descending, then by `name` ascending."""
    age = lit("1970-01-01").cast("timestamp_ntz") - col("modified_at")
    return struct(age.alias("age"), name.alias("name"))


def read_workbooks(files: DataFrame, layout: WorkbookLayout) -> WorkbookReadResult:
    """Read the first sheet of every workbook in a listing, decoding each file once.

    Headers in row 1 are matched exactly, in any order; for duplicate headers the leftmost is used.
    A file that is unreadable or missing a required header is rejected entirely. Rows whose
    required cells are all blank are skipped.
    """
    parts_df = checkpoint(_decode(files))
    missing_headers = array_except(_header_array(layout.required), "header")
    is_unreadable = col("error").isNotNull()
    is_incomplete = size(missing_headers) > 0
    file_status_df = parts_df.filter("part_no = 0").select(
        "source_file",
        "modified_at",
        when(is_unreadable, "unreadable")
        .when(is_incomplete, "missing_header")
        .alias("reason"),
        coalesce("error", when(is_incomplete, array_join(missing_headers, ", "))).alias(
            "detail"
        ),
    )

    columns = {**layout.required, **layout.optional}
    positions = array(
        *[array_position("header", name).cast("int") - 1 for name in columns]
    )
    cell_cols = [
        get("cells", col("positions")[i]).alias(column)
        for i, column in enumerate(columns.values())
    ]
    rows_df = (
        parts_df.filter(~is_unreadable & ~is_incomplete)
        .withColumn("positions", positions)
        .select("source_file", "modified_at", "positions", inline("rows"))
        .select("source_file", "modified_at", "row_no", *cell_cols)
        .filter(coalesce(*layout.required.values()).isNotNull())
    )
    return WorkbookReadResult(rows_df, file_status_df)


def check_headers(files: DataFrame, layout: WorkbookLayout) -> DataFrame:
    """Return (source_file, header, problem) for each 'unknown', 'missing' or 'unreadable' issue."""
    return check_name_contract(
        _decode(files).filter("part_no = 0"),
        keep=["source_file"],
        supplied=array_compact("header"),
        required=_header_array(layout.required),
        optional=_header_array(layout.optional),
        unusable=when(col("error").isNotNull(), "unreadable"),
    ).withColumnRenamed("name", "header")


def _decode(files: DataFrame) -> DataFrame:
    workbooks_df = with_content(list_workbooks(files))
    parallelism = task_slots(files.sparkSession)
    if (
        "content" in files.columns
        and estimated_bytes(workbooks_df) < parallelism * SPLIT_BYTES
    ):
        # Decoding costs far more per byte than scanning, so repartition a table with few splits.
        workbooks_df = workbooks_df.repartition(parallelism, "file_path")
    input_df = workbooks_df.select(
        col("file_path").alias("source_file"), "modified_at", "content"
    )
    return map_files(input_df, xlsx.decode_sheets, SHEET_PART_SCHEMA)


def _with_path_columns(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return files.withColumns(
        {"folder": parent_folder(path), "file_name": file_name(path)}
    )


def _header_array(headers: Mapping[str, str]) -> Column:
    return lit(list(headers)).cast("array<string>")
