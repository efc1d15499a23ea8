"""Readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcheck.errors import NoSuchTable
from starcheck.schemas import INPUT_TABLES
from starcheck.sources.filesystem import FileSystem


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystem(spark, data_dir).exists(table_path(data_dir, name))


def scan_table(
    spark: SparkSession,
    data_dir: str | None,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory), optionally selecting `columns`.

    If `data_dir` is None, `name` refers to a table or view in the session catalog.
    """
    if data_dir is None:
        if not spark.catalog.tableExists(name):
            raise NoSuchTable(f"no table named {name!r}")
        df = spark.table(name)
    else:
        reader = (
            spark.read.schema(INPUT_TABLES[name])
            if name in INPUT_TABLES
            else spark.read
        )
        df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_tables(
    spark: SparkSession, data_dir: str | None, *names: str
) -> list[DataFrame]:
    return [scan_table(spark, data_dir, name) for name in names]
