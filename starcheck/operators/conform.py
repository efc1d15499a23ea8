"""Conform manually maintained spreadsheet data to a fixed schema.

Columns may hold mixed-type cells or any primitive type; see `starcheck.functions.cells`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from starcheck.frames import aggregate_records
from starcheck.functions.cells import Cell
from starcheck.functions.keys import quoted

CONVERSIONS = {"bigint": Cell.as_bigint, "double": Cell.as_double}
CAST_STATUSES = ("blank", "ok", "failed")
CELL_KINDS = ("text", "int", "float", "nan", "null")


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast `columns` (default: all) to string. Blanks and NaN become null; other text is unchanged."""
    names = df.columns if columns is None else columns
    return df.withColumns({name: Cell.of(df, name).as_text() for name in names})


def conform_schema(
    df: DataFrame,
    columns: Sequence[str],
    extra: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select by name the `keep` columns unchanged, then `columns` and `extra` as nullable strings.

    Missing `extra` columns are filled with null. Any other missing column raises `ValueError`.
    """
    missing = [name for name in [*keep, *columns] if name not in df.columns]
    if missing:
        raise ValueError(f"expected columns are absent: {missing}; found {df.columns}")
    null_cols = {name: lit(None) for name in extra if name not in df.columns}
    present = [
        quoted(name) for name in [*keep, *columns, *extra] if name not in null_cols
    ]
    normalized = normalize_strings(
        df.select(*present).withColumns(null_cols), [*columns, *extra]
    )
    return normalized.select(*map(quoted, [*keep, *columns, *extra]))


def add_load_date(df: DataFrame, yymmdd: int | str) -> DataFrame:
    """Add the integer `create_date`. The caller supplies the date so that reruns are reproducible."""
    return df.withColumn("create_date", lit(int(yymmdd)).cast("int"))


def checked_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to 'bigint' or 'double' and record each outcome in `<column>_status`.

    The status is 'blank', 'ok' or 'failed', and the value is null unless it is 'ok'. Parsing is
    strict and accepts only plain digits: '1,000', '1e2' and a fractional pack size all fail.
    """
    columns = {}
    for name, data_type in types.items():
        if data_type not in CONVERSIONS:
            raise ValueError(
                f"cannot convert {name} to {data_type!r}; use {list(CONVERSIONS)}"
            )
        cell = Cell.of(df, name)
        columns[name] = value = CONVERSIONS[data_type](cell)
        columns[f"{name}_status"] = (
            when(cell.is_blank(), "blank")
            .when(value.isNotNull(), "ok")
            .otherwise("failed")
        )
    return df.withColumns(columns)


def count_cast_statuses(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `checked_cast` statuses per `by` group and column: `blank_cnt`, `ok_cnt`, `failed_cnt`."""
    statuses = {name: col(quoted(f"{name}_status")) for name in columns}
    return _count_labels(df, by, statuses, CAST_STATUSES, "cnt")


def profile_cell_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the cells of each type per `by` group and column.

    `mixed` flags columns on which schema inference can fail. A blank read as NaN counts as a
    float, so a column containing only strings and blanks can also be mixed.
    """
    cell_types = {name: Cell.of(df, name).kind() for name in columns}
    has_text = col("text_cells") > 0
    has_int = col("int_cells") > 0
    has_float = col("float_cells") + col("nan_cells") > 0
    is_mixed = (has_text & has_int) | (has_float & (has_text | has_int))
    return _count_labels(df, by, cell_types, CELL_KINDS, "cells").withColumn(
        "mixed", is_mixed
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `column_name`, `column_no`, `data_type`, `row_cnt` and `null_cnt` for each column."""
    records = [
        struct(
            lit(name).alias("column_name"),
            lit(column_no).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_cnt"),
            count_if(col(quoted(name)).isNull()).alias("null_cnt"),
        )
        for column_no, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return aggregate_records(df, records)


def _count_labels(
    df: DataFrame,
    by: Sequence[str],
    label_exprs: Mapping[str, Column],
    labels: Sequence[str],
    suffix: str,
) -> DataFrame:
    """Return one row per group and `column_name`, with a count column for each label."""
    records = [
        struct(
            lit(name).alias("column_name"),
            *[count_if(expr == label).alias(f"{label}_{suffix}") for label in labels],
        )
        for name, expr in label_exprs.items()
    ]
    return aggregate_records(df, records, by)
