"""Column expressions shared by the text operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    decode,
    encode,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    substring,
    transform,
    when,
)

from starcheck.frames import unique_column_name
from starcheck.functions.keys import quoted

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def sanitized_text_column(name: str) -> Column:
    return sanitize_text(col(quoted(name)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = unique_column_name("_record", df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (e.g. running sums) of an array with associative `combine`.

    The stride doubles at each step. Appending to an array in a fold would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan_array(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(steps, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan_array)


def running_sums(values: Column) -> Column:
    return scan(values, lambda acc, x: acc + x)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each (start, end) span, in 0-based code points, end exclusive.

    Slicing is done in fixed-width UTF-32 to avoid scanning from the start to find each offset.
    """

    def slice_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: slice_span(utf32, s)),
    )
