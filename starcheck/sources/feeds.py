"""Strict CSV feed parsing: every data line is either loaded or rejected with a reason.

Files are UTF-8 with a header and LF or CRLF line endings. Fields may be double-quoted, with
embedded quotes escaped by doubling, and never span lines. Spark's CSV reader silently repairs
malformed quoting and invalid bytes, so lines are validated here instead, still inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from starcheck.functions.text import matches
from starcheck.sources.uploads import with_content

FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^",]*+),'
CHUNK_BYTES = 32 << 20
LINES_PER_BLOCK = 10_000
# This encoding maps bytes to characters one-to-one, so invalid bytes survive line splitting.
RAW_BYTES_ENCODING = "ISO-8859-1"


def parse_feed(
    files: DataFrame, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse each non-empty data line of `files` into a row, using a schema of strings and integers.

    Returns the schema's columns plus `source_file`, `reason` and `line`. The last two are null for
    valid lines. Otherwise `reason` is 'bad_encoding', 'bad_quoting', 'wrong_field_count' or
    'bad_number'. Empty fields become null, and whitespace is not trimmed.
    """
    feed_schema = StructType.fromDDL(schema)
    line, fields = col("line"), col("fields")
    terminated_line = concat(line, lit(","))
    split_fields = when(~line.contains('"'), split(line, ",")).when(
        matches(terminated_line, f"(?:{FIELD_AND_COMMA})*+"),
        regexp_extract_all(terminated_line, lit(FIELD_AND_COMMA)),
    )
    parsed = (
        _read_data_lines(files, chunk_bytes)
        .withColumn("fields", split_fields)
        .withColumns(
            {name: _unquote(get(fields, i)) for i, name in enumerate(feed_schema.names)}
        )
    )

    typed_cols = {field.name: _cast_column(field) for field in feed_schema}
    reason = (
        when(~is_valid_utf8(line), "bad_encoding")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) != len(feed_schema), "wrong_field_count")
    )
    for name, typed_col in typed_cols.items():
        reason = reason.when(col(name).isNotNull() & typed_col.isNull(), "bad_number")
    validated = parsed.withColumns({**typed_cols, "reason": reason})
    rejected_line = when(col("reason").isNotNull(), make_valid_utf8(line))
    return validated.select(
        *feed_schema.names, "source_file", "reason", rejected_line.alias("line")
    )


def _read_data_lines(files: DataFrame, chunk_bytes: int) -> DataFrame:
    lines = with_content(files, chunk_bytes).select(
        col("file_path").alias("source_file"),
        "start",
        posexplode(split(decode("content", RAW_BYTES_ENCODING), "\n")).alias(
            "line_no", "raw"
        ),
    )
    raw = col("raw")
    text = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    return (
        lines.filter(((col("start") > 0) | (col("line_no") > 0)) & ~raw.isin("", "\r"))
        # Repartition by blocks of lines so that a single large file is parsed in parallel.
        .repartition(
            "source_file", "start", floor(col("line_no") / LINES_PER_BLOCK)
        ).select(
            "source_file", encode(text, RAW_BYTES_ENCODING).cast("string").alias("line")
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _cast_column(field: StructField) -> Column:
    text = col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, IntegralType):
        return when(matches(text, "-?[0-9]++"), text.try_cast(field.dataType))
    raise ValueError(f"feed columns are texts or integers, not {field.simpleString()}")
