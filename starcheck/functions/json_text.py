"""Strict parsing of JSON settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    schema_of_variant,
    try_element_at,
    when,
)

from starcheck.functions.text import matches

# Matches text whose strings are all double-quoted and free of unescaped control characters.
STRICT_STRINGS_PATTERN = r"""(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+"""


def object_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON object, or null if `text` is not a valid JSON object.

    Spark's parser accepts single quotes and ignores trailing content. The services that consume
    these settings do neither, so the text must also parse as exactly one element of an array.
    """
    parses_alone = json_array_length(concat(lit("["), text, lit("]"))) == 1
    parses_with_sentinel = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(
        matches(text, STRICT_STRINGS_PATTERN) & parses_alone & parses_with_sentinel,
        json_object_keys(text),
    )


def get_last_member(text: Column, key: Column) -> Column:
    """Return the value of `key` in a JSON object as JSON text, using the last of duplicate keys.

    String values return null because, once unquoted, they are indistinguishable from raw JSON.
    """

    def get_last_value(value_type: str) -> Column:
        members = map_entries(from_json(text, f"map<string, {value_type}>"))
        return try_element_at(F.filter(members, lambda m: m["key"] == key), lit(-1))[
            "value"
        ]

    return when(
        json_type(get_last_value("variant")) != "STRING", get_last_value("string")
    )


def json_type(value: Column) -> Column:
    """Return a variant's type, e.g. 'STRING' or 'BIGINT'. JSON null and SQL NULL give 'VOID'."""
    return coalesce(schema_of_variant(value), lit("VOID"))
