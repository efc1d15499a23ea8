"""String expressions for matching and normalizing names and paths."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    pandas_udf,
    substring,
    substring_index,
    translate,
)


def matches(text: Column, pattern: str) -> Column:
    """Return true if the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nfkc(text: Column) -> Column:
    """Normalize to NFKC. Spark has no built-in, so this uses a UDF: apply it to distinct values."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return normalize(text)


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: apply NFKC, lowercase ASCII letters and remove whitespace."""
    return translate(ascii_lower(nfkc(name)), " \t\n\r", "")


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return substring(path, 1, length(path) - length(file_name(path)) - 1)
