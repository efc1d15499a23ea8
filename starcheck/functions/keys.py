"""Helpers for column names and business keys. A key may be a single column or composite."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, xxhash64

Key = str | Sequence[str]


def quoted(name: str) -> str:
    """Quote a column name for `F.col` or SQL. Spreadsheet headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def is_non_null_key(key: Key) -> Column:
    """Return true if all key columns are non-null. Keys containing nulls never match in a join."""
    return reduce(operator.and_, [col(name).isNotNull() for name in key_columns(key)])


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike `xxhash64`, distinguishes ('a', null) from (null, 'a')."""
    return xxhash64(lit(seed), *columns, *[col(name).isNull() for name in columns])
