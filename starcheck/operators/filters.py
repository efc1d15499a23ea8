"""Filter a table to the rows under investigation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcheck.functions.text import ascii_lower


def filter_slice(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    like: Mapping[str, str] | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the rows that match all `equals` values and all SQL `like` patterns.

    `ignore_case` applies to ASCII letters only and prevents Parquet pushdown of the patterns.
    """
    for name, value in (equals or {}).items():
        df = df.filter(col(name) == value)
    for name, pattern in (like or {}).items():
        operands = col(name), lit(pattern)
        df = df.filter(
            F.like(*map(ascii_lower, operands)) if ignore_case else F.like(*operands)
        )
    return df


def search_master(
    master: DataFrame, column: str, pattern: str, ignore_case: bool = False
) -> DataFrame:
    """Return the master rows whose `column` matches a SQL `like` pattern, sorted by that column."""
    return filter_slice(
        master, like={column: pattern}, ignore_case=ignore_case
    ).orderBy(column)
