"""Helpers for monthly periods, formatted as yyyyMM01 in the market data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, when

from starcheck.functions.text import matches

MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])01"


def is_month(datekey: Column) -> Column:
    return matches(datekey, MONTH_PATTERN)


def month_index(datekey: Column) -> Column:
    """Return an index that increases by 1 per month, or null if `datekey` is not a valid month."""
    year = substring(datekey, 1, 4).try_cast("int")
    month = substring(datekey, 5, 2).try_cast("int")
    return when(is_month(datekey), year * 12 + month - 1)


def month_index_from_date(date_col: Column) -> Column:
    """Return the `month_index` of a date or timestamp."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
