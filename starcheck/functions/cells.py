"""Column expressions for spreadsheet cells, whose type can vary by row.

Readers return a mixed-type column as struct<text_value, int_value, float_value>, whose value is
its first non-null field, and a single-type column as a plain Spark type. `Cell` handles both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    initcap,
    isnan,
    lit,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
)

from starcheck.functions.keys import quoted
from starcheck.functions.text import matches

INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def format_float(number: Column) -> Column:
    """Format `number` as the shortest decimal that round-trips, e.g. 12.0 or 4400123456789.0.

    A plain cast uses scientific notation from 1e7 up, which corrupts barcodes stored as numbers.
    """
    padded = number.try_cast("decimal(38, 21)").cast("string")
    in_decimal_range = (F.abs(number) >= 1e-4) & (F.abs(number) < 1e16)
    trimmed = regexp_replace(padded, r"(\.[0-9]+?)0*$", "$1")
    fallback = replace(number.cast("string"), lit("Infinity"), lit("inf"))
    return when(in_decimal_range, trimmed).otherwise(fallback)


@dataclass(frozen=True)
class Cell:
    """A cell's text, integer and float fields. The first non-null field is its value."""

    text: Column
    integer: Column
    number: Column

    @classmethod
    def of(cls, df: DataFrame, col_name: str) -> Cell:
        value = col(quoted(col_name))
        data_type = df.schema[col_name].dataType
        if isinstance(data_type, StructType):
            return cls(value["text_value"], value["int_value"], value["float_value"])
        text = integer = number = lit(None)
        if isinstance(data_type, IntegralType):
            integer = value
        elif isinstance(data_type, DoubleType):
            number = value
        elif isinstance(data_type, FloatType):
            # Casting directly to double would turn 0.1 into 0.10000000149011612.
            number = value.cast("string")
        elif isinstance(data_type, BooleanType):
            text = initcap(value.cast("string"))
        else:
            text = value
        return cls(text.cast("string"), integer.cast("bigint"), number.cast("double"))

    def kind(self) -> Column:
        """Return the cell type: 'text', 'int', 'float', 'nan' or 'null'."""
        float_kind = when(isnan(self.number), "nan").when(
            self.number.isNotNull(), "float"
        )
        return self._by_type(lit("text"), lit("int"), float_kind.otherwise("null"))

    def is_blank(self) -> Column:
        """Return true for null, NaN, or a string that is empty or contains only spaces."""
        is_null_or_nan = self.number.isNull() | isnan(self.number)
        return self._by_type(trim(self.text) == "", lit(False), is_null_or_nan)

    def as_text(self) -> Column:
        """Return the value as a string. NaN marks a blank cell, so it becomes null, not 'nan'."""
        float_text = when(~isnan(self.number), format_float(self.number))
        return coalesce(self.text, self.integer.cast("string"), float_text)

    def as_bigint(self) -> Column:
        """Return the value as a bigint, or null unless it is an integer that fits in 64 bits."""
        fits_bigint = (
            (self.number % 1 == 0)
            & (self.number >= -(2.0**63))
            & (self.number < 2.0**63)
        )
        from_float = when(fits_bigint, self.number.try_cast("bigint"))
        return self._by_type(
            self._parse(INTEGER_PATTERN, "bigint"), self.integer, from_float
        )

    def as_double(self) -> Column:
        """Return the value as a double, or null unless it is a finite number."""
        parsed = self._parse(DECIMAL_PATTERN, "double")
        value = self._by_type(parsed, self.integer.cast("double"), self.number)
        return when(F.abs(value) < float("inf"), value)

    def _parse(self, pattern: str, data_type: str) -> Column:
        trimmed = trim(self.text)
        return when(matches(trimmed, pattern), trimmed.try_cast(data_type))

    def _by_type(
        self, if_text: Column, if_integer: Column, otherwise: Column
    ) -> Column:
        return (
            when(self.text.isNotNull(), if_text)
            .when(self.integer.isNotNull(), if_integer)
            .otherwise(otherwise)
        )
