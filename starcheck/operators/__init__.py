"""Generic table operators that take DataFrames and column names and assume no specific schema."""
