"""Validation of supplied names, such as arguments or headers, against the expected names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    concat,
    inline,
    lit,
    struct,
    transform,
    when,
)


def check_name_contract(
    df: DataFrame,
    keep: Sequence[str],
    supplied: Column,
    required: Column,
    optional: Column,
    unusable: Column | None = None,
) -> DataFrame:
    """Return one row per contract violation, with the `keep` columns, `name` and `problem`.

    `supplied`, `required` and `optional` are arrays of names, compared exactly. A name is 'unknown'
    if it is supplied but not expected, and 'missing' if it is required but not supplied. A non-null
    `unusable` value is reported as the row's only problem, with a null `name`.
    """

    def build_violations(names: Column, problem: Column) -> Column:
        problem = problem.alias("problem")
        return transform(names, lambda name: struct(name.alias("name"), problem))

    violations = concat(
        build_violations(
            array_except(supplied, concat(required, optional)), lit("unknown")
        ),
        build_violations(array_except(required, supplied), lit("missing")),
    )
    if unusable is not None:
        null_name = array(lit(None).cast("string"))
        violations = when(
            unusable.isNotNull(), build_violations(null_name, unusable)
        ).otherwise(violations)
    return df.select(*keep, inline(violations))
