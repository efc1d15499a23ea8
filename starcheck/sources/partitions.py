"""Encode partition values as directory names.

Simple values such as 20260101 are used as is. Others are hex-encoded with a tilde prefix, and null
has its own marker, so that null, the empty string and strings differing only in case remain
distinct on every file system. Values too long for a directory name are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    substr,
    unhex,
    when,
)

from starcheck.errors import GateFailed
from starcheck.functions.text import matches

PARTITION_COL = "_part"
NULL_PARTITION = "~null"
DIGEST_PREFIX = "~sha-"
MAX_UNHASHED_LENGTH = 100
MAX_PARTITIONS = 100_000


def partition_name(partition_by: str) -> Column:
    """Compute each row's partition name from the SQL expression `partition_by`."""
    value = expr(partition_by).cast("string")
    return (
        when(value.isNull(), NULL_PARTITION)
        .when(
            octet_length(value) > MAX_UNHASHED_LENGTH,
            _add_prefix(DIGEST_PREFIX, sha2(value, 256)),
        )
        .when(matches(value, "[0-9a-z_-]+"), value)
        .otherwise(_add_prefix("~", F.hex(value)))
    )


def partition_value(name: Column) -> Column:
    """Decode a partition name to its string value. Hashed names cannot be decoded."""
    decoded = unhex(substr(name, lit(2))).cast("string")
    return when(~name.startswith("~"), name).when(name != NULL_PARTITION, decoded)


def collect_per_partition(rows: DataFrame) -> list[Row]:
    """Collect a DataFrame that has one row per partition.

    Rejects loads above `MAX_PARTITIONS`, so corrupt data cannot cause a partition explosion.
    """
    collected = rows.limit(MAX_PARTITIONS + 1).collect()
    if len(collected) > MAX_PARTITIONS:
        raise GateFailed(
            "the load has too many partitions", {"allowed": MAX_PARTITIONS}
        )
    return collected


def _add_prefix(prefix: str, text: Column) -> Column:
    return concat(lit(prefix), text)
