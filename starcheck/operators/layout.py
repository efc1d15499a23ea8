"""Balance the tasks of a join or partitioned write by expected output row count.

Spark's built-in rebalancing uses compressed size in bytes. It cannot anticipate join fan-out, and
it underestimates large numbers of identical rows because they compress so well.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from starcheck.frames import create_local_df
from starcheck.functions.keys import row_hash
from starcheck.functions.measures import total
from starcheck.runtime import freeze_plan, small_splits
from starcheck.sources.partitions import collect_per_partition

# Each task sorts its rows before joining or writing, so keep it small enough to avoid spilling.
LEAST_TASK_ROWS = 50_000
MOST_TASK_ROWS = 1_000_000
REPARTITION_ROWS_PER_TASK = 2_000_000
KEY_BUCKETS = 4096
TASK_COL = "_task"


class WeightedRangePartitioner(NamedTuple):
    """Map values to consecutive ranges sized by row count, and split the total evenly across tasks.

    Infrequent values share a task, while a hot value spans as many tasks as it needs.
    """

    stretches: DataFrame
    length: int
    tasks: int

    @classmethod
    def of(
        cls, spark: SparkSession, sizes: Iterable[Sequence], kind: str, task_rows: int
    ) -> WeightedRangePartitioner:
        ranges, total_rows = [], 0
        for value, size in sizes:
            ranges.append((value, total_rows, size))
            total_rows += size
        target_tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_rows / task_rows)
        )
        num_tasks = max(min(target_tasks, total_rows // LEAST_TASK_ROWS), 1)
        schema = f"_value {kind}, _start bigint, _size bigint"
        return cls(
            broadcast(create_local_df(spark, ranges, schema)),
            max(total_rows, 1),
            num_tasks,
        )

    def deal(self, rows: DataFrame, value: Column, number: Column) -> DataFrame:
        """Shuffle each row to one of the tasks assigned to its value, using `number` as the salt."""
        salted = rows.withColumn("_number", number)
        joined = salted.join(self.stretches, value.eqNullSafe(col("_value")), "left")
        task = self._task_at(pmod(xxhash64("_number"), col("_size")))
        return joined.select(*rows.columns, task.alias(TASK_COL)).repartitionById(
            self.tasks, TASK_COL
        )

    def supply(self, rows: DataFrame, value: Column) -> DataFrame:
        """Replicate each row to every task assigned to its value."""
        joined = rows.join(self.stretches, value.eqNullSafe(col("_value")))
        task = explode(sequence(self._task_at(lit(0)), self._task_at(col("_size") - 1)))
        return joined.select(*rows.columns, task.alias(TASK_COL)).repartitionById(
            self.tasks, TASK_COL
        )

    def _task_at(self, offset: Column) -> Column:
        position = col("_start") + offset
        return coalesce(position / self.length * self.tasks, lit(0)).cast("int")


class KeyPartitioning(NamedTuple):
    """An assignment of keys to tasks. Joins and groupings that include `TASK_COL` need no shuffle.

    `crowded` is true if a key has too many lookup rows to replicate to each of its tasks. `sides`
    is the number of tables the partitioning is sized for.
    """

    keys: list[str]
    line: WeightedRangePartitioner
    crowded: bool
    sides: int

    @classmethod
    def of(
        cls, keys: list[str], weights: DataFrame, task_rows: int, sides: int
    ) -> KeyPartitioning:
        """Build a partitioning from per-key row counts.

        `weights` has `hash` (the key's `xxhash64`), `rows` and `partners` (the lookup row count).
        """
        per_bucket = weights.groupBy(_bucket(col("hash"))).agg(
            total("rows"), total("partners")
        )
        non_empty = [bucket for bucket in sorted(per_bucket.collect()) if bucket[1]]
        sizes = [
            (bucket, row_count + lookup_count)
            for bucket, row_count, lookup_count in non_empty
        ]
        lookup_skewed = any(
            lookup_count > task_rows // 4 for *_, lookup_count in non_empty
        )
        return cls(
            keys,
            WeightedRangePartitioner.of(
                weights.sparkSession, sizes, "bigint", task_rows
            ),
            lookup_skewed,
            sides,
        )

    def deal(self, rows: DataFrame, colocate_by: Sequence[str] = ()) -> DataFrame:
        """Shuffle `rows` to their assigned tasks.

        If `colocate_by` is given, rows that match on the key and those columns share a task. Rows
        are sorted by key before the shuffle, because runs of equal keys compress much better.
        """
        with small_splits(
            rows.sparkSession,
            self.line.length // (self.sides * REPARTITION_ROWS_PER_TASK),
        ):
            sort_cols = dict.fromkeys([*self.keys, *rows.columns])
            ordered = freeze_plan(rows.sortWithinPartitions(*sort_cols))
        salt = row_hash(colocate_by) if colocate_by else monotonically_increasing_id()
        return self.line.deal(ordered, _bucket(xxhash64(*self.keys)), salt)

    def join(self, partitioned: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join `lookup` to rows already partitioned by `deal`, without reshuffling those rows."""
        replicated = self.line.supply(lookup, _bucket(xxhash64(*self.keys)))
        return partitioned.join(replicated.hint("merge"), [*self.keys, TASK_COL], how)


def repartition_balanced(rows: DataFrame, column: str, sizes: DataFrame) -> DataFrame:
    """Repartition `rows` into evenly sized tasks, each with few distinct values of `column`.

    `sizes` holds each value and the number of rows that will be written for it.
    """
    # `sizes` has one row per partition, and `collect_per_partition` limits how many are collected.
    data_type = rows.schema[column].dataType.simpleString()
    partitioner = WeightedRangePartitioner.of(
        rows.sparkSession, collect_per_partition(sizes), data_type, MOST_TASK_ROWS
    )
    if partitioner.tasks == 1:
        return rows.coalesce(1)

    # Duplicate rows differ only by position, so row IDs must be deterministic across task retries.
    ordered = (
        rows
        if _has_deterministic_order(rows)
        else rows.sortWithinPartitions(row_hash(rows.columns))
    )
    return partitioner.deal(ordered, col(column), monotonically_increasing_id()).drop(
        TASK_COL
    )


def _bucket(key_hash: Column) -> Column:
    return pmod(key_hash, lit(KEY_BUCKETS))


def _has_deterministic_order(rows: DataFrame) -> bool:
    """Return whether `rows` comes directly from a file scan, whose order is stable across retries."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and len(rows._jdf.inputFiles()) > 0
