"""Spark session setup, checkpointing to shared storage and DataFrame size estimation."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DatetimeType,
    NumericType,
    StructType,
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# Typical ratio of in-memory to on-disk size. Spark's broadcast threshold is in on-disk bytes.
PARQUET_EXPANSION = 8
UNKNOWN_SIZE = 2**63 - 1
FIXED_WIDTH_TYPES = NumericType | BooleanType | DatetimeType
MIN_TASK_BYTES = 1 << 20
# Spark's default 128 MB split decompresses to more than a task can sort in memory.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
}
_SPLIT_SETTINGS_LOCK = threading.RLock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Resource sizing is left to `spark-submit` or `settings`."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starcheck").config(map=options).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starcheck-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/starcheck-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_folder(spark)
    checkpointed = df.checkpoint()
    if estimated_bytes(checkpointed) <= UNKNOWN_SIZE:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop, the
    # digit count would double on each iteration until planning stalls, so drop the estimate.
    return freeze_plan(checkpointed)


def freeze_plan(df: DataFrame) -> DataFrame:
    """Pin the physical plan of `df` so later config changes and transformations cannot alter it."""
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, df._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def small_splits(spark: SparkSession, least: int = 1) -> Iterator[None]:
    """Cap the split size of scans planned in this context at `SMALL_SPLIT_SETTINGS`.

    `least` is the target minimum number of splits. Set it when the row count is known, since file
    size is a poor guide for highly compressed data. The session config is restored on exit.
    """
    min_partitions_key = "spark.sql.files.minPartitionNum"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _SPLIT_SETTINGS_LOCK:
        overrides = {
            key: min(parse_bytes(spark.conf.get(key)), max_bytes)
            for key, max_bytes in SMALL_SPLIT_SETTINGS.items()
        }
        if least > int(
            spark.conf.get(min_partitions_key, None)
            or spark.sparkContext.defaultParallelism
        ):
            overrides[min_partitions_key] = least
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, count("*").alias("rows")))
    return checkpointed, observation.get["rows"]


def checkpoint_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and measure its size in bytes in the same pass.

    Small results are coalesced into few partitions, regardless of upstream parallelism. Upstream
    shuffle files are released explicitly, as Spark would keep them until garbage collection.
    """
    observation = Observation()
    observed = df.observe(observation, _total_bytes(df))
    checkpointed = checkpoint(observed)
    size_bytes = observation.get["bytes"]
    observed._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed.coalesce(1 + size_bytes // MIN_TASK_BYTES), size_bytes


def compact_checkpoint(df: DataFrame) -> DataFrame:
    return checkpoint_and_measure(df)[0]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measured_bytes(df: DataFrame) -> int:
    return df.agg(_total_bytes(df)).first()[0]


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Whether the checked `size` of `rows` is within `spark.sql.autoBroadcastJoinThreshold`.

    Estimates run far too high after a join, and far too low for a file of repeated rows. A pass
    over a lookup costs much less than a wrong choice, so it is measured unless it has been already.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    return (
        measured_bytes(df) if size_bytes is None else size_bytes
    ) <= threshold * PARQUET_EXPANSION


def _total_bytes(df: DataFrame) -> Column:
    """Approximate the in-memory size of `df`: eight bytes per value, plus variable-length data."""
    column_sizes = [
        _value_bytes(df[i], field.dataType) for i, field in enumerate(df.schema)
    ]
    return coalesce(F.sum(sum(column_sizes, lit(8).cast("bigint"))), lit(0)).alias(
        "bytes"
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, FIXED_WIDTH_TYPES):
        return 8
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type), 8
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, FIXED_WIDTH_TYPES
    ):
        length = 8 * array_size(value).cast("bigint")
    else:
        length = octet_length(value.cast("string")).cast("bigint")
    return 8 + coalesce(length, lit(0))
