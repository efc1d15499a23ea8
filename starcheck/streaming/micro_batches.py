"""Stream files from a landing folder and apply each micro-batch to a table exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcheck.runtime import small_splits
from starcheck.schemas import INPUT_TABLES
from starcheck.sources.warehouse import Table

FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    # Cap the batch size so that an interruption loses little work when processing a backlog.
    "maxBytesPerTrigger": 256 << 30,
    # By default, Spark silently skips files more than a week older than the newest it has seen.
    "maxFileAge": "3650000d",
}
BATCH_TIME_COL = "_batch_time"
# Monitoring jobs keep state for every key seen, which soon outgrows the default on-heap state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Stream:
    """A configured streaming job that resumes from its checkpoint on every start.

    `poll` fetches new input for sources that Spark cannot monitor directly.
    """

    spark: SparkSession
    writer: DataStreamWriter
    poll: Callable[[], object] = lambda: None

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def follow(self, interval: str) -> None:
        """Run until the query terminates, with a trigger `interval` such as '5 minutes'."""
        trigger = self.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        )
        query = self.start(processingTime=interval)
        try:
            while not query.awaitTermination(max(trigger.intervalMs() / 1000, 1)):
                self.poll()
        finally:
            query.stop()

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query with the given trigger, small splits and `STATE_SETTINGS` as defaults.

        The query copies the session config at startup, so the caller's config is restored afterward.
        """
        self.poll()
        with _STREAM_START_LOCK, small_splits(self.spark):
            unset_keys = [
                key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, STATE_SETTINGS[key])
                return self.writer.trigger(**trigger_options).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)


def read_landing_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from `folder` recursively, using an input table's declared schema."""
    return (
        spark.readStream.schema(INPUT_TABLES[table_name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def foreach_batch_idempotent(
    stream_df: DataFrame,
    table: Table,
    job_name: str,
    batch_fn: Callable[[DataFrame, str], object],
) -> Stream:
    """Build a stream that calls `batch_fn(batch_df, load_id)` for each new micro-batch.

    `batch_fn` must consume the entire batch and finish by publishing `table` with `load_id`. Spark
    replays a batch if it stopped before committing it; replays are detected from the table history.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = _last_committed_batch_id(table, job_name)
        if batch_id > last_committed_id:
            batch_fn(batch_df, f"{job_name}:{batch_id}")
        elif batch_id == last_committed_id:
            # Stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{job_name} has lost its progress: {table.name} already holds batches up to {last_committed_id},"
                " and starting over would count them twice"
            )

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.root}/progress/{job_name}"
    )
    return Stream(
        stream_df.sparkSession, writer.outputMode("update").foreachBatch(process_batch)
    )


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add `BATCH_TIME_COL`, an epoch time that increases per micro-batch and is stable on replay.

    Aggregations can use its min and max to detect changes made by the current batch.
    """
    return df.withColumn(BATCH_TIME_COL, unix_millis(current_timestamp()))


def deduplicate_stream(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if and only if its min and max batch times are equal.
    """
    return (
        with_batch_time(df)
        .groupBy(*columns)
        .agg((F.min(BATCH_TIME_COL) == F.max(BATCH_TIME_COL)).alias("_is_new"))
        .filter("_is_new")
        .select(*columns)
    )


def _last_committed_batch_id(table: Table, job_name: str) -> int:
    """Return the ID of the last batch the job published to `table`, or -1 if there is none."""
    for version in table.history():
        name, _, batch_id = (version.load_id or "").rpartition(":")
        if name == job_name:
            return int(batch_id)
    return -1
