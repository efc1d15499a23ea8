"""Streaming job that monitors the load log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from starcheck.model import step_has_status
from starcheck.operators.loads import append_load, ensure_table
from starcheck.sources.step_log import FAILED, SUCCEEDED
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming.micro_batches import (
    BATCH_TIME_COL,
    Stream,
    foreach_batch_idempotent,
    with_batch_time,
)

TRUNCATE_ALERTS = "failed_truncate_alerts"


def watch_failed_truncates(warehouse: Warehouse, log: DataFrame) -> Stream:
    """Write one alert for each run with a failed truncate and a successful copy.

    The two events may arrive in either order and with any delay. State is one row per run.
    """
    failed = step_has_status("Truncate", FAILED)
    copied = step_has_status("Copy", SUCCEEDED)
    both_seen_at = greatest(
        *[F.min(when(step, col(BATCH_TIME_COL))) for step in (failed, copied)]
    )
    alerts_df = (
        with_batch_time(log.filter(failed | copied))
        .groupBy("run_id")
        .agg(
            F.max(when(copied, col("job_id"))).alias("job_id"),
            F.max(when(failed, col("logged_at"))).alias("failed_at"),
            F.max(when(copied, col("logged_at"))).alias("copied_at"),
            F.max(when(failed, col("message"))).alias("message"),
            (both_seen_at == F.max(BATCH_TIME_COL)).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
        .dropna(subset=["failed_at", "copied_at"])
    )
    table = ensure_table(warehouse.table(TRUNCATE_ALERTS), alerts_df.schema)

    def append_alerts(batch_df: DataFrame, load_id: str) -> None:
        append_load(batch_df, table, load_id)

    return foreach_batch_idempotent(
        alerts_df, table, "watch_failed_truncates", append_alerts
    )
