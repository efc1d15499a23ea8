"""Streaming jobs for the customer dimension and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from starcheck.functions.measures import total
from starcheck.model import ORDER_LINE_CONTENT
from starcheck.operators.joins import find_orphans
from starcheck.operators.loads import merge_aggregates, append_load, ensure_table
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming.micro_batches import (
    BATCH_TIME_COL,
    Stream,
    foreach_batch_idempotent,
    deduplicate_stream,
    with_batch_time,
)

KEY_ALERTS = "duplicate_key_alerts"
DAILY_REGION_ORDERS = "daily_region_orders"


def watch_duplicate_keys(warehouse: Warehouse, customers: DataFrame) -> Stream:
    """Emit 'repeated', 'conflict' and 'null_key' alerts for rows appended to the dimension.

    Each alert is written once to `duplicate_key_alerts`, with the batch that triggered it. New
    alerts are detected from constant-size state per customer code. Stored conflict alerts are only
    looked up when an already duplicated code arrives with another version of its attributes.
    """
    schema = "cust_code string, alert string, raised_by string"
    table = ensure_table(warehouse.table(KEY_ALERTS), schema, partition_by="alert")
    version = struct("cust_name", "region").alias("version")
    has_key = col("cust_code").isNotNull()
    batch_time = col(BATCH_TIME_COL)
    row_count = count("*")
    first_seen = F.min(batch_time)
    last_seen = F.max(batch_time)
    # This equality holds if and only if every row after the first is in the current batch.
    sum_type = "decimal(20, 0)"
    is_new_duplicate = F.sum(batch_time.cast(sum_type)) == first_seen + (
        row_count - 1
    ) * last_seen.cast(sum_type)
    min_version = F.min(struct(version, batch_time.alias("since")))
    max_version = F.max(struct(version, (-batch_time).alias("since")))
    bounds_changed = greatest(min_version["since"], -max_version["since"]) == last_seen
    alert_types = array(
        when(~has_key & (first_seen == last_seen), "null_key"),
        when(has_key & (row_count > 1) & is_new_duplicate, "repeated"),
        when(
            has_key
            & (min_version["version"] != max_version["version"])
            & bounds_changed,
            "conflict",
        ),
    )
    alerts_df = (
        with_batch_time(customers)
        .groupBy("cust_code")
        .agg(alert_types.alias("due"), is_new_duplicate.alias("surely_new"))
        .select("cust_code", explode(array_compact("due")).alias("alert"), "surely_new")
    )

    def append_alerts(batch_df: DataFrame, load_id: str) -> None:
        new_alerts_df = checkpoint(batch_df)
        if not (
            possible_duplicates_df := new_alerts_df.filter("NOT surely_new")
        ).isEmpty():
            conflicts_df = table.read(partitions={"conflict"})
            existing_df = lookup_join(
                conflicts_df, possible_duplicates_df, "cust_code", "left_semi"
            )
            new_alerts_df = find_orphans(
                new_alerts_df, checkpoint(existing_df), ["cust_code", "alert"]
            )
        append_load(new_alerts_df.withColumn("raised_by", lit(load_id)), table, load_id)

    return foreach_batch_idempotent(
        alerts_df, table, "watch_duplicate_keys", append_alerts
    )


def total_daily_orders(
    warehouse: Warehouse, lines: DataFrame, customers: DataFrame
) -> Stream:
    """Maintain line count, quantity and amount per day and region in `daily_region_orders`.

    Reloaded lines are deduplicated. A nightly load can be rerun at any later time, so there is no
    watermark and the deduplication state never expires.
    """
    schema = "order_date date, region string, line_cnt bigint, qty bigint, amt bigint"
    table = ensure_table(warehouse.table(DAILY_REGION_ORDERS), schema)
    regions_df = customers.groupBy("cust_code").agg(F.min("region").alias("region"))
    sums = {name: total(name) for name in ("line_cnt", "qty", "amt")}

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        totals_df = batch_df.groupBy(
            "cust_code", to_date("ordered_at").alias("order_date")
        ).agg(
            count("*").alias("line_cnt"),
            F.sum("qty").alias("qty"),
            F.sum("amt").alias("amt"),
        )
        # Checkpoint first: a join to an empty dimension would be optimized away, leaving the
        # batch's state uncommitted.
        enriched_df = checkpoint(totals_df).join(regions_df, "cust_code")
        merge_aggregates(enriched_df, table, ["order_date", "region"], sums, load_id)

    valid_lines_df = lines.dropna(subset=["cust_code", "ordered_at"])
    new_lines_df = deduplicate_stream(valid_lines_df, ORDER_LINE_CONTENT)
    return foreach_batch_idempotent(
        new_lines_df, table, "total_daily_orders", merge_batch
    )
