"""Hold and release suspect deliveries. Held rows are excluded from raw sales and the market fact.

A delivery moves as a unit between `raw_market_sales` and `held_sales`. It is appended to the target
table, unless already present, before being removed from the source. An interrupted run can leave it
in both tables but never loses it, and the next hold or release restores consistency.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, lit

from starcheck.frames import union_with_label
from starcheck.functions.measures import sum_if
from starcheck.learning.delivery_anomalies import screen_deliveries
from starcheck.model import MARKET_FACT, SALE_CONTENT, Masters
from starcheck.operators.joins import find_orphans
from starcheck.operators.loads import append_load, ensure_table, rebuild_table
from starcheck.operators.repeats import find_contained_batches
from starcheck.operators.skew import lookup_join
from starcheck.plans.feeds import (
    CLEARED_DELIVERIES,
    HELD_SALES,
    RAW_SALES,
    RAW_SALES_SCHEMA,
    require_finished_feed,
)
from starcheck.plans.market import rebuild_market_fact, replace_market_periods
from starcheck.runtime import checkpoint
from starcheck.sources.step_log import Step, StepLog
from starcheck.sources.warehouse import Table, Warehouse

DELIVERY_VERDICTS = "delivery_verdicts"
DELIVERY_ID_COL = "delivery_id"


def hold_resent(warehouse: Warehouse, products: DataFrame | None = None) -> int:
    """Hold deliveries that are full or truncated duplicates. Return the number of rows held."""
    resent = find_contained_batches(
        _read_sales_excluding_held(warehouse),
        DELIVERY_ID_COL,
        SALE_CONTENT,
        "filled_amt",
    )
    reason = format_string("sent again: delivery %d has all its rows", "original_id")
    return _hold_deliveries(
        warehouse, resent.select(DELIVERY_ID_COL, reason.alias("reason"))
    )


def hold_unusual(warehouse: Warehouse, products: DataFrame) -> int:
    """Hold anomalous deliveries, unless previously released. Return the number of rows held.

    Every delivery's score is written to `delivery_verdicts`. The baseline is fitted on held
    deliveries too, so repeated screening does not tighten the threshold.
    """
    all_sales = _read_sales_excluding_held(warehouse).unionByName(
        _ensure_held_sales_table(warehouse).read().drop("reason")
    )
    verdicts = warehouse.table(DELIVERY_VERDICTS)
    rebuild_table(screen_deliveries(warehouse, all_sales, products), verdicts)
    anomalies = find_orphans(
        verdicts.read().filter("held"),
        _ensure_cleared_deliveries_table(warehouse).read(),
        DELIVERY_ID_COL,
    )
    reason = format_string(
        "unusual %s: %.4f against %.4f", "trait", "value", "normal_value"
    )
    return _hold_deliveries(
        warehouse, anomalies.select(DELIVERY_ID_COL, reason.alias("reason"))
    )


def hold_doubtful(warehouse: Warehouse, products: DataFrame) -> int:
    """Hold both resent and anomalous deliveries."""
    return hold_resent(warehouse) + hold_unusual(warehouse, products)


def hold_deliveries(
    warehouse: Warehouse,
    masters: Masters,
    hold_fn: Callable[[Warehouse, DataFrame], int] = hold_doubtful,
) -> list[Step]:
    """Move the deliveries selected by `hold_fn` to `held_sales`, and remove them from the fact."""
    with StepLog(warehouse, "hold_deliveries", ["Hold", "Update fact"]) as log:
        log.succeeded("Hold", f"{hold_fn(warehouse, masters.products)} sales held")
        written_count = _update_fact(
            warehouse, _ensure_held_sales_table(warehouse).read(), masters
        )
        log.succeeded("Update fact", f"{written_count} rows written")
    return log.steps


def release_deliveries(
    warehouse: Warehouse, masters: Masters, delivery_ids: Collection[int] | None = None
) -> list[Step]:
    """Restore held deliveries (all by default) to raw sales and the fact, and mark them cleared."""
    raw_table = warehouse.table(RAW_SALES)
    held_table = _ensure_held_sales_table(warehouse)
    cleared_table = _ensure_cleared_deliveries_table(warehouse)
    is_selected = (
        lit(True)
        if delivery_ids is None
        else col(DELIVERY_ID_COL).isin(list(delivery_ids))
    )
    released = held_table.read().filter(is_selected)
    with StepLog(
        warehouse, "release_deliveries", ["Put back", "Update fact", "Clear"]
    ) as log:
        if released.isEmpty():
            log.skip_rest("no such delivery is held")
            return log.steps
        restored_count = append_load(
            find_orphans(released, raw_table.read(), DELIVERY_ID_COL), raw_table
        )
        log.succeeded("Put back", f"{restored_count} sales")
        log.succeeded(
            "Update fact", f"{_update_fact(warehouse, released, masters)} rows written"
        )
        append_load(
            released.select(DELIVERY_ID_COL).subtract(cleared_table.read()),
            cleared_table,
        )
        log.succeeded(
            "Clear",
            f"{rebuild_table(held_table.read().filter(~is_selected), held_table)} sales stay held",
        )
    return log.steps


def reconcile_sales_by_period(warehouse: Warehouse) -> DataFrame:
    """Return the raw, held and fact row counts and the fact amount for each period."""
    tables = {
        "sale_rows": RAW_SALES,
        "held_rows": _ensure_held_sales_table(warehouse).name,
        "fact_rows": MARKET_FACT,
    }
    dfs_by_label = {
        label: warehouse.table(name).read().select("datekey", "filled_amt")
        for label, name in tables.items()
    }
    label_col = col("place")
    return (
        union_with_label(dfs_by_label, "place")
        .groupBy("datekey")
        .agg(
            *[count_if(label_col == label).alias(label) for label in tables],
            sum_if(label_col == "fact_rows", "filled_amt").alias("fact_amt"),
        )
    )


def _ensure_held_sales_table(warehouse: Warehouse) -> Table:
    return ensure_table(
        warehouse.table(HELD_SALES), f"{RAW_SALES_SCHEMA}, reason string"
    )


def _ensure_cleared_deliveries_table(warehouse: Warehouse) -> Table:
    return ensure_table(
        warehouse.table(CLEARED_DELIVERIES), f"{DELIVERY_ID_COL} bigint"
    )


def _read_sales_excluding_held(warehouse: Warehouse) -> DataFrame:
    sales = warehouse.table(RAW_SALES).read()
    held_table = _ensure_held_sales_table(warehouse)
    return (
        find_orphans(sales, held_table.read(), DELIVERY_ID_COL)
        if held_table.live().folders
        else sales
    )


def _hold_deliveries(warehouse: Warehouse, reasons: DataFrame) -> int:
    require_finished_feed(warehouse)
    raw_table = warehouse.table(RAW_SALES)
    held_table = _ensure_held_sales_table(warehouse)
    appended_count = append_load(
        lookup_join(
            _read_sales_excluding_held(warehouse), checkpoint(reasons), DELIVERY_ID_COL
        ),
        held_table,
    )
    if (
        appended_count
        or not lookup_join(
            raw_table.read(), held_table.read(), DELIVERY_ID_COL, "left_semi"
        ).isEmpty()
    ):
        rebuild_table(
            _read_sales_excluding_held(warehouse),
            raw_table,
            raw_table.live().partition_by,
        )
    return appended_count


def _update_fact(
    warehouse: Warehouse, changed_sales: DataFrame, masters: Masters
) -> int:
    sales = warehouse.table(RAW_SALES).read()
    if not warehouse.table(MARKET_FACT).exists():
        return rebuild_market_fact(warehouse, sales, masters)
    return replace_market_periods(warehouse, sales, changed_sales, masters)
