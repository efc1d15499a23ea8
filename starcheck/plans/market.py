"""Market fact loads and the data quality checks recorded with each build."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcheck.errors import format_counts
from starcheck.frames import create_local_df
from starcheck.functions.measures import total, sum_if
from starcheck.model import (
    CLASS_MAP_UPLOAD,
    MARKET_FACT,
    PRODUCT_UPLOAD,
    SALE_CONTENT,
    Masters,
    market_fact_by_period,
    market_totals,
    build_product_class_lookup,
)
from starcheck.operators.coverage import (
    compare_rows,
    orphan_impact,
    reconcile_totals,
    unclassified_by_period,
)
from starcheck.operators.joins import MeasuredLookup
from starcheck.operators.layout import TASK_COL
from starcheck.operators.loads import rebuild_table, replace_partitions
from starcheck.operators.skew import collapse_hot_duplicates
from starcheck.plans.feeds import RAW_SALES, load_market_feed
from starcheck.plans.masters import (
    PRODUCT_MASTER,
    add_missing_products,
    load_master_or_keep,
)
from starcheck.runtime import checkpoint
from starcheck.sources.partitions import collect_per_partition, partition_name
from starcheck.sources.step_log import SKIPPED, Step, StepLog
from starcheck.sources.warehouse import Warehouse

ORPHAN_PRODUCTS = "orphan_products"
PERIOD_QUALITY = "market_period_quality"
UNCLASSIFIED_REASONS = ("no_master", "no_atc", "no_map", "blank_class")
# Each distinct raw datekey value, including null, gets its own partition.
PERIOD_PARTITION_COL = "datekey"
# Comparison tasks count and sort full rows, so they get fewer rows than write tasks.
COMPARISON_ROWS_PER_TASK = 400_000


def rebuild_market_fact(
    warehouse: Warehouse, sales: DataFrame, masters: Masters, load_id: str | None = None
) -> int:
    """Overwrite the entire fact, dropping periods no longer present, and return its row count."""
    fact = market_fact_by_period(sales, masters)
    return rebuild_table(
        fact, warehouse.table(MARKET_FACT), PERIOD_PARTITION_COL, load_id, arranged=True
    )


def rebuild_stored_fact(warehouse: Warehouse) -> int:
    """Rebuild the fact from the stored sales and master tables."""
    sales = warehouse.table(RAW_SALES).read()
    return rebuild_market_fact(warehouse, sales, Masters.stored(warehouse))


def read_market_period(warehouse: Warehouse, datekey: str | None) -> DataFrame:
    """Read one period of the stored fact without listing files in other partitions."""
    table = warehouse.table(MARKET_FACT)
    period = create_local_df(warehouse.spark, [(datekey,)], "datekey string")
    return table.read(partitions=table.partitions_of(period))


def replace_market_periods(
    warehouse: Warehouse, sales: DataFrame, changed_sales: DataFrame, masters: Masters
) -> int:
    """Overwrite the partitions affected by `changed_sales`, and return their new row count.

    `sales` is the full, current raw table. Partitions are recomputed from it, not appended to,
    so the load is idempotent and handles both late-arriving and deleted rows.
    """
    periods = (
        changed_sales.select("datekey")
        .distinct()
        .withColumn("name", partition_name(PERIOD_PARTITION_COL))
    )
    partitions = dict(collect_per_partition(periods))
    datekey = col("datekey")
    is_affected = datekey.isin(set(partitions) - {None}) | (
        datekey.isNull() & lit(None in partitions)
    )
    fact = market_fact_by_period(sales.filter(is_affected), masters)
    table = warehouse.table(MARKET_FACT)
    return replace_partitions(fact, table, set(partitions.values()), arranged=True)


def fact_drift(warehouse: Warehouse) -> DataFrame:
    """Compare the stored fact with a recomputed one by period and class, without writing."""
    sales = warehouse.table(RAW_SALES).read().select(*SALE_CONTENT)
    actual = warehouse.table(MARKET_FACT).read()
    sales, actual = (collapse_hot_duplicates(df, "times") for df in (sales, actual))
    lookup = MeasuredLookup.of(
        build_product_class_lookup(Masters.stored(warehouse)), derived=True
    )
    # Co-partition sales and stored rows before classifying to avoid shuffling the expected fact.
    layout = lookup.layout(sales, [actual], COMPARISON_ROWS_PER_TASK)
    expected = lookup.attach_in(layout, sales, "left", SALE_CONTENT)
    group_cols = ["datekey", "item_class_group"]
    return compare_rows(
        layout.deal(actual, SALE_CONTENT),
        expected,
        group_cols,
        "filled_amt",
        "times",
        [TASK_COL],
    )


def record_orphans(warehouse: Warehouse, sales: DataFrame, master: DataFrame) -> int:
    """Overwrite `orphan_products`, sorted by amount descending, and return its row count."""
    orphans = orphan_impact(sales, master, "product", ["manufacturer"], "filled_amt")
    return rebuild_table(orphans, warehouse.table(ORPHAN_PRODUCTS))


def record_period_quality(
    warehouse: Warehouse, sales: DataFrame, masters: Masters
) -> int:
    """Overwrite `market_period_quality` with per-period unclassified share, reasons and orphans."""
    gap = col("gap")
    measures = {
        **{
            f"{reason}_amt": sum_if(gap == reason, "filled_amt")
            for reason in UNCLASSIFIED_REASONS
        },
        "fact_rows": total("fact_rows"),
        "orphan_rows": sum_if(gap == "no_master", "fact_rows"),
    }
    totals = market_totals(sales, masters, by=["datekey"])
    periods = unclassified_by_period(
        totals, "datekey", "item_class_group", "filled_amt", measures
    )
    check_results = periods.withColumn("passed", col("orphan_rows") == 0)
    return rebuild_table(check_results, warehouse.table(PERIOD_QUALITY))


def load_month(
    warehouse: Warehouse,
    uploads: str,
    masters: Masters,
    hold_fn: Callable[[Warehouse, DataFrame], int] | None = None,
) -> list[Step]:
    """Run the monthly batch. Orphans are recorded and left unclassified without failing the run.

    `hold_fn`, such as `holds.hold_doubtful`, removes deliveries from raw sales before the rebuild.
    """
    steps = [
        "Take in files",
        "Hold deliveries",
        "Rebuild fact",
        "List orphans",
        "Record shares",
    ]
    with StepLog(warehouse, "monthly_market", steps) as log:
        parse_step, *_ = load_market_feed(warehouse, uploads)
        log.succeeded("Take in files", parse_step.message)
        if hold_fn:
            log.succeeded(
                "Hold deliveries", f"{hold_fn(warehouse, masters.products)} sales held"
            )
        else:
            log.record("Hold deliveries", SKIPPED, "no screening was asked for")

        sales = warehouse.table(RAW_SALES).read()
        log.succeeded(
            "Rebuild fact", f"{rebuild_market_fact(warehouse, sales, masters)} rows"
        )
        totals = _preaggregate_sales(sales, "datekey", "product", "manufacturer")
        log.succeeded(
            "List orphans",
            f"{record_orphans(warehouse, totals, masters.products)} rows",
        )
        period_count = record_period_quality(warehouse, totals, masters)
        log.succeeded("Record shares", f"{period_count} periods")
    return log.steps


def patch_and_rebuild(
    warehouse: Warehouse,
    requests: DataFrame,
    sales: DataFrame,
    class_map: DataFrame,
    later_requests: Sequence[DataFrame] = (),
) -> list[Step]:
    """Insert requested products missing from the stored master, then rebuild the fact.

    Each of `later_requests` is applied as a separate patch before a single rebuild.
    Adding products should only move amounts between classes. The log shows whether totals match.
    """
    table = warehouse.table(PRODUCT_MASTER)
    steps = ["Patch master", "Rebuild fact", "Compare totals", "List orphans"]
    with StepLog(warehouse, "master_patch", steps) as log:
        old_masters = Masters(table.read(), class_map)
        row_counts = [
            add_missing_products(warehouse, df) for df in (requests, *later_requests)
        ]
        log.succeeded(
            "Patch master", ", then ".join(f"{count} rows" for count in row_counts)
        )

        new_masters = Masters(table.read(), class_map)
        log.succeeded(
            "Rebuild fact", f"{rebuild_market_fact(warehouse, sales, new_masters)} rows"
        )
        totals = _preaggregate_sales(sales, "product", "manufacturer")
        log.succeeded(
            "Compare totals",
            _compare_with_fact(warehouse, market_totals(totals, old_masters)),
        )
        log.succeeded(
            "List orphans",
            f"{record_orphans(warehouse, totals, new_masters.products)} rows",
        )
    return log.steps


def rebuild_from_uploads(
    warehouse: Warehouse, uploads: str, sales: DataFrame, load_date: int | None = None
) -> list[Step]:
    """Load both masters from their workbooks, then rebuild the fact from the stored masters.

    A master with no usable upload keeps its existing rows, and the fact is built from those.
    """
    load_steps = {"Load products": PRODUCT_UPLOAD, "Load class map": CLASS_MAP_UPLOAD}
    with StepLog(
        warehouse, "market_from_uploads", [*load_steps, "Rebuild fact", "Compare"]
    ) as log:
        for step, upload in load_steps.items():
            if load_master_or_keep(warehouse, uploads, upload, load_date):
                log.succeeded(step, upload.table)
            else:
                log.record(
                    step,
                    SKIPPED,
                    f"nothing usable came; {upload.table} stays as it was",
                )

        masters = Masters.stored(warehouse)
        log.succeeded(
            "Rebuild fact", f"{rebuild_market_fact(warehouse, sales, masters)} rows"
        )
        raw_sales = sales.withColumn("fact_rows", lit(1))
        log.succeeded("Compare", _compare_with_fact(warehouse, raw_sales))
    return log.steps


def _preaggregate_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate sales in a single scan for reuse by all post-rebuild checks."""
    agg_exprs = F.count("*").alias("fact_rows"), F.sum("filled_amt").alias("filled_amt")
    return checkpoint(sales.groupBy(*group_cols).agg(*agg_exprs))


def _compare_with_fact(warehouse: Warehouse, expected: DataFrame) -> str:
    """Reconcile `fact_rows` and `filled_amt` with the stored fact and return a log message."""
    actual = warehouse.table(MARKET_FACT).read().withColumn("fact_rows", lit(1))
    comparison = reconcile_totals(expected, actual, "filled_amt", weight="fact_rows")
    return format_counts(comparison.drop("scope").first().asDict())
