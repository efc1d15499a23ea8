"""Monthly history of distinct products sold and of those missing from the product master.

Distinct counts are not additive across months. Each month is therefore stored as two HyperLogLog
sketches of a few kilobytes, which can be merged to estimate counts for any longer period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, substring

from starcheck.functions.text import matches
from starcheck.operators.joins import Lookup, classified_totals
from starcheck.operators.loads import ensure_table, upsert
from starcheck.operators.sketches import estimate_distinct_keys, key_sketch
from starcheck.runtime import checkpoint
from starcheck.sources.warehouse import Warehouse

MONTHLY_COVERAGE = "monthly_coverage"


def summarize_months(warehouse: Warehouse, sales: DataFrame, master: DataFrame) -> None:
    """Upsert a coverage summary for each month in `sales`, which must contain complete months.

    Other stored months are unchanged, so the monthly run only needs to read new data.
    """
    datekey = col("datekey")
    valid_sales = sales.filter(
        col("product").isNotNull() & matches(datekey, "[0-9]{8}")
    )
    master_products = master.select("product", lit(True).alias("listed")).distinct()
    lookups = [Lookup(master_products, "product", ["listed"])]
    monthly_df = checkpoint(
        classified_totals(valid_sales, lookups, ["datekey"], "filled_amt")
        .groupBy(substring(datekey, 1, 6).alias("month"))
        .agg(
            F.sum("fact_rows").alias("sale_rows"),
            key_sketch("product").alias("products"),
            key_sketch("product", where=col("listed").isNull()).alias("orphans"),
        )
    )
    upsert(
        monthly_df,
        ensure_table(warehouse.table(MONTHLY_COVERAGE), monthly_df.schema),
        "month",
    )


def roll_up_coverage(warehouse: Warehouse) -> DataFrame:
    """Roll up stored summaries into sale, product and orphan counts by month, year and overall."""
    periods = {
        "month": col("month"),
        "year": substring("month", 1, 4),
        "all": lit("all"),
    }
    grains = [
        struct(lit(g).alias("grain"), p.alias("period")) for g, p in periods.items()
    ]
    return (
        warehouse.table(MONTHLY_COVERAGE)
        .read()
        .select(inline(array(*grains)), "*")
        .groupBy("grain", "period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            estimate_distinct_keys("products").alias("approx_products"),
            estimate_distinct_keys("orphans").alias("approx_orphans"),
        )
    )
