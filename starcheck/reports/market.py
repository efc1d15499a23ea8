"""Monthly validation reports for classified market sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from starcheck.functions.measures import total, sum_if
from starcheck.functions.periods import month_index
from starcheck.model import (
    MARKET_FACT,
    Masters,
    deduplicate_class_map,
    market_fact,
    market_totals,
    get_latest_requests,
)
from starcheck.operators import coverage
from starcheck.operators.filters import filter_slice
from starcheck.operators.joins import Lookup, classified_totals, classify, find_orphans
from starcheck.operators.keys import count_rows_per_key
from starcheck.operators.loads import patch_master
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.tables import scan_table, scan_tables


def aggregate_sales(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `sale_rows` and `amt` per group. Pre-aggregating avoids join skew on hot products."""
    return sales.groupBy(*group_cols).agg(
        count("*").alias("sale_rows"), total("filled_amt").alias("amt")
    )


def brand_sales_summary(
    spark: SparkSession,
    data_dir: str,
    datekey: str = "20260101",
    maker_like: str = "%Oxquilon%",
    product_like: str = "%Quorvexil%",
) -> DataFrame:
    """Summarize one month of sales for a manufacturer's brand, in millions.

    Products missing from the master are left unclassified.
    """
    patterns = {"manufacturer": maker_like, "product": product_like}
    if (fact := _read_published_fact(spark, data_dir)) is not None:
        totals = filter_slice(fact, equals={"datekey": datekey}, like=patterns)
    else:
        sales, masters = _scan_market_tables(spark, data_dir)
        month_sales = filter_slice(sales, equals={"datekey": datekey}, like=patterns)
        matching_products = filter_slice(
            masters.products, like={"product": product_like}
        )
        totals = market_totals(
            month_sales, Masters(matching_products, masters.class_map), ["manufacturer"]
        )
    group_cols = ["product", "brand", "manufacturer", "atc", "item_class_group"]
    return coverage.sales_summary(totals, group_cols, "filled_amt")


def classify_drop_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market fact, dropping sales with no match in the product master or class map."""
    return market_fact(*_scan_market_tables(spark, data_dir), unmatched="drop")


def unclassified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the market fact's amount that has no market class."""
    totals = _read_published_fact(spark, data_dir)
    if totals is None:
        totals = market_totals(*_scan_market_tables(spark, data_dir))
    return coverage.unclassified_share(totals, "item_class_group", "filled_amt")


def unmapped_atc_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master's ATC codes that are missing from the class map, with their sales."""
    sales, masters = _scan_market_tables(spark, data_dir)
    unmapped = find_orphans(
        masters.products.select("atc", "product"), masters.class_map, "atc"
    )
    product_sales = checkpoint(aggregate_sales(sales, "product"))
    return (
        lookup_join(unmapped.distinct(), product_sales, "product", "left", derived=True)
        .groupBy("atc")
        .agg(
            count("product").alias("product_cnt"),
            total("sale_rows").alias("sale_rows"),
            total("amt").alias("amt"),
        )
    )


def lookup_fanout_factors(masters: Masters) -> DataFrame:
    """Return `master_rows` and the fan-out `factor` (fact rows per sale) per master product."""
    atc_count_lookup = Lookup(
        count_rows_per_key(masters.class_map, "atc"), "atc", ["cnt"]
    )
    return (
        classify(masters.products.select("product", "atc"), [atc_count_lookup])
        .groupBy("product")
        .agg(
            count("*").alias("master_rows"),
            F.sum(coalesce("cnt", lit(1))).alias("factor"),
        )
    )


def lookup_fanout_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose sales fan out because of duplicate lookup keys.

    `extra_amt` sums to the amount by which the fact is overstated.
    """
    sales, masters = _scan_market_tables(spark, data_dir)
    return (
        lookup_fanout_factors(masters)
        .filter("factor > 1")
        .join(
            aggregate_sales(sales, "product").withColumnRenamed("amt", "raw_amt"),
            "product",
        )
        .withColumn("extra_amt", col("raw_amt") * (col("factor") - 1))
    )


def reconcile_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class totals before and after adding the requested products.

    The grand total must not change.
    """
    sales, masters = _scan_market_tables(spark, data_dir)
    additions = get_latest_requests(scan_table(spark, data_dir, "product_master_patch"))
    patched = masters._replace(
        products=patch_master(masters.products, additions, "product")
    )
    comparison = coverage.reconcile_totals(
        market_totals(sales, masters),
        market_totals(sales, patched),
        "filled_amt",
        by=["item_class_group"],
        weight="fact_rows",
    )
    return comparison.replace("group", "class", "scope")


def class_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts that would change market class if every master request were applied."""
    sales, masters = _scan_market_tables(spark, data_dir)
    requests = get_latest_requests(scan_table(spark, data_dir, "product_master_patch"))
    atc_codes = masters.products.select(
        "product", "atc", lit(False).alias("requested")
    ).unionByName(requests.select("product", "atc", lit(True).alias("requested")))
    is_requested = col("requested")
    market_class = col("item_class_group")
    current_class = F.min(when(~is_requested, market_class))
    requested_class = F.min(when(is_requested, market_class))
    class_transitions = (
        classify(atc_codes, [deduplicate_class_map(masters.class_map)])
        .groupBy("product")
        .agg(
            current_class.alias("class_before"),
            when(bool_or(is_requested), requested_class)
            .otherwise(current_class)
            .alias("class_after"),
        )
    )
    return (
        aggregate_sales(sales, "product")
        .join(class_transitions, "product", "left")
        .groupBy("class_before", "class_after")
        .agg(
            count("product").alias("product_cnt"),
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("amt").alias("amt"),
        )
    )


def brand_month_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands whose amount changed by more than 50% month over month.

    A brand that stops selling is reported with an amount of 0. Months with no data are excluded.
    """
    sales, master = scan_tables(
        spark, data_dir, "raw_market_sales", "stg_product_master"
    )
    brands = master.groupBy("product").agg(F.min("brand").alias("brand"))
    lookups = [Lookup(brands, "product", ["brand"])]
    datekeys = checkpoint(sales.select("datekey").distinct())
    # Safe to broadcast: four-digit years allow at most 120,000 months.
    months = broadcast(
        datekeys.withColumn("month", month_index(col("datekey"))).dropna()
    )

    lag, prev_amt = col("lag"), col("prev_amt")
    amt_delta = col("amt") - prev_amt
    return (
        classified_totals(sales, lookups, ["datekey"], "filled_amt")
        .filter("brand IS NOT NULL")
        .groupBy("brand", "datekey")
        .agg(F.sum("filled_amt").alias("amt"))
        .join(months, "datekey")
        # Emit each total twice: as `amt` for its own month and as `prev_amt` for the next.
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy("brand", (col("month") + lag).alias("month"))
        .agg(
            sum_if(lag == 0, "amt").alias("amt"),
            sum_if(lag == 1, "amt").alias("prev_amt"),
        )
        .filter((prev_amt > 0) & (F.abs(amt_delta) > expr("prev_amt div 2")))
        .join(months, "month")
        .select(
            "brand",
            "datekey",
            "amt",
            "prev_amt",
            (amt_delta / prev_amt).alias("change"),
        )
    )


def manufacturer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales whose manufacturer differs from the product master's.

    Filtering by manufacturer misses these sales.
    """
    sales, master = scan_tables(
        spark, data_dir, "raw_market_sales", "stg_product_master"
    )
    join_keys = ["product", "manufacturer"]
    master_pairs = master.select(*join_keys).dropna()
    manufacturer_lookup = master_pairs.groupBy("product").agg(
        F.min("manufacturer").alias("master_manufacturer")
    )
    mismatches = find_orphans(
        aggregate_sales(sales, *join_keys), master_pairs, join_keys, derived=True
    )
    enriched = lookup_join(mismatches, manufacturer_lookup, "product", derived=True)
    return enriched.select(*join_keys, "master_manufacturer", "sale_rows", "amt")


def _read_published_fact(spark: SparkSession, data_dir: str | None) -> DataFrame | None:
    """Return the published fact, even if stale, when running against a warehouse that has one."""
    if data_dir is None and spark.catalog.tableExists(MARKET_FACT):
        return spark.table(MARKET_FACT)
    return None


def _scan_market_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Masters]:
    return scan_table(spark, data_dir, "raw_market_sales"), Masters.scan(
        spark, data_dir
    )
