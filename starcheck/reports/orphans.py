"""Reports on sold products that are missing from the product master, with suggested fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring_index

from starcheck.functions.measures import ratio, sum_if
from starcheck.functions.text import normalize_name
from starcheck.operators import coverage
from starcheck.operators.fanout import count_rows_by_key
from starcheck.operators.joins import find_orphans
from starcheck.operators.ranking import cumulative_sum_by_impact
from starcheck.operators.similarity import find_nearest_names
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.tables import scan_tables


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows whose product is missing from the master, with their source delivery."""
    return find_orphans(*_scan_sales_and_master(spark, data_dir), "product")


def orphan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products missing from the master with their unclassified amounts, largest first."""
    sales, master = _scan_sales_and_master(spark, data_dir)
    return coverage.orphan_impact(
        sales, master, "product", ["manufacturer"], "filled_amt"
    )


def orphan_fix_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank missing products by impact, with the unmatched amount remaining after each fix."""
    product_profile = checkpoint(
        profile_products(*_scan_sales_and_master(spark, data_dir))
    )
    orphans = product_profile.filter("product IS NOT NULL AND master_rows = 0").select(
        "product", "amt"
    )
    grand_total = product_profile.agg(F.sum("amt")).scalar()
    return cumulative_sum_by_impact(orphans, "amt", ["product"]).select(
        "product",
        "place",
        "amt",
        col("sum_through").alias("fixed_amt"),
        col("sum_after").alias("remaining_amt"),
        ratio("sum_after", grand_total).alias("remaining_share"),
    )


def brand_variant_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known brands with sold strengths or dosage forms that are missing from the master.

    Product names start with the brand, so a missing product is matched on its first word.
    """
    sales, master = _scan_sales_and_master(spark, data_dir)
    in_master = col("master_rows") > 0
    return (
        profile_products(sales, master)
        .filter("sale_rows > 0")
        .groupBy(substring_index("product", " ", 1).alias("brand"))
        .agg(
            count_if(in_master).alias("listed_products"),
            count_if(~in_master).alias("missing_products"),
            sum_if(in_master, "amt").alias("listed_amt"),
            sum_if(~in_master, "amt").alias("missing_amt"),
        )
        .filter("missing_products > 0")
        .join(master.select("brand").distinct(), "brand")
    )


def orphan_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphans that differ from a master product only in case, whitespace or Unicode form."""
    return find_spelling_matches(
        profile_products(*_scan_sales_and_master(spark, data_dir))
    )


def orphan_nearest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each orphan to its manufacturer's nearest master product within edit distance 2.

    A match may indicate either a typo or a different strength.
    """
    sales, master = _scan_sales_and_master(spark, data_dir)
    sold_products = sales.select("product", "manufacturer").distinct()
    orphans = find_orphans(sold_products, master, "product", derived=True)
    nearest_matches = find_nearest_names(
        orphans, master, "product", within=["manufacturer"]
    )
    return nearest_matches.withColumnRenamed("nearest", "master_product")


def profile_products(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Return `sale_rows`, `master_rows` and the sales `amt` for every product in either table."""
    product_counts = count_rows_by_key(
        sales, {"master": master}, "product", "filled_amt"
    )
    return product_counts.withColumnsRenamed(
        {"fact_rows": "sale_rows", "fact_amt": "amt"}
    )


def find_spelling_matches(product_profile: DataFrame) -> DataFrame:
    """Pair each orphan with every `master_product` that has the same normalized name.

    Expects the output of `profile_products`.
    """
    normalized = checkpoint(
        product_profile.withColumn("folded", normalize_name(col("product")))
    )
    normalized = normalized.filter(col("folded") != "")
    master_names = normalized.filter("master_rows > 0").selectExpr(
        "folded", "product AS master_product"
    )
    matched = lookup_join(normalized.filter("master_rows = 0"), master_names, "folded")
    return matched.select("product", "master_product", "sale_rows", "amt")


def _scan_sales_and_master(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return scan_tables(spark, data_dir, "raw_market_sales", "stg_product_master")
