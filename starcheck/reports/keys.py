"""Key integrity reports: key profiles, duplicate keys and quality gate results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starcheck.frames import union_with_label
from starcheck.operators import gates, keys
from starcheck.sources.tables import scan_table, scan_tables


class ForeignKey(NamedTuple):
    """A foreign key from `table` to `lookup` on the column `key`."""

    table: str
    lookup: str
    key: str


JOIN_KEYS = {
    "stg_customer": "cust_code",
    "dim_customer": "cust_code",
    "fct_order_line": "cust_code",
    "stg_product_master": "product",
    "raw_market_sales": "product",
    "map_atc_group": "atc",
}
FOREIGN_KEYS = {
    "orders_dim": ForeignKey("fct_order_line", "dim_customer", "cust_code"),
    "orders_staging": ForeignKey("fct_order_line", "stg_customer", "cust_code"),
    "sales_master": ForeignKey("raw_market_sales", "stg_product_master", "product"),
    "master_map": ForeignKey("stg_product_master", "map_atc_group", "atc"),
    "log_jobs": ForeignKey("load_log", "load_jobs", "job_id"),
}


def run_table_checks(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    check: Callable,
    **options,
) -> DataFrame:
    """Run `check(table, key)` per table and union the results, labeled by `table_name`."""
    results = {
        name: check(scan_table(spark, data_dir, name), JOIN_KEYS[name], **options)
        for name in _select_runnable_checks(
            spark, data_dir, {name: [name] for name in table_names}
        )
    }
    return union_with_label(results, "table_name")


def run_foreign_key_checks(
    spark: SparkSession, data_dir: str, fk_names: list[str], check: Callable, **options
) -> DataFrame:
    """Run `check(table, lookup, key)` per foreign key and union the results, labeled by `link`."""
    results = {}
    for name in _select_runnable_checks(
        spark, data_dir, {name: FOREIGN_KEYS[name][:2] for name in fk_names}
    ):
        table, lookup, key = FOREIGN_KEYS[name]
        results[name] = check(
            *scan_tables(spark, data_dir, table, lookup), key, **options
        )
    return union_with_label(results, "link")


def _select_runnable_checks(
    spark: SparkSession,
    data_dir: str | None,
    required_tables: Mapping[str, Sequence[str]],
) -> list[str]:
    """Return the names of the checks to run.

    For a warehouse (`data_dir` is None), skip checks with missing tables unless none would remain.
    """
    if data_dir is not None:
        return list(required_tables)
    runnable = [
        name
        for name, tables in required_tables.items()
        if all(map(spark.catalog.tableExists, tables))
    ]
    return runnable or list(required_tables)


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys, null keys and maximum rows per key for each warehouse table."""
    return run_table_checks(spark, data_dir, list(JOIN_KEYS), keys.key_profile)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer codes in the dimension, most frequent first."""
    return keys.duplicate_keys(scan_table(spark, data_dir, "dim_customer"), "cust_code")


def duplicate_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the rows of each duplicate customer code as exact duplicates or conflicts."""
    return keys.classify_duplicates(
        scan_table(spark, data_dir, "dim_customer"), "cust_code"
    )


def master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values for the same product, ATC code or customer.

    Exact duplicates can be dropped automatically, but these conflicts need manual resolution.
    """

    def find_conflicts(df: DataFrame, key: str) -> DataFrame:
        return keys.find_column_conflicts(df, key).withColumnRenamed(key, "key_value")

    lookup_tables = ["stg_product_master", "map_atc_group", "dim_customer"]
    return run_table_checks(spark, data_dir, lookup_tables, find_conflicts)


def key_copy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rows per customer code, showing how many loads have accumulated."""
    return keys.key_multiplicity_histogram(
        scan_table(spark, data_dir, "dim_customer"), "cust_code"
    )


def composite_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the `lineitem` grain of one row per order and line number.

    `variants` counts the distinct part and supplier combinations for the same order line.
    """
    grain = ["l_orderkey", "l_linenumber"]
    line_items = scan_table(
        spark, data_dir, "lineitem", [*grain, "l_partkey", "l_suppkey"]
    )
    return keys.classify_duplicates(line_items, grain).drop("kind")


def unique_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the unique-key gate on each dimension and master table."""
    lookup_tables = [
        "stg_customer",
        "dim_customer",
        "stg_product_master",
        "map_atc_group",
    ]
    return run_table_checks(
        spark, data_dir, lookup_tables, gates.assert_unique_key, enforce=False
    )


def fanout_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the fan-out gate (one match per row) on each fact-to-lookup join."""
    fk_names = ["orders_dim", "orders_staging", "sales_master", "log_jobs"]
    return run_foreign_key_checks(
        spark, data_dir, fk_names, gates.assert_no_fanout, enforce=False
    )


def orphan_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the no-orphans gate on each foreign key from a table to its master."""
    fk_names = ["sales_master", "master_map", "orders_staging", "log_jobs"]
    return run_foreign_key_checks(
        spark, data_dir, fk_names, gates.assert_no_orphans, enforce=False
    )
