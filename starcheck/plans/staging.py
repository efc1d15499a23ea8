"""Import input tables into the warehouse as is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from starcheck import schemas
from starcheck.operators.loads import create_table
from starcheck.plans.feeds import RAW_SALES, RAW_SALES_SCHEMA, reset_feed_ledger
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Warehouse

STORED_SCHEMAS = {
    "stg_customer": schemas.CUSTOMER,
    "dim_customer": schemas.CUSTOMER,
    "fct_order_line": schemas.ORDER_LINE,
    "stg_product_master": schemas.PRODUCT,
    "map_atc_group": schemas.CLASS_MAP,
    RAW_SALES: RAW_SALES_SCHEMA,
}


def import_tables(
    warehouse: Warehouse, data_dir: str, table_names: Sequence[str]
) -> None:
    """Recreate each table with its declared schema and load all rows from its input table."""
    for name in table_names:
        # Imported sales bypass the delivery feed, so they have no source file.
        source_df = scan_table(warehouse.spark, data_dir, name).withColumn(
            "source_file", lit(None)
        )
        create_table(warehouse.table(name), STORED_SCHEMAS[name], source_df)
        if name == RAW_SALES:
            reset_feed_ledger(warehouse)


def copy_to_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given input tables."""
    warehouse = Warehouse.scratch(spark)
    import_tables(warehouse, data_dir, table_names)
    return warehouse
