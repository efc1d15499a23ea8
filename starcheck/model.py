"""The warehouse data model, shared by loads, reports and streams.

stg_customer -> dim_customer <- fct_order_line               builds the order view and fact
raw_market_sales -> stg_product_master -> map_atc_group      builds the market fact
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from starcheck.operators.joins import (
    Lookup,
    MeasuredLookup,
    classified_totals,
    classify,
    join_dimension,
)
from starcheck.operators.layout import TASK_COL, repartition_balanced
from starcheck.operators.ranking import max_row_per_key
from starcheck.sources.tables import scan_tables
from starcheck.sources.uploads import list_uploads
from starcheck.sources.warehouse import Warehouse
from starcheck.sources.workbooks import (
    WorkbookLayout,
    WorkbookReadResult,
    pick_workbook,
    read_workbooks,
)

ORDER_LINE_CONTENT = ("order_no", "cust_code", "qty", "amt", "ordered_at")
SALE_CONTENT = ("datekey", "product", "manufacturer", "filled_amt")
PRODUCT_COLUMNS = ("product", "brand", "manufacturer", "atc", "ingredient")
MARKET_FACT = "fct_market_sales"
MARKET_FACT_COLUMNS = (
    "datekey",
    "product",
    "brand",
    "manufacturer",
    "atc",
    "ingredient",
    "item_class_group",
    "filled_amt",
)


class MasterUpload(NamedTuple):
    """The upload folder, workbook layout and target table of manually maintained master data."""

    folder: str
    layout: WorkbookLayout
    table: str

    @property
    def columns(self) -> list[str]:
        return [*self.layout.required.values(), "source_file"]

    def read_picks(self, spark: SparkSession, uploads_dir: str) -> WorkbookReadResult:
        """Read the selected workbook from each of this master's folders."""
        return read_workbooks(
            pick_workbook(list_uploads(spark, uploads_dir, self.folder)), self.layout
        )


# Header-to-column mappings for the three types of master workbook.
PRODUCT_UPLOAD = MasterUpload(
    "masters/product",
    WorkbookLayout(
        required={
            "Ingredient": "ingredient",
            "Product": "product",
            "Brand": "brand",
            "Manufacturer": "manufacturer",
            "ATC": "atc",
        },
        optional={"Pack_Size": "pack_size", "Remark": "remark"},
    ),
    "stg_product_master",
)
MANUFACTURER_UPLOAD = MasterUpload(
    "masters/manufacturer",
    WorkbookLayout(
        {"Manufacturer": "manufacturer", "Maker_Code": "maker_code", "Origin": "origin"}
    ),
    "stg_manufacturer_master",
)
CLASS_MAP_UPLOAD = MasterUpload(
    "masters/atc",
    WorkbookLayout({"ATC": "atc", "ItemClassGroup": "item_class_group"}),
    "map_atc_group",
)
MARKET_FEED_FOLDER = "market"


class Masters(NamedTuple):
    """The lookup tables that classify a sale: product to ATC code, and ATC code to market class."""

    products: DataFrame
    class_map: DataFrame

    @classmethod
    def scan(cls, spark: SparkSession, data_dir: str) -> Masters:
        return cls(*scan_tables(spark, data_dir, "stg_product_master", "map_atc_group"))

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Masters:
        uploads = (PRODUCT_UPLOAD, CLASS_MAP_UPLOAD)
        return cls(*[warehouse.table(upload.table).read() for upload in uploads])


def order_view(order_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customer name and region onto order lines, with one row per matching customer row."""
    projected = order_lines.select("order_no", "cust_code", "qty", "amt")
    joined = join_dimension(projected, customers, "cust_code", ["cust_name", "region"])
    return joined.select("order_no", "cust_code", "cust_name", "region", "qty", "amt")


def market_fact(
    sales: DataFrame, masters: Masters, unmatched: str = "keep"
) -> DataFrame:
    """Enrich sales with brand, ATC code, ingredient and market class.

    The manufacturer comes from the sales record, not the product master.
    """
    lookup = build_product_class_lookup(masters, unmatched)
    return classify(sales.select(*SALE_CONTENT), [lookup], unmatched).select(
        *MARKET_FACT_COLUMNS
    )


def build_product_class_lookup(masters: Masters, unmatched: str = "keep") -> Lookup:
    """Pre-join the product master and class map so that sales need only one join."""
    products = masters.products.select("product", "brand", "atc", "ingredient")
    product_classes = classify(
        products, [Lookup(masters.class_map, "atc", ["item_class_group"])], unmatched
    )
    return Lookup(product_classes, "product", product_classes.columns[1:])


def market_fact_by_period(sales: DataFrame, masters: Masters) -> DataFrame:
    """Return the `market_fact` rows, repartitioned for a write partitioned by `datekey`.

    Only the narrow sales rows are shuffled, once, before the join adds columns and fans out rows.
    If the lookup can be broadcast, sales are partitioned by period. Otherwise they are
    co-partitioned with the lookup by product, and each task writes one file per period it holds.
    """
    sales = sales.select(*SALE_CONTENT)
    lookup = MeasuredLookup.of(build_product_class_lookup(masters), derived=True)
    if not lookup.small:
        return lookup.attach_in(lookup.layout(sales), sales, "left").select(
            *MARKET_FACT_COLUMNS
        )

    fanout = lookup.rows.groupBy("product").agg(F.sum(lookup.copies()).alias("factor"))
    weighted_sales = sales.join(
        broadcast(fanout.filter("factor > 1")), "product", "left"
    )
    period_sizes = weighted_sales.groupBy("datekey").agg(
        F.sum(coalesce("factor", lit(1)))
    )
    return lookup.attach(
        repartition_balanced(sales, "datekey", period_sizes), "left"
    ).select(*MARKET_FACT_COLUMNS)


def market_totals(
    sales: DataFrame, masters: Masters, by: Sequence[str] = ()
) -> DataFrame:
    """Compute market fact totals by product, class and `by`, without building the fact table.

    The result includes `fact_rows`, `filled_amt`, `brand`, `atc`, `item_class_group` and `gap`,
    the reason a class is null: 'no_master', 'no_atc', 'no_map' or 'blank_class'.
    """
    products = masters.products.withColumn("in_master", lit(True))
    class_map = masters.class_map.withColumn("in_map", lit(True))
    lookups = [
        Lookup(products, "product", ["in_master", "brand", "atc"]),
        Lookup(class_map, "atc", ["in_map", "item_class_group"]),
    ]
    totals = classified_totals(sales, lookups, by, "filled_amt")
    return totals.withColumn("gap", _first_gap_reason()).drop("in_master", "in_map")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest master request for each product, breaking ties by `patch_id`."""
    valid_requests = requests.filter(col("product").isNotNull())
    return max_row_per_key(valid_requests, "product", ["submitted_at", "patch_id"])


def deduplicate_class_map(class_map: DataFrame) -> Lookup:
    """Keep one class per ATC code: the first non-null value in code point order."""
    deduplicated = class_map.groupBy("atc").agg(
        F.min("item_class_group").alias("item_class_group")
    )
    return Lookup(deduplicated, "atc", ["item_class_group"])


def step_has_status(step: str, status: str) -> Column:
    """Return a predicate matching load log rows with the given step and status."""
    return (col("step") == step) & (col("status") == status)


def _first_gap_reason() -> Column:
    return (
        when(col("in_master").isNull(), "no_master")
        .when(col("atc").isNull(), "no_atc")
        .when(col("in_map").isNull(), "no_map")
        .when(col("item_class_group").isNull(), "blank_class")
    )
