"""End-to-end detection and repair of one drug strength missing from the product master."""

import pytest

from starcheck import schemas
from starcheck.errors import GateFailed
from starcheck.frames import create_local_df
from starcheck.model import Masters
from starcheck.operators.coverage import (
    orphan_impact,
    sales_summary,
    unclassified_share,
)
from starcheck.operators.filters import filter_slice, search_master
from starcheck.operators.gates import assert_no_orphans
from starcheck.operators.loads import rebuild_table
from starcheck.plans import market
from starcheck.plans.masters import PRODUCT_MASTER
from tests.support.awkward import JAN
from tests.support.tables import to_multiset

# Product, manufacturer, ATC code and monthly sales amount in millions.
PRODUCTS = [
    ("X tablet A", "M", "ATC-01", 410),
    ("X tablet B", "M", "ATC-01", 520),
    ("X tablet C", "M", "ATC-01", 180),
    ("X tablet D", "M", "ATC-01", 260),
    ("Y tablet", "N", "ATC-02", 900),
    ("Z capsule", "K", "ATC-03", 300),
]
CLASSES = [("ATC-01", "combination"), ("ATC-02", "single-agent"), ("ATC-03", "other")]
MISSING_PRODUCT = "X tablet D"


@pytest.fixture
def sales(spark):
    rows = [
        ("20260101", name, mfr, amount * 10**6) for name, mfr, _, amount in PRODUCTS
    ]
    return create_local_df(spark, rows, schemas.SALE)


@pytest.fixture
def masters(spark, warehouse, sales):
    master_products = [product for product in PRODUCTS if product[0] != MISSING_PRODUCT]
    rows = [(name, name[0], mfr, atc, None) for name, mfr, atc, _ in master_products]
    rebuild_table(
        create_local_df(spark, rows, schemas.PRODUCT), warehouse.table(PRODUCT_MASTER)
    )
    rebuild_table(
        create_local_df(spark, CLASSES, schemas.CLASS_MAP),
        warehouse.table("map_atc_group"),
    )
    market.rebuild_market_fact(warehouse, sales, Masters.stored(warehouse))
    return Masters.stored(warehouse)


def summarize_brand_sales(warehouse):
    df = filter_slice(
        market.read_market_period(warehouse, "20260101"), like={"product": "X%"}
    )
    return sales_summary(df, ["product", "item_class_group"], "filled_amt").collect()


def get_unclassified_share(warehouse):
    fact_df = warehouse.table(market.MARKET_FACT).read()
    return unclassified_share(fact_df, "item_class_group", "filled_amt").first()


def test_every_check_detects_missing_product(warehouse, sales, masters):
    assert summarize_brand_sales(warehouse) == [
        ("X tablet B", "combination", 520),
        ("X tablet A", "combination", 410),
        (MISSING_PRODUCT, None, 260),
        ("X tablet C", "combination", 180),
    ]
    master_rows = search_master(masters.products, "product", "%X%").collect()
    assert [row.product for row in master_rows] == [
        "X tablet A",
        "X tablet B",
        "X tablet C",
    ]
    orphans_df = orphan_impact(
        sales, masters.products, "product", ["manufacturer"], "filled_amt"
    )
    assert orphans_df.collect() == [(MISSING_PRODUCT, "M", 260_000_000)]
    assert get_unclassified_share(warehouse) == (260_000_000, 2_570_000_000, 0.1012)
    with pytest.raises(GateFailed, match="orphan_rows=1"):
        assert_no_orphans(sales, masters.products, "product")


def test_master_patch_adds_missing_product_and_preserves_total(
    spark, warehouse, sales, masters
):
    request = (1, MISSING_PRODUCT, "X", "M", "ATC-01", None, JAN)
    requests_df = create_local_df(
        spark, [request], schemas.INPUT_TABLES["product_master_patch"]
    )

    for _ in range(2):
        steps = market.patch_and_rebuild(
            warehouse, requests_df, sales, masters.class_map
        )
        assert warehouse.table(PRODUCT_MASTER).read().count() == len(PRODUCTS)
        assert summarize_brand_sales(warehouse)[2] == (
            MISSING_PRODUCT,
            "combination",
            260,
        )
        assert get_unclassified_share(warehouse) == (0, 2_570_000_000, 0.0)
        assert to_multiset(warehouse.table(market.ORPHAN_PRODUCTS).read()) == {}
        assert "amt_diff=0, balanced=True" in steps[2].message
