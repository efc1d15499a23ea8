"""ML-based checks, evaluated on held-out data and injected faults."""

import random
import shutil
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, mode, when

from starcheck import schemas
from starcheck.frames import create_local_df
from starcheck.learning.expected_amounts import (
    forecast_amounts,
    learned_expected_amounts,
)
from starcheck.learning.product_classes import (
    ClassModel,
    labelled_products,
    learned_master_class_audit,
    learned_orphan_class,
)
from starcheck.model import Masters, market_fact
from starcheck.plans import dry_runs, holds, market
from starcheck.plans.staging import import_tables
from starcheck.sources.tables import scan_table
from tests.support.awkward import JAN
from tests.support.tables import to_multiset, fetch_sql_rows, write_tables

CLASS_MAP = [("H", "Heart"), ("S", "Skin")]
PRODUCTS_WITH_CLASS_SUFFIX = [
    (f"{stem}{suffix} {strength}", f"{stem}{suffix}", "Maker", code, None)
    for code, suffix in [("H", "pril"), ("S", "derm")]
    for stem in ["Ala", "Bo", "Cu", "Dexa", "Efi"]
    for strength in ["5mg", "10mg", "20mg"]
]


def test_classifier_outperforms_majority_class_baseline(spark, medium_dir):
    audit = learned_master_class_audit(spark, medium_dir).collect()
    ((majority_class, majority_count),) = Counter(
        row.item_class_group for row in audit
    ).most_common(1)
    assert mean(not row.suspect for row in audit) > majority_count / len(audit) + 0.6
    assert mean(row.suspicion for row in audit if row.suspect) > 0.7
    assert mean(row.suspicion for row in audit if not row.suspect) < 0.2

    predictions = learned_orphan_class(spark, medium_dir).collect()
    labelled_rows = [row for row in predictions if row.requested_class]
    baseline = mean(row.requested_class == majority_class for row in labelled_rows)
    assert (
        mean(row.requested_class == row.predicted_class for row in labelled_rows)
        > baseline + 0.5
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_product_label_does_not_leak_into_its_prediction(spark, tmp_path):
    def run_audit(output_dir, master_rows):
        data_dir = write_tables(
            output_dir, stg_product_master=master_rows, map_atc_group=CLASS_MAP
        )
        return {
            row.product: row
            for row in learned_master_class_audit(spark, data_dir).collect()
        }

    product, brand, *_ = PRODUCTS_WITH_CLASS_SUFFIX[0]
    clean_audit = run_audit(tmp_path / "right", PRODUCTS_WITH_CLASS_SUFFIX)
    mislabelled_row = (product, brand, "Maker", "S", None)
    mislabelled_audit = run_audit(
        tmp_path / "wrong", [mislabelled_row, *PRODUCTS_WITH_CLASS_SUFFIX[1:]]
    )
    assert [name for name, row in mislabelled_audit.items() if row.suspect] == [product]
    assert mislabelled_audit[product].suspicion == pytest.approx(
        1 - clean_audit[product].suspicion
    )


def test_saved_model_classifies_unseen_products(spark, warehouse):
    masters = Masters(
        create_local_df(spark, PRODUCTS_WITH_CLASS_SUFFIX, schemas.PRODUCT),
        create_local_df(spark, CLASS_MAP, schemas.CLASS_MAP),
    )
    ClassModel.train(warehouse, labelled_products(masters))
    unseen_rows = [
        (name, None, None, None) for name in [" ZOPRIL 5mg", "Ｚｏｄｅｒｍ", ""]
    ]
    schema = "product string, brand string, manufacturer string, label string"
    products = create_local_df(spark, unseen_rows, schema)
    predictions = sorted(ClassModel.load(warehouse).predict(products).collect())
    assert [row.predicted_class for row in predictions] == ["Heart", "Heart", "Skin"]
    assert [row.confidence > 0.8 for row in predictions] == [False, True, True]


@pytest.mark.parametrize("labelled, proposal", [(0, (None, None)), (1, ("Heart", 1.0))])
def test_classifier_handles_zero_or_one_training_example(
    spark, tmp_path, labelled, proposal
):
    data_dir = write_tables(
        tmp_path,
        stg_product_master=PRODUCTS_WITH_CLASS_SUFFIX[:labelled],
        map_atc_group=CLASS_MAP,
        raw_market_sales=[
            (None, product, None, None, None, None) for product in ("New", None)
        ],
    )
    assert learned_orphan_class(spark, data_dir).collect() == [("New", *proposal, None)]
    audit = learned_master_class_audit(spark, data_dir).collect()
    assert [row.predicted_class for row in audit] == ["Heart"] * labelled


def test_forecast_outperforms_previous_month_baseline_with_calibrated_interval(
    spark, medium_dir
):
    rows = learned_expected_amounts(spark, medium_dir).collect()
    forecast_error = sum(abs(row.expected_amt - row.actual_amt) for row in rows)
    assert forecast_error < 0.9 * sum(
        abs(row.prev_amt - row.actual_amt) for row in rows
    )
    assert 0.05 < mean(row.unexpected for row in rows) < 0.15
    assert all(row.low_amt <= row.expected_amt <= row.high_amt for row in rows)


def test_target_month_does_not_leak_into_forecast(spark, small_dir):
    sales = scan_table(spark, small_dir, "raw_market_sales")
    history = sales.filter("datekey < '20260101'").repartition(5)
    predictions = [
        to_multiset(forecast_amounts(df, "20260101").drop("actual_amt", "unexpected"))
        for df in (sales, history)
    ]
    assert predictions[0] == predictions[1]


def test_sale_forty_months_earlier_affects_forecast(spark):
    months = [
        f"{year}{month:02}01" for year in range(2021, 2026) for month in range(1, 13)
    ]
    # Sales that oscillate from month to month are best predicted by a long-term average.
    oscillating_sales = [
        (month, 10**6 + i % 2 * 10**6) for i, month in enumerate(months)
    ]
    rows = [
        (month, name, "Maker", amount)
        for name in "AB"
        for month, amount in oscillating_sales
    ]
    sales = create_local_df(
        spark, [*rows, ("20220901", "B", "Maker", 10**5)], schemas.SALE
    )
    forecasts = dict(
        forecast_amounts(sales, "20260101").select("product", "expected_amt").collect()
    )
    assert forecasts["B"] > forecasts["A"] > 10**6


def test_forecast_handles_edge_case_rows(spark, awkward_dir):
    forecast_df = learned_expected_amounts(spark, awkward_dir)
    assert to_multiset(
        forecast_df.select("product", "prev_amt", "actual_amt")
    ) == to_multiset(
        fetch_sql_rows(
            awkward_dir,
            """
            SELECT product, sum(filled_amt) FILTER (datekey = '20251201') AS earlier,
                   coalesce(sum(filled_amt) FILTER (datekey = '20260101'), 0)
            FROM raw_market_sales WHERE product IS NOT NULL GROUP BY ALL HAVING earlier > 0
            UNION ALL SELECT 'Maker', 0, 0
            """,
        )
    )
    assert to_multiset(forecast_df.select(col("expected_amt") == col("prev_amt"))) == {
        (True,): 4
    }


def test_anomalous_deliveries_are_held_with_correct_reason(spark, warehouse, tmp_path):
    rng = random.Random(3)

    def make_delivery():
        return [
            (
                "20260101",
                "Listed" if rng.random() < 0.93 else "New",
                "M",
                rng.randint(50, 950),
            )
            for _ in range(rng.randint(270, 330))
        ]

    # Synthetic anomalous deliveries, keyed by the feature expected to flag each one.
    anomalies = {
        "log_rows": make_delivery()[:60],
        "log_typical_amount": [(*row[:3], row[3] // 40) for row in make_delivery()[1:]]
        + [("20260101", "Listed", "Maker", 150_000)],
        "log_mean_amount": [*make_delivery(), ("20260101", "Listed", "Maker", 10**9)],
        "null_amount_share": [(*row[:3], None) for row in make_delivery()],
        "orphan_share": [(row[0], row[1].upper(), *row[2:]) for row in make_delivery()],
        "bad_period_share": [("2026-01", *row[1:]) for row in make_delivery()],
    }
    deliveries = [*anomalies.values(), *[make_delivery() for _ in range(60)]]
    data_dir = write_tables(
        tmp_path,
        raw_market_sales=[
            (*row, i, JAN) for i, rows in enumerate(deliveries) for row in rows
        ]
        + [(None,) * 6],
        stg_product_master=[("Listed", None, None, None, None)] * 2,
    )

    sales = scan_table(spark, data_dir, "raw_market_sales")
    masters = Masters.scan(spark, data_dir)
    import_tables(warehouse, data_dir, ["raw_market_sales"])
    holds.hold_deliveries(warehouse, masters, holds.hold_unusual)
    held = warehouse.table(holds.DELIVERY_VERDICTS).read().filter("held")
    assert to_multiset(held.select("delivery_id", "trait")) == to_multiset(
        enumerate(anomalies)
    )
    released = sales.filter(f"delivery_id IS NULL OR delivery_id >= {len(anomalies)}")
    assert to_multiset(warehouse.table(market.MARKET_FACT).read()) == to_multiset(
        market_fact(released, masters)
    )


def test_anomalous_delivery_is_held_with_few_false_positives(
    spark, medium_dir, tmp_path
):
    sales = scan_table(spark, medium_dir, "raw_market_sales")
    (anomalous_id,) = sales.agg(mode("delivery_id", True)).first()
    # Inject a synthetic unit error into one delivery.
    amount = col("filled_amt") * when(
        col("delivery_id") == anomalous_id, 1000
    ).otherwise(1)
    sales.withColumn("filled_amt", amount).write.parquet(
        str(tmp_path / "raw_market_sales.parquet")
    )
    shutil.copy(f"{medium_dir}/stg_product_master.parquet", tmp_path)

    verdicts = dry_runs.learned_delivery_anomalies(spark, str(tmp_path)).collect()
    assert mean(row.held for row in verdicts) < 0.05
    assert anomalous_id in {row.delivery_id for row in verdicts if row.held}
    for row in verdicts:
        assert row.held_rows == row.row_cnt * row.held == row.row_cnt - row.sale_rows
