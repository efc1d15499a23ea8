"""Detect anomalous market deliveries so they can be excluded from the fact table.

The history is unlabeled and contains some bad deliveries, so baselines use statistics that are
robust to a minority of outliers: the median and interquartile range of each feature. A delivery
is scored by its most anomalous feature, which also serves as the reason for holding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from starcheck.frames import aggregate_records
from starcheck.functions.measures import ratio, total
from starcheck.functions.periods import is_month
from starcheck.model import SALE_CONTENT
from starcheck.operators.loads import rebuild_table
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.warehouse import Warehouse

DELIVERY_BASELINES_TABLE = "delivery_norms"
HOLD_THRESHOLD = 6.0
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Lower bounds on the spread, so deviations of about 1% are not flagged even with a uniform history.
MIN_LOG_SPREAD, MIN_SHARE_SPREAD = 0.02, 0.002


def screen_deliveries(
    warehouse: Warehouse, sales: DataFrame, master: DataFrame
) -> DataFrame:
    """Fit and save baselines from all deliveries in `sales`, then score each against them."""
    features = checkpoint(extract_delivery_features(sales, master))
    return score_deliveries(features, fit_baselines(warehouse, features))


def extract_delivery_features(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Return one `value` per delivery and feature (`trait`), with delivery `row_cnt` and `amt`.

    Row count and amount features are log-scaled, so halving and doubling are equally anomalous.
    The other features are fractions of the delivery's rows.
    """
    amount = col("filled_amt")
    defect_conditions = {
        "null_amount": amount.isNull(),
        "zero_or_negative_amount": amount <= 0,
        "null_product": col("product").isNull(),
        "null_manufacturer": col("manufacturer").isNull(),
        "bad_period": ~coalesce(is_month(col("datekey")), lit(False)),
        "orphan": col("listed").isNull(),
    }
    master_products = master.select("product", lit(True).alias("listed")).distinct()
    row_count = count("*")
    abs_amount = F.abs(amount.cast("double"))
    features = {
        "log_rows": log(row_count),
        "log_mean_amount": log1p(avg(abs_amount)),
        "log_typical_amount": avg(when(amount > 0, log(abs_amount))),
        **{
            f"{defect}_share": ratio(count_if(condition), row_count)
            for defect, condition in defect_conditions.items()
        },
    }
    feature_structs = [
        struct(
            row_count.alias("row_cnt"),
            total(amount).alias("amt"),
            lit(feature).alias("trait"),
            F.round(value, 9).alias("value"),
        )
        for feature, value in features.items()
    ]
    delivered_sales = sales.filter("delivery_id IS NOT NULL").select(
        "delivery_id", *SALE_CONTENT
    )
    joined = lookup_join(delivered_sales, master_products, "product", "left")
    return aggregate_records(joined, feature_structs, ["delivery_id"]).filter(
        "value IS NOT NULL"
    )


def fit_baselines(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Write each feature's `normal_value` and `spread` to `delivery_norms` and return the table."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75])
    baselines = features.groupBy("trait").agg(
        quartiles[1].alias("normal_value"),
        ((quartiles[2] - quartiles[0]) / IQR_PER_STDDEV).alias("spread"),
    )
    rebuild_table(baselines, warehouse.table(DELIVERY_BASELINES_TABLE))
    return warehouse.table(DELIVERY_BASELINES_TABLE).read()


def score_deliveries(
    features: DataFrame, baselines: DataFrame, threshold: float = HOLD_THRESHOLD
) -> DataFrame:
    """Return each delivery's most anomalous feature, its `score` (a robust z-score) and `held`."""
    # Safe to broadcast: there is one baseline row per feature.
    scored = features.join(broadcast(baselines), "trait").withColumn(
        "score", _anomaly_score()
    )
    return (
        scored.groupBy("delivery_id", "row_cnt", "amt")
        .agg(F.max(struct("score", "trait", "value", "normal_value")).alias("oddest"))
        .select("delivery_id", "row_cnt", "amt", "oddest.*")
        .withColumn("held", col("score") >= threshold)
    )


def _anomaly_score() -> Column:
    """Return a robust z-score. Defect rates are one-sided and allow for small-sample noise."""
    baseline = col("normal_value")
    row_count = col("row_cnt")
    deviation = col("value") - baseline
    sampling_error = sqrt(baseline * (1 - baseline) / row_count) + 1 / row_count
    return when(
        col("trait").endswith("_share"),
        greatest(deviation, lit(0.0))
        / greatest("spread", sampling_error, lit(MIN_SHARE_SPREAD)),
    ).otherwise(F.abs(deviation) / greatest("spread", lit(MIN_LOG_SPREAD)))
