"""Forecast each product's monthly sales amount from its history.

High-volume products are stable and best predicted by recent months, while low-volume products are
noisy and need a longer average. Products are therefore grouped into size bands, and a backtest over
all earlier months selects each band's forecaster. The backtest errors give the band's prediction
interval (conformal prediction). No months or amounts are excluded; older ones are down-weighted.
Only per-band sums and a log-scale error histogram are collected to the driver.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    rint,
    sequence,
    signum,
    sort_array,
    sqrt,
    struct,
)

from starcheck.frames import create_local_df
from starcheck.functions.measures import total, sum_if
from starcheck.functions.periods import MONTH_PATTERN, month_index
from starcheck.runtime import checkpoint, shuffle_partitions
from starcheck.sources.tables import scan_table

# Each forecaster is an exponential moving average, given as (smoothing, root). Smoothing is the
# weight of the latest month. Averaging roots of the amounts dampens data entry errors without
# discarding them. The first forecaster also determines the product's size band.
FORECASTERS = tuple(product((0.25, 0.03, 0.1, 0.16, 0.4, 0.6), (2, 1)))
BAND_RATIO, BANDS = 4.0, 33
# Weight of each backtest month relative to the following month.
BACKTEST_DECAY = 0.8
# Each band's errors are blended with a prior pooled over all bands, weighted as this many samples.
POOLED_CASES = 50
ERROR_STEP = 0.02


class SizeBand(NamedTuple):
    """Fitted parameters for one size band. `low` and `high` are in units of typical error."""

    band: int
    forecaster: int = 0
    typical_error: float = 1.0
    low: float = 0.0
    high: float = 0.0


BAND_SCHEMA = "band int, forecaster int, typical_error double, low double, high double"


def learned_expected_amounts(
    spark: SparkSession, data_dir: str, datekey: str = "20260101"
) -> DataFrame:
    """Compare each product's actual amount for the month with its prediction interval."""
    return forecast_amounts(scan_table(spark, data_dir, "raw_market_sales"), datekey)


def forecast_amounts(
    sales: DataFrame, datekey: str, coverage: float = 0.9
) -> DataFrame:
    """Forecast each product sold before `datekey`, with a prediction interval at `coverage`.

    The target month is used only for comparison, and later months are not read.
    """
    if not re.fullmatch(MONTH_PATTERN, datekey):
        raise ValueError(f"not a month written as yyyyMM01: {datekey!r}")
    forecasts = checkpoint(_build_forecasts(sales, datekey))
    bands = _fit_bands(forecasts.filter("months_back > 0"), coverage)
    expected = col("expected")
    error_unit = col("error_unit")
    min_lower_bound = least(expected, lit(0.0))
    return (
        _apply_bands(forecasts.filter("months_back = 0"), bands)
        .select(
            "product",
            "prev_amt",
            "actual_amt",
            expected.alias("expected_amt"),
            greatest(expected + col("low") * error_unit, min_lower_bound).alias(
                "low_amt"
            ),
            (expected + col("high") * error_unit).alias("high_amt"),
        )
        .withColumn(
            "unexpected", ~col("actual_amt").between(col("low_amt"), col("high_amt"))
        )
    )


def _build_forecasts(sales: DataFrame, datekey: str) -> DataFrame:
    """Compute every forecaster's prediction for each product and month after its first sale."""
    months_ago = month_index(lit(datekey)) - month_index(col("datekey"))
    # Each product's history has one entry per month with sales.
    histories = (
        sales.filter(col("product").isNotNull() & (col("datekey") <= datekey))
        .groupBy("product", "datekey")
        .agg(total("filled_amt").alias("amt"), months_ago.alias("ago"))
        .filter("ago IS NOT NULL")
        # Each product explodes into many rows, so AQE must not coalesce partitions by input size.
        .repartition(shuffle_partitions(sales.sparkSession), "product")
        .groupBy("product")
        .agg(sort_array(collect_list(struct("ago", "amt"))), F.max("ago"))
        .toDF("product", "months", "age")
        .filter("age > 0")
    )
    lag = col("lag")
    size = F.abs(col("forecasts")[0]) + 1
    return (
        histories.withColumn("months_back", explode(sequence(lit(0), col("age") - 1)))
        .select("product", "age", "months_back", inline("months"))
        .withColumn("lag", col("ago") - col("months_back"))
        .filter(lag >= 0)
        .groupBy("product", "age", "months_back")
        .agg(
            sum_if(lag == 1, "amt").alias("prev_amt"),
            sum_if(lag == 0, "amt").alias("actual_amt"),
            array(
                *[_exponential_average(*forecaster) for forecaster in FORECASTERS]
            ).alias("forecasts"),
        )
        .withColumns(
            {"band": floor(log(BAND_RATIO, size)).cast("int"), "spread": sqrt(size)}
        )
    )


def _exponential_average(smoothing: float, root: int) -> Column:
    """Return the rounded exponential average from the first sale to the month before the target.

    Months without sales count as zero, so they contribute only to the total weight.
    """
    lag = col("lag")
    log_decay = math.log(1 - smoothing)
    weighted = exp(log_decay * (lag - 1)) * _signed_power(col("amt"), 1 / root)
    total_weight = -expm1(log_decay * (col("age") - col("months_back"))) / smoothing
    return rint(_signed_power(sum_if(lag > 0, weighted) / total_weight, root))


def _signed_power(value: Column, exponent: float) -> Column:
    return (
        value
        if exponent == 1
        else signum(value) * F.abs(value.cast("double")) ** exponent
    )


def _weighted_sum(value: Column) -> Column:
    """Sum backtest samples with time decay, using decimals so the result is order-independent."""
    weighted = value * F.pow(BACKTEST_DECAY, "months_back")
    return F.sum(weighted.cast("decimal(28, 6)")).cast("double")


def _fit_bands(backtest: DataFrame, coverage: float) -> list[SizeBand]:
    bands = _select_forecasters(backtest)
    scaled_error = (
        asinh((col("actual_amt") - col("expected")) / col("error_unit")) / ERROR_STEP
    )
    error_bin = (signum(scaled_error) * ceil(F.abs(scaled_error))).cast("int")
    histogram = (
        _apply_bands(backtest, bands)
        .groupBy("band", error_bin)
        .agg(_weighted_sum(lit(1)))
    )
    errors_by_band = defaultdict(Counter)
    for band, bin_index, weight in sorted(histogram.collect()):
        errors_by_band[band][math.sinh(bin_index * ERROR_STEP)] = weight
    pooled = sum(errors_by_band.values(), Counter()) or Counter([0.0])
    scale = POOLED_CASES / pooled.total()
    prior = Counter({error: weight * scale for error, weight in pooled.items()})

    def fit_interval(band: SizeBand) -> SizeBand:
        quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
        errors, weights = zip(*(errors_by_band[band.band] + prior).items())
        low, high = np.quantile(
            errors, quantiles, weights=weights, method="inverted_cdf"
        )
        return band._replace(low=min(float(low), 0.0), high=max(float(high), 0.0))

    return [fit_interval(band) for band in bands]


def _select_forecasters(backtest: DataFrame) -> list[SizeBand]:
    """Select each band's most accurate forecaster. Empty bands use the nearest fitted band."""
    abs_error_sums = [
        _weighted_sum(F.abs(col("actual_amt") - col("forecasts")[i]))
        for i in range(len(FORECASTERS))
    ]
    scores = backtest.groupBy("band").agg(
        array(*abs_error_sums), _weighted_sum(col("spread"))
    )
    fitted_bands = [
        SizeBand(band, int(np.argmin(errors)), max(min(errors), 1.0) / max(spread, 1.0))
        for band, errors, spread in sorted(scores.collect())
    ]

    def find_nearest_band(band: int) -> SizeBand:
        return min(
            fitted_bands,
            key=lambda other: abs(other.band - band),
            default=SizeBand(band),
        )

    return [find_nearest_band(band)._replace(band=band) for band in range(BANDS)]


def _apply_bands(forecasts: DataFrame, bands: list[SizeBand]) -> DataFrame:
    """Add `expected` and `error_unit`. Within a band, errors scale with the square root of size."""
    # Safe to broadcast: there are always exactly BANDS rows.
    band_params = create_local_df(forecasts.sparkSession, bands, BAND_SCHEMA)
    return forecasts.join(broadcast(band_params), "band").withColumns(
        {
            "expected": get("forecasts", "forecaster"),
            "error_unit": col("typical_error") * col("spread"),
        }
    )
