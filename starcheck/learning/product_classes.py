"""Predict a product's market class from its name, brand and manufacturer.

Drug brands are coined around stems, so a brand's suffix is predictive of its class. Manufacturers
tend to specialize in a few classes, and different strengths of a brand nearly always share a class.

The model is a table of class counts per feature value. A prediction starts from the global class
prior and updates it with increasingly specific features, each weighted by its observation count
(hierarchical Dirichlet smoothing). Training is a single aggregation, the model can be as large as
the product master, and a product's own label can be subtracted for an exact leave-one-out audit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract,
    right,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from starcheck.functions.text import ascii_lower, nfkc
from starcheck.model import Masters, deduplicate_class_map, get_latest_requests
from starcheck.operators.joins import Lookup, classify, find_orphans
from starcheck.operators.loads import rebuild_table
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.tables import scan_tables
from starcheck.sources.warehouse import Warehouse

CLASS_MODEL_TABLE = "product_class_model"

# Smoothing strength per feature: the number of products that carries the same weight as the prior.
# A brand's dosage strengths all repeat its suffix, so suffixes need more smoothing than brands.
SUFFIX_SMOOTHING = {"ending2": 4.0, "ending3": 12.0, "ending4": 24.0}
MANUFACTURER_SMOOTHING = 60.0
BRAND_SMOOTHING = {"brand": 2.0, "first_word": 0.5}
GLOBAL_FEATURE = "all"


class ClassModel(NamedTuple):
    """`counts` holds the number of `products` per feature (`kind`), value (`clue`) and `label`."""

    counts: DataFrame

    @classmethod
    def train(cls, warehouse: Warehouse, labelled_df: DataFrame) -> ClassModel:
        """Count the features of `labelled_products` and persist the model for later months."""
        grouped = _extract_features(labelled_df).groupBy("kind", "clue", "label")
        rebuild_table(
            grouped.agg(F.count("*").alias("products")),
            warehouse.table(CLASS_MODEL_TABLE),
        )
        return cls.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> ClassModel:
        return cls(warehouse.table(CLASS_MODEL_TABLE).read())

    def predict(self, products_df: DataFrame) -> DataFrame:
        """Return (product, label, predicted_class, confidence, label_chance) for distinct products.

        `products_df` has `product`, `brand`, `manufacturer` and `label`. A label must be null
        unless the model was trained on that product with that label, in which case it is excluded
        from the product's own prediction (leave-one-out).
        """
        global_counts_df = self.counts.filter(col("kind") == GLOBAL_FEATURE)
        labels = lit(sorted(row.label for row in global_counts_df.collect())).cast(
            "array<string>"
        )
        counts_by_label = map_from_entries(collect_list(struct("label", "products")))
        feature_counts_df = self.counts.groupBy("kind", "clue").agg(
            counts_by_label.alias("seen")
        )

        def leave_one_out_count(label: Column) -> Column:
            self_count = label.eqNullSafe(col("label")).cast("int")
            return coalesce(try_element_at("seen", label) - self_count, lit(0)).cast(
                "double"
            )

        features = [GLOBAL_FEATURE, *SUFFIX_SMOOTHING, "maker", *BRAND_SMOOTHING]
        zero_counts = transform(labels, lambda _: lit(0.0))
        class_counts_df = (
            lookup_join(
                checkpoint(_extract_features(products_df)),
                feature_counts_df,
                ["kind", "clue"],
                "left",
            )
            .withColumn("counts", transform(labels, leave_one_out_count))
            .groupBy("product", "label")
            .agg(
                *[
                    F.max(when(col("kind") == f, col("counts"))).alias(f)
                    for f in features
                ]
            )
            .withColumns(
                {feature: coalesce(feature, zero_counts) for feature in features}
            )
        )
        probabilities = col("chances")
        best_position = array_position(probabilities, array_max(probabilities))
        return _with_probabilities(class_counts_df).select(
            "product",
            "label",
            get(labels, best_position.cast("int") - 1).alias("predicted_class"),
            array_max(probabilities).alias("confidence"),
            try_element_at(map_from_arrays(labels, probabilities), "label").alias(
                "label_chance"
            ),
        )


def labelled_products(masters: Masters) -> DataFrame:
    """Return master products whose codes map to exactly one market class, given as `label`."""
    class_lookup = Lookup(masters.class_map, "atc", ["item_class_group"])
    return (
        classify(masters.products.filter("product IS NOT NULL"), [class_lookup])
        .groupBy("product")
        .agg(
            F.min("brand").alias("brand"),
            F.min("manufacturer").alias("manufacturer"),
            F.min("item_class_group").alias("label"),
            F.max("item_class_group").alias("last_class"),
        )
        .filter("label = last_class")
        .drop("last_class")
    )


def learned_orphan_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a market class for each sold product that is missing from the product master.

    `requested_class` comes from a pending master request and is included for comparison only.
    """
    sales_df, requests_df = scan_tables(
        spark, data_dir, "raw_market_sales", "product_master_patch"
    )
    masters = Masters.scan(spark, data_dir)
    model = ClassModel.train(Warehouse.scratch(spark), labelled_products(masters))

    manufacturer = col("manufacturer")
    top_manufacturer = F.max(struct(manufacturer.isNotNull(), "count", manufacturer))[
        "manufacturer"
    ]
    sales_counts_df = (
        sales_df.filter("product IS NOT NULL").groupBy("product", manufacturer).count()
    )
    orphans_df = (
        find_orphans(sales_counts_df, masters.products, "product", derived=True)
        .groupBy("product")
        .agg(top_manufacturer.alias("manufacturer"))
        .withColumns({name: lit(None).cast("string") for name in ("brand", "label")})
    )
    requested_df = classify(
        get_latest_requests(requests_df), [deduplicate_class_map(masters.class_map)]
    ).select("product", col("item_class_group").alias("requested_class"))
    predictions_df = model.predict(orphans_df).select(
        "product", "predicted_class", "confidence"
    )
    return predictions_df.join(requested_df, "product", "left")


def learned_master_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each master product's class against its leave-one-out prediction.

    A mistyped code still classifies every sale, so orphan and coverage checks cannot detect it.
    """
    labelled_df = checkpoint(labelled_products(Masters.scan(spark, data_dir)))
    model = ClassModel.train(Warehouse.scratch(spark), labelled_df)
    return model.predict(labelled_df).select(
        "product",
        col("label").alias("item_class_group"),
        "predicted_class",
        (1 - col("label_chance")).alias("suspicion"),
        (col("predicted_class") != col("label")).alias("suspect"),
    )


def _extract_features(products_df: DataFrame) -> DataFrame:
    """Return one row per product and feature (`kind`) with a non-null value (`clue`)."""
    word = col("first_word")
    features = {
        GLOBAL_FEATURE: lit(""),
        **{feature: right(word, lit(int(feature[-1]))) for feature in SUFFIX_SMOOTHING},
        "maker": col("manufacturer"),
        "brand": col("brand"),
        "first_word": word,
    }
    pairs = [struct(lit(k).alias("kind"), v.alias("clue")) for k, v in features.items()]
    first_word = regexp_extract(ascii_lower(nfkc(col("product"))), r"\S+", 0)
    return (
        products_df.withColumn("first_word", first_word)
        .select("product", "label", inline(array(*pairs)))
        .filter("clue IS NOT NULL")
    )


def _with_probabilities(class_counts_df: DataFrame) -> DataFrame:
    """Add `chances`, an array of class probabilities, from each feature's array of class counts."""

    def smoothed_counts(prior_col: str, feature: str, smoothing: float) -> Column:
        return zip_with(
            feature, prior_col, lambda count, prior: count + smoothing * prior
        )

    def normalize(df: DataFrame, weights: Column) -> DataFrame:
        weighted_df = df.withColumn("chances", weights)
        weighted_df = weighted_df.withColumn(
            "sum", aggregate("chances", lit(0.0), lambda acc, x: acc + x)
        )
        return weighted_df.withColumn(
            "chances", transform("chances", lambda w: w / col("sum"))
        )

    df = normalize(
        class_counts_df, transform(GLOBAL_FEATURE, lambda count: count + 1e-6)
    )
    df = df.withColumn("overall", col("chances"))
    for feature, smoothing in SUFFIX_SMOOTHING.items():
        df = normalize(df, smoothed_counts("chances", feature, smoothing))
    # The manufacturer does not refine the suffix, so treat it as independent evidence.
    lift = zip_with(
        smoothed_counts("overall", "maker", MANUFACTURER_SMOOTHING),
        "overall",
        lambda a, b: a / b,
    )
    df = normalize(df, zip_with("chances", lift, lambda a, b: a * b))
    for feature, smoothing in BRAND_SMOOTHING.items():
        df = normalize(df, smoothed_counts("chances", feature, smoothing))
    return df
