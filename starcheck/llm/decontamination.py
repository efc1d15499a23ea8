"""Detect benchmark items in documents using size-partitioned MinHash containment search.

Candidates are generated from MinHash signatures (see `containment`), then verified against the
document's full shingle set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from starcheck.frames import unique_column_name
from starcheck.functions.keys import quoted
from starcheck.llm.batches import map_text_chunks
from starcheck.llm.columns import sanitized_text_column
from starcheck.llm.containment import ContainmentRule, ContainmentIndex
from starcheck.llm.containment_join import join_containment
from starcheck.operators.skew import computed_join

_ITEM_OVERHEAD_BYTES = 64


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    index_bytes: int = 16 << 20,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "matches",
) -> DataFrame:
    """Annotate each row with items that have at least `threshold` of their shingles in its text.

    `output` is an array of (item_id, shared, containment) sorted by item id, and overwrites any
    column of that name. Shingles are `width` words long; words are lowercased alphanumeric runs.
    There are no false positives, and the false negative probability is at most `miss_rate`.

    The total item size is computed first. If it is within `index_bytes`, the items are shipped to
    tasks as an in-memory index and the documents are scanned once, without a shuffle. Otherwise the
    search falls back to `containment_join`, which ships only a Bloom filter of that size.

    Documents and items with null text or no words never match. An item shorter than `width` words
    matches only a text of exactly those words. Items are deduplicated, duplicate documents are
    preserved, and ids may be null. If there are no items, every output array is empty.
    """
    rule = ContainmentRule(width, threshold, miss_rate)
    items = items.select(
        col(quoted(item_id)).alias("id"), sanitized_text_column(item_text).alias("text")
    ).distinct()
    estimated_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    if estimated_bytes <= index_bytes:
        index = ContainmentIndex(items.toArrow(), rule)
        match_type = f"struct<item_id: {items.dtypes[0][1]}, shared: bigint, containment: double>"
        return docs.withColumn(
            output,
            map_text_chunks(
                index.search, f"array<{match_type}>", sanitized_text_column(text)
            ),
        )

    digest_col, matches_col = (
        unique_column_name(name, docs) for name in ("_digest", "_found")
    )
    keyed_docs = docs.withColumn(
        digest_col, unhex(sha2(sanitized_text_column(text), 256)).substr(1, 16)
    )
    texts = keyed_docs.select(
        col(digest_col).alias("doc"), sanitized_text_column(text).alias("text")
    )
    matches = (
        join_containment(texts, items, rule, index_bytes)
        .groupBy(col("doc").alias(digest_col))
        .agg(
            collect_list(struct("item_id", "shared", "containment")).alias(matches_col)
        )
    )
    joined = computed_join(keyed_docs, matches, digest_col, "left")
    return joined.withColumn(output, coalesce(sort_array(matches_col), array())).drop(
        digest_col, matches_col
    )


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` with no `find_benchmark_items` match, unchanged."""
    matches_col = unique_column_name("_matches", docs)
    annotated_docs = find_benchmark_items(docs, items, output=matches_col, **options)
    return annotated_docs.filter(size(matches_col) == 0).drop(matches_col)
