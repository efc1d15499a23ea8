"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, posexplode

from starcheck.llm.arrays import label_components
from starcheck.operators.skew import computed_join
from starcheck.runtime import compact_checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component, given (node, root) edges.

    Returns (node, root) for all non-root nodes. The number of steps is logarithmic in path length,
    and no step collects a node's neighbours, so components can be arbitrarily large.
    """
    edges_df = edges_df.select("node", "root").distinct()
    edges_df = _checkpoint_edges(
        edges_df.mapInArrow(_contract_batches, "node bigint, root bigint")
    )
    while not _is_star_forest(edges_df):
        edges_df = _checkpoint_edges(
            _small_star(_checkpoint_edges(_large_star(edges_df)))
        )
    return edges_df


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve components locally within each batch to reduce the number of distributed steps."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [col.to_numpy() for col in batch.columns], return_inverse=True
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[label_components(len(nodes), *endpoints)]}
        )


def _checkpoint_edges(edges_df: DataFrame) -> DataFrame:
    return compact_checkpoint(
        edges_df.filter(F.col("node") != F.col("root")).distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("is_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("edges"), F.min("is_root").alias("is_root")
    )
    return degrees_df.filter("edges > 1 AND is_root = 0").count() == 0


def _min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined_df = computed_join(
        edges_df, _min_roots(edges_df).toDF("root", "least"), "root", "left"
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    return computed_join(edges_df, _min_roots(edges_df), "node").select(
        explode(array("node", "root")).alias("node"), F.col("least").alias("root")
    )
