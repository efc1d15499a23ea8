"""Graph traversal for table lineage.

`edges` must be distinct (source, target) rows with no nulls or self-loops. Traversals terminate
even on cyclic graphs and checkpoint each iteration, so executor loss costs only one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from starcheck.frames import union_with_label, union_all
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint, checkpoint_and_count


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (source, target) pair with its shortest path length, `hops`.

    Each iteration doubles the search depth, so a path of n edges takes about log2(n) iterations.
    """
    paths = checkpoint(edges.withColumn("hops", lit(1)))
    depth = 1
    while True:
        # Any longer shortest path starts with a shortest path of exactly `depth` edges.
        prefixes = paths.filter(col("hops") == depth).select(
            "source", col("target").alias("via")
        )
        if prefixes.isEmpty():
            return paths
        extended_paths = (
            lookup_join(prefixes, paths.withColumnRenamed("source", "via"), "via")
            .filter(col("source") != col("target"))
            .select("source", "target", (col("hops") + depth).alias("hops"))
        )
        pairs = paths.unionByName(extended_paths).groupBy("source", "target")
        paths = checkpoint(pairs.agg(F.min("hops").alias("hops")))
        depth *= 2


def find_reachable(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (origin, target, hops) for nodes reachable from each `origin`, itself at 0 hops.

    The breadth-first search visits only the subgraph downstream of the origins.
    """
    seeds = origins.select("origin", col("origin").alias("target")).distinct()
    return propagate_min(
        seeds.withColumn("hops", lit(0)), edges, "hops", col("hops") + 1
    )


def propagate_min(
    seeds: DataFrame, edges: DataFrame, value_col: str, next_value: Column
) -> DataFrame:
    """Propagate each seed row downstream from its `target`, keeping the minimum `value_col` per key.

    All other columns form the key, and `next_value` is the value after traversing one edge. Each
    iteration retains only improved rows and looks up earlier results only for its candidate keys.
    """
    edges = checkpoint(edges)
    key = [name for name in seeds.columns if name != value_col]
    min_value = F.min(value_col).alias(value_col)
    frontiers = [checkpoint(seeds)]
    while True:
        propagated = lookup_join(
            edges, frontiers[-1].withColumnRenamed("target", "source"), "source"
        )
        per_key = propagated.withColumn(value_col, next_value).groupBy(*key)
        candidates, row_count = checkpoint_and_count(per_key.agg(min_value))
        if row_count:
            previous = lookup_join(union_all(frontiers), candidates, key, "left_semi")
            grouped = union_with_label(
                {"earlier": previous, "offer": candidates}, "_from"
            ).groupBy(*key)
            minimums = grouped.agg(F.min(struct(value_col, "_from")).alias("_best"))
            improved = minimums.filter("_best._from = 'offer'").select(
                *key, f"_best.{value_col}"
            )
            frontier, row_count = checkpoint_and_count(improved)
        if not row_count:
            return union_all(frontiers).groupBy(*key).agg(min_value)
        frontiers.append(frontier)


def topological_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its in-degree (`source_cnt`), level (`wave`) and `blocked` flag.

    The level is the length of the longest path to the node, one more than its highest source's.
    Each level is checkpointed once, and only nodes with some but not all sources processed carry
    over. Nodes on or downstream of a cycle are blocked and have a null `wave`.
    """
    edges = checkpoint(edges)
    node_dfs = [
        nodes.select("node"),
        edges.select(col("target").alias("node"), "source"),
    ]
    in_degrees = checkpoint(
        union_all(node_dfs).groupBy("node").agg(count("source").alias("source_cnt"))
    )
    in_edges = checkpoint(
        lookup_join(edges.withColumnRenamed("target", "node"), in_degrees, "node")
    )

    is_ready = col("arrived") == col("source_cnt")
    frontier = in_degrees.filter("source_cnt = 0").withColumn("arrived", lit(0))
    levels = []
    while not (ready := frontier.filter(is_ready).select("node")).isEmpty():
        levels.append(ready.withColumn("wave", lit(len(levels))))
        successors = lookup_join(in_edges, ready.toDF("source"), "source").withColumn(
            "arrived", lit(1)
        )
        grouped = union_all([frontier.filter(~is_ready), successors]).groupBy(
            "node", "source_cnt"
        )
        frontier = checkpoint(grouped.agg(F.sum("arrived").alias("arrived")))

    agg_exprs = [F.max(name).alias(name) for name in ("source_cnt", "wave")]
    all_nodes = in_degrees.withColumn("wave", lit(None).cast("int"))
    node_levels = union_all([all_nodes, *levels]).groupBy("node").agg(*agg_exprs)
    return node_levels.withColumn("blocked", col("wave").isNull())
