"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is materialized, so executor loss recomputes at most one iteration. Neighbours are
only aggregated or joined, never collected into a list, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, union_by_name
from tillbook.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`a`, `b`) with its connected `component`.

    A self-loop only declares the node. Each iteration merges nodes into a neighbour chosen by a
    reseeded hash, so the graph contracts by a constant factor regardless of its diameter and the
    number of iterations is logarithmic.
    """
    edges = materialize(edges.select("a", "b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    label_history = [nodes.withColumn("component", F.col("node"))]

    edges = edges.where(F.col("a") != F.col("b"))
    while not edges.isEmpty():
        label_history.append(
            materialize(_merge_neighbours(edges, seed=len(label_history)))
        )
        edges = materialize(_contract_edges(edges, label_history[-1]))

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        merged_labels = labels.withColumnRenamed("component", "merged_into")
        labels = lookup(previous_labels, merged_labels, {"node": "component"}).select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow each node's single parent pointer (`node`, `target`) to find its `root` and `hops`.

    Both are null if the path enters a cycle. Pointer jumping doubles the distance covered in each
    iteration. Depths are contiguous, so once an iteration resolves no paths, all remaining paths
    lead to cycles.
    """
    initial_state = {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
    pending = materialize(pointers.select("node", "target").withColumns(initial_state))
    is_resolved, resolved_dfs = F.col("ended"), []
    while True:
        successors = union_by_name([pending, *resolved_dfs]).select(
            "node", F.struct("*").alias("ahead")
        )
        extended_paths = materialize(
            lookup(pending, successors, {"node": "target"}).select(
                "node",
                F.coalesce("ahead.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
                F.coalesce("ahead.ended", F.lit(True)).alias("ended"),
            )
        )
        pending = extended_paths.where(~is_resolved)
        if extended_paths.where(is_resolved).isEmpty():
            break
        resolved_dfs.append(extended_paths.where(is_resolved))
    return union_by_name([pending, *resolved_dfs]).select(
        "node",
        F.when(is_resolved, F.col("target")).alias("root"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour or that neighbour's, whichever hashes lower."""
    symmetric_edges = edges.union(edges.select("b", "a"))
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "b").alias("hash"), F.col("b").alias("node")
    )
    first_hop = symmetric_edges.groupBy(F.col("a").alias("node")).agg(
        F.min(sort_key).alias("first")
    )
    second_hop = first_hop.withColumnRenamed("first", "second")
    return lookup(first_hop, second_hop, {"node": F.col("first.node")}, "inner").select(
        "node", F.least("first", "second")["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, labels, {"node": endpoint}, "inner")
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    cross_edges = edges.where(F.col("a") != F.col("b"))
    return cross_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
