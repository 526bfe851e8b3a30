"""PageRank over a graph in which each link connects all of its inputs to all of its outputs.

Nodes on the same sides of the same links are structurally equivalent and get the same score. Each
equivalence class, or role, is collapsed into one vertex with weighted edges, so a link from a
thousand single-use nodes to a thousand others needs one edge instead of a million.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import total
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.skew import tiled_join
from tillbook.storage.workspace import materialize

_EDGES_PER_SLICE = 10_000
_STATIC_COLUMNS = ("nodes", "in_degree", "out_degree", "slices")


def page_rank(
    inputs: DataFrame, outputs: DataFrame, damping: float = 0.85, passes: int = 10
) -> DataFrame:
    """Return `in_degree`, `out_degree` and the PageRank `score` for each `node` that has an edge.

    `inputs` and `outputs` have the columns (`link`, `node`). Edges are deduplicated across links
    and self-loops are excluded. Dangling nodes distribute their score evenly over all nodes.
    """
    sides = [
        inputs.withColumn("pays", F.lit(True)),
        outputs.withColumn("pays", F.lit(False)),
    ]
    endpoints = materialize(union_by_name(sides).distinct())
    node_digests = materialize(_hash_link_endpoints(endpoints))
    roles = materialize(
        node_digests.groupBy("digest")
        .agg(F.min("node").alias("example"), F.count("*").alias("nodes"))
        .withColumn("role", F.monotonically_increasing_id())
    )
    edges = materialize(_build_role_edges(endpoints, roles))
    scores = _run_power_iteration(
        edges, materialize(_compute_role_stats(edges)), damping, passes
    )
    node_scores = lookup(
        node_digests, roles.drop("nodes").join(scores, "role"), ["digest"], "inner"
    )
    return node_scores.select("node", "in_degree", "out_degree", "score")


def _hash_link_endpoints(endpoints: DataFrame) -> DataFrame:
    """Compute a 128-bit `digest` of each node's set of link endpoints."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "link", "pays")) for seed in (0, 1)]
    return endpoints.groupBy("node").agg(
        F.concat_ws("-", *map(F.hex, hashes)).alias("digest")
    )


def _build_role_edges(endpoints: DataFrame, roles: DataFrame) -> DataFrame:
    """Build weighted edges between roles.

    `payees` counts target nodes per source node, and `payers` counts source nodes per target node.
    """
    representatives = lookup(endpoints, roles, {"example": "node"}, "inner")
    role_endpoints = materialize(
        representatives.select("link", "role", "nodes", "pays")
    )
    sources, targets = (
        role_endpoints.where(condition).drop("pays").toDF("link", name, f"{name}_nodes")
        for name, condition in (("source", F.col("pays")), ("target", ~F.col("pays")))
    )
    self_loop = (F.col("source") == F.col("target")).cast("int")
    return (
        tiled_join(sources, targets, ["link"])
        .drop("link")
        .distinct()
        .withColumn("payers", F.col("source_nodes") - self_loop)
        .withColumn("payees", F.col("target_nodes") - self_loop)
        .where(F.col("payers") > 0)
    )


def _compute_role_stats(edges: DataFrame) -> DataFrame:
    """Compute each role's node count, per-node degrees and edge salt bucket count (`slices`)."""
    outgoing = edges.select("source", "source_nodes", "payees").toDF(
        "role", "nodes", "payees"
    )
    incoming = edges.select("target", "target_nodes", "payers").toDF(
        "role", "nodes", "payers"
    )
    return (
        union_by_name([outgoing, incoming])
        .groupBy("role", "nodes")
        .agg(
            total("payers").alias("in_degree"),
            total("payees").alias("out_degree"),
            F.ceil(F.count("payees") / _EDGES_PER_SLICE).alias("slices"),
        )
    )


def _run_power_iteration(
    edges: DataFrame, roles: DataFrame, damping: float, passes: int
) -> DataFrame:
    """Add each role's per-node `score`. Edges are shuffled once; iterations shuffle only scores."""
    num_nodes = roles.agg(total("nodes")).first()[0]
    scores = roles.withColumn("score", F.lit(1 / max(num_nodes, 1)))
    if not num_nodes:
        return scores

    # AQE does not coalesce the partitions of a cached DataFrame, so set their number explicitly.
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, 1 + edges.count() // _EDGES_PER_SLICE)
    salted_edges = (
        lookup(edges, roles, {"role": "source"}, "inner")
        .select(
            "source",
            F.pmod(F.xxhash64("target"), "slices").alias("slice"),
            "target",
            "payers",
        )
        .repartition(num_partitions, "source", "slice")
        .sortWithinPartitions("source", "slice")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for _ in range(passes):
            contributions = materialize(
                union_by_name([roles, _compute_contributions(scores, salted_edges)])
                .groupBy("role")
                .agg(*[total(name).alias(name) for name in (*_STATIC_COLUMNS, "share")])
            )
            propagated_mass = contributions.agg(
                F.sum(F.col("share") * F.col("nodes"))
            ).first()[0]
            base_score = (1 - damping * propagated_mass) / num_nodes
            scores = contributions.withColumn(
                "score", base_score + damping * F.col("share")
            )
    finally:
        salted_edges.unpersist()
    return scores


def _compute_contributions(scores: DataFrame, salted_edges: DataFrame) -> DataFrame:
    """Compute each edge's score contribution (`share`) per node of the target `role`."""
    shares = scores.where(F.col("slices") > 0).select(
        F.col("role").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        (F.col("score") / F.col("out_degree")).alias("share"),
    )
    edge_shares = salted_edges.join(shares, ["source", "slice"])
    return edge_shares.select("target", F.col("share") * F.col("payers")).toDF(
        "role", "share"
    )
