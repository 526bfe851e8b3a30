"""Multi-source shortest paths in a graph whose links connect each input to each output.

Links are traversed as intermediate vertices, avoiding the cross product of inputs and outputs. The
search starts breadth-first, one iteration per hop, which finishes quickly in a well-connected
graph. Deeper paths are mostly long chains, such as funds forwarded through a series of new wallets,
so each chain is compressed into a single edge.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graph import find_roots
from tillbook.operators.joins import lookup, union_by_name
from tillbook.operators.sieve import prefilter_by_keys, bloom_filtered_lookup
from tillbook.storage.workspace import materialize

_BREADTH_FIRST_HOPS = 12


def find_nearest_origins(
    origins: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` and the distance in `hops`.

    Ties resolve to the smallest origin. `inputs` and `outputs` both have the string columns `link`
    and `node`. There is no depth limit.
    """
    seeds = origins.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    )
    levels = [materialize(seeds.distinct())]
    while not levels[-1].isEmpty():
        if len(levels) > _BREADTH_FIRST_HOPS:
            unvisited = lookup(outputs, union_by_name(levels), ["node"], "left_anti")
            return union_by_name(
                [
                    *levels[:-1],
                    _relax_edges(levels[-1], _build_shortcut_edges(inputs, unvisited)),
                ]
            )
        levels.append(_expand_frontier(levels, inputs, outputs))
    return union_by_name(levels)


def _expand_frontier(
    levels: list[DataFrame], inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Compute the next BFS level, scanning the graph but shuffling only the traversed edges.

    Candidates are materialized before the anti join removes visited nodes. Spark would otherwise
    push the anti join down to `outputs` and shuffle the whole table at every level.
    """
    min_origin = F.min("origin").alias("origin")
    frontier_inputs = bloom_filtered_lookup(inputs, levels[-1], ["node"], "inner")
    links = materialize(frontier_inputs.groupBy("link").agg(min_origin))
    neighbors = bloom_filtered_lookup(outputs, links, ["link"], "inner")
    candidates = materialize(
        neighbors.groupBy("node").agg(F.lit(len(levels)).alias("hops"), min_origin)
    )
    visited = prefilter_by_keys(union_by_name(levels), candidates, ["node"])
    return materialize(
        lookup(candidates, visited.hint("shuffle_hash"), ["node"], "left_anti")
    )


def _vertex(kind: str) -> Column:
    """Return the vertex ID of a node or link in the bipartite graph, where a hop is two steps."""
    return F.concat(F.lit(f"{kind}:"), kind)


def _build_shortcut_edges(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Compress paths by moving each edge's start to the root of its single-predecessor chain."""
    node, link = _vertex("node"), _vertex("link")
    edges = inputs.select(node, link).union(outputs.select(link, node))
    edges = materialize(edges.toDF("start", "vertex").distinct())
    single_predecessors = (
        edges.groupBy(F.col("vertex").alias("node"))
        .agg(F.min("start").alias("target"), F.count("*").alias("ways"))
        .where(F.col("ways") == 1)
    )
    return materialize(
        lookup(edges, find_roots(single_predecessors), {"node": "start"}).select(
            F.coalesce("root", "start").alias("start"),
            "vertex",
            (F.coalesce("hops", F.lit(0)) + 1).alias("length"),
        )
    )


def _relax_edges(frontier: DataFrame, shortcuts: DataFrame) -> DataFrame:
    """Relax edges until distances converge; return the frontier and all nodes reachable from it.

    Each iteration writes only the improved distances. These tables are compacted like carries in a
    binary counter, so the table count and the number of rewrites per row both stay logarithmic.
    """

    def make_distance(steps: Column, origin_col: str) -> Column:
        return F.struct(steps.alias("steps"), F.col(origin_col).alias("origin"))

    def merge_distances(dfs: list[DataFrame]) -> DataFrame:
        return union_by_name(dfs).groupBy("vertex").agg(F.min("best").alias("best"))

    updates = frontier.select(
        _vertex("node").alias("vertex"),
        make_distance(F.col("hops") * 2, "origin").alias("best"),
    )
    tables, iteration = [updates], 1
    while not updates.isEmpty():
        new_distance = make_distance(
            F.col("best.steps") + F.col("length"), "best.origin"
        )
        candidates = bloom_filtered_lookup(
            shortcuts, updates, {"vertex": "start"}, "inner"
        )
        candidates = materialize(
            candidates.groupBy("vertex").agg(F.min(new_distance).alias("offer"))
        )
        current = merge_distances(
            [prefilter_by_keys(union_by_name(tables), candidates, ["vertex"])]
        )
        improved = candidates.join(current, "vertex", "left").where(
            "best IS NULL OR offer < best"
        )
        updates = materialize(improved.select("vertex", F.col("offer").alias("best")))
        tables = [*tables, updates]
        iteration = iteration + 1
        if len(tables) > (max_tables := iteration.bit_count()):
            tables[max_tables - 1 :] = [
                materialize(merge_distances(tables[max_tables - 1 :]))
            ]

    distances = merge_distances(tables)
    return distances.where(F.col("vertex").startswith("node:")).select(
        F.split("vertex", ":", 2)[1].alias("node"),
        (F.col("best.steps") / 2).cast("int").alias("hops"),
        "best.origin",
    )
