"""Find connected components of near-duplicates without comparing all pairs in each bucket.

A first, linear pass over each bucket connects most of its members. Only pairs still in different
components can change the result, so a second pass compares just those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.cluster import settle
from tillbook.operators.graph import connected_components
from tillbook.operators.joins import lookup

CELL = ["bucket", "row", "column"]


def find_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the undirected edges (`a`, `b`)."""
    return settle(connected_components(edges))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update `components` with new edges between existing components or unassigned nodes."""
    edges = settle(edges)
    if edges.isEmpty():
        return components
    return find_components(
        edges.select("a", "b").union(components.select("node", "component"))
    )


def min_node_per_component(components: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`first`)."""
    min_nodes = components.groupBy("component").agg(F.min("node").alias("first"))
    return lookup(components, min_nodes, ["component"], "inner").select("node", "first")


def build_candidate_cells(
    members: DataFrame, components: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame] | None:
    """Build two DataFrames whose join on `CELL` covers all unconnected pairs in each bucket.

    `members` has `bucket`, `node` and `weight` columns, and `component` is added. The left side has
    the members outside their bucket's largest component by weight; the right side has all members.
    Each cell gets about `capacity` weight from each side. Return None if every bucket is already a
    single component.
    """
    component = F.coalesce("component", "node")
    members = settle(
        lookup(members, components, ["node"]).withColumn("component", component)
    )
    unresolved_buckets = settle(
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
            F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("rows"),
            F.ceil(F.sum("weight") / capacity).alias("columns"),
        )
        .where("rows > 0")
    )
    if unresolved_buckets.isEmpty():
        return None
    all_members = lookup(members, unresolved_buckets, ["bucket"], "inner")
    small_component_members = all_members.where(F.col("component") != F.col("heaviest"))

    def assign_cells(df: DataFrame, row: Column, column: Column) -> DataFrame:
        return df.select(*members.columns, row.alias("row"), column.alias("column"))

    return (
        assign_cells(
            small_component_members, assign_tile("rows"), explode_tiles("columns")
        ),
        assign_cells(all_members, explode_tiles("rows"), assign_tile("columns")),
    )


def assign_tile(num_tiles_col: str) -> Column:
    """Hash-partition bucket members into the number of tiles given by `num_tiles_col`."""
    return F.pmod(F.xxhash64("bucket", "node"), F.col(num_tiles_col))


def explode_tiles(num_tiles_col: str) -> Column:
    """Generate one row per tile index, for the number of tiles given by `num_tiles_col`."""
    return F.explode(F.sequence(F.lit(0), F.col(num_tiles_col) - 1))
