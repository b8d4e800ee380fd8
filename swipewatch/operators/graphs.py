"""Connected components and shortest paths in large undirected graphs.

Both algorithms converge in few iterations, even on long chains. Each iteration is checkpointed to
shared storage, which truncates the lineage and survives executor loss. Edges are joined to nodes
with `skew_aware_join`, weighted by degree, so the edges of a hub or of a giant component's root
never end up in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from swipewatch.operators.joins import skew_aware_join
from swipewatch.storage import Scratch


def _descending(src_col: str, dst_col: str) -> list[Column]:
    return [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root"),
    ]


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's `degree` and `parent`: its smallest neighbour with a lower id, if any."""
    endpoints = edges.unionByName(
        edges.select(col("root").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("degree")
    )


def find_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest node.

    `edges` must have two columns. A node's parent is its smallest neighbour with a lower id. Each
    iteration repoints parent edges to the grandparent and moves all other edges to the parents of
    their endpoints. This preserves the components, never adds an edge and converges to star graphs
    in a polylogarithmic number of iterations
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    node, root = col("node"), col("root")
    current_edges = scratch.store(
        edges.select(_descending(*edges.columns)).filter(node != root).distinct()
    )
    while True:
        parents = scratch.store(_find_parents(current_edges))
        with_parent = skew_aware_join(current_edges, parents, ["node"], "degree").drop(
            "degree"
        )
        is_parent_edge = root == col("parent")
        next_edges = (
            skew_aware_join(
                with_parent,
                parents.toDF("root", "grandparent", "degree"),
                ["root"],
                "degree",
            )
            .select(
                when(is_parent_edge, node).otherwise(col("parent")).alias("one"),
                coalesce("grandparent", "root").alias("other"),
                (~is_parent_edge | isnotnull("grandparent")).alias("moved"),
            )
            .filter(col("one") != col("other"))
            .groupBy(_descending("one", "other"))
            .agg(bool_or("moved").alias("moved"))
        )
        previous_edges = current_edges
        current_edges = scratch.store(next_edges)
        scratch.release(previous_edges, parents)
        if current_edges.filter("moved").isEmpty():
            return current_edges.drop("moved")


def _build_chain_shortcuts(
    directed_edges: DataFrame, nodes: DataFrame, scratch: Scratch
) -> list[DataFrame]:
    """Build shortcut edges that span 2, 4, 8, ... edges along chains of degree-2 nodes.

    A walk along a chain has exactly one continuation, so no level has more edges than the input.
    """
    # A walk starts at `tail`, visits `second` next and ends at `head`; `onward` is its next hop.
    walks = skew_aware_join(
        directed_edges, nodes.withColumnRenamed("node", "head"), ["head"], "degree"
    ).select(
        "tail",
        col("head").alias("second"),
        "head",
        expr("if(degree = 2, if(tail = one, other, one), NULL) AS onward"),
        col("head").alias("least"),
        "length",
    )
    levels = []
    while True:
        join_condition = (col("a.head") == col("b.tail")) & (
            col("a.onward") == col("b.second")
        )
        # If both halves have the same minimum node, the walk has wrapped around a cycle.
        doubled = (
            walks.alias("a")
            .join(walks.alias("b"), join_condition)
            .filter("a.least != b.least")
        )
        walks = scratch.store(
            doubled.select(
                "a.tail",
                "a.second",
                "b.head",
                "b.onward",
                least("a.least", "b.least").alias("least"),
                (col("a.length") + col("b.length")).alias("length"),
            )
        )
        if walks.isEmpty():
            return levels
        levels.append(walks.select(*directed_edges.columns))


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return (node, distance, source) with the nearest source of each reachable node.

    Ties are broken by the smallest source id. `edges` must list each edge once, as two nodes and a
    positive `length`; `sources` must have one column of unique nodes. Each iteration relaxes only
    the outgoing edges of nodes that improved in the previous one.
    """
    src_col, dst_col, _ = edges.columns
    both_directions = [
        struct(col(tail).alias("tail"), col(head).alias("head"))
        for tail, head in ((src_col, dst_col), (dst_col, src_col))
    ]
    directed_edges = scratch.store(
        edges.select(inline(array(both_directions)), "length")
    )
    nodes = scratch.store(
        directed_edges.groupBy(col("tail").alias("node")).agg(
            count("*").alias("degree"),
            F.min("head").alias("one"),
            F.max("head").alias("other"),
        )
    )
    all_edges = reduce(
        DataFrame.unionByName,
        _build_chain_shortcuts(directed_edges, nodes, scratch),
        directed_edges,
    )
    outgoing_edges = all_edges.withColumnRenamed("tail", "node")

    # `fresh` is compared last, so a candidate that only ties the known path is not an update.
    reached = scratch.store(
        sources.toDF("node").selectExpr(
            "node", "0 AS distance", "node AS source", "true AS fresh"
        )
    )
    while not reached.filter("fresh").isEmpty():
        improved = reached.filter("fresh").join(nodes.select("node", "degree"), "node")
        frontier = scratch.store(improved)
        candidate_paths = skew_aware_join(
            outgoing_edges, frontier, ["node"], "degree"
        ).selectExpr("head AS node", "distance + length AS distance", "source", "fresh")
        shortest_paths = (
            reached.withColumn("fresh", lit(False))
            .unionByName(candidate_paths)
            .groupBy("node")
            .agg(F.min(struct("distance", "source", "fresh")).alias("route"))
        )
        previous = reached
        reached = scratch.store(shortest_paths.select("node", "route.*"))
        scratch.release(previous, frontier)
    return reached.drop("fresh")
