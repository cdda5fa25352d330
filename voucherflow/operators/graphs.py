"""Pointer chain resolution and connected components, in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherflow.operators.joins import skew_join
from voucherflow.sources.scratch import stage


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow (node, target) pointers, one per node, until the target is not itself a node.

    Returns (node, target, hops) with the final target, or with nulls if the chain leads to a cycle.
    Uses pointer jumping: each iteration doubles the distance covered and rewrites only the
    unresolved chains.
    """
    pending = pointers.selectExpr("node", "target", "1L AS hops", "false AS arrived")
    resolved_dfs: list[DataFrame] = []
    n_pending = None
    while True:
        next_hops = reduce(DataFrame.unionByName, resolved_dfs, pending).selectExpr(
            "node AS target",
            "target AS next",
            "hops AS more_hops",
            "arrived AS next_arrived",
        )
        advanced = stage(
            skew_join(pending, next_hops, ["target"], "left").selectExpr(
                "node",
                "coalesce(next, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved_dfs.append(advanced.filter("arrived"))
        pending = advanced.filter("NOT arrived")
        prev_n_pending = n_pending
        n_pending = pending.count()
        # Distances to a chain's end are contiguous, so no progress means only cycles remain.
        if n_pending in (0, prev_n_pending):
            break
    return reduce(DataFrame.unionByName, resolved_dfs, pending).selectExpr(
        "node", "if(arrived, target, NULL) AS target", "if(arrived, hops, NULL) AS hops"
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each node of the (a, b) edges with the smallest node in its connected component.

    Returns (node, component) for every node connected to another node. Each iteration points nodes
    at their smallest neighbour and contracts the resulting trees, which at least halves the graph
    every two iterations.
    """
    edges = _distinct_edges(raw_edges)
    labels = edges.selectExpr("a AS node", "b AS target").limit(0)
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        roots = resolve_pointer_chains(parents).drop("hops")
        labels = _relabel(labels, "target", roots).unionByName(roots)
        edges = _distinct_edges(_relabel(_relabel(edges, "a", roots), "b", roots))
    members = labels.selectExpr(
        "explode(array(node, target)) AS node", "target AS component"
    )
    return members.distinct()


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, oriented from the larger ``a`` to the smaller ``b``."""
    directed = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return stage(directed.distinct())


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.selectExpr(f"node AS {column}", "target AS _root")
    relabelled = skew_join(df, root_lookup, [column], "left")
    return relabelled.withColumn(column, F.coalesce("_root", column)).drop("_root")
