"""Connected components, computed either across the cluster or in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.joins import lookup
from wardlight.llm.scratch import Materialiser

register_modules_by_value(__name__)


def local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots


def connected_components(edges: DataFrame, store: Materialiser) -> DataFrame:
    """Given edges (``node``, ``root``), map each non-root node to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converges quickly even on
    long chains. Each step is a pre-aggregated minimum and a join, so there is no limit on node degree.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        edges = store(oriented_edges.filter("node != root").distinct())
        endpoints = edges.selectExpr("explode(array(node, root)) AS hub", "root")
        node_stats = store(
            endpoints.groupBy("hub").agg(
                F.min("root").alias("least"), count("*").alias("degree")
            )
        )
        if node_stats.filter("least < hub AND degree > 1").isEmpty():
            return edges

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = lookup(
            edges, node_stats.selectExpr("hub AS root", "least"), "root"
        ).selectExpr("node", "least AS root")
        # Small-star: connect each node and its smaller neighbours to the minimum of its neighbourhood.
        joined = lookup(
            large_star,
            store(large_star.groupBy("node").agg(F.min("root").alias("least"))),
            "node",
        )
        oriented_edges = joined.selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
