"""Distributed connected components for graphs that may be too large for a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.operators.lookup import Lookup
from accountwatch.sources.workspace import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"

EDGES_PER_TASK = 250_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (``node``, ``root``) edges to one edge from each node to the minimum node id in its component.

    The minimum node itself gets no row. Each iteration hash-partitions the edges by node, contracts each partition
    into stars, and applies pointer jumping. Edges are never grouped by root, so components can be arbitrarily large.
    """
    while True:
        links = checkpoint(links)
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        grouped_edges = links.withColumn(
            "share", F.pmod(F.xxhash64("node"), F.lit(num_partitions))
        ).groupBy("share")
        star_edges = Lookup.of(
            grouped_edges.applyInArrow(_contract_edges, EDGE_SCHEMA)
        ).frame

        min_roots = star_edges.groupBy("node").agg(
            F.expr("min(root) AS onward"), F.expr("count(*) AS roots")
        )
        root_updates = Lookup.of(
            star_edges.select("root")
            .distinct()
            .join(min_roots.selectExpr("node AS root", "onward"), "root")
        )
        if root_updates.frame.isEmpty() and min_roots.where("roots > 1").isEmpty():
            return star_edges
        links = root_updates.join_to(star_edges, ["root"], "left").selectExpr(
            "node", "nvl(onward, root) AS root"
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the disjoint sets joined by the edges and return the new ``roots``: the minimum of each node's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to its root. ``roots`` holds indices into the ascending ``nodes``."""
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, node_indices = np.unique(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    return build_star_edges(
        nodes, union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    )
