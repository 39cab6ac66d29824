"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from delayflow.operators.keys import salted_lookup
from delayflow.sources.scratch import materialize, release_materialized


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its ``root``, the minimum node in its component.

    Roots themselves are omitted. Self-loops, duplicate edges and edges with a null endpoint are ignored. The algorithm
    alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase the edge count. The
    number of iterations grows logarithmically with component size. Each step is materialized to shared storage.
    """
    endpoints = [greatest("a", "b").alias("node"), least("a", "b").alias("root")]
    edges = materialize(
        edge_list.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            previous_edges = edges
            edges = materialize(step(edges).distinct())
            release_materialized(previous_edges)
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup(edges, _min_roots(edges), ["node"], "root")
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("least").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_lookup(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), ["root"], "node"
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees.filter((col("has_root") == 1) & (col("degree") > 1)).count() == 0


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each of ``0..num_nodes-1``, computed in memory within a task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
