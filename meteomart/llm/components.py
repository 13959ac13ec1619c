"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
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

from meteomart.storage import store

EDGES_PER_TASK = 500_000


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest where ``labels`` maps each index to the smallest index in its component."""
    while len(left):
        left, right = labels[left], labels[right]
        roots_differ = left != right
        left, right = (
            np.minimum(left, right)[roots_differ],
            np.maximum(left, right)[roots_differ],
        )
        np.minimum.at(labels, right, left)
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with a star forest that has the same connectivity."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[union_components(np.arange(len(nodes)), *indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _min_neighbours(edges: DataFrame, join_key: str, folder: str) -> DataFrame:
    return store(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("smallest")),
        folder,
    )


def _large_star(edges: DataFrame, folder: str) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "root", folder), "root", "left")
    return store(
        joined.select("node", coalesce("smallest", "root").alias("root")).distinct(),
        folder,
    )


def _small_star(edges: DataFrame, folder: str) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    leaf = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges, "node", folder), "node").select(
        leaf.alias("node"), col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("links")
    )
    return degrees.filter((col("is_leaf") == 1) & (col("links") > 1)).count() == 0


def connected_components(
    edges: DataFrame, folder: str, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` must have two non-null ``long`` columns and is read twice. Between star steps, the edges are evenly
    repartitioned to about ``links_per_task`` per partition and contracted locally. Adjacency lists are never
    collected: neighbours are processed with partial aggregates and joins that Spark can split. Intermediate
    results are materialized in ``folder``.
    """
    left, right = edges.columns
    edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    # No step adds edges, so the initial count is an upper bound for every iteration.
    num_partitions = edges.count() // links_per_task + 1
    while True:
        edges = store(
            edges.repartition(num_partitions).mapInArrow(
                _contract_edges, "node long, root long"
            ),
            folder,
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, folder), folder)
