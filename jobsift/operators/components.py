"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from jobsift.operators.partitioning import skew_join
from jobsift.sources.scratch import materialize

# The maximum number of edges that a task holds in memory at a time.
EDGES_PER_PASS = 2_000_000


def connected_components(
    edges: DataFrame, links_per_pass: int = EDGES_PER_PASS
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has two long columns. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converge in a logarithmic number of iterations. Both
    use only aggregations and joins, so no task collects a high-degree node's neighbours. After each
    iteration, edges are also contracted within each partition, which usually saves most iterations.
    """

    def contract_locally(edges_df: DataFrame) -> DataFrame:
        stars = edges_df.mapInArrow(
            lambda batches: _contract_partition(batches, links_per_pass),
            "node long, root long",
        )
        return materialize(stars, "components")

    forest = contract_locally(edges)
    while True:
        stars = _small_star(large_star(forest).distinct())
        forest = contract_locally(stars.hint("rebalance", "root"))
        if _has_converged(forest):
            return forest


def large_star(forest: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's own smallest neighbour.

    The edges of a giant component converge on one root, so a skew join spreads that hot key.
    """
    min_neighbours = forest.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    joined = skew_join(forest, min_neighbours, ["root"], "node", "left")
    return joined.select("node", coalesce("above", "root").alias("root"))


def _small_star(forest: DataFrame) -> DataFrame:
    """Connect each node, and all its smaller neighbours, to the smallest of them."""
    min_neighbours = forest.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = forest.join(min_neighbours, "node")
    return joined.select(child.alias("node"), col("smallest").alias("root"))


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has a single root, and no root has a root of its own."""
    endpoints = forest.select(
        posexplode(array("root", "node")).alias("is_child", "node")
    )
    counts = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("roots"), count("*").alias("links")
    )
    return counts.where((col("roots") > 0) & (col("links") > 1)).isEmpty()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_edges):
            buffer.append(
                np.stack(
                    [
                        column.to_numpy()
                        for column in batch.slice(start, max_edges).columns
                    ]
                )
            )
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= max_edges:
                yield _contract_to_stars(np.hstack(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a 2 x n edge array to one edge per non-root node, to its component's minimum."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})
