"""Connected components computed with iterative joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rows import explode_records
from larder.operators.frames import prepare_lookup
from larder.operators.partitions import map_partitions
from larder.settings import MAX_TASK_CELLS
from larder.sources.scratch import materialize

_CELLS_PER_NODE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the minimum node of its ``component``.

    Nodes whose only edge is a self-loop are omitted.
    """
    leaves = contract_to_stars(materialize(edges.distinct())).toDF("node", "component")
    return leaves.unionByName(leaves.withColumn("node", F.col("component")).distinct())


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return a materialized edge from each ``high`` node to its component's minimum, ``low``.

    ``edges`` must be materialized. Partitions of bounded size are first contracted locally. The
    algorithm then alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and even a long chain
    converges in a roughly logarithmic number of iterations.
    """
    max_nodes = 2 * edges.count()
    num_partitions = (
        max_nodes * _CELLS_PER_NODE // MAX_TASK_CELLS.get(edges.sparkSession) + 1
    )
    contracted = materialize(
        map_partitions(
            edges.repartition(num_partitions), _contract_partition, "high", "low"
        )
    )
    while num_partitions > 1 and not _is_star_forest(contracted):
        contracted = materialize(_large_star(contracted, max_nodes))
        contracted = materialize(_small_star(contracted, max_nodes))
    return contracted


def _contract_partition(edges: pa.Table) -> Iterator[np.ndarray]:
    """Yield an edge from each non-root node to its component's minimum within the partition."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    yield np.stack([nodes[is_leaf], nodes[root[is_leaf]]])


def _min_neighbours(edges: DataFrame, max_nodes: int, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")
    return prepare_lookup(min_neighbours, max_nodes)


def _large_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, max_nodes, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, max_nodes, "high"), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(
        explode_records(
            {"node": F.col(c), "is_high": c == "high"} for c in edges.columns
        )
    )
    is_inner = F.bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
