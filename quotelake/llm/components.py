"""Local and distributed connected components for graphs with 64-bit node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.blocks import SHARD_RECORDS
from quotelake.llm.tables import SHUFFLE_CLEANUP_CONF, partition_count
from quotelake.operators.components import connected_components
from quotelake.runtime.session import overrides


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union new edges with the existing ``roots``, returning each node's lowest connected node."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def component_roots(
    edges: DataFrame, edges_per_shard: int = SHARD_RECORDS
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest ID in its component. Root nodes are omitted.

    ``edges`` is a materialized table with two ID columns. Each shard of about ``edges_per_shard``
    edges is first reduced to star graphs, so the distributed algorithm needs few iterations.
    """
    n_shards = partition_count(edges.count(), edges_per_shard)
    pairs = edges.toDF("a", "b").withColumn(
        "share", F.pmod(F.xxhash64("a", "b"), F.lit(n_shards))
    )

    def reduce_to_stars(shard: pa.Table) -> pa.Table:
        endpoints = np.stack([shard["a"].to_numpy(), shard["b"].to_numpy()])
        ids, (left, right) = np.unique(endpoints, return_inverse=True)
        roots = ids[union_components(np.arange(len(ids)), left, right)]
        return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

    star_edges = pairs.groupBy("share").applyInArrow(
        reduce_to_stars, "node long, root long"
    )
    with overrides(edges.sparkSession, SHUFFLE_CLEANUP_CONF):
        return connected_components(star_edges)
