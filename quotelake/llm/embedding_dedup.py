"""Near-duplicate detection for embeddings using one HNSW index per shard.

Identical vectors are deduplicated, and the remaining vectors of each label are hash-partitioned
into shards of bounded size. Each pair of shards is searched once, one as the index and the other as
the queries, and each shard is also searched against itself. A label with s shards therefore needs
s indexes and about s/2 searches per vector.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    lengths_to_bounds,
    pack_ragged,
    run_bounds,
    unpack_ragged,
)
from quotelake.llm.components import component_roots, union_components
from quotelake.llm.hashing import mix64
from quotelake.llm.hnsw import DEGREE, HnswGraph, layer_sizes
from quotelake.llm.tables import join_lookup, checkpoint_to_scratch

_NODES_SCHEMA = """
    space string, shard long, n_shards long, vec_id long, copies long, unit binary, links binary
"""
_MATCHES_SCHEMA = "vec_id long, n_links long, root long"

_INITIAL_BEAM_WIDTH = 16
_AUDIT_QUERIES = 128
_PRODUCT_CELLS = 1 << 21


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    min_recall: float = 0.995,
    shard_size: int = 20_000,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows match if they have the same ``label`` and the double-precision cosine similarity of
    their ``embedding`` values is at least ``threshold``. There are no false positives. For each
    shard pair, the beam width grows until recall on a set of audit queries, measured against brute
    force, reaches ``min_recall``. Each connected component is identified by its smallest id, and
    that vector is kept.

    A vector has no matches if its label is null, if it is null, empty or all zeros, or if it has a
    null or non-finite element. Vectors of different dimensions never match. The output has one row
    per id: for duplicate ids, the row with the greatest (label, vector) is used. Rows with a null
    id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors = checkpoint_to_scratch(_vectors(embeddings), "vectors")
    deduped = vectors.filter("digest IS NOT NULL").groupBy("digest", "space")
    deduped = deduped.agg(F.min("vec_id"), F.count("*"), F.any_value("vector"))
    deduped = checkpoint_to_scratch(
        deduped.toDF("digest", "space", "vec_id", "copies", "vector"), "classes"
    )
    nodes = checkpoint_to_scratch(_build_shard_graphs(deduped, shard_size), "graphs")
    matches = checkpoint_to_scratch(
        _search_shard_pairs(nodes, threshold, min_recall), "finds"
    )

    roots = component_roots(matches.select("vec_id", "root")).toDF("vec_id", "root")
    link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    assignments = deduped.join(link_counts, "vec_id", "left").join(
        roots, "vec_id", "left"
    )
    assignments = assignments.selectExpr(
        "digest",
        "copies - 1 + zeroifnull(n_links) AS n_links",
        "coalesce(root, vec_id) AS root",
    )
    # Both sides are plain scans, so Spark can split a partition skewed by many identical vectors.
    return vectors.join(
        checkpoint_to_scratch(assignments, "verdicts"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id. Comparable vectors share a ``space``; invalid ones have no ``digest``."""
    content = F.struct(
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    by_id = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduped = by_id.agg(F.max(content).alias("content")).select("vec_id", "content.*")
    is_valid = F.expr(
        "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
        " AND exists(vector, x -> x <> 0)"
    )
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in (1, 2)))
    return deduped.filter("vec_id IS NOT NULL").select(
        "vec_id",
        "vector",
        F.concat_ws(":", F.size("vector"), "label").alias("space"),
        F.when(is_valid, digest).alias("digest"),
    )


def _sort_by_id_hash(shard: pa.Table) -> pa.Table:
    return shard.take(np.argsort(mix64(shard["vec_id"].to_numpy().view(np.uint64))))


def _build_shard_graphs(deduped: DataFrame, shard_size: int) -> DataFrame:
    """Build an HNSW index per shard and return each node's shard, unit vector and neighbours."""
    shard_counts = deduped.groupBy("space").agg(
        F.ceil(F.count("*") / shard_size).alias("n_shards")
    )
    with_shard_counts = join_lookup(
        deduped.drop("digest"), shard_counts, "space", "vec_id"
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = _sort_by_id_hash(shard)
        vectors = (
            shard["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        unit_vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        layers = HnswGraph(unit_vectors).layers
        node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.vstack(layers)[np.argsort(node_idx, kind="stable")]
        return (
            shard.drop_columns("vector")
            .append_column(
                "unit",
                pack_ragged(
                    unit_vectors.ravel(),
                    np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1],
                ),
            )
            .append_column(
                "links",
                pack_ragged(
                    links.ravel(), lengths_to_bounds(np.bincount(node_idx)) * DEGREE
                ),
            )
        )

    sharded = with_shard_counts.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), "n_shards")
    )
    return sharded.groupBy("space", "shard").applyInArrow(build_graph, _NODES_SCHEMA)


def _search_shard_pairs(
    nodes: DataFrame, threshold: float, min_recall: float
) -> DataFrame:
    """Return each matched vector's match count and local component root for every shard pair."""
    index_nodes = nodes.withColumn("guest", F.explode(F.sequence(F.lit(0), "shard")))
    query_nodes = nodes.filter("shard + 1 < n_shards").selectExpr(
        "space",
        "explode(sequence(shard + 1, n_shards - 1)) AS host",
        "shard AS guest",
        "vec_id",
        "copies",
        "unit",
    )

    def search_pair(index_shard: pa.Table, query_shard: pa.Table) -> pa.Table:
        if not len(index_shard):
            return pa.table(
                dict.fromkeys(["vec_id", "n_links", "root"], np.empty(0, np.int64))
            )
        index_shard = _sort_by_id_hash(index_shard)
        ids, copy_counts = (
            np.append(index_shard[name], query_shard[name])
            for name in ("vec_id", "copies")
        )
        vectors = np.append(
            *(
                unpack_ragged(shard["unit"], np.float64)[0]
                for shard in (index_shard, query_shard)
            )
        )
        vectors = vectors.reshape(len(ids), -1)
        links, bounds = unpack_ragged(index_shard["links"], np.int32)
        layers = [
            links.reshape(-1, DEGREE)[bounds[:size] // DEGREE + level]
            for level, size in enumerate(layer_sizes(len(index_shard)))
        ]
        groups = _candidate_groups(
            vectors, len(index_shard), layers, threshold, min_recall
        )
        n_links, roots = _verify_candidates(
            vectors, copy_counts, len(index_shard), groups, threshold
        )
        return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    by_shard_pair = index_nodes.groupBy("space", "shard", "guest")
    return by_shard_pair.cogroup(
        query_nodes.groupBy("space", "host", "guest")
    ).applyInArrow(search_pair, _MATCHES_SCHEMA)


def _candidate_groups(
    vectors: np.ndarray,
    n_indexed: int,
    layers: list[np.ndarray],
    threshold: float,
    min_recall: float,
) -> np.ndarray:
    """Group each query with its approximate nearest neighbours.

    The first ``n_indexed`` unit vectors are indexed and the rest are queries. If there are no
    queries, the index is searched against itself.

    Nodes connected by high-similarity edges form a cluster, and a hit on one node retrieves the
    whole cluster. The beam width can therefore be smaller than a group of near-duplicates.
    """
    indexed = vectors[:n_indexed]
    query_offset = n_indexed % len(vectors)
    graph = HnswGraph(indexed, layers)
    min_cosine = 2 * threshold - 1 - 1e-5
    clusters = union_components(np.arange(len(vectors)), *graph.close_edges(min_cosine))
    audit_queries = _build_audit_queries(indexed, vectors[query_offset:], threshold)
    ground_truth = audit_queries @ indexed.T >= threshold - 1e-9

    beam_width = _INITIAL_BEAM_WIDTH
    while (
        _estimate_recall(
            graph.search(audit_queries, beam_width, min_cosine),
            ground_truth,
            clusters[:n_indexed],
        )
        < min_recall
    ):
        if beam_width >= n_indexed:
            # The missed nodes are unreachable at any beam width, so brute-force this shard pair.
            return np.zeros(len(vectors), np.int64)
        beam_width *= 2
    query_idx, neighbours = graph.search(vectors[query_offset:], beam_width, min_cosine)
    return union_components(clusters, query_offset + query_idx, neighbours)


def _build_audit_queries(
    indexed: np.ndarray, queries: np.ndarray, threshold: float
) -> np.ndarray:
    """Sample real queries and, as they may have no matches, add synthetic ones at the threshold."""
    rng = np.random.default_rng(0)
    anchors = rng.choice(indexed, _AUDIT_QUERIES)
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    synthetic = threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
    return np.vstack([rng.choice(queries, _AUDIT_QUERIES), synthetic])


def _estimate_recall(
    hits: tuple[np.ndarray, np.ndarray], ground_truth: np.ndarray, clusters: np.ndarray
) -> float:
    """Return the mean per-query recall, counting every node in a hit's cluster as retrieved."""
    retrieved = np.zeros_like(ground_truth)
    retrieved[hits[0], clusters[hits[1]]] = True
    n_expected = ground_truth.sum(axis=1)
    n_found = (ground_truth & retrieved[:, clusters]).sum(axis=1)
    return (n_found[n_expected > 0] / n_expected[n_expected > 0]).mean()


def _verify_candidates(
    vectors: np.ndarray,
    copy_counts: np.ndarray,
    n_indexed: int,
    groups: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare unit vectors exactly within each group; return match counts and component roots."""
    n_links = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    is_cross_shard = n_indexed < len(vectors)
    order = np.argsort(groups, kind="stable")
    for start, stop in pairwise(run_bounds(groups[order]).tolist()):
        if stop - start == 1:
            continue
        members = order[start:stop]
        group_vectors = vectors[members]
        local_roots = np.arange(len(members))
        n_group_indexed = np.searchsorted(members, n_indexed)
        batch_size = max(1, _PRODUCT_CELLS // n_group_indexed)
        for offset in range(
            n_group_indexed if is_cross_shard else 0, len(members), batch_size
        ):
            is_match = (
                group_vectors[offset : offset + batch_size]
                @ group_vectors[:n_group_indexed].T
                >= threshold
            )
            rows, cols = np.nonzero(np.tril(is_match, offset - 1))
            rows += offset
            np.add.at(n_links, members[rows], copy_counts[members[cols]])
            np.add.at(n_links, members[cols], copy_counts[members[rows]])
            local_roots = union_components(local_roots, rows, cols)
        roots[members] = members[local_roots]
    return n_links, roots
