"""Tests for HNSW search and embedding near-duplicate detection against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import embedding_dedup
from quotelake.llm.embedding_dedup import embedding_groups
from quotelake.llm.hnsw import HnswGraph
from tests.llm.corpus import (
    column,
    connected_components,
    collect_sorted_rows,
    with_conflicting_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings(spark, rows):
    schema = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def test_hnsw_search_finds_nearest_neighbors():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.normal(size=(3000, 16)))
    queries = normalize_vectors(rng.normal(size=(200, 16)))
    graph = HnswGraph(vectors)
    retrieved_pairs = set(zip(*graph.search(queries, 32, -1)))
    true_neighbors = np.argsort(-queries @ vectors.T)[:, :10]
    assert len(graph.layers) == 3
    assert (
        np.mean(
            [
                (i, node) in retrieved_pairs
                for i, row in enumerate(true_neighbors)
                for node in row
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("degree", [5, 0])
def test_recall_check_increases_beam_width_on_sparse_graph(degree, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(600, 32)))
    queries = normalize_vectors(vectors + 0.02 * rng.normal(size=vectors.shape))
    layers = HnswGraph(vectors).layers
    original_search = HnswGraph.search
    beam_widths = []
    layers[0][:, degree:] = -1
    monkeypatch.setattr(
        HnswGraph,
        "search",
        lambda *args: beam_widths.append(args[2]) or original_search(*args),
    )
    groups = embedding_dedup._candidate_groups(
        np.vstack([vectors, queries]), 600, layers, 0.98, 0.95
    )
    assert beam_widths[-1] > 2 * beam_widths[0]
    assert np.mean(groups[:600] == groups[600:]) > 0.92


@pytest.mark.parametrize("shard_size", [20_000, 250])
def test_edge_counts_and_components_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(700, 32)))
    angles = np.arange(40)[:, None] * 0.12
    vector_sets = [
        base_vectors,
        base_vectors[:200] + 0.035 * rng.normal(size=(200, 32)),
        base_vectors[0] + 0.025 * rng.normal(size=(400, 32)),
        np.repeat(base_vectors[:3], 30, axis=0),
        np.cos(angles) * base_vectors[500] + np.sin(angles) * base_vectors[502],
    ]
    vectors = np.vstack(vector_sets).astype(np.float32).astype(float)
    labels = (np.arange(len(vectors)) % 10 == 9).astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    input_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    rows = collect_sorted_rows(
        embedding_groups(input_df, shard_size=shard_size), "vec_id"
    )
    expected = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert column(rows, "n_links") == (adjacency.sum(axis=1) - 1).tolist()
    assert column(rows, "component_id") == list(expected.values())
    assert column(rows, "kept") == [node == root for node, root in expected.items()]


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    isolated_rows = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1, 1], None)] * 2
        + [([1, 1, 0], 1)]
    )
    connected_rows = [
        (20, [1, 1], 1),
        (20, [1, 1], 1),
        (21, [3e38, 3e38], 1),
        (22, [5], 1),
        (23, [6], 1),
    ]
    input_rows = [
        *((i, *row) for i, row in enumerate(isolated_rows)),
        *connected_rows,
        (None, [1, 1], 1),
    ]
    rows = collect_sorted_rows(
        embedding_groups(make_embeddings(spark, input_rows)), "vec_id"
    )
    assert column(rows, "n_links") == [0] * len(isolated_rows) + [1] * 4
    assert column(rows, "component_id") == [*range(len(isolated_rows)), 20, 20, 22, 22]


def test_empty_input_returns_no_rows(spark):
    assert not embedding_groups(make_embeddings(spark, [])).collect()
