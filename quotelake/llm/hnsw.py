"""A hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

See Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). This implementation batches searches so that each
step is a few vectorized operations. Input vectors are assumed to be in random order, so each upper
layer is simply a prefix of them.
"""

import numpy as np

DEGREE = 32

_NEW_LINKS = 16
_LAYER_RATIO = 16
_BUILD_BEAM_WIDTH = 32
_BATCH_SIZE = 512


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, starting with the base layer."""
    sizes = [n_nodes]
    while sizes[-1] > DEGREE:
        sizes.append(sizes[-1] // _LAYER_RATIO)
    return sizes


class HnswGraph:
    """An HNSW index. ``layers`` holds the adjacency lists of each layer; -1 marks an empty slot."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        """Use the prebuilt ``layers`` for these vectors if given; otherwise build them."""
        self._vectors = vectors.astype(np.float32)
        sizes = layer_sizes(len(vectors))
        self.layers = layers or [
            np.full((size, DEGREE), -1, np.int32) for size in sizes
        ]
        if layers is None:
            n_inserted = 1
            for top_level in reversed(range(len(sizes))):
                while n_inserted < sizes[top_level]:
                    nodes = np.arange(
                        n_inserted,
                        min(2 * n_inserted, n_inserted + _BATCH_SIZE, sizes[top_level]),
                    )
                    self._insert(nodes, top_level)
                    n_inserted += len(nodes)

    def search(
        self, queries: np.ndarray, beam_width: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, node) pairs found by beam search with similarity >= ``min_cosine``."""
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(queries), _BATCH_SIZE):
            batch = queries[offset : offset + _BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, cosines = self._search_layer(
                    batch, nodes, level, 1 if level else beam_width
                )
            rows, slots = np.nonzero(cosines >= min_cosine)
            pairs.append(np.stack([offset + rows, nodes[rows, slots]]))
        return tuple(np.hstack(pairs))

    def close_edges(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the base-layer edges with similarity >= ``min_cosine``."""
        base_layer = self.layers[0]
        cosines = [
            self._cosines(self._vectors, base_layer[:, [slot]])
            for slot in range(DEGREE)
        ]
        nodes, slots = np.nonzero(np.hstack(cosines) >= min_cosine)
        return nodes, base_layer[nodes, slots]

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes >= 0, cosines, -np.inf)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first beam search on one layer; return each beam's nodes and similarities."""
        links = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=-1,
        )
        cosines = self._cosines(queries, nodes)
        unexpanded = nodes >= 0
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active := active[unexpanded[active].any(axis=1)]):
            best = np.where(unexpanded[active], cosines[active], -np.inf).argmax(axis=1)
            unexpanded[active, best] = False
            neighbours = links[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = np.arange(len(active))[:, None], _top_k_indices(merged, beam_width)
            cosines[active] = merged[top_k]
            nodes[active] = np.hstack([nodes[active], neighbours])[top_k]
            unexpanded[active] = np.hstack([unexpanded[active], neighbours >= 0])[top_k]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, top_level: int) -> None:
        """Link a batch of nodes to the graph and to each other, from ``top_level`` down."""
        vectors = self._vectors[new_nodes]
        batch_neighbours = new_nodes[
            _top_k_indices(vectors @ vectors.T, min(len(new_nodes), _NEW_LINKS))
        ]
        batch_neighbours[batch_neighbours == new_nodes[:, None]] = -1
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates, _ = self._search_layer(
                vectors,
                candidates,
                level,
                1 if level > top_level else _BUILD_BEAM_WIDTH,
            )
            if level <= top_level:
                neighbours = self._diverse(
                    new_nodes, np.hstack([candidates, batch_neighbours]), _NEW_LINKS
                )
                self.layers[level][new_nodes, :_NEW_LINKS] = neighbours
                self._link_back(self.layers[level], new_nodes, neighbours)

    def _link_back(
        self, links: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes and prune adjacency lists that exceed ``DEGREE``."""
        targets = neighbours.T.ravel()
        sources = np.tile(new_nodes, _NEW_LINKS)
        missing = np.flatnonzero(
            (targets >= 0) & (links[targets] != sources[:, None]).all(axis=1)
        )
        missing = missing[np.argsort(targets[missing], kind="stable")]
        nodes, starts, rows = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        slots = np.arange(len(rows)) - starts[rows]
        reverse_links = np.full((len(nodes), _NEW_LINKS), -1)
        in_bounds = slots < _NEW_LINKS
        reverse_links[rows[in_bounds], slots[in_bounds]] = sources[missing[in_bounds]]
        merged = -np.sort(-np.hstack([links[nodes], reverse_links]))
        links[nodes] = merged[:, :DEGREE]
        overflow_rows = np.flatnonzero(merged[:, DEGREE] >= 0)
        for offset in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[offset : offset + _BATCH_SIZE]
            links[nodes[batch]] = self._diverse(nodes[batch], merged[batch], DEGREE)

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node with the HNSW diversity heuristic.

        Candidates are ranked nearest first, but those closer to an already selected neighbour than
        to the node are ranked last.
        """
        cosines = self._cosines(self._vectors[nodes], candidates)
        rows = np.arange(len(nodes))[:, None]
        nearest_first = rows, np.argsort(-cosines)
        candidates = candidates[nearest_first]
        cosines = cosines[nearest_first]
        vectors = self._vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        pruned = candidates < 0
        for i in range(candidates.shape[1]):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, [i]]
        return candidates[rows, np.argsort(pruned, kind="stable")[:, :k]]


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(values, -k, axis=1)[:, -k:]
