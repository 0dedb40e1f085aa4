"""Find each ticker's most similar peer by approximate nearest-neighbour search on returns.

Random-hyperplane LSH reduces each return vector to a bit sketch, so that Hamming distances estimate
angles. The sketches are sorted by several different subsets of their bits and compared with their
neighbours in each sort order (Charikar, "Similarity Estimation Techniques from Rounding
Algorithms", 2002). Unlike bucketing, sorting is not skewed by duplicates. The full vectors are
needed only to compute exact cosine similarity for each ticker's top few candidates.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.series import (
    flatten,
    return_vectors,
    to_matrix,
    normalize_rows,
)
from quotelake.days import SESSIONS_PER_YEAR
from quotelake.operators.dedup import deduplicate_by_key
from quotelake.operators.skew import salted_join
from quotelake.runtime.scratch import materialize

# Approximate false-negative rate at the target similarity. More similar peers are missed less often.
TARGET_COSINE = 0.8
MISS_RATE = 0.04

NEIGHBOURS = 32
MAX_CANDIDATES = 16

_SKETCH_BYTES = 128
_KEY_BYTES = 4
# Expected fraction of matching bits for unrelated tickers, given their shared market exposure.
_USUAL_AGREEMENT = 0.6
# A candidate this many bits beyond the minimum Hamming distance is rarely the best peer.
_MARGIN_BITS = 42


def nearest_peers(bars: DataFrame) -> DataFrame:
    """Return the best peer found and its exact cosine similarity per ticker with a return vector."""
    vectors = materialize(return_vectors(bars), "vectors")
    peer_vectors = vectors.selectExpr("ticker AS peer", "struct(days, values) AS other")
    pairs = materialize(candidate_pairs(vectors), "candidates")
    joined = salted_join(
        pairs, peer_vectors, ["peer"], ["ticker"], weight=SESSIONS_PER_YEAR
    )
    schema = "ticker string, peer string, similarity double"
    scored = joined.join(vectors, "ticker").mapInArrow(_cosines, schema)
    best_peers = deduplicate_by_key(scored, ["ticker"], "similarity", "peer")
    return vectors.select("ticker").join(best_peers, "ticker", "left")


def candidate_pairs(vectors: DataFrame) -> DataFrame:
    """Generate up to ``MAX_CANDIDATES`` candidate (``ticker``, ``peer``) pairs per ticker."""
    byte_positions = (
        f"1 + pmod(hash(order, {i}), {_SKETCH_BYTES})" for i in range(_KEY_BYTES)
    )
    key = F.concat(
        *(F.expr(f"substring(sketch, {position}, 1)") for position in byte_positions)
    )
    sort_cols = ["order", "key", F.hash("ticker", "order")]
    neighbours = (
        vectors.mapInArrow(_compute_sketches, "ticker string, sketch binary")
        .selectExpr(
            "*",
            f"explode(sequence(1, {_required_sort_count(vectors.count())})) AS order",
        )
        .select("ticker", "sketch", "order", key.alias("key"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_closest_neighbours, "ticker string, peer string, distance long")
    )
    window = Window.partitionBy("ticker").orderBy("distance", "peer")
    ranked = neighbours.distinct().withColumns(
        {"rank": F.row_number().over(window), "least": F.min("distance").over(window)}
    )
    candidates = ranked.filter(
        f"rank <= {MAX_CANDIDATES} AND distance <= least + {_MARGIN_BITS}"
    )
    return candidates.select("ticker", "peer")


def _required_sort_count(n_tickers: int) -> int:
    """Return the number of sorts needed to meet ``MISS_RATE`` for a peer at ``TARGET_COSINE``."""
    prefix_bits = math.log1p(n_tickers / (2 * NEIGHBOURS)) / -math.log(_USUAL_AGREEMENT)
    collision_prob = (1 - math.acos(TARGET_COSINE) / math.pi) ** prefix_bits
    return math.ceil(-math.log(MISS_RATE) / collision_prob)


def _compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sample_weights(day: np.datetime64) -> np.ndarray:
        # Seed by date so that all tasks use the same hyperplanes without sharing a calendar.
        return np.random.default_rng(day.item().toordinal()).standard_normal(
            8 * _SKETCH_BYTES
        )

    for batch in batches:
        calendar = np.unique(flatten(batch, "days")[0])
        sign_bits = (
            to_matrix(batch, calendar) @ np.array(list(map(sample_weights, calendar)))
            > 0
        )
        sketches = [bits.tobytes() for bits in np.packbits(sign_bits, axis=1)]
        yield pa.record_batch({"ticker": batch["ticker"], "sketch": sketches})


def _closest_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the closest other ticker by Hamming distance within ``NEIGHBOURS`` rows on each side."""
    for batch in batches:
        tickers = batch["ticker"]
        row_indices = np.arange(len(batch))
        ticker_ids = tickers.dictionary_encode().indices.to_numpy()
        sketches = b"".join(batch["sketch"].to_pylist())
        bits = np.frombuffer(sketches, (np.uint64, _SKETCH_BYTES // 8))
        sentinel = 8 * _SKETCH_BYTES + 1
        distances = np.full((len(row_indices), 2 * NEIGHBOURS + 1), sentinel)
        for step in range(1, NEIGHBOURS + 1):
            hamming = np.bitwise_count(bits[step:] ^ bits[:-step]).sum(axis=1)
            hamming[ticker_ids[step:] == ticker_ids[:-step]] = sentinel
            distances[:-step, NEIGHBOURS + step] = distances[
                step:, NEIGHBOURS - step
            ] = hamming
        matched_rows = row_indices[distances.min(axis=1) < sentinel]
        peer_rows = matched_rows + distances[matched_rows].argmin(axis=1) - NEIGHBOURS
        pairs = {"ticker": tickers.take(matched_rows), "peer": tickers.take(peer_rows)}
        yield pa.record_batch(pairs | {"distance": distances[matched_rows].min(axis=1)})


def _cosines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = batch, pa.RecordBatch.from_struct_array(batch["other"])
        calendar = np.union1d(*(flatten(side, "days")[0] for side in sides))
        left, right = (normalize_rows(to_matrix(side, calendar)) for side in sides)
        similarity = pa.array((left * right).sum(axis=1).clip(-1, 1))
        yield batch.select(["ticker", "peer"]).append_column("similarity", similarity)
