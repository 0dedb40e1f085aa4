"""Pack tokenized documents into fixed-length binary sequences for training.

Document chunks are bin-packed with best-fit decreasing, using a segment tree over the remaining bin
capacities. See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    lengths_to_bounds,
    pack_ragged,
    run_bounds,
    iter_text_batches,
    unpack_ragged,
)
from quotelake.llm.tables import broadcast_object
from quotelake.llm.tokenizing import (
    SEGMENT_WINDOW_BYTES,
    Encoder,
    split_into_pieces,
    sanitized_text,
)
from quotelake.runtime.tasks import arrow_schema

_SEQUENCES_SCHEMA = """
    n_tokens int, doc_ids array<long>, starts array<long>, cu_seqlens array<int>,
    dtype string, input_ids binary, position_ids binary
"""

_CELLS_PER_BATCH = 1 << 21


class TrainingBatch(NamedTuple):
    """Model inputs. ``cu_seqlens`` holds the segment offsets into the flattened matrices."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


def write_token_matrices(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    seq_len: int = 2048,
    eos_token: str = "<|endoftext|>",
    window_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize and pack documents, write them to a new Parquet directory and return the result.

    Each row is one sequence, so consecutive rows of a binary column form a row-major matrix:

    - ``input_ids``: ``seq_len`` token ids of NumPy type ``dtype``, padded with the EOS token after
      the first ``n_tokens``;
    - ``position_ids``: same layout, restarting from 0 in each segment and in the padding;
    - ``cu_seqlens``: 0 followed by the end offset of each segment;
    - ``doc_ids``, ``starts``: each segment's source document and token offset within it;
    - ``sequence_id``: a unique id.

    Each document is terminated with the EOS token. Documents longer than ``seq_len`` are split
    rather than truncated. Every input row is treated as a document, even if its id is null or
    duplicated; null or empty text yields only the EOS token. Chunks of equal length are placed in
    input order, and other columns are ignored. Each task packs about ``window_tokens`` tokens at a
    time, without a shuffle.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path)
    eos_id = encoder.tokenizer.token_to_id(eos_token)
    if eos_id is None:
        raise ValueError(f"{tokenizer_path} has no token {eos_token}")
    dtype = (
        "<u2" if max(encoder.tokenizer.get_vocab_size(), seq_len) <= 1 << 16 else "<u4"
    )
    broadcast_encoder = broadcast_object(spark, encoder)
    schema = arrow_schema(_SEQUENCES_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in iter_text_batches(batches, SEGMENT_WINDOW_BYTES):
            ids, bounds = broadcast_encoder.value.encode(batch["text"], eos_id)
            buffer.append(
                (batch["doc_id"].to_pylist(), ids.astype(dtype), np.diff(bounds))
            )
            if sum(len(ids) for _, ids, _ in buffer) >= window_tokens:
                yield from _pack_window(buffer, seq_len, eos_id, schema)
                buffer = []
        if buffer:
            yield from _pack_window(buffer, seq_len, eos_id, schema)

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    sequences = texts.mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
    output_df = sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    output_df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(output_df.schema).parquet(path)


def as_matrices(sequences: pa.Table | pa.RecordBatch) -> TrainingBatch:
    """Convert one or more stored sequences to a training batch. Padding is a separate segment."""
    dtype = sequences["dtype"][0].as_py()
    ids, positions = (
        unpack_ragged(sequences[name], dtype)[0].reshape(len(sequences), -1)
        for name in ("input_ids", "position_ids")
    )
    return TrainingBatch(
        ids, positions, np.append(np.flatnonzero(positions == 0), ids.size)
    )


def _pack_window(
    buffer: list[tuple], seq_len: int, pad_id: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack buffered (document ids, token ids, document lengths) batches into sequences."""
    doc_id_batches, token_ids, doc_lengths = zip(*buffer)
    doc_ids = pa.array(
        [doc_id for batch in doc_id_batches for doc_id in batch], pa.int64()
    )
    ids = np.concatenate(token_ids)
    bounds = lengths_to_bounds(np.concatenate(doc_lengths))
    doc_indices, _, starts, lengths = split_into_pieces(bounds, seq_len)
    bins = best_fit_decreasing(lengths, seq_len)
    order = np.argsort(bins, kind="stable")
    row_bounds = run_bounds(bins[order])
    rows_per_batch = max(1, _CELLS_PER_BATCH // seq_len)
    for first_row in range(0, len(row_bounds) - 1, rows_per_batch):
        batch_bounds = row_bounds[first_row : first_row + rows_per_batch + 1]
        chunks = order[batch_bounds[0] : batch_bounds[-1]]
        segment_bounds = batch_bounds - batch_bounds[0]
        offsets = bounds[doc_indices[chunks]] + starts[chunks]
        matrix, positions, cu_seqlens = _fill_matrices(
            ids, offsets, lengths[chunks], segment_bounds, seq_len, pad_id
        )
        row_offsets = np.arange(len(segment_bounds)) * seq_len
        columns = [
            [row[-1] for row in cu_seqlens],
            pa.ListArray.from_arrays(segment_bounds, doc_ids.take(doc_indices[chunks])),
            pa.ListArray.from_arrays(segment_bounds, starts[chunks]),
            cu_seqlens,
            [ids.dtype.str] * len(cu_seqlens),
            pack_ragged(matrix.ravel(), row_offsets),
            pack_ragged(positions.ravel(), row_offsets),
        ]
        yield pa.record_batch(columns, schema=schema)


def _fill_matrices(
    ids: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    segment_bounds: np.ndarray,
    seq_len: int,
    pad_id: int,
) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Build the token matrix, position matrix and cumulative lengths from segments of ``ids``."""
    matrix = np.full((len(segment_bounds) - 1, seq_len), pad_id, ids.dtype)
    positions = np.empty_like(matrix)
    position_range = np.arange(seq_len, dtype=ids.dtype)
    cu_seqlens = []
    for row in range(len(matrix)):
        span = slice(segment_bounds[row], segment_bounds[row + 1])
        cu_seqlens.append(lengths_to_bounds(lengths[span]).tolist())
        for dst, src, length in zip(
            cu_seqlens[row], offsets[span].tolist(), lengths[span].tolist()
        ):
            matrix[row, dst : dst + length] = ids[src : src + length]
            positions[row, dst : dst + length] = position_range[:length]
        positions[row, cu_seqlens[row][-1] :] = position_range[
            : seq_len - cu_seqlens[row][-1]
        ]
    return matrix, positions, cu_seqlens


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items longest first in the tightest bin that fits."""
    open_bins = _CapacitySegmentTree(capacity)
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bins[item] = bin_id
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return bins


class _CapacitySegmentTree:
    """Open bins indexed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits ``length``; return (id, remaining capacity) or None."""
        tree, node = self._largest, 1
        if tree[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        tree = self._largest
        node = self._leaves + remaining
        value = remaining if self._bins[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2
