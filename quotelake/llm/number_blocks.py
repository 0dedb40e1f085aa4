"""Compressed block encoding for shuffling and storing records of mostly small integers.

Records are a uint64 matrix with one row per field. A block stores them in columnar order as
varints. Its ``shard`` identifies the destination, and its ``part`` distinguishes it from other
blocks in the same shard.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import lengths_to_bounds, run_bounds

BLOCK_SCHEMA = "shard long, part long, n_records long, numbers binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "part": pa.int64(),
        "n_records": pa.int64(),
        "numbers": pa.binary(),
    }
)

# Number of records encoded or decoded at a time, unless a single block is larger.
_CHUNK_RECORDS = 1 << 15


def stack_fields(*fields: np.ndarray) -> np.ndarray:
    """Stack fields or field matrices into records. View as ``int64`` to recover negative values."""
    return np.vstack(fields, dtype=np.uint64, casting="unsafe")


def deal(records: np.ndarray, shards: np.ndarray | int, part: int = 0) -> pa.Table:
    """Partition records into one compressed block per non-empty shard, preserving their order."""
    records, shards = np.ascontiguousarray(records), np.broadcast_to(
        shards, records.shape[1]
    )
    sort_keys = shards - shards.min(initial=0)
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(shards[order])
    codec = pa.Codec("zstd", 1)
    blocks = []
    for first, last in _chunk_ranges(bounds):
        local_bounds = bounds[first : last + 1] - bounds[first]
        chunk = records.take(order[bounds[first] : bounds[last]], axis=1)
        values = [
            chunk[:, start:end].ravel()
            for start, end in pairwise(local_bounds.tolist())
        ]
        data, offsets = _encode_varints(np.concatenate(values))
        for start, end in pairwise(offsets[local_bounds * len(records)].tolist()):
            blocks.append(codec.compress(data[start:end], asbytes=True))
    columns = [
        shards[order[bounds[:-1]]],
        [part] * len(blocks),
        np.diff(bounds),
        blocks,
    ]
    return pa.table(columns, schema=_BLOCK_ARROW_SCHEMA)


def gather(blocks: pa.Table, n_fields: int, part: int | None = None) -> np.ndarray:
    """Decode blocks in order into one record matrix, optionally filtering by ``part``."""
    if part is not None:
        blocks = blocks.filter(blocks["part"].to_numpy() == part)
    bounds = lengths_to_bounds(blocks["n_records"].to_numpy())
    records = np.empty((n_fields, bounds[-1]), np.uint64)
    for first, last in _chunk_ranges(bounds):
        frames = pa.py_buffer(b"".join(blocks["numbers"][first:last].to_pylist()))
        values = _decode_varints(
            np.frombuffer(pa.input_stream(frames, "zstd").read(), np.uint8)
        )
        for start, end in pairwise(bounds[first : last + 1].tolist()):
            size = n_fields * (end - start)
            records[:, start:end], values = (
                values[:size].reshape(n_fields, -1),
                values[size:],
            )
    return records


def iter_block_chunks(
    blocks: pa.Table, n_records: int = _CHUNK_RECORDS
) -> Iterator[pa.Table]:
    """Yield chunks of consecutive whole blocks with about ``n_records`` records per chunk."""
    for first, last in _chunk_ranges(
        lengths_to_bounds(blocks["n_records"].to_numpy()), n_records
    ):
        yield blocks[first:last]


def _chunk_ranges(
    bounds: np.ndarray, n_records: int = _CHUNK_RECORDS
) -> Iterator[tuple[int, int]]:
    return pairwise(run_bounds(bounds[:-1] // n_records).tolist())


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as a ragged array of varints: 7 data bits and a continuation bit per byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    bounds = lengths_to_bounds(sizes)
    data = np.empty(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(values):
        has_more = values > 127
        data[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) * 128
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        offsets = offsets[pending] + 1
    return data, bounds


def _decode_varints(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(data < 128)
    values = data[offsets].astype(np.uint64)
    pending = np.flatnonzero(data[offsets - 1] > 127)
    offsets = offsets[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[offsets] & 127
        incomplete = np.flatnonzero(data[offsets - 1] > 127)
        pending = pending[incomplete]
        offsets = offsets[incomplete] - 1
    return values
