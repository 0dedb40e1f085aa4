"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quotelake.llm.arrays import is_space, padded_bytes

# Words up to this many bytes use the vectorized path, which hashes eight bytes at a time.
_SHORT_WORD_BYTES = 24


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def extend(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash in ``runs`` with the hash of the next word."""
    return mix64(runs * 0x9E3779B97F4A7C15 + words)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of each text as a ragged array of (values, bounds)."""
    data, bounds = padded_bytes(texts, 8)
    word_bounds = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = word_bounds[0::2]
    lengths = word_bounds[1::2] - word_bounds[0::2]
    windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    byte_masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    hashes = mix64(windows[starts] & byte_masks[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        chunks = (
            windows[starts[pending] + offset]
            & byte_masks[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = extend(hashes[pending], chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return extend(hashes, lengths.view(np.uint64)), np.searchsorted(starts, bounds)
