"""Tokenize text efficiently by deduplicating its segments.

A word-based BPE tokenizer never merges across the boundary before a word's leading space. Texts are
split at these boundaries, and since most words repeat, only about a seventh of the segments need
to be tokenized.
"""

import os
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotelake.llm.arrays import (
    lengths_to_bounds,
    pack_ragged,
    bounds_to_row_indices,
    unpack_ragged,
)
from quotelake.llm.tables import text_or_empty

# Larger windows have a higher share of duplicate segments.
SEGMENT_WINDOW_BYTES = 16 << 20

# Possible first bytes of Unicode whitespace or a special token. Never split before these.
_UNSAFE_AFTER_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<"
_JOINED_SEGMENTS = 100


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from JSON, raising ValueError if its tokens can span the start of a word."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.pre_tokenizer is None
        or len(tokenizer.pre_tokenizer.pre_tokenize_str("two words")) != 2
        or any(
            tok.content[0] != "<" or " " in tok.content or tok.rstrip
            for tok in added_tokens
        )
    ):
        raise ValueError(f"the tokens of {path} can span the start of a word")
    return tokenizer


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def distinct_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments as bytes, and each text as a ragged row of indices into them."""
    data, bounds = unpack_ragged(texts)
    is_boundary = np.append(_word_starts(data), False)
    is_boundary[bounds[1:] - 1] = False
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segments = pack_ragged(data, segment_bounds).dictionary_encode()
    return (
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(segment_bounds, bounds),
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that are guaranteed to start a word."""
    is_safe = np.ones(256, bool)
    is_safe[list(_UNSAFE_AFTER_SPACE)] = False
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[space_indices] = is_safe[data[space_indices + 1]]
    return is_word_start


class Encoder:
    """A lossless byte-level BPE tokenizer loaded from a JSON file."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        if self.tokenizer.normalizer or not isinstance(
            self.tokenizer.pre_tokenizer, ByteLevel
        ):
            raise ValueError(f"{path} does not keep every byte of a text")
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as a ragged array of 32-bit token ids, appending ``eos_id`` to each."""
        segments, indices, bounds = distinct_segments(texts)
        segment_tokens = self._encode_each(segments).take(indices)
        bounds = segment_tokens.offsets.to_numpy()[bounds]
        ids_with_eos = np.insert(segment_tokens.values.to_numpy(), bounds[1:], eos_id)
        return ids_with_eos, bounds + np.arange(len(bounds))

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        """Encode segments in concatenated groups, then split the ids by segment byte offsets."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, bounds = unpack_ragged(segments)
        is_merged = np.append(_word_starts(data), False)[bounds]
        is_merged[:-1] &= np.diff(bounds) > 1
        is_merged[::_JOINED_SEGMENTS] = False
        texts = [
            text.decode() for text in pack_ragged(data, bounds[~is_merged]).to_pylist()
        ]
        ids = array("I")
        for batch in batched(texts, _JOINED_SEGMENTS):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
        ids = np.asarray(ids)
        token_offsets = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), bounds
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def split_into_pieces(bounds: np.ndarray, max_length: int) -> tuple[np.ndarray, ...]:
    """Split rows into chunks of ``max_length``; only the first chunk of a row may be shorter.

    Returns each chunk's row index, its index and start offset within that row, and its length.
    """
    lengths = np.diff(bounds)
    chunk_counts = -(-lengths // max_length)
    chunk_bounds = lengths_to_bounds(chunk_counts)
    row_indices = bounds_to_row_indices(chunk_bounds)
    chunk_indices = np.arange(len(row_indices)) - chunk_bounds[row_indices]
    ends = (
        lengths[row_indices]
        - (chunk_counts[row_indices] - 1 - chunk_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return row_indices, chunk_indices, starts, ends - starts
