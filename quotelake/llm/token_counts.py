"""Count tokens by applying BPE merges with a heap and a linked list, without producing ids."""

import json
from collections.abc import Callable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm.arrays import row_sums, iter_text_slices
from quotelake.llm.tables import broadcast_object
from quotelake.llm.tokenizing import (
    SEGMENT_WINDOW_BYTES,
    distinct_segments,
    load_tokenizer,
    sanitized_text,
)

# Limits each of a worker's two caches to about 70 MB.
_CACHE_MAX_ENTRIES = 690_000
_CACHE_MAX_KEY_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using a byte-level BPE tokenizer JSON file.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Rows are counted independently with no shuffle, so ids may be null or duplicated. Null or empty
    text has zero tokens. When pairs tie on rank, the leftmost merges first.
    """
    # The vocabulary is only a few megabytes. Broadcasting preserves the caches across tasks.
    counter = broadcast_object(
        docs.sparkSession, _TokenCounter(load_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts, SEGMENT_WINDOW_BYTES):
            counts[row_slice] = counter.value.count_texts(texts[row_slice])
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(sanitized_text()))


def count_merges(symbols: list[str | None], ranks: dict[tuple[str, str], int]) -> int:
    """Merge adjacent pairs, lowest rank first, and return the merge count. Mutates ``symbols``.

    The heap uses lazy deletion: stale entries are skipped when popped. A word of n symbols
    therefore takes O(n log n) time.
    """
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
    heap = [(rank, index) for index, rank in pair_ranks if rank is not None]
    heapify(heap)
    # A single sentinel that never merges terminates the linked list at both ends.
    symbols.append(None)
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_indices[left] = next_indices[right]
        prev_indices[successor] = left
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((symbols[prev_indices[left]], merged))) is not None:
            heappush(heap, (rank, prev_indices[left]))
    return n_merges


def _get_or_compute(
    cache: dict[str, int], keys: Sequence[str], compute: Callable[[str], int]
) -> list[int]:
    """Return ``compute(key)`` for each key, using a cache that is cleared when full."""
    values = []
    for key in keys:
        value = cache.get(key)
        if value is None:
            value = compute(key)
            if len(cache) >= _CACHE_MAX_ENTRIES:
                cache.clear()
            if len(key) <= _CACHE_MAX_KEY_LENGTH:
                cache[key] = value
        values.append(value)
    return values


class _TokenCounter:
    """Count tokens using a tokenizer's merge ranks, normalizer and pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
        ):
            raise ValueError("only plain byte-level BPE can be counted by its merges")
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._word_end = model["end_of_word_suffix"] or ""
        self._segments, self._words = {}, {}

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        segments, indices, bounds = distinct_segments(texts)
        segments = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
        counts = np.array(
            _get_or_compute(self._segments, segments, self._count_segment), np.int64
        )
        return row_sums(counts[indices], bounds)

    def _count_segment(self, segment: str) -> int:
        if "<" in segment:
            for special_token in reversed(self._specials):
                if len(parts := segment.split(special_token)) > 1:
                    return len(parts) - 1 + sum(map(self._count_segment, parts))
        if self._normalizer is not None:
            segment = self._normalizer.normalize_str(segment)
        words = [word for word, _ in self._splitter.pre_tokenize_str(segment)]
        return sum(_get_or_compute(self._words, words, self._count_word))

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )
