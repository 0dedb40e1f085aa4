"""Encode the words of a corpus as integers, with smaller codes for more frequent words.

The most frequent words are encoded by rank. All others keep their 64-bit hash, so the size of the
ranked vocabulary affects only how well n-grams compress, not which words are distinguishable.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import iter_text_batches
from quotelake.llm.hashing import word_hashes
from quotelake.llm.tables import checkpoint_to_scratch
from quotelake.runtime.scratch import scratch_scope

NO_WORD, BEGIN, END, UNKNOWN, FIRST_RANK = range(5)

# Log2 of the number of 64-bit cells in the Bloom filter: 8 MB regardless of vocabulary size.
_CELL_BITS = 20


class WordCodes(NamedTuple):
    """Frequent word hashes (``ranked``) and a Bloom filter of the remaining words (``bits``)."""

    ranked: pd.Index
    bits: np.ndarray

    @property
    def first_rare(self) -> int:
        """The lowest code that is a hash rather than a rank."""
        return FIRST_RANK + len(self.ranked)

    def framed(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text, padded with ``order - 1`` BEGIN markers and one END marker."""
        hashes, bounds = word_hashes(texts)
        ranks = self.ranked.get_indexer(hashes)
        codes = (ranks + FIRST_RANK).view(np.uint64)
        rare_indices = np.flatnonzero(ranks < 0)
        rare_hashes = hashes[rare_indices]
        maybe_seen = (
            self.bits[rare_hashes >> (64 - _CELL_BITS)] >> (rare_hashes & 63) & 1
        )
        codes[rare_indices] = np.where(maybe_seen, rare_hashes, UNKNOWN)
        positions = np.column_stack([*[bounds[:-1]] * (order - 1), bounds[1:]]).ravel()
        markers = np.tile(
            np.array([*[BEGIN] * (order - 1), END], np.uint64), len(bounds) - 1
        )
        return np.insert(codes, positions, markers), bounds + order * np.arange(
            len(bounds)
        )


def build_word_codes(texts: DataFrame, max_ranks: int) -> tuple[WordCodes, int]:
    """Return codes with at most ``max_ranks`` ranks and the count of words plus END markers."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words, n = np.unique(
                word_hashes(batch["text"])[0].view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"word": np.append(words, END), "n": np.append(n, len(batch))}
            )

    with scratch_scope(texts.sparkSession):
        words = (
            texts.select("text")
            .mapInArrow(count_words, "word long, n long")
            .groupBy("word")
        )
        words = checkpoint_to_scratch(words.agg(F.sum("n").alias("n")), "words")
        histogram = words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
        frequencies, n_words = (column.to_numpy() for column in histogram.columns)
        is_frequent = F.col("n") > int(
            frequencies[np.cumsum(n_words) > max_ranks].max(initial=0)
        )
        words = words.where(F.col("word") != END)
        ranked = words.where(is_frequent).toArrow()
        cell = F.shiftrightunsigned("word", 64 - _CELL_BITS).alias("cell")
        bitmask = F.expr("bit_or(shiftleft(1L, int(word & 63))) AS bits")
        cells = words.where(~is_frequent).groupBy(cell).agg(bitmask).toArrow()
    bits = np.zeros(1 << _CELL_BITS, np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    ranked = ranked.sort_by([("n", "descending"), ("word", "ascending")])["word"]
    return WordCodes(pd.Index(ranked.to_numpy().view(np.uint64)), bits), int(
        frequencies @ n_words
    )
