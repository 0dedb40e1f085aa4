"""Estimate a word-level interpolated modified Kneser-Ney model with two shuffles of counts.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

The first shuffle counts n-grams partitioned by their last two words, which co-locates each n-gram
with all its backoff n-grams except the unigram. The second aggregates the unigram and context totals
that span shards, and routes them to the shards that need them. The model stores these integer
counts, which take far less space than weights; a task derives the weights of the shard it probes.

The weights are additive. An n-gram's weight is the log ratio of its last word's probability to the
backoff estimate, plus the log of its own backoff factor. A text's log likelihood is the sum of the
weights of all its n-grams of every order, plus the empty n-gram's weight once per token. Unseen
n-grams have zero weight, so each n-gram can be looked up independently.

N-grams are matrices of word codes with one row per position, padded with ``NO_WORD`` if shorter.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import lengths_to_bounds, iter_text_batches
from quotelake.llm.blocks import SHARD_RECORDS
from quotelake.llm.hashing import extend
from quotelake.llm.number_blocks import (
    BLOCK_SCHEMA,
    deal,
    gather,
    iter_block_chunks,
    stack_fields,
)
from quotelake.llm.tables import (
    broadcast_object,
    partition_count,
    checkpoint_to_scratch,
)
from quotelake.llm.word_codes import BEGIN, NO_WORD, WordCodes, build_word_codes

# Discounts for counts of 1, 2 and 3+ when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are fixed-point multiples of this unit, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24

# Shard id and part ids of the model summary blocks.
_SUMMARY_SHARD = -1
_SHAPE, _RANKED, _BITS, _TALLIES, _COMMON_TOTALS = range(5)
# Part ids of all other shards. A part id >= 0 holds the totals sent by the shard with that id.
_COUNTS, _RARE_TOTALS = -1, -2

# Fields in an n-gram's totals: its count if it is a unigram, the sum of its successors' counts,
# and the number of successors with a count of 1, 2 and 3+.
_N_TOTALS = 5
# Fields in a count-of-counts record: n-gram length, n1 to n4, distinct n-grams and total count.
_N_TALLIES = 7


class ModelSummary(NamedTuple):
    """Model parameters needed by every task. Their size is independent of the number of n-grams.

    ``discounts`` is indexed by n-gram length and count. ``even`` is the probability of an unknown
    word. ``weights`` covers the special tokens and ranked words; the weight of ``BEGIN`` accounts
    for all of a text's start padding.
    """

    order: int
    n_shards: int
    codes: WordCodes
    discounts: np.ndarray
    word_total: int
    even: float
    weights: np.ndarray


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order, their counts, and their suffix indices in the level below."""

    grams: np.ndarray
    n: np.ndarray
    shorter: np.ndarray


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram. Padding does not affect the hash."""
    return reduce(extend, ngrams, np.zeros(ngrams.shape[1], np.uint64))


def assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each n-gram's shard id, based on the hash of its last two words."""
    return (ngram_keys(ngrams[-2:]) % n_shards).view(np.int64)


def to_log_weights(factors: np.ndarray | float) -> np.ndarray:
    """Convert likelihood factors to fixed-point log weights."""
    return np.rint(np.log(factors) / WEIGHT_UNIT).astype(np.int64)


def count_ngrams(
    texts: DataFrame, order: int, shard_ngrams: int, ranked_words: int
) -> DataFrame:
    """Build the model blocks from ``text``, with about ``shard_ngrams`` tokens per shard."""
    spark = texts.sparkSession
    codes, n_tokens = build_word_codes(texts, ranked_words)
    n_shards = partition_count(n_tokens, shard_ngrams)
    first_rare = codes.first_rare
    codes_broadcast = broadcast_object(spark, codes)

    def count_highest_order(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words = codes_broadcast.value.framed(batch["text"], order)[0]
            ends = np.flatnonzero(words != BEGIN)
            ngrams, inverse = _factorize_ngrams(
                words[ends + np.arange(1 - order, 1)[:, None]]
            )
            batch_counts = stack_fields(ngrams, np.bincount(inverse))
            yield from deal(batch_counts, assign_shards(ngrams, n_shards)).to_batches()

    def compute_partial_totals(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _emit_partial_totals(
                    pa.table(batch[i : i + 1]), order, n_shards
                ).to_batches()

    by_shard = (
        texts.select("text")
        .mapInArrow(count_highest_order, BLOCK_SCHEMA)
        .groupBy("shard")
    )
    counts = checkpoint_to_scratch(
        by_shard.applyInArrow(
            lambda shard: _aggregate_counts(shard, order), BLOCK_SCHEMA
        ),
        "counts",
    )
    by_shard = (
        counts.where(F.col("shard") != _SUMMARY_SHARD)
        .mapInArrow(compute_partial_totals, BLOCK_SCHEMA)
        .groupBy("shard")
    )
    totals = by_shard.applyInArrow(
        lambda shard: _aggregate_totals(shard, order, first_rare), BLOCK_SCHEMA
    )
    metadata = {
        _SHAPE: [order, n_shards],
        _RANKED: codes.ranked.to_numpy(),
        _BITS: codes.bits,
    }
    header = pa.concat_tables(
        deal(stack_fields(values), _SUMMARY_SHARD, part)
        for part, values in metadata.items()
    )
    # Combine chunks because Spark stops reading a local table at its first empty chunk.
    header = checkpoint_to_scratch(
        spark.createDataFrame(header.combine_chunks(), BLOCK_SCHEMA), "word-codes"
    )
    codes_broadcast.unpersist()
    return counts.union(checkpoint_to_scratch(totals, "totals")).union(header)


def summarize_model(model: DataFrame) -> ModelSummary:
    """Read a model's word codes, and estimate its discounts and the weights of ranked words."""
    blocks = model.where(F.col("shard") == _SUMMARY_SHARD).toArrow()
    shape, ranked, bits = (
        gather(blocks, 1, part)[0] for part in (_SHAPE, _RANKED, _BITS)
    )
    (order, n_shards), codes = shape.tolist(), WordCodes(pd.Index(ranked), bits)
    partials = gather(blocks, _N_TALLIES, _TALLIES)
    count_stats = [
        partials[1:, partials[0] == length].sum(axis=1).tolist()
        for length in range(order + 2)
    ]
    discounts = np.array(
        [[0, *_estimate_discounts(stats[:4])] for stats in count_stats]
    )

    # Unigrams back off to a uniform distribution over the vocabulary plus one unknown word.
    n1, n2, _, _, vocab_size, total = count_stats[1]
    backoff = discounts[1] @ [0, n1, n2, vocab_size - n1 - n2] / total if total else 1.0
    weights = np.zeros(codes.first_rare, np.int64)
    summary = ModelSummary(
        order, n_shards, codes, discounts, total, backoff / (vocab_size + 1), weights
    )
    ngrams, common_weights = _listed_weights(blocks, _COMMON_TOTALS, summary)
    np.add.at(weights, ngrams[-1], common_weights)
    return summary


def shard_weights(blocks: pa.Table, summary: ModelSummary) -> pd.Series:
    """Return the weights of a shard's rare words and higher-order n-grams, indexed by hash key."""
    order = summary.order
    levels = _build_levels(gather(blocks, order + 1, _COUNTS))
    required, indices = _required_ngrams(levels)
    totals = gather(
        blocks.filter(blocks["part"].to_numpy() >= 0).sort_by("part"), _N_TOTALS
    )
    send_order = np.argsort(assign_shards(required, summary.n_shards), kind="stable")
    for field in totals:
        field[send_order] = field.copy()

    weighted_ngrams = [_listed_weights(blocks, _RARE_TOTALS, summary)]
    prob = _unigram_probability(totals[0, indices[0]], summary)
    for length, (ngrams, counts, suffix_idx) in enumerate(levels[1:], 2):
        context_totals = totals[:, indices[length - 1]]
        backoff_prob = (
            _backoff_factors(context_totals, summary.discounts[length])
            * prob[suffix_idx]
        )
        prob = (
            counts - summary.discounts[length, np.minimum(counts, 3)]
        ) / context_totals[1] + backoff_prob
        weights = to_log_weights(prob / backoff_prob)
        if length < order:
            ngram_totals = totals[:, indices[order + length - 2]]
            weights += to_log_weights(
                _backoff_factors(ngram_totals, summary.discounts[length + 1])
            )
        weighted_ngrams.append((ngrams, weights))
    keys = np.concatenate([ngram_keys(ngrams) for ngrams, _ in weighted_ngrams])
    return pd.Series(np.concatenate([weights for _, weights in weighted_ngrams]), keys)


def _factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in order of first appearance, and the inverse indices."""
    inverse, keys = pd.factorize(ngram_keys(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_idx, axis=1), inverse


def _sum_by_ngram(records: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Group records by n-gram and sum the other fields. Also return the inverse indices."""
    ngrams, inverse = _factorize_ngrams(records[:n_words])
    return (
        stack_fields(
            ngrams, *(np.bincount(inverse, field) for field in records[n_words:])
        ),
        inverse,
    )


def _build_levels(records: np.ndarray) -> list[_NgramLevel]:
    """Build a shard's n-gram levels from unigrams up.

    Lower orders use continuation counts, the number of distinct preceding words. Unigram counts
    are partial and cover only this shard.
    """
    levels = []
    ngrams = records[:-1]
    counts = records[-1].view(np.int64)
    while len(ngrams):
        suffixes, suffix_idx = _factorize_ngrams(ngrams[1:])
        levels.append(_NgramLevel(ngrams, counts, suffix_idx))
        ngrams, counts = suffixes, np.bincount(suffix_idx)
    return levels[::-1]


def _context_length(order: int) -> int:
    return max(order - 1, 1)


def _required_ngrams(levels: list[_NgramLevel]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the n-grams whose totals a shard needs, in an order determined by its stored counts.

    Also return index arrays into them for the unigrams, the contexts of each higher level, and the
    n-grams of each intermediate level, which are contexts themselves.
    """
    parts = [levels[0].grams, *(level.grams[:-1] for level in levels[1:])]
    parts += [level.grams for level in levels[1:-1]]
    width = _context_length(len(levels))
    padded = [np.pad(part, ((width - len(part), 0), (0, 0))) for part in parts]
    ngrams, inverse = _factorize_ngrams(np.hstack(padded))
    return ngrams, np.split(
        inverse, lengths_to_bounds([part.shape[1] for part in parts])[1:-1]
    )


def _count_of_counts(length: int, counts: np.ndarray) -> pa.Table:
    stats = [
        length,
        *(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)),
        len(counts),
        int(counts.sum()),
    ]
    return deal(stack_fields(*stats), _SUMMARY_SHARD, _TALLIES)


def _aggregate_counts(blocks: pa.Table, order: int) -> pa.Table:
    """Aggregate a shard's highest-order n-gram counts, sorted so that they compress well."""
    counts = np.empty((order + 1, 0), np.uint64)
    # A frequent bigram skews its shard with duplicates, so unpack in chunks to limit memory use.
    for chunk in iter_block_chunks(blocks, SHARD_RECORDS):
        counts = _sum_by_ngram(np.hstack([counts, gather(chunk, order + 1)]), order)[0]
    counts = counts.take(np.lexsort(counts[:-1]), axis=1)
    count_stats = [
        _count_of_counts(len(level.grams), level.n)
        for level in _build_levels(counts)[1:]
    ]
    return pa.concat_tables(
        [deal(counts, blocks["shard"][0].as_py(), _COUNTS), *count_stats]
    )


def _emit_partial_totals(blocks: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Route a shard's partial sums for every total it needs to the shards that aggregate them."""
    levels = _build_levels(gather(blocks, order + 1))
    ngrams, indices = _required_ngrams(levels)
    records = np.pad(ngrams, ((0, _N_TOTALS), (0, 0)))
    ngrams, partials = np.split(records, [len(ngrams)])
    partials[0, indices[0]] = levels[0].n
    for (_, counts, _), context_idx in zip(levels[1:], indices[1:]):
        for field, terms in zip(
            partials[1:], (counts, counts == 1, counts == 2, counts > 2)
        ):
            field += np.bincount(context_idx, terms, len(field)).astype(np.uint64)
    return deal(records, assign_shards(ngrams, n_shards), blocks["shard"][0].as_py())


def _aggregate_totals(blocks: pa.Table, order: int, first_rare: int) -> pa.Table:
    """Sum the partial totals and route the results back to their source shards.

    Results keep the order of the partials, so they need no word codes. Unigrams and start padding
    are not suffixes of any n-gram stored here, so they are listed separately.
    """
    shard = blocks["shard"][0].as_py()
    width = _context_length(order)
    totals, inverse = _sum_by_ngram(gather(blocks, width + _N_TOTALS), width)
    source_shards = np.repeat(blocks["part"].to_numpy(), blocks["n_records"].to_numpy())
    last_words = totals[width - 1]
    unigram_counts = totals[width]
    is_listed = (totals[: width - 1] == NO_WORD).all(axis=0) | (last_words == BEGIN)
    return pa.concat_tables(
        [
            deal(totals[width:].take(inverse, axis=1), source_shards, shard),
            deal(
                totals[:, is_listed & (last_words >= first_rare)], shard, _RARE_TOTALS
            ),
            deal(
                totals[:, is_listed & (last_words < first_rare)],
                _SUMMARY_SHARD,
                _COMMON_TOTALS,
            ),
            _count_of_counts(1, unigram_counts[unigram_counts > 0]),
        ]
    )


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the count-of-counts n1 to n4."""
    if all(count_of_counts):
        base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = tuple(
            n - (n + 1) * base * count_of_counts[n] / count_of_counts[n - 1]
            for n in (1, 2, 3)
        )
        if min(estimates) > 0:
            return estimates
    return FALLBACK_DISCOUNTS


def _unigram_probability(counts: np.ndarray, summary: ModelSummary) -> np.ndarray:
    return (
        counts - summary.discounts[1, np.minimum(counts, 3)]
    ) / summary.word_total + summary.even


def _backoff_factors(totals: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return each context's discounted probability mass, or 1 if it has no successors."""
    discounted_mass = sum(
        discount * n_successors
        for discount, n_successors in zip(discounts[1:], totals[2:])
    )
    return np.divide(
        discounted_mass,
        totals[1],
        out=np.ones(len(discounted_mass)),
        where=totals[1] > 0,
    )


def _listed_weights(
    blocks: pa.Table, part: int, summary: ModelSummary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams stored alongside their totals in ``part``, and their weights."""
    width = _context_length(summary.order)
    ngrams, totals = np.split(gather(blocks, width + _N_TOTALS, part), [width])
    backoff = _backoff_factors(
        totals, summary.discounts[(ngrams != NO_WORD).sum(axis=0) + 1].T
    )
    return ngrams, to_log_weights(
        _unigram_probability(totals[0], summary) / summary.even
    ) + to_log_weights(backoff)
