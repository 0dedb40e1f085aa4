"""PartEnum signatures: any two sets that meet a Jaccard threshold are guaranteed to share one.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).

Sets are grouped into size bands, within which the threshold bounds the Hamming distance. The hash
domain is partitioned into parts, and each part into thirds. A signature covers a set's elements in
two of a part's three thirds, so it takes two differences to change all three signatures of a part.

There are more parts than the maximum distance can invalidate. For prefix filtering, all sets rank
signatures the same way, those with the most uncommon elements first, and each set emits just enough
that a similar set cannot differ in all of them. Two similar sets therefore both emit their
top-ranked shared signature, while the empty and boilerplate signatures that many unrelated sets
share are mostly pruned.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd

from quotelake.llm.arrays import lengths_to_bounds, bounds_to_row_indices
from quotelake.llm.hashing import extend

_MIN_PARTS = 16
# Cap on the element count used for ranking; larger signatures do not rank any higher.
_ALL_THIRDS_MASK = 7


class Signatures(NamedTuple):
    """Parallel arrays of each signature's set index, hash and, if all elements are common, label."""

    sets: np.ndarray
    hashes: np.ndarray
    is_common: np.ndarray
    labels: np.ndarray


def signatures(
    sets: Sequence[np.ndarray], threshold: Fraction, common_labels: pd.Series
) -> Iterator[Signatures]:
    """Yield signatures for non-empty sets of 64-bit hashes, one size band at a time.

    ``common_labels`` maps known common elements to labels; a signature takes the maximum label.
    A pair is matched in its larger set's band, so sets also join the bands of larger candidates.
    """
    numer, denom = threshold.as_integer_ratio()
    sizes = np.array([len(hashes) for hashes in sets], np.int64)
    max_match_sizes = sizes * denom // numer
    for band in range(int(max_match_sizes.max(initial=0)).bit_length() + 1):
        band_max = 1 << band
        members = np.flatnonzero((sizes <= band_max) & (2 * max_match_sizes > band_max))
        if len(members):
            pair_sizes = sizes[members] + np.minimum(max_match_sizes[members], band_max)
            max_distances = pair_sizes * (denom - numer) // (denom + numer)
            n_parts = max(
                _MIN_PARTS,
                1 + 3 * (2 * band_max * (denom - numer) // (denom + numer)) // 4,
            )
            band_sigs = _band_signatures(
                [sets[i] for i in members], max_distances, n_parts, common_labels
            )
            yield band_sigs._replace(sets=members[band_sigs.sets])


def _band_signatures(
    sets: Sequence[np.ndarray],
    max_distances: np.ndarray,
    n_parts: int,
    common_labels: pd.Series,
) -> Signatures:
    n_buckets = 3 * n_parts
    shape = (len(sets), 3, n_parts)
    elements = np.concatenate(sets)
    set_idx = bounds_to_row_indices(lengths_to_bounds([len(hashes) for hashes in sets]))
    buckets = set_idx * n_buckets + ((elements >> 32) * n_buckets >> 32).view(np.int64)
    common_idx = common_labels.index.get_indexer(elements)
    is_common = common_idx >= 0

    def compute_deficits(bucket_ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(bucket_ids, minlength=len(sets) * n_buckets).reshape(shape)
        return np.maximum(_ALL_THIRDS_MASK - counts - np.roll(counts, -1, axis=1), 0)

    positions = 3 * np.arange(n_parts) + np.arange(3)[:, None]
    penalties = compute_deficits(buckets[~is_common]) * (
        _ALL_THIRDS_MASK + 1
    ) + compute_deficits(buckets)
    ranks = penalties * n_buckets + positions
    # It takes one difference to invalidate a part's first signature, and another for its last.
    candidate_cutoffs = np.sort(np.hstack([ranks.min(axis=1), ranks.max(axis=1)]))
    cutoff_ranks = candidate_cutoffs[np.arange(len(sets)), max_distances]
    selected = np.flatnonzero(ranks <= cutoff_ranks[:, None, None])

    selected_sets, local_buckets = np.divmod(selected, n_buckets)
    paired_buckets = selected_sets * n_buckets + (local_buckets + n_parts) % n_buckets
    bucket_sums = np.zeros(len(sets) * n_buckets, np.uint64)
    np.add.at(bucket_sums, buckets, elements)
    labels = np.full(len(bucket_sums), np.iinfo(np.int64).min)
    np.maximum.at(
        labels, buckets[is_common], common_labels.to_numpy()[common_idx[is_common]]
    )
    uncommon_deficits, total_deficits = np.divmod(
        penalties.ravel()[selected], _ALL_THIRDS_MASK + 1
    )
    return Signatures(
        selected_sets,
        extend(
            bucket_sums[selected] + bucket_sums[paired_buckets],
            (n_parts << 32 | local_buckets).view(np.uint64),
        ),
        (uncommon_deficits == _ALL_THIRDS_MASK) & (total_deficits < _ALL_THIRDS_MASK),
        np.maximum(labels[selected], labels[paired_buckets]),
    )
