"""Round-trip tests for encoding records into compressed blocks."""

import numpy as np
import pytest

from quotelake.llm.number_blocks import deal, gather, iter_block_chunks, stack_fields


@pytest.mark.parametrize(
    ("n_records", "n_shards"), [(0, 1), (1, 1), (100_000, 1), (100_000, 700)]
)
def test_integers_of_every_bit_width_round_trip_in_order(n_records, n_shards):
    rng = np.random.default_rng(0)
    boundary_values = [
        2**bits - offset for bits in range(64) for offset in (0, 1)
    ] + [2**64 - 1]
    records = stack_fields(
        rng.choice(np.array(boundary_values, np.uint64), n_records),
        -np.arange(n_records),
    )
    shards = rng.integers(-1, n_shards - 1, n_records)
    blocks = deal(records, shards)
    assert blocks["shard"].to_pylist() == sorted(set(shards))
    np.testing.assert_array_equal(
        gather(blocks, 2), records[:, np.argsort(shards, kind="stable")]
    )
    assert (
        sum(gather(chunk, 2).shape[1] for chunk in iter_block_chunks(blocks))
        == n_records
    )
