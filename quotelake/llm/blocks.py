"""Pack many small records into a few binary blocks for shuffling.

A corpus produces several hashes per word. Spark's per-row overhead would far exceed their size,
so each task emits one row per shard instead, with each field's values stored contiguously.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.llm.arrays import pack_ragged, run_bounds, unpack_ragged

# Target number of records per shard: about 25 MB, and a few times that during sorting.
SHARD_RECORDS = 1_000_000


class BlockLayout:
    """A binary record layout, defined by a NumPy dtype for each field."""

    def __init__(self, **fields: type):
        self._fields = fields
        self.schema = ", ".join(["shard long", *(f"{name} binary" for name in fields)])

    def deal(self, shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per non-empty shard, preserving order within each shard."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        shards = shards[order].astype(np.int64)
        bounds = run_bounds(shards)
        blocks = {
            name: pack_ragged(columns[name].astype(dtype, copy=False)[order], bounds)
            for name, dtype in self._fields.items()
        }
        return pa.record_batch({"shard": shards[bounds[:-1]], **blocks})

    def gather(self, blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Unpack blocks into one array per field."""
        return [
            unpack_ragged(blocks[name], dtype)[0]
            for name, dtype in self._fields.items()
        ]


def sort_partitions_deterministically(documents: DataFrame) -> DataFrame:
    """Sort within partitions so a retried task combines the same records as its first attempt."""
    return documents.sortWithinPartitions("doc_id", "text")
