"""Remove passages duplicated from earlier documents using content-defined chunking.

Text is split at each word whose rolling gear hash is the minimum of a window of words. Boundaries
depend only on the surrounding text, so an insertion shifts only the nearest ones, and copies of a
passage produce the same chunks regardless of position.

A chunk is only a few words, short enough to recur by chance. Its digest therefore also covers the
following chunks until a minimum word count is reached, and is used as the deduplication key.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from quotelake.llm.arrays import (
    is_space,
    padded_bytes,
    bounds_to_row_indices,
    run_bounds,
    iter_text_batches,
    iter_text_slices,
)
from quotelake.llm.blocks import (
    SHARD_RECORDS,
    BlockLayout,
    sort_partitions_deterministically,
)
from quotelake.llm.hashing import mix64
from quotelake.llm.tables import (
    texts_with_ids,
    partition_count,
    with_shuffle_hint,
    checkpoint_to_scratch,
    unnest_columns,
    text_or_empty,
    nest_columns,
)

# A 16-bit gear hash depends only on this many trailing bytes.
_GEAR_BYTES = 16
# UTF-8 sequences with this lead byte or higher encode ideographs and similar characters.
_FIRST_IDEOGRAPH_BYTE = 0xE3
_TYPICAL_WORD_BYTES = 6

_RUN_LAYOUT = BlockLayout(
    digest=np.uint64,
    doc_id=np.int64,
    version=np.int32,
    start=np.int32,
    stop=np.int32,
    decided=np.bool_,
)


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 28,
    window: int = 8,
    shard_records: int = SHARD_RECORDS,
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (``start`` and ``stop`` as UTF-8 byte offsets into the original text),
    ``n_removed_bytes``, and ``n_shared_bytes``, which also counts duplicated passages retained here
    as the first occurrence. An ideograph counts as a word.

    Passages shorter than ``min_words`` are never removed. Those of at least
    ``min_words + 2 * window + 7`` words (51 by default) are always detected, though up to one chunk
    may remain at each end.

    No rows are dropped, and null or empty text is unchanged. Duplicates within a document are kept,
    and rows with the same id count as one document. Rows with a null id are neither compared nor
    modified.
    """
    if min(min_words, window) < 1:
        raise ValueError("min_words and window must be positive")
    texts = texts_with_ids(docs).withColumn("version", F.hash("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    n_shards = partition_count(
        n_bytes, shard_records * _TYPICAL_WORD_BYTES * (window + 1) // 2
    )

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_runs(iter_text_batches(batches), min_words, window, n_shards)

    spans = (
        sort_partitions_deterministically(texts)
        .mapInArrow(partition_batches, _RUN_LAYOUT.schema)
        .groupBy("shard")
        .applyInArrow(_find_duplicate_runs, "doc_id long, version int, span long")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("span").alias("spans"))
    )
    keyed_docs = nest_columns(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.hash(text_or_empty())
    )
    keyed_docs = keyed_docs.join(
        with_shuffle_hint(checkpoint_to_scratch(spans, "shared-spans")),
        ["doc_id", "version"],
        "left",
    )
    matched_text = F.when(F.isnotnull("spans"), F.col("row.text").cast("binary"))
    results = keyed_docs.withColumn(
        "new", _remove_spans(matched_text, F.col("spans"))
    ).select(
        "row",
        F.coalesce(F.col("new.text").cast("string"), "row.text").alias("text"),
        F.coalesce("new.removed_spans", F.array()).alias("removed_spans"),
        F.zeroifnull("new.n_removed_bytes").alias("n_removed_bytes"),
        F.zeroifnull("new.n_shared_bytes").alias("n_shared_bytes"),
    )
    return unnest_columns(
        results, "text", "removed_spans", "n_removed_bytes", "n_shared_bytes"
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, using four doubling steps."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16).take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_boundaries(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, byte offset and word index of each chunk boundary.

    Texts must be padded by ``_GEAR_BYTES``. A text's first word and its end are always boundaries.
    """
    space_mask = is_space(data)
    is_candidate = (np.diff(space_mask, prepend=True) & ~space_mask) | (
        data >= _FIRST_IDEOGRAPH_BYTE
    )
    is_candidate[bounds[1:] - _GEAR_BYTES] = True
    candidates = np.flatnonzero(is_candidate)
    candidate_bounds = np.searchsorted(candidates, bounds)
    row_indices = bounds_to_row_indices(candidate_bounds)

    # Rotate the last text's padding to the front so that every text is preceded by padding.
    hashes = gear_hashes(np.roll(data, _GEAR_BYTES))[
        candidates + _GEAR_BYTES - 1
    ].astype(np.int32)
    n_windows = max(len(candidates) - window + 1, 0)
    window_min = reduce(
        np.minimum, (hashes[offset : offset + n_windows] for offset in range(window))
    )
    window_min = np.where(
        row_indices[:n_windows] == row_indices[window - 1 :], window_min, -1
    )
    is_boundary = np.zeros(len(candidates), bool)
    for offset in range(window):
        is_boundary[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == window_min
        )
    is_boundary[candidate_bounds[:-1]] = is_boundary[candidate_bounds[1:] - 1] = True
    return (
        row_indices[is_boundary],
        candidates[is_boundary],
        np.flatnonzero(is_boundary),
    )


def _hash_chunk_runs(
    texts: pa.Array, min_words: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and digest halves of the chunk run at each boundary."""
    data, bounds = padded_bytes(texts, _GEAR_BYTES)
    row_indices, byte_offsets, word_indices = chunk_boundaries(data, bounds, window)
    last_boundaries = np.searchsorted(row_indices, row_indices, "right") - 1
    start_indices = np.flatnonzero(
        word_indices + min_words <= word_indices[last_boundaries]
    )
    stop_indices = np.searchsorted(
        word_indices, word_indices[start_indices] + min_words
    )
    # Also extend each text's last run to the end of the text, so exact copies are fully removed.
    tail_indices = start_indices[run_bounds(row_indices[start_indices])[1:] - 1]
    start_indices = np.append(start_indices, tail_indices)
    stop_indices = np.append(stop_indices, last_boundaries[tail_indices])

    row_indices = row_indices[start_indices]
    starts = byte_offsets[start_indices]
    stops = byte_offsets[stop_indices]
    raw = data.tobytes()
    digests = [
        xxh3_128_digest(raw[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    digest_high, digest_low = (
        np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    )
    return (
        row_indices,
        starts - bounds[row_indices],
        stops - bounds[row_indices],
        digest_high,
        digest_low,
    )


def _partition_runs(
    batches: Iterable[pa.RecordBatch], min_words: int, window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Partition a task's chunk runs into shards by digest. Input must be sorted by ``doc_id``.

    Once a task has emitted a run for two documents, its other copies are known duplicates. These
    are sharded by document id instead, so a very common passage does not skew a single shard.
    """
    duplicate_digests = np.empty(0, np.uint64)
    for batch in batches:
        row_indices, starts, stops, digest_high, digest_low = _hash_chunk_runs(
            batch["text"], min_words, window
        )
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        min_ids, max_ids = _min_max_doc_ids(digest_low, doc_ids)
        seen_twice = pd.Series(digest_low).isin(duplicate_digests).to_numpy()
        is_known_duplicate = seen_twice | ((min_ids < doc_ids) & (doc_ids < max_ids))
        duplicate_digests = np.append(
            duplicate_digests, pd.unique(digest_low[~seen_twice & (min_ids < max_ids)])
        )
        yield _RUN_LAYOUT.deal(
            np.where(is_known_duplicate, mix64(doc_ids.view(np.uint64)), digest_high)
            % n_shards,
            digest=digest_low,
            doc_id=doc_ids,
            version=batch["version"].to_numpy()[row_indices],
            start=starts,
            stop=stops,
            decided=is_known_duplicate,
        )


def _min_max_doc_ids(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return, for each run, the min and max document id among runs with the same digest."""
    order = np.argsort(digests)
    group_bounds = run_bounds(digests[order])
    min_max_ids = np.empty((2, len(order)), np.int64)
    for output, reducer in zip(min_max_ids, (np.minimum, np.maximum)):
        output[order] = np.repeat(
            reducer.reduceat(doc_ids[order], group_bounds[:-1]), np.diff(group_bounds)
        )
    return min_max_ids


def _find_duplicate_runs(shard: pa.Table) -> pa.Table:
    """The runs that another document has too. A ``span`` packs start, stop and whether it goes."""
    digests, doc_ids, versions, starts, stops, is_known_duplicate = _RUN_LAYOUT.gather(
        shard
    )
    min_ids, max_ids = _min_max_doc_ids(digests, doc_ids)
    should_remove = is_known_duplicate | (min_ids < doc_ids)
    spans = starts.astype(np.int64) << 32 | stops.astype(np.int64) << 1 | should_remove
    runs = pa.table({"doc_id": doc_ids, "version": versions, "span": spans})
    return runs.filter(should_remove | (doc_ids < max_ids))


def _merge_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted, bit-packed spans into disjoint intervals and return their starts and stops."""
    starts = spans >> 32
    max_stops = np.maximum.accumulate((spans & 0xFFFFFFFF) >> 1)
    gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_stops[gaps], max_stops[-1:]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove flagged spans and return a struct of remaining bytes, removed spans and byte counts."""
    result_type = pa.struct(
        {
            "text": pa.binary(),
            "removed_spans": pa.list_(
                pa.struct({"start": pa.int64(), "stop": pa.int64()})
            ),
            "n_removed_bytes": pa.int64(),
            "n_shared_bytes": pa.int64(),
        }
    )

    def rewrite_text(text: bytes | None, spans: np.ndarray | None) -> tuple | None:
        if text is None:
            return None
        spans = np.sort(spans)
        shared_starts, shared_stops = _merge_spans(spans)
        starts, stops = (
            offsets.tolist() for offsets in _merge_spans(spans[spans & 1 == 1])
        )
        deduped_text = b"".join(
            text[start:stop] for start, stop in zip([0, *stops], [*starts, len(text)])
        )
        n_shared = (shared_stops - shared_starts).sum()
        return (
            deduped_text,
            list(zip(starts, stops)),
            len(text) - len(deduped_text),
            n_shared,
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        spans = spans.to_numpy(zero_copy_only=False)
        result_batches = (
            map(rewrite_text, texts[row_slice].to_pylist(), spans[row_slice])
            for row_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [pa.array(rows, result_type) for rows in result_batches]
        )

    return remove_spans_udf(text, spans)
