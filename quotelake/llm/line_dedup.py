"""Cross-document line deduplication using a sharded minimal perfect hash index.

The index stores neither the lines nor their full hashes: each distinct line takes about 20 bytes in
flat arrays of fingerprints, counts and owners. It grows with the corpus, so it is never broadcast;
probes are shuffled to its shards instead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotelake.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    iter_text_batches,
    unpack_ragged,
    iter_text_slices,
)
from quotelake.llm.perfect_hash import PerfectHash
from quotelake.llm.tables import (
    texts_with_ids,
    partition_count,
    with_shuffle_hint,
    checkpoint_to_scratch,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from quotelake.operators.skew import max_group_rows, salt_skewed_keys

_INDEX_ARRAY_DTYPES = {
    "bits": "<u8",
    "levels": "<i8",
    "fingerprints": "<u4",
    "counts": "<i8",
    "owners": "<i8",
}
_INDEX_SCHEMA = ", ".join(
    ["shard long", "n_shards long", *(f"{name} binary" for name in _INDEX_ARRAY_DTYPES)]
)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove frequent lines from ``text``; add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_length`` code points that occurs in at least ``min_docs``
    documents is kept only in the one with the largest ``doc_id``, which keeps every occurrence.

    No rows are dropped. Null or empty text counts as one empty line and is left unchanged. Each
    duplicate row counts as a document, and all rows with the largest id keep the line. Rows with a
    null id are neither counted nor modified.
    """
    hashes = checkpoint_to_scratch(line_hashes(docs, min_length), "line-hashes")
    matches = probe_index(
        checkpoint_to_scratch(build_index(hashes), "line-index"), hashes
    )
    duplicates = matches.filter(
        (F.col("n_docs") >= min_docs) & (F.col("owner") != F.col("doc_id"))
    )
    removals = checkpoint_to_scratch(
        duplicates.groupBy("doc_id").agg(F.collect_set("low").alias("lost")),
        "lost-lines",
    )

    rows = nest_columns(docs, doc_id=F.col("doc_id").cast("long"))
    rows = rows.join(with_shuffle_hint(removals), "doc_id", "left")
    affected_text = F.when(F.isnotnull("lost"), F.col("row.text").cast("binary"))
    rewritten = rows.withColumn(
        "new", _remove_lines(affected_text, F.col("lost"), min_length)
    )
    results = rewritten.select(
        "row",
        F.coalesce(F.col("new.text").cast("string"), "row.text").alias("text"),
        F.size(F.split(text_or_empty("row.text"), "\n")).cast("long").alias("n_lines"),
        F.zeroifnull("new.n_dropped").alias("n_dropped"),
    )
    return unnest_columns(results, "text", "n_lines", "n_dropped")


def line_hashes(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return ``doc_id`` and the hash halves ``high`` and ``low`` for each distinct long line."""

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            digests = [
                {_line_digest(line, min_length) for line in text.split(b"\n")} - {b""}
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            halves = np.frombuffer(b"".join(map(b"".join, digests)), "<i8")
            ids = batch["doc_id"].take(
                bounds_to_row_indices(
                    lengths_to_bounds([len(doc_digests) for doc_digests in digests])
                )
            )
            yield pa.record_batch(
                {"doc_id": ids, "high": halves[0::2], "low": halves[1::2]}
            )

    return texts_with_ids(docs).mapInArrow(
        hash_partition, "doc_id long, high long, low long"
    )


def build_index(hashes: DataFrame) -> DataFrame:
    """Index the distinct lines as one row per shard, holding its perfect hash and value arrays."""
    n_shards = partition_count(2 * hashes.count(), max_group_rows(hashes.sparkSession))
    lines = hashes.groupBy("high", "low").agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        high, low = _hash_halves(shard)
        perfect_hash = PerfectHash.of(high, low)
        slot_order = np.argsort(perfect_hash.slots(high, low))
        columns = (low, shard["n_docs"].to_numpy(), shard["owner"].to_numpy())
        arrays = zip(
            _INDEX_ARRAY_DTYPES.items(),
            [*perfect_hash, *(column[slot_order] for column in columns)],
        )
        row = {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}
        return pa.table({"shard": shard["shard"][:1], "n_shards": [n_shards], **row})

    return (
        _with_shard(lines, n_shards)
        .groupBy("shard")
        .applyInArrow(build_shard, _INDEX_SCHEMA)
    )


def probe_index(index: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``low``, ``n_docs`` and ``owner`` for lines found in a materialized index.

    The lines may come from documents that were not indexed; fingerprints limit false positives to
    about one in four billion unseen lines. Heavily probed shards are replicated across tasks.
    """
    n_shards = next((row.n_shards for row in index.select("n_shards").take(1)), 1)
    probes, shards, join_keys = salt_skewed_keys(
        _with_shard(hashes, n_shards), index, ["shard"], ["doc_id"]
    )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        bits, levels, fingerprints, counts, owners = (
            unpack_ragged(shard[name], dtype)[0]
            for name, dtype in _INDEX_ARRAY_DTYPES.items()
        )
        high, low = _hash_halves(shard_probes)
        slots = PerfectHash(bits, levels).slots(high, low)
        hits = np.flatnonzero(slots >= 0)
        hits = hits[fingerprints[slots[hits]] == low[hits].astype(np.uint32)]
        line_stats = {"n_docs": counts[slots[hits]], "owner": owners[slots[hits]]}
        return pa.table(
            {name: shard_probes[name].take(hits) for name in ("doc_id", "low")}
            | line_stats
        )

    cogrouped = probes.groupBy(*join_keys).cogroup(shards.groupBy(*join_keys))
    return cogrouped.applyInArrow(
        probe_shard, "doc_id long, low long, n_docs long, owner long"
    )


def _with_shard(hashes: DataFrame, n_shards: int) -> DataFrame:
    return hashes.withColumn("shard", F.pmod("high", F.lit(n_shards)))


def _hash_halves(hashes: pa.Table) -> list[np.ndarray]:
    return [hashes[name].to_numpy().view(np.uint64) for name in ("high", "low")]


def _line_digest(line: bytes, min_length: int) -> bytes:
    """Return the 16-byte hash of the normalized line, or empty bytes if the line is too short."""
    key = line.strip().lower()
    if len(key) < 4 * min_length and len(key.decode(errors="replace")) < min_length:
        return b""
    return xxh3_128_digest(key)


def _remove_lines(text: Column, hashes_to_drop: Column, min_length: int) -> Column:
    """Drop lines by their ``low`` hash; return the remaining text bytes and the number dropped."""
    result_type = pa.struct({"text": pa.binary(), "n_dropped": pa.int64()})

    def filter_lines(text: bytes | None, low_hashes: list[int] | None) -> dict | None:
        if text is None:
            return None
        low_bytes = {low.to_bytes(8, "little", signed=True) for low in low_hashes}
        lines = text.split(b"\n")
        kept_lines = [
            line
            for line in lines
            if _line_digest(line, min_length)[8:] not in low_bytes
        ]
        return {
            "text": b"\n".join(kept_lines),
            "n_dropped": len(lines) - len(kept_lines),
        }

    @F.arrow_udf("struct<text: binary, n_dropped: long>")
    def remove_lines_udf(texts: pa.Array, low_hashes: pa.Array) -> pa.Array:
        chunks = (
            map(filter_lines, texts[span].to_pylist(), low_hashes[span].to_pylist())
            for span in iter_text_slices(texts)
        )
        return pa.concat_arrays([pa.array(rows, result_type) for rows in chunks])

    return remove_lines_udf(text, hashes_to_drop)
