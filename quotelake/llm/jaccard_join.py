"""An exact Jaccard similarity join of documents on their sets of word shingles.

Documents with identical sets form an equivalence class. PartEnum signatures group potentially
similar classes into candidate buckets (cells), and the pairs in each cell are verified exactly.

A document's set holds the 64-bit hashes of its distinct ``width``-word shingles, after ASCII
lowercasing. A text with fewer words has a single shingle containing all of them. A null text or one
with no words has an empty set and matches nothing. The similarity threshold is inclusive.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotelake.llm.arrays import run_bounds, iter_text_batches
from quotelake.llm.blocks import SHARD_RECORDS, BlockLayout
from quotelake.llm.hashing import extend, mix64, word_hashes
from quotelake.llm.part_enum import signatures
from quotelake.llm.set_tiles import find_similar_pairs, find_component_roots
from quotelake.llm.tables import (
    texts_with_ids,
    partition_count,
    with_shuffle_hint,
    checkpoint_to_scratch,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from quotelake.runtime.tasks import arrow_schema

# Caps the broadcast of common shingles at 16 MB. Affects performance only, never the result.
MAX_COMMON_SHINGLES = 1_000_000

_PROFILE_SCHEMA = """
    doc_id long, version long, size long, high long, low long, shingle long, n_holders long
"""
_ENTRY_LAYOUT = BlockLayout(key=np.int64, doc_id=np.int64, is_cell=np.bool_)
_MEMBER_LAYOUT = BlockLayout(cell=np.int64, doc_id=np.int64)


class _Candidates(NamedTuple):
    classes: DataFrame
    members: DataFrame
    sets: DataFrame


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, block_size: int = 1024
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the smallest id in the connected component, and ``class_id`` is the smallest
    id with an identical shingle set. A task compares about twice ``block_size`` sets at a time.

    The output has one row per id: for duplicate ids, one text is chosen by its hash. Rows with a
    null id are dropped, and other columns are ignored.
    """
    min_jaccard = _to_fraction(threshold)
    candidates = _generate_candidates(docs, min_jaccard, width)
    roots = find_component_roots(
        candidates.members, candidates.sets, min_jaccard, block_size
    )
    return candidates.classes.join(
        roots.toDF("class_id", "root"), "class_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, class_id) AS component_id",
        "class_id",
    )


def similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, block_size: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` to ``class_id`` mapping and all similar class pairs ``a`` < ``b``.

    Null and duplicate ids are handled as in ``near_duplicate_groups``. Prefer that function for
    deduplication: the number of pairs is quadratic in the number of distinct near-duplicates.
    """
    min_jaccard = _to_fraction(threshold)
    candidates = _generate_candidates(docs, min_jaccard, width)
    pairs = find_similar_pairs(
        candidates.members, candidates.sets, min_jaccard, block_size
    )
    return candidates.classes.select("doc_id", "class_id"), pairs


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each component from ``near_duplicate_groups``.

    Rows with the same id and text are deduplicated. Rows with a null id are kept, one per text.
    """
    groups = near_duplicate_groups(docs, **options)
    duplicate_ids = checkpoint_to_scratch(
        groups.where("doc_id <> component_id").select("doc_id"), "copies"
    )
    keyed = nest_columns(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.xxhash64(text_or_empty())
    )
    # Partition null-id rows by text hash to avoid skew. The window reuses the join's shuffle.
    keyed = keyed.withColumn("spot", F.coalesce("doc_id", "version"))
    is_duplicate = F.expr("spot = copy AND doc_id IS NOT NULL")
    filtered = keyed.join(
        with_shuffle_hint(duplicate_ids.toDF("copy")), is_duplicate, "left_anti"
    )
    dedup_window = Window.partitionBy("spot", "version").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return unnest_columns(
        filtered.withColumn("turn", F.row_number().over(dedup_window)).where("turn = 1")
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, bounds = word_hashes(pc.ascii_lower(texts))
    padded = np.insert(words, np.repeat(bounds[1:], width - 1), 0)
    shingles = padded[: len(padded) - width + 1]
    for offset in range(1, width):
        shingles = extend(shingles, padded[offset : offset + len(shingles)])
    n_words = np.diff(bounds)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = bounds[:-1] + (width - 1) * np.arange(len(counts))
    sets = []
    for start, count in zip(starts.tolist(), counts.tolist()):
        doc_shingles = shingles[start : start + count]
        doc_shingles.sort()
        is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
        sets.append(
            doc_shingles[np.append(True, ~is_duplicate)]
            if is_duplicate.any()
            else doc_shingles
        )
    return sets


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _generate_candidates(
    docs: DataFrame, threshold: Fraction, width: int
) -> _Candidates:
    texts = texts_with_ids(docs).withColumn("version", F.xxhash64("text"))
    profile = checkpoint_to_scratch(_profile_shingles(texts, width), "set-profile")
    classes = checkpoint_to_scratch(
        _assign_equivalence_classes(profile.where("shingle IS NULL")), "set-classes"
    )

    n_shards = partition_count(classes.agg(F.sum("size")).first()[0], SHARD_RECORDS)
    cells = _assign_cells(texts, threshold, width, _common_shingles(profile), n_shards)
    members = cells.join(classes, "doc_id").selectExpr("cell", "class_id AS id", "size")
    members = checkpoint_to_scratch(members.distinct(), "cells")
    singleton_cells = checkpoint_to_scratch(
        members.groupBy("cell").count().where("count = 1"), "lonely-cells"
    )
    members = checkpoint_to_scratch(
        members.join(singleton_cells, "cell", "left_anti"), "cells"
    )

    def serialize_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = [
                shingle_set.tobytes()
                for shingle_set in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"id": batch["doc_id"], "elements": sets})

    candidate_docs = classes.join(
        members.selectExpr("id AS doc_id"), "doc_id", "left_semi"
    )
    join_keys = ["doc_id", "version"]
    candidate_texts = texts.join(
        with_shuffle_hint(candidate_docs), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    sets = checkpoint_to_scratch(
        candidate_texts.mapInArrow(serialize_sets, "id long, elements binary"),
        "shingle-sets",
    )
    return _Candidates(classes, members, sets)


def _profile_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute each row's set size and digest, and each batch's repeated shingles, in one pass.

    Each repeated ``shingle`` gets its own row, with its document frequency (``n_holders``) and
    smallest ``doc_id`` within the batch.
    """
    schema = arrow_schema(_PROFILE_SCHEMA)

    def make_batch(**columns: Iterable) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
        return pa.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema=schema
        )

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            ids, sets = batch["doc_id"].to_numpy(), shingle_sets(batch["text"], width)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            digests = [xxh3_128_digest(shingle_set) for shingle_set in sets]
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            yield make_batch(
                doc_id=ids, version=batch["version"], size=sizes, high=high, low=low
            )

            shingles = np.concatenate(sets).view(np.int64)
            order = np.argsort(shingles)
            bounds = run_bounds(shingles[order])
            shingle_doc_ids = np.repeat(ids, sizes)[order]
            repeated = np.flatnonzero(np.diff(bounds) > 1)
            yield make_batch(
                doc_id=np.minimum.reduceat(shingle_doc_ids, bounds[:-1])[repeated],
                shingle=shingles[order[bounds[repeated]]],
                n_holders=np.diff(bounds)[repeated],
            )

    return texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)


def _assign_equivalence_classes(sets: DataFrame) -> DataFrame:
    """Return each id with its selected text ``version``, set ``size`` and ``class_id``."""
    agg_exprs = (
        F.min_by(name, "version").alias(name)
        for name in ("version", "size", "high", "low")
    )
    sets = checkpoint_to_scratch(sets.groupBy("doc_id").agg(*agg_exprs), "sets")
    representatives = (
        sets.where("size > 0")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first"))
    )
    return sets.join(
        checkpoint_to_scratch(representatives, "first-copies"), ["high", "low"], "left"
    ).select(
        "doc_id", "version", "size", F.coalesce("first", "doc_id").alias("class_id")
    )


def _common_shingles(profile: DataFrame) -> pd.Series:
    """Return the most frequent shingles, each labelled with its smallest profiled ``doc_id``."""
    by_shingle = profile.where("shingle IS NOT NULL").groupBy("shingle")
    frequencies = by_shingle.agg(
        F.sum("n_holders").alias("n"), F.min("doc_id").alias("label")
    )
    top = (
        frequencies.orderBy(F.desc("n"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    return pd.Series(top["label"].to_numpy(), top["shingle"].to_numpy().view(np.uint64))


def _assign_cells(
    texts: DataFrame,
    threshold: Fraction,
    width: int,
    common_shingles: pd.Series,
    n_shards: int,
) -> DataFrame:
    """Return distinct (``cell``, ``doc_id``) pairs; sets that share a signature share a cell.

    A signature's cell id is the smallest ``doc_id`` with that signature, so near-duplicates, which
    share hundreds of signatures, share only a few cells. A signature made only of common shingles
    could skew its shard, so it uses its label as the cell id and can be routed to any shard.
    """
    common_broadcast = texts.sparkSession.sparkContext.broadcast(common_shingles)

    def emit_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            non_empty = [i for i, shingle_set in enumerate(sets) if len(shingle_set)]
            bands = list(
                signatures(
                    [sets[i] for i in non_empty], threshold, common_broadcast.value
                )
            )
            if not bands:
                continue
            set_idx, hashes, is_common, labels = map(np.concatenate, zip(*bands))
            ids = batch["doc_id"].to_numpy()[non_empty][set_idx]
            keys = np.where(is_common, labels, hashes.view(np.int64))
            shards = np.where(is_common, mix64(ids.view(np.uint64)), hashes) % n_shards
            yield _ENTRY_LAYOUT.deal(shards, key=keys, doc_id=ids, is_cell=is_common)

    def match_signatures(shard: pa.Table) -> pa.Table:
        keys, ids, is_cell = _ENTRY_LAYOUT.gather(shard)
        order = np.flatnonzero(~is_cell)[np.argsort(keys[~is_cell])]
        bounds = run_bounds(keys[order])
        order = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
        bounds = run_bounds(keys[order])
        min_ids = np.repeat(
            np.minimum.reduceat(ids[order], bounds[:-1]), np.diff(bounds)
        )
        pairs = _deduplicate_cell_members(
            np.append(keys[is_cell], min_ids), np.append(ids[is_cell], ids[order])
        )
        cells, ids = (column.to_numpy() for column in pairs.columns)
        shards = extend(cells.view(np.uint64), ids.view(np.uint64)) % n_shards
        return pa.table(_MEMBER_LAYOUT.deal(shards, cell=cells, doc_id=ids))

    def deduplicate_shard(shard: pa.Table) -> pa.Table:
        return _deduplicate_cell_members(*_MEMBER_LAYOUT.gather(shard))

    # Near-duplicates match in almost every shard, so keep pairs packed in blocks until deduplicated.
    signature_blocks = texts.mapInArrow(emit_signatures, _ENTRY_LAYOUT.schema)
    member_blocks = signature_blocks.groupBy("shard").applyInArrow(
        match_signatures, _MEMBER_LAYOUT.schema
    )
    return member_blocks.groupBy("shard").applyInArrow(
        deduplicate_shard, "cell long, doc_id long"
    )


def _deduplicate_cell_members(cells: np.ndarray, doc_ids: np.ndarray) -> pa.Table:
    pairs = pa.table({"cell": cells, "doc_id": doc_ids})
    return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
