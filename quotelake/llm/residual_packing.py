"""Pack document pieces into sequences using hierarchical residual best-fit bin packing.

Groups of pieces are packed in parallel. Each group emits its nearly full bins and promotes the
underfull ones to the next level of a tree, where best fit repacks each of them as a single item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import lengths_to_bounds, pack_ragged, iter_text_batches
from quotelake.llm.tables import (
    broadcast_object,
    partition_count,
    checkpoint_to_scratch,
    unnest_columns,
    nest_columns,
)
from quotelake.llm.tokenizing import (
    SEGMENT_WINDOW_BYTES,
    Encoder,
    split_into_pieces,
    sanitized_text,
)
from quotelake.runtime.tasks import arrow_schema

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = (
    "group long, item long, bin long, offset long, fill long, handed_up boolean"
)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only a document's first piece can be shorter than ``capacity``. Every row is treated as
    a document, even if its id is null or duplicated. Null or empty text yields only the EOS token.
    """
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_path))
    output_schema = arrow_schema(_PIECES_SCHEMA)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, SEGMENT_WINDOW_BYTES):
            token_ids, bounds = encoder.value.encode(batch["text"], eos_token_id)
            row_indices, piece_indices, starts, lengths = split_into_pieces(
                bounds, capacity
            )
            columns = [
                piece_indices,
                starts,
                lengths,
                pack_ragged(token_ids, lengths_to_bounds(lengths)),
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *columns], schema=output_schema
            )

    return docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    group_items: int = 32_768,
    fan_in: int = 32,
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. A bin is final once its
    fill ratio reaches ``fill_threshold``. Each task packs about ``group_items`` items, and each
    tree node merges ``fan_in`` groups.

    Every row is placed exactly once, including duplicates; ties in length follow input order. A
    null length counts as 0. Raises ``ValueError`` if a length is negative or exceeds ``capacity``.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be between 2 and group_items")
    size = F.zeroifnull("length").cast("long")
    indexed_pieces = checkpoint_to_scratch(
        nest_columns(pieces, item=F.monotonically_increasing_id(), size=size), "pieces"
    )
    is_invalid = ~F.col("size").between(0, capacity)
    n_items, n_invalid = indexed_pieces.agg(
        F.count("*"), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} lengths are not between 0 and {capacity}")

    n_groups = partition_count(n_items, group_items)
    items = indexed_pieces.select(
        F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group"), "item", "size"
    )
    levels = [_pack_groups(items, capacity, fill_threshold, group_items // fan_in)]
    while n_groups > 1:
        n_groups = partition_count(n_groups, fan_in)
        underfull = levels[-1].filter("handed_up")
        items = underfull.selectExpr(
            f"group div {fan_in} AS group", "bin AS item", "fill AS size"
        )
        levels.append(
            _pack_groups(items, capacity, fill_threshold, group_items // fan_in)
        )

    placements = levels.pop().select("item", "bin", "offset")
    for level in reversed(levels):
        with_parent = level.join(
            placements.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        )
        placements = with_parent.selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + zeroifnull(outer_offset) AS offset",
        )
    packed_pieces = indexed_pieces.join(
        placements.withColumnRenamed("bin", "sequence_id"), "item"
    )
    return unnest_columns(packed_pieces, "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed ``token_pieces`` into ``doc_ids`` and concatenated ``ids`` per sequence."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", F.expr("pieces.doc_id AS doc_ids"), token_ids.alias("ids")
    )


def _pack_groups(
    items: DataFrame, capacity: int, fill_threshold: float, max_promoted: int
) -> DataFrame:
    """Pack each group independently. A bin is identified by the id of its first item.

    Best fit leaves at most one bin half empty, and two fuller bins can never be merged, so
    promoting only the ``max_promoted`` emptiest bins costs no packing efficiency and keeps the
    parent group small. The remaining underfull bins become sequences unchanged.
    """
    output_schema = arrow_schema(_PLACEMENTS_SCHEMA)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        sizes = group["size"].to_numpy()
        bin_indices, offsets = best_fit(sizes, capacity)
        bin_loads = np.bincount(bin_indices, sizes, len(sizes)).astype(np.int64)
        is_first = bin_indices == np.arange(len(sizes))
        underfull = np.flatnonzero(is_first & (bin_loads < fill_threshold * capacity))
        is_promoted = np.zeros(len(sizes), bool)
        is_promoted[
            underfull[np.argsort(bin_loads[underfull], kind="stable")[:max_promoted]]
        ] = True
        columns = [
            group["group"],
            item_ids,
            item_ids[bin_indices],
            offsets,
            bin_loads,
            is_promoted,
        ]
        return pa.table(columns, schema=output_schema)

    return checkpoint_to_scratch(
        items.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA), "bins"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit pack items in order. Return each item's bin (its first item's index) and offset."""
    bin_indices, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has a remaining capacity of exactly r.
    free_space_mask = 0
    for item_index, size in enumerate(sizes.tolist()):
        bin_index, free_space = item_index, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_indices[item_index], offsets[item_index] = bin_index, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << (free_space - size)
    return bin_indices, offsets
