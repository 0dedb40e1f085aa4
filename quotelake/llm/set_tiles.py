"""Exact Jaccard comparison within cells of candidate sets, using tiles of bounded size.

A cell that is too large for one task is split into blocks, and a tile is a pair of blocks. Each
tile is compared by matrix multiplication, so non-matching pairs are never materialized as rows.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    bounds_to_row_indices,
    run_bounds,
    unpack_ragged,
    iter_text_slices,
)
from quotelake.llm.blocks import SHARD_RECORDS, BlockLayout
from quotelake.llm.components import component_roots, union_components
from quotelake.llm.tables import partition_count, checkpoint_to_scratch

# When sizing blocks, a set counts as one extra member per this many elements.
_ELEMENTS_PER_MEMBER = 1000
# Elements in at most this many sets of a tile are counted pairwise, the rest by matrix product.
_FEW_HOLDERS = 16
_PRODUCT_COLUMNS = 2048

_HELD = BlockLayout(element=np.uint64, id=np.int64, alone=np.bool_)


def find_similar_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return all id pairs ``a`` < ``b`` that share a cell and meet the Jaccard threshold.

    ``members`` has ``cell``, ``id`` and ``size``; ``sets`` has ``id`` and its sorted ``elements``.
    """
    cells = members.groupBy("cell").agg(
        _n_blocks(F.lit(True), block_size).alias("n_blocks")
    )
    blocks = members.join(cells, "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), "n_blocks")
    )
    tiles = _replicate_to_tiles(blocks, F.col("n_blocks"))
    return _compare(tiles, sets, threshold, spanning=False).distinct()


def find_component_roots(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return the connected components of ``find_similar_pairs`` as ``node`` and ``root``.

    Avoids enumerating every pair. Members that provably have no match are first pruned from large
    cells. Each block is then compared only with the next block and the cell's most central member,
    which connects a large cluster of near-duplicates in linear time. Only members left outside the
    cell's largest component are compared with all others, which keeps the result exact.
    """
    members = members.withColumn("slack", F.lit(0))
    cells = _large_cells(members, block_size)
    if not cells.isEmpty():
        members = _prune_unmatchable_members(members, cells, sets, threshold)
        cells = _large_cells(members, block_size)
    with_block_counts = members.join(cells, "cell", "left").fillna({"n_blocks": 1})
    own_block, next_block = (
        F.pmod(F.hash("id").cast("long") + step, "n_blocks") for step in (0, 1)
    )
    hub_tiles = F.when(
        F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    )
    tiles = hub_tiles.otherwise(F.array_distinct(F.array(own_block, next_block)))
    ring_tiles = with_block_counts.withColumn("tile", F.explode(tiles))
    roots = component_roots(
        checkpoint_to_scratch(
            _compare(ring_tiles, sets, threshold, spanning=True), "links"
        )
    )
    if cells.filter("n_blocks > 3").isEmpty():
        return roots

    unresolved = with_block_counts.filter("n_blocks > 3").join(
        roots.toDF("id", "root"), "id", "left"
    )
    unresolved = unresolved.select(
        "cell", "id", "size", F.coalesce("root", "id").alias("root")
    )
    tiles = _tiles_excluding_largest_component(
        checkpoint_to_scratch(unresolved, "unfinished"), block_size
    )
    edges = _compare(tiles, sets, threshold, spanning=True)
    return component_roots(checkpoint_to_scratch(edges.union(roots), "links"))


def _large_cells(members: DataFrame, block_size: int) -> DataFrame:
    """Return cells larger than one tile, with ``n_blocks`` and ``hub`` (the max-slack member)."""
    cells = members.groupBy("cell").agg(
        _n_blocks(F.lit(True), block_size).alias("n_blocks"),
        F.max_by("id", "slack").alias("hub"),
    )
    return checkpoint_to_scratch(cells.filter("n_blocks > 2"), "large-cells")


def _prune_unmatchable_members(
    members: DataFrame, cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop members of large cells that have too many exclusive elements to meet the threshold.

    An exclusive element adds to the distance from every other set. A member's ``slack`` is the
    distance budget for its size minus the cost of those elements; two members can match only if
    their slacks sum to at least 0. This prunes templated texts that overlap heavily without matching.
    """
    numerator, denominator = threshold.as_integer_ratio()
    large_cell_members = members.join(cells, "cell", "left_semi")
    n_shards = partition_count(
        large_cell_members.agg(F.sum("size")).first()[0], SHARD_RECORDS
    )
    counts = _count_exclusive_elements(
        sets.join(large_cell_members, "id", "left_semi"), n_shards
    )
    size = F.col("size")
    n_exclusive = F.zeroifnull("n_private")
    slack = size * (denominator - numerator) - n_exclusive * (denominator + numerator)
    large_cell_members = checkpoint_to_scratch(
        large_cell_members.join(counts, "id", "left").withColumn("slack", slack),
        "crowd",
    )
    cell_stats = large_cell_members.groupBy("cell").agg(
        F.max("slack").alias("most"), F.min("size").alias("least")
    )
    meets_min_overlap = (size - n_exclusive) * (denominator + numerator) >= (
        size + F.col("least")
    ) * numerator
    candidates = large_cell_members.join(
        checkpoint_to_scratch(cell_stats, "best-partners"), "cell"
    ).filter("slack + most >= 0")
    matchable = candidates.filter(meets_min_overlap).select(members.columns)
    return checkpoint_to_scratch(
        matchable.unionByName(members.join(cells, "cell", "left_anti")), "cells"
    )


def _count_exclusive_elements(sets: DataFrame, n_shards: int) -> DataFrame:
    """Count, for each ``id``, the elements that appear in no other set."""

    def partition_elements(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["elements"]):
                elements, bounds = unpack_ragged(
                    batch["elements"][row_slice], np.uint64
                )
                distinct, first_indices, counts = np.unique(
                    elements, True, return_counts=True
                )
                ids = batch["id"][row_slice].to_numpy()[
                    bounds_to_row_indices(bounds)[first_indices]
                ]
                yield _HELD.deal(
                    distinct % n_shards, element=distinct, id=ids, alone=counts == 1
                )

    def count_in_shard(shard: pa.Table) -> pa.Table:
        elements, ids, is_locally_unique = _HELD.gather(shard)
        _, first_indices, counts = np.unique(elements, True, return_counts=True)
        owner_ids = ids[first_indices[is_locally_unique[first_indices] & (counts == 1)]]
        return pa.table(list(np.unique_counts(owner_ids)), ["id", "n"])

    sharded_elements = sets.mapInArrow(partition_elements, _HELD.schema)
    partial_counts = sharded_elements.groupBy("shard").applyInArrow(
        count_in_shard, "id long, n long"
    )
    return partial_counts.groupBy("id").agg(F.sum("n").alias("n_private"))


def _n_blocks(condition: Column, block_size: int) -> Column:
    weight = F.when(condition, _ELEMENTS_PER_MEMBER + F.col("size")).otherwise(0)
    required_blocks = F.ceil(F.sum(weight) / (_ELEMENTS_PER_MEMBER * block_size))
    return F.least(required_blocks, F.count_if(condition))


def _replicate_to_tiles(blocks: DataFrame, n_paired_blocks: Column) -> DataFrame:
    """Replicate each member to the tiles pairing its block with the first ``n_paired_blocks``."""
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return replicated.withColumn(
        "tile", F.expr("(least(block, other) << 32) + greatest(block, other)")
    )


def _tiles_excluding_largest_component(
    members: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles covering all pairs in a cell except those within its largest component."""
    component_sizes = members.groupBy("cell", "root").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("main")
    )
    with_largest = members.join(
        checkpoint_to_scratch(largest, "main-components"), "cell"
    )
    is_outside = F.col("root") != F.col("main")
    cells = with_largest.groupBy("cell").agg(
        _n_blocks(is_outside, block_size).alias("n_outer"),
        _n_blocks(~is_outside, block_size).alias("n_inner"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    id_hash = F.xxhash64("id")
    block = F.when(is_outside, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    blocks = with_largest.join(
        checkpoint_to_scratch(cells.filter("n_outer > 0"), "open-cells"), "cell"
    )
    n_paired_blocks = F.when(is_outside, n_outer + n_inner).otherwise(n_outer)
    return _replicate_to_tiles(blocks.withColumn("block", block), n_paired_blocks)


def _compare(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return each tile's matching pairs or, if ``spanning``, one edge per member to its root."""
    numerator, denominator = threshold.as_integer_ratio()

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        elements, bounds = unpack_ragged(tile["elements"], np.uint64)
        sizes = np.diff(bounds)
        min_overlap = -(
            -numerator * (sizes[:, None] + sizes) // (numerator + denominator)
        )
        left, right = np.nonzero(
            np.triu(intersection_sizes(elements, bounds) >= min_overlap, 1)
        )
        if spanning:
            left = union_components(np.arange(len(ids)), left, right)
            right = np.arange(len(ids))
        a = np.minimum(ids[left], ids[right])
        b = np.maximum(ids[left], ids[right])
        return pa.table({"a": a[a < b], "b": b[a < b]})

    tiles_with_sets = tiles.select("cell", "tile", "id").join(sets, "id")
    return tiles_with_sets.groupBy("cell", "tile").applyInArrow(
        compare_tile, "a long, b long"
    )


def intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix with the pairwise set intersection sizes in its strict upper triangle."""
    n_sets = len(bounds) - 1
    order = np.argsort(elements, kind="stable")
    set_indices = bounds_to_row_indices(bounds)[order]
    group_bounds = run_bounds(elements[order])
    columns = bounds_to_row_indices(group_bounds)
    is_rare = (np.diff(group_bounds) <= _FEW_HOLDERS)[columns]

    counts = np.zeros(n_sets * n_sets, np.int64)
    positions = np.flatnonzero(is_rare)
    group_ends = group_bounds[1:][columns]
    for step in range(1, min(_FEW_HOLDERS, n_sets)):
        positions = positions[positions + step < group_ends[positions]]
        np.add.at(
            counts, set_indices[positions] * n_sets + set_indices[positions + step], 1
        )
    counts = counts.reshape(n_sets, n_sets)

    set_indices = set_indices[~is_rare]
    columns = bounds_to_row_indices(run_bounds(columns[~is_rare]))
    batch_bounds = run_bounds(columns // _PRODUCT_COLUMNS)
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        batch_columns = columns[start:stop] % _PRODUCT_COLUMNS
        incidence = np.zeros((n_sets, batch_columns[-1] + 1), np.float32)
        incidence[set_indices[start:stop], batch_columns] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts
