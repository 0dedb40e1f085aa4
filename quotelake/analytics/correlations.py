"""Pairwise return correlations within ticker lists, and correlation-based clustering.

To avoid a pairwise self-join, each list is split into blocks of bounded size. One task computes
all correlations for a pair of blocks (a *tile*) with a few matrix multiplications, so a very large
list is spread over many evenly sized tasks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.bars import daily_returns
from quotelake.analytics.series import collect_series, to_matrix
from quotelake.operators.components import connected_components
from quotelake.operators.skew import salted_join
from quotelake.operators.tickers import distinct_tickers, join_members, list_members
from quotelake.runtime.scratch import materialize
from quotelake.runtime.session import shuffle_tasks
from quotelake.runtime.tasks import arrow_schema

BLOCK_SIZE = 500
MIN_COMMON_DAYS = 60

# Below this fraction of the sum of squares, one-pass variance suffers catastrophic cancellation.
_CANCELLATION = 1e-4

_TILE = ["list_id", "low", "high"]
# SQL expressions for the blocks that ``block`` is paired with.
_ALL_BLOCKS = "sequence(0, blocks - 1)"
_NEXT_BLOCKS = (
    "array_distinct(array(pmod(block - 1, blocks), block, pmod(block + 1, blocks)))"
)


def list_correlations(
    ticker_lists: DataFrame,
    bars: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each ticker pair in a list over their common days.

    Output size is quadratic in list size. Use ``strongest_partners`` for linear output.
    """

    def correlate_pairs(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, common_days, correlation = _correlate_tile_pairs(
            tile, min_days
        )
        return pa.table(
            {
                "list_id": tile["list_id"].take(left_idx),
                "one": tile["ticker"].take(left_idx),
                "other": tile["ticker"].take(right_idx),
                "common_days": common_days,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    schema = "list_id bigint, one string, other string, common_days bigint, correlation double"
    tiles = _replicate_to_tiles(
        _assign_blocks(list_members(ticker_lists), block_size),
        _collect_return_series(bars, min_days),
    )
    return _map_tiles(tiles, correlate_pairs, schema).selectExpr(
        "list_id",
        "least(one, other) AS ticker_a",
        "greatest(one, other) AS ticker_b",
        "common_days",
        "correlation",
    )


def strongest_partners(
    ticker_lists: DataFrame,
    bars: DataFrame,
    count: int = 3,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's ``count`` most correlated list members. Output is linear in list size.

    Correlations are compared to nine decimal places, with ties broken by ascending partner ticker.
    """

    def select_top_partners(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, common_days, correlation = _correlate_tile_pairs(
            tile, min_days
        )
        ticker_idx = np.append(left_idx, right_idx)
        partner_idx = np.append(right_idx, left_idx)
        common_days = np.tile(common_days, 2)
        correlation = np.tile(correlation, 2)
        order = np.lexsort((partner_idx, -correlation.round(9), ticker_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            ticker_idx[order], ticker_idx[order]
        )
        top_idx = order[(ranks < count) & ~np.isnan(correlation[order])]
        key_cols = tile.select(["list_id", "ticker"]).take(ticker_idx[top_idx]).columns
        partner_cols = [
            tile["ticker"].take(partner_idx[top_idx]),
            common_days[top_idx],
            correlation[top_idx],
        ]
        return pa.table(
            [*key_cols, *partner_cols, correlation[top_idx].round(9)], schema=pa_schema
        )

    schema = """
        list_id bigint, ticker string, partner string, common_days bigint, correlation double,
        strength double
    """
    pa_schema = arrow_schema(schema)
    rank_window = Window.partitionBy("list_id", "ticker").orderBy(
        F.desc("strength"), "partner"
    )
    tiles = _replicate_to_tiles(
        _assign_blocks(list_members(ticker_lists), block_size),
        _collect_return_series(bars, min_days),
    )
    top_per_tile = _map_tiles(tiles, select_top_partners, schema)
    ranked = top_per_tile.withColumn("place", F.row_number().over(rank_window))
    return ranked.where(F.col("place") <= count).drop("strength")


def correlation_clusters(
    ticker_lists: DataFrame,
    bars: DataFrame,
    threshold: float = 0.6,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster list members into connected components of highly correlated pairs, across lists.

    Each cluster is named after its smallest ticker. A tile emits at most one edge per ticker,
    which gives the same connectivity as emitting all of its correlated pairs.

    The first pass compares each block only with itself and its two neighbours, which connects a
    highly correlated list in linear time. The second pass compares only the members outside the
    list's largest cluster with all others, so the result matches an all-pairs comparison.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        left_idx, right_idx, _, correlation = _correlate_tile_pairs(tile, min_days)
        is_edge = correlation >= threshold
        labels = _local_component_roots(
            tile.num_rows, left_idx[is_edge], right_idx[is_edge]
        )
        return pa.table(
            {"ticker": tile["ticker"], "linked": tile["ticker"].take(labels)}
        )

    schema = "ticker string, linked string"
    series = materialize(_collect_return_series(bars, min_days), "series")
    members = _assign_blocks(_deduplicate_lists(list_members(ticker_lists)), block_size)
    roots = connected_components(
        _map_tiles(
            _replicate_to_tiles(members, series, _NEXT_BLOCKS), build_edges, schema
        )
    )
    second_pass_members = members.where("blocks > 3").select("list_id", "ticker")
    if not second_pass_members.isEmpty():
        tiles = _replicate_to_tiles(
            _reassign_blocks_by_cluster(second_pass_members, series, roots, block_size),
            series,
        )
        roots = connected_components(
            _map_tiles(tiles, build_edges, schema).union(roots)
        )
    assignments = roots.toDF("ticker", "cluster_name")
    sizes = assignments.groupBy("cluster_name").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    clustered = salted_join(
        assignments, sizes, ["cluster_name"], ["ticker"]
    ).unionByName(sizes.withColumn("ticker", F.col("cluster_name")))
    tickers = distinct_tickers(list_members(ticker_lists)).join(
        distinct_tickers(bars), "ticker"
    )
    return tickers.join(clustered, "ticker", "left").selectExpr(
        "ticker",
        "coalesce(cluster_name, ticker) AS cluster_name",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _deduplicate_lists(members: DataFrame) -> DataFrame:
    """Deduplicate lists with identical members, keeping the lowest ``list_id``."""
    hash_sums = (
        F.sum(F.xxhash64("ticker", F.lit(seed)).cast("decimal(20)")) for seed in (1, 2)
    )
    fingerprints = members.groupBy("list_id").agg(F.struct(*hash_sums).alias("content"))
    unique_lists = fingerprints.groupBy("content").agg(
        F.min("list_id").alias("list_id")
    )
    return materialize(
        salted_join(members, unique_lists, ["list_id"], ["ticker"], "left_semi"),
        "lists",
    )


def _collect_return_series(bars: DataFrame, min_days: int) -> DataFrame:
    return collect_series(daily_returns(bars), "return_pct").where(
        F.size("days") >= min_days
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each member into a ``block`` and add its list's block count as ``blocks``."""
    block_counts = members.groupBy("list_id").agg(
        F.expr(f"int(ceil(count(*) / {block_size})) AS blocks")
    )
    return (
        salted_join(
            members, block_counts.where("blocks > 1"), ["list_id"], ["ticker"], "left"
        )
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.hash("ticker"), "blocks"))
    )


def _reassign_blocks_by_cluster(
    members: DataFrame, series: DataFrame, roots: DataFrame, block_size: int
) -> DataFrame:
    """Reassign blocks so that each list's largest cluster occupies the last blocks.

    For its members, ``blocks`` counts only the earlier blocks, which skips intra-cluster pairs.
    """
    ticker_roots = series.join(roots.toDF("ticker", "root"), "ticker", "left")
    ticker_roots = ticker_roots.selectExpr("ticker", "coalesce(root, ticker) AS root")
    members = materialize(
        salted_join(members, ticker_roots, ["ticker"], ["list_id"]), "unfinished"
    )
    cluster_sizes = members.groupBy("list_id", "root").agg(F.count("*").alias("n"))
    list_stats = cluster_sizes.groupBy("list_id").agg(
        F.expr("max(struct(n, root)).root AS main"),
        F.expr(f"int(ceil(max(n) / {block_size})) AS n_inner"),
        F.expr(f"int(ceil((sum(n) - max(n)) / {block_size})) AS n_outer"),
    )
    main_block_expr = "n_outer + pmod(hash(ticker), n_inner)"
    other_block_expr = "pmod(hash(ticker), n_outer)"
    return salted_join(
        members, list_stats.where("n_outer > 0"), ["list_id"], ["ticker"]
    ).selectExpr(
        "list_id",
        "ticker",
        f"if(root = main, {main_block_expr}, {other_block_expr}) AS block",
        "if(root = main, n_outer, n_outer + n_inner) AS blocks",
    )


def _replicate_to_tiles(
    members: DataFrame, series: DataFrame, partner_blocks: str = _ALL_BLOCKS
) -> DataFrame:
    """Copy each member's series to every tile pairing its block with one of ``partner_blocks``."""
    return (
        join_members(members, series)
        .selectExpr("*", f"explode({partner_blocks}) AS partner")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _map_tiles(
    tiles: DataFrame, handle: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``handle`` to each tile's series, sorted by ticker."""
    # Use a fixed partition count: tiles need far more compute than their size in bytes suggests.
    repartitioned = tiles.repartition(shuffle_tasks(tiles.sparkSession), *_TILE)
    return repartitioned.groupBy(*_TILE).applyInArrow(
        lambda tile: handle(tile.sort_by("ticker")), schema
    )


def _correlate_tile_pairs(tile: pa.Table, min_days: int) -> tuple[np.ndarray, ...]:
    """Return row indices, common-day counts and correlations for pairs meeting ``min_days``."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left_idx = np.flatnonzero(blocks == low)
    right_idx = np.flatnonzero(blocks == high)
    returns = to_matrix(tile, absent=np.nan)
    common_days, correlation = pairwise_pearson(returns[left_idx], returns[right_idx])
    has_min_days = common_days >= min_days
    rows, columns = np.nonzero(
        np.triu(has_min_days, 1) if low == high else has_min_days
    )
    return (
        left_idx[rows],
        right_idx[columns],
        common_days[rows, columns],
        correlation[rows, columns],
    )


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common-day count and Pearson correlation for each pair of left and right rows.

    NaN marks a missing day in the input, and a pair with a constant series in the output.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x = np.where(has_x, left, 0)
    y = np.where(has_y, right, 0)
    with np.errstate(all="ignore"):
        common_days = has_x @ has_y.T
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = (x * x) @ has_y.T
        sum_sq_y = has_x @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        unstable = (sq_dev_x < _CANCELLATION * sum_sq_x) | (
            sq_dev_y < _CANCELLATION * sum_sq_y
        )
        for row in np.flatnonzero(unstable.any(axis=1)):
            correlation[row, unstable[row]] = _two_pass_pearson(
                left[row], right[unstable[row]]
            )
    return common_days.astype(np.int64), correlation.clip(-1, 1)


def _two_pass_pearson(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    common = ~np.isnan(one) & ~np.isnan(others)

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the row maximum first so that a constant series becomes exactly zero.
        shifted = values - np.max(
            values, axis=1, where=common, initial=-np.inf, keepdims=True
        )
        return np.where(
            common, shifted - np.mean(shifted, axis=1, where=common, keepdims=True), 0
        )

    x = demean(np.broadcast_to(one, others.shape))
    y = demean(others)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _local_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row of a tile with the lowest row index in its connected component."""
    labels = np.arange(size)
    while (labels[src] != labels[dst]).any():
        min_labels = np.minimum(labels[src], labels[dst])
        np.minimum.at(labels, src, min_labels)
        np.minimum.at(labels, dst, min_labels)
        labels = labels[labels]
    return labels
