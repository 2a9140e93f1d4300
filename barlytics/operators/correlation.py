"""Pairwise return correlations between contracts on the same exchange.

A self-join on date would shuffle one row per pair and day. Instead, each contract is aggregated
into one row, an exchange's contracts are hash-partitioned into blocks, and each tile (a pair of
blocks) is computed with a few matrix products in its own task. A larger exchange produces more
tiles, not larger ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    max_by,
    size,
    struct,
    unix_date,
    when,
)

from barlytics.functions.numeric import COMPARISON_DECIMALS
from barlytics.operators.components import connected_components
from barlytics.operators.indicators import with_daily_returns
from barlytics.operators.joins import broadcast_if_small
from barlytics.operators.partitioning import hash_bucket, explode_buckets, spread
from barlytics.session import materialize

MIN_COMMON_DAYS = 60
LINK_CORRELATION_THRESHOLD = 0.6
SYMBOLS_PER_BLOCK = 512

# Returns with a smaller standard deviation are treated as constant, with undefined correlation.
MIN_STDDEV = 1e-9

# A variance below this fraction of the mean square is unreliable due to catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-5


def build_return_vectors(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest ``exchange`` and parallel ``days`` and ``returns`` arrays."""
    observation = struct(unix_date("trade_date").alias("day"), "daily_return")
    observations = collect_list(when(isnotnull("daily_return"), observation))
    return (
        with_daily_returns(bars)
        .groupBy("symbol")
        .agg(
            max_by("exchange", "trade_date").alias("exchange"),
            observations["day"].alias("days"),
            observations["daily_return"].alias("returns"),
        )
    )


def compute_correlations(
    vectors: DataFrame, block_symbols: int = SYMBOLS_PER_BLOCK
) -> DataFrame:
    """Compute each exchange's correlation matrix, one row per pair with enough common days.

    The output grows quadratically with exchange size, unlike that of `find_correlated_groups`.
    """
    schema = "exchange string, symbol_a string, symbol_b string, days bigint, correlation double"
    return _group_into_tiles(materialize(vectors), block_symbols).applyInPandas(
        _compute_tile_pairs, schema
    )


def find_correlated_groups(
    vectors: DataFrame,
    threshold: float = LINK_CORRELATION_THRESHOLD,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``.

    Pairs are never shuffled: each tile emits only a link count and a local root per symbol.
    """
    vectors = materialize(vectors)
    tile_components = materialize(
        _group_into_tiles(vectors, block_symbols).applyInPandas(
            lambda tile: _compute_tile_components(tile, threshold),
            "symbol string, root string, links bigint",
        )
    )
    roots = connected_components(tile_components.select("symbol", "root")).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = roots.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        vectors.select("symbol")
        .join(
            tile_components.groupBy("symbol").agg(F.sum("links").alias("links")),
            "symbol",
            "left",
        )
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "links": 0})
        .select("symbol", "group_symbol", "group_size", "links")
    )


def _group_into_tiles(vectors: DataFrame, block_symbols: int) -> GroupedData:
    """Replicate each contract to every tile of its exchange that includes its block; group by tile."""
    eligible = vectors.where(size("days") >= MIN_COMMON_DAYS)
    block_count_agg = (count("*") / block_symbols).alias("filled_blocks")
    block_counts = materialize(eligible.groupBy("exchange").agg(block_count_agg))
    num_blocks = col("filled_blocks")
    block = col("block")
    partner = col("partner")
    estimated_tiles = (
        block_counts.select(F.sum(num_blocks * (num_blocks + 1) / 2)).first()[0] or 0
    )
    replicated = (
        eligible.join(broadcast_if_small(block_counts), "exchange")
        .withColumn("block", hash_bucket("symbol", ceil(num_blocks)))
        .withColumn("partner", explode_buckets(ceil(num_blocks)))
        .withColumns({"row": least(block, partner), "column": greatest(block, partner)})
    )
    tile_keys = ("exchange", "row", "column")
    return spread(replicated, tile_keys, estimated_tiles).groupBy(*tile_keys)


def _compute_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
    tile = tile.sort_values("symbol", ignore_index=True)
    left_idx, right_idx, days, correlation = _correlate_tile(tile)
    symbols = tile["symbol"].to_numpy()
    return pd.DataFrame(
        {
            "exchange": tile["exchange"][0],
            "symbol_a": symbols[np.minimum(left_idx, right_idx)],
            "symbol_b": symbols[np.maximum(left_idx, right_idx)],
            "days": days,
            "correlation": correlation,
        }
    )


def _compute_tile_components(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    tile = tile.sort_values("symbol", ignore_index=True)
    left_idx, right_idx, _, correlation = _correlate_tile(tile)
    is_linked = correlation.round(COMPARISON_DECIMALS) >= threshold
    src = np.concatenate([left_idx[is_linked], right_idx[is_linked]])
    dst = np.concatenate([right_idx[is_linked], left_idx[is_linked]])
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    symbols = tile["symbol"].to_numpy()
    link_counts = np.bincount(src, minlength=len(tile))
    return pd.DataFrame(
        {"symbol": symbols, "root": symbols[roots], "links": link_counts}
    )[link_counts > 0]


def _tile_to_matrices(tile: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a contract-by-day matrix of returns and its 0/1 presence mask.

    Days on which only one contract has a return are dropped.
    """
    _, day_idx, contracts_per_day = np.unique(
        np.concatenate(tile["days"]), return_inverse=True, return_counts=True
    )
    is_shared_day = contracts_per_day > 1
    keep_mask = is_shared_day[day_idx]
    cells = (
        np.repeat(tile.index, tile["days"].map(len))[keep_mask],
        np.cumsum(is_shared_day)[day_idx[keep_mask]] - 1,
    )
    values, present = np.zeros((2, len(tile), is_shared_day.sum()))
    values[cells], present[cells] = np.concatenate(tile["returns"])[keep_mask], 1.0
    return values, present


def _correlate_tile(
    tile: pd.DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's two row indices, common day count and correlation (NaN if undefined)."""
    values, present = _tile_to_matrices(tile)
    left, right = (
        np.flatnonzero(tile["block"] == tile[axis]) for axis in ("row", "column")
    )
    common_days = present[left] @ present[right].T
    eligible = common_days >= MIN_COMMON_DAYS
    i, j = np.nonzero(
        np.triu(eligible, 1) if tile["row"][0] == tile["column"][0] else eligible
    )
    left_idx = left[i]
    right_idx = right[j]
    days = common_days[i, j]

    def pairwise_dot(left_matrix: np.ndarray, right_matrix: np.ndarray) -> np.ndarray:
        return (left_matrix[left] @ right_matrix[right].T)[i, j]

    with np.errstate(all="ignore"):
        squares = values**2
        sum_x = pairwise_dot(values, present)
        sum_y = pairwise_dot(present, values)
        raw_xx = pairwise_dot(squares, present)
        raw_yy = pairwise_dot(present, squares)
        xx = raw_xx - sum_x * sum_x / days
        yy = raw_yy - sum_y * sum_y / days
        xy = pairwise_dot(values, values) - sum_x * sum_y / days
        is_stable = (xx >= _CANCELLATION_LIMIT * raw_xx) & (
            yy >= _CANCELLATION_LIMIT * raw_yy
        )
        for k in np.flatnonzero(~is_stable):
            pair = [left_idx[k], right_idx[k]]
            scatter = np.cov(values[pair][:, present[pair].all(axis=0)]) * (days[k] - 1)
            xx[k], yy[k], xy[k] = scatter[0, 0], scatter[1, 1], scatter[0, 1]
        has_variance = np.sqrt(np.minimum(xx, yy) / (days - 1)) >= MIN_STDDEV
        correlation = np.where(
            has_variance, xy / np.sqrt(xx) / np.sqrt(yy), np.nan
        ).clip(-1, 1)
    return left_idx, right_idx, days.astype(np.int64), correlation
