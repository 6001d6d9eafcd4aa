"""Pairwise moments of symbol returns over their overlapping minutes within one tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOMENTS = ("minutes", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def _centre_returns(
    returns: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations over its ``shared`` minutes. Constant values deviate by exactly 0."""
    first_values = np.take_along_axis(
        np.broadcast_to(returns, shared.shape),
        shared.argmax(axis=1, keepdims=True),
        axis=1,
    )
    offsets = np.where(shared, returns - first_values, 0)
    mean_offsets = offsets.sum(axis=1, keepdims=True) / shared.sum(
        axis=1, keepdims=True
    )
    return (first_values + mean_offsets)[:, 0], np.where(
        shared, offsets - mean_offsets, 0
    )


def pair_moments(tile: pa.Table) -> pa.Table:
    """Compute ``MOMENTS`` for each symbol pair from this tile's two bands with at least one overlapping minute.

    ``squares`` and ``products`` are sums of squares and cross-products of deviations from the pair's own means.
    """
    symbols = pc.unique(tile["symbol"]).sort()
    row_idx = pc.index_in(tile["symbol"], symbols).to_numpy()
    minutes, col_idx = np.unique(tile["interval_start"].to_numpy(), return_inverse=True)
    returns = np.full((len(symbols), len(minutes)), np.nan)
    bands = np.empty(len(symbols), np.int64)
    returns[row_idx, col_idx], bands[row_idx] = (
        tile["log_return"].to_numpy(),
        tile["band"].to_numpy(),
    )
    has_return = ~np.isnan(returns)
    is_diagonal = tile["low"][0] == tile["high"][0]

    tables = []
    for idx_a in range(len(symbols)):
        mask_a = has_return[idx_a]
        idx_b = np.flatnonzero(
            (np.arange(len(symbols)) > idx_a) & (is_diagonal | (bands != bands[idx_a]))
        )
        idx_b = idx_b[has_return[np.ix_(idx_b, mask_a)].any(axis=1)]
        shared = has_return[np.ix_(idx_b, mask_a)]
        mean_a, a = _centre_returns(returns[idx_a, mask_a], shared)
        mean_b, b = _centre_returns(returns[np.ix_(idx_b, mask_a)], shared)
        moments = (
            shared.sum(axis=1),
            mean_a,
            mean_b,
            (a * a).sum(axis=1),
            (b * b).sum(axis=1),
            (a * b).sum(axis=1),
        )
        pair_keys = {
            "symbol_a": pa.repeat(symbols[idx_a], len(idx_b)),
            "symbol_b": symbols.take(idx_b),
        }
        tables.append(pa.table(pair_keys | dict(zip(MOMENTS, moments))))
    return pa.concat_tables(tables).combine_chunks()
