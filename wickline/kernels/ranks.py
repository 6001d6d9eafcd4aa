"""Order statistics over expanding windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def select_kth_in_prefix(
    values: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return, for each i, the value at 0-based rank ``ranks[i]`` among the first ``lengths[i]`` values.

    All queries traverse a wavelet matrix together, processing one bit of the sorted position per level.
    """
    sort_order = np.argsort(values, kind="stable")
    positions = np.empty_like(sort_order)
    positions[sort_order] = np.arange(len(values))
    start, stop = np.zeros_like(lengths), lengths
    for bit in reversed(range(len(values).bit_length())):
        is_zero = (positions >> bit) & 1 == 0
        zeros_before = np.concatenate([[0], np.cumsum(is_zero)])
        zeros_in_range = zeros_before[stop] - zeros_before[start]
        go_right = ranks >= zeros_in_range
        ranks = np.where(go_right, ranks - zeros_in_range, ranks)
        start, stop = (
            np.where(
                go_right, zeros_before[-1] + idx - zeros_before[idx], zeros_before[idx]
            )
            for idx in (start, stop)
        )
        positions = np.concatenate([positions[is_zero], positions[~is_zero]])
    return values[sort_order[positions[start]]]


def running_statistics(tile: pa.Table, fraction: float) -> pa.Table:
    """Compute the running count, mean and interpolated quantile at each step in one tile of a series.

    Values with a null step are carried over from earlier tiles: they are ranked but already included in the totals.
    """
    earlier_count, earlier_sum, skipped = (
        (pc.max(tile[name]).as_py() or 0) if name in tile.column_names else 0
        for name in ("earlier_count", "earlier_sum", "skipped")
    )
    steps = np.unique(tile["step"].drop_null().to_numpy())
    valid_rows = tile.filter(tile["value"].is_valid()).sort_by(
        "step", null_placement="at_start"
    )
    values = valid_rows["value"].to_numpy()
    n_carried = valid_rows["step"].null_count
    tile_counts = np.searchsorted(
        valid_rows["step"].drop_null().to_numpy(), steps, side="right"
    )
    counts = earlier_count + tile_counts
    sums = (
        earlier_sum
        + np.concatenate([[0.0], np.cumsum(values[n_carried:])])[tile_counts]
    )

    quantiles = np.zeros(len(steps))
    has_values = counts > 0
    fractional_ranks = fraction * (counts[has_values] - 1)
    ranks = np.stack([np.floor(fractional_ranks), np.ceil(fractional_ranks)]).astype(
        np.int64
    )
    lower, upper = select_kth_in_prefix(
        values, np.stack([n_carried + tile_counts[has_values]] * 2), ranks - skipped
    )
    quantiles[has_values] = lower + (upper - lower) * (fractional_ranks - ranks[0])
    return pa.table(
        {
            "series": pa.repeat(tile["series"][0], len(steps)),
            "step": steps,
            "value_count": counts,
            "mean": sums / np.maximum(counts, 1),
            "quantile": quantiles,
        }
    )
