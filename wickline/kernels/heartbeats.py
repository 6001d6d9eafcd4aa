"""Find the heartbeat that closes each minute, allowing for non-monotonic clocks."""

import numpy as np
import pyarrow as pa


def find_first_above(
    values: np.ndarray, starts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each i, find the first index at or after ``starts[i]`` whose value exceeds ``thresholds[i]``.

    The index is ``len(values)`` if there is no match. Each search uses a sparse table of range maxima to advance in
    halving strides, skipping ranges whose maximum does not exceed the threshold.
    """
    if not len(values):
        return starts
    range_max = [values]
    while (stride := 1 << (len(range_max) - 1)) < len(values):
        previous = range_max[-1]
        range_max.append(
            np.concatenate(
                [np.maximum(previous[:-stride], previous[stride:]), previous[-stride:]]
            )
        )
    positions = starts
    for power in reversed(range(len(range_max))):
        skip = range_max[power].take(positions, mode="clip") <= thresholds
        positions = np.minimum(positions + skip * (1 << power), len(values))
    return positions


def flush_within_block(events: pa.Table) -> pa.Table:
    """Add ``flush_seq`` and ``emitted_at`` to one block of a connection's events; null if not flushed in the block.

    Heartbeats are kept only if they advance the block's high-water mark, since no other heartbeat can flush an event
    pending from an earlier block. Each heartbeat is treated as flushing itself.
    """
    seq, minute, is_heartbeat = (
        events[name].to_numpy() for name in ("seq", "interval_start", "is_heartbeat")
    )
    heartbeat_idx = np.flatnonzero(is_heartbeat)
    heartbeat_idx = heartbeat_idx[np.argsort(seq[heartbeat_idx])]
    matches = find_first_above(
        minute[heartbeat_idx],
        np.searchsorted(seq[heartbeat_idx], seq, side="right"),
        minute,
    )
    matches[heartbeat_idx] = np.arange(len(heartbeat_idx))
    triggers = events.select(["seq", "heard_at"]).take(
        pa.array(
            np.append(heartbeat_idx, 0)[matches], mask=matches == len(heartbeat_idx)
        )
    )
    flushed = events.append_column("flush_seq", triggers["seq"]).append_column(
        "emitted_at", triggers["heard_at"]
    )

    keep_mask = ~is_heartbeat
    keep_mask[
        heartbeat_idx[
            np.unique(np.maximum.accumulate(minute[heartbeat_idx]), return_index=True)[
                1
            ]
        ]
    ] = True
    return flushed.filter(keep_mask)
