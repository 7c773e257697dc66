"""Vectorised interval arithmetic for trailing windows, applied to bounded chunks within a task."""

import numpy as np


def flatten_intervals_by_priority(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten half-open intervals, ordered by ascending priority, into disjoint segments.

    Returns each segment's start, end and the index of the highest-priority interval covering it. Uses a
    reverse sparse table: each interval is inserted as two overlapping power-of-two ranges, and each range
    propagates its maximum priority to its two halves.
    """
    endpoints, ranks = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    start_ranks, end_ranks = np.split(ranks, 2)
    levels = np.frexp(end_ranks - start_ranks)[1] - 1
    max_priority = np.full(len(endpoints), -1)
    for level in range(levels.max(), -1, -1):
        width = 1 << level
        max_priority[width:] = np.maximum(max_priority[width:], max_priority[:-width])
        interval_ids = np.flatnonzero(levels == level)
        np.maximum.at(max_priority, start_ranks[interval_ids], interval_ids)
        np.maximum.at(max_priority, end_ranks[interval_ids] - width, interval_ids)
    bounds = np.flatnonzero(np.diff(max_priority, prepend=-1))
    is_covered = max_priority[bounds[:-1]] >= 0
    return (
        endpoints[bounds[:-1]][is_covered],
        endpoints[bounds[1:]][is_covered],
        max_priority[bounds[:-1]][is_covered],
    )


def count_in_sliding_window(
    groups: np.ndarray, times: np.ndarray, window_length: int
) -> np.ndarray:
    """For each row at time t, count the rows seen so far in its group with a time in (t - window_length, t].

    Rows must be in arrival order. Each row adds a +1 sweep-line event at its time and a -1 event
    `window_length` later. Its count is one plus the running sum of earlier rows' events at its own +1
    event, accumulated in one pass per bit of the arrival index.
    """
    n_rows = len(times)
    event_order = np.lexsort(
        (np.concatenate([times + window_length, times]), np.tile(groups, 2))
    )
    arrival_indices = event_order % n_rows
    deltas = np.where(event_order < n_rows, -1, 1)
    counts = np.ones(n_rows, np.int64)
    for bit in reversed(range(n_rows.bit_length())):
        # Events whose arrival indices share all higher bits are contiguous, in time order, and sum to zero.
        is_bit_set = (arrival_indices >> bit & 1).astype(bool)
        update_mask = is_bit_set & (deltas > 0)
        counts[arrival_indices[update_mask]] += np.cumsum(deltas * ~is_bit_set)[
            update_mask
        ]
        radix_order = np.argsort(is_bit_set, kind="stable")
        arrival_indices = arrival_indices[radix_order]
        deltas = deltas[radix_order]
    return counts
