"""Blockwise suffix sorting using a difference cover (Kärkkäinen, 2007).

Suffixes are compared directly for at most one period. If two are still tied, a shift of less than
one period maps both to positions in the difference cover sample, whose precomputed ranks break the
tie.
"""

import numpy as np

from orderloom.llm.arrays import changes, sliding_64bit_windows

PERIOD = 32
# Every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 3, 7, 11, 19)


def sort_suffixes(text: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return `positions` sorted lexicographically by the suffix of `text` starting at each one."""
    windows = sliding_64bit_windows(text, ">u8", PERIOD)
    in_cover = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    shifted_in_cover = np.lib.stride_tricks.sliding_window_view(in_cover, PERIOD)[
        :PERIOD
    ]
    shift_table = (shifted_in_cover[:, None] & shifted_in_cover[None, :]).argmax(axis=2)
    ranks = _sample_ranks(
        windows, np.flatnonzero(np.resize(in_cover, len(text))), len(text)
    )

    order, is_group_start = _sort_by_first_period(windows, positions)
    tied_idx = np.flatnonzero(_tie_mask(is_group_start))
    while len(tied_idx):
        # Run one quicksort partition step on all tied groups, pivoting on each group's middle suffix.
        suffixes = order[tied_idx]
        group_starts = np.flatnonzero(is_group_start[tied_idx])
        group_sizes = np.diff(group_starts, append=len(tied_idx))
        pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
        shift = shift_table[suffixes % PERIOD, pivots % PERIOD]
        sort_keys = np.sign(ranks[suffixes + shift] - ranks[pivots + shift])
        sort_keys += np.repeat(3 * group_starts, group_sizes)
        permutation = np.argsort(sort_keys, kind="stable")
        order[tied_idx], is_group_start[tied_idx] = suffixes[permutation], changes(
            sort_keys[permutation]
        )
        tied_idx = tied_idx[_tie_mask(is_group_start[tied_idx])]
    return order


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of suffixes whose first `length` bytes (at least 8) match the previous suffix."""
    windows = sliding_64bit_windows(text)
    matches_previous = np.arange(len(order)) > 0
    for depth in (*range(0, length - 8, 8), length - 8):
        keys = windows[depth:][order]
        matches_previous[1:] &= keys[1:] == keys[:-1]
    return matches_previous


def _sample_ranks(
    windows: np.ndarray, sample_positions: np.ndarray, text_length: int
) -> np.ndarray:
    """Compute the rank of each sampled suffix, indexed by position, using prefix doubling.

    Positions past the end of the text get decreasing ranks so that shorter suffixes sort first.
    """
    order, is_group_start = _sort_by_first_period(windows, sample_positions)
    ranks = text_length - 1 - np.arange(text_length + PERIOD)
    active_idx = np.arange(len(order))
    prefix_length = PERIOD
    while len(active_idx):
        ranks[order[active_idx]] = np.maximum.accumulate(
            np.where(is_group_start[active_idx], active_idx, 0)
        )
        active_idx = active_idx[_tie_mask(is_group_start[active_idx])]
        next_pos = order[active_idx] + prefix_length
        keys = np.where(
            next_pos < text_length,
            ranks[np.minimum(next_pos, text_length)],
            text_length - 1 - next_pos,
        )
        order[active_idx], is_group_start[active_idx] = _refine_groups(
            order[active_idx], is_group_start[active_idx], keys
        )
        prefix_length *= 2
    return ranks


def _sort_by_first_period(
    windows: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by their first `PERIOD` bytes, and a mask of group starts."""
    keys = windows[positions].astype(np.uint64)
    permutation = np.argsort(keys)
    order = positions[permutation]
    is_group_start = changes(keys[permutation])
    for depth in range(8, PERIOD, 8):
        order, is_group_start = _refine_groups(
            order, is_group_start, windows[depth:][order].astype(np.uint64)
        )
    return order, is_group_start


def _refine_groups(order: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray):
    """Split each group by `keys`. Only groups that are out of order are sorted."""
    group_ids = np.cumsum(is_group_start)
    is_unsorted = np.zeros(len(order) + 1, bool)
    is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
    unsorted_idx = np.flatnonzero(is_unsorted[group_ids])
    idx_by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
    permutation = idx_by_key[
        np.sort(group_ids[idx_by_key] << 32 | np.arange(len(unsorted_idx))) & 0xFFFFFFFF
    ]
    order[unsorted_idx], keys[unsorted_idx] = order[permutation], keys[permutation]
    return order, is_group_start | changes(keys)


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    return is_tied
