"""Two-stage suffix sorting of a block of bytes.

Only suffixes smaller than the one behind them are sorted directly.  The order of
the rest follows: scanning the buckets of first bytes upwards, each sorted suffix
places the longer one before it.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the suffix that starts one byte later.  The last one does not."""
    n = len(text)
    step = np.diff(text.astype(np.int16))
    changes = np.flatnonzero(step)
    at = np.searchsorted(changes, np.arange(n))
    out = np.zeros(n, bool)
    known = at < len(changes)
    out[known] = step[changes[at[known]]] > 0
    return out


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, in order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    direct = smaller_than_next(text)
    chosen = np.flatnonzero(direct)
    heads_of = sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)[chosen]
    chosen = chosen[np.argsort(heads_of.view(f"S{depth}").ravel(), kind="stable")]
    sizes = np.bincount(text, minlength=256)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    n_direct = np.bincount(text[chosen], minlength=256)
    direct_at = np.concatenate([[0], np.cumsum(n_direct)])
    out = np.full(n, -1, np.int64)
    heads = begins[:-1].copy()

    def induce(scanned: np.ndarray) -> None:
        """Place the suffix before each scanned one, if it was not sorted directly."""
        before = scanned[scanned > 0] - 1
        before = before[~direct[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        counts = np.bincount(first, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[heads[first] + rank] = before
        heads[:] += counts

    induce(np.array([n]))
    for c in np.flatnonzero(sizes):
        at = begins[c]
        while at < heads[c]:  # a run of equal bytes places more into its own bucket
            end = heads[c]
            induce(out[at:end])
            at = end
        block = chosen[direct_at[c]:direct_at[c + 1]]
        out[at:begins[c + 1]] = block
        induce(block)
    return out


def common_with_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares its first ``length`` bytes, eight at least, with the one before it."""
    same = np.zeros(len(order), bool)
    alive = np.flatnonzero(np.maximum(order[1:], order[:-1]) + length <= len(text)) + 1
    if len(alive):
        eights = np.ascontiguousarray(sliding_window_view(text, 8)).view(np.uint64).ravel()
        for k in (*range(0, length - 8, 8), length - 8):
            alive = alive[eights[order[alive] + k] == eights[order[alive - 1] + k]]
    same[alive] = True
    return same
