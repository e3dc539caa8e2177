"""Align two tokenizations of the same bytes by divide and conquer on their shared token boundaries.

An interval is a run of A tokens and a run of B tokens that cover the same bytes. Each interval is split recursively
at a shared boundary (a cut) near its midpoint; an interval with no shared boundary inside it forms a group. All
intervals at the same recursion depth are split in one vectorised step.
"""

import numpy as np

from tallybridge.llm import arrays


def group_bounds(
    a_offsets: np.ndarray,
    b_offsets: np.ndarray,
    a_text_bounds: np.ndarray,
    b_text_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries of all aligned groups, as indices into the A tokens and into the B tokens.

    The offset arrays hold the starting byte of each token, followed by the end of the last token. The text bounds
    are the token indices that delimit each text.
    """
    is_a_bound = np.zeros(len(a_offsets), bool)
    is_b_bound = np.zeros(len(b_offsets), bool)
    is_a_bound[a_text_bounds] = is_b_bound[b_text_bounds] = True
    intervals = np.stack(
        (a_text_bounds[:-1], a_text_bounds[1:], b_text_bounds[:-1], b_text_bounds[1:])
    )
    while intervals.size:
        a_low, a_high, b_low, b_high = intervals
        splittable = np.flatnonzero((a_high - a_low > 1) & (b_high - b_low > 1))
        found, a_cut, b_cut = _find_middle_cuts(
            a_offsets, b_offsets, a_low[splittable], a_high[splittable]
        )
        is_a_bound[a_cut] = is_b_bound[b_cut] = True
        # Keep each interval's halves adjacent so that the next binary searches run in ascending order.
        intervals = intervals.take(np.repeat(splittable[found], 2), axis=1)
        intervals[1, ::2] = intervals[0, 1::2] = a_cut
        intervals[3, ::2] = intervals[2, 1::2] = b_cut
    return np.flatnonzero(is_a_bound), np.flatnonzero(is_b_bound)


def _find_middle_cuts(
    a_offsets: np.ndarray, b_offsets: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find a shared boundary near the midpoint of each run of A tokens.

    A offsets around the midpoint are looked up in the B offsets by binary search. The search radius grows fourfold
    until a match is found or the whole run is covered.

    Returns the indices of the runs that contain a shared boundary, and of the A and B tokens that start at it.
    """
    a_cuts = np.zeros(len(lows), np.int64)
    b_cuts = np.zeros(len(lows), np.int64)
    pending, radius = np.arange(len(lows)), 0
    while len(pending):
        low, high = lows[pending], highs[pending]
        mid = (low + high) >> 1
        first_probe = np.maximum(mid - radius, low + 1)
        n_probes = np.minimum(mid + radius + 1, high) - first_probe
        probes = arrays.concat_ranges(first_probe, n_probes)
        run_ids = np.repeat(pending, n_probes)
        probe_offsets = a_offsets[probes]
        b_idx = np.searchsorted(b_offsets, probe_offsets)
        matches = np.flatnonzero(b_offsets[b_idx] == probe_offsets)
        a_cuts[run_ids[matches]], b_cuts[run_ids[matches]] = (
            probes[matches],
            b_idx[matches],
        )
        pending = pending[(a_cuts[pending] == 0) & (n_probes < high - low - 1)]
        radius = 4 * radius + 1
    found = np.flatnonzero(a_cuts)
    return found, a_cuts[found], b_cuts[found]
