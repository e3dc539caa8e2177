"""Recompression: a locally consistent parsing that gives identical passages identical interior symbols.

Each round replaces every run of a repeated symbol with a new symbol, then merges every adjacent pair of a 'left'
and a 'right' symbol. A new symbol is identified by the hash of its parts, and one bit of that hash determines its
side. Hashes and sides are therefore consistent across tasks without a shared dictionary.

Whether two adjacent symbols merge depends only on those two symbols. The same parts between the same two neighbours
always produce the same symbol, so only the outermost symbols of a passage depend on its context.
"""

from dataclasses import dataclass

import numpy as np

from tallybridge.llm.arrays import combine, run_start_mask

# Keep adding rounds while the expected number of interior symbols per window is at least this value.
_MIN_INTERIOR_SYMBOLS = 5

_POSITION_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Level:
    """The symbol sequence after a given number of recompression rounds.

    Symbol i starts at word `bounds[i]` and is interior to any passage that contains the word range
    [`needs_from[i]`, `needs_to[i]`). `names` holds each symbol's hash, and `flanked` combines that hash with those
    of the two neighbours that delimit the symbol.
    """

    names: np.ndarray
    flanked: np.ndarray
    bounds: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> "Level":
        """Build the initial level, with one symbol per word."""
        bounds = np.arange(len(word_hashes) + 1)
        return cls(word_hashes, word_hashes, bounds, bounds[:-1], bounds[1:])

    def recompressed(self, round_idx: int) -> "Level":
        """Return the next level, dropping its first and last symbols because they lack a delimiting neighbour."""
        run_starts = np.flatnonzero(run_start_mask(self.names))
        hashes = self.names[run_starts]
        # A run inherits its symbol's side, so merges never depend on run length, which a passage boundary may truncate.
        is_left = (hashes >> np.uint64(round_idx) & np.uint64(1)).astype(bool)
        run_lengths = np.diff(run_starts, append=len(self.names))
        runs = np.flatnonzero(run_lengths > 1)
        hashes[runs] = combine(hashes[runs], run_lengths[runs])

        pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        hashes[pairs] = combine(hashes[pairs], hashes[pairs + 1])
        hashes = np.delete(hashes, pairs + 1)[1:-1]
        boundaries = np.delete(run_starts, pairs + 1)[1:]

        prev_idx = boundaries[:-1] - 1
        next_idx = boundaries[1:]
        context_hashes = combine(
            combine(self.names[prev_idx], hashes), self.names[next_idx]
        )
        return Level(
            hashes,
            context_hashes,
            self.bounds[boundaries],
            self.needs_from[prev_idx],
            self.needs_to[next_idx],
        )

    def longest_interior(
        self, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of windows with an interior symbol, and the index of the longest in each (leftmost on ties)."""
        first = np.searchsorted(self.needs_from, starts)
        stop = np.searchsorted(self.needs_to, starts + window, "right")
        found = first < stop
        priority = np.append(
            np.diff(self.bounds) << 32 | _POSITION_MASK - np.arange(len(self.names)), 0
        )
        max_priority = np.maximum.reduceat(
            priority, np.column_stack((first[found], stop[found])).ravel()
        )[::2]
        return found, _POSITION_MASK - (max_priority & _POSITION_MASK)


def rounds_for_window(window: int) -> int:
    """Return the number of rounds for a window size in words. Each round merges about a quarter of adjacent pairs."""
    n_rounds, n_interior = 0, float(window)
    while (n_interior := 0.75 * (n_interior - 1) - 1) >= _MIN_INTERIOR_SYMBOLS:
        n_rounds += 1
    return n_rounds


def find_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the windows at `starts` into spans of consecutive windows that share an anchor.

    A window's anchor is its longest interior symbol at the highest level that has one. The anchor and its offset in
    the window depend only on the window's words, so identical windows always fall in spans with identical anchors.

    Returns each span's anchor hash and the index in `starts` of its first window.
    """
    levels = [Level.of_words(word_hashes)]
    for round_idx in range(rounds_for_window(window)):
        levels.append(levels[-1].recompressed(round_idx))
    anchors = np.empty(len(starts), np.uint64)
    symbol_ids = np.empty(len(starts), np.int64)
    pending = np.arange(len(starts))
    while len(pending):
        level = levels.pop()
        found, longest_idx = level.longest_interior(starts[pending], window)
        resolved = pending[found]
        pending = pending[~found]
        anchors[resolved], symbol_ids[resolved] = (
            level.flanked[longest_idx],
            len(levels) << 32 | longest_idx,
        )
    span_starts = np.flatnonzero(run_start_mask(symbol_ids))
    return anchors[span_starts], span_starts
