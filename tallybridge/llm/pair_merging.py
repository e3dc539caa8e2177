"""Vectorized byte-pair encoding (BPE) merges over a batch of symbol sequences.

The sequences are concatenated into one array. In each round, every sequence merges its lowest-ranked pair (the
leftmost on ties), and sequences with no mergeable pair are removed from the batch. A round therefore takes only a
few array operations, regardless of the number of sequences.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallybridge.llm import arrays

# Sentinel for a symbol that has been merged into the preceding token.
MERGED_AWAY = -1

# Each merge takes one round, so sequences longer than this are processed in overlapping windows.
WINDOW_SYMBOLS = 128

_NO_RULE = -1
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MergeRules:
    """BPE merge table: the mergeable id `pairs`, their ranks (high bits of `priorities`) and merged ids (`results`)."""

    pairs: pd.Index
    priorities: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: Iterable[tuple[int, int, int, int]]) -> "MergeRules":
        """Build the table from (left id, right id, rank, merged id) tuples, keeping the last rule for each pair."""
        by_pair = {
            left << 32 | right: (rank, merged) for left, right, rank, merged in rules
        }
        # A failed lookup returns -1, which indexes a trailing sentinel that sorts after every real rank.
        ranks, results = np.array(
            [*by_pair.values(), (1 << 30, MERGED_AWAY)], np.int64
        ).T
        return cls(pd.Index(list(by_pair), np.int64), ranks << 32, results.copy())

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge non-empty sequences of the given sizes. Tokens are at their start index; the rest is `MERGED_AWAY`."""
        is_long = sizes > WINDOW_SYMBOLS
        short_mask = np.repeat(~is_long, sizes)
        tokens = np.empty(len(symbols), np.int64)
        tokens[short_mask] = self._merge_in_rounds(symbols[short_mask], sizes[~is_long])
        bounds = arrays.counts_to_bounds(sizes)
        for start, stop in zip(bounds[:-1][is_long], bounds[1:][is_long]):
            tokens[start:stop] = self._merge_in_windows(symbols[start:stop])
        return tokens

    def _merge_in_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        tokens = symbols.astype(np.int64)
        positions = np.arange(len(symbols))
        rule_ids = self._find(tokens, np.roll(tokens, -1))
        rule_ids[np.cumsum(sizes) - 1] = _NO_RULE
        while len(sizes):
            bounds = arrays.counts_to_bounds(sizes)
            best_idx = (
                np.minimum.reduceat(
                    self.priorities[rule_ids] + np.arange(len(rule_ids)), bounds[:-1]
                )
                & _LOW_32_MASK
            )
            can_merge = rule_ids[best_idx] != _NO_RULE
            merge_idx = best_idx[can_merge]
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self.results[rule_ids[merge_idx]],
                MERGED_AWAY,
            )

            with_prev = merge_idx[merge_idx > bounds[:-1][can_merge]]
            with_next = merge_idx[merge_idx + 2 < bounds[1:][can_merge]]
            left_idx = np.concatenate((with_prev - 1, with_next))
            right_idx = np.concatenate((with_prev, with_next + 2))
            rule_ids[merge_idx] = _NO_RULE
            rule_ids[left_idx] = self._find(
                tokens[positions[left_idx]], tokens[positions[right_idx]]
            )

            is_active = np.repeat(can_merge, sizes)
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            rule_ids = rule_ids[active_idx]
            sizes = sizes[can_merge] - 1
        return tokens

    def _merge_in_windows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge half-overlapping windows as one batch, then splice consecutive windows at a shared token.

        The result is exact: a token sequence is the BPE encoding if and only if every adjacent pair encodes to
        itself, and every adjacent pair here is also adjacent in some window. If a window shares no token with the
        previous one, which can happen in a run of one repeated symbol, it is re-encoded from an earlier token.
        """
        stride = WINDOW_SYMBOLS // 2
        window_starts = range(0, len(symbols) - stride, stride)
        windows = {
            window.tobytes(): window
            for window in (symbols[i : i + WINDOW_SYMBOLS] for i in window_starts)
        }
        sizes = np.array([len(window) for window in windows.values()])
        merged = self._merge_in_rounds(np.concatenate(list(windows.values())), sizes)
        cache = dict(zip(windows, np.split(merged, np.cumsum(sizes))))

        def encode_window(window: np.ndarray) -> np.ndarray:
            if window.tobytes() not in cache:
                cache[window.tobytes()] = self._merge_in_rounds(
                    window, np.array([len(window)])
                )
            return cache[window.tobytes()]

        tokens = np.full(len(symbols), MERGED_AWAY)
        for window_start in window_starts:
            start = window_start
            stop = window_start + WINDOW_SYMBOLS
            while True:
                window = encode_window(symbols[start:stop])
                is_shared = (tokens[start:stop] == window) & (window != MERGED_AWAY)
                if start == 0 or is_shared.any():
                    break
                start = max(0, 2 * start - window_start - 1)
                while tokens[start] == MERGED_AWAY:
                    start -= 1
            splice_offset = is_shared.argmax()
            tokens[start + splice_offset : stop] = window[splice_offset:]
        return tokens

    def _find(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left_ids << 32 | right_ids)
