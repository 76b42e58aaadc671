"""A word-level suffix array for one shard, with vectorized multi-pattern search."""

import numpy as np

from bedspan.llm.batches import run_start_mask

# Terminates each text in a shard so that matches cannot cross text boundaries.
SENTINEL = 0


class SuffixArray:
    """Suffix start indices of `symbols`, stored in `positions`, sorted by the first `depth` symbols.

    Symbols are positive except for `SENTINEL`, which must also be the last symbol. Patterns are at
    most `depth` symbols long, so sorting any deeper is unnecessary.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._symbols = symbols
        self.positions = _sort_suffixes(symbols, depth)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, prefix_len: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range sharing `prefix_len` symbols to suffixes continuing with its target."""
        low = self._first_at_least(low, high, prefix_len, targets)
        return low, self._first_at_least(low, high, prefix_len, targets + 1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, prefix_len: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of each range's target with a vectorized binary search."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self._symbols[self.positions[middle] + prefix_len] < targets[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort by prefix doubling: break ties on the first h symbols by the suffix rank at offset h."""
    n = len(symbols)
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_len = min(63 // symbol_bits, depth)
    keys = np.zeros(n, np.int64)
    for offset in range(min(prefix_len, n)):
        keys <<= symbol_bits
        keys[: n - offset] |= symbols[offset:]
    positions = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    tied = np.arange(n)
    while True:
        order = np.argsort(keys)
        suffixes = positions[tied[order]]
        positions[tied] = suffixes
        is_group_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        if prefix_len >= depth or len(tied) == 0:
            return positions
        keys = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + prefix_len, n)]
        prefix_len *= 2
