"""A compressed full-text index over sequences of whole numbers, in numpy.

The Burrows-Wheeler transform is held in a wavelet matrix of packed bits;
patterns are matched from their end to their start, many at once.
"""

from __future__ import annotations

import numpy as np

from streamlens.llm.phrase_index import stable_order


class FmIndex:
    """Finds other places of the text's own patterns of ``length`` symbols, 4 to 16; symbol 0 separates sequences."""

    def __init__(self, symbols: np.ndarray, length: int):
        n = len(symbols)
        self.length = length
        self.known_symbols = 8 if length >= 8 else 4  # the intervals of so many are known from sorting
        names, text = np.unique(symbols, return_inverse=True)
        rank = text = text.astype(np.int64)
        for width in (1, 2, 4, 8):  # suffixes sorted by twice as many symbols each time
            if width == self.known_symbols:
                self.known, self.known_size = rank, np.bincount(rank)
            after = np.zeros(n, np.int64)
            after[:max(0, n - width)] = rank[width:] + 1
            key = rank * (n + 2) + after
            order = stable_order(key, (n + 2) ** 2)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
        self.order = order
        self.first = np.searchsorted(text[order], np.arange(len(names)))
        self.text, self.known_low = text, np.cumsum(self.known_size) - self.known_size
        row = text[order - 1]  # the symbol before each suffix
        self.levels = []
        for bit in range(max(1, int(len(names) - 1).bit_length()) - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            packed = np.zeros(n // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[:len(raw)] = raw
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        self.base = self._walk(np.arange(len(names)), np.zeros(len(names), np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions down the wavelet matrix along their symbols' bits."""
        for bit, packed, before, zeros in self.levels:
            word, inside = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where((symbol >> bit) & 1, zeros + ones, at - ones)
        return at

    def intervals(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pattern, which starts at one of ``places`` of the text, the interval of suffixes that begin with it.

        The search begins with the known interval of the pattern's last symbols.
        """
        before = self.length - self.known_symbols
        last = self.known[places + before]
        low = self.known_low[last]
        high = low + self.known_size[last]
        for back in range(before - 1, -1, -1):
            symbol = self.text[places + back]
            start = self.first[symbol] - self.base[symbol]
            low, high = start + self._walk(symbol, low), start + self._walk(symbol, high)
        return low, high

    def least(self, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest of ``values`` (one per symbol) over each non-empty interval."""
        many = len(self.order) + 1
        pairs, back = np.unique(low * many + high, return_inverse=True)
        sorted_values = np.append(values[self.order], np.iinfo(np.int64).max)
        return np.minimum.reduceat(sorted_values, np.column_stack(np.divmod(pairs, many)).ravel())[::2][back]
