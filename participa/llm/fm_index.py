"""A compressed full-text index over a sequence of word numbers, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A packed bitmap with a directory of counts, so the ones before any place take one lookup."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = np.zeros(len(self._words), np.int64)
        np.cumsum(np.bitwise_count(self._words[:-1]), out=self._before[1:])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class WaveletMatrix:
    """One ranked bitmap per bit of the symbols; counts any symbol before any place."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels: list[tuple[int, RankedBits, int]] = []
        origin = np.zeros(alphabet, np.int64)
        every = np.arange(alphabet)
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            level = (bit, RankedBits(ones), int(len(ones) - ones.sum()))
            self._levels.append(level)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            origin = self._descend(level, every, origin)
        self._origin = origin

    @staticmethod
    def _descend(level: tuple[int, RankedBits, int], symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, ones, zeros = level
        before = ones.ones_before(at)
        return np.where((symbol >> bit) & 1 == 1, zeros + before, at - before)

    def count_before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        origin = self._origin[symbol]
        for level in self._levels:
            at = self._descend(level, symbol, at)
        return at - origin


class FMIndex:
    """Backward search for patterns of up to `depth` symbols.

    Suffixes are ordered by their first `depth` symbols only, which is all
    that patterns of that length can tell apart. The index then keeps the
    transformed text as a wavelet matrix and each symbol's first row.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        alphabet = int(text.max()) + 1 if len(text) else 1
        order, span = text.astype(np.int64), 1
        while span < depth:
            pairs = order * (int(order.max()) + 1 if len(order) else 1) + np.roll(order, -span)
            _, order = np.unique(pairs, return_inverse=True)
            span *= 2
        suffixes = np.argsort(order, kind="stable")
        self._matrix = WaveletMatrix(text[suffixes - 1], alphabet)
        self._row = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])

    def repeated(self, text: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the patterns text[start : start + length], those that occur more than once.

        Returns their places in `start` and the first row of their interval,
        which equal patterns share. A pattern leaves the search at the step
        where its match with any other place ends.
        """
        which = np.arange(len(start))
        symbol = text[start + length - 1]
        low, high = self._row[symbol], self._row[symbol + 1]
        for step in range(length - 2, -1, -1):
            alive = high - low > 1
            which, low, high = which[alive], low[alive], high[alive]
            symbol = text[start[which] + step]
            both = self._matrix.count_before(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = self._row[symbol] + both[: len(symbol)], self._row[symbol] + both[len(symbol) :]
        alive = high - low > 1
        return which[alive], low[alive]
