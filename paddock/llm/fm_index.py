"""A full-text index over symbol sequences: Burrows-Wheeler transform, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every SAMPLE-th text position keeps its place in the suffix order


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffix order of non-negative symbols by prefix doubling; 0 separates texts.

    Separators count as different from each other, so no comparison runs past one.
    """
    n = len(symbols)
    key = symbols.astype(np.int64) + n
    gaps = np.flatnonzero(symbols == 0)
    key[gaps] = np.arange(len(gaps))
    width = 1
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.zeros(n, dtype=np.int64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        # Rank by twice as many symbols: the own half first, then the half ahead.
        key = rank * (n + 1)
        key[: n - width] += rank[width:] + 1
        width *= 2


class Wavelet:
    """Rank queries over a sequence: one bit per level, with running counts."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        s = symbols
        for level in reversed(range(bits)):
            bit = (s >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(s) - int(self.ones[-1][-1]))
            s = np.concatenate((s[bit == 0], s[bit == 1]))

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        lo, hi = np.zeros_like(upto), upto
        for depth, level in enumerate(reversed(range(self.bits))):
            ones, zeros = self.ones[depth], self.zeros[depth]
            bit = ((symbol >> level) & 1).astype(bool)
            lo = np.where(bit, zeros + ones[lo], lo - ones[lo])
            hi = np.where(bit, zeros + ones[hi], hi - ones[hi])
        return hi - lo


class FMIndex:
    """Counts and locates phrases in a text of symbols 1 to ``top``, 0 separating its pieces."""

    def __init__(self, symbols: np.ndarray, top: int):
        symbols = np.concatenate((symbols.astype(np.int64), [0]))
        order = suffix_array(symbols)
        self.last = symbols[order - 1]  # the symbol before each suffix
        self.wavelet = Wavelet(self.last, max(1, int(top).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 1))))
        # Kept positions: a regular sample and every start of a piece, so that
        # no walk back through the text has to cross a separator.
        kept = (order % SAMPLE == 0) | (self.last == 0)
        self.position = np.where(kept, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the phrases (rows, right-aligned), by backward search."""
        n, width = phrases.shape
        lo, hi = np.zeros(n, dtype=np.int64), np.full(n, len(self.last), dtype=np.int64)
        for back in range(1, width + 1):
            on = np.flatnonzero((lengths >= back) & (lo < hi))
            if not len(on):
                break
            c = phrases[on, width - back]
            lo[on] = self.first[c] + self.wavelet.rank(c, lo[on])
            hi[on] = self.first[c] + self.wavelet.rank(c, hi[on])
        return lo, np.maximum(lo, hi)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest kept one."""
        at, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        open_ = np.flatnonzero(self.position[at] < 0)
        while len(open_):
            c = self.last[at[open_]]
            at[open_] = self.first[c] + self.wavelet.rank(c, at[open_])
            steps[open_] += 1
            open_ = open_[self.position[at[open_]] < 0]
        return self.position[at] + steps
