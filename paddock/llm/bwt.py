"""Burrows-Wheeler transforms of text shards, merged without sorting their suffixes again."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from paddock.llm.fm_index import suffix_array


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a shard and the symbol before each suffix; 0 ends each text."""
    order = suffix_array(symbols)
    return order, symbols[order - 1]


def merge(shards: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of several transforms by their first ``depth`` symbols.

    Returns the shard of each suffix in merged order and the interval it is in:
    suffixes share an interval if their first ``depth`` symbols are equal.

    Each round sorts by one more symbol.  Taking the suffixes in the order found
    so far and dealing them out by the symbol before them gives the order of the
    suffixes that begin one place earlier.  Two neighbours get apart in the
    round that first tells them apart, which is their common prefix.
    """
    before = np.concatenate(shards)
    n = len(before)
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    ends = source[before == 0]
    interval = np.zeros(n, dtype=np.int32)
    symbol = np.empty_like(before)
    for _ in range(depth):
        symbol[np.argsort(source, kind="stable")] = before
        order = np.argsort(symbol, kind="stable")
        symbol_, interval_ = symbol[order], interval[order]
        new = np.ones(n, dtype=bool)
        new[1:] = (symbol_[1:] != symbol_[:-1]) | (interval_[1:] != interval_[:-1]) | (symbol_[1:] == 0)
        source = source[order]
        source[: len(ends)] = ends  # the ends of texts differ from each other and keep their order
        interval = np.cumsum(new, dtype=np.int32) - 1
        if n and interval[-1] == n - 1:
            break
    return source, interval


def repeated_intervals(texts: Sequence[np.ndarray], length: int, shards: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the texts joined with one end symbol each) whose next ``length`` symbols
    occur again, and the number of the interval each belongs to."""
    cuts = np.linspace(0, len(texts), min(shards, len(texts)) + 1).astype(int)
    end = np.zeros(1, dtype=np.uint8)
    orders, transforms, base = [], [], 0
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        order, before = transform(np.concatenate([x for t in texts[lo:hi] for x in (t, end)]))
        orders.append(order + base)
        transforms.append(before)
        base += len(order)
    source, interval = merge(transforms, length)
    place = np.empty(base, dtype=np.int64)
    place[np.argsort(source, kind="stable")] = np.concatenate(orders)
    many = np.bincount(interval)[interval] > 1
    return place[many], interval[many]
