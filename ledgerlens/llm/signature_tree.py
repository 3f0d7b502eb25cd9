"""Jaccard self-join of token sets by dual traversal of signature trees.

Every tree node holds the union of its sets' token bitmaps and the range of their sizes.
Two nodes can hold a similar pair only if their size ranges are compatible and their
bitmaps share enough bits; whole node pairs are dropped by that bound, and the exact
overlap is computed only for the pairs of sets that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 4


@dataclass
class _Level:
    bits: np.ndarray      # one row of 64-bit words per node
    low: np.ndarray       # smallest set size below the node
    high: np.ndarray      # largest set size below the node
    slack: np.ndarray     # most tokens of one set that share a bit with another token of it


class _Groups:
    """Union-find over the sets of one block."""

    def __init__(self, labels):
        first: dict = {}
        self.parent = [first.setdefault(x, i) for i, x in enumerate(labels)]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a & b| >= percent * |a | b|, for sorted distinct tokens."""
    small, large = min(len(a), len(b)), max(len(a), len(b))
    if 100 * small < percent * large:
        return False
    merged = np.sort(np.concatenate((a, b)), kind="stable")
    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _leaves(sets: list[np.ndarray]) -> _Level:
    sizes = np.array([len(s) for s in sets])
    width = min(1 << 15, max(256, 1 << int(2 * sizes.max() - 1).bit_length()))
    bits = np.zeros((len(sets), width), dtype=bool)
    bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) & np.uint64(width - 1)] = True
    return _Level(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(axis=1))


def _parents(level: _Level) -> _Level:
    at = np.arange(0, len(level.low), FANOUT)
    return _Level(np.bitwise_or.reduceat(level.bits, at), np.minimum.reduceat(level.low, at),
                  np.maximum.reduceat(level.high, at), np.maximum.reduceat(level.slack, at))


def _possible(level: _Level, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Node pairs that may hold a similar pair, by size range and by largest possible overlap."""
    keep = (100 * level.high[a] >= percent * level.low[b]) & (100 * level.high[b] >= percent * level.low[a])
    a, b, where = a[keep], b[keep], np.flatnonzero(keep)
    out = np.zeros(len(keep), dtype=bool)
    step = max(1, (1 << 22) // level.bits.shape[1])
    for i in range(0, len(a), step):
        x, y = a[i:i + step], b[i:i + step]
        shared = np.bitwise_count(level.bits[x] & level.bits[y]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(level.slack[x], level.slack[y])
        out[where[i:i + step]] = (100 + percent) * most >= percent * (level.low[x] + level.low[y])
    return out


def join_block(sets: list[np.ndarray], labels, percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect all similar sets of one block.

    Sets with equal ``labels`` are known to be connected. A similar pair is left out only
    when other links already connect it, so copies of one text yield a tree of links
    rather than all pairs. Empty sets link with nothing.
    """
    groups, links = _Groups(labels), []

    def link(i: int, j: int) -> None:
        x, y = groups.find(i), groups.find(j)
        if x != y and similar(sets[i], sets[j], percent):
            groups.parent[max(x, y)] = min(x, y)
            links.append((i, j))

    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (len(sets[i]), sets[i][0]))
    for i, j in zip(order, order[1:]):
        link(i, j)
    if len(order) > 2:
        for i in order:
            link(order[len(order) // 2], i)
    # What these cheap comparisons have connected stands together in the tree.
    order.sort(key=lambda i: (groups.find(i), len(sets[i])))
    if len(order) < 3 or groups.find(order[0]) == groups.find(order[-1]):
        return links
    root = np.array([groups.find(i) for i in order])
    levels, spans = [_leaves([sets[i] for i in order])], [(root, root)]
    while len(levels[-1].low) > 1:
        at = np.arange(0, len(levels[-1].low), FANOUT)
        spans.append((np.minimum.reduceat(spans[-1][0], at), np.maximum.reduceat(spans[-1][1], at)))
        levels.append(_parents(levels[-1]))
    a = b = np.zeros(1, dtype=np.int64)
    for level, (first, last) in zip(levels[-2::-1], spans[-2::-1]):
        child = np.arange(FANOUT)
        x = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
        y = (b[:, None, None] * FANOUT + 0 * child[:, None] + child).ravel()
        real = (x <= y) & (x < len(level.low)) & (y < len(level.low))
        x, y = x[real], y[real]
        # Two nodes within one connected group have nothing left to find.
        open_pair = (np.minimum(first[x], first[y]) != np.maximum(last[x], last[y]))
        x, y = x[open_pair], y[open_pair]
        keep = _possible(level, x, y, percent)
        a, b = x[keep], y[keep]
    for i, j in zip(a.tolist(), b.tolist()):
        link(order[i], order[j])
    return links
