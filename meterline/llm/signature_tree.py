"""Similarity join of the sets that one task holds, by a tree of token signatures."""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
BITS = 4096
#: Pairs of nodes that are opened at once.
OPENED = 512


class SignatureTree:
    """Sets of 64-bit tokens as leaves. Each node holds the bitmaps below it combined by OR and the range of set sizes.

    `slack` is the largest number of tokens of a set that share a bit with another one. No set below one node can have
    more tokens in common with a set below another than their common bits plus the smaller slack.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.order = np.argsort(sizes, kind="stable")
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        marks = np.zeros((len(sets), BITS), dtype=bool)
        for row, tokens in zip(marks, self.sets):
            row[(tokens >> np.uint64(52)).astype(np.int64)] = True
        bits = np.packbits(marks, axis=1).view(np.uint64)
        slack = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, slack)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, slack = self.levels[-1]
            first = np.arange(0, len(bits), FAN_OUT)
            steps = (np.bitwise_or, bits), (np.minimum, low), (np.maximum, high), (np.maximum, slack)
            self.levels.append(tuple(how.reduceat(what, first, axis=0) for how, what in steps))
        self.groups = np.arange(len(sets))

    def possible(self, level: int, pairs: np.ndarray, percent: int) -> np.ndarray:
        """Pairs of nodes that may hold two sets of the wanted similarity which aren't connected yet."""
        bits, low, high, slack = self.levels[level]
        a, b = pairs.T
        near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        groups = self.groups
        first = np.arange(0, len(groups), FAN_OUT**level)
        least, most = np.minimum.reduceat(groups, first), np.maximum.reduceat(groups, first)
        near &= (least[a] != most[a]) | (least[b] != most[b]) | (least[a] != least[b])
        pairs = pairs[near]
        a, b = pairs.T
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(slack[a], slack[b])
        return pairs[(100 + percent) * common >= percent * (low[a] + low[b])]

    def opened(self, level: int, pairs: np.ndarray) -> np.ndarray:
        """The pairs of children, each once."""
        steps = np.arange(FAN_OUT)
        a = np.repeat(pairs[:, :1] * FAN_OUT + steps, FAN_OUT, axis=1).ravel()
        b = np.tile(pairs[:, 1:] * FAN_OUT + steps, FAN_OUT).ravel()
        n = len(self.levels[level - 1][0])
        return np.stack([a, b], axis=1)[(a <= b) & (b < n) & (a < n)]

    def connected(self, percent: int) -> np.ndarray:
        """A group number for each set, in the order given; sets linked by chains of similar pairs share one.

        Two sets are similar if 100 * |intersection| >= percent * |union|. Pairs already connected aren't compared.
        """
        stack = [(len(self.levels) - 1, np.zeros((1, 2), dtype=np.int64))]
        while stack:
            level, pairs = stack.pop()
            pairs = self.possible(level, pairs, percent)
            if level:
                pairs = self.opened(level, pairs)
                pairs = pairs[np.argsort(pairs[:, 0] == pairs[:, 1], kind="stable")]  # nodes with themselves come first off the stack
                stack += [(level - 1, pairs[i : i + OPENED]) for i in range(0, len(pairs), OPENED)]
                continue
            for a, b in pairs[pairs[:, 0] != pairs[:, 1]].tolist():
                if self.groups[a] != self.groups[b] and similar(self.sets[a], self.sets[b], percent):
                    self.groups[self.groups == self.groups[b]] = self.groups[a]
        groups = np.empty_like(self.groups)
        groups[self.order] = self.groups
        return groups


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    common = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)
