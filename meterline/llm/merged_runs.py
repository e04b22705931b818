"""Merging of sorted, front-coded runs of byte strings by a loser tree that knows common prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which the first `known` bytes are sure."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differs = np.frombuffer(a, np.uint8, n - known, known) != np.frombuffer(b, np.uint8, n - known, known)
    return known + int(differs.argmax())


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each of the sorted strings the length it shares with the one before, and the rest."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))]
    return shared[: len(strings)], [s[n:] for s, n in zip(strings, shared)]


def run_items(number: int, shared: Iterable[int], rests: Iterable[bytes]) -> Iterator[tuple[int, bytes, int, int]]:
    text = b""
    for place, (n, rest) in enumerate(zip(shared, rests)):
        text = text[:n] + rest
        yield n, text, number, place


def merged(runs: list[tuple[Iterable[int], Iterable[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All strings in order, each as (prefix shared with the one before, string, run, place in the run).

    Every waiting string carries the length it shares with the last one given out. Of two that differ in it, the one
    that shares more comes first, without a look at the strings; of two that agree, only the bytes after it are compared.
    """
    streams = [run_items(i, *run) for i, run in enumerate(runs)]
    size = 1 << max(0, len(streams) - 1).bit_length()
    waiting = [next(s, None) for s in streams] + [None] * (size - len(streams))
    losers: list = [None] * size

    def match(a, b):
        """Winner and loser; the loser then carries what it shares with the winner."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n : n + 1] > b[1][n : n + 1]:
            a, b = b, a
        return a, (n, *b[1:])

    def build(node: int):
        if node >= size:
            return waiting[node - size]
        winner, losers[node] = match(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while best is not None:
        yield best
        node, best = (best[2] + size) >> 1, next(streams[best[2]], None)
        while node:
            best, losers[node] = match(best, losers[node])
            node >>= 1
