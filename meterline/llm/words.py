"""Words and shingles of whole Arrow batches as 64-bit hashes, computed with numpy on the UTF-8 bytes.

No text is cut: a batch is worked through in pieces of whole texts, and a text longer than a piece is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20

#: Odd factor of the polynomial over bytes, and its inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words made of digits, lower-case Latin letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True

#: Bytes of words that ASCII white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """factor^0 ... factor^(n-1) modulo 2^64; kept between batches."""
    if len(_powers.get(factor, ())) < n:
        known = np.full(max(n, PIECE_BYTES + 1), factor, dtype=np.uint64)
        known[0] = 1
        _powers[factor] = np.multiply.accumulate(known)
    return _powers[factor][:n]


@dataclass
class Piece:
    """Neighbouring texts of a batch: their rows, their bytes (A-Z lower-cased), and where each text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(texts: pa.Array, limit: int = PIECE_BYTES, lower: bool = True) -> Iterator[Piece]:
    """The texts of a batch in pieces of about `limit` bytes; null counts as empty."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(whole):
        return
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    content = whole.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(whole):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        own = data[offsets[first] : offsets[end]]
        yield Piece(first, LOWER[own] if lower else own, offsets[first : end + 1] - offsets[first])
        first = end


@dataclass
class Words:
    """Words of a piece in order: hashes, first and end byte; text i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words_of(piece: Piece, word_bytes: np.ndarray) -> Words:
    """Maximal runs of `word_bytes` within each text."""
    data, offsets = piece.data, piece.offsets
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | fresh))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | fresh))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of n words, and bounds by text; a text of 1 to n - 1 words is one window."""
    counts = words.counts
    padded = np.concatenate([words.hashes, np.zeros(n, dtype=np.uint64)])
    step = powers(FACTOR, n + 1)
    rolled = np.zeros(len(words.hashes), dtype=np.uint64)
    for j in range(n):
        rolled += padded[j : j + len(rolled)] * step[j]
    whole = np.ones(len(rolled), dtype=bool)
    for j in range(1, n):  # the last n - 1 words of a text start no window
        last = words.bounds[1:] - j
        whole[last[counts >= j]] = False
    short = np.flatnonzero((counts > 0) & (counts < n))
    first = words.bounds[:-1][short]
    value = counts[short].astype(np.uint64) * BYTE_VALUES[7]
    for j in range(n - 1):
        value += np.where(counts[short] > j, padded[first + j] * step[j], np.uint64(0))
    rolled[first] = value
    whole[first] = True
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(rolled[whole]), np.concatenate([[0], np.cumsum(sizes)])
