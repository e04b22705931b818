"""Benchmark decontamination by suffix arrays over the training texts.

Each task turns its documents, shard by shard, into a suffix array: the positions where a passage of a test could
start, sorted by the words that follow. Every suffix of every test is binary-searched in it, which gives all places
where a window of the test occurs word for word. Neighbouring hits of one test join to its longest verbatim matches.

Only the tests travel to the tasks, in blocks of bounded size, one after another; documents are never shuffled or
collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.tables import stored
from meterline.llm.words import ALPHANUMERIC, pieces, words_of

WINDOW_WORDS = 10
#: Characters of tests that are sent to the tasks at once.
BLOCK_CHARS = 32 << 20

MATCHES = (
    "n_words long, hits array<struct<start:int,end:int>>, items array<string>, "
    "longest struct<item:string,start:int,words:int>"
)


class TestSuffixes:
    """The windows of a block of tests as byte strings of word numbers, ready for binary search."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.names = [name for name, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        hashes, owners, offsets, sizes, at = [], [], [], [], 0
        for piece in pieces(texts):
            words = words_of(piece, ALPHANUMERIC)
            hashes.append(words.hashes)
            for i, n in enumerate(words.counts):
                size = min(int(n), window)
                starts = np.arange(n - size + 1 if n else 0)
                owners.append(np.full(len(starts), piece.first + i))
                offsets.append(at + int(words.bounds[i]) + starts)
                sizes.append(np.full(len(starts), size))
            at += len(words.hashes)
        joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
        self.owners, self.offsets, self.sizes = joined(owners), joined(offsets), joined(sizes)
        every = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.vocabulary, ids = np.unique(every, return_inverse=True)
        grid = np.concatenate([ids + 1, np.zeros(window, np.int64)])[self.offsets[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.sizes[:, None]
        self.lowest = as_strings(np.where(beyond, 0, grid))
        self.highest = as_strings(np.where(beyond, 0xFFFFFFFF, grid))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1 up; 0 for words that no test holds."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def as_strings(numbers: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}")[:, 0]


def suffix_array(numbers: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions followed by at least `shortest` words known to the tests, sorted by their suffixes, and those suffixes.

    Other suffixes can't hold a whole window of a test, so they are left out.
    """
    unknown = np.flatnonzero(np.concatenate([numbers, [0]]) == 0)
    at = np.flatnonzero(numbers)
    at = at[unknown[np.searchsorted(unknown, at)] - at >= shortest]
    suffixes = as_strings(np.concatenate([numbers, np.zeros(window, numbers.dtype)])[at[:, None] + np.arange(window)])
    order = np.argsort(suffixes, kind="stable")
    return at[order], suffixes[order]


def search(tests: TestSuffixes, texts: pa.Array) -> Iterator[dict]:
    """For each text: its number of words, the spans of words that tests cover, those tests, and the longest match."""
    shortest = int(tests.sizes.min()) if len(tests.sizes) else 1
    for piece in pieces(texts):
        words = words_of(piece, ALPHANUMERIC)
        # One unknown word after each text keeps matches within it.
        position = np.arange(len(words.hashes)) + np.repeat(np.arange(len(piece)), words.counts)
        numbers = np.zeros(len(words.hashes) + len(piece), np.int64)
        numbers[position] = tests.numbers(words.hashes)
        first = words.bounds[:-1] + np.arange(len(piece))
        places, suffixes = suffix_array(numbers, tests.window, shortest)
        low = np.searchsorted(suffixes, tests.lowest, side="left")
        found = np.searchsorted(suffixes, tests.highest, side="right") - low
        which = np.repeat(np.arange(len(found)), found)
        place = places[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)]
        # Hits on one diagonal (same test, same distance) that follow each other are one longer match.
        order = np.lexsort((place, place - tests.offsets[which], tests.owners[which]))
        which, place = which[order], place[order]
        owner, diagonal = tests.owners[which], place - tests.offsets[which]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) != 1) | (np.diff(diagonal) != 0) | (np.diff(owner) != 0)
        start = np.flatnonzero(new)
        end = place[np.append(start[1:], len(place)) - 1] + tests.sizes[which[start]] if len(start) else place
        begin, owner = place[start], owner[start]
        text = np.searchsorted(first, begin, side="right") - 1
        order = np.lexsort((begin, text))
        begin, end, owner, text = begin[order], end[order], owner[order], text[order]
        bounds = np.searchsorted(text, np.arange(len(piece) + 1))
        for i, n in enumerate(words.counts):
            own = slice(bounds[i], bounds[i + 1])
            yield {"n_words": int(n)} | summary(tests, begin[own] - first[i], end[own] - first[i], owner[own])


def summary(tests: TestSuffixes, begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> dict:
    if not len(begin):
        return {"hits": [], "items": [], "longest": None}
    best = int(np.argmax(end - begin))
    items = sorted({tests.names[i] for i in np.unique(owner)} - {None})
    longest = {"item": tests.names[owner[best]], "start": int(begin[best]), "words": int(end[best] - begin[best])}
    return {"hits": joined_spans(zip(begin.tolist(), end.tolist())), "items": items, "longest": longest}


def joined_spans(spans) -> list[dict]:
    """Overlapping or touching spans, given by start, as maximal ones."""
    joined: list[dict] = []
    for start, end in spans:
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(end, joined[-1]["end"])
        else:
            joined.append({"start": start, "end": end})
    return joined


def combined(one: dict, other: dict) -> dict:
    """Matches of one text with two blocks of tests."""
    spans = sorted((x["start"], x["end"]) for x in one["hits"] + other["hits"])
    longest = max(one["longest"], other["longest"], key=lambda x: x["words"] if x else 0)
    items = sorted({*one["items"], *other["items"]})
    return {"n_words": one["n_words"], "hits": joined_spans(spans), "items": items, "longest": longest}


def test_blocks(tests: DataFrame, item_id: str, text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """Tests in blocks of about `limit` characters; one without text is left out."""
    block, size = [], 0
    rows = tests.where(F.col(text).isNotNull()).select(F.col(item_id).cast("string"), F.col(text))
    for name, content in rows.toLocalIterator():
        block.append((name, content))
        size += len(content)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_matches(
    docs: DataFrame,
    tests: DataFrame,
    name: str,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents with a column `name`: what each shares word for word with the tests.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. A test is searched by its windows
    of `window` words; one with fewer words counts as one window, one without words is ignored. The result has
    n_words; hits (maximal spans of covered words); items (ids of the tests, sorted as text; tests without an id
    cover words but aren't listed); longest (the longest match with one test). Null and empty texts have no words and
    no hits. Repeated tests count once by id; without tests nothing is hit; without documents the result is empty.

    Each block of tests is searched and its matches are stored before the next one is built, so that neither the driver
    nor a task ever holds more than one.
    """
    context, found, block = docs.sparkSession.sparkContext, docs, None
    for items in test_blocks(tests, item_id, item_text, block_chars):
        if block is None:
            block = context.broadcast(TestSuffixes(items, window))
            found = docs.withColumn(name, first_matches(block)(F.col(text)))
        else:
            found = stored(found, "benchmark-matches")
            block.destroy()
            block = context.broadcast(TestSuffixes(items, window))
            found = found.withColumn(name, further_matches(block)(F.col(text), F.col(name)))
    return found if block else docs.withColumn(name, first_matches(context.broadcast(TestSuffixes([], window)))(F.col(text)))


def first_matches(block: Broadcast):
    return F.arrow_udf(lambda texts: pa.array(search(block.value, texts), MATCH_TYPE), MATCHES)


def further_matches(block: Broadcast):
    def matches(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(map(combined, known.to_pylist(), search(block.value, texts)), MATCH_TYPE)

    return F.arrow_udf(matches, MATCHES)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
MATCH_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(_SPAN)),
        ("items", pa.list_(pa.string())),
        ("longest", pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])),
    ]
)


def without_contaminated(docs: DataFrame, tests: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that share no window with any test, with their own columns."""
    name = "_".join(["matches", *docs.columns])  # longer than any column of the documents
    return with_matches(docs, tests, name, text, **options).where(F.size(F.col(name)["hits"]) == 0).drop(name)
