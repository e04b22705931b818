"""Removal of long byte strings that occur more than once anywhere in a corpus.

A string of 400 bytes is repeated if two suffixes of the corpus share their first 400 bytes. Sorting all suffixes would
move many times the corpus, so only those at anchors take part: in every window of 400 bytes the 32-byte string with the
least hash. Equal windows have equal anchors, so nothing is missed.

1. Anchors are counted by hash; one that occurs once begins no repeated string (its 32 bytes tell it from all others).
2. The other suffixes, with the bytes before them that windows of this anchor may take in, are sorted by each task and
   sent as front-coded runs. Tasks merge them with a loser tree that never compares known prefixes again.
3. In the merged order, the prefixes shared by neighbours tell how far windows can be repeated; those left are compared.
4. An anchor of very many texts (a footer that all pages of a site share) would fill one task. The windows around it are
   counted by their hashes instead, which spreads them over all tasks.

Equal texts take part once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.merged_runs import front_coded, merged
from meterline.llm.tables import stored
from meterline.llm.words import BYTE_VALUES, FACTOR, INVERSE, Piece, mix, pieces, powers

LENGTH, ANCHOR = 400, 32
PLACE_BITS = 31  # no text has more bytes
#: Numbers in the lists of anchors or spans that every task may get, instead of a shuffle of all texts.
BROADCAST_NUMBERS = 8_000_000
#: Suffixes with one anchor that are merged in one task; windows at more common anchors are counted by hash.
COMMON_ANCHOR = 20_000
#: Suffixes that a task merges, about.
MERGED_SUFFIXES = 4_000
#: Bytes of suffixes in the runs that a task builds at once, and that are hashed at once.
RUN_BYTES, HASHED_BYTES = 8 << 20, 1 << 20
#: Bytes of texts whose anchors are sought at once.
SCANNED_BYTES = 1 << 20

RUN = "task int, shared array<int>, rests array<binary>, before array<int>, a array<long>, b array<long>, first array<int>"
RUN_ARROW = pa.schema(
    [("task", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())), ("before", pa.list_(pa.int32()))]
    + [(name, pa.list_(kind)) for name, kind in (("a", pa.int64()), ("b", pa.int64()), ("first", pa.int32()))]
)


WINDOW = "a long, b long, start long, anchor long, hash long"


@dataclass
class Anchors:
    """Anchors of a piece: text, first and last start of their windows, place (all from the piece's start), and hash."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    hashes: np.ndarray


def rolled(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of `size` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(FACTOR, len(data)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(INVERSE, len(data) + 1)[: len(data) + 1 - size])


def anchors_of(piece: Piece, length: int = LENGTH) -> Anchors:
    ends = piece.offsets[1:]
    if len(piece.data) < length:
        return Anchors(*(np.empty(0, np.int64) for _ in range(4)), np.empty(0, np.uint64))
    hashes = rolled(piece.data, ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, span = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    place = (least & low).astype(np.int64)
    starts = np.arange(len(place))
    text = np.searchsorted(ends, starts, side="right")
    within = np.flatnonzero(starts + length <= ends[np.minimum(text, len(ends) - 1)])
    text, place, starts = text[within], place[within], starts[within]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 0) | (np.diff(text) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1 if len(first) else first
    return Anchors(text[first], starts[first], starts[last], place[first], hashes[place[first]])


def anchor_hashes(texts: pa.Array, length: int) -> pa.Array:
    found = [np.empty(0, np.int64)]
    ends = [np.zeros(1, np.int64)]
    for piece in pieces(texts, SCANNED_BYTES, lower=False):
        own = anchors_of(piece, length)
        found.append(own.hashes.view(np.int64))
        ends.append(ends[-1][-1] + np.searchsorted(own.text, np.arange(1, len(piece) + 1)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(found)))


def runs(batch: pa.RecordBatch, tasks: int, length: int) -> Iterator[pa.RecordBatch]:
    """A sorted run for each task from texts and the hashes of their repeated anchors."""
    a, b, wanted = batch["a"].to_numpy(), batch["b"].to_numpy(), batch["hashes"]
    found: dict[int, dict[tuple, None]] = {}
    held = 0
    for piece in pieces(batch["text"], SCANNED_BYTES, lower=False):
        own, data = anchors_of(piece, length), piece.data.tobytes()
        bounds = np.searchsorted(own.text, np.arange(len(piece) + 1))
        for i in range(len(piece)):
            row, part = piece.first + i, slice(bounds[i], bounds[i + 1])
            hashes = own.hashes[part]
            some = np.isin(hashes.view(np.int64), wanted[row].values.to_numpy())
            places = zip(*(x[part][some].tolist() for x in (own.first, own.last, own.place)), (hashes[some] % np.uint64(tasks)).tolist())
            for first, last, place, task in places:
                suffix = data[place : last + length] + data[first:place]
                found.setdefault(task, {})[suffix, place - first, int(a[row]), int(b[row]), first - int(piece.offsets[i])] = None
                held += len(suffix)
        if held > RUN_BYTES:
            yield from run_batches(found)
            found, held = {}, 0
    yield from run_batches(found)


def common_windows(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Start and hash of each window at the common anchors of its text."""
    a, b, wanted = batch["a"].to_numpy(), batch["b"].to_numpy(), batch["common"]
    for piece in pieces(batch["text"], SCANNED_BYTES, lower=False):
        own = anchors_of(piece, length)
        bounds = np.searchsorted(own.text, np.arange(len(piece) + 1))
        hashes = own.hashes.view(np.int64)
        some = [np.isin(hashes[i:j], wanted[piece.first + k].values.to_numpy()) for k, (i, j) in enumerate(zip(bounds, bounds[1:]))]
        some = np.flatnonzero(np.concatenate(some))
        if len(some):
            count = own.last[some] - own.first[some] + 1
            which = np.repeat(some, count)
            start = own.first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            text = own.text[which]
            columns = (a[piece.first + text], b[piece.first + text], start - piece.offsets[text], hashes[which], rolled(piece.data, length)[start].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["a", "b", "start", "anchor", "hash"])


def common_spans(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of texts covered by repeated windows at common anchors."""
    windows = stored(texts.mapInArrow(lambda batches: (x for batch in batches for x in common_windows(batch, length)), WINDOW), "repeat-windows")
    again = stored(windows.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeat-common")
    order = F.row_number().over(Window.partitionBy("a", "b").orderBy("start"))
    stretches = windows.join(again, ["anchor", "hash"]).withColumn("stretch", F.col("start") - order).groupBy("a", "b", "stretch")
    return stretches.agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("stretch")


def sent_to_all(lists: DataFrame, values: str) -> DataFrame:
    """`lists` for a broadcast join if its arrays hold few numbers in all."""
    numbers = lists.agg(F.sum(F.coalesce(F.size(values), F.lit(0)) + 4)).first()[0] or 0
    return F.broadcast(lists) if numbers <= BROADCAST_NUMBERS else lists


def run_batches(found: dict[int, dict[tuple, None]]) -> Iterator[pa.RecordBatch]:
    for task, items in found.items():
        rows = sorted(items)
        shared, rests = front_coded([row[0] for row in rows])
        _, before, *ids = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array([x], kind.type) for x, kind in zip((task, shared, rests, before, *ids), RUN_ARROW)], schema=RUN_ARROW)


def possible_windows(order: list, reach: np.ndarray, own: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and hash of the windows that end within what their suffix shares with a neighbour."""
    texts, before = [order[i][1] for i in own], np.array([order[i][2] for i in own])
    sizes = np.array([len(x) for x in texts])
    # Windows lie in the text as bytes before the anchor, then the suffix.
    data = np.frombuffer(b"".join(x[len(x) - n :] + x[: len(x) - n] for x, n in zip(texts, before.tolist())), np.uint8)
    count = sizes - length + 1
    which = np.repeat(np.arange(len(own)), count)
    start = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    possible = length - (before[which] - start) <= reach[own][which]
    which, start = which[possible], start[possible]
    return own[which], start, rolled(data, length)[(np.cumsum(sizes) - sizes)[which] + start]


def repeated_windows(table: pa.Table, length: int) -> pa.Table:
    """Stretches of texts covered by repeated windows, from all runs of one task."""
    columns = {name: table[name].to_pylist() for name in table.column_names}
    order, seen = [], set()
    for shared, suffix, run, place in merged(list(zip(columns["shared"], columns["rests"]))):
        identity = tuple(columns[name][run][place] for name in ("a", "b", "first"))
        if identity in seen:  # another copy of the same text
            if order:
                order[-1][4] = min(order[-1][4], shared)
            continue
        seen.add(identity)
        order.append([shared, suffix, columns["before"][run][place], identity, NEVER])
    result = {"a": [], "b": [], "start": [], "end": []}
    if order:
        # What each suffix shares with the one before; copies that were left out in between can only have shared less.
        shared = np.array([0] + [min(now[0], had[4]) for had, now in zip(order, order[1:])] + [0])
        reach = np.maximum(shared[:-1], shared[1:])
        parts = np.cumsum([len(x[1]) for x in order]) // HASHED_BYTES
        found = [possible_windows(order, reach, own, length) for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(parts)) + 1)]
        owner, start, keys = (np.concatenate(x) for x in zip(*found))
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = times[which] > 1
        owner, start = owner[again], start[again]
        new = np.ones(len(owner), bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1 if len(first) else first
        for i, low, high in zip(owner[first].tolist(), start[first].tolist(), start[last].tolist()):
            a, b, at = order[i][3]
            for name, value in zip(result, (a, b, at + low, at + high + length)):
                result[name].append(value)
    return pa.table(result, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


NEVER = 1 << 40


def kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans, which may overlap, and the number of bytes and runs removed."""
    parts = [kept_of_some(texts[i : i + 500], spans[i : i + 500]) for i in range(0, len(texts), 500)]
    return pa.concat_arrays([pa.array([], KEPT), *parts])


KEPT = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def kept_of_some(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        text, parts, at, removed, n = text or b"", [], 0, 0, 0
        for start, end in sorted((x["start"], x["end"]) for x in own or []):
            if start > at or not n:
                parts.append(text[at:start])
                n += 1
                at = start
            removed += max(0, end - at)
            at = max(at, end)
        rows.append({"kept": b"".join([*parts, text[at:]]), "n_bytes": len(text), "n_removed": removed, "n_spans": n})
    return pa.array(rows, KEPT)


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, common_anchor: int = COMMON_ANCHOR
) -> DataFrame:
    """For each document (doc_id, kept, n_bytes, n_removed, n_spans): its UTF-8 bytes without repeated strings.

    A byte goes if it lies in a string of `length` bytes that also starts elsewhere, in this text or another; strings
    don't reach across texts. Null and empty texts keep nothing and lose nothing. Repeated rows are copies of each other.
    Without documents the result is empty. `common_anchor` only chooses how windows are compared, not what is found.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.xxhash64(whole).alias("a"), F.xxhash64(F.lit("text"), whole).alias("b"))
    find = F.arrow_udf(lambda texts: anchor_hashes(texts, length), "array<long>")
    rows = stored(named.select("doc_id", "a", "b", find("text").alias("hashes")), "repeat-anchors")
    one = [F.first("hashes").alias("hashes"), F.first("doc_id").alias("sender"), F.count(F.lit(1)).alias("copies")]
    texts = stored(rows.groupBy("a", "b").agg(*one), "repeat-texts")
    anchors = texts.select("a", "b", "sender", F.explode("hashes").alias("hash"))
    known = stored(anchors.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeat-hashes")
    common = F.col("n") > common_anchor
    repeated = anchors.join(known, "hash").groupBy("a", "b").agg(
        F.first("sender").alias("sender"),
        F.collect_set(F.when(~common, F.col("hash"))).alias("hashes"),
        F.collect_set(F.when(common, F.col("hash"))).alias("common"),
    )
    repeated = stored(repeated, "repeat-candidates")

    tasks = max(1, repeated.agg(F.coalesce(F.sum(F.size("hashes")), F.lit(0))).first()[0] // MERGED_SUFFIXES)
    # One row of each text sends its suffixes.
    chosen = named.join(sent_to_all(repeated, "hashes"), ["a", "b"]).where(F.col("doc_id").eqNullSafe(F.col("sender")))
    sent = chosen.select("a", "b", "text", "hashes").mapInArrow(lambda batches: (run for batch in batches for run in runs(batch, tasks, length)), RUN)
    found = sent.groupBy("task").applyInArrow(lambda table: repeated_windows(table, length), "a long, b long, start long, end long")
    if not known.where(common).isEmpty():
        found = found.union(common_spans(chosen.where(F.size("common") > 0).select("a", "b", "text", "common"), length))
    spans = found.groupBy("a", "b").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    copied = texts.where("copies > 1").select("a", "b", F.lit(True).alias("copied"))
    changes = stored(spans.join(copied, ["a", "b"], "full"), "repeat-spans")

    size = F.octet_length("text").cast("long")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    joined = named.join(sent_to_all(changes, "spans"), ["a", "b"], "left")
    own = F.when(F.col("copied") & (size >= length), everything).otherwise(F.col("spans"))
    keep = F.arrow_udf(kept_bytes, "kept binary, n_bytes long, n_removed long, n_spans long")
    return joined.select("doc_id", keep(F.col("text"), own).alias("k")).select("doc_id", "k.*")
