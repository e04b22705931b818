"""Packing of tokenised documents into rows of equal length, for training.

Each task packs its own documents, block by block: a document longer than a row is cut into whole rows and a rest, and
the rests go best-fit-decreasing, each into the fullest row that still has room for it. Nothing is shuffled, and no
token is lost: `segments` tells where each stretch of a document lies.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROW_TOKENS = 2048
#: Tokens that are packed at once; a task holds about twice as many.
BLOCK_TOKENS = 4 << 20

#: How the vocabulary's tokenizer cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 50256
#: Blanks, as the tokenizer knows them, in runs so long that looking ahead from them would exhaust its stack.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")

PACKED = (
    "ids binary, cu_seqlens array<int>, position_resets array<int>, "
    "segments array<struct<doc_id:long,first_token:long,tokens:int>>"
)
PACKED_ARROW = pa.schema(
    [
        ("ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("position_resets", pa.list_(pa.int32())),
        ("segments", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("tokens", pa.int32())]))),
    ]
)


class Capacities:
    """Open rows by the room they have left; a segment tree finds the least room that is enough."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = [0] * (2 * self.leaves)  # rows below each node
        self.rows: list[list[int]] = [[] for _ in range(largest + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self.count(room, 1)

    def count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """The row with the least room of at least `needed`, and that room; None if there is none."""
        node = needed + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what lies right of it is under a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self.count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Items for each row of `length`: the largest first, each into the fullest row that has room for it."""
    rows: list[list[int]] = []
    open_rows = Capacities(length)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, room = open_rows.take(sizes[item]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > sizes[item]:
            open_rows.add(room - sizes[item], row)
    return rows


def packed_rows(docs: list[tuple[int | None, np.ndarray]], length: int, padding: int, kind: str) -> pa.RecordBatch:
    """Rows for documents given as (id, tokens)."""
    stretches = [(i, at) for i, (_, ids) in enumerate(docs) for at in range(0, len(ids), length)]
    sizes = [min(length, len(docs[i][1]) - at) for i, at in stretches]
    columns: dict[str, list] = {name: [] for name in PACKED_ARROW.names}
    for row in best_fit(sizes, length):
        ids, ends = np.full(length, padding, dtype=kind), np.cumsum([0, *(sizes[x] for x in row)]).tolist()
        for x, start in zip(row, ends):
            i, at = stretches[x]
            ids[start : start + sizes[x]] = docs[i][1][at : at + sizes[x]]
        columns["ids"].append(ids.tobytes())
        columns["cu_seqlens"].append(ends)
        columns["position_resets"].append(ends[:-1])
        columns["segments"].append(
            [{"doc_id": docs[stretches[x][0]][0], "first_token": stretches[x][1], "tokens": sizes[x]} for x in row]
        )
    return pa.RecordBatch.from_pydict(columns, PACKED_ARROW)


def tokenizer(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding, text: str) -> list[int]:
    """The ids of a text. A long run of blanks is one stretch to the tokenizer, but for its last blank where more text
    follows; it is handed over as such, so the ids are the same."""
    ids, done = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def packed(
    docs: DataFrame,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    row_tokens: int = ROW_TOKENS,
    end: int = END_OF_TEXT,
) -> DataFrame:
    """Rows of `row_tokens` token ids, with the documents that lie in them.

    `vocabulary` is a file of byte-pair ranks (by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR). Every
    document ends with the token `end`, which also fills rows up, so a null or empty text is that one token. `ids` is a
    line of the id matrix: little-endian, two bytes a token if all ids fit, else four. Documents lie next to each other
    at `cu_seqlens`; positions start anew at `position_resets`. Repeated documents are packed each time they occur.
    Texts may be of any length, runs of blanks included. Without documents there are no rows.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))
    kind = "<u2" if max(end, *ranks.value.values()) < 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, block, size = tokenizer(ranks.value), [], 0
        for batch in batches:
            for key, content in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(encoding, content.as_py() or ""), end], dtype=kind)
                block.append((key.as_py(), ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield packed_rows(block, row_tokens, end, kind)
                    block, size = [], 0
        if block:
            yield packed_rows(block, row_tokens, end, kind)

    return docs.selectExpr(f"cast(`{doc_id}` as long) as doc_id", f"`{text}` as text").mapInArrow(pack, PACKED)
