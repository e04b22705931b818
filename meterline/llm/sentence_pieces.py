"""SentencePiece encoding and decoding of whole columns with batched numpy Viterbi.

Texts are cut between characters that stand next to each other in no piece, and every distinct stretch is encoded once. Stretches of equal length advance together, one character at a time: hashes of all substrings that end there
probe the sorted piece keys, and the best last piece is stored as a backpointer.

What "best" means depends on the model. A unigram model takes the highest sum of scores. A byte-pair model merges by
rank instead, and a highest sum would not give its pieces; there, the last piece of a prefix is the only one that merging
leaves next to the piece before it, which is tested for all stretches at once.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import FACTOR, INVERSE, mix, pieces, powers

BLANK = "▁"
UNIGRAM, BYTE_PAIRS = 1, 2
PIECE_BYTES = 2 << 20
#: Distinct stretches that a task remembers, and the longest that are encoded side by side; longer ones go one by one.
REMEMBERED, SIDE_BY_SIDE = 2_000_000, 48
#: Stretches advance together if their lengths differ by less.
LENGTH_STEP = 6
#: Pairs of pieces whose test is remembered.
PAIRS = 1 << 21
NEVER = 1 << 40
#: Ids that are decoded at once.
DECODED = 1 << 20


def ascii_codes(codes: np.ndarray) -> np.ndarray:
    """Blanks as 32, and all characters from 127 up as 127."""
    return np.where(codes == ord(BLANK), 32, np.minimum(codes, 127))


def hashes(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


class PieceModel:
    """A SentencePiece model: its pieces by hash, and what was encoded with it so far."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type not in (UNIGRAM, BYTE_PAIRS) or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only unigram and byte-pair models that leave texts as they are")
        self.kind, self.prefix = proto.trainer_spec.model_type, rules.add_dummy_prefix
        normal, control, byte = 1, 3, 6
        self.texts = [b"" if p.type == control else p.piece.replace(BLANK, " ").encode() for p in proto.pieces]
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == byte}
        for value, i in self.byte_ids.items():
            self.texts[i] = bytes([value])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == normal}
        # Characters that stand next to each other in some piece: as a table for ASCII, and as sorted pairs for all.
        near = {(ord(a), ord(b)) for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.neighbours = np.array(sorted(a << 21 | b for a, b in near) + [1 << 62])
        self.ascii_neighbours = np.zeros((128, 128), bool)
        self.ascii_neighbours[127, :] = self.ascii_neighbours[:, 127] = True
        for a, b in near:
            self.ascii_neighbours[tuple(ascii_codes(np.array([a, b])))] = True

        n = len(proto.pieces) + 1  # the last number stands for a character without a piece
        self.scores = np.array([p.score for p in proto.pieces] + [min(p.score for p in proto.pieces) - 10], np.float32)
        self.rank = np.append(np.unique(-self.scores[:-1], return_inverse=True)[1], -1)
        self.sizes, self.keys = np.ones(n, np.int64), np.full(n, mix(np.array([NEVER], np.uint64))[0])
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.usable = np.zeros(n, bool)
        self.usable[-1] = True
        for piece, i in self.ids.items():
            self.sizes[i], self.keys[i] = len(piece), self.hashed(np.array([[ord(c) for c in piece]]))[0, -1]
            self.usable[i] = self.kind == UNIGRAM or len(piece) == 1
            if not self.usable[i]:
                parts, last = self.merged(piece)
                self.usable[i] = parts == [piece]
                if self.usable[i]:
                    self.left[i], self.right[i] = (self.ids.get(x, n - 1) for x in last)
        known = np.array(list(self.ids.values()))
        self.sorted_ids = known[np.argsort(self.keys[known])]
        self.sorted_keys = self.keys[self.sorted_ids]
        self.maybe = np.zeros(1 << 20, bool)  # first bits of the keys: most substrings are no pieces, and end here
        self.maybe[self.sorted_keys >> np.uint64(44)] = True
        self.spelling = np.frombuffer(b"".join(self.texts), np.uint8)
        self.spelled_at = np.cumsum([0, *map(len, self.texts)])
        self.longest = int(self.sizes.max())
        self.rank[self.sizes == 1] = -1
        self.forget()

    def forget(self) -> None:
        self.seen, self.places = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.tokens, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.pairs, self.apart = np.empty(0, np.int64), np.empty(0, bool)

    @staticmethod
    def hashed(codes: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of each row, the empty one first."""
        values = hashes(codes)
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            sums[:, i + 1] = sums[:, i] * np.uint64(FACTOR) + values[:, i]
        return sums

    def joined(self, codes: np.ndarray) -> np.ndarray:
        """Whether each character but the first stands next to the one before it in some piece."""
        low = ascii_codes(codes)
        near = self.ascii_neighbours[low[:-1], low[1:]]
        other = np.flatnonzero(near & ((low[:-1] == 127) | (low[1:] == 127)))
        pairs = codes[other].astype(np.int64) << 21 | codes[other + 1]
        near[other] = self.neighbours[np.searchsorted(self.neighbours, pairs)] == pairs
        return near

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The pieces with these keys; -1 where there is none."""
        found = np.full(len(keys), -1)
        maybe = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
        keys = keys[maybe]
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        found[maybe] = np.where(self.sorted_keys[at] == keys, self.sorted_ids[at], -1)
        return found

    def merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Byte-pair merges of one stretch, the best rank first and ties from the left; also the last pair merged."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (piece := self.ids.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (int(self.rank[piece]), i, parts[i] + parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        last = ("", "")
        while heap:
            _, i, piece = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) >= len(parts) or parts[i] + parts[j] != piece:
                continue
            last, parts[i], parts[j] = (parts[i], parts[j]), piece, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None], last

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b next to each other.

        Their merges are taken back from the latest on. At each point, the two parts that touch must not have a better
        merge with each other than the one that was made instead.
        """
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        a, b, limit = a.copy(), b.copy(), np.full(len(a), NEVER)
        while len(open_):
            joined = self.find(self.keys[a] * powers(FACTOR, self.longest + 1)[self.sizes[b]] + self.keys[b])
            merges = (joined >= 0) & (self.rank[joined] < limit)
            apart[open_[merges]] = False
            first, second = self.rank[a], self.rank[b]
            on = ~merges & ((first >= 0) | (second >= 0))
            open_, a, b, first, second = open_[on], a[on], b[on], first[on], second[on]
            from_a = first > second
            # Of equal merges the left one comes first.
            limit = np.where(from_a, first, second + 1)
            a, b = np.where(from_a, self.right[a], a), np.where(from_a, b, self.left[b])
        return apart

    def known_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """`stay_apart`, remembered for pairs that come again."""
        if not len(self.pairs):
            self.pairs, self.apart = np.full(PAIRS, -1), np.zeros(PAIRS, bool)
        pair = a * len(self.usable) + b
        slot = (mix(pair.astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
        apart, new = self.apart[slot], np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            _, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            first = new[first]
            tested = self.stay_apart(a[first], b[first])
            apart[new] = tested[which]
            _, last = np.unique(slot[first], return_index=True)  # one pair for each slot
            self.pairs[slot[first[last]]], self.apart[slot[first[last]]] = pair[first[last]], tested[last]
        return apart

    def viterbi(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all rows of characters, one row after another, and how many each row has.

        Only the first `lengths` characters of a row count; no later one changes how they are cut.
        """
        m, n = codes.shape
        sums = self.hashed(codes)
        best = np.full((m, n + 1), -np.inf, np.float32)
        best[:, 0] = 0
        last = np.full((m, n + 1), -1)
        for end in range(1, n + 1):
            rows = np.arange(m)
            for size in range(min(end, self.longest), 0, -1):
                start = end - size
                piece = self.find(sums[rows, end] - sums[rows, start] * powers(FACTOR, self.longest + 1)[size])
                if size == 1:
                    piece[piece < 0] = len(self.usable) - 1
                fits = (piece >= 0) & self.usable[piece]
                own, piece = rows[fits], piece[fits]
                if self.kind == UNIGRAM:
                    total = best[own, start] + self.scores[piece]
                    better = total > best[own, end]
                    own, piece = own[better], piece[better]
                    best[own, end] = total[better]
                elif start:
                    apart = self.known_apart(last[own, start], piece)
                    own, piece = own[apart], piece[apart]
                last[own, end] = piece
                if self.kind == BYTE_PAIRS:
                    rows = rows[last[rows, end] < 0]
        found, at, row = [], lengths.copy(), np.arange(m)
        while at.any():
            piece = np.where(at > 0, last[row, at], -2)
            found.append(piece)
            at = at - np.where(piece >= 0, self.sizes[piece], 0)
        back = np.stack(found[::-1], axis=1)
        return back[back != -2], (back != -2).sum(axis=1)

    def spelled(self, character: int) -> list[int]:
        """Ids of a character without a piece."""
        return [self.byte_ids.get(b, self.unknown) for b in chr(character).encode()] if self.byte_ids else [self.unknown]

    def encoded(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the stretches of `codes`, one after another; how many each has; and their order."""
        unknown = len(self.usable) - 1
        tied = (codes[starts] == ord(BLANK)) & (sizes > 1) & (codes[np.minimum(starts + 1, len(codes) - 1)] == ord(BLANK))
        alone = (self.kind == BYTE_PAIRS) & (tied | (sizes > SIDE_BY_SIDE))
        ids, counts, order = [], [], [np.flatnonzero(alone)]
        for i in order[0]:
            text = "".join(map(chr, codes[starts[i] : starts[i] + sizes[i]]))
            ids.append(np.array([self.ids.get(p, unknown) for p in self.merged(text)[0]]))
            counts.append([len(ids[-1])])
        steps = -(-sizes // LENGTH_STEP)
        for step in np.unique(steps[~alone]):
            own = np.flatnonzero((steps == step) & ~alone)
            rows = np.minimum(starts[own][:, None] + np.arange(min(step * LENGTH_STEP, sizes[own].max())), len(codes) - 1)
            for part, found in zip((ids, counts), self.viterbi(codes[rows], sizes[own])):
                part.append(found)
            order.append(own)
        flat, number, places = np.concatenate(ids), np.concatenate(counts).astype(np.int64), np.concatenate(order)
        odd = np.flatnonzero(flat == unknown)
        if len(odd):
            lengths = np.cumsum(self.sizes[flat]) - self.sizes[flat]  # characters before each piece
            owner = np.searchsorted(np.cumsum(number), odd, side="right")
            before = np.concatenate([[0], np.cumsum(sizes[places])])[owner]
            spelled = [self.spelled(codes[i]) for i in starts[places][owner] + lengths[odd] - before]
            extra = np.array([len(x) for x in spelled])
            times = np.ones(len(flat), np.int64)
            times[odd] = extra
            flat = np.repeat(flat, times)
            flat[flat == unknown] = np.concatenate(spelled)
            np.add.at(number, owner, extra - 1)
        return flat, number, places

    def learn(self, keys: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode stretches that weren't met yet."""
        if len(self.seen) > REMEMBERED:
            self.forget()
        new = np.ones(len(keys), bool)
        if len(self.seen):
            new = self.seen[np.minimum(np.searchsorted(self.seen, keys), len(self.seen) - 1)] != keys
        if new.any():
            ids, counts, order = self.encoded(codes, starts[new], sizes[new])
            places = np.empty(len(order), np.int64)
            places[order] = len(self.bounds) - 1 + np.arange(len(order))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
            self.tokens = np.concatenate([self.tokens, ids.astype(np.int32)])
            at = np.searchsorted(self.seen, keys[new])
            self.seen, self.places = np.insert(self.seen, at, keys[new]), np.insert(self.places, at, places)

    def encode(self, texts: pa.Array) -> pa.Array:
        parts, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for piece in pieces(texts, PIECE_BYTES, lower=False):
            codes = np.frombuffer(piece.data.tobytes().decode().encode("utf-32-le"), np.uint32)
            offsets = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])[piece.offsets]
            if self.prefix:
                some = np.diff(offsets) > 0
                codes = np.insert(codes, offsets[:-1][some], ord(BLANK))
                offsets = offsets + np.concatenate([[0], np.cumsum(some)])
            codes = np.where(codes == 32, ord(BLANK), codes)
            cut = np.ones(len(codes), bool)
            cut[1:] = ~self.joined(codes)
            cut[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(cut)
            sizes = np.diff(np.append(starts, len(codes)))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes(codes) * powers(FACTOR, len(codes)), dtype=np.uint64)])
            keys = mix((sums[starts + sizes] - sums[starts]) * powers(INVERSE, len(codes) + 1)[starts])
            keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
            self.learn(keys, codes, starts[first], sizes[first])
            place = self.places[np.searchsorted(self.seen, keys)][which] if len(keys) else which
            count = self.bounds[place + 1] - self.bounds[place]
            upto = np.concatenate([[0], np.cumsum(count)])
            parts.append(self.tokens[np.arange(upto[-1]) + np.repeat(self.bounds[place] - upto[:-1], count)])
            ends.append(ends[-1][-1] + upto[np.searchsorted(starts, offsets[1:])])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(parts)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids, without the blank that encoding puts before them."""
        texts, bounds, values = [pa.array([], pa.string())], ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
        first = 0
        while first < len(ids):
            end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + DECODED, side="right")) - 1)
            own = values[bounds[first] : bounds[end]]
            at, size = self.spelled_at[own], self.spelled_at[own + 1] - self.spelled_at[own]
            upto = np.concatenate([[0], np.cumsum(size)])
            letters = self.spelling[np.arange(upto[-1]) + np.repeat(at - upto[:-1], size)]
            offsets = upto[bounds[first : end + 1] - bounds[first]]
            if self.prefix:
                some = np.flatnonzero(np.diff(offsets) > 0)
                some = some[letters[offsets[some]] == ord(" ")]
                letters = np.delete(letters, offsets[some])
                offsets = offsets - np.searchsorted(some, np.arange(len(offsets)))
            raw = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
            try:
                texts.append(raw.cast(pa.string()))
            except pa.ArrowInvalid:  # ids that spell no characters
                texts.append(pa.array([x.decode(errors="replace") for x in raw.to_pylist()], pa.string()))
            first = end
        return pa.concat_arrays(texts)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_columns(docs: DataFrame, text: str = "text", model: str | None = None) -> tuple[Column, Column]:
    """Two columns: the ids of each text's pieces, and the text that they decode to.

    Null and empty texts have no ids and decode to an empty text. Characters without a piece are spelled in bytes, so
    every text comes back as it was, except that the model's own mark for blanks (U+2581) becomes a blank.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(read_model(model)))
    ids = F.arrow_udf(lambda texts: shared.value.encode(texts), "array<int>")(F.col(text))
    return ids, F.arrow_udf(lambda lists: shared.value.decode(lists), "string")(ids)
