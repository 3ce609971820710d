"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text falls into segments, each a run of spaces and the characters up to the next
space. No piece of the vocabulary goes on over a space after another character, which
is checked when the model is read, so segments are encoded on their own. Within one,
an agenda holds the adjacent symbol pairs that form a piece, and the pair with the
highest score, leftmost on a tie, merges first. The new segments of an Arrow batch are
merged side by side, a row of the agenda each, and their ids are checked against the
sentencepiece library. Segments that a task has met lately are kept in a bounded table.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as messages

from adtide.llm.common import map_batches

SPACE = "▁"
#: After so many new segments, a Python worker forgets those that it has not met since the last time.
KEPT_SEGMENTS = 120_000
#: Segments of up to so many symbols are merged side by side, by similar length; longer ones one by one, with a heap.
LENGTHS = (6, 9, 13, 20, 48)
#: The place in the agenda of a pair of symbols that is no piece.
NO_PIECE = np.iinfo(np.int32).max
RUNS = re.compile(r" *[^ ]+| +$")


def segments(text: str) -> list[str]:
    """The text's segments without the first space of each; a space is put before the first one."""
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    parts = text.split(" ")
    return [run[1:] for run in RUNS.findall(" " + text)] if "" in parts else parts


class PieceModel:
    """A merge-type vocabulary: ``encode`` and ``decode`` give what the sentencepiece library gives."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = messages.ModelProto.FromString(file.read())
        spec, kind = model.normalizer_spec, messages.ModelProto.SentencePiece
        if (model.trainer_spec.model_type != messages.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
                or spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix):
            raise ValueError(f"{path}: expected a merge-type vocabulary with byte fallback and unchanged text")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.pieces = {p.piece: (-p.score, i) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        if len(self.pieces) + 256 + 3 < len(model.pieces) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError(f"{path}: a piece goes on over a space, or is of a kind that is not supported")
        self.bytes = [0] * 256
        self.texts = [b""] * len(model.pieces)
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == kind.NORMAL:
                self.texts[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == kind.UNKNOWN:
                self.texts[i] = model.trainer_spec.unk_surface.encode()
        self.joined_texts = pa.array(self.texts, pa.binary())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

        # Symbols are numbered: pieces and the characters in them. A pair's key is made of both numbers.
        self.symbols = list(dict.fromkeys([*self.pieces, *"".join(self.pieces)]))
        number = {symbol: i for i, symbol in enumerate(self.symbols)}
        self.symbol_ids = np.array([self.pieces.get(x, (0, -1))[1] for x in self.symbols], np.int32)
        self.of_char = np.full(0x110000, -1, np.int32)
        for symbol, i in number.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i
        self.is_piece = np.isin(np.arange(len(model.pieces)), self.symbol_ids)
        order = {score: i for i, score in enumerate(sorted({score for score, _ in self.pieces.values()}))}
        pairs = sorted((number[x[:at]] * len(number) + number[x[at:]], order[score], number[x]) for x, (score, _) in self.pieces.items()
                       for at in range(1, len(x)) if x[:at] in number and x[at:] in number)
        self.pair_keys, self.pair_order, self.pair_symbol = (np.array(c, kind) for c, kind in zip(zip(*pairs), (np.int64, np.int32, np.int32)))

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment, by merging its symbols in the order of the pieces' scores."""
        ids = []
        for symbol in self._merge_long(list(SPACE + segment.replace(" ", SPACE))):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol][1])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's place in the agenda, and the symbol that it merges into."""
        keys = left.astype(np.int64) * len(self.symbols) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_order[at], NO_PIECE), self.pair_symbol[at]

    def merge_rows(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols of many segments and where they are; ``chars`` has a row of code points each, filled up with -1."""
        rows, width = chars.shape
        symbols = np.where(chars >= 0, self.of_char[chars], -1)
        there = chars >= 0
        # The column after the last one takes what would go on beyond the end of a row.
        symbols = np.hstack([symbols, np.full((rows, 1), -1, np.int32)])
        agenda, into = self.pairs(symbols[:, :-1], symbols[:, 1:])
        before = np.tile(np.arange(-1, width), (rows, 1))
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        left = np.arange(rows)
        while len(left):
            at = agenda[left].argmin(1)
            merges = agenda[left, at] < NO_PIECE
            left, at = left[merges], at[merges]
            gone = after[left, at]
            symbols[left, at] = into[left, at]
            there[left, gone] = False
            agenda[left, np.minimum(gone, width - 1)] = NO_PIECE
            next_at = np.minimum(after[left, gone], width)
            after[left, at], before[left, next_at] = next_at, at
            agenda[left, at], into[left, at] = self.pairs(symbols[left, at], symbols[left, next_at])
            has = before[left, at] >= 0
            row, first, second = left[has], before[left, at][has], at[has]
            agenda[row, first], into[row, first] = self.pairs(symbols[row, first], symbols[row, second])
        return symbols[:, :-1], there

    def merge_all(self, new: list[str]) -> list[bytes]:
        """The ids of many segments as 32-bit numbers."""
        lengths = np.fromiter(map(len, new), np.int64, len(new)) + 1
        out: list[bytes] = [b""] * len(new)
        for low, high in zip((0, *LENGTHS), LENGTHS):
            own = np.flatnonzero((lengths > low) & (lengths <= high))
            if not len(own):
                continue
            text = "".join([SPACE + new[i] for i in own.tolist()]).replace(" ", SPACE)
            chars = np.full((len(own), high), -1, np.int32)
            chars[np.arange(high) < lengths[own, None]] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")
            symbols, there = self.merge_rows(chars)
            ids = np.where(symbols >= 0, self.symbol_ids[symbols], -1)
            whole = ((ids >= 0) | ~there).all(1)
            data, ends = ids[there].astype("<i4").tobytes(), (4 * np.cumsum(there.sum(1))).tolist()
            for i, start, end in zip(own.tolist(), [0, *ends], ends):
                out[i] = data[start:end]
            for row in np.flatnonzero(~whole).tolist():
                # Characters that are no piece are written as their bytes.
                found = []
                for at in np.flatnonzero(there[row]).tolist():
                    found += [ids[row, at]] if ids[row, at] >= 0 else [self.bytes[b] for b in chr(chars[row, at]).encode()]
                out[own[row]] = np.array(found, "<i4").tobytes()
        for i in np.flatnonzero(lengths > LENGTHS[-1]).tolist():
            out[i] = np.array(self.merge(new[i]), "<i4").tobytes()
        return out

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        pieces, last = self.pieces, len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        agenda = []
        for at in range(last - 1):
            pair = symbols[at] + symbols[at + 1]
            if pair in pieces:
                agenda.append((pieces[pair][0], at, pair))
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            left = symbols[at]
            right_at = after[at]
            if left is None or right_at >= last or len(left) >= len(pair) or left + symbols[right_at] != pair:
                continue
            symbols[at], symbols[right_at] = pair, None
            after[at] = right_at = after[right_at]
            if right_at < last:
                before[right_at] = at
                new = pair + symbols[right_at]
                if new in pieces:
                    heappush(agenda, (pieces[new][0], at, new))
            left_at = before[at]
            if left_at >= 0:
                new = symbols[left_at] + pair
                if new in pieces:
                    heappush(agenda, (pieces[new][0], left_at, new))
        return [s for s in symbols if s is not None]

    def library_ids(self, new: list[str]) -> list[list[int]]:
        """The library's ids of segments; an empty segment stands for a single space."""
        single = self.merge("")
        return [ids if segment else single for segment, ids in zip(new, self.library.encode(new, num_threads=1))]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers."""
        if len(self.known) > KEPT_SEGMENTS:
            self.known, self.older = {}, self.known
        parts = [segments(t) for t in texts]
        new = []
        for segment in set().union(*parts).difference(self.known):
            if segment in self.older:
                self.known[segment] = self.older[segment]
            else:
                new.append(segment)
        for segment, ids, expected in zip(new, self.merge_all(new), self.library_ids(new)):
            if ids != pack(f"<{len(expected)}i", *expected):
                raise ValueError(f"segment {segment!r}: got {np.frombuffer(ids, '<i4')}, the library gives {expected}")
            self.known[segment] = ids
        known = self.known.__getitem__
        return [b"".join(map(known, p)) for p in parts]

    def decode_all(self, ids: list[np.ndarray]) -> list[str]:
        """Each text of ids, without the space put before the first word; broken UTF-8 becomes what the library makes of it."""
        taken = self.joined_texts.take(pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        ends = np.frombuffer(taken.buffers()[1], np.int32)[np.cumsum([0, *map(len, ids)])].tolist()
        data, out = memoryview(taken.buffers()[2] or b""), []
        for own, start, end in zip(ids, ends, ends[1:]):
            try:
                text = str(data[start:end], "utf-8")
                # The space put before a text is part of a piece, not a byte of its own or of the mark for unknown text.
                first = next((i for i in own if self.texts[i]), 0)
                out.append(text.removeprefix(" ") if self.is_piece[first] else text)
            except UnicodeDecodeError:
                out.append(self.library.decode(own.tolist()))
        return out

    def decode(self, ids: list[int]) -> str:
        return self.decode_all([np.array(ids, np.int32)])[0]


@lru_cache(maxsize=4)
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once per Python process."""
    return PieceModel(path)


def encode(text: str | Column, model_path: str) -> Column:
    """The ids of a text column as an array, without begin or end ids; null and empty texts give an empty one."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        model, parts = piece_model(model_path), []
        for at in range(0, len(column), 256):
            parts += model.encode_all([t or "" for t in column[at:at + 256].to_pylist()])
        ends = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return ids(text)


def decode(ids: str | Column, model_path: str) -> Column:
    """The text of an array of ids; null gives null."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        return pa.array([None if x is None else model.decode(x) for x in (i.as_py() for i in column)], pa.string())

    return texts(ids)


def round_trip(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row: the text's ids and what they decode to, in one pass."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = piece_model(model_path)
        ids = [np.frombuffer(i, np.int32) for i in model.encode_all([t or "" for t in batch.column(1).to_pylist()])]
        decoded = pa.array(model.decode_all(ids), pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), decoded],
                                          names=["doc_id", "ids", "decoded"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), make,
                       "doc_id long, ids array<int>, decoded string", 250)
