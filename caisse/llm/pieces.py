"""Encodes texts with a trained SentencePiece model, and decodes them, in numpy batches.

A text is cut before each run of spaces, where no piece can continue. Every different word of a
batch is segmented once, and words of equal length advance together as rows of one matrix: hashes
of their substrings probe the sorted piece keys. Unigram models are segmented by the Viterbi
algorithm, whose maxima over all rows store backpointers. Byte-pair models define a text's pieces
by the order of merges, so there each step merges every row's best pair instead.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.words import Rolling, map_texts, mix
from caisse.sources.tables import read_table

SPACE = 0x2581  # what the models write for a space
NORMAL, UNKNOWN, BYTE, BYTE_PAIR = 1, 2, 6, 2
BATCH_BYTES = 1 << 20  # encoding takes up to 100 times this
LONG_WORD = 64


@lru_cache(maxsize=1)
def _point_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol buffer message: number, and an integer or raw bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 2: None, 5: 4}[key & 7]
            size = number() if size is None else size
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """The pieces of a model file, with the tables that encoding and decoding look up."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    byte_pair: bool
    keys: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            parts = list(_fields(file.read()))
        rows = [dict(_fields(value)) for number, value in parts if number == 1]
        trainer = dict(_fields(next((value for number, value in parts if number == 2), b"")))
        scores = [struct.unpack("<f", r[2])[0] if 2 in r else 0.0 for r in rows]
        return cls([r[1].decode() for r in rows], np.array(scores), np.array([r.get(3, NORMAL) for r in rows]), trainer.get(3) == BYTE_PAIR)

    def __post_init__(self):
        normal = np.flatnonzero(self.kinds == NORMAL)
        sizes = np.array([len(self.pieces[i]) for i in normal])
        points = _points("".join(self.pieces[i] for i in normal))
        end = np.cumsum(sizes)
        keys = Rolling(_point_values()[points])(end - sizes, end)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], normal[order]
        self.longest = int(sizes.max())
        self.known = np.zeros(0x110000, bool)
        self.known[points[(end - sizes)[sizes == 1]]] = True
        bytes_at = {int(self.pieces[i][3:5], 16): i for i in np.flatnonzero(self.kinds == BYTE)}
        unknown = int(np.flatnonzero(self.kinds == UNKNOWN)[0])
        self.byte_ids = np.array([bytes_at.get(b, unknown) for b in range(256)])
        self.coarse = np.zeros(1 << 18, bool)
        self.coarse[(self.keys >> np.uint64(46)).astype(np.int64)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, or -1."""
        found = np.full(keys.shape, -1)
        maybe = np.nonzero(self.coarse[(keys >> np.uint64(46)).astype(np.int64)])
        wanted = keys[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[maybe] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        return found

    def cost(self, keys: np.ndarray) -> np.ndarray:
        """What using each key's piece costs (the negative score); infinite where there is none."""
        piece = self.find(keys)
        return np.where(piece >= 0, -self.scores[piece], np.inf)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _Substrings:
    """Hashes of substrings in rows of equally long words."""

    def __init__(self, points: np.ndarray):
        self._rolling = Rolling(_point_values()[points].ravel())
        self._width = points.shape[1]

    def __call__(self, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._rolling(row * self._width + start, row * self._width + end)


def merged_starts(model: PieceModel, points: np.ndarray) -> np.ndarray:
    """Where pieces start when each row's best pair is merged, leftmost first, until none is left."""
    count, width = points.shape
    substrings, starts = _Substrings(points), np.ones(points.shape, bool)
    rows = np.arange(count)
    edges = np.tile(np.arange(width + 1), (count, 1))
    costs = model.cost(substrings(rows[:, None], edges[:, :-2], edges[:, 2:])) if width > 1 else np.empty((count, 0))
    while costs.shape[1]:
        best = costs.argmin(1)
        going = np.isfinite(costs[np.arange(len(rows)), best])
        rows, edges, costs, best = rows[going], edges[going], costs[going], best[going]
        if not len(rows):
            break
        each, pairs = np.arange(len(rows)), costs.shape[1] - 1
        starts[rows, edges[each, best + 1]] = False
        edges = edges[np.arange(edges.shape[1]) != (best + 1)[:, None]].reshape(len(rows), -1)
        costs = costs[np.arange(pairs + 1) != best[:, None]].reshape(len(rows), pairs)
        for pair in (best - 1, best):
            some = np.flatnonzero((pair >= 0) & (pair < pairs))
            at = pair[some]
            costs[some, at] = model.cost(substrings(rows[some], edges[some, at], edges[some, at + 2]))
    return starts


def merged_starts_long(model: PieceModel, points: np.ndarray) -> np.ndarray:
    """The same for one long word, with a queue of pairs, so that time follows its length."""
    substrings, size = _Substrings(points[None]), len(points)
    zero = np.zeros(1, np.int64)
    following, previous = list(range(1, size + 2)), list(range(-1, size + 1))
    costs = model.cost(substrings(np.zeros(size - 1, np.int64), np.arange(size - 1), np.arange(2, size + 1)))
    queue = [(c, i, i + 1, i + 2) for i, c in enumerate(costs.tolist()) if c < np.inf]
    heapq.heapify(queue)
    starts = np.ones(size, bool)

    def offer(left: int) -> None:
        middle = following[left]
        if middle < size:
            cost = model.cost(substrings(zero, zero + left, zero + following[middle]))[0]
            if cost < np.inf:
                heapq.heappush(queue, (cost, left, middle, following[middle]))

    while queue:
        _cost, left, middle, end = heapq.heappop(queue)
        if not starts[left] or following[left] != middle or middle >= size or not starts[middle] or following[middle] != end:
            continue
        starts[middle] = False
        following[left] = end
        previous[end] = left
        offer(left)
        if left:
            offer(previous[left])
    return starts


def best_starts(model: PieceModel, points: np.ndarray) -> np.ndarray:
    """Where pieces start in the segmentation with the highest summed score (Viterbi)."""
    count, width = points.shape
    substrings, rows = _Substrings(points), np.arange(count)
    total, back = np.full((count, width + 1), np.inf), np.zeros((count, width + 1), np.int64)
    total[:, 0] = 0
    for end in range(1, width + 1):
        for start in range(max(0, end - model.longest), end):
            cost = total[:, start] + model.cost(substrings(rows, np.full(count, start), np.full(count, end)))
            better = cost < total[:, end]
            total[better, end], back[better, end] = cost[better], start
    starts, at = np.zeros((count, width + 1), bool), np.full(count, width)
    while at.any():
        at = back[rows, at]
        starts[rows, at] = True
    return starts[:, :-1]


def _encode_words(model: PieceModel, points: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word's pieces, one word after another, and how many each has."""
    words, places, ids = [], [], []
    for width in np.unique(size).tolist():
        group = np.flatnonzero(size == width)
        rows = points[start[group][:, None] + np.arange(width)] if width <= LONG_WORD or not model.byte_pair else None
        if rows is None:
            starts = np.stack([merged_starts_long(model, points[start[g] : start[g] + width]) for g in group])
        else:
            starts = (merged_starts if model.byte_pair else best_starts)(model, rows)
        row, at = np.nonzero(starts)
        end = np.where(np.append(row[1:] == row[:-1], False), np.append(at[1:], 0), width)
        words.append(group[row])
        places.append(at)
        ids.append(model.find(Rolling(_point_values()[points[start[group][:, None] + np.arange(width)]].ravel())(row * width + at, row * width + end)))
    words, places, ids = map(np.concatenate, (words, places, ids))
    order = np.lexsort((places, words))
    return ids[order], np.bincount(words, minlength=len(start))


class WordTable:
    """The ids of words met so far, up to ``limit`` of them, so that later batches need not repeat the work."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.keys, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, model: PieceModel, keys: np.ndarray, points: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Each word's place in the table, after adding the missing ones. ``keys`` are sorted and distinct."""
        known = np.isin(keys, self.keys, assume_unique=True)
        if len(self.keys) + (~known).sum() > self.limit:
            self.__init__(self.limit)
            known[:] = False
        if not known.all():
            ids, counts = _encode_words(model, points, start[~known], size[~known])
            merged = np.concatenate([self.keys, keys[~known]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(counts) - counts])[order]
            self.size = np.concatenate([self.size, counts])[order]
            self.ids = np.concatenate([self.ids, ids])
        return np.searchsorted(self.keys, keys)


def _spread(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``first``, one after another."""
    return values[np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)]


def encode_block(model: PieceModel, data: np.ndarray, offsets: np.ndarray, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts and where each text's begin. An empty text has none."""
    texts = len(offsets) - 1
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    full = np.flatnonzero(np.diff(lead))
    points = np.insert(_points(data.tobytes().decode()), lead[full], 32)
    points = np.where(points == 32, np.uint32(SPACE), points)
    if not len(points):
        return np.zeros(0, np.int32), np.zeros(texts + 1, np.int64)
    head = np.zeros(len(points), bool)
    head[lead[full] + np.arange(len(full))] = True
    odd, space = ~model.known[points], points == SPACE
    cut = head | odd
    cut[1:] |= odd[:-1] | (space[1:] & ~space[:-1])
    start = np.flatnonzero(cut)
    size = np.diff(np.append(start, len(points)))
    keys, once, which = np.unique(Rolling(_point_values()[points])(start, start + size), return_index=True, return_inverse=True)
    plain = ~odd[start[once]]
    places = table.look_up(model, keys[plain], points, start[once][plain], size[once][plain])
    raw = [list(chr(p).encode()) for p in points[start[once][~plain]]]
    counts, first = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    counts[plain], first[plain] = table.size[places], table.first[places]
    counts[~plain] = [len(r) for r in raw]
    first[~plain] = len(table.ids) + np.cumsum(counts[~plain]) - counts[~plain]
    ids = np.concatenate([table.ids, model.byte_ids[np.array([b for r in raw for b in r], np.int64)]])
    tokens = _spread(ids, first[which], counts[which]).astype(np.int32)
    word = np.concatenate([[0], np.cumsum(counts[which])])
    ends = np.zeros(texts + 1, np.int64)
    ends[full] = 1
    heads = np.cumsum(ends[:-1])
    bounds = np.append(np.searchsorted(start, lead[full] + np.arange(len(full))), len(start))
    return tokens, np.concatenate([[0], word[bounds[heads]]])


class Decoder:
    """Turns token ids back into UTF-8 bytes."""

    def __init__(self, model: PieceModel):
        known = [b" \xe2\x81\x87 " if k == UNKNOWN else bytes([int(p[3:5], 16)]) if k == BYTE else p.replace(chr(SPACE), " ").encode() if k == NORMAL else b""
                 for p, k in zip(model.pieces, model.kinds)]
        self._bytes = np.frombuffer(b"".join(known), np.uint8)
        self._size = np.array([len(k) for k in known])
        self._first = np.cumsum(self._size) - self._size

    def __call__(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, without the space that encoding puts before each, and the offsets."""
        size = self._size[tokens]
        data = _spread(self._bytes, self._first[tokens], size)
        offsets = np.concatenate([[0], np.cumsum(size)])[first]
        full = offsets[:-1] < offsets[1:]
        heads = offsets[:-1][full]
        heads = heads[data[heads] == 32]
        dropped = np.concatenate([[0], np.cumsum(np.bincount(heads, minlength=len(data)))])
        return np.delete(data, heads), offsets - dropped[offsets]


def encode_texts(docs: DataFrame, model: PieceModel, keep: str = "doc_id", text: str = "text") -> DataFrame:
    """``keep``, ``tokens`` (piece ids), ``n_tokens`` and ``round_trip``: whether decoding gives the text back.

    Null and empty texts have no tokens. Only texts that hold the models' own sign for a space
    do not come back, as it decodes to a space.
    """
    decode, table = Decoder(model), WordTable()

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        tokens, first = encode_block(model, data, offsets, table)
        back, ends = decode(tokens, first)
        same = np.diff(ends) == np.diff(offsets)
        if len(back) == len(data):
            wrong = np.concatenate([[0], np.cumsum(back != data)])
            same &= wrong[offsets[1:]] == wrong[offsets[:-1]]
        else:
            same = np.array([np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:])])
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens))
        return pa.RecordBatch.from_arrays([rows["_kept"], lists, pa.array(np.diff(first)), pa.array(same)], [keep, "tokens", "n_tokens", "round_trip"])

    rows = docs.select(F.col(keep).alias("_kept"), F.col(text).alias("text"))
    schema = f"`{keep}` {docs.schema[keep].dataType.simpleString()}, tokens array<int>, n_tokens long, round_trip boolean"
    return map_texts(rows, compute, schema, size=BATCH_BYTES)


def decode_tokens(encoded: DataFrame, model: PieceModel, keep: str = "doc_id", tokens: str = "tokens") -> DataFrame:
    """``keep`` and ``text``, from lists of piece ids (null: an empty text)."""
    decode = Decoder(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.array(x or [], np.int64) for x in batch["_tokens"].to_pylist()]
            first = np.cumsum([0, *map(len, lists)])
            data, ends = decode(np.concatenate([*lists, np.zeros(0, np.int64)]), first)
            texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["_kept"], pa.array(texts, pa.string())], [keep, "text"])

    rows = encoded.select(F.col(keep).alias("_kept"), F.col(tokens).alias("_tokens"))
    return rows.mapInArrow(run, f"`{keep}` {encoded.schema[keep].dataType.simpleString()}, text string")


def default_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceModel:
    """The model in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, with a check that they decode to its text."""
    return encode_texts(read_table(spark, folder, "documents"), default_model())
