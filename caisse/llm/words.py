"""Words and word hashes of whole Arrow columns, computed with numpy on the raw UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words can be cut without
decoding. Equal word sequences have equal 64-bit hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_ORDER = [pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(16)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection, so nothing collides)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class Rolling:
    """Hashes of any spans of a sequence, from running sums of a polynomial over its values."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse = _powers(max(2 * BLOCK_BYTES, 1 << len(values).bit_length()))
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._inverse[start])


class Block:
    """The bytes of some consecutive texts and the words in them.

    ``offsets`` delimits the texts in ``data``; ``first`` delimits each text's words in
    ``start`` and ``end``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = ~_SPACE[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        begins[cuts] = inside[cuts]
        cuts = offsets[1:][offsets[1:] > 0] - 1
        ends[cuts] = inside[cuts]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for the bytes of each span."""
        return self._rolling(start, end)

    @cached_property
    def _rolling(self) -> Rolling:
        return Rolling(_BYTE[self.data])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the word sequences of ``width`` words, and where each text's begin.

        A text with fewer words has its whole sequence as the only one; without words, none.
        """
        words = self.word_hashes()
        counts = np.diff(self.first)
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) - np.repeat(first[:-1] - self.first[:-1], sizes)
        short = np.repeat(np.minimum(counts, width), sizes)
        hashes = short.astype(np.uint64)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        for k in range(width):
            part = padded[at + k] * np.uint64(_ORDER[k])
            hashes += part if k == 0 else np.where(short > k, part, np.uint64(0))
        return mix(hashes), first


def text_blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch's texts (null: empty) into runs of whole texts of about ``size`` bytes.

    Yields the first row's number, the bytes and the offsets into them. Memory follows
    ``size`` or the longest text.
    """
    array = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(array):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def member(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the small sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    coarse = np.zeros(1 << 16, bool)
    coarse[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    found = coarse[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
    maybe = np.flatnonzero(found)
    near = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
    found[maybe] = known[near] == hashes[maybe]
    return found


def sorted_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in rising order, and where each text's begin."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[fresh], np.searchsorted(text[fresh], np.arange(len(first)))


def map_texts(frame: DataFrame, compute: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch | None],
              schema: str | StructType, column: str = "text", size: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``compute(rows, bytes, offsets)`` to runs of whole texts, inside Spark tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch, column, size):
                out = compute(batch.slice(row, len(offsets) - 1), data, offsets)
                if out is not None:
                    yield out

    return frame.mapInArrow(run, schema)
