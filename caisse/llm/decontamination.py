"""Finds benchmark items inside training documents.

Items are far shorter than documents, so whole-document sketches would hide them. Items are
partitioned by size instead, and each keeps its smallest shingle hashes, as many as its size class
needs: a text that contains the required share of an item then holds at least one of them.
Every item found this way is verified by counting all its shingles in the document.
Items with fewer words than a shingle are looked up as a whole, in windows of their own length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from caisse.llm.words import Block, map_texts, member, sorted_sets
from caisse.sources.tables import read_table


@dataclass
class ItemIndex:
    """The shingle sets of some benchmark items, and the sketch hashes that lead to them."""

    ids: list
    hashes: np.ndarray
    first: np.ndarray
    width: int
    containment: float
    short_widths: list[int]

    def __post_init__(self):
        sizes = np.diff(self.first)
        # One sketch length serves all items of up to the next power of two shingles.
        classes = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        lengths = np.minimum(classes - np.ceil(self.containment * classes - 1e-9).astype(np.int64) + 1, sizes)
        place = np.arange(self.first[-1]) - np.repeat(self.first[:-1], sizes)
        chosen = place < np.repeat(lengths, sizes)
        order = np.argsort(self.hashes[chosen], kind="stable")
        self.sketch = self.hashes[chosen][order]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[chosen][order]

    def search(self, block: Block) -> Iterator[tuple[int, int, float]]:
        """Each text's number, an item's number and the share of the item that the text contains."""
        found = {}
        for width in [self.width, *self.short_widths]:
            found.update({(text, item): share for text, item, share in self._contained(*block.shingles(width))})
        for (text, item), share in found.items():
            yield text, item, share

    def _contained(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        hits = np.flatnonzero(member(hashes, self.sketch))
        if not len(hits):
            return
        low = np.searchsorted(self.sketch, hashes[hits])
        counts = np.searchsorted(self.sketch, hashes[hits], "right") - low
        text = np.repeat(np.searchsorted(first, hits, "right") - 1, counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        pairs = np.unique(text * len(self.ids) + self.owner[at])
        for one, items in _runs(pairs // len(self.ids), pairs % len(self.ids)):
            own = np.sort(hashes[first[one] : first[one + 1]])
            for item in items:
                wanted = self.hashes[self.first[item] : self.first[item + 1]]
                share = member(wanted, own).mean()
                if share >= self.containment - 1e-9:
                    yield one, int(item), float(share)


def _runs(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(keys[a]), values[a:b]


def item_indexes(benchmark: DataFrame, width: int = 5, containment: float = 0.8, block_items: int = 20_000, shortest: int = 3) -> Iterator[ItemIndex]:
    """Indexes over ``benchmark`` (``item_id``, ``text``), each of at most ``block_items`` items.

    Only one block is in memory at a time, so a benchmark of any size can be searched, with one
    pass over the documents for each block. Items without words are never found, and items under
    ``shortest`` words only where they are the whole text: a word or two stand in many clean texts.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = math.ceil(1.2 * items.count() / block_items) or 1
    for part in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == part).orderBy("item_id").collect()
        texts = [r["text"].encode() for r in rows]
        data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
        if len(data):
            block = Block(data, offsets)
            short = sorted({n for n in np.diff(block.first).tolist() if shortest <= n < width})
            yield ItemIndex([r["item_id"] for r in rows], *sorted_sets(*block.shingles(width)), width, containment, short)


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep: str = "doc_id", width: int = 5, containment: float = 0.8) -> DataFrame:
    """(``keep``, ``item_id``, ``containment``) for each benchmark item that a text contains.

    Shingles of ``width`` lower-cased words are compared. Null and empty texts contain nothing.
    """
    kinds = docs.schema[keep].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{keep}` {kinds[0]}, item_id {kinds[1]}, containment double"
    found = None
    for index in item_indexes(benchmark, width, containment):
        leaks = map_texts(docs.select(F.col(keep).alias("_kept"), "text"), _reporter(index, keep, to_arrow_type(benchmark.schema["item_id"].dataType)), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def _reporter(index: ItemIndex, keep: str, kind: pa.DataType):
    def report(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch | None:
        found = list(index.search(Block(data, offsets)))
        if not found:
            return None
        text, item, share = zip(*found)
        kept = rows["_kept"].take(pa.array(text))
        return pa.RecordBatch.from_arrays([kept, pa.array([index.ids[i] for i in item], kind), pa.array(share)], [keep, "item_id", "containment"])

    return report


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    for index in item_indexes(benchmark, width, containment):
        docs = map_texts(docs, _cleaner(index), docs.schema)
    return docs


def _cleaner(index: ItemIndex):
    def clean(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        good = np.ones(len(rows), bool)
        good[[text for text, _, _ in index.search(Block(data, offsets))]] = False
        return rows.filter(pa.array(good))

    return clean


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain at least four fifths of which benchmark item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
