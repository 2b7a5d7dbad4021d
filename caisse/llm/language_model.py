"""An interpolated Kneser-Ney bigram model with modified discounts, for scoring texts.

Spark counts words and word pairs. Each task sends its counts as packed arrays, so that a pair
costs some nine bytes to shuffle, and each receiving task stores one sorted array of hashes with
their counts. Workers map these files into memory, so a model may be larger than a worker.
The pairs' words are told apart by 32-bit hashes; the counts of single words use 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.packed import PACKED, PART_BITS, add_up, map_array, pack, save_array, shared_folder
from caisse.llm.storage import stored
from caisse.llm.words import Block, text_blocks
from caisse.sources.tables import read_table

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
BATCH_BYTES = 1 << 22
#: Pair counts take one byte; those from this one on stand in full in a second, far shorter array.
LARGE = 255


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word hashes and an end, the word before each, and where each text begins."""
    block = Block(data, offsets)
    tokens = np.insert(block.word_hashes(), block.first[1:], END)
    first = block.first + np.arange(len(block) + 1)
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[first[:-1]] = START
    return tokens, before, first


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _row, data, offsets in text_blocks(batch, size=BATCH_BYTES):
            tokens, before, _first = _tokens(data, offsets)
            yield pack("word", *np.unique(tokens, return_counts=True))
            yield pack("pair", *np.unique(_pairs(before, tokens), return_counts=True))


def _store_counts(folder: str, kinds: dict[str, type]):
    """Add up each part's counts and store them; hand on what other tables need, and counts of counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list] = {}
        for batch in batches:
            for name, part, keys, counts in zip(*(batch[c].to_pylist() for c in ("name", "part", "keys", "counts"))):
                found.setdefault((name, part), []).append((np.frombuffer(keys, kinds[name]), np.frombuffer(counts, np.uint32)))
        for name, part in list(found):
            keys, counts = add_up(*map(np.concatenate, zip(*found.pop((name, part)))))
            save_array(folder, f"{name}-keys", part, keys)
            save_array(folder, f"{name}-counts", part, np.minimum(counts, LARGE).astype(np.uint8) if name == "pair" else counts.astype(np.uint64))
            classes = np.array([len(counts), counts.sum(), *(np.count_nonzero(counts == k) for k in range(1, 5))], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([f"{name}-sizes"]), pa.array([-1], pa.int32()), pa.array([classes.tobytes()], pa.binary()), pa.array([b""], pa.binary())],
                                             ["name", "part", "keys", "counts"])
            if name == "pair":
                save_array(folder, "large-keys", part, keys[counts >= LARGE])
                save_array(folder, "large-counts", part, counts[counts >= LARGE].astype(np.uint64))
                left = (keys >> np.uint64(32)).astype(np.uint32)
                first = np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]]))
                save_array(folder, "context-keys", part, left[first])
                save_array(folder, "context-counts", part, np.stack([np.add.reduceat(x, first) for x in (counts, counts == 1, counts == 2, counts > 2)], 1).astype(np.uint64))
                yield pack("after", *np.unique((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), return_counts=True))

    return run


def _discounts(classes: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2, and 3 or more, given how many counts of 1 to 4 there are."""
    n1, n2, n3, n4 = np.maximum(classes[2:], 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.1, 0.2, 0.3], [0.95, 1.9, 2.9])])


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts are stored, and the figures that all scores need."""

    folder: str
    words: int
    tokens: int
    pair_discounts: np.ndarray
    after_discounts: np.ndarray
    after_total: int
    after_classes: np.ndarray

    def look_up(self, name: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The stored counts of each key, 0 where there are none."""
        found = np.zeros((len(keys), width))
        order = np.argsort(keys)
        wanted = keys[order]
        cuts = np.searchsorted(wanted >> wanted.dtype.type(8 * wanted.dtype.itemsize - PART_BITS), np.arange((1 << PART_BITS) + 1))
        for part in range(1 << PART_BITS):
            known = map_array(self.folder, f"{name}-keys", part)
            own = wanted[cuts[part] : cuts[part + 1]]
            if known is None or not len(own):
                continue
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hit = known[at] == own
            counts = map_array(self.folder, f"{name}-counts", part)[at[hit]]
            if name == "pair" and (large := counts == LARGE).any():
                place = np.searchsorted(map_array(self.folder, "large-keys", part), own[hit][large])
                counts = counts.astype(np.uint64)
                counts[large] = map_array(self.folder, "large-counts", part)[place]
            found[order[cuts[part] : cuts[part + 1]][hit]] = counts.reshape(-1, width)
        return found if width > 1 else found[:, 0]

    def log_probability(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it."""
        after = self.look_up("after", (tokens >> np.uint64(32)).astype(np.uint32))
        taken = self.after_discounts[np.minimum(after, 3).astype(int)]
        total = max(self.after_total, 1)
        spare = (self.after_discounts[1:] @ self.after_classes) / total if self.after_total else 1.0
        lower = (after - taken) / total + spare / (self.words + 1)
        context = self.look_up("context", (before >> np.uint64(32)).astype(np.uint32), 4)
        pair = self.look_up("pair", _pairs(before, tokens))
        seen = np.maximum(context[:, 0], 1)
        held = np.where(context[:, 0] > 0, context[:, 1:] @ self.pair_discounts[1:] / seen, 1.0)
        return np.log10(np.maximum(pair - self.pair_discounts[np.minimum(pair, 3).astype(int)], 0) / seen + held * lower)


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count all texts of ``docs`` (null: empty) and store the model in the cluster's shared folder."""
    folder = shared_folder(docs.sparkSession, "language-model")
    kinds = {"word": np.uint64, "pair": np.uint64, "after": np.uint32}
    sizes = {name: np.zeros(6, np.int64) for name in kinds}
    packed = docs.select(F.col(text).alias("text")).mapInArrow(_count_texts, PACKED)
    while packed is not None:
        counted = stored(packed.repartition(1 << PART_BITS, "name", "part").mapInArrow(_store_counts(folder, kinds), PACKED), "language-model-counts")
        for row in counted.where("part = -1").select("name", "keys").collect():
            sizes[row["name"].removesuffix("-sizes")] += np.frombuffer(row["keys"], np.int64)
        packed = counted.where("part >= 0") if not sizes["after"].any() and sizes["pair"].any() else None
    after = sizes["after"]
    classes = np.array([after[2], after[3], after[0] - after[2] - after[3]])
    return LanguageModel(folder, int(sizes["word"][0]), int(sizes["word"][1]), _discounts(sizes["pair"]), _discounts(after), int(after[1]), classes)


def score_texts(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, ``n_tokens``, ``n_known``, and two log10 probabilities of each whole text.

    ``base_score`` comes from single words with 0.1 added to each count, ``score`` from the model.
    Tokens are the lower-cased words and one end, which is all that a null or empty text has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch, "_text", BATCH_BYTES):
                tokens, before, first = _tokens(data, offsets)
                count = model.look_up("word", tokens)
                base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                sums = [np.add.reduceat(x, first[:-1]) for x in ((count > 0).astype(np.int64), base, model.log_probability(before, tokens))]
                rows = batch.slice(row, len(first) - 1)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in keep), pa.array(np.diff(first)), *map(pa.array, sums)],
                                                 [*keep, "n_tokens", "n_known", "base_score", "score"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, f"{fields}, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: str = "doc_id", folds: int = 10) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is, under a model trained on nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return score_texts(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
