"""Removes passages of 50 bytes or more that an earlier document already holds.

Equal strings are found by bucket-pointer refinement, as in building a suffix array:

1. Every 50-byte window belongs to the bucket of its smallest 16-gram, which depends on nothing
   outside the window. Buckets that only one document uses need no more work.
2. The windows of the other buckets meet in the task of their bucket. There they are sorted into
   smaller and smaller buckets by the 16-grams at their later offsets. Each step reuses the buckets
   of the last, and leaves out those that are settled because one document alone uses them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.packed import PACKED, PART_BITS, add_up, map_array, pack, save_array, shared_folder
from caisse.llm.storage import stored
from caisse.llm.words import mix, text_blocks
from caisse.sources.tables import read_table

WINDOW, GRAM, LONGEST_RUN = 50, 16, 64


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))


def _runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one bucket: the bucket, the text, the first position and the number of windows."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none.astype(np.uint64), none, none, none
    eights = _eights(data)
    least = mix(eights[: len(data) - GRAM + 1] + mix(eights[GRAM - 8 :]))
    width, whole = 1, WINDOW - GRAM + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.searchsorted(offsets, np.arange(len(least)), "right") - 1
    fits = np.arange(len(least)) + WINDOW <= offsets[text + 1]
    at = np.flatnonzero(fits)
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(at) != 1) | (text[at[1:]] != text[at[:-1]]) | (least[at[1:]] != least[at[:-1]])
    start = np.flatnonzero(fresh)
    place = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
    start = np.flatnonzero(place % LONGEST_RUN == 0)
    return least[at[start]], text[at[start]], at[start], np.diff(np.append(start, len(at)))


def _different_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of texts, without those that equal one of a smaller id met in the same task."""
    met: dict[bytes, int] = {}
    for batch in batches:
        for row, data, offsets in text_blocks(batch):
            ids = batch["doc_id"].slice(row, len(offsets) - 1).to_numpy(zero_copy_only=False)
            good = np.ones(len(ids), bool)
            for k, i in enumerate(ids.tolist()):
                key = hashlib.blake2b(data[offsets[k] : offsets[k + 1]].tobytes(), digest_size=16).digest()
                good[k] = met.get(key, i) >= i
                met[key] = min(met.get(key, i), i)
            sizes = np.diff(offsets)
            yield ids[good], data[np.repeat(good, sizes)], np.concatenate([[0], np.cumsum(sizes[good])])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts use each bucket."""
    for _ids, data, offsets in _different_texts(batches):
        bucket, text, _start, _size = _runs(data, offsets)
        _, once = np.unique(bucket ^ mix(text.astype(np.uint64)), return_index=True)
        yield pack("bucket", *np.unique(bucket[once], return_counts=True))


def _store_shared(folder: str):
    """Store the buckets that several texts use."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            for part, keys, counts in zip(*(batch[c].to_pylist() for c in ("part", "keys", "counts"))):
                found.setdefault(part, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32)))
        for part in list(found):
            keys, counts = add_up(*map(np.concatenate, zip(*found.pop(part))))
            save_array(folder, "bucket", part, keys[counts > 1])
            yield pa.RecordBatch.from_arrays([pa.array([int((counts > 1).sum())])], ["buckets"])

    return run


def _is_shared(folder: str, bucket: np.ndarray) -> np.ndarray:
    shared, part = np.zeros(len(bucket), bool), bucket >> np.uint64(64 - PART_BITS)
    for p in np.unique(part).tolist():
        known, own = map_array(folder, "bucket", p), np.flatnonzero(part == p)
        if known is not None and len(known):
            shared[own] = known[np.minimum(np.searchsorted(known, bucket[own]), len(known) - 1)] == bucket[own]
    return shared


def _send_windows(folder: str, parts: int):
    """The bytes of the shared buckets' windows, packed by the part that their bucket belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in _different_texts(batches):
            bucket, text, start, size = _runs(data, offsets)
            keep = np.flatnonzero(_is_shared(folder, bucket))
            part = (mix(bucket[keep]) % np.uint64(parts)).astype(np.int64)
            keep = keep[np.argsort(part, kind="stable")]
            cuts = np.searchsorted(np.sort(part), np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(cuts)).tolist():
                own = keep[cuts[p] : cuts[p + 1]]
                length = size[own] + WINDOW - 1
                at = np.arange(length.sum()) + np.repeat(start[own] - (np.cumsum(length) - length), length)
                begin = start[own] - offsets[text[own]]
                rows.append((p, data[at].tobytes(), size[own].astype(np.uint8).tobytes(), ids[text[own]].astype(np.int64).tobytes(), begin.astype(np.int64).tobytes()))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "bytes", "sizes", "ids", "begins"])

    return run


def repeated_windows(data: np.ndarray, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the 50-byte windows starting ``at`` equal one of a smaller ``owner``; returns their places in ``at``.

    Windows start in the bucket of their first 16-gram. Buckets are refined by the 16-grams at later offsets, each
    step sorting by the bucket so far and the next gram. A bucket with a single owner is settled and sorted no more.
    """
    eights = _eights(data)
    grams = mix(eights[:-8] + mix(eights[8:]))
    open_, bucket = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for later in (0, 16, 32, WINDOW - GRAM):
        key = grams[at[open_] + later] ^ mix(bucket)
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        if not len(start):
            return open_
        size, owners = np.diff(np.append(start, len(key))), owner[open_]
        least = np.minimum.reduceat(owners, start)
        several = np.repeat(least < np.maximum.reduceat(owners, start), size)
        open_, least = open_[several], np.repeat(least, size)[several]
        bucket = np.repeat(np.arange(1, len(start) + 1, dtype=np.uint64), size)[several]
    return np.sort(open_[owner[open_] > least])


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a document with a smaller id also holds."""
    found: dict[int, list] = {}
    for batch in batches:
        for part, *columns in zip(*(batch[c].to_pylist() for c in ("part", "bytes", "sizes", "ids", "begins"))):
            found.setdefault(part, []).append([np.frombuffer(c, t) for c, t in zip(columns, (np.uint8, np.uint8, np.int64, np.int64))])
    for part in list(found):
        data, size, ids, begin = map(np.concatenate, zip(*found.pop(part)))
        size = size.astype(np.int64)
        length = size + WINDOW - 1
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        owner = np.repeat(ids, size)
        again = repeated_windows(data, place + np.repeat(np.cumsum(length) - length, size), owner)
        if not len(again):
            continue
        run = np.repeat(np.arange(len(size)), size)[again]
        fresh = np.flatnonzero(np.concatenate([[True], (np.diff(again) != 1) | (run[1:] != run[:-1])]))
        last = np.append(fresh[1:], len(again)) - 1
        at = np.repeat(begin, size) + place
        yield pa.RecordBatch.from_arrays([pa.array(owner[again[fresh]]), pa.array(at[again[fresh]]), pa.array(at[again[last]] + WINDOW)], ["doc_id", "begin", "finish"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's remaining bytes, and what was removed."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch):
            rows, out = batch.slice(row, len(offsets) - 1), []
            for k, (copy, spans) in enumerate(zip(rows["copy"].to_pylist(), rows["spans"].to_pylist())):
                text = data[offsets[k] : offsets[k + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if copy and len(text) >= WINDOW:
                    change[0] = 1
                elif spans:
                    np.add.at(change, [s["begin"] for s in spans], 1)
                    np.add.at(change, [s["finish"] for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                heads = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((len(text), int(gone.sum()), heads, text[~gone].tobytes()))
            sizes, removed, heads, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(sizes), pa.array(removed), pa.array(heads), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) for every row.

    A byte goes if any 50-byte string over it also starts in a document with a smaller ``doc_id``, as
    the texts came in. Null texts are empty. Rows without a ``doc_id`` stay whole and count for no
    other; repeated rows fare alike. ``parts`` bounds what one task compares at once.
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "repeats")
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null and octet_length(text) >= 50")
    counted = known.mapInArrow(_count_buckets, PACKED).repartition(1 << PART_BITS, "part")
    stored(counted.mapInArrow(_store_shared(folder), "buckets long"), "repeat-buckets")
    sent = known.mapInArrow(_send_windows(folder, parts), "part int, bytes binary, sizes binary, ids binary, begins binary")
    spans = stored(sent.repartition(parts, "part").mapInArrow(_compare_windows, "doc_id long, begin long, finish long"), "repeat-spans")
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "finish")).alias("spans"))
    hashed = known.select("doc_id", F.sha2("text", 256).alias("hash"))
    first = hashed.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = hashed.join(first, "hash").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")).distinct()
    marks = spans.join(copies, "doc_id", "full")
    return texts.join(marks, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what remains."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
