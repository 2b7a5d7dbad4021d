"""Counts by hash, packed for the shuffle and stored as sorted arrays that workers map into memory."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from caisse.session import local_path, scratch_dir

PART_BITS = 6
PACKED = "name string, part int, keys binary, counts binary"


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder below spark.checkpoint.dir, which must be mounted on all machines."""
    folder = local_path(scratch_dir(spark, name))
    if folder is None:
        raise ValueError("spark.checkpoint.dir must name a folder that is mounted on all machines")
    os.makedirs(folder)
    return folder


def pack(name: str, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys with their counts, cut into parts by their highest bits."""
    shift = keys.dtype.type(8 * keys.dtype.itemsize - PART_BITS)
    cuts = np.searchsorted(keys >> shift, np.arange((1 << PART_BITS) + 1))
    parts = [p for p in range(1 << PART_BITS) if cuts[p] < cuts[p + 1]]
    blobs = [[a[cuts[p] : cuts[p + 1]].tobytes() for p in parts] for a in (keys, counts.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.int32()), *(pa.array(b, pa.binary()) for b in blobs)],
                                      ["name", "part", "keys", "counts"])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts.astype(np.int64), first) if len(first) else counts.astype(np.int64)


def save_array(folder: str, name: str, part: int, array: np.ndarray) -> None:
    """Write a file in one step, so a repeated task leaves the same whole file."""
    path = os.path.join(folder, f"{name}-{part}.npy")
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        np.save(file, array)
    os.replace(own, path)


@lru_cache(maxsize=1024)
def map_array(folder: str, name: str, part: int) -> np.ndarray | None:
    path = os.path.join(folder, f"{name}-{part}.npy")
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None
