"""Writing tables.

Parquet is the tested format; any format Spark writes can be named (Delta
when its package is on the classpath). Parquet overwrites are not atomic and
keep no history: readers during a write may see a partial table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None, gather: bool = True) -> None:
    """Write a DataFrame as a table; an empty DataFrame still writes its schema.

    ``gather=False`` is for rows that were read from a table with the same partitions.
    """
    _save(_gathered(df, partition_by) if gather else df, path, fmt, mode, partition_by, options)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                  partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> int:
    """Write and return the number of rows written, counted by the write itself."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    rows = _gathered(df, partition_by).observe(obs, F.count(F.lit(1)).alias("rows"))
    _save(rows, path, fmt, mode, partition_by, options)
    return int(obs.get.get("rows", 0) or 0)


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition brought together, or each task would write a file for every partition it meets.

    Large partitions are split over several tasks and files.
    """
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


def _save(df: DataFrame, path: str, fmt: str, mode: str, partition_by: Sequence[str], options: Mapping[str, str] | None) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta" and mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def try_read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when it is missing or holds no data files yet.

    A partitioned write of an empty DataFrame leaves a folder with no data
    files, from which no schema can be read; such a table is treated as absent.
    """
    if not path_exists(spark, path):
        return None
    try:
        return read_table(spark, path, fmt)
    except Exception as error:  # only the "no data files" case is absorbed
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging data)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def publish_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> int:
    """Replace a table and its schema; returns the rows written.

    An empty table is written without partitions, as only data files carry a schema.
    """
    rows = write_counted(df, path, fmt, partition_by=partition_by)
    if not rows and partition_by:
        write_table(df, path, fmt)
    return rows


def require_layout(stored: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Refuse to add to a table of files that new partitions would hide from readers."""
    some = stored.select("_metadata.file_path").first()
    if some is None:
        return
    found = {part.split("=")[0] for part in takewhile(lambda part: "=" in part, some["file_path"].split("/")[-2::-1])}
    if found != set(partition_by):
        raise ValueError(f"{path} is stored by {sorted(found) or 'no partitions'}, not by {list(partition_by)}; publish it anew first")


def run_concurrently(actions: Mapping[str, object], concurrent_jobs: int = 4) -> dict:
    """Run independent Spark actions from a few driver threads; re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: f.result() for name, f in futures.items()}
