"""Keeps the published tables small and quick to read as they grow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import exact_sum
from caisse.plans.cycle import (
    BRONZE,
    CLEAN,
    CUSTOMERS,
    HOURLY,
    MONTHLY,
    OLD_BRONZE,
    OLD_CLEAN,
    PRODUCT_SUMS,
    PRODUCTS,
    REVENUE,
    open_tables,
)
from caisse.sources.versions import TableSet

FILE_BYTES = 1 << 28


def tidy_tables(spark: SparkSession, root: str, first_live: dt.date) -> DataFrame:
    """Move sales written before ``first_live`` to the archive and merge small files; returns ``table_sizes``.

    Sales without a date stay. All tables are written anew in few files, compared with what they hold now,
    and published at once, so a reader of table and archive never misses a row or sees one twice.
    """
    tables = open_tables(spark, root)
    new: dict[str, list[str]] = {}
    for live, old, day in ((BRONZE, OLD_BRONZE, F.col("jour")), (CLEAN, OLD_CLEAN, written_date("timestamp"))):
        is_old = F.coalesce(day < F.lit(first_live), F.lit(False))
        stored, moving = tables.read(live).agg(F.count("*"), F.count_if(is_old)).first()
        if len(tables.versions.get(live, [])) < 2 and not moving:
            continue  # as an earlier run left it
        archived = tables.read(old).count()
        bytes_ = _stored_bytes(tables, live)
        moving_bytes = bytes_ * moving // max(stored, 1)
        kept, rows = _merge(tables, live, tables.read(live).where(~is_old), bytes_ - moving_bytes, (stored - moving) / max(stored, 1))
        moved, old_rows = _merge(tables, old, tables.read(old).unionByName(tables.read(live).where(is_old)),
                                 _stored_bytes(tables, old) + moving_bytes, (archived + moving) / max(archived + stored, 1))
        if rows + old_rows != stored + archived:
            raise RuntimeError(f"{live}: {stored + archived} rows before and {rows + old_rows} after; nothing was published")
        new |= {live: [kept], old: [moved]}
    for name in (MONTHLY, PRODUCTS, HOURLY, CUSTOMERS, PRODUCT_SUMS):
        if _data_files(tables, name) > 1 + _stored_bytes(tables, name) // FILE_BYTES:
            version, rows = _merge(tables, name, tables.read(name), _stored_bytes(tables, name))
            if rows != tables.read(name).count():
                raise RuntimeError(f"{name}: rows were lost; nothing was published")
            new[name] = [version]
    if new:
        tables.publish(new)
    return table_sizes(spark, root)


def _merge(tables: TableSet, name: str, rows: DataFrame, bytes_: int, share: float = 1.0) -> tuple[str, int]:
    """Store rows that take about ``bytes_`` in few files; ``share`` is how many of the rows read for it they are.

    Stored files are sorted, so most of a table is copied file after file, without a shuffle or sort. A small share
    could lie in a few files next to each other, and so in one task: those rows are dealt anew.
    """
    files = 1 + bytes_ // FILE_BYTES
    return tables.write(name, rows, files=files, in_place=True) if share >= 0.5 else tables.write(name, rows, "offset", files)


def _stored_bytes(tables: TableSet, name: str) -> int:
    return sum(_summary(tables, folder).getLength() for folder in tables.folders(name))


def _data_files(tables: TableSet, name: str) -> int:
    """Files that hold rows: the marker of a finished write doesn't count."""
    return sum(_summary(tables, folder).getFileCount() - 1 for folder in tables.folders(name))


def _summary(tables: TableSet, folder: str):
    path = tables.spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(tables.spark._jsc.hadoopConfiguration()).getContentSummary(path)


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, revenue and data files of each published table (``live``) and of the two archives."""
    tables = open_tables(spark, root)
    places = [(BRONZE, BRONZE, "live"), (BRONZE, OLD_BRONZE, "archive"), (CLEAN, CLEAN, "live"), (CLEAN, OLD_CLEAN, "archive"),
              *((name, name, "live") for name in (MONTHLY, PRODUCTS, HOURLY))]
    rows = []
    for name, stored, place in places:
        revenue = F.coalesce(exact_sum(REVENUE[stored]), F.lit(0.0)) if stored in REVENUE else F.lit(None).cast("double")
        rows.append((name, place, *tables.read(stored).agg(F.count("*"), revenue).first(), _data_files(tables, stored)))
    return spark.createDataFrame(rows, "table_name string, place string, row_count long, revenue double, file_count long")
