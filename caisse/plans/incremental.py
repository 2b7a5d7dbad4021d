"""Incremental maintenance of the stored tables.

* ``append_bronze`` - append-only bronze partitioned by event date; a message
  already stored (same partition and offset) is never stored again.
* ``upsert_clean`` - merge a batch into the clean table on (partition, offset),
  rewriting only the storage partitions the batch touches.
* ``refresh_monthly`` - recompute only the monthly groups that new sales touch.

Parquet has no MERGE, so merges rewrite whole storage partitions through
dynamic partition overwrite, staged in the shared checkpoint folder first
(Spark cannot overwrite a partition it is reading). On Delta the same merge is
one ``MERGE INTO``.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.eventtime import utc_date
from caisse.operators import metrics
from caisse.operators.clean import BRONZE_ROWS_SQL, CLEAN_SALES_COLUMNS_SQL, clean_sales
from caisse.operators.decode import to_bronze
from caisse.schemas import BRONZE_FIELDS, BRONZE_SCHEMA, CLEAN_FIELDS, CLEAN_SCHEMA, MONTHLY_SCHEMA, names
from caisse.session import scratch_dir, stored
from caisse.sources.sinks import remove_own_folder, require_layout, try_read_table, write_counted, write_table

# How the stored tables are partitioned, whether a run replaces or only extends them. A message's
# event date and broker date never change, so every copy of it belongs to the same partition.
BRONZE_LAYOUT = ("jour",)
CLEAN_LAYOUT = ("jour_message",)
MONTHLY_LAYOUT = ("mois",)
IDENTITY = ["partition", "offset"]


def broker_window(messages: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Envelope rows with broker time in [start, end)."""
    return messages.where((F.col("timestamp") >= F.lit(_utc(start))) & (F.col("timestamp") < F.lit(_utc(end))))


def append_bronze(spark: SparkSession, batch: DataFrame, path: str, fmt: str = "parquet",
                  at: dt.datetime | None = None) -> int:
    """Append a run's messages to the day-partitioned bronze table, skipping stored ones.

    Returns the number of rows appended. A message's event date never changes,
    so stored keys are compared only within the dates the batch holds: those
    dates (at most one per calendar day) are listed first and become a
    partition filter, so a run reads the stored keys of its own days instead
    of the whole history.
    """
    rows = to_bronze(batch, at or dt.datetime.now(dt.timezone.utc)).select(*names(BRONZE_FIELDS))
    return append_new(spark, rows, path, BRONZE_LAYOUT[0], fmt)


def append_new(spark: SparkSession, rows: DataFrame, path: str, day: str, fmt: str = "parquet") -> int:
    """Append the rows whose message is not yet stored to a table partitioned by ``day``."""
    rows = rows.dropDuplicates(IDENTITY)
    existing = try_read_table(spark, path, fmt)
    if existing is None:
        return write_counted(rows, path, fmt, mode="append", partition_by=(day,))
    require_layout(existing, path, (day,))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[day] for r in rows.select(day).distinct().collect()]
        in_days = F.col(day).isin([d for d in days if d is not None]) | (F.col(day).isNull() if None in days else F.lit(False))
        stored = existing.where(F.coalesce(in_days, F.lit(False))).select(day, *IDENTITY)
        cond = [rows[day].eqNullSafe(stored[day])] + [rows[c] == stored[c] for c in IDENTITY]
        return write_counted(rows.join(stored, cond, "left_anti"), path, fmt, mode="append", partition_by=(day,))
    finally:
        rows.unpersist()


def read_bronze_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The day-partitioned bronze table with its columns in stored order."""
    existing = try_read_table(spark, path, fmt)
    if existing is None:
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return existing.select(*names(BRONZE_FIELDS))


def with_message_day(clean: DataFrame) -> DataFrame:
    """Clean sales with the broker date that the stored table is partitioned by."""
    return clean.withColumn("jour_message", utc_date("kafka_timestamp"))


def upsert_clean(spark: SparkSession, batch: DataFrame, path: str, fmt: str = "parquet",
                 at: dt.datetime | None = None) -> None:
    """Merge a batch of messages, cleaned, into the clean table on (partition, offset).

    New keys are inserted and existing keys replaced by the incoming row. Only
    the broker days of incoming messages are rewritten; rerunning a batch
    changes nothing but its run times.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    # Decoded once, for the list of days, the comparison and the write.
    incoming = stored(with_message_day(clean_sales(to_bronze(batch, at), at).dropDuplicates(IDENTITY)), "clean-incoming")
    if fmt == "delta":
        _delta_merge(spark, incoming, path)
        return
    existing = try_read_table(spark, path, fmt)
    if existing is None or not existing.head(1):
        write_table(incoming, path, fmt, "overwrite", CLEAN_LAYOUT)
        return
    require_layout(existing, path, CLEAN_LAYOUT)
    # At most one day per calendar day: a partition filter on the stored table.
    days = [r["jour_message"] for r in incoming.select("jour_message").distinct().collect()]
    kept = existing.where(F.col("jour_message").isin(days)).join(incoming.select(*IDENTITY), IDENTITY, "left_anti")
    merged = kept.select(*incoming.columns).unionByName(incoming)
    _replace_partitions(spark, merged, path, fmt, CLEAN_LAYOUT, "clean-merge")


def _replace_partitions(spark: SparkSession, rows: DataFrame, path: str, fmt: str, layout: tuple[str, ...], name: str) -> None:
    """Overwrite the partitions that ``rows`` fill; they may have been read from the same table."""
    staging = scratch_dir(spark, name)
    write_table(rows, staging, fmt, "overwrite", layout)
    staged = try_read_table(spark, staging, fmt)
    if staged is not None:  # without rows there is no partition to replace
        # The rows of a partition lie together already.
        write_table(staged.select(*rows.columns), path, fmt, "overwrite", layout, {"partitionOverwriteMode": "dynamic"}, gather=False)
    remove_own_folder(spark, staging)


def _delta_merge(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    from delta.tables import DeltaTable

    if not DeltaTable.isDeltaTable(spark, path):
        write_table(incoming, path, "delta", "overwrite", CLEAN_LAYOUT)
        return
    (
        DeltaTable.forPath(spark, path).alias("t")
        .merge(incoming.alias("s"), "t.partition = s.partition AND t.offset = s.offset "
                                    "AND t.jour_message = s.jour_message")
        .whenMatchedUpdateAll()
        .whenNotMatchedInsertAll()
        .execute()
    )


def read_clean_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    existing = try_read_table(spark, path, fmt)
    if existing is None:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return existing.select(*names(CLEAN_FIELDS))


MONTHLY_KEYS = ["categorie", "pays", "mois"]


def refresh_monthly(spark: SparkSession, all_clean: DataFrame, new_clean: DataFrame, path: str,
                    fmt: str = "parquet", at: dt.datetime | None = None) -> None:
    """Recompute the monthly groups that ``new_clean`` touches from ``all_clean``; keep the others.

    The table is stored partitioned by month of year; only the months holding
    touched groups are rewritten, and untouched groups in them keep their
    stored values, processed_at included.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    touched = new_clean.select(*MONTHLY_KEYS).distinct()
    null_safe = [all_clean[k].eqNullSafe(touched[k]) for k in MONTHLY_KEYS]
    recomputed = metrics.monthly_sales(all_clean.join(touched, null_safe, "left_semi"), at)
    stored = try_read_table(spark, path, fmt)
    if stored is None:
        stored = spark.createDataFrame([], MONTHLY_SCHEMA)
    else:
        require_layout(stored, path, MONTHLY_LAYOUT)
    # Months of year touched (at most 12 and null): a partition filter on the stored table.
    months = [r["mois"] for r in touched.select("mois").distinct().collect()]
    known = [m for m in months if m is not None]
    in_months = F.col("mois").isin(known) if known else F.lit(False)
    if len(known) < len(months):
        in_months = in_months | F.col("mois").isNull()
    stored_in_months = stored.where(in_months)
    untouched = stored_in_months.join(
        touched, [stored_in_months[k].eqNullSafe(touched[k]) for k in MONTHLY_KEYS], "left_anti"
    )
    merged = untouched.select(*names_monthly()).unionByName(recomputed.select(*names_monthly()))
    _replace_partitions(spark, merged, path, fmt, MONTHLY_LAYOUT, "monthly-refresh")


def names_monthly() -> list[str]:
    return [f.name for f in MONTHLY_SCHEMA.fields]


def read_monthly_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    existing = try_read_table(spark, path, fmt)
    if existing is None:
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return existing.select(*names_monthly())


def _utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


# Reference SQL (DuckDB) for the stored tables after runs covering the whole topic,
# without run-time columns: one row per message identity.
APPENDED_BRONZE_SQL = f"SELECT DISTINCT * FROM ({BRONZE_ROWS_SQL})"
UPSERTED_CLEAN_SQL = f"SELECT DISTINCT * FROM ({CLEAN_SALES_COLUMNS_SQL})"


def revenue_since_stored(spark: SparkSession, path: str, day: dt.date, fmt: str = "parquet") -> DataFrame:
    """Revenue by product and country since ``day``, read from the day-partitioned bronze table.

    The date condition is on the partition column, so only the partitions of
    ``day`` and later are listed and read; the clean rules then apply as usual.
    """
    stored = read_bronze_table(spark, path, fmt).where(F.col("jour") >= F.lit(day))
    return metrics.revenue_since(clean_sales(stored), day)
