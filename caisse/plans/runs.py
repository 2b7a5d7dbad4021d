"""Runs of the batch jobs over a folder of input tables.

Each function runs a job end to end into a new folder under the session's
shared checkpoint folder and returns what the job published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators import metrics
from caisse.operators.clean import clean_sales, keep_rejected_raw, quarantine
from caisse.operators.decode import decode_messages, stamp_ingestion, to_bronze
from caisse.plans import cycle, incremental, jobs, upkeep
from caisse.session import scratch_dir
from caisse.sources import tables
from caisse.sources.sinks import publish_table, read_table, write_table


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the whole topic into a new bronze table and return it as stored."""
    root = scratch_dir(spark, "bronze-ingest")
    jobs.run_bronze(spark, tables.messages(spark, folder), root)
    return incremental.read_bronze_table(spark, jobs.table_location(root, jobs.BRONZE))


def bronze_readback_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze, read it back, and report rows written, rows read and whether they match."""
    root = scratch_dir(spark, "bronze-readback")
    return jobs.readback_frame(spark, jobs.run_bronze(spark, tables.messages(spark, folder), root))


def _bronze_and_silver(spark: SparkSession, folder: str, name: str) -> tuple[str, dict]:
    root = scratch_dir(spark, name)
    at = dt.datetime.now(dt.timezone.utc)
    jobs.run_bronze(spark, tables.messages(spark, folder), root, at=at)
    return root, jobs.run_silver(spark, root, at=at)


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run bronze then silver (four tables, quality report, verification); return the stored clean table."""
    _, silver = _bronze_and_silver(spark, folder, "silver-refresh")
    return silver["clean"]


def verify_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five tables, then report for each whether it reads back and its row count."""
    _, silver = _bronze_and_silver(spark, folder, "verify-tables")
    return silver["verification"]


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each layer of one run, and rows removed by cleaning."""
    return scheduled_run(spark, folder)


def scheduled_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full cycle (bronze, silver, verification) into a new folder; returns its layer counts."""
    root = scratch_dir(spark, "scheduled-run")
    return jobs.scheduled_run(spark, tables.messages(spark, folder), root)


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver tables, then write the six dashboard feeds as JSON records."""
    root, _ = _bronze_and_silver(spark, folder, "dashboard")
    return jobs.dashboard_export(spark, root, f"{root}/dashboard")


def broker_span(messages: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest broker time of the topic (one small aggregate)."""
    row = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    return _utc(row["lo"]), _utc(row["hi"])


def overlapping_windows(lo: dt.datetime, hi: dt.datetime, runs: int,
                        overlap: dt.timedelta = dt.timedelta(days=1)) -> list[tuple[dt.datetime, dt.datetime]]:
    """``runs`` consecutive [start, end) broker-time windows covering [lo, hi], each reaching back ``overlap``."""
    end_all = hi + dt.timedelta(microseconds=1)
    step = (end_all - lo) / runs
    bounds = [lo + step * i for i in range(runs)] + [end_all]
    return [(max(lo, bounds[i] - overlap) if i else lo, bounds[i + 1]) for i in range(runs)]


def bronze_append_by_day(spark: SparkSession, folder: str, runs: int = 6) -> DataFrame:
    """Successive overlapping runs (and one rerun) append to a day-partitioned bronze table."""
    messages = tables.messages(spark, folder)
    path = scratch_dir(spark, "bronze-by-day")
    lo, hi = broker_span(messages) if messages.head(1) else (None, None)
    if lo is None:
        return incremental.read_bronze_table(spark, path)
    windows = overlapping_windows(lo, hi, runs)
    for start, end in windows + windows[1:2]:
        incremental.append_bronze(spark, incremental.broker_window(messages, start, end), path)
    return incremental.read_bronze_table(spark, path)


def silver_upsert(spark: SparkSession, folder: str, runs: int = 6) -> DataFrame:
    """Successive overlapping batches (and one rerun) merged into the clean table on message identity."""
    messages = tables.messages(spark, folder)
    path = scratch_dir(spark, "clean-upsert")
    if messages.head(1):
        lo, hi = broker_span(messages)
        windows = overlapping_windows(lo, hi, runs)
        for start, end in windows + windows[1:2]:
            incremental.upsert_clean(spark, incremental.broker_window(messages, start, end), path)
    return incremental.read_clean_table(spark, path)


def monthly_incremental_refresh(spark: SparkSession, folder: str,
                                split: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Build the monthly table from sales before ``split``, then refresh only the groups later sales touch."""
    messages = tables.messages(spark, folder)
    at = dt.datetime.now(dt.timezone.utc)
    path = scratch_dir(spark, "monthly")
    clean_path = scratch_dir(spark, "monthly-clean")

    def arrive(rows: DataFrame) -> None:
        clean = incremental.with_message_day(clean_sales(to_bronze(rows, at), at))
        write_table(clean, clean_path, "parquet", "append", incremental.CLEAN_LAYOUT)

    arrive(messages.where(F.col("timestamp") < F.lit(split)))
    publish_table(metrics.monthly_sales(incremental.read_clean_table(spark, clean_path), at), path, partition_by=incremental.MONTHLY_LAYOUT)
    arrive(messages.where(F.col("timestamp") >= F.lit(split)))
    stored = incremental.read_clean_table(spark, clean_path)
    incremental.refresh_monthly(spark, stored, stored.where(F.col("kafka_timestamp") >= F.lit(split)), path)
    return incremental.read_monthly_table(spark, path)


def incremental_cycle(spark: SparkSession, folder: str, runs: int = 4, root: str | None = None) -> DataFrame:
    """Successive overlapping batches, one of them twice, taken into the five published tables; their rows and revenue.

    The tables go to ``root``, or to a new folder without one.
    """
    root = root or scratch_dir(spark, "published")
    messages = tables.messages(spark, folder)
    if messages.isEmpty():
        cycle.run_cycle(spark, messages, root)
        return cycle.table_totals(spark, root)
    windows = overlapping_windows(*broker_span(messages), runs)
    for start, end in windows + windows[1:2]:
        cycle.run_cycle(spark, incremental.broker_window(messages, start, end), root)
    return cycle.table_totals(spark, root)


def table_upkeep(spark: SparkSession, folder: str, first_live: dt.date = dt.date(2025, 1, 1), runs: int = 5) -> DataFrame:
    """Tables that several cycles filled, with sales before ``first_live`` archived and small files merged."""
    root = scratch_dir(spark, "upkeep")
    incremental_cycle(spark, folder, runs, root)
    return upkeep.tidy_tables(spark, root, first_live)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split decoded messages into the clean table and a quarantine table with reasons."""
    root = scratch_dir(spark, "quarantine")
    at = dt.datetime.now(dt.timezone.utc)
    messages = tables.messages(spark, folder)
    # Parse once for both outputs. The persisted rows live in Spark's own block
    # storage; a lost block is recomputed from the (deterministic) read.
    rows = keep_rejected_raw(_decoded_with_raw(messages, at)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(quarantine(rows), f"{root}/quarantine")
        write_table(clean_sales(rows.drop("raw_value"), at), f"{root}/ventes_clean")
    finally:
        rows.unpersist()
    return read_table(spark, f"{root}/quarantine")


def _decoded_with_raw(messages: DataFrame, at: dt.datetime) -> DataFrame:
    return stamp_ingestion(decode_messages(messages, keep_raw=True), at)


def _utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
