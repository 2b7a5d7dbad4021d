"""Batch jobs: empty input, reruns and incremental maintenance."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from caisse.operators import metrics
from caisse.operators.clean import clean_sales
from caisse.operators.decode import to_bronze
from caisse.plans import incremental, jobs, runs
from caisse.schemas import BRONZE_SCHEMA, CLEAN_SCHEMA, HOURLY_SCHEMA, MONTHLY_SCHEMA, PRODUCT_SUMMARY_SCHEMA
from caisse.sources import tables
from caisse.sources.sinks import write_table
from helpers import envelope

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_empty_topic_writes_empty_typed_tables(spark, scratch):
    root = os.path.join(scratch, "empty")
    result = jobs.run_bronze(spark, envelope(spark, []), root, at=AT)
    assert result == {"rows_written": 0, "rows_read": 0, "matches": True}
    jobs.run_silver(spark, root, at=AT)
    stored_clean = [*CLEAN_SCHEMA, StructField("jour_message", DateType())]  # the column it is partitioned by
    expected = {jobs.BRONZE: BRONZE_SCHEMA, jobs.CLEAN: stored_clean, jobs.MONTHLY: MONTHLY_SCHEMA,
                jobs.PRODUCTS: PRODUCT_SUMMARY_SCHEMA, jobs.HOURLY: HOURLY_SCHEMA}
    for name, schema in expected.items():
        df = spark.read.parquet(jobs.table_location(root, name))
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schema]


def test_scheduled_run_is_repeatable(spark, sf001, scratch):
    first = {r.metric: r.row_count for r in runs.scheduled_run(spark, sf001).collect()}
    second = {r.metric: r.row_count for r in runs.scheduled_run(spark, sf001).collect()}
    assert first == second
    assert first["removed"] == first["bronze"] - first["silver"]


def test_append_by_day_reruns_add_nothing(spark, sf001, scratch):
    path = os.path.join(scratch, "bronze_by_day")
    messages = tables.messages(spark, sf001)
    lo, hi = runs.broker_span(messages)
    windows = runs.overlapping_windows(lo, hi, 3)
    for start, end in windows:
        incremental.append_bronze(spark, incremental.broker_window(messages, start, end), path, at=AT)
    stored = incremental.read_bronze_table(spark, path)
    n = stored.count()
    added = incremental.append_bronze(spark, incremental.broker_window(messages, *windows[1]), path, at=AT)
    assert added == 0 and incremental.read_bronze_table(spark, path).count() == n
    assert n == messages.select("partition", "offset").distinct().count()
    assert os.path.isdir(os.path.join(path, "jour=__HIVE_DEFAULT_PARTITION__"))


def test_upsert_is_idempotent_and_complete(spark, sf001, scratch):
    path = os.path.join(scratch, "clean_upsert")
    messages = tables.messages(spark, sf001)
    lo, hi = runs.broker_span(messages)
    windows = runs.overlapping_windows(lo, hi, 3)
    for start, end in windows + windows[:1]:
        incremental.upsert_clean(spark, incremental.broker_window(messages, start, end), path, at=AT)
    stored = incremental.read_clean_table(spark, path).drop("date_ingestion", "processed_at")
    expected = clean_sales(to_bronze(messages, AT), AT).drop("date_ingestion", "processed_at").distinct()
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0


def test_incremental_monthly_refresh_equals_full_rebuild(spark, sf001):
    refreshed = runs.monthly_incremental_refresh(spark, sf001).drop("processed_at")
    full = metrics.monthly_sales(tables.clean(spark, sf001, AT)).drop("processed_at")
    assert refreshed.count() == full.count()
    assert refreshed.exceptAll(full).count() == 0


def test_incremental_writers_extend_published_tables(spark, sf001, scratch):
    """Published tables stay readable in full when runs append to them, merge into them and refresh them."""
    messages = tables.messages(spark, sf001)
    lo, hi = runs.broker_span(messages)
    middle = lo + (hi - lo) / 2
    old, new = messages.where(F.col("timestamp") < F.lit(middle)), messages.where(F.col("timestamp") >= F.lit(middle))
    jobs.run_bronze(spark, old, scratch, at=AT)
    jobs.run_silver(spark, scratch, at=AT)
    bronze, clean, monthly = (jobs.table_location(scratch, n) for n in (jobs.BRONZE, jobs.CLEAN, jobs.MONTHLY))
    added = incremental.append_bronze(spark, new, bronze, at=AT)
    assert incremental.read_bronze_table(spark, bronze).count() == old.count() + added
    files = set(os.listdir(clean))
    later = AT + dt.timedelta(days=1)
    incremental.upsert_clean(spark, new, clean, at=later)
    stored = incremental.read_clean_table(spark, clean)
    identity = ["partition", "offset"]
    assert stored.select(*identity).distinct().count() == clean_sales(to_bronze(messages, AT), AT).select(*identity).distinct().count()
    assert files <= set(os.listdir(clean))
    fresh = stored.where(F.col("processed_at") == F.lit(later))
    incremental.refresh_monthly(spark, stored, fresh, monthly, at=later)
    refreshed = incremental.read_monthly_table(spark, monthly)
    expected = metrics.monthly_sales(stored, later)
    assert refreshed.drop("processed_at").exceptAll(expected.drop("processed_at")).count() == 0
    assert refreshed.count() == expected.count()
    touched = fresh.select("categorie", "pays", "mois").distinct().count()
    assert refreshed.where(F.col("processed_at") == F.lit(later)).count() == touched


def test_a_table_of_another_layout_is_refused(spark, sf001, scratch):
    path = os.path.join(scratch, "flat")
    messages = tables.messages(spark, sf001)
    to_bronze(messages, AT).limit(5).write.parquet(path)
    with pytest.raises(ValueError, match="publish it anew"):
        incremental.append_bronze(spark, messages, path)


def test_verify_tables_reports_a_missing_table_without_stopping(spark, scratch):
    paths = {"present": os.path.join(scratch, "present"), "missing": os.path.join(scratch, "missing")}
    spark.range(3).write.parquet(paths["present"])
    rows = {r.table_name: (r.readable, r.row_count) for r in jobs.verify_tables(spark, paths).collect()}
    assert rows == {"present": (True, 3), "missing": (False, None)}


def test_revenue_since_prunes_day_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "bronze_days")
    incremental.append_bronze(spark, tables.messages(spark, sf001), path, at=AT)
    day = dt.date(2025, 12, 1)
    df = incremental.revenue_since_stored(spark, path, day)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(jour" in plan and "jour#" in plan
    from caisse.operators.metrics import revenue_since

    stored_once = to_bronze(tables.messages(spark, sf001), AT).dropDuplicates(["partition", "offset"])
    expected = revenue_since(clean_sales(stored_once, AT), day)
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_rows_of_a_partitioned_table_are_copied_as_they_lie(spark, scratch):
    rows = spark.range(100).selectExpr("id", "id % 3 as part")
    write_table(rows, f"{scratch}/a", partition_by=("part",))
    copied = spark.read.parquet(f"{scratch}/a")
    write_table(copied, f"{scratch}/b", partition_by=("part",), gather=False)
    assert sorted(spark.read.parquet(f"{scratch}/b").collect()) == sorted(copied.collect())
