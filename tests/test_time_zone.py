"""Dates and hours do not depend on the session time zone."""

from caisse.operators import clean, master_data, metrics, timeseries, topic_checks
from caisse.plans import incremental, reports, topic_reports
from caisse.sources import tables
from caisse.testing import compare


def test_results_are_the_same_in_another_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cases = [
            (reports.hourly_sales, metrics.HOURLY_SALES_SQL),
            (reports.daily_sales, metrics.DAILY_SALES_SQL),
            (reports.weekday_sales, metrics.WEEKDAY_SALES_SQL),
            (reports.hourly_series, timeseries.HOURLY_SERIES_SQL),
            (reports.unit_price_history, master_data.UNIT_PRICE_HISTORY_SQL),
            (reports.quality_history, clean.QUALITY_HISTORY_SQL),
            (topic_reports.late_arrivals, topic_checks.LATE_ARRIVALS_SQL),
            (topic_reports.bronze_as_of, topic_checks.BRONZE_AS_OF_SQL),
        ]
        for query, sql in cases:
            assert compare(query(spark, sf001), sf001, sql) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_batch_merged_under_another_time_zone_changes_nothing(spark, sf001, scratch):
    messages, counts = tables.messages(spark, sf001).where("offset < 3000"), []
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            incremental.upsert_clean(spark, messages, f"{scratch}/clean")
            rows = incremental.with_message_day(tables.decoded(spark, sf001).where("offset < 3000"))
            incremental.append_new(spark, rows, f"{scratch}/once", "jour_message")
            counts.append((incremental.read_clean_table(spark, f"{scratch}/clean").count(), spark.read.parquet(f"{scratch}/once").count()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts[0][0] and len(set(counts)) == 1


def test_partitions_hold_one_file_each(spark, sf001, scratch):
    incremental.append_bronze(spark, tables.messages(spark, sf001).repartition(6), f"{scratch}/bronze")
    files = [r[0] for r in spark.read.parquet(f"{scratch}/bronze").select("_metadata.file_path").distinct().collect()]
    assert len(files) > 100 and len(files) == len({file.rsplit("/", 1)[0] for file in files})
