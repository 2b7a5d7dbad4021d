"""Reports on the topic and on layer quality, over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import quality, topic_checks
from caisse.operators.clean import clean_sales
from caisse.operators.decode import decode_messages
from caisse.sources import tables
from caisse.sources.topic import EARLIEST, LATEST, read_offset_range as offset_range

INGEST_GROUP = "bronze-loader"


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return topic_checks.offset_gaps(tables.messages(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return topic_checks.consumer_lag(tables.consumer_commits(spark, folder), tables.messages(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return topic_checks.redelivered_messages(tables.messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return topic_checks.late_arrivals(tables.decoded(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return topic_checks.schema_drift(tables.messages(spark, folder))


def read_offset_range(spark: SparkSession, folder: str, skip: int = 1000) -> DataFrame:
    """Every partition from its smallest offset plus ``skip`` to the latest, decoded."""
    return decode_messages(offset_range(tables.messages(spark, folder), (EARLIEST, skip), LATEST))


def resume_from_commits(spark: SparkSession, folder: str, group_id: str = INGEST_GROUP) -> DataFrame:
    unread = topic_checks.unread_messages(tables.messages(spark, folder), tables.consumer_commits(spark, folder), group_id)
    return decode_messages(unread)


def bronze_as_of(spark: SparkSession, folder: str,
                 at: dt.datetime = dt.datetime(2025, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc),
                 group_id: str = INGEST_GROUP) -> DataFrame:
    rows = topic_checks.committed_as_of(tables.messages(spark, folder), tables.consumer_commits(spark, folder),
                                        group_id, at)
    return decode_messages(rows)


def _layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Bronze rows and clean sales, as the silver job sees them. Reports scan each at most twice."""
    bronze = tables.bronze(spark, folder, dt.datetime.now(dt.timezone.utc))
    return {"bronze": bronze, "silver": clean_sales(bronze)}


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_summary(_layers(spark, folder))


def _profile(layers: dict[str, DataFrame]) -> DataFrame:
    return quality.profiles(layers)


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_report_from(_profile(_layers(spark, folder)))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.numeric_profile_from(_profile(_layers(spark, folder)))


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return quality.outlier_report_from(_profile(layers), layers)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_layers(spark, folder))
