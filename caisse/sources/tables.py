"""The input tables of a deployment, found by name in one folder.

A folder holds ``sale_messages`` (the topic's envelope rows), ``products``,
``customers`` and ``consumer_commits``, each as ``<folder>/<name>.<fmt>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from caisse.operators.clean import clean_sales
from caisse.operators.decode import decode_messages, to_bronze
from caisse.sources.topic import read_messages

TOPIC = "sale_messages"
PRODUCTS = "products"
CUSTOMERS = "customers"
COMMITS = "consumer_commits"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(table_path(folder, name, fmt))


def messages(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Envelope rows of the whole topic, in the splits that the stored files offer."""
    return read_messages(spark, table_path(folder, TOPIC, fmt), fmt)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return decode_messages(messages(spark, folder))


def bronze(spark: SparkSession, folder: str, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Bronze rows computed from the topic (not read from a stored bronze table)."""
    return to_bronze(messages(spark, folder), ingested_at)


def clean(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Clean sales computed from the topic, with one run time for ingestion and processing."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return clean_sales(bronze(spark, folder, at), at)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CUSTOMERS)


def consumer_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMMITS)
