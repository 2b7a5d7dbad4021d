"""Serialising sales back into JSON payloads and results into JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.schemas import PAYLOAD_COLUMNS


def encode_sales(clean: DataFrame) -> DataFrame:
    """One JSON object text per sale with the eleven payload fields (null fields omitted)."""
    return clean.select("partition", "offset", F.to_json(F.struct(*PAYLOAD_COLUMNS)).alias("value"))


def encode_messages(sales: DataFrame, topic: str | None = None) -> DataFrame:
    """Sales as topic messages: a UTF-8 JSON payload as ``value`` bytes (and the topic when given).

    The result can be written with ``df.write.format("kafka")`` or to files.
    """
    out = sales.select(F.to_json(F.struct(*PAYLOAD_COLUMNS)).cast("binary").alias("value"))
    return out.withColumn("topic", F.lit(topic)) if topic else out


def to_json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, null fields written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
