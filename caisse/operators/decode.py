"""Decoding sale messages into typed rows (the bronze layer).

The payload is parsed by Spark's JSON reader with the fixed payload schema in
permissive mode: a field whose value does not fit its type (a quoted number, an
integer beyond 32 bits) is null while the other fields survive, and a broken
or non-object payload gives all eleven fields null with the row kept. Only the
fields a query uses are parsed: Catalyst prunes the JSON schema to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.functions.eventtime import written_date
from caisse.functions.money import is_finite
from caisse.schemas import PAYLOAD_SCHEMA

_STRICT = {"allowSingleQuotes": "false"}
# The JSON reader also turns the texts "NaN" and "Infinity" into numbers; only the bare literal NaN is one.
_BARE_NAN = r'"montant"\s*:\s*NaN\b'



def decode_messages(envelope: DataFrame, keep_raw: bool = False,
                    extra_fields: list[tuple[str, T.DataType]] = ()) -> DataFrame:
    """Envelope rows -> the eleven payload fields plus broker time, partition and offset.

    One output row per input row, repeats kept; ``keep_raw`` also keeps the
    payload bytes as ``raw_value``.

    The struct is expanded by a generator (``inline`` over a one-element
    array) rather than by a projection. Catalyst substitutes projected
    expressions into filters it pushes down, so a filter on decoded fields
    would re-parse the JSON once per field reference, below any repartition;
    a filter on generated columns stays above the generator, and each payload
    is parsed exactly once.
    """
    schema = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(n, t, True) for n, t in extra_fields])
    rows = envelope.select(
        F.inline_outer(F.array(F.from_json(F.col("value").cast("string"), schema, _STRICT))),
        F.col("timestamp").cast("timestamp").alias("kafka_timestamp"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("value").alias("raw_value"),
    )
    rows = rows.withColumn("montant", F.when(is_finite("montant") | F.col("raw_value").cast("string").rlike(_BARE_NAN), F.col("montant")))
    return rows if keep_raw else rows.drop("raw_value")


def stamp_ingestion(decoded: DataFrame, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``date_ingestion`` (the run's start time) and ``jour`` (the written event date)."""
    return decoded.withColumns(
        {"date_ingestion": run_time(ingested_at), "jour": written_date("timestamp")}
    )


def to_bronze(envelope: DataFrame, ingested_at: dt.datetime | Column | None = None) -> DataFrame:
    """Envelope rows -> bronze rows: decode, then stamp ingestion time and event date."""
    return stamp_ingestion(decode_messages(envelope), ingested_at)


def run_time(at: dt.datetime | Column | None) -> Column:
    """A timestamp column holding one value for the whole run."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    if isinstance(at, Column):
        return at.cast("timestamp")
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def _sql_int(key: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"AND TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string(j, '$.{key}') AS INTEGER) END AS {key}"
    )


def _sql_text(key: str) -> str:
    return f"json_extract_string(j, '$.{key}') AS \"{key}\""


def _decoded_sql(extra: str = "") -> str:
    return f"""
SELECT
  {_sql_int('vente_id')},
  {_sql_int('client_id')},
  {_sql_int('produit_id')},
  {_sql_text('timestamp')},
  {_sql_int('quantite')},
  CASE WHEN json_type(j, '$.montant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.montant') AS DOUBLE) END AS montant,
  {_sql_text('client_nom')},
  {_sql_text('produit_nom')},
  {_sql_text('categorie')},
  {_sql_text('pays')},
  {_sql_text('segment')},
  timezone('UTC', "timestamp") AS kafka_timestamp,
  "partition",
  "offset"{extra}
FROM (
  SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
  FROM (SELECT *, TRY(decode(value)) AS s FROM sale_messages)
)
"""


# Reference SQL (DuckDB) for decoded messages over the view sale_messages:
# eleven typed payload fields plus broker time (UTC), partition and offset.
DECODED_MESSAGES_SQL = _decoded_sql()

# The same, keeping the raw payload bytes as raw_value.
DECODED_WITH_RAW_SQL = _decoded_sql(", value AS raw_value")
