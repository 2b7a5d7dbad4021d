"""Helpers to compare a Spark result with a DuckDB query over the same tables.

Used by the test suite; DuckDB is imported lazily so the library itself does
not depend on it.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<folder>/<name>.parquet`` registered as view ``name``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "__int__") and not isinstance(value, (bool, int)) and type(value).__name__ == "Decimal":
        return float(value)
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, repr(v)) for v in row)


def multiset(rows: Iterable[tuple], digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=_key)


def compare(df: DataFrame, folder: str, sql: str, drop: Iterable[str] = (), digits: int = 6) -> list[str]:
    """Differences between a DataFrame and a DuckDB query (empty when they agree).

    Columns in ``drop`` (run-time stamps) are left out of the Spark side. Rows
    are compared as multisets after rounding floats to ``digits`` places.
    """
    keep = [c for c in df.columns if c not in set(drop)]
    spark_rows = [tuple(r) for r in df.select(*keep).collect()]
    cols, duck_rows = duckdb_rows(folder, sql)
    problems = []
    if cols != keep:
        problems.append(f"columns differ: spark={keep} duckdb={cols}")
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duckdb={len(b)}")
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        problems.append(f"rows differ; spark only {only_a}; duckdb only {only_b}")
    return problems
