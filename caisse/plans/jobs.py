"""Batch jobs that read the topic and publish the bronze and silver tables.

Layout under a root folder (the names downstream readers use):

* ``bronze/ventes_stream``    - one row per message read
* ``silver/ventes_clean``     - clean sales
* ``silver/ventes_aggreges``  - monthly aggregate
* ``silver/top_produits``     - product summary
* ``silver/hourly_sales``     - hour-of-day aggregate
* ``quality/<report>``        - data-quality reports of the silver run

Each aggregate is computed from the clean table as written, so the JSON
payloads are parsed once per run, and the written table is what was verified.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.operators import metrics, quality
from caisse.operators.clean import WITH_CLEAN_SQL, clean_sales
from caisse.operators.decode import to_bronze
from caisse.plans.incremental import (
    BRONZE_LAYOUT,
    CLEAN_LAYOUT,
    MONTHLY_LAYOUT,
    read_bronze_table,
    read_clean_table,
    read_monthly_table,
    with_message_day,
)
from caisse.sources.sinks import publish_table, read_table, run_concurrently, write_counted, write_table

BRONZE = "ventes_stream"
CLEAN = "ventes_clean"
MONTHLY = "ventes_aggreges"
PRODUCTS = "top_produits"
HOURLY = "hourly_sales"

TABLE_DIRS = {
    BRONZE: "bronze/ventes_stream",
    CLEAN: "silver/ventes_clean",
    MONTHLY: "silver/ventes_aggreges",
    PRODUCTS: "silver/top_produits",
    HOURLY: "silver/hourly_sales",
}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{TABLE_DIRS[name]}"


def _now(at: dt.datetime | None) -> dt.datetime:
    return at or dt.datetime.now(dt.timezone.utc)


def run_bronze(spark: SparkSession, messages: DataFrame, root: str, fmt: str = "parquet",
               at: dt.datetime | None = None) -> dict:
    """Decode the whole topic and overwrite the bronze table; read it back and compare counts.

    A mismatch is reported (and warned about), not raised.
    """
    path = table_location(root, BRONZE)
    written = publish_table(to_bronze(messages, _now(at)), path, fmt, BRONZE_LAYOUT)
    read = read_table(spark, path, fmt).count()
    if written != read:
        warnings.warn(f"bronze read-back found {read} rows, {written} were written", stacklevel=2)
    return {"rows_written": written, "rows_read": read, "matches": written == read}


def readback_frame(spark: SparkSession, result: Mapping) -> DataFrame:
    return spark.createDataFrame(
        [(result["rows_written"], result["rows_read"], result["matches"])],
        "rows_written long, rows_read long, matches boolean",
    )


def run_silver(spark: SparkSession, root: str, fmt: str = "parquet", at: dt.datetime | None = None) -> dict:
    """Clean bronze, publish the clean table and its three aggregates, report quality, verify.

    Each table replaces the previous one with its own schema; an empty bronze
    writes four empty, typed tables. Publishing is not atomic across tables.
    """
    at = _now(at)
    bronze = read_bronze_table(spark, table_location(root, BRONZE), fmt)
    counts = {BRONZE: None}
    counts[CLEAN] = publish_table(with_message_day(clean_sales(bronze, at)), table_location(root, CLEAN), fmt, CLEAN_LAYOUT)
    stored = read_clean_table(spark, table_location(root, CLEAN), fmt)
    aggregates = {
        MONTHLY: metrics.monthly_sales(stored, at),
        PRODUCTS: metrics.product_summary(stored),
        HOURLY: metrics.hourly_sales(stored),
    }
    paths = {n: table_location(root, n) for n in aggregates}
    layers = {"bronze": bronze, "silver": stored}
    quality_path = f"{root.rstrip('/')}/quality/quality_report"
    # The three aggregates and the quality report read the stored clean table
    # independently, so they run as concurrent jobs.
    actions = {n: (lambda n=n: publish_table(aggregates[n], paths[n], fmt, MONTHLY_LAYOUT if n == MONTHLY else ())) for n in aggregates}
    actions["quality"] = lambda: write_table(quality.quality_report(layers), quality_path, fmt)
    done = run_concurrently(actions)
    counts.update({n: done[n] for n in aggregates})
    verification = verify_tables(spark, {n: table_location(root, n) for n in TABLE_DIRS}, fmt)
    return {"counts": counts, "verification": verification, "clean": stored}


def verify_tables(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """Read each table back: whether it is readable and its row count; a failure does not stop the check."""

    def check(path: str):
        try:
            return True, int(read_table(spark, path, fmt).count())
        except Exception:  # an unreadable table is a result of the check, not an error
            return False, None

    results = run_concurrently({name: (lambda p=path: check(p)) for name, path in paths.items()})
    rows = [(name, *results[name]) for name in paths]
    return spark.createDataFrame(rows, "table_name string, readable boolean, row_count long")


def layer_counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    metrics_rows = [
        ("bronze", counts[BRONZE]),
        ("silver", counts[CLEAN]),
        ("aggregated", counts[MONTHLY]),
        ("top_products", counts[PRODUCTS]),
        ("hourly", counts[HOURLY]),
        ("removed", counts[BRONZE] - counts[CLEAN]),
    ]
    return spark.createDataFrame(metrics_rows, "metric string, row_count long")


def scheduled_run(spark: SparkSession, messages: DataFrame, root: str, fmt: str = "parquet",
                  at: dt.datetime | None = None) -> DataFrame:
    """One cycle: bronze ingest, silver refresh, verification of all five tables; layer counts.

    A step starts only when the previous one succeeded; a failure raises and
    leaves earlier outputs in place. Published tables are never deleted.
    """
    at = _now(at)
    bronze = run_bronze(spark, messages, root, fmt, at)
    if not bronze["matches"]:
        raise RuntimeError("bronze read-back count mismatch; silver refresh not started")
    silver = run_silver(spark, root, fmt, at)
    checked = {r["table_name"]: (r["readable"], r["row_count"]) for r in silver["verification"].collect()}
    unreadable = [n for n, (ok, _) in checked.items() if not ok]
    if unreadable:
        raise RuntimeError(f"unreadable tables after the run: {unreadable}")
    counts = {n: c for n, (_, c) in checked.items()}
    return layer_counts_frame(spark, counts)


DASHBOARD_FEEDS = ["aggregated_sales", "top_products", "hourly_sales", "overall_statistics", "revenue_by_country",
                   "customer_segmentation"]


def dashboard_feeds(spark: SparkSession, root: str, fmt: str = "parquet", limit: int = 100) -> dict[str, DataFrame]:
    """The six dashboard feeds from the stored silver tables, each fully ordered before its cap."""
    monthly = read_monthly_table(spark, table_location(root, MONTHLY), fmt)
    products = read_table(spark, table_location(root, PRODUCTS), fmt)
    hourly = read_table(spark, table_location(root, HOURLY), fmt)
    clean = read_clean_table(spark, table_location(root, CLEAN), fmt)
    return {
        "aggregated_sales": monthly.orderBy(*metrics.by_revenue("chiffre_affaires", "categorie", "pays", "mois")).limit(limit),
        "top_products": products.orderBy(*metrics.by_revenue("revenue_total", "produit_nom", "categorie")).limit(limit),
        "hourly_sales": hourly.orderBy(F.col("heure").asc_nulls_first()).limit(limit),
        "overall_statistics": metrics.overall_statistics(clean),
        "revenue_by_country": metrics.country_revenue(clean, limit),
        "customer_segmentation": metrics.segment_report(clean, limit),
    }


def dashboard_export(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write each feed as JSON records (nulls kept) and report how many records each holds."""
    rows = []
    for name, df in dashboard_feeds(spark, root, fmt).items():
        n = write_counted(df.coalesce(1), f"{out.rstrip('/')}/{name}", "json", options={"ignoreNullFields": "false"})
        rows.append((name, n))
    return spark.createDataFrame(rows, "feed string, record_count long")



# Reference SQL (DuckDB) for the counts a run reports, over sale_messages.
_GROUP_COUNTS_SQL = WITH_CLEAN_SQL + """,
n AS (
  SELECT (SELECT count(*) FROM decoded) AS bronze, (SELECT count(*) FROM clean) AS silver,
         (SELECT count(*) FROM (SELECT DISTINCT categorie, pays, mois FROM clean)) AS aggregated,
         (SELECT count(*) FROM (SELECT DISTINCT produit_nom, categorie FROM clean)) AS top_products,
         (SELECT count(*) FROM (SELECT DISTINCT heure FROM clean)) AS hourly
)
"""

LAYER_COUNTS_SQL = _GROUP_COUNTS_SQL + """
SELECT 'bronze' AS metric, bronze AS row_count FROM n UNION ALL SELECT 'silver', silver FROM n
UNION ALL SELECT 'aggregated', aggregated FROM n UNION ALL SELECT 'top_products', top_products FROM n
UNION ALL SELECT 'hourly', hourly FROM n UNION ALL SELECT 'removed', bronze - silver FROM n
"""

VERIFY_TABLES_SQL = _GROUP_COUNTS_SQL + """
SELECT 'ventes_stream' AS table_name, true AS readable, bronze AS row_count FROM n
UNION ALL SELECT 'ventes_clean', true, silver FROM n UNION ALL SELECT 'ventes_aggreges', true, aggregated FROM n
UNION ALL SELECT 'top_produits', true, top_products FROM n UNION ALL SELECT 'hourly_sales', true, hourly FROM n
"""

BRONZE_READBACK_SQL = "SELECT count(*) AS rows_written, count(*) AS rows_read, true AS matches FROM sale_messages"

DASHBOARD_EXPORT_SQL = _GROUP_COUNTS_SQL + """,
g AS (
  SELECT (SELECT count(DISTINCT pays) + max(CASE WHEN pays IS NULL THEN 1 ELSE 0 END) FROM clean) AS countries,
         (SELECT count(*) FROM (SELECT DISTINCT segment FROM clean)) AS segments
)
SELECT 'aggregated_sales' AS feed, least(aggregated, 100) AS record_count FROM n
UNION ALL SELECT 'top_products', least(top_products, 100) FROM n
UNION ALL SELECT 'hourly_sales', least(hourly, 100) FROM n
UNION ALL SELECT 'overall_statistics', 1
UNION ALL SELECT 'revenue_by_country', least(countries, 100) FROM g
UNION ALL SELECT 'customer_segmentation', least(segments, 100) FROM g
"""
