"""Recomputes chosen sale dates of the published tables from bronze, after a faulty run.

Stored sales are compared with what bronze gives for their date, and only dates that differ are replaced.
The aggregate groups that hold a sale of such a date, before or after, are computed anew from the
corrected sales. Everything else stays as stored, run times included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import exact_sum
from caisse.operators import metrics
from caisse.operators.clean import clean_sales
from caisse.plans.cycle import (
    BRONZE,
    CLEAN,
    CUSTOMERS,
    HOURLY,
    MONTHLY,
    MONTHLY_KEYS,
    PRODUCT_KEYS,
    PRODUCT_SUMS,
    PRODUCTS,
    counted_customers,
    open_tables,
)
from caisse.schemas import CLEAN_SCHEMA
from caisse.sources.versions import TableSet

RUN_TIMES = ("date_ingestion", "processed_at")


def reprocess_days(spark: SparkSession, root: str, first: dt.date, last: dt.date, at: dt.datetime | None = None) -> DataFrame:
    """Correct the sales written on ``first`` to ``last`` and the aggregates that depend on them.

    Returns a row for each of these dates with sales: ``date``, ``ventes_count``, ``revenue_before`` and
    ``revenue_after``. All tables are published at once; running the job again changes nothing. Archived
    sales are left alone.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    tables = open_tables(spark, root)
    before = tables.read(CLEAN).withColumn("date", written_date("timestamp")).where(F.col("date").between(first, last))
    right = clean_sales(tables.read(BRONZE).where(F.col("jour").between(first, last)), at).withColumn("date", written_date("timestamp"))
    days = _by_date(before, "before").join(_by_date(right, "after"), "date", "full").persist()
    try:
        wrong = [r["date"] for r in days.where(~F.col("digest_before").eqNullSafe(F.col("digest_after"))).select("date").collect()]
        report = [(r["date"], r["count_after"] or 0, r["revenue_before"] or 0.0, r["revenue_after"] or 0.0) for r in days.collect()]
    finally:
        days.unpersist()
    if wrong:
        tables.publish(_corrected(tables, before.where(F.col("date").isin(wrong)), right.where(F.col("date").isin(wrong)), wrong, at))
    rows = sorted(r for r in report if r[1])
    return spark.createDataFrame(rows, "date date, ventes_count long, revenue_before double, revenue_after double")


def _by_date(sales: DataFrame, name: str) -> DataFrame:
    """Count, revenue and an order-free digest of each date's sales, without their run times."""
    values = F.xxhash64(*[c for c in CLEAN_SCHEMA.names if c not in RUN_TIMES])
    return sales.groupBy("date").agg(F.count("*").alias(f"count_{name}"), exact_sum("montant").alias(f"revenue_{name}"),
                                     F.struct(F.count("*"), F.bit_xor(values), F.sum(F.shiftright(values, 24))).alias(f"digest_{name}"))


def _corrected(tables: TableSet, before: DataFrame, right: DataFrame, wrong: list[dt.date], at: dt.datetime) -> dict[str, list[str]]:
    """New versions of all tables. Only versions of the clean table that hold a wrong date are written anew."""
    files = before.select(F.regexp_extract("_metadata.file_path", "version=([^/]+)", 1)).distinct().collect()
    replaced = [r[0] for r in files]
    others = tables.read(CLEAN, replaced).where(~F.coalesce(written_date("timestamp").isin(wrong), F.lit(False)))
    fixed, _ = tables.write(CLEAN, others.unionByName(right.drop("date")), order="offset")
    new = {CLEAN: [*(v for v in tables.versions[CLEAN] if v not in replaced), fixed]}
    clean = tables.read(CLEAN, new[CLEAN])
    changed = before.drop("date").unionByName(right.drop("date"))

    def correct(name: str, keys: list[str], aggregate: Callable[[DataFrame], DataFrame]) -> None:
        """Compute the groups of the changed sales anew, and keep the others."""
        touched = changed.select(*keys).distinct()

        def in_touched(rows: DataFrame, how: str) -> DataFrame:
            return rows.join(touched, [rows[k].eqNullSafe(touched[k]) for k in keys], how)

        kept = in_touched(tables.read(name), "left_anti")
        new[name] = [tables.write(name, kept.unionByName(aggregate(in_touched(clean, "left_semi"))))[0]]

    correct(MONTHLY, MONTHLY_KEYS, lambda sales: metrics.monthly_sales(sales, at))
    correct(CUSTOMERS, MONTHLY_KEYS, counted_customers)
    correct(PRODUCT_SUMS, PRODUCT_KEYS, metrics.product_sums)
    correct(PRODUCTS, PRODUCT_KEYS, metrics.product_summary)
    correct(HOURLY, ["heure"], metrics.hourly_sales)
    return new
