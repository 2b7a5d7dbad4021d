"""Shares, text bars and labels that the run report and the dashboard show.

Totals and maxima are windows over the (small) aggregate being displayed, so it
is computed once; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.money import cents
from caisse.operators.metrics import (
    CATEGORY_REVENUE_SQL,
    DAILY_SALES_SQL,
    HOURLY_SALES_SQL,
    PRODUCT_SUMMARY_SQL,
    SEGMENT_REPORT_SQL,
)


def share_of_total(df: DataFrame, value: str, name: str = "share_percent") -> DataFrame:
    """Each row's percent of the column total; 0 for every row when the total is not positive."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.when(total > 0, F.col(value) * 100.0 / total).otherwise(F.lit(0.0)))


def _whole(amount: Column, by: Column) -> Column:
    """Quotient of whole numbers, truncated toward zero; null without a divisor."""
    return (amount - amount % by) / by


def bar_length(value: str, top: Column, width: int) -> Column:
    """Value x width / top, truncated toward zero; the value itself truncated when ``top`` is not positive.

    Amounts are divided as whole cents, so that the largest always gets the full width.
    """
    own, most = cents(value).cast("long"), cents(top).cast("long")
    whole = _whole(own * width, F.when(most > 0, most))
    return F.coalesce(whole, _whole(own, F.lit(100))).cast("int")


def scale_to_max(df: DataFrame, value: str, width: int, name: str = "bar_length") -> DataFrame:
    """Text bars of at most ``width`` characters for the rows of a small result, scaled by its largest value."""
    return df.withColumn(name, bar_length(value, F.max(value).over(Window.partitionBy()), width))


def category_bars(category_revenue: DataFrame, width: int = 50) -> DataFrame:
    return scale_to_max(category_revenue, "total_revenue", width).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("categorie").asc_nulls_last()
    )


def daily_bars(daily: DataFrame, n: int = 10, width: int = 40) -> DataFrame:
    """The earliest n dates with bars scaled by the best day over all dates; no rows when that is not positive."""
    dated = daily.where(F.col("date").isNotNull()).withColumn("_top", F.max("daily_revenue").over(Window.partitionBy()))
    first = dated.orderBy("date").limit(n).where(F.col("_top") > 0)
    return first.select("date", "daily_revenue", bar_length("daily_revenue", F.col("_top"), width).alias("bar_length")).orderBy("date")


def hourly_bars(hourly: DataFrame, width: int = 50) -> DataFrame:
    labelled = hourly.withColumn(
        "label", F.concat(F.lit("Hour "), F.coalesce(F.col("heure").cast("string"), F.lit("None")))
    )
    return scale_to_max(labelled, "revenue_total", width).select(
        "label", "heure", "revenue_total", "bar_length"
    ).orderBy(F.col("heure").asc_nulls_first())


def top5_product_bars(summary: DataFrame, k: int = 5, label_chars: int = 20, width: int = 50) -> DataFrame:
    top = summary.orderBy(
        F.col("revenue_total").desc_nulls_last(), F.col("produit_nom").asc_nulls_last(), F.col("categorie").asc_nulls_last()
    ).limit(k)
    labelled = top.withColumn("label", F.substring("produit_nom", 1, label_chars))
    return scale_to_max(labelled, "revenue_total", width).select(
        "label", "produit_nom", "categorie", "revenue_total", "bar_length"
    )


def dashboard_top_products(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top k rows of the stored product table, ranked over the whole table."""
    return summary.orderBy(
        F.col("revenue_total").desc_nulls_last(), F.col("produit_nom").asc_nulls_last(), F.col("categorie").asc_nulls_last()
    ).limit(k)


def preview(df: DataFrame, columns: list[str], n: int = 5) -> DataFrame:
    """A few rows of chosen columns (which rows is not fixed)."""
    return df.select(*columns).limit(n)


# Reference SQL (DuckDB) for the displayed series, over sale_messages. Bars are computed in whole cents.
def _bar_sql(value: str, width: int) -> str:
    value, top = f"CAST(round({value} * 100) AS BIGINT)", "CAST(round(top * 100) AS BIGINT)"
    return f"CAST(CASE WHEN top > 0 THEN {value} * {width} // {top} ELSE {value} // 100 END AS INTEGER)"


SEGMENT_SHARE_SQL = f"""
WITH seg AS ({SEGMENT_REPORT_SQL}), t AS (SELECT sum(segment_revenue) AS total FROM seg)
SELECT segment, customer_count, segment_revenue, avg_transaction_value,
       CASE WHEN total > 0 THEN segment_revenue * 100.0 / total ELSE 0.0 END AS share_percent
FROM seg, t
"""

CATEGORY_BARS_SQL = f"""
WITH c AS ({CATEGORY_REVENUE_SQL}), m AS (SELECT max(total_revenue) AS top FROM c)
SELECT categorie, total_revenue,
       {_bar_sql("total_revenue", 50)} AS bar_length
FROM c, m
"""

DAILY_BARS_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}), m AS (SELECT max(daily_revenue) AS top FROM d WHERE "date" IS NOT NULL)
SELECT "date", daily_revenue, {_bar_sql("daily_revenue", 40)} AS bar_length
FROM d, m WHERE "date" IS NOT NULL AND top > 0 ORDER BY "date" LIMIT 10
"""

HOURLY_BARS_SQL = f"""
WITH h AS ({HOURLY_SALES_SQL}), m AS (SELECT max(revenue_total) AS top FROM h)
SELECT 'Hour ' || coalesce(CAST(heure AS VARCHAR), 'None') AS label, heure, revenue_total,
       {_bar_sql("revenue_total", 50)} AS bar_length
FROM h, m
"""

DASHBOARD_TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_SUMMARY_SQL})
ORDER BY revenue_total DESC, produit_nom ASC NULLS LAST, categorie ASC NULLS LAST LIMIT 10
"""

TOP5_PRODUCT_BARS_SQL = f"""
WITH t AS (
  SELECT * FROM ({PRODUCT_SUMMARY_SQL})
  ORDER BY revenue_total DESC, produit_nom ASC NULLS LAST, categorie ASC NULLS LAST LIMIT 5
), m AS (SELECT max(revenue_total) AS top FROM t)
SELECT substr(produit_nom, 1, 20) AS label, produit_nom, categorie, revenue_total,
       {_bar_sql("revenue_total", 50)} AS bar_length
FROM t, m
"""
