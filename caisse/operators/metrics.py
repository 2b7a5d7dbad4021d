"""Revenue metrics over clean sales.

Every aggregate is a ``groupBy().agg()``, which Spark runs as a map-side partial
aggregate followed by a final one, so a hot key (the walk-in account, a big
category) is combined before the shuffle. Money is summed in whole cents (see
``caisse.functions.money``). Null keys form their own group; text keys compare
exactly. Orders are total: ties are broken by the group keys, nulls last, so
top-k results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import from_cents, mean_half_up, sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL
from caisse.operators.decode import run_time


def by_revenue(measure: str, *keys: str) -> list[Column]:
    """Measure descending, then keys ascending with nulls last."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]


def _money_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("_n"), sum_cents("montant").alias("_cents")]


def monthly_sales(clean: DataFrame, processed_at: dt.datetime | Column | None = None,
                  keys: tuple[str, ...] = ("categorie", "pays", "mois")) -> DataFrame:
    """Count, revenue, mean sale (half up to cents) and distinct customers per key.

    The default key is category, country and month of year (no year: the same
    month of two years is one group); other keys give finer or coarser grains.
    """
    agg = clean.groupBy(*keys).agg(*_money_aggs(), F.count_distinct("client_id").alias("clients_uniques"))
    return monthly_table(agg, run_time(processed_at), keys)


def monthly_table(sums: DataFrame, processed_at: Column | str, keys: tuple[str, ...] = ("categorie", "pays", "mois")) -> DataFrame:
    """The monthly table from each group's count, cents and customers."""
    return sums.select(
        *keys,
        F.col("_n").alias("nombre_ventes"),
        from_cents("_cents").alias("chiffre_affaires"),
        mean_half_up("_cents", "_n").alias("panier_moyen"),
        "clients_uniques",
        (F.col(processed_at) if isinstance(processed_at, str) else processed_at).alias("processed_at"),
    )


def monthly_sales_by_product(clean: DataFrame) -> DataFrame:
    """The monthly measures per product name, category, country and month of year."""
    return monthly_sales(clean, keys=("produit_nom", "categorie", "pays", "mois")).drop("processed_at")


def product_summary(clean: DataFrame) -> DataFrame:
    """Count, revenue and mean quantity (half up to 2 places) per product name and category."""
    return product_table(product_sums(clean)).orderBy(*by_revenue("revenue_total", "produit_nom", "categorie"))


def product_sums(clean: DataFrame) -> DataFrame:
    """Sums behind the product table, which can be added up over batches of sales."""
    return clean.groupBy("produit_nom", "categorie").agg(
        *_money_aggs(), F.sum("quantite").alias("_q"), F.count("quantite").alias("_qn")
    )


def product_table(sums: DataFrame) -> DataFrame:
    return sums.select(
        "produit_nom",
        "categorie",
        F.col("_n").alias("ventes_count"),
        from_cents("_cents").alias("revenue_total"),
        mean_half_up(F.col("_q") * 100, "_qn").alias("quantite_moyenne"),
    )


def hourly_sales(clean: DataFrame) -> DataFrame:
    """Count and revenue per hour of day across all dates, hour ascending (null first)."""
    return hourly_table(hourly_sums(clean)).orderBy(F.col("heure").asc_nulls_first())


def hourly_sums(clean: DataFrame) -> DataFrame:
    return clean.groupBy("heure").agg(*_money_aggs())


def hourly_table(sums: DataFrame) -> DataFrame:
    return sums.select("heure", F.col("_n").alias("ventes_count"), from_cents("_cents").alias("revenue_total"))


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k product name and category groups with the highest revenue, with mean line amount."""
    agg = clean.groupBy("produit_nom", "categorie").agg(*_money_aggs())
    return (
        agg.select(
            "produit_nom",
            "categorie",
            from_cents("_cents").alias("total_revenue"),
            F.col("_n").alias("sales_count"),
            (from_cents("_cents") / F.col("_n")).alias("avg_price"),
        )
        .orderBy(*by_revenue("total_revenue", "produit_nom", "categorie"))
        .limit(k)
    )


def country_report(clean: DataFrame) -> DataFrame:
    """Revenue, sales and distinct customers per country, highest revenue first."""
    agg = clean.groupBy("pays").agg(*_money_aggs(), F.count_distinct("client_id").alias("unique_customers"))
    return agg.select(
        "pays",
        from_cents("_cents").alias("total_revenue"),
        F.col("_n").alias("sales_count"),
        "unique_customers",
    ).orderBy(*by_revenue("total_revenue", "pays"))


def daily_sales(clean: DataFrame) -> DataFrame:
    """Revenue and sales per written event date, date ascending (null first)."""
    agg = clean.groupBy(written_date("timestamp").alias("date")).agg(*_money_aggs())
    return agg.select(
        "date", from_cents("_cents").alias("daily_revenue"), F.col("_n").alias("daily_sales")
    ).orderBy(F.col("date").asc_nulls_first())


def segment_report(clean: DataFrame, limit: int | None = 100) -> DataFrame:
    """Distinct customers, revenue and mean sale per segment, highest revenue first."""
    agg = clean.groupBy("segment").agg(*_money_aggs(), F.count_distinct("client_id").alias("customer_count"))
    out = agg.select(
        "segment",
        "customer_count",
        from_cents("_cents").alias("segment_revenue"),
        (from_cents("_cents") / F.col("_n")).alias("avg_transaction_value"),
    ).orderBy(*by_revenue("segment_revenue", "segment"))
    return out.limit(limit) if limit is not None else out


def category_revenue(clean: DataFrame) -> DataFrame:
    """Total revenue per category as sent, highest first."""
    agg = clean.groupBy("categorie").agg(sum_cents("montant").alias("_cents"))
    return agg.select("categorie", from_cents("_cents").alias("total_revenue")).orderBy(
        *by_revenue("total_revenue", "categorie")
    )


def overall_statistics(clean: DataFrame) -> DataFrame:
    """One row: total revenue (null when empty), sales, distinct product ids, distinct customer ids."""
    return clean.agg(
        from_cents(sum_cents("montant")).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_sales"),
        F.count_distinct("produit_id").alias("unique_products"),
        F.count_distinct("client_id").alias("unique_customers"),
    )


def country_revenue(clean: DataFrame, limit: int = 100) -> DataFrame:
    """Revenue per country, the ``limit`` highest."""
    agg = clean.groupBy("pays").agg(sum_cents("montant").alias("_cents"))
    return (
        agg.select("pays", from_cents("_cents").alias("total_revenue"))
        .orderBy(*by_revenue("total_revenue", "pays"))
        .limit(limit)
    )


def category_revenue_from_monthly(monthly: DataFrame) -> DataFrame:
    """Category totals re-summed from the stored monthly aggregate, skipping null and empty categories."""
    agg = (
        monthly.where(F.col("categorie").isNotNull() & (F.col("categorie") != F.lit("")))
        .groupBy("categorie")
        .agg(sum_cents("chiffre_affaires").alias("_cents"))
    )
    return agg.select("categorie", from_cents("_cents").alias("total_revenue")).orderBy(
        *by_revenue("total_revenue", "categorie")
    )


def product_country_totals(clean: DataFrame) -> DataFrame:
    """Total amount and total quantity per product name and country."""
    agg = clean.groupBy("produit_nom", "pays").agg(
        sum_cents("montant").alias("_cents"), F.sum(F.col("quantite").cast("long")).alias("total_quantite")
    )
    return agg.select("produit_nom", "pays", from_cents("_cents").alias("total_montant"), "total_quantite")


def product_by_segment(clean: DataFrame) -> DataFrame:
    """Revenue and sales per product name and segment as sent."""
    agg = clean.groupBy("produit_nom", "segment").agg(*_money_aggs())
    return agg.select(
        "produit_nom", "segment", from_cents("_cents").alias("total_revenue"), F.col("_n").alias("sales_count")
    )


def weekday_sales(clean: DataFrame) -> DataFrame:
    """Sales and revenue per weekday name (null for unparseable dates)."""
    agg = clean.groupBy("jour_semaine").agg(*_money_aggs())
    return agg.select("jour_semaine", F.col("_n").alias("ventes_count"), from_cents("_cents").alias("revenue"))


def customer_value(clean: DataFrame) -> DataFrame:
    """Lifetime revenue, sales and first/last broker time per customer id."""
    agg = clean.groupBy("client_id").agg(
        *_money_aggs(), F.min("kafka_timestamp").alias("first_sale"), F.max("kafka_timestamp").alias("last_sale")
    )
    return agg.select(
        "client_id",
        from_cents("_cents").alias("total_revenue"),
        F.col("_n").alias("sales_count"),
        "first_sale",
        "last_sale",
    )


def revenue_since(clean: DataFrame, day: dt.date | str) -> DataFrame:
    """Revenue and sales by product name and country for sales written on or after ``day``."""
    since = F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))
    agg = (
        clean.where(written_date("timestamp") >= since)
        .groupBy("produit_nom", "pays")
        .agg(*_money_aggs())
    )
    return agg.select(
        "produit_nom", "pays", from_cents("_cents").alias("total_montant"), F.col("_n").alias("sales_count")
    )


def slice_monthly(monthly: DataFrame, month: int) -> DataFrame:
    """Revenue by country for one month of year, re-summed from the stored monthly aggregate."""
    agg = monthly.where(F.col("mois") == F.lit(month)).groupBy("pays").agg(
        sum_cents("chiffre_affaires").alias("_cents")
    )
    return agg.select("pays", from_cents("_cents").alias("total"))


def ranked_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top k product names by total amount, with a 1-based rank (ties get distinct ranks)."""
    agg = clean.groupBy("produit_nom").agg(sum_cents("montant").alias("_cents"))
    top = agg.select("produit_nom", from_cents("_cents").alias("total_montant")).orderBy(
        *by_revenue("total_montant", "produit_nom")
    ).limit(k)
    return _number_rows(top, by_revenue("total_montant", "produit_nom"), "rank").select(
        "rank", "produit_nom", "total_montant"
    )


def _number_rows(small: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Row numbers over a result already cut to a few rows (a top-k), so one task is fine."""
    from pyspark.sql import Window

    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)))



# Reference SQL (DuckDB) for the reports above, over the view sale_messages. Run-time
# columns (processed_at) are left out: a second engine cannot reproduce a wall clock.
_REV = "CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE)"
_CENTS = "CAST(SUM(CAST(montant AS DECIMAL(18, 2))) * 100 AS HUGEINT)"
_MEAN_HALF_UP = f"CAST((2 * {_CENTS} + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100.0"

MONTHLY_SALES_SQL = WITH_CLEAN_SQL + f"""
SELECT categorie, pays, mois, COUNT(*) AS nombre_ventes, {_REV} AS chiffre_affaires,
       {_MEAN_HALF_UP} AS panier_moyen, COUNT(DISTINCT client_id) AS clients_uniques
FROM clean GROUP BY categorie, pays, mois
"""

MONTHLY_SALES_BY_PRODUCT_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, categorie, pays, mois, COUNT(*) AS nombre_ventes, {_REV} AS chiffre_affaires,
       {_MEAN_HALF_UP} AS panier_moyen, COUNT(DISTINCT client_id) AS clients_uniques
FROM clean GROUP BY produit_nom, categorie, pays, mois
"""

PRODUCT_SUMMARY_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, categorie, COUNT(*) AS ventes_count, {_REV} AS revenue_total,
       CASE WHEN COUNT(quantite) > 0 THEN
         CAST((2 * SUM(quantite) * 100 + COUNT(quantite)) // (2 * COUNT(quantite)) AS DOUBLE) / 100.0
       END AS quantite_moyenne
FROM clean GROUP BY produit_nom, categorie
ORDER BY revenue_total DESC, produit_nom ASC NULLS LAST, categorie ASC NULLS LAST
"""

HOURLY_SALES_SQL = WITH_CLEAN_SQL + f"""
SELECT heure, COUNT(*) AS ventes_count, {_REV} AS revenue_total
FROM clean GROUP BY heure ORDER BY heure ASC NULLS FIRST
"""

TOP_PRODUCTS_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, categorie, {_REV} AS total_revenue, COUNT(*) AS sales_count,
       {_REV} / COUNT(*) AS avg_price
FROM clean GROUP BY produit_nom, categorie
ORDER BY total_revenue DESC, produit_nom ASC NULLS LAST, categorie ASC NULLS LAST LIMIT 10
"""

COUNTRY_REPORT_SQL = WITH_CLEAN_SQL + f"""
SELECT pays, {_REV} AS total_revenue, COUNT(*) AS sales_count, COUNT(DISTINCT client_id) AS unique_customers
FROM clean GROUP BY pays ORDER BY total_revenue DESC, pays ASC NULLS LAST
"""

DAILY_SALES_SQL = WITH_CLEAN_SQL + f"""
SELECT sale_date AS "date", {_REV} AS daily_revenue, COUNT(*) AS daily_sales
FROM clean GROUP BY sale_date ORDER BY sale_date ASC NULLS FIRST
"""

SEGMENT_REPORT_SQL = WITH_CLEAN_SQL + f"""
SELECT segment, COUNT(DISTINCT client_id) AS customer_count, {_REV} AS segment_revenue,
       {_REV} / COUNT(*) AS avg_transaction_value
FROM clean GROUP BY segment ORDER BY segment_revenue DESC, segment ASC NULLS LAST LIMIT 100
"""

CATEGORY_REVENUE_SQL = WITH_CLEAN_SQL + f"""
SELECT categorie, {_REV} AS total_revenue
FROM clean GROUP BY categorie ORDER BY total_revenue DESC, categorie ASC NULLS LAST
"""

OVERALL_STATISTICS_SQL = WITH_CLEAN_SQL + f"""
SELECT {_REV} AS total_revenue, COUNT(*) AS total_sales, COUNT(DISTINCT produit_id) AS unique_products,
       COUNT(DISTINCT client_id) AS unique_customers
FROM clean
"""

COUNTRY_REVENUE_SQL = WITH_CLEAN_SQL + f"""
SELECT pays, {_REV} AS total_revenue
FROM clean GROUP BY pays ORDER BY total_revenue DESC, pays ASC NULLS LAST LIMIT 100
"""

CATEGORY_REVENUE_FROM_MONTHLY_SQL = WITH_CLEAN_SQL + f"""
SELECT categorie, {_REV} AS total_revenue
FROM clean WHERE categorie IS NOT NULL AND categorie <> ''
GROUP BY categorie ORDER BY total_revenue DESC, categorie ASC
"""

PRODUCT_COUNTRY_TOTALS_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, pays, {_REV} AS total_montant, CAST(SUM(quantite) AS BIGINT) AS total_quantite
FROM clean GROUP BY produit_nom, pays
"""

PRODUCT_BY_SEGMENT_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, segment, {_REV} AS total_revenue, COUNT(*) AS sales_count
FROM clean GROUP BY produit_nom, segment
"""

WEEKDAY_SALES_SQL = WITH_CLEAN_SQL + f"""
SELECT jour_semaine, COUNT(*) AS ventes_count, {_REV} AS revenue
FROM clean GROUP BY jour_semaine
"""

CUSTOMER_VALUE_SQL = WITH_CLEAN_SQL + f"""
SELECT client_id, {_REV} AS total_revenue, COUNT(*) AS sales_count,
       MIN(kafka_timestamp) AS first_sale, MAX(kafka_timestamp) AS last_sale
FROM clean GROUP BY client_id
"""

RANKED_PRODUCTS_SQL = WITH_CLEAN_SQL + f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_montant DESC, produit_nom ASC NULLS LAST) AS INTEGER) AS rank,
       produit_nom, total_montant
FROM (SELECT produit_nom, {_REV} AS total_montant FROM clean GROUP BY produit_nom)
ORDER BY total_montant DESC, produit_nom ASC NULLS LAST LIMIT 10
"""

REVENUE_SINCE_DAY_SQL = WITH_CLEAN_SQL + f"""
SELECT produit_nom, pays, {_REV} AS total_montant, COUNT(*) AS sales_count
FROM clean WHERE sale_date >= DATE '2025-12-01' GROUP BY produit_nom, pays
"""

COUNTRY_MONTH_SLICE_SQL = WITH_CLEAN_SQL + f"""
SELECT pays, {_REV} AS total FROM clean WHERE mois = 12 GROUP BY pays
"""
