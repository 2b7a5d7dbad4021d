"""Time series over clean sales: calendar-hour series with gaps filled,
anomalous hours, year-over-year months and monthly product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import event_instant, utc_hour_start
from caisse.functions.money import from_cents, sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL


def hourly_series(clean: DataFrame) -> DataFrame:
    """Count, revenue and quantity per calendar hour (UTC), every hour between the first and last filled.

    The hour grid is generated from the observed range, so its size follows the
    time span, not the number of sales.
    """
    hours = clean.select(
        utc_hour_start(event_instant("timestamp")).alias("hour_start"), "montant", "quantite"
    ).where(F.col("hour_start").isNotNull())
    agg = hours.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("ventes_count"),
        sum_cents("montant").alias("_cents"),
        F.sum(F.col("quantite").cast("long")).alias("_q"),
    )
    # Each hour with sales brings the empty ones up to the next: a window over one row per hour.
    following = F.coalesce(F.lead("hour_start").over(Window.orderBy("hour_start")) - F.expr("INTERVAL 1 HOUR"), F.col("hour_start"))
    spans = agg.withColumn("_until", following)
    filled = spans.select("*", F.posexplode(F.sequence("hour_start", "_until", F.expr("INTERVAL 1 HOUR"))).alias("_gap", "_hour"))
    own = F.col("_gap") == 0
    return filled.select(
        F.col("_hour").alias("hour_start"),
        F.when(own, F.col("ventes_count")).otherwise(F.lit(0)).cast("long").alias("ventes_count"),
        F.when(own, F.coalesce(from_cents("_cents"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("total_montant"),
        F.when(own, F.coalesce("_q", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("total_quantite"),
    )


def hourly_anomalies(series: DataFrame, k: float = 3.0) -> DataFrame:
    """Hours whose revenue is more than ``k`` sample standard deviations from the mean hour.

    The mean and standard deviation are scalar subqueries: Spark computes them
    once and uses the values in the filter, with no join.
    """
    stats = series.agg(F.avg("total_montant").alias("m"), F.stddev_samp("total_montant").alias("s"))
    mean = stats.select("m").scalar()
    sd = stats.select("s").scalar()
    z = (F.col("total_montant") - mean) / sd
    return series.where(sd.isNotNull() & (sd > 0) & (F.abs(F.col("total_montant") - mean) > F.lit(k) * sd)).select(
        "hour_start", "total_montant", mean.alias("mean"), sd.alias("stddev"), z.alias("z")
    )


def monthly_yoy(clean: DataFrame) -> DataFrame:
    """Revenue per (year, month) with the same month of the previous year and growth in percent."""
    monthly = (
        clean.where(F.col("annee").isNotNull() & F.col("mois").isNotNull())
        .groupBy("annee", "mois")
        .agg(sum_cents("montant").alias("_cents"), F.count(F.lit(1)).alias("sales_count"))
        .select("annee", "mois", from_cents("_cents").alias("revenue"), "sales_count")
    )
    prior = monthly.select(
        (F.col("annee") + 1).alias("annee"), "mois", F.col("revenue").alias("prior_year_revenue")
    )
    growth = F.when(
        F.col("prior_year_revenue").isNotNull() & (F.col("prior_year_revenue") != 0),
        (F.col("revenue") - F.col("prior_year_revenue")) * 100.0 / F.col("prior_year_revenue"),
    )
    return monthly.join(prior, ["annee", "mois"], "left").select(
        "annee", "mois", "revenue", "sales_count", "prior_year_revenue", growth.alias("growth_percent")
    )


def monthly_product_ranks(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue product names of every calendar month, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each month ships at most k rows per task.
    """
    per_product = (
        clean.where(F.col("annee").isNotNull() & F.col("mois").isNotNull())
        .groupBy("annee", "mois", "produit_nom")
        .agg(sum_cents("montant").alias("_cents"))
        .withColumn("revenue", from_cents("_cents"))
    )
    w = Window.partitionBy("annee", "mois").orderBy(F.col("_cents").desc(), F.col("produit_nom").asc_nulls_last())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("annee", "mois", F.col("rank").cast("int").alias("rank"), "produit_nom", "revenue")
    )


# Reference SQL (DuckDB) for the time series, over sale_messages.
HOURLY_SERIES_SQL = WITH_CLEAN_SQL + """,
h AS (
  SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS ventes_count,
         CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS total_montant, SUM(quantite) AS total_quantite
  FROM clean WHERE event_time IS NOT NULL GROUP BY 1
),
grid AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h)
SELECT grid.hour_start, coalesce(h.ventes_count, 0) AS ventes_count, coalesce(h.total_montant, 0.0) AS total_montant,
       CAST(coalesce(h.total_quantite, 0) AS BIGINT) AS total_quantite
FROM grid LEFT JOIN h USING (hour_start)
"""

HOURLY_ANOMALIES_SQL = f"""
WITH series AS ({HOURLY_SERIES_SQL}),
st AS (SELECT avg(total_montant) AS mean, stddev_samp(total_montant) AS stddev FROM series)
SELECT hour_start, total_montant, mean, stddev, (total_montant - mean) / stddev AS z
FROM series, st
WHERE stddev IS NOT NULL AND stddev > 0 AND abs(total_montant - mean) > 3 * stddev
"""

MONTHLY_YOY_SQL = WITH_CLEAN_SQL + """,
m AS (
  SELECT annee, mois, CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS revenue, count(*) AS sales_count
  FROM clean WHERE annee IS NOT NULL AND mois IS NOT NULL GROUP BY annee, mois
)
SELECT a.annee, a.mois, a.revenue, a.sales_count, b.revenue AS prior_year_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN (a.revenue - b.revenue) * 100.0 / b.revenue END
         AS growth_percent
FROM m a LEFT JOIN m b ON b.annee = a.annee - 1 AND b.mois = a.mois
"""

MONTHLY_PRODUCT_RANKS_SQL = WITH_CLEAN_SQL + """
SELECT annee, mois, CAST(rank AS INTEGER) AS rank, produit_nom, revenue FROM (
  SELECT annee, mois, produit_nom, revenue,
         row_number() OVER (PARTITION BY annee, mois ORDER BY revenue DESC, produit_nom ASC NULLS LAST) AS rank
  FROM (
    SELECT annee, mois, produit_nom, CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
    FROM clean WHERE annee IS NOT NULL AND mois IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 5
"""
