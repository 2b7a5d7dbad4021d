"""Approximate and bounded-memory summaries for large volumes.

* distinct customers: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  mergeable sketch per group instead of a shuffle of every distinct id;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), also merged
  map-side;
* heavy hitters: an exact count per customer with map-side partial
  aggregation, which Spark runs in bounded memory per task (spilling when
  needed); only keys at or above the threshold are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.money import from_cents, sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL
from caisse.session import checkpoint_root


def approx_monthly_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    agg = clean.groupBy("categorie", "pays", "mois").agg(
        F.count(F.lit(1)).alias("nombre_ventes"),
        sum_cents("montant").alias("_cents"),
        F.approx_count_distinct("client_id", rsd).alias("approx_clients"),
    )
    return agg.select("categorie", "pays", "mois", "nombre_ventes", from_cents("_cents").alias("chiffre_affaires"),
                      "approx_clients")


def approx_amount_quantiles(clean: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 100_000) -> DataFrame:
    """Median, 90th and 99th percentile amount per category, from one mergeable sketch per group.

    The sketch returns the first value at or above the rank asked for, so a little less than each
    quantile is asked for: the answer then lies within 0.01 n of the wanted rank in groups of
    every size, wherever such a rank exists.
    """
    asked = [max(q - 0.0099, 0.0) for q in quantiles]
    agg = clean.groupBy("categorie").agg(
        F.count(F.lit(1)).alias("sales_count"), F.percentile_approx("montant", asked, accuracy).alias("_found"))
    return agg.select("categorie", "sales_count", *(F.col("_found")[i].alias(f"p{100 * q:.0f}") for i, q in enumerate(quantiles)))


def heavy_hitter_customers(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids with at least ``share`` of all clean sales, with their sales count.

    The total is that of the counts, which are kept so that the sales are read once.
    """
    checkpoint_root(clean.sparkSession)
    counts = clean.groupBy("client_id").agg(F.count(F.lit(1)).alias("estimated_count")).checkpoint()
    total = counts.select(F.sum("estimated_count")).scalar()
    return counts.where(F.col("client_id").isNotNull() & (F.col("estimated_count") >= F.lit(share) * total))


# Reference SQL (DuckDB) for the exact heavy-hitter counts, over sale_messages.
HEAVY_HITTER_CUSTOMERS_SQL = WITH_CLEAN_SQL + """
SELECT client_id, count(*) AS estimated_count FROM clean WHERE client_id IS NOT NULL GROUP BY client_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)
"""
