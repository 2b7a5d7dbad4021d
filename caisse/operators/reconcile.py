"""Reconciling raw bronze revenue with a stored aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import is_finite
from caisse.operators.clean import WRITTEN_DATE_SQL
from caisse.operators.decode import DECODED_MESSAGES_SQL
from caisse.operators.metrics import MONTHLY_SALES_SQL


def reconcile_revenue(bronze: DataFrame, monthly: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Groups (category, country, month) where raw and aggregated revenue differ or one side is missing.

    Raw revenue sums every finite, non-null bronze amount (refunds and zeros
    included), unrounded. Keys match null-safely.
    """
    keys = ["categorie", "pays", "mois"]
    raw = (
        bronze.where(F.col("montant").isNotNull() & is_finite(F.col("montant")))
        .withColumn("mois", F.month(written_date("timestamp")))
        .groupBy(*keys)
        .agg(F.sum("montant").alias("raw_revenue"))
    )
    agg = monthly.select(*keys, F.col("chiffre_affaires").alias("aggregated_revenue"))
    cond = [raw[k].eqNullSafe(agg[k]) for k in keys]
    joined = raw.join(agg, cond, "full_outer").select(
        *[F.coalesce(raw[k], agg[k]).alias(k) for k in keys], "raw_revenue", "aggregated_revenue"
    )
    diff = F.col("raw_revenue") - F.col("aggregated_revenue")
    return joined.where(
        F.col("raw_revenue").isNull() | F.col("aggregated_revenue").isNull() | (F.abs(diff) >= F.lit(tolerance))
    ).withColumn("difference", diff)


# Reference SQL (DuckDB): raw bronze revenue against the monthly aggregate, over sale_messages.
RECONCILE_REVENUE_SQL = f"""
WITH monthly AS ({MONTHLY_SALES_SQL}),
decoded AS ({DECODED_MESSAGES_SQL}),
raw AS (
  SELECT categorie, pays, CAST(month({WRITTEN_DATE_SQL}) AS INTEGER) AS mois, sum(montant) AS raw_revenue
  FROM decoded WHERE montant IS NOT NULL AND isfinite(montant) GROUP BY ALL
)
SELECT coalesce(r.categorie, m.categorie) AS categorie, coalesce(r.pays, m.pays) AS pays,
       coalesce(r.mois, m.mois) AS mois, r.raw_revenue, m.chiffre_affaires AS aggregated_revenue,
       r.raw_revenue - m.chiffre_affaires AS difference
FROM raw r FULL OUTER JOIN monthly m
  ON r.categorie IS NOT DISTINCT FROM m.categorie AND r.pays IS NOT DISTINCT FROM m.pays
 AND r.mois IS NOT DISTINCT FROM m.mois
WHERE r.raw_revenue IS NULL OR m.chiffre_affaires IS NULL OR abs(r.raw_revenue - m.chiffre_affaires) >= 0.005
"""
