"""Revenue views the clean table cannot give.

* Refunds: negative amounts are dropped by the clean rules, so the revenue
  reports never show them; this report totals them per product and month.
* Channels: the newer producer adds the sales channel (``canal``: web,
  magasin, app) and currency (``devise``) to the payload; older messages have
  neither and form the null group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.functions.eventtime import written_date
from caisse.functions.money import from_cents, is_finite, round_half_up, sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL, ROUNDED_AMOUNT_SQL, WRITTEN_DATE_SQL, valid_sale
from caisse.operators.decode import DECODED_MESSAGES_SQL, decode_messages

CHANNEL_FIELDS = [("canal", T.StringType()), ("devise", T.StringType())]


def refund_report(bronze: DataFrame) -> DataFrame:
    """Refund count and refunded amount (positive, cents-exact) per product name and month of year."""
    m = F.col("montant")
    refunds = bronze.where(F.col("vente_id").isNotNull() & m.isNotNull() & is_finite(m) & (m < 0)).select(
        "produit_nom", F.month(written_date("timestamp")).alias("mois"), (-round_half_up(m)).alias("_refund")
    )
    agg = refunds.groupBy("produit_nom", "mois").agg(
        F.count(F.lit(1)).alias("refund_count"), sum_cents("_refund").alias("_cents")
    )
    return agg.select("produit_nom", "mois", "refund_count", from_cents("_cents").alias("refund_total"))


def channel_sales(envelope: DataFrame) -> DataFrame:
    """Sales count and revenue of clean sales per channel and currency."""
    decoded = decode_messages(envelope, extra_fields=CHANNEL_FIELDS)
    agg = decoded.where(valid_sale()).groupBy("canal", "devise").agg(
        F.count(F.lit(1)).alias("sales_count"), sum_cents(round_half_up("montant")).alias("_cents")
    )
    return agg.select("canal", "devise", "sales_count", from_cents("_cents").alias("revenue"))


# Reference SQL (DuckDB) for both views, over sale_messages.
REFUND_REPORT_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT produit_nom, CAST(month({WRITTEN_DATE_SQL}) AS INTEGER) AS mois, count(*) AS refund_count,
       CAST(SUM(CAST(-{ROUNDED_AMOUNT_SQL} AS DECIMAL(18, 2))) AS DOUBLE) AS refund_total
FROM decoded WHERE vente_id IS NOT NULL AND montant IS NOT NULL AND isfinite(montant) AND montant < 0
GROUP BY ALL
"""

CHANNEL_SALES_SQL = WITH_CLEAN_SQL + """,
channels AS (
  SELECT "partition", "offset", json_extract_string(j, '$.canal') AS canal, json_extract_string(j, '$.devise') AS devise
  FROM (
    SELECT "partition", "offset", CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS j
    FROM (SELECT "partition", "offset", TRY(decode(value)) AS s FROM sale_messages)
  )
),
tagged AS (
  SELECT c.*, ch.canal, ch.devise FROM clean c
  JOIN (SELECT DISTINCT * FROM channels) ch USING ("partition", "offset")
)
SELECT canal, devise, count(*) AS sales_count, CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM tagged GROUP BY ALL
"""
