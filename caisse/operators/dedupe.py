"""Removing repeated rows.

All operators are aggregations, so a heavily repeated key (sale id 1 recurs in
every producer batch) is combined map-side before the shuffle; no key's rows
are gathered into one task to be sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import cents, round_half_up
from caisse.operators.clean import ROUNDED_AMOUNT_SQL, WITH_CLEAN_SQL, WRITTEN_DATE_SQL, valid_sale
from caisse.operators.decode import DECODED_WITH_RAW_SQL


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) appear once."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest values of ``order`` (then of the remaining columns).

    Implemented as ``min`` over a struct that starts with the order columns, a
    partial aggregate, so the survivor is deterministic and no window sorts a
    hot key's rows in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_s")
    return df.groupBy(*keys).agg(F.min(packed).alias("_s")).select(
        *[F.col(k) if k in keys else F.col(f"_s.{k}").alias(k) for k in df.columns]
    )


def dedupe_by_sale_id(clean: DataFrame) -> DataFrame:
    """One clean sale per vente_id: the earliest by broker time, then partition, then offset."""
    return dedupe_by_key(clean, ["vente_id"], ["kafka_timestamp", "partition", "offset"])


def double_counted_revenue(decoded: DataFrame) -> DataFrame:
    """Each month's revenue, split into what repeated messages add and what is left when every sale counts once.

    ``decoded`` keeps the payloads as ``raw_value``. A message stored again has the same partition and offset
    (``relanded_revenue``); one sent again has the same payload at another offset (``retried_revenue``). Payloads
    are compared by digest, and rows are counted per message and then per payload, so no copies are gathered.
    """
    date = written_date("timestamp")
    sales = decoded.where(valid_sale()).select(
        "partition", "offset", F.unhex(F.sha2("raw_value", 256)).alias("payload"), F.year(date).alias("annee"), F.month(date).alias("mois"),
        cents(round_half_up("montant")).alias("cents"))
    sale = ["payload", "annee", "mois", "cents"]
    messages = sales.groupBy("partition", "offset", *sale).agg(F.count("*").alias("rows"))
    payloads = messages.groupBy(*sale).agg(F.sum("rows").alias("rows"), F.count("*").alias("messages"))
    parts = {"reported_revenue": F.col("rows"), "relanded_revenue": F.col("rows") - F.col("messages"), "retried_revenue": F.col("messages") - 1, "net_revenue": F.lit(1)}
    return payloads.groupBy("annee", "mois").agg(*[(F.sum(times * F.col("cents")) / 100).alias(name) for name, times in parts.items()])


DOUBLE_COUNTED_REVENUE_SQL = f"""
WITH decoded AS ({DECODED_WITH_RAW_SQL}),
sales AS (
  SELECT {WRITTEN_DATE_SQL} AS d, CAST({ROUNDED_AMOUNT_SQL} AS DECIMAL(18, 2)) AS amount, raw_value,
         row_number() OVER (PARTITION BY "partition", "offset") AS landing, "partition", "offset"
  FROM decoded WHERE vente_id IS NOT NULL AND montant IS NOT NULL AND isfinite(montant) AND montant > 0),
sendings AS (SELECT *, row_number() OVER (PARTITION BY landing = 1, raw_value ORDER BY "partition", "offset") AS sending FROM sales)
SELECT CAST(year(d) AS INTEGER) AS annee, CAST(month(d) AS INTEGER) AS mois, CAST(SUM(amount) AS DOUBLE) AS reported_revenue,
       CAST(SUM(CASE WHEN landing > 1 THEN amount ELSE 0 END) AS DOUBLE) AS relanded_revenue,
       CAST(SUM(CASE WHEN landing = 1 AND sending > 1 THEN amount ELSE 0 END) AS DOUBLE) AS retried_revenue,
       CAST(SUM(CASE WHEN landing = 1 AND sending = 1 THEN amount ELSE 0 END) AS DOUBLE) AS net_revenue
FROM sendings GROUP BY ALL
"""

# Reference SQL (DuckDB) for the sale-id survivor, without run-time columns.
DEDUPE_BY_SALE_ID_SQL = WITH_CLEAN_SQL + """
SELECT vente_id, client_id, produit_id, "timestamp", quantite, montant, client_nom, produit_nom, categorie, pays,
       segment, kafka_timestamp, "partition", "offset", jour, annee, mois, jour_semaine, heure
FROM (
  SELECT *, row_number() OVER (PARTITION BY vente_id ORDER BY kafka_timestamp, "partition", "offset") AS rn FROM clean
) WHERE rn = 1
"""
