"""Two years of sales in one table, from the tills and then the message topic, and what changed between the years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import utc_date, written_date
from caisse.functions.money import cents, from_cents, is_finite, round_half_up
from caisse.operators.clean import ROUNDED_AMOUNT_SQL, WITH_CLEAN_SQL

SOURCE = ["source", "partition", "reference"]


def sales_history(clean: DataFrame, till_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean sale and each till line with a usable amount once, with the product list's names and categories."""
    topic = clean.dropDuplicates(["partition", "offset"]).select(
        F.lit("topic").alias("source"), "partition", F.col("offset").alias("reference"), written_date("timestamp").alias("date"),
        F.col("produit_id").cast("long").alias("produit_id"), "quantite", "montant")
    usable = till_lines.where(F.col("montant").isNotNull() & is_finite("montant") & (F.col("montant") > 0)).dropDuplicates(["line_id"])
    till = usable.select(
        F.lit("till").alias("source"), F.lit(None).cast("int").alias("partition"), F.col("line_id").alias("reference"), utc_date("sold_at").alias("date"),
        "produit_id", "quantite", round_half_up("montant").alias("montant"))
    names = products.select(F.col("id").alias("produit_id"), F.col("nom").alias("produit_nom"), "categorie")
    return topic.unionByName(till).join(names, "produit_id", "left").select(
        *SOURCE, "date", "produit_id", "quantite", "montant", "produit_nom", "categorie")


def growth_drivers(history: DataFrame, start: dt.date = dt.date(2023, 10, 1)) -> DataFrame:
    """Why each category's revenue changed from the year after ``start`` to the next one.

    For products sold in both years: units sold, at the old median price; the change of that price, on the new units;
    and the rest, such as discounts. The others are new or dropped products.
    """
    middle, end = start.replace(year=start.year + 1), start.replace(year=start.year + 2)
    sales = history.where("produit_id is not null and quantite > 0").where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    category = F.lower(F.regexp_replace("categorie", r"^\s+|\s+$", ""))
    current = F.col("date") >= F.lit(middle)
    price = cents(round_half_up(F.col("montant") / F.col("quantite")))
    lines = sales.select("produit_id", F.nullif(category, F.lit("")).alias("categorie"), current.alias("current"), "quantite", cents("montant").alias("cents"), price.alias("price"))
    per_year = lines.groupBy("produit_id", "categorie", "current").agg(
        F.sum("quantite").alias("q"), F.sum("cents").alias("r"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)").alias("p"))

    def of(column: str, year: bool):
        return F.max(F.when(F.col("current") == year, F.col(column)))

    years = per_year.groupBy("produit_id", "categorie").agg(*[of(c, y).alias(f"{c}{int(y)}") for c in "qrp" for y in (False, True)])
    both = F.col("q0").isNotNull() & F.col("q1").isNotNull()
    units, prices = (F.col("q1") - F.col("q0")) * F.col("p0"), (F.col("p1") - F.col("p0")) * F.col("q1")
    parts = {
        "prior_revenue": F.col("r0"), "current_revenue": F.col("r1"), "quantity_effect": F.when(both, units), "price_effect": F.when(both, prices),
        "other_effect": F.when(both, F.col("r1") - F.col("r0") - units - prices), "new_products": F.when(F.col("q0").isNull(), F.col("r1")),
        "dropped_products": F.when(F.col("q1").isNull(), -F.col("r0")),
    }
    return years.groupBy("categorie").agg(*[from_cents(F.coalesce(F.sum(value), F.lit(0.0))).alias(name) for name, value in parts.items()])


# Reference SQL (DuckDB) over sale_messages, till_lines and products.
SALES_HISTORY_SQL = WITH_CLEAN_SQL + f"""
SELECT source, "partition", reference, date, produit_id, quantite, montant, nom AS produit_nom, categorie FROM (
  SELECT DISTINCT 'topic' AS source, "partition", "offset" AS reference, sale_date AS date, CAST(produit_id AS BIGINT) AS produit_id, quantite, montant FROM clean
  UNION ALL
  SELECT DISTINCT 'till', CAST(NULL AS INTEGER), line_id, CAST(sold_at AS DATE), produit_id, quantite, {ROUNDED_AMOUNT_SQL}
  FROM till_lines WHERE montant > 0 AND isfinite(montant)
) LEFT JOIN products ON id = produit_id
"""

GROWTH_DRIVERS_SQL = f"""
WITH history AS ({SALES_HISTORY_SQL}),
sales AS (
  SELECT produit_id, nullif(lower(trim(categorie)), '') AS categorie, date >= DATE '2024-10-01' AS y, quantite, CAST(montant AS DECIMAL(18, 2)) AS m,
         CAST(round(CAST(CAST(montant / quantite AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS price
  FROM history WHERE produit_id IS NOT NULL AND quantite > 0 AND date >= DATE '2023-10-01' AND date < DATE '2025-10-01'),
years AS (SELECT produit_id, categorie, y, SUM(quantite) AS q, SUM(m) AS r, quantile_disc(price, 0.5) AS p FROM sales GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.categorie, b.categorie) AS categorie, a.q AS q0, b.q AS q1, a.r AS r0, b.r AS r1, a.p AS p0, b.p AS p1
  FROM (SELECT * FROM years WHERE NOT y) a FULL JOIN (SELECT * FROM years WHERE y) b USING (produit_id))
SELECT categorie, CAST(coalesce(SUM(r0), 0) AS DOUBLE) AS prior_revenue, CAST(coalesce(SUM(r1), 0) AS DOUBLE) AS current_revenue,
       CAST(coalesce(SUM((q1 - q0) * p0), 0) AS DOUBLE) AS quantity_effect, CAST(coalesce(SUM((p1 - p0) * q1), 0) AS DOUBLE) AS price_effect,
       CAST(coalesce(SUM(r1 - r0 - (q1 - q0) * p0 - (p1 - p0) * q1), 0) AS DOUBLE) AS other_effect,
       CAST(coalesce(SUM(r1) FILTER (q0 IS NULL), 0) AS DOUBLE) AS new_products, CAST(coalesce(-SUM(r0) FILTER (q1 IS NULL), 0) AS DOUBLE) AS dropped_products
FROM pairs GROUP BY categorie
"""
