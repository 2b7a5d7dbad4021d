"""One table that answers every mix of category, country, segment and month filters at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import from_cents, sum_cents
from caisse.operators.spelling import WITH_CONFORMED_SQL, conform
from caisse.session import spread

DIMENSIONS = ("categorie", "pays", "segment", "month")


def sales_cube(clean: DataFrame) -> DataFrame:
    """Sales, revenue and distinct customers for all 16 selections of the dimensions.

    Sales are first added up per customer at the finest grain. Only these sums are repeated for each selection, and
    since every customer is a single row in each group, counting rows counts customers exactly. They are dealt by
    customer before that, so the repeated rows are added up without another shuffle.
    """
    named = ("categorie", "pays", "segment")
    sales = conform(clean.select(*named, "client_id", "timestamp", "montant"), named)
    sales = sales.withColumn("month", F.trunc(written_date("timestamp"), "month"))
    finest = sales.groupBy(*DIMENSIONS, "client_id").agg(F.count("*").alias("_n"), sum_cents("montant").alias("_cents"))
    chosen = spread(finest, "client_id").withColumn("_mask", F.explode(F.sequence(F.lit(0), F.lit(15))))
    picks = {name: F.col("_mask").bitwiseAND(1 << i) != 0 for i, name in enumerate(DIMENSIONS)}
    shown = chosen.select("_mask", "client_id", "_n", "_cents", *[F.when(pick, F.col(name)).alias(name) for name, pick in picks.items()])
    customers = shown.groupBy("_mask", *DIMENSIONS, "client_id").agg(F.sum("_n").alias("_n"), F.sum("_cents").alias("_cents"))
    groups = customers.groupBy("_mask", *DIMENSIONS).agg(F.sum("_n").alias("sales_count"), F.sum("_cents").alias("_cents"), F.count("client_id").alias("customers"))
    grouped_by = F.concat_ws(",", *[F.when(pick, F.lit(name)) for name, pick in picks.items()])
    return groups.select(grouped_by.alias("grouped_by"), *DIMENSIONS, "sales_count", from_cents("_cents").alias("revenue"),
                         (from_cents("_cents") / F.col("sales_count")).alias("mean_sale"), "customers")


# Reference SQL (DuckDB), over sale_messages.
SALES_CUBE_SQL = WITH_CONFORMED_SQL.rstrip() + """,
sales AS (SELECT categorie, pays, segment, CAST(date_trunc('month', sale_date) AS DATE) AS "month", client_id, CAST(montant AS DECIMAL(18, 2)) AS m FROM conformed)
SELECT concat_ws(',', CASE WHEN grouping(categorie) = 0 THEN 'categorie' END, CASE WHEN grouping(pays) = 0 THEN 'pays' END,
                 CASE WHEN grouping(segment) = 0 THEN 'segment' END, CASE WHEN grouping("month") = 0 THEN 'month' END) AS grouped_by,
       categorie, pays, segment, "month", COUNT(*) AS sales_count, CAST(SUM(m) AS DOUBLE) AS revenue, CAST(SUM(m) AS DOUBLE) / COUNT(*) AS mean_sale,
       COUNT(DISTINCT client_id) AS customers
FROM sales GROUP BY CUBE (categorie, pays, segment, "month") HAVING COUNT(*) > 0
"""
