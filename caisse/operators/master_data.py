"""Checks of sales against the customer and product master lists.

The master lists grow with the customer base and the catalogue, not with sales,
but they have no fixed bound, so joins are left to the planner: Spark
broadcasts a side only when its measured size is under the broadcast threshold
and otherwise shuffles both sides, with adaptive skew handling for the walk-in
account's many sales. Drift reports pre-aggregate sales to distinct attribute
values per id before joining, so the shuffle carries one row per distinct
value instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import utc_date, written_date
from caisse.functions.money import cents, is_finite, round_half_up
from caisse.operators.clean import WITH_CLEAN_SQL
from caisse.operators.decode import DECODED_MESSAGES_SQL


def orphan_sales(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean sales whose non-null customer id matches no customer."""
    known = customers.select(F.col("id").cast("long").alias("_cid")).where(F.col("_cid").isNotNull())
    return (
        clean.where(F.col("client_id").isNotNull())
        .join(known, F.col("client_id").cast("long") == F.col("_cid"), "left_anti")
        .select("partition", "offset", "vente_id", "client_id", "client_nom", "montant")
    )


def _attribute_drift(clean: DataFrame, master: DataFrame, id_col: str, pairs: dict[str, str],
                     out_id: str) -> DataFrame:
    sent_cols = list(pairs)
    pre = clean.where(F.col(id_col).isNotNull()).groupBy(id_col, *sent_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("kafka_timestamp").alias("_first"), F.max("kafka_timestamp").alias("_last")
    )
    m = master.select(F.col("id").cast("long").alias("_mid"), *[F.col(v).alias(f"_m_{k}") for k, v in pairs.items()])
    joined = pre.join(m, F.col(id_col).cast("long") == F.col("_mid"), "inner")
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("attribute"), F.col(k).alias("sent_value"), F.col(f"_m_{k}").alias("master_value")
            )
            for k in sent_cols
        ]
    )
    stacked = joined.select(F.col("_mid").alias(out_id), "_n", "_first", "_last", F.inline(entries))
    differs = F.col("sent_value").isNotNull() & (
        F.col("master_value").isNull() | (F.col("sent_value") != F.col("master_value"))
    )
    return (
        stacked.where(differs)
        .groupBy(out_id, "attribute", "sent_value", "master_value")
        .agg(F.sum("_n").alias("message_count"), F.min("_first").alias("first_seen"), F.max("_last").alias("last_seen"))
    )


def customer_attribute_drift(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer name, country or segment in sales that differ from the customer master list."""
    return _attribute_drift(clean, customers, "client_id", {"client_nom": "nom", "pays": "pays", "segment": "segment"},
                            "client_id")


def product_attribute_drift(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Product name or category in sales that differ from the product master list."""
    return _attribute_drift(clean, products, "produit_id", {"produit_nom": "nom", "categorie": "categorie"},
                            "produit_id")


def price_check(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose amount differs by a cent or more from quantity x list price (rounded half up)."""
    priced = products.where(F.col("prix").isNotNull()).select(F.col("id").cast("long").alias("_pid"), "prix")
    joined = clean.where(F.col("quantite").isNotNull()).join(
        priced, F.col("produit_id").cast("long") == F.col("_pid"), "inner"
    )
    expected = round_half_up(F.col("quantite") * F.col("prix"))
    return (
        joined.withColumn("expected_montant", expected)
        .where(F.abs(cents("montant") - cents("expected_montant")) >= 1)
        .select("partition", "offset", "produit_id", "quantite", "prix", "montant", "expected_montant")
    )


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the list price to sale lines and set ``montant`` to quantity x price, rounded half up."""
    p = products.select(F.col("id").cast("long").alias("_pid"), F.col("prix"))
    return (
        lines.join(p, F.col("produit_id").cast("long") == F.col("_pid"), "left")
        .withColumn("montant", round_half_up(F.col("quantite") * F.col("prix")))
        .drop("_pid")
    )


def recover_unpriced_sales(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Sales that cleaning drops only for a missing or unusable amount, priced from the product list.

    Zero and negative amounts are real values and stay as they are.
    """
    unpriced = F.col("montant").isNull() | ~is_finite("montant")
    lines = bronze.where(F.col("vente_id").isNotNull() & (F.col("quantite") > 0) & unpriced)
    listed = products.where((F.col("prix") > 0) & is_finite("prix"))
    priced = price_lines(lines.select("partition", "offset", "vente_id", "client_id", "produit_id", "quantite"), listed)
    return priced.where(F.col("prix").isNotNull()).select(
        "partition", "offset", "vente_id", "client_id", "produit_id", "quantite", "prix", "montant")


def unit_price_history(clean: DataFrame, till_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The unit price most sales of a product carry on each day, with the one before and the list price.

    The till lines reach back to before the message topic, so that old price changes can be dated.
    """
    columns = ["produit_id", "date", "quantite", "montant"]
    sold = clean.withColumn("date", written_date("timestamp")).withColumn("produit_id", F.col("produit_id").cast("long")).select(*columns)
    sold = sold.unionByName(till_lines.withColumn("date", utc_date("sold_at")).select(*columns))
    sold = sold.where("produit_id is not null and date is not null and quantite > 0 and montant > 0").where(is_finite("montant"))
    prices = sold.groupBy("produit_id", "date", round_half_up(F.col("montant") / F.col("quantite")).alias("price")).count()
    # Most sales first, then the lowest price.
    days = prices.groupBy("produit_id", "date").agg(
        F.min_by("price", F.struct(-F.col("count"), "price")).alias("unit_price"), F.sum("count").alias("sales_count"))
    before = F.lag("unit_price").over(Window.partitionBy("produit_id").orderBy("date"))
    listed = products.select(F.col("id").alias("produit_id"), F.col("prix").alias("list_price"))
    return days.withColumn("previous_price", before).join(listed, "produit_id", "left").select(
        "produit_id", "date", "unit_price", "sales_count", "previous_price", "list_price")


def enrich_sales(clean: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean sale with current customer and product attributes from the master lists."""
    c = customers.select(
        F.col("id").cast("long").alias("_cid"),
        F.col("nom").alias("customer_name"),
        F.col("pays").alias("customer_country"),
        F.col("segment").alias("customer_segment"),
    )
    p = products.select(
        F.col("id").cast("long").alias("_pid"),
        F.col("nom").alias("product_name"),
        F.col("categorie").alias("product_category"),
        F.col("prix").alias("list_price"),
    )
    return (
        clean.join(c, F.col("client_id").cast("long") == F.col("_cid"), "left")
        .join(p, F.col("produit_id").cast("long") == F.col("_pid"), "left")
        .select(
            "partition", "offset", "vente_id", "client_id", "produit_id", "quantite", "montant",
            "customer_name", "customer_country", "customer_segment", "product_name", "product_category", "list_price",
        )
    )


# Reference SQL (DuckDB) for the master-data checks, over sale_messages, customers and products.
ORPHAN_SALES_SQL = WITH_CLEAN_SQL + """
SELECT "partition", "offset", vente_id, client_id, client_nom, montant
FROM clean WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
"""


def _drift_sql(id_col: str, master: str, pairs: dict[str, str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT s.{id_col}::BIGINT AS {id_col}, '{k}' AS attribute, s.{k} AS sent_value, m.{v} AS master_value, "
        f"s.kafka_timestamp FROM clean s JOIN {master} m ON m.id = s.{id_col} "
        f"WHERE s.{k} IS NOT NULL AND (m.{v} IS NULL OR s.{k} <> m.{v})"
        for k, v in pairs.items()
    )
    return WITH_CLEAN_SQL + f"""
SELECT {id_col}, attribute, sent_value, master_value, count(*) AS message_count,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM ({parts}) GROUP BY ALL
"""


CUSTOMER_ATTRIBUTE_DRIFT_SQL = _drift_sql("client_id", "customers",
                                          {"client_nom": "nom", "pays": "pays", "segment": "segment"})
PRODUCT_ATTRIBUTE_DRIFT_SQL = _drift_sql("produit_id", "products", {"produit_nom": "nom", "categorie": "categorie"})

PRICE_CHECK_SQL = WITH_CLEAN_SQL + """
SELECT "partition", "offset", produit_id, quantite, prix, montant, expected_montant FROM (
  SELECT s.*, p.prix,
         CAST(round(CAST(CAST(s.quantite * p.prix AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS expected_montant
  FROM clean s JOIN products p ON p.id = s.produit_id
  WHERE p.prix IS NOT NULL AND s.quantite IS NOT NULL
) WHERE abs(round(montant * 100) - round(expected_montant * 100)) >= 1
"""

ENRICH_SALES_SQL = WITH_CLEAN_SQL + """
SELECT s."partition", s."offset", s.vente_id, s.client_id, s.produit_id, s.quantite, s.montant,
       c.nom AS customer_name, c.pays AS customer_country, c.segment AS customer_segment,
       p.nom AS product_name, p.categorie AS product_category, p.prix AS list_price
FROM clean s LEFT JOIN customers c ON c.id = s.client_id LEFT JOIN products p ON p.id = s.produit_id
"""

RECOVER_UNPRICED_SALES_SQL = f"""
SELECT "partition", "offset", vente_id, client_id, produit_id, quantite, prix,
  CAST(round(CAST(quantite * prix AS DECIMAL(38, 6)), 2) AS DOUBLE) AS montant
FROM ({DECODED_MESSAGES_SQL}) b JOIN products p ON p.id = b.produit_id
WHERE vente_id IS NOT NULL AND quantite > 0 AND (montant IS NULL OR NOT isfinite(montant)) AND prix > 0 AND isfinite(prix)
"""

UNIT_PRICE_HISTORY_SQL = WITH_CLEAN_SQL + """,
sold AS (
  SELECT produit_id, sale_date AS date, quantite, montant FROM clean
  UNION ALL SELECT produit_id, CAST(timezone('UTC', sold_at) AS DATE), quantite, montant FROM till_lines
),
prices AS (
  SELECT produit_id, date, CAST(round(CAST(montant / quantite AS DECIMAL(38, 9)), 2) AS DOUBLE) AS price, count(*) AS n
  FROM sold WHERE produit_id IS NOT NULL AND date IS NOT NULL AND quantite > 0 AND montant > 0 AND isfinite(montant) GROUP BY ALL
),
days AS (
  SELECT produit_id, date, arg_min(price, (-n, price)) AS unit_price, CAST(sum(n) AS BIGINT) AS sales_count FROM prices GROUP BY ALL
)
SELECT produit_id, date, unit_price, sales_count, lag(unit_price) OVER (PARTITION BY produit_id ORDER BY date) AS previous_price, prix AS list_price
FROM days LEFT JOIN products ON id = produit_id
"""
