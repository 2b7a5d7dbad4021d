"""Market-basket analysis: products bought together.

A basket is the set of distinct products of one customer on one (written)
date. Counting pairs means pairing the products inside each basket; a very
large basket (the walk-in account's busiest day) has a quadratic number of
them. So baskets travel and pairs don't: each basket goes to the blocks that its
products belong to, and a block forms and counts the pairs of its own products
where they arrive. Where the pairs themselves are needed, each basket's products
are split by hash into chunks of about ``chunk`` products, and pairs are formed
per pair of chunks. Either way the pair work of a big basket is spread over many
tasks, every pair is produced exactly once, and no basket is truncated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.medians import exact_medians
from caisse.functions.money import sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL

BASKET = ["client_id", "sale_date"]


def basket_items(clean: DataFrame) -> DataFrame:
    """Distinct (client_id, sale_date, produit_id) of clean sales with all three known."""
    return (
        clean.select("client_id", written_date("timestamp").alias("sale_date"), "produit_id")
        .where(F.col("client_id").isNotNull() & F.col("produit_id").isNotNull() & F.col("sale_date").isNotNull())
        .distinct()
    )


def basket_pairs(items: DataFrame, chunk: int = 64) -> DataFrame:
    """(basket, product_a, product_b) for every unordered pair of products in a basket, a < b."""
    sizes = items.groupBy(*BASKET).agg(F.count(F.lit(1)).alias("_k"))
    chunked = items.join(sizes, BASKET).withColumn("_n", F.ceil(F.col("_k") / F.lit(chunk)).cast("int")).withColumn(
        "_c", F.pmod(F.xxhash64("produit_id"), F.col("_n")).cast("int")
    )
    left = chunked.select(
        *BASKET, F.col("_c").alias("_i"), F.explode(F.sequence(F.col("_c"), F.col("_n") - 1)).alias("_j"),
        F.col("produit_id").alias("_a"),
    )
    right = chunked.select(
        *BASKET, F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_i"), F.col("_c").alias("_j"),
        F.col("produit_id").alias("_b"),
    )
    pairs = left.join(right, [*BASKET, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b")))
    return pairs.select(
        *BASKET, F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b")
    )


def count_pairs(baskets: DataFrame, blocks: int = 32) -> DataFrame:
    """``product_a`` < ``product_b`` and ``baskets``, the number of rows whose array ``products`` holds both.

    The arrays hold no product twice. A pair is counted in the block of its smaller product.
    """
    def block(product: Column) -> Column:
        return F.pmod(F.xxhash64(product), F.lit(blocks)).cast("int")

    several = baskets.where(F.size("products") > 1).select(F.sort_array("products").alias("products"))
    sent = several.select(F.explode(F.array_distinct(F.transform("products", block))).alias("_block"), "products").repartitionById(blocks, "_block")
    firsts = sent.select("_block", "products", F.posexplode("products").alias("_at", "product_a")).where(block(F.col("product_a")) == F.col("_block"))
    later = F.slice("products", F.col("_at") + 2, F.size("products"))
    pairs = firsts.select("_block", "product_a", F.explode(later).alias("product_b"))
    return pairs.groupBy("_block", "product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).drop("_block")


def _products_of(items: DataFrame) -> DataFrame:
    return items.groupBy(*BASKET).agg(F.collect_list("produit_id").alias("products"))


def product_affinity(clean: DataFrame, blocks: int = 32) -> DataFrame:
    """Unordered product pairs with the number of baskets containing both."""
    return count_pairs(_products_of(basket_items(clean)), blocks)


def basket_size_report(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean and median number of products and amount per basket, by customer segment and month.

    All sales of one customer on one date are a basket, whether their product is known or not. The segment
    is the customer list's; customers without one form a group of their own.
    """
    sales = clean.select("client_id", written_date("timestamp").alias("sale_date"), "produit_id", "montant").where("client_id is not null and sale_date is not null")
    lines = sales.groupBy(*BASKET, "produit_id").agg(sum_cents("montant").alias("_cents"))
    sizes = lines.groupBy(*BASKET).agg(F.count("produit_id").alias("products"), F.sum("_cents").cast("long").alias("cents"))
    segments = customers.select(F.col("id").alias("client_id"), "segment")
    keys = ["segment", "annee", "mois"]
    baskets = sizes.join(segments, "client_id", "left").select("segment", F.year("sale_date").alias("annee"), F.month("sale_date").alias("mois"), "products", "cents")
    means = baskets.groupBy(*keys).agg(F.count("*").alias("baskets"), F.avg("products").alias("mean_products"), (F.sum("cents") / F.count("*") / 100).alias("mean_amount"))
    out = means
    for value, name in (("products", "median_products"), ("cents", "median_cents")):
        medians = exact_medians(baskets, keys, value, name)
        out = out.join(medians, [out[k].eqNullSafe(medians[k]) for k in keys]).select(*[out[c] for c in out.columns], name)
    return out.select(*keys, "baskets", "mean_products", "median_products", "mean_amount", (F.col("median_cents") / 100).alias("median_amount"))


BASKET_SIZE_REPORT_SQL = WITH_CLEAN_SQL.rstrip() + """,
baskets AS (
  SELECT client_id, sale_date, COUNT(DISTINCT produit_id) AS products, CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS amount
  FROM clean WHERE client_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY client_id, sale_date)
SELECT segment, CAST(year(sale_date) AS INTEGER) AS annee, CAST(month(sale_date) AS INTEGER) AS mois, COUNT(*) AS baskets,
       avg(products) AS mean_products, median(products) AS median_products, avg(amount) AS mean_amount, median(amount) AS median_amount
FROM baskets LEFT JOIN customers ON id = client_id GROUP BY ALL
"""


def frequent_product_sets(clean: DataFrame, min_share: float = 0.001, min_count: int = 2,
                          chunk: int = 64) -> DataFrame:
    """Sets of 1 to 3 products contained in at least s baskets, s = max(min_count, ceil(min_share x baskets)).

    Apriori: pairs are counted only among frequent products and triples only
    when all three of their pairs are frequent; candidate triples are then
    counted against the baskets that hold their first pair.
    """
    from caisse.session import checkpoint_root

    checkpoint_root(clean.sparkSession)
    # Basket items feed every level; materialise them once (one row per basket
    # and product) so the levels do not each re-read and re-parse the sales.
    items = basket_items(clean).checkpoint()
    total = items.select(F.countDistinct(*BASKET)).first()[0]
    s = F.lit(max(min_count, math.ceil(total * min_share))).cast("long")
    singles = items.groupBy("produit_id").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= s)
    frequent_items = items.join(singles.select("produit_id"), "produit_id", "left_semi")
    pairs_in_baskets = basket_pairs(frequent_items, chunk)
    # Frequent pairs are few (each needs s baskets); checkpointed, they are
    # read by the candidate generation and the final union without recomputation.
    pair_counts = count_pairs(_products_of(frequent_items)).where(F.col("baskets") >= s).checkpoint()
    fp = pair_counts.select("product_a", "product_b")
    first = fp.select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    second = fp.select(F.col("product_a").alias("a"), F.col("product_b").alias("c"))
    closing = fp.select(F.col("product_a").alias("b"), F.col("product_b").alias("c"))
    candidates = first.join(second, "a").where(F.col("b") < F.col("c")).join(closing, ["b", "c"], "left_semi")
    in_baskets = (
        pairs_in_baskets.join(fp, ["product_a", "product_b"], "left_semi")
        .select(*BASKET, F.col("product_a").alias("a"), F.col("product_b").alias("b"))
        .join(candidates, ["a", "b"])
        .join(frequent_items.select(*BASKET, F.col("produit_id").alias("c")), [*BASKET, "c"], "left_semi")
    )
    triples = in_baskets.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= s)
    return (
        singles.select(F.array("produit_id").alias("items"), "baskets")
        .unionByName(pair_counts.select(F.array("product_a", "product_b").alias("items"), "baskets"))
        .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "baskets"))
    )


# Reference SQL (DuckDB), brute force: pairs and triples by self-joins of each basket's items.
_ITEMS_SQL = WITH_CLEAN_SQL + """, items AS (
  SELECT DISTINCT client_id, sale_date, produit_id FROM clean
  WHERE client_id IS NOT NULL AND produit_id IS NOT NULL AND sale_date IS NOT NULL
)
"""

PRODUCT_AFFINITY_SQL = _ITEMS_SQL + """
SELECT a.produit_id AS product_a, b.produit_id AS product_b, count(*) AS baskets
FROM items a JOIN items b ON a.client_id = b.client_id AND a.sale_date = b.sale_date AND a.produit_id < b.produit_id
GROUP BY 1, 2
"""

FREQUENT_PRODUCT_SETS_SQL = _ITEMS_SQL + """,
s AS (SELECT greatest(2, CAST(ceil(0.001 * count(*)) AS BIGINT)) AS s
      FROM (SELECT DISTINCT client_id, sale_date FROM items)),
one AS (SELECT [produit_id] AS items, count(*) AS baskets FROM items GROUP BY produit_id),
two AS (
  SELECT [a.produit_id, b.produit_id] AS items, count(*) AS baskets
  FROM items a JOIN items b ON a.client_id = b.client_id AND a.sale_date = b.sale_date AND a.produit_id < b.produit_id
  GROUP BY a.produit_id, b.produit_id
),
three AS (
  SELECT [a.produit_id, b.produit_id, c.produit_id] AS items, count(*) AS baskets
  FROM items a
  JOIN items b ON a.client_id = b.client_id AND a.sale_date = b.sale_date AND a.produit_id < b.produit_id
  JOIN items c ON b.client_id = c.client_id AND b.sale_date = c.sale_date AND b.produit_id < c.produit_id
  GROUP BY a.produit_id, b.produit_id, c.produit_id
)
SELECT items, baskets FROM (SELECT * FROM one UNION ALL SELECT * FROM two UNION ALL SELECT * FROM three), s
WHERE baskets >= s.s
"""
