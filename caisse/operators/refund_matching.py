"""Finds the sale that each refund takes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.money import cents, is_finite, round_half_up
from caisse.operators.decode import DECODED_WITH_RAW_SQL


def match_refunds(decoded: DataFrame) -> DataFrame:
    """Each refund with the sale it takes: the latest one before it that no earlier refund took.

    Sale and refund have the same customer, product and amount; ``decoded`` keeps the payloads as ``raw_value``, and of
    equal ones only the earliest counts. Refunds without a sale have nulls.

    Sales and refunds of one kind work like brackets: a refund closes the sale opened last. The number of open
    sales tells the level of each bracket, and a refund's sale is the last one before it on its level.
    """
    amount = round_half_up("montant")
    lines = decoded.where(F.col("montant").isNotNull() & is_finite("montant") & (cents(amount) != 0))
    lines = lines.withColumns({"montant": amount, "_sent": F.struct("kafka_timestamp", "partition", "offset"), "_payload": F.unhex(F.sha2("raw_value", 256))})
    once = lines.groupBy("_payload").agg(F.min_by(F.struct("_sent", "client_id", "produit_id", "montant"), "_sent").alias("_line")).select("_line.*")

    kind = ["client_id", "produit_id", "_amount"]
    known = once.where("client_id is not null and produit_id is not null").withColumn("_amount", F.abs(cents("montant")))
    so_far = Window.partitionBy(*kind).orderBy("_sent").rowsBetween(Window.unboundedPreceding, 0)
    is_sale = F.col("montant") > 0
    counted = known.withColumn("_balance", F.sum(F.when(is_sale, 1).otherwise(-1)).over(so_far))
    # Refunds without an open sale push the balance to a new low, from which levels count on.
    levels = counted.withColumn("_low", F.least(F.min("_balance").over(so_far), F.lit(0)))
    levels = levels.withColumn("_level", F.col("_balance") - F.col("_low") + F.when(is_sale, 0).otherwise(1))
    on_level = Window.partitionBy(*kind, "_low", "_level").orderBy("_sent")
    before = F.lag(F.when(is_sale, F.col("_sent"))).over(on_level)
    matched = levels.withColumn("_sale", before).where(~is_sale)
    unknown = once.where("(client_id is null or produit_id is null) and montant < 0").withColumn("_sale", F.lit(None).cast(matched.schema["_sale"].dataType))
    columns = ["_sent.partition", "_sent.offset", "client_id", "produit_id", "montant",
               F.col("_sale.partition").alias("sale_partition"), F.col("_sale.offset").alias("sale_offset")]
    return matched.select(*columns).unionByName(unknown.select(*columns))


# Lines that take part, in order (DuckDB, over sale_messages): tests match them one by one.
REFUNDABLE_LINES_SQL = f"""
WITH decoded AS ({DECODED_WITH_RAW_SQL}),
lines AS (
  SELECT *, CAST(round(CAST(CAST(montant AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS amount,
         row_number() OVER (PARTITION BY raw_value ORDER BY kafka_timestamp, "partition", "offset") AS copy
  FROM decoded WHERE montant IS NOT NULL AND isfinite(montant))
SELECT "partition", "offset", client_id, produit_id, amount FROM lines WHERE copy = 1 AND amount <> 0
ORDER BY kafka_timestamp, "partition", "offset"
"""
