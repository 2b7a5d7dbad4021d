"""Cleaning bronze rows into clean sales, and the reports on what is removed.

Default rule (the silver job): keep a row when ``vente_id`` is set and
``montant`` is set, finite and above 0. Nothing else is checked, so null
customers and zero quantities stay. A NaN amount is rejected explicitly,
because NaN compares above every number in Spark.

Strict rule (documented alternative): amount finite and at least 0, customer
id set, quantity above 0; the event time is parsed to a timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import event_instant, utc_date, utc_hour, weekday_name, written_date
from caisse.functions.money import is_finite, round_half_up
from caisse.operators.decode import DECODED_MESSAGES_SQL, DECODED_WITH_RAW_SQL, run_time
from caisse.schemas import DECODED_FIELDS, PAYLOAD_COLUMNS, names


def valid_sale() -> Column:
    """True for rows the clean table keeps."""
    m = F.col("montant")
    return F.col("vente_id").isNotNull() & m.isNotNull() & is_finite(m) & (m > 0)


def add_calendar(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add jour, annee, mois, jour_semaine (from the written date) and heure (UTC hour of the instant).

    ``jour`` becomes the day of month, replacing bronze's date.
    """
    d = written_date(time_col)
    return df.withColumns(
        {
            "jour": F.dayofmonth(d),
            "annee": F.year(d),
            "mois": F.month(d),
            "jour_semaine": weekday_name(d),
            "heure": utc_hour(event_instant(time_col)),
        }
    )


def clean_sales(bronze: DataFrame, processed_at: dt.datetime | Column | None = None) -> DataFrame:
    """Bronze rows -> clean sales: filter, round the amount half up to cents, add calendar fields."""
    cols = names(DECODED_FIELDS) + ["date_ingestion"]
    kept = bronze.where(valid_sale()).select(
        *[round_half_up("montant").alias("montant") if c == "montant" else F.col(c) for c in cols]
    )
    return add_calendar(kept).withColumn("processed_at", run_time(processed_at))


def strict_valid_sale() -> Column:
    m = F.col("montant")
    return (
        m.isNotNull()
        & is_finite(m)
        & (m >= 0)
        & F.col("client_id").isNotNull()
        & F.col("quantite").isNotNull()
        & (F.col("quantite") > 0)
    )


def strict_clean_sales(bronze: DataFrame) -> DataFrame:
    """Documented stricter cleaning, with the event time parsed to a UTC timestamp."""
    return bronze.where(strict_valid_sale()).select(
        *[round_half_up("montant").alias("montant") if c == "montant" else F.col(c) for c in names(DECODED_FIELDS)],
        event_instant("timestamp").alias("event_time"),
    )


# Rejection reasons of the default rule, in the order they are checked.
QUARANTINE_REASONS = ["unparseable", "null_sale_id", "null_amount", "non_finite_amount", "non_positive_amount"]


def rejection_reason() -> Column:
    """The first default rule a bronze row fails, or null when it is a clean sale."""
    m = F.col("montant")
    all_null = F.lit(True)
    for c in PAYLOAD_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return (
        F.when(all_null, F.lit("unparseable"))
        .when(F.col("vente_id").isNull(), F.lit("null_sale_id"))
        .when(m.isNull(), F.lit("null_amount"))
        .when(~is_finite(m), F.lit("non_finite_amount"))
        .when(m <= 0, F.lit("non_positive_amount"))
    )


def quarantine(bronze_with_value: DataFrame) -> DataFrame:
    """Rows the clean step rejects, with the raw payload and the first rule failed.

    Input: bronze rows that still carry the envelope's ``value`` bytes as ``raw_value``.
    """
    return (
        bronze_with_value.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "kafka_timestamp", "raw_value", "reason")
    )


def keep_rejected_raw(bronze_with_value: DataFrame) -> DataFrame:
    """The same rows with ``raw_value`` only where the clean step rejects them: payloads are most of a row's size."""
    return bronze_with_value.withColumn("raw_value", F.when(rejection_reason().isNotNull(), F.col("raw_value")))


def quality_history(bronze: DataFrame) -> DataFrame:
    """How many messages arrived on each UTC date, how many were repeated, and why others were rejected.

    Days without messages between the first and the last have zeros. Rows are counted per message first.
    """
    reason = F.coalesce(rejection_reason(), F.lit("clean"))
    messages = bronze.select(utc_date("kafka_timestamp").alias("arrival_date"), "partition", "offset", reason.alias("reason"))
    counted = messages.groupBy(*messages.columns).agg(F.count("*").alias("rows"))
    sums = {"message_count": F.col("rows"), "repeated_rows": F.col("rows") - 1}
    sums |= {name: F.when(F.col("reason") == name, F.col("rows")).otherwise(0) for name in QUARANTINE_REASONS}
    sums["clean_count"] = F.when(F.col("reason") == "clean", F.col("rows")).otherwise(0)
    days = counted.groupBy("arrival_date").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    # Each day brings the empty ones up to the next: a window over one row per day.
    until = F.coalesce(F.date_sub(F.lead("arrival_date").over(Window.orderBy("arrival_date")), 1), F.col("arrival_date"))
    filled = days.withColumn("_until", until).select("*", F.posexplode(F.sequence("arrival_date", "_until")).alias("_gap", "_date"))
    counts = [F.when(F.col("_gap") == 0, F.col(name)).otherwise(0).alias(name) for name in sums]
    return filled.select(F.col("_date").alias("arrival_date"), *counts).withColumn(
        "clean_percent", F.try_divide(F.col("clean_count") * 100.0, F.col("message_count")))


# Rules of the strict cleaning, each counted on its own in the rejection report.
STRICT_RULES = ["negative_amount", "null_amount", "non_finite_amount", "null_customer", "non_positive_quantity"]


def rejection_report(bronze: DataFrame) -> DataFrame:
    """Rows failing each strict rule (a row may fail several) and rows kept, with shares.

    One pass: a single global aggregate of conditional counts, reshaped with stack.
    """
    m = F.col("montant")
    q = F.col("quantite")
    rules = {
        "negative_amount": m < 0,
        "null_amount": m.isNull(),
        "non_finite_amount": m.isNotNull() & ~is_finite(m),
        "null_customer": F.col("client_id").isNull(),
        "non_positive_quantity": q.isNull() | (q <= 0),
        "kept": F.coalesce(strict_valid_sale(), F.lit(False)),
    }
    counts = bronze.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    stacked = counts.select(
        "_total",
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("row_count")) for n in rules])
        ),
    )
    return stacked.select(
        "rule",
        "row_count",
        F.when(F.col("_total") > 0, F.col("row_count") * 100.0 / F.col("_total")).alias("percent"),
    )


# Reference SQL (DuckDB) pieces for event-time parsing: the written date and the UTC instant.
WRITTEN_DATE_SQL = (
    "CASE WHEN regexp_matches(\"timestamp\", '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(\"timestamp\", 1, 10) AS DATE) END"
)
EVENT_INSTANT_SQL = (
    "CASE WHEN regexp_matches(trim(\"timestamp\"), "
    "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}.*([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$') "
    "THEN timezone('UTC', TRY_CAST(trim(\"timestamp\") AS TIMESTAMPTZ)) "
    "ELSE TRY_CAST(trim(\"timestamp\") AS TIMESTAMP) END"
)
ROUNDED_AMOUNT_SQL = "CAST(round(CAST(CAST(montant AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"

# Reference SQL (DuckDB) for clean sales without the two run-time columns.
CLEAN_SALES_SQL = f"""
SELECT vente_id, client_id, produit_id, "timestamp", quantite, {ROUNDED_AMOUNT_SQL} AS montant,
       client_nom, produit_nom, categorie, pays, segment, kafka_timestamp, "partition", "offset",
       CAST(dayofmonth(d) AS INTEGER) AS jour, CAST(year(d) AS INTEGER) AS annee,
       CAST(month(d) AS INTEGER) AS mois, dayname(d) AS jour_semaine,
       CAST(hour(inst) AS INTEGER) AS heure, inst AS event_time, d AS sale_date
FROM (
  SELECT *, {WRITTEN_DATE_SQL} AS d, {EVENT_INSTANT_SQL} AS inst
  FROM decoded
  WHERE vente_id IS NOT NULL AND montant IS NOT NULL AND isfinite(montant) AND montant > 0
)
"""

# Prefix giving reference queries the CTEs ``decoded`` and ``clean``.
WITH_CLEAN_SQL = f"WITH decoded AS ({DECODED_MESSAGES_SQL}), clean AS ({CLEAN_SALES_SQL})\n"

_PAYLOAD_LIST = ", ".join(f'"{c}"' for c in PAYLOAD_COLUMNS)

STRICT_CLEAN_SALES_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT vente_id, client_id, produit_id, "timestamp", quantite, {ROUNDED_AMOUNT_SQL} AS montant,
       client_nom, produit_nom, categorie, pays, segment, kafka_timestamp, "partition", "offset",
       {EVENT_INSTANT_SQL} AS event_time
FROM decoded
WHERE montant IS NOT NULL AND isfinite(montant) AND montant >= 0 AND client_id IS NOT NULL
  AND quantite IS NOT NULL AND quantite > 0
"""

REJECTION_REPORT_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
flags AS (
  SELECT montant < 0 AS negative_amount, montant IS NULL AS null_amount,
         montant IS NOT NULL AND NOT isfinite(montant) AS non_finite_amount,
         client_id IS NULL AS null_customer, quantite IS NULL OR quantite <= 0 AS non_positive_quantity
  FROM decoded
),
counts AS (
  SELECT COUNT(*) AS total,
         count_if(coalesce(negative_amount, false)) AS negative_amount,
         count_if(null_amount) AS null_amount,
         count_if(coalesce(non_finite_amount, false)) AS non_finite_amount,
         count_if(null_customer) AS null_customer,
         count_if(non_positive_quantity) AS non_positive_quantity,
         count_if(NOT (coalesce(negative_amount, false) OR null_amount OR coalesce(non_finite_amount, false)
                       OR null_customer OR non_positive_quantity)) AS kept
  FROM flags
)
SELECT rule, row_count, CASE WHEN total > 0 THEN row_count * 100.0 / total END AS percent
FROM counts UNPIVOT (row_count FOR rule IN (negative_amount, null_amount, non_finite_amount, null_customer,
                                            non_positive_quantity, kept))
"""

QUARANTINE_SQL = f"""
WITH decoded AS ({DECODED_WITH_RAW_SQL})
SELECT "partition", "offset", kafka_timestamp, raw_value, reason FROM (
  SELECT *, CASE
    WHEN vente_id IS NULL AND client_id IS NULL AND produit_id IS NULL AND "timestamp" IS NULL AND quantite IS NULL
         AND montant IS NULL AND client_nom IS NULL AND produit_nom IS NULL AND categorie IS NULL AND pays IS NULL
         AND segment IS NULL THEN 'unparseable'
    WHEN vente_id IS NULL THEN 'null_sale_id'
    WHEN montant IS NULL THEN 'null_amount'
    WHEN NOT isfinite(montant) THEN 'non_finite_amount'
    WHEN montant <= 0 THEN 'non_positive_amount' END AS reason
  FROM decoded
) WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for clean sales and bronze rows, without their run-time columns.
CLEAN_SALES_COLUMNS_SQL = WITH_CLEAN_SQL + """
SELECT vente_id, client_id, produit_id, "timestamp", quantite, montant, client_nom, produit_nom, categorie, pays,
       segment, kafka_timestamp, "partition", "offset", jour, annee, mois, jour_semaine, heure
FROM clean
"""

BRONZE_ROWS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL})
SELECT *, {WRITTEN_DATE_SQL} AS jour FROM decoded
"""

QUALITY_HISTORY_SQL = f"""
WITH rejected AS ({QUARANTINE_SQL}),
arrived AS (
  SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS n, COUNT(*) - COUNT(DISTINCT ("partition", "offset")) AS repeated FROM sale_messages GROUP BY day),
reasons AS (SELECT CAST(kafka_timestamp AS DATE) AS day, {", ".join(f"count_if(reason = '{r}') AS {r}" for r in QUARANTINE_REASONS)} FROM rejected GROUP BY day),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM arrived)
SELECT day AS arrival_date, coalesce(n, 0) AS message_count, coalesce(repeated, 0) AS repeated_rows,
       {", ".join(f"coalesce({r}, 0) AS {r}" for r in QUARANTINE_REASONS)},
       coalesce(n, 0) - {" - ".join(f"coalesce({r}, 0)" for r in QUARANTINE_REASONS)} AS clean_count,
       CASE WHEN n > 0 THEN (n - {" - ".join(f"coalesce({r}, 0)" for r in QUARANTINE_REASONS)}) * 100.0 / n END AS clean_percent
FROM days LEFT JOIN arrived USING (day) LEFT JOIN reasons USING (day)
"""
