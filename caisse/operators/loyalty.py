"""How customers change, stay away and come back, from their clean sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import event_instant, written_date
from caisse.functions.money import from_cents, sum_cents
from caisse.operators.clean import WITH_CLEAN_SQL
from caisse.operators.spelling import WITH_CONFORMED_SQL, conform


def dated_sales(clean: DataFrame) -> DataFrame:
    """``client_id``, ``date`` and ``montant`` of sales with a customer and a date."""
    return clean.select("client_id", written_date("timestamp").alias("date"), "montant").where("client_id is not null and date is not null")


def attribute_history(clean: DataFrame) -> DataFrame:
    """The periods in which a customer's sales carry the same country and segment, in agreed spelling.

    ``valid_from`` is the first sale's time and ``valid_to`` the next period's start (null for the last).
    Sales are put in order within days first. What then meets for one customer is a row per day, so that even the
    walk-in account, with a tenth of all sales, is spread over tasks.
    """
    sales = conform(clean.select("client_id", "pays", "segment", "timestamp", "partition", "offset"), ("pays", "segment"))
    sales = sales.withColumn("event_time", event_instant("timestamp")).where(
        "client_id is not null and pays is not null and segment is not null and event_time is not null")
    sales = sales.withColumns({"_as": F.struct("pays", "segment"), "_day": F.floor(F.unix_seconds("event_time") / 86400)})

    in_day = Window.partitionBy("client_id", "_day").orderBy("event_time", "partition", "offset")
    changes = sales.withColumn("_change", F.coalesce(F.lag("_as").over(in_day) != F.col("_as"), F.lit(False)).cast("long"))
    runs = changes.withColumn("_run", F.sum("_change").over(in_day)).groupBy("client_id", "_day", "_run").agg(
        F.first("_as").alias("_as"), F.min("event_time").alias("valid_from"), F.count("*").alias("sales_count"))

    # A day's first run goes on with the last one of the day before if nothing changed in between.
    days = runs.groupBy("client_id", "_day").agg(F.min_by("_as", "_run").alias("_first"), F.max_by("_as", "_run").alias("_last"), F.max("_run").alias("_changes"))
    by_day = Window.partitionBy("client_id").orderBy("_day")
    starts = days.withColumn("_new", F.coalesce(F.lag("_last").over(by_day) != F.col("_first"), F.lit(False)).cast("long"))
    starts = starts.select("client_id", "_day", (F.sum(F.col("_new") + F.col("_changes")).over(by_day) - F.col("_changes")).alias("_start"))
    periods = runs.join(starts, ["client_id", "_day"]).groupBy("client_id", (F.col("_start") + F.col("_run")).alias("_period")).agg(
        F.first("_as").alias("_as"), F.min("valid_from").alias("valid_from"), F.sum("sales_count").alias("sales_count"))
    following = periods.select("client_id", (F.col("_period") - 1).alias("_period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["client_id", "_period"], "left").select("client_id", "_as.pays", "_as.segment", "valid_from", "valid_to", "sales_count")


def reactivations(clean: DataFrame, times: float = 3.0) -> DataFrame:
    """Gaps between purchase dates of more than ``times`` the customer's median gap, by the date that ended them.

    Sales are reduced to distinct dates first, so a customer has a row per day at most.
    """
    dates = dated_sales(clean).select("client_id", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("client_id").orderBy("date"))
    gaps = dates.withColumn("previous_purchase", before).where("previous_purchase is not null").withColumn("gap_days", F.datediff("date", "previous_purchase"))
    usual = gaps.withColumn("usual_gap_days", F.median("gap_days").over(Window.partitionBy("client_id")))
    return usual.where(F.col("gap_days") > times * F.col("usual_gap_days")).select(
        "client_id", F.col("date").alias("returned_on"), "previous_purchase", "gap_days", "usual_gap_days")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many bought in each later month, and for how much.

    Sales are added up per customer and month before customers are followed.
    """
    months = dated_sales(clean).groupBy("client_id", F.trunc("date", "month").alias("month")).agg(sum_cents("montant").alias("_cents"))
    followed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("client_id")))
    active = followed.groupBy("cohort_month", "month").agg(F.count("*").alias("active_customers"), F.sum("_cents").alias("_cents"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_percent"), from_cents("_cents").alias("revenue"))


# Reference SQL (DuckDB) for the reports above, over sale_messages.
ATTRIBUTE_HISTORY_SQL = WITH_CONFORMED_SQL.rstrip() + """,
ordered AS (
  SELECT *, ROW_NUMBER() OVER w AS k, pays IS DISTINCT FROM lag(pays) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w AS fresh
  FROM conformed WHERE client_id IS NOT NULL AND pays IS NOT NULL AND segment IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY event_time, "partition", "offset")),
numbered AS (SELECT *, SUM(CAST(fresh AS INTEGER)) OVER (PARTITION BY client_id ORDER BY k) AS period FROM ordered),
periods AS (
  SELECT client_id, period, any_value(pays) AS pays, any_value(segment) AS segment, MIN(event_time) AS valid_from, COUNT(*) AS sales_count
  FROM numbered GROUP BY client_id, period)
SELECT client_id, pays, segment, valid_from, lead(valid_from) OVER (PARTITION BY client_id ORDER BY period) AS valid_to, sales_count FROM periods
"""

REACTIVATIONS_SQL = WITH_CLEAN_SQL.rstrip() + """,
dates AS (SELECT DISTINCT client_id, sale_date FROM clean WHERE client_id IS NOT NULL AND sale_date IS NOT NULL),
gaps AS (SELECT *, lag(sale_date) OVER (PARTITION BY client_id ORDER BY sale_date) AS previous FROM dates),
usual AS (SELECT client_id, median(sale_date - previous) AS days FROM gaps WHERE previous IS NOT NULL GROUP BY client_id)
SELECT client_id, sale_date AS returned_on, previous AS previous_purchase, CAST(sale_date - previous AS INTEGER) AS gap_days, CAST(days AS DOUBLE) AS usual_gap_days
FROM gaps JOIN usual USING (client_id) WHERE sale_date - previous > 3 * days
"""

COHORT_RETENTION_SQL = WITH_CLEAN_SQL.rstrip() + """,
sales AS (SELECT client_id, date_trunc('month', sale_date) AS m, montant FROM clean WHERE client_id IS NOT NULL AND sale_date IS NOT NULL),
cohorts AS (SELECT client_id, MIN(m) AS c FROM sales GROUP BY client_id),
sizes AS (SELECT c, COUNT(*) AS n FROM cohorts GROUP BY c)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, n AS cohort_size,
       COUNT(DISTINCT client_id) AS active_customers, COUNT(DISTINCT client_id) * 100.0 / n AS retention_percent,
       CAST(SUM(CAST(montant AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM sales JOIN cohorts USING (client_id) JOIN sizes USING (c) GROUP BY c, m, n
"""
