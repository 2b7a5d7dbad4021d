"""Keeps the five published tables current: each cycle takes in new messages and updates what they touch.

A cycle never reads the sales history. New rows are added to the two large tables, and sums over
them are added to those of the aggregates. Two more tables make that exact: the customers already
counted in each monthly group, and the sums behind each product's mean quantity.

All tables of a cycle are published at once, after they were read back and their revenues agree. A cycle
that fails before that changes nothing for readers, and running it again is safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.functions.money import exact_sum, sum_cents
from caisse.operators import metrics
from caisse.operators.clean import clean_sales
from caisse.operators.decode import run_time, to_bronze
from caisse.schemas import BRONZE_SCHEMA, CLEAN_SCHEMA, HOURLY_SCHEMA, MONTHLY_SCHEMA, PRODUCT_SUMMARY_SCHEMA
from caisse.sources.sinks import run_concurrently
from caisse.sources.versions import TableSet

BRONZE, CLEAN, MONTHLY, PRODUCTS, HOURLY = "ventes_stream", "ventes_clean", "ventes_aggreges", "top_produits", "hourly_sales"
OLD_BRONZE, OLD_CLEAN = "ventes_stream_archive", "ventes_clean_archive"
CUSTOMERS, PRODUCT_SUMS = "clients_comptes", "sommes_produits"
IDENTITY = ["partition", "offset"]
MONTHLY_KEYS, PRODUCT_KEYS = ["categorie", "pays", "mois"], ["produit_nom", "categorie"]

SCHEMAS = {
    BRONZE: BRONZE_SCHEMA, CLEAN: CLEAN_SCHEMA, MONTHLY: MONTHLY_SCHEMA, PRODUCTS: PRODUCT_SUMMARY_SCHEMA, HOURLY: HOURLY_SCHEMA,
    OLD_BRONZE: BRONZE_SCHEMA, OLD_CLEAN: CLEAN_SCHEMA,
    CUSTOMERS: T.StructType([*(MONTHLY_SCHEMA[k] for k in MONTHLY_KEYS), CLEAN_SCHEMA["client_id"]]),
    PRODUCT_SUMS: T.StructType([*(PRODUCT_SUMMARY_SCHEMA[k] for k in PRODUCT_KEYS), T.StructField("_n", T.LongType()), T.StructField("_cents", T.DoubleType()),
                                T.StructField("_q", T.LongType()), T.StructField("_qn", T.LongType())]),
}
GROWING = (BRONZE, CLEAN, CUSTOMERS)
REVENUE = {CLEAN: "montant", OLD_CLEAN: "montant", MONTHLY: "chiffre_affaires", PRODUCTS: "revenue_total", HOURLY: "revenue_total"}


def open_tables(spark: SparkSession, root: str) -> TableSet:
    """The published tables under ``root``, as they are now."""
    return TableSet(spark, root, SCHEMAS)


def run_cycle(spark: SparkSession, batch: DataFrame, root: str, at: dt.datetime | None = None) -> int:
    """Take a batch of messages into the tables under ``root``; returns how many were new.

    Messages already stored, archived ones included, are skipped. Rows and groups that the batch doesn't
    touch keep their values, run times included.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    tables = open_tables(spark, root)
    version, added = tables.write(BRONZE, _unseen(tables, to_bronze(batch, at)), order="offset", in_place=True)
    if not added and tables.versions:
        return 0
    new = _take_in(tables, version, added, at, clean_sales)
    tables.publish({name: [*(tables.versions.get(name, []) if name in GROWING else []), version] for name, version in new.items()})
    return added


def rebuild_tables(spark: SparkSession, messages: DataFrame, root: str, at: dt.datetime | None = None,
                   rule: Callable[[DataFrame, dt.datetime], DataFrame] = clean_sales) -> int:
    """Publish all tables anew from the whole topic, repeated messages included; ``rule`` turns bronze rows into sales."""
    at = at or dt.datetime.now(dt.timezone.utc)
    tables = open_tables(spark, root)
    published, tables.versions = tables.versions, {}
    version, added = tables.write(BRONZE, to_bronze(messages, at), order="offset")
    new = _take_in(tables, version, added, at, rule)
    tables.publish({**{name: [] for name in published}, **{name: [version] for name, version in new.items()}})
    return added


def _take_in(tables: TableSet, bronze: str, added: int, at: dt.datetime, rule: Callable) -> dict[str, str]:
    """Write the new version of each table that a version of new bronze rows leads to, and verify them."""
    new = {BRONZE: bronze}
    # The files of the bronze rows are of a good size and sorted, so clean sales are stored just as these lie.
    new[CLEAN], cleaned = tables.write(CLEAN, rule(tables.read(BRONZE, [bronze]), at), in_place=True)
    clean = tables.read(CLEAN, [new[CLEAN]])

    groups = counted_customers(clean)
    known = tables.read(CUSTOMERS).where(_one_of("mois", groups))
    new[CUSTOMERS], _ = tables.write(CUSTOMERS, groups.join(known, [groups[c].eqNullSafe(known[c]) for c in groups.columns], "left_anti"), order="mois")
    new_customers = tables.read(CUSTOMERS, [new[CUSTOMERS]]).groupBy(*MONTHLY_KEYS).agg(F.count("*").alias("clients_uniques"))
    new[PRODUCT_SUMS], _ = tables.write(PRODUCT_SUMS, add_sums(tables.read(PRODUCT_SUMS), metrics.product_sums(clean), PRODUCT_KEYS))

    hours = _sums_of(tables.read(HOURLY), "ventes_count", "revenue_total")
    written = run_concurrently({
        MONTHLY: lambda: tables.write(MONTHLY, _monthly(tables.read(MONTHLY), clean, new_customers, at)),
        PRODUCTS: lambda: tables.write(PRODUCTS, metrics.product_table(tables.read(PRODUCT_SUMS, [new[PRODUCT_SUMS]]))),
        HOURLY: lambda: tables.write(HOURLY, metrics.hourly_table(add_sums(hours, metrics.hourly_sums(clean), ["heure"]))),
    })
    new.update({name: version for name, (version, _) in written.items()})
    _verify(tables, new, {BRONZE: added, CLEAN: cleaned, **{name: rows for name, (_, rows) in written.items()}})
    return new


def counted_customers(clean: DataFrame) -> DataFrame:
    """The customers of each monthly group."""
    return clean.where("client_id is not null").select(*MONTHLY_KEYS, "client_id").distinct()


def _unseen(tables: TableSet, rows: DataFrame) -> DataFrame:
    """Each message once, without those already stored: only stored rows in the batch's range of offsets are read.

    Whole rows are shuffled once, by message: repeated and stored ones are then found where they are.
    """
    ends = rows.agg(F.min("offset"), F.max("offset")).first()
    rows = rows.repartition(*IDENTITY).dropDuplicates(IDENTITY)
    if ends[0] is None:
        return rows
    stored = tables.read(BRONZE).select(*IDENTITY).unionByName(tables.read(OLD_BRONZE).select(*IDENTITY))
    return rows.join(stored.where(F.col("offset").between(*ends)), IDENTITY, "left_anti")


def _one_of(column: str, rows: DataFrame):
    """A filter on the few values (months of a year, null) that a column has in ``rows``."""
    values = [r[0] for r in rows.select(column).distinct().collect()]
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() if None in values else F.lit(False))


def _sums_of(table: DataFrame, count: str, revenue: str) -> DataFrame:
    """A stored aggregate with its count and revenue as sums that can be added to."""
    return table.withColumns({"_n": F.col(count), "_cents": F.round(F.col(revenue) * 100)}).drop(count, revenue)


def add_sums(stored: DataFrame, change: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per group of two tables of sums; both hold a row for each group at most."""
    values = [c for c in change.columns if c not in keys]
    return stored.select(*keys, *values).unionByName(change).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def _monthly(stored: DataFrame, clean: DataFrame, new_customers: DataFrame, at: dt.datetime) -> DataFrame:
    """The monthly table with the new sales added; only groups that have some get a new processing time."""
    columns = ["_n", "_cents", "clients_uniques", "processed_at"]
    none = F.lit(None).cast("timestamp").alias("processed_at")
    before = _sums_of(stored, "nombre_ventes", "chiffre_affaires").select(*MONTHLY_KEYS, *columns)
    sales = clean.groupBy(*MONTHLY_KEYS).agg(F.count("*").alias("_n"), sum_cents("montant").alias("_cents"))
    sales = sales.select(*MONTHLY_KEYS, "_n", "_cents", F.lit(0).cast("long").alias("clients_uniques"), run_time(at).alias("processed_at"))
    customers = new_customers.select(*MONTHLY_KEYS, F.lit(0).cast("long").alias("_n"), F.lit(0.0).alias("_cents"), "clients_uniques", none)
    rows = before.withColumn("_new", F.lit(False)).unionByName(sales.unionByName(customers).withColumn("_new", F.lit(True)))
    merged = rows.groupBy(*MONTHLY_KEYS).agg(*[F.sum(c).alias(c) for c in columns[:3]],
                                             F.max_by("processed_at", F.when(F.col("processed_at").isNotNull(), F.col("_new"))).alias("processed_at"))
    return metrics.monthly_table(merged, "processed_at")


def _verify(tables: TableSet, new: Mapping[str, str], written: Mapping[str, int]) -> None:
    """Read back what a cycle stored; raises if rows are missing or the tables' revenues don't agree."""
    def check(name: str) -> tuple[int, float]:
        rows = tables.read(name, [new[name]])
        return tuple(rows.agg(F.count("*"), F.coalesce(sum_cents(REVENUE[name]), F.lit(0.0)) if name in REVENUE else F.lit(0.0)).first())

    found = run_concurrently({name: (lambda n=name: check(n)) for name in written})
    missing = {name: (rows, found[name][0]) for name, rows in written.items() if rows != found[name][0]}
    if missing:
        raise RuntimeError(f"rows written and read back differ: {missing}; nothing was published")
    before = tables.read(HOURLY).agg(F.coalesce(sum_cents("revenue_total"), F.lit(0.0))).first()[0]
    expected = before + found[CLEAN][1]
    if any(found[name][1] != expected for name in (MONTHLY, PRODUCTS, HOURLY)):
        raise RuntimeError(f"revenues differ: {expected} cents of sales, but {found}; nothing was published")


def table_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and revenue of each published table, archived sales included (null revenue: not a sales table)."""
    tables = open_tables(spark, root)
    parts = []
    for name in (BRONZE, CLEAN, MONTHLY, PRODUCTS, HOURLY):
        rows = tables.read(name)
        if name in (BRONZE, CLEAN):
            rows = rows.unionByName(tables.read(OLD_BRONZE if name == BRONZE else OLD_CLEAN))
        revenue = F.coalesce(exact_sum(REVENUE[name]), F.lit(0.0)) if name in REVENUE else F.lit(None).cast("double")
        parts.append(rows.agg(F.count("*").alias("row_count"), revenue.alias("revenue")).select(F.lit(name).alias("table_name"), "row_count", "revenue"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
