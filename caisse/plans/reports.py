"""Sales reports over a folder of input tables.

Each function takes a session and the folder holding the input tables, builds
the clean sales from the topic and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import clean, customers, dedupe, encode, master_data, metrics, presentation, reconcile
from caisse.operators import baskets, cube, forecast, history, loyalty, recommend, refund_matching, refunds_channels, sketches, spelling, timeseries
from caisse.operators.decode import decode_messages as decode_payloads
from caisse.plans import cycle
from caisse.session import scratch_dir
from caisse.sources import tables
from caisse.sources.sinks import path_exists, write_table


def _published(spark: SparkSession, folder: str, root: str | None, name: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A published aggregate. Without a ``root`` that holds it, it is first computed from the topic and published in a new one."""
    published = cycle.open_tables(spark, root or scratch_dir(spark, "published"))
    if not root:
        published.publish({name: [published.write(name, aggregate(tables.clean(spark, folder)))[0]]})
    return published.read(name)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_sales(tables.clean(spark, folder))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_summary(tables.clean(spark, folder))


def hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hourly_sales(tables.clean(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_products(tables.clean(spark, folder), 10)


def country_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.country_report(tables.clean(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.daily_sales(tables.clean(spark, folder))


def segment_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.segment_report(tables.clean(spark, folder), 100)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_revenue(tables.clean(spark, folder))


def overall_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.overall_statistics(tables.clean(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.country_revenue(tables.clean(spark, folder), 100)


def product_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_country_totals(tables.clean(spark, folder))


def monthly_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_sales_by_product(tables.clean(spark, folder))


def product_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.product_by_segment(tables.clean(spark, folder))


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weekday_sales(tables.clean(spark, folder))


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_value(tables.clean(spark, folder))


def category_revenue_from_monthly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Category totals from the published monthly table under ``root``."""
    return metrics.category_revenue_from_monthly(_published(spark, folder, root, cycle.MONTHLY, metrics.monthly_sales))


def ranked_products(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ranked_products(tables.clean(spark, folder), 10)


def revenue_since_day(spark: SparkSession, folder: str, day: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    return metrics.revenue_since(tables.clean(spark, folder), day)


def country_month_slice(spark: SparkSession, folder: str, month: int = 12, root: str | None = None) -> DataFrame:
    """A month's revenue by country from the published monthly table under ``root``."""
    return metrics.slice_monthly(_published(spark, folder, root, cycle.MONTHLY, metrics.monthly_sales), month)


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.hourly_series(tables.clean(spark, folder))


def hourly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.hourly_anomalies(hourly_series(spark, folder))


def monthly_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.monthly_yoy(tables.clean(spark, folder))


def monthly_product_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.monthly_product_ranks(tables.clean(spark, folder), 5)


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_monthly_customers(tables.clean(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_quantiles(tables.clean(spark, folder))


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_customers(tables.clean(spark, folder), 0.01)


def segment_share(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.share_of_total(segment_report(spark, folder), "segment_revenue")


def category_bars(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.category_bars(category_revenue(spark, folder), 50)


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.daily_bars(daily_sales(spark, folder), 10, 40)


def hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.hourly_bars(hourly_sales(spark, folder), 50)


def top5_product_bars(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.top5_product_bars(product_summary(spark, folder), 5, 20, 50)


def dashboard_top_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The best-selling products from the published product table under ``root``."""
    return presentation.dashboard_top_products(_published(spark, folder, root, cycle.PRODUCTS, metrics.product_summary), 10)


def preview_sample(spark: SparkSession, folder: str) -> DataFrame:
    return presentation.preview(tables.bronze(spark, folder), ["vente_id", "client_nom", "produit_nom", "montant", "pays"], 5)


def customer_history(spark: SparkSession, folder: str, client_id: int = 10001) -> DataFrame:
    return customers.purchase_history(tables.clean(spark, folder), client_id)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_rows(tables.clean(spark, folder))


def dedupe_by_sale_id(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe.dedupe_by_sale_id(tables.clean(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return master_data.orphan_sales(tables.clean(spark, folder), tables.customers(spark, folder))


def customer_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    return master_data.customer_attribute_drift(tables.clean(spark, folder), tables.customers(spark, folder))


def product_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    return master_data.product_attribute_drift(tables.clean(spark, folder), tables.products(spark, folder))


def price_check(spark: SparkSession, folder: str) -> DataFrame:
    return master_data.price_check(tables.clean(spark, folder), tables.products(spark, folder))


def recover_unpriced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales without a usable amount, priced from the product list."""
    return master_data.recover_unpriced_sales(tables.decoded(spark, folder), tables.products(spark, folder))


def unit_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's unit price per day, from topic and till, to date price changes."""
    return master_data.unit_price_history(
        tables.clean(spark, folder), tables.read_table(spark, folder, "till_lines"), tables.products(spark, folder))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    return master_data.enrich_sales(
        tables.clean(spark, folder), tables.customers(spark, folder), tables.products(spark, folder)
    )


def strict_clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean.strict_clean_sales(tables.bronze(spark, folder))


def rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    return clean.rejection_report(tables.bronze(spark, folder))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tables.clean(spark, folder)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.decoded(spark, folder)


def encode_sales_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_sales(tables.clean(spark, folder))


def reconcile_revenue(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Groups whose raw revenue differs from the monthly table's; with ``root``, of the tables published there."""
    if root:
        published = cycle.open_tables(spark, root)
        return reconcile.reconcile_revenue(published.read(cycle.BRONZE), published.read(cycle.MONTHLY))
    at = dt.datetime.now(dt.timezone.utc)
    bronze = tables.bronze(spark, folder, at)
    return reconcile.reconcile_revenue(bronze, metrics.monthly_sales(tables.clean(spark, folder, at), at))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.product_affinity(tables.clean(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_product_sets(tables.clean(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_scores(tables.clean(spark, folder))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_clusters(tables.clean(spark, folder))


def segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_classifier(tables.clean(spark, folder), tables.customers(spark, folder))


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.sales_forecast(tables.clean(spark, folder))


def refund_report(spark: SparkSession, folder: str) -> DataFrame:
    return refunds_channels.refund_report(tables.bronze(spark, folder))


def channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    return refunds_channels.channel_sales(tables.messages(spark, folder))


def conformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales in which every product, category, country and segment has one spelling."""
    return spelling.conformed_sales(tables.clean(spark, folder))


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each customer had which country and segment; the customer list only knows the current ones."""
    return loyalty.attribute_history(tables.clean(spark, folder))


def product_recommendations(spark: SparkSession, folder: str, before: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Ten products for every customer to buy next, learned from sales before a date."""
    return recommend.recommend_products(tables.clean(spark, folder), before)


def customer_reactivation(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who came back after a gap of more than three times their usual one."""
    return loyalty.reactivations(tables.clean(spark, folder))


def basket_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """How large baskets are in each segment and month."""
    return baskets.basket_size_report(tables.clean(spark, folder), tables.customers(spark, folder))


def double_counted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's revenue comes from messages stored or sent more than once."""
    return dedupe.double_counted_revenue(decode_payloads(tables.messages(spark, folder), keep_raw=True))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month bought again later."""
    return loyalty.cohort_retention(tables.clean(spark, folder))


def quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality per day of arrival."""
    return clean.quality_history(tables.decoded(spark, folder))


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The sale that each refund takes back, and so the refunds without one."""
    return refund_matching.match_refunds(decode_payloads(tables.messages(spark, folder), keep_raw=True))


def gold_cube(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The sales cube as stored under ``root``, or in a new folder."""
    path = f"{root or scratch_dir(spark, 'gold')}/cube_ventes"
    write_table(cube.sales_cube(tables.clean(spark, folder)), path)
    return spark.read.parquet(path)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.sales_history(tables.clean(spark, folder), tables.read_table(spark, folder, "till_lines"), tables.products(spark, folder))


def sales_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Till and topic sales in one table stored under ``root``; loading a source again adds nothing."""
    path = f"{root or scratch_dir(spark, 'history')}/historique_ventes"
    rows = _history(spark, folder)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*history.SOURCE)
        rows = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in history.SOURCE], "left_anti")
    write_table(rows, path, mode="append")
    return spark.read.parquet(path)


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How units, prices and the range of products changed each category's revenue from one year to the next."""
    return history.growth_drivers(_history(spark, folder))
