"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from caisse.operators import metrics
from caisse.plans import reports
from caisse.testing import compare

CASES = [
    ("monthly_sales", reports.monthly_sales, metrics.MONTHLY_SALES_SQL, ["processed_at"]),
    ("product_summary", reports.product_summary, metrics.PRODUCT_SUMMARY_SQL, []),
    ("hourly_sales", reports.hourly_sales, metrics.HOURLY_SALES_SQL, []),
    ("top_products", reports.top_products, metrics.TOP_PRODUCTS_SQL, []),
    ("country_report", reports.country_report, metrics.COUNTRY_REPORT_SQL, []),
    ("daily_sales", reports.daily_sales, metrics.DAILY_SALES_SQL, []),
    ("segment_report", reports.segment_report, metrics.SEGMENT_REPORT_SQL, []),
    ("category_revenue", reports.category_revenue, metrics.CATEGORY_REVENUE_SQL, []),
    ("overall_statistics", reports.overall_statistics, metrics.OVERALL_STATISTICS_SQL, []),
    ("country_revenue", reports.country_revenue, metrics.COUNTRY_REVENUE_SQL, []),
    ("product_country_totals", reports.product_country_totals, metrics.PRODUCT_COUNTRY_TOTALS_SQL, []),
    ("monthly_sales_by_product", reports.monthly_sales_by_product, metrics.MONTHLY_SALES_BY_PRODUCT_SQL, []),
    ("product_by_segment", reports.product_by_segment, metrics.PRODUCT_BY_SEGMENT_SQL, []),
    ("weekday_sales", reports.weekday_sales, metrics.WEEKDAY_SALES_SQL, []),
    ("customer_value", reports.customer_value, metrics.CUSTOMER_VALUE_SQL, []),
    ("category_revenue_from_monthly", reports.category_revenue_from_monthly,
     metrics.CATEGORY_REVENUE_FROM_MONTHLY_SQL, []),
    ("ranked_products", reports.ranked_products, metrics.RANKED_PRODUCTS_SQL, []),
    ("revenue_since_day", reports.revenue_since_day, metrics.REVENUE_SINCE_DAY_SQL, []),
    ("country_month_slice", reports.country_month_slice, metrics.COUNTRY_MONTH_SLICE_SQL, []),
]


@pytest.mark.parametrize("name,query,sql,drop", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder_name, name, query, sql, drop):
    folder = f"{data_root}/{folder_name}"
    assert compare(query(spark, folder), folder, sql, drop) == []
