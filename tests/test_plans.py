"""Physical plans: pruning reaches the scan and no Python runs in the aggregate reports."""

from caisse.operators import cube
from caisse.plans import reports
from caisse.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_the_payload_column(spark, sf001):
    for query in (reports.monthly_sales, reports.category_revenue, reports.hourly_sales):
        plan = _plan(query(spark, sf001))
        assert "ReadSchema: struct<value:binary>" in plan, plan


def test_reports_run_without_python(spark, sf001):
    for query in (reports.monthly_sales, reports.product_affinity, reports.customer_value, reports.hourly_series):
        plan = _plan(query(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_json_is_parsed_once_where_it_is_read(spark, sf001):
    plan = _plan(reports.monthly_sales(spark, sf001))
    assert plan.count("from_json") == 1
    assert plan.index("from_json") > plan.rindex("Exchange")


def test_product_pairs_are_counted_where_they_are_formed(spark, sf001):
    plan = _plan(reports.product_affinity(spark, sf001))
    assert "product_b" in plan and not [line for line in plan.splitlines() if "Exchange" in line and "product_b" in line]


def test_recommendations_are_scored_where_a_customers_purchases_are(spark, sf001):
    plan = _plan(reports.product_recommendations(spark, sf001))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(client_id" in line and "produit_id" in line]


def test_cube_adds_up_repeated_rows_without_a_shuffle(spark, sf001):
    plan = _plan(cube.sales_cube(tables.clean(spark, sf001)))
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(_mask" in line and "client_id" in line]
