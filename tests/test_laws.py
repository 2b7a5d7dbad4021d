"""Laws the outputs obey on the sf0.01 tables, and error bounds of the approximate queries."""

import datetime as dt
import math

from pyspark.sql import functions as F

from caisse.operators import decode, metrics
from caisse.plans import reports
from caisse.sources import tables

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _clean(spark, folder):
    return tables.clean(spark, folder, AT)


def test_aggregates_add_up_to_the_clean_rows(spark, sf001):
    clean = _clean(spark, sf001)
    n = clean.count()
    revenue = clean.select(F.sum(F.round(F.col("montant") * 100).cast("long"))).first()[0] / 100
    for df, col in [(metrics.monthly_sales(clean), "nombre_ventes"), (metrics.product_summary(clean), "ventes_count"),
                    (metrics.hourly_sales(clean), "ventes_count")]:
        assert df.select(F.sum(col)).first()[0] == n
    total = metrics.category_revenue(clean).select(F.sum("total_revenue")).first()[0]
    assert math.isclose(total, revenue, abs_tol=0.005)


def test_monthly_by_product_sums_to_monthly(spark, sf001):
    clean = _clean(spark, sf001)
    keys = ["categorie", "pays", "mois"]
    fine = metrics.monthly_sales_by_product(clean).groupBy(*keys).agg(
        F.sum("nombre_ventes").alias("n"), F.sum(F.round(F.col("chiffre_affaires") * 100)).alias("c")
    )
    coarse = metrics.monthly_sales(clean).select(*keys, "nombre_ventes", F.round(F.col("chiffre_affaires") * 100).alias("c2"))
    joined = fine.join(coarse, [fine[k].eqNullSafe(coarse[k]) for k in keys])
    assert joined.count() == coarse.count()
    assert joined.where((F.col("n") != F.col("nombre_ventes")) | (F.col("c") != F.col("c2"))).count() == 0


def test_dedupe_rows_leaves_one_row_per_message(spark, sf001):
    clean = _clean(spark, sf001)
    assert reports.dedupe.dedupe_rows(clean).count() == clean.select("partition", "offset").distinct().count()


def test_encoded_sales_decode_to_the_same_fields(spark, sf001):
    clean = _clean(spark, sf001)
    encoded = reports.encode.encode_sales(clean)
    env = encoded.select(F.col("value").cast("binary").alias("value"), F.lit(None).cast("timestamp").alias("timestamp"),
                         "partition", "offset")
    back = decode.decode_messages(env).drop("kafka_timestamp")
    original = clean.select(*back.columns)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_approximate_distinct_customers_within_bounds(spark, sf001):
    clean = _clean(spark, sf001)
    keys = ["categorie", "pays", "mois"]
    approx = reports.sketches.approx_monthly_customers(clean)
    exact = metrics.monthly_sales(clean).select(*keys, "clients_uniques")
    j = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys])
    bad = j.where(
        (F.col("approx_clients") < 0)
        | ((F.col("clients_uniques") >= 20) & (F.abs(F.col("approx_clients") - F.col("clients_uniques"))
                                               > 0.1 * F.col("clients_uniques")))
        | ((F.col("clients_uniques") < 20) & (F.abs(F.col("approx_clients") - F.col("clients_uniques")) > 2))
    )
    assert j.count() == exact.count() and bad.count() == 0


def test_approximate_quantiles_within_rank_error(spark, sf001):
    clean = _clean(spark, sf001)
    q = {r.categorie: r for r in reports.sketches.approx_amount_quantiles(clean).collect()}
    amounts = {}
    for r in clean.select("categorie", "montant").collect():
        amounts.setdefault(r.categorie, []).append(r.montant)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        row = q[cat]
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # Within 1% of the ranks; where no rank lies that close, the next one below or above.
            if any(abs(r - p * n) <= 0.01 * n + 1e-9 for r in range(1, n + 1)):
                assert lo - 0.01 * n - 1e-9 <= p * n <= hi + 0.01 * n + 1e-9
            else:
                assert any(lo <= r <= hi for r in (math.floor(p * n), math.ceil(p * n)))


def test_heavy_hitters_are_exact(spark, sf001):
    clean = _clean(spark, sf001)
    n = clean.count()
    expected = {r.client_id: r["count"] for r in clean.where("client_id IS NOT NULL").groupBy("client_id").count()
                .where(F.col("count") >= 0.01 * n).collect()}
    got = {r.client_id: r.estimated_count for r in reports.sketches.heavy_hitter_customers(clean).collect()}
    assert got == expected and 10001 in got


def test_segment_classifier_beats_the_majority_baseline(spark, sf001):
    out = reports.segment_classifier(spark, sf001)
    customers = tables.customers(spark, sf001).select(F.col("id").alias("client_id"), "segment")
    held = out.where("in_holdout").join(customers, "client_id")
    train = out.where("NOT in_holdout").join(customers, "client_id")
    majority = train.groupBy("segment").count().orderBy(F.desc("count")).first()["segment"]
    acc = held.select(F.avg((F.col("segment") == F.col("predicted_segment")).cast("double"))).first()[0]
    share = held.select(F.avg((F.col("segment") == F.lit(majority)).cast("double"))).first()[0]
    assert acc >= share
    seen = {r.segment for r in train.select("segment").distinct().collect()}
    assert {r.predicted_segment for r in out.select("predicted_segment").distinct().collect()} <= seen


def test_customer_clusters_cover_every_customer(spark, sf001):
    out = reports.customer_clusters(spark, sf001)
    rfm = reports.customer_rfm_scores(spark, sf001)
    assert out.count() == rfm.count() == out.select("client_id").distinct().count()
    assert out.select(F.countDistinct("cluster")).first()[0] >= 2


def test_forecast_covers_the_horizon_for_every_category(spark, sf001):
    out = reports.sales_forecast(spark, sf001)
    per_cat = out.groupBy("categorie").count().collect()
    assert per_cat and all(r["count"] == 28 for r in per_cat)
    assert out.where("forecast_revenue < 0 OR forecast_revenue IS NULL").count() == 0
