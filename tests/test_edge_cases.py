"""Decoding and cleaning of odd payloads, built row by row (all payloads are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from caisse.operators import metrics, presentation
from caisse.operators.clean import clean_sales, quarantine, rejection_report
from caisse.operators.decode import decode_messages, to_bronze
from helpers import envelope, sale

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def decoded_rows(spark, payloads):
    return decode_messages(envelope(spark, payloads)).orderBy("offset").collect()


def test_broken_payloads_keep_a_row_of_nulls(spark):
    rows = decoded_rows(spark, ['{"vente_id": 1, "montant": 2.5', "", None, "[]", "null", '"vente"', "42"])
    assert len(rows) == 7
    for r in rows:
        assert all(r[c] is None for c in ["vente_id", "client_id", "montant", "timestamp", "pays"])


def test_fields_that_do_not_fit_are_null_alone(spark):
    payloads = [
        '{"vente_id": "7", "client_id": 3000000000, "quantite": "2", "montant": 5.0, "pays": "France"}',
        '{"vente_id": "x", "quantite": 2.5, "montant": NaN}',
        '{"VENTE_ID": 5, "montant": 1.0, "code_promo": "X"}',
    ]
    a, b, c = decoded_rows(spark, payloads)
    assert (a.vente_id, a.client_id, a.quantite, a.montant, a.pays) == (None, None, None, 5.0, "France")
    assert b.vente_id is None and b.quantite is None and b.montant != b.montant  # NaN
    assert c.vente_id is None and c.montant == 1.0


def test_escaped_and_raw_text_decode_alike(spark):
    a, b = decoded_rows(spark, ['{"pays": "S\\u00e9n\\u00e9gal"}', '{"pays": "Sénégal"}'])
    assert a.pays == b.pays == "Sénégal"


def test_clean_rules_and_rounding(spark):
    payloads = [
        sale(vente_id=1, montant=2.675),
        sale(vente_id=2, montant=1.005),
        sale(vente_id=3, montant=0.125),
        sale(vente_id=4, montant=0.004),
        sale(vente_id=5, montant=0),
        sale(vente_id=6, montant=-3.5),
        sale(vente_id=None, montant=10.0),
        sale(vente_id=8, montant=None),
        '{"vente_id": 9, "montant": NaN}',
        sale(vente_id=10, client_id=None, quantite=0, montant=4.0),
    ]
    clean = clean_sales(to_bronze(envelope(spark, payloads), AT), AT)
    got = {r.vente_id: r.montant for r in clean.collect()}
    assert got == {1: 2.68, 2: 1.01, 3: 0.13, 4: 0.0, 10: 4.0}


def test_calendar_fields_and_zones(spark):
    payloads = [
        sale(vente_id=1, timestamp="2025-12-21T23:10:00"),
        sale(vente_id=2, timestamp="2025-12-21T23:30:00-02:00"),
        sale(vente_id=3, timestamp="2025-12-21 08:00:00"),
        sale(vente_id=4, timestamp="2025-12-21"),
        sale(vente_id=5, timestamp="bad"),
        sale(vente_id=6, timestamp="2025-12-21T23:10:00Z"),
    ]
    clean = clean_sales(to_bronze(envelope(spark, payloads), AT), AT)
    rows = {r.vente_id: (r.annee, r.mois, r.jour, r.jour_semaine, r.heure) for r in clean.collect()}
    assert rows[1] == (2025, 12, 21, "Sunday", 23)
    assert rows[2] == (2025, 12, 21, "Sunday", 1)
    assert rows[3] == (2025, 12, 21, "Sunday", 8)
    assert rows[4] == (2025, 12, 21, "Sunday", 0)
    assert rows[5] == (None, None, None, None, None)
    assert rows[6] == (2025, 12, 21, "Sunday", 23)


def test_quarantine_reasons_and_totals(spark):
    payloads = ["{bad", sale(vente_id=None), sale(montant=None), '{"vente_id": 1, "montant": NaN}',
                sale(montant=-1.0), sale(montant=3.0)]
    env = envelope(spark, payloads)
    bronze = to_bronze(env, AT)
    with_raw = bronze.join(env.select("partition", "offset", F.col("value").alias("raw_value")), ["partition", "offset"])
    q = {r.offset: r.reason for r in quarantine(with_raw).collect()}
    assert sorted(q.values()) == sorted(["unparseable", "null_sale_id", "null_amount", "non_finite_amount",
                                         "non_positive_amount"])
    assert len(q) + clean_sales(bronze, AT).count() == bronze.count()


def test_rejection_report_counts_each_rule(spark):
    payloads = [sale(montant=-1.0, client_id=None), sale(quantite=0), sale(montant=5.0)]
    report = {r.rule: r.row_count for r in rejection_report(to_bronze(envelope(spark, payloads), AT)).collect()}
    assert report == {"negative_amount": 1, "null_amount": 0, "non_finite_amount": 0, "null_customer": 1,
                      "non_positive_quantity": 1, "kept": 1}


def test_empty_input(spark):
    clean = clean_sales(to_bronze(envelope(spark, []), AT), AT)
    assert metrics.monthly_sales(clean).count() == 0
    stats = metrics.overall_statistics(clean).collect()
    assert [tuple(r) for r in stats] == [(None, 0, 0, 0)]


def test_same_month_of_two_years_is_one_group_and_ties_are_ordered(spark):
    payloads = [sale(vente_id=1, timestamp="2024-12-01T10:00:00", montant=5.0),
                sale(vente_id=2, timestamp="2025-12-01T10:00:00", montant=5.0),
                sale(vente_id=3, categorie="Sport", montant=10.0)]
    clean = clean_sales(to_bronze(envelope(spark, payloads), AT), AT)
    monthly = metrics.monthly_sales(clean).where("mois = 12").collect()
    assert len(monthly) == 1 and monthly[0].nombre_ventes == 2 and monthly[0].chiffre_affaires == 10.0
    cats = [r.categorie for r in metrics.category_revenue(clean).collect()]
    assert cats == ["Mode", "Sport"]


def test_the_largest_amount_gets_the_full_bar(spark):
    amounts = [k / 100 for k in range(1, 3000, 7)]
    rows = spark.createDataFrame([(a, a) for a in amounts], "g double, v double")
    for top in amounts[::20]:
        found = {r.v: r.bar_length for r in presentation.scale_to_max(rows.where(F.col("v") <= top), "v", 50).collect()}
        assert found == {a: round(a * 100) * 50 // round(top * 100) for a in amounts if a <= top}
    negative = spark.createDataFrame([(-2.5,), (-0.99,)], "v double")
    assert sorted(r.bar_length for r in presentation.scale_to_max(negative, "v", 50).collect()) == [-2, 0]
