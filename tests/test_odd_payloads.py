"""Payloads that must neither stop a report nor slip into it. All of them are made up for the test."""

import datetime as dt
import random

import pytest

from caisse.operators import metrics, timeseries
from caisse.operators.clean import clean_sales, strict_clean_sales
from caisse.operators.decode import decode_messages, to_bronze
from caisse.operators.forecast import sales_forecast
from caisse.operators.sketches import approx_amount_quantiles
from helpers import envelope, sale

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_a_time_without_a_date_is_no_event_time(spark):
    bronze = to_bronze(envelope(spark, [sale(timestamp="08:30:00"), sale(timestamp="2025-03-01T08:30:00"), sale(timestamp="2025-13-01T08:30:00")]), AT)
    assert sorted(str(r.heure) for r in clean_sales(bronze, AT).collect()) == ["8", "None", "None"]
    assert sum(r.event_time is not None for r in strict_clean_sales(bronze).collect()) == 1
    assert timeseries.hourly_series(clean_sales(bronze, AT)).count() == 1


def test_only_the_bare_literal_is_nan(spark):
    payloads = [sale().replace("9.99", value) for value in ('"NaN"', '"Infinity"', '"-INF"', "NaN", "9.99", '"9.99"')]
    amounts = [r.montant for r in decode_messages(envelope(spark, [*payloads, sale().replace('"', "'")])).orderBy("offset").collect()]
    assert [str(a) for a in amounts] == ["None", "None", "None", "nan", "9.99", "None", "None"]


def test_huge_amounts_are_added_like_others(spark):
    values = [1e18, 5e17, 0.1, 0.2, 9.99, 3e10]
    clean = clean_sales(to_bronze(envelope(spark, [sale(montant=v) for v in values]), AT), AT)
    row = metrics.monthly_sales(clean, AT).first()
    assert row.nombre_ventes == len(values)
    assert row.chiffre_affaires == pytest.approx(sum(values)) and row.panier_moyen == pytest.approx(sum(values) / len(values))
    small = metrics.monthly_sales(clean.where("montant < 10"), AT).first()
    assert (small.chiffre_affaires, small.panier_moyen) == (10.29, 3.43)


def test_quantiles_lie_near_their_rank_in_groups_of_every_size(spark):
    rng = random.Random(2)
    groups = {f"g{n}": sorted(round(rng.uniform(1, 900), 2) for _ in range(n)) for n in [1, 2, 3, 7, 49, 50, 99, 139, 999, 1001, 10_000]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    for row in approx_amount_quantiles(spark.createDataFrame(rows, "categorie string, montant double")).collect():
        values = groups[row.categorie]
        n = len(values)
        assert row.sales_count == n
        for q, found in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == found]
            near = min(abs(r - q * n) for r in ranks)
            assert near <= 0.01 * n or (n < 50 and near < 1), (n, q, ranks)


def test_forecast_learns_from_all_sales_and_starts_after_the_last(spark):
    day = dt.date(2024, 1, 1)
    dates = [day + dt.timedelta(days=i) for i in range(700)]
    rows = [("a", f"{d}T10:00:00", 100.0 + 50 * (d.weekday() == 5)) for d in dates] + [("b", "2024-02-01T10:00:00", 5.0)]
    peak = [("a", f"{d}T11:00:00", 900.0) for d in dates if d.month == 12 and d.year == 2024]

    def forecast(extra):
        found = sales_forecast(spark.createDataFrame(rows + extra, "categorie string, timestamp string, montant double"), horizon=30).collect()
        assert {r.categorie for r in found} == {"a", "b"} and min(r.date for r in found) == dates[-1] + dt.timedelta(days=1)
        return sum(r.forecast_revenue for r in found if r.categorie == "a")

    assert forecast(peak) > 1.5 * forecast([])  # the next thirty days are in December
