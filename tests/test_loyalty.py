"""Customer histories, spellings, medians and recommendations on small rows, and their laws on the test tables."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from caisse.functions.medians import exact_medians
from caisse.operators import loyalty, spelling
from caisse.operators.clean import clean_sales
from caisse.operators.decode import to_bronze
from caisse.sources import tables
from helpers import envelope, sale

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sales(spark, payloads):
    return clean_sales(to_bronze(envelope(spark, payloads), AT), AT)


def test_the_most_frequent_spelling_wins(spark):
    names = ["Beauté", "BEAUTÉ", "beauté ", "\tBeauté", "Beaute", " ", "", None, "mode", "Mode"]
    out = spelling.conformed_sales(sales(spark, [sale(categorie=n, vente_id=k + 1) for k, n in enumerate(names)]))
    found = {r.vente_id: r.categorie for r in out.collect()}
    assert found == {1: "Beauté", 2: "Beauté", 3: "Beauté", 4: "Beauté", 5: "Beaute", 6: None, 7: None, 8: None, 9: "Mode", 10: "Mode"}


def test_agreed_spellings_agree_with_themselves(spark, sf001):
    clean = tables.clean(spark, sf001, AT).select(*spelling.NAMES)
    once = spelling.conform(clean).persist()
    again = spelling.conform(once)
    assert once.exceptAll(again).isEmpty() and once.count() == clean.count()
    for column in spelling.NAMES:
        assert once.select(column).distinct().count() == once.select(F.lower(column)).distinct().count()
    for column in ("produit_nom", "categorie", "pays"):
        assert once.select(column).distinct().count() < clean.select(column).distinct().count()


def test_periods_go_on_over_days_and_start_anew_after_changes(spark):
    rng = random.Random(3)
    start, rows = dt.datetime(2025, 1, 1), []
    for client in (1, 2):
        now, country = start, "France"
        for _ in range(120):
            now += dt.timedelta(minutes=rng.choice([1, 20, 600, 4000]))
            country = rng.choice(["France", "Italie"]) if rng.random() < (0.1 if client == 1 else 0.9) else country
            rows.append((client, now, country))
    rng.shuffle(rows)
    found = loyalty.attribute_history(sales(spark, [sale(client_id=c, timestamp=t.isoformat(), pays=p if rng.random() < 0.7 else p.upper() + " ") for c, t, p in rows]))
    expected = []
    for client in (1, 2):
        periods = []
        for _, now, country in sorted(r for r in rows if r[0] == client):
            if not periods or periods[-1][0] != country:
                periods.append([country, now, 0])
            periods[-1][2] += 1
        ends = [p[1] for p in periods[1:]] + [None]
        expected += [(client, p, "Particulier", since, until, n) for (p, since, n), until in zip(periods, ends)]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:1] + r[3:4]) == expected


def test_medians_of_any_size(spark):
    rng = random.Random(8)
    groups = {"a": [5], "b": [1, 2], None: [rng.randrange(-5000, 5000) for _ in range(777)], "c": [rng.choice([3, 4000]) for _ in range(500)]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    found = {r.g: r.m for r in exact_medians(rows, ["g"], "v", "m", width=100).collect()}
    assert found == {g: statistics.median(v) for g, v in groups.items()}
