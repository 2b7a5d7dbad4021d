"""The published tables after cycles, failed cycles and upkeep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caisse.operators import metrics
from caisse.operators.clean import clean_sales
from caisse.operators.decode import to_bronze
from caisse.plans import cycle, incremental, reports, runs, upkeep
from caisse.sources import tables
from caisse.testing import multiset
from helpers import envelope, sale

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
TABLES = (cycle.BRONZE, cycle.CLEAN, cycle.MONTHLY, cycle.PRODUCTS, cycle.HOURLY)


def rows(frame):
    return multiset(map(tuple, frame.drop("processed_at", "date_ingestion").collect()))


def expected(messages):
    bronze = to_bronze(messages, DAY[0]).dropDuplicates(["partition", "offset"])
    clean = clean_sales(bronze, DAY[0])
    return {cycle.BRONZE: bronze, cycle.CLEAN: clean, cycle.MONTHLY: metrics.monthly_sales(clean),
            cycle.PRODUCTS: metrics.product_summary(clean), cycle.HOURLY: metrics.hourly_sales(clean)}


def test_any_split_into_batches_gives_the_tables_of_one_full_run(spark, sf001, scratch):
    messages = tables.messages(spark, sf001)
    windows = runs.overlapping_windows(*runs.broker_span(messages), 3)
    for k, (start, end) in enumerate([*windows, windows[1]]):
        cycle.run_cycle(spark, incremental.broker_window(messages, start, end), scratch, DAY[k])
    stored = cycle.open_tables(spark, scratch)
    for name, table in expected(messages).items():
        assert rows(stored.read(name)) == rows(table), name
    totals = {r.table_name: (r.row_count, r.revenue) for r in cycle.table_totals(spark, scratch).collect()}
    assert totals[cycle.BRONZE] == (messages.select("partition", "offset").distinct().count(), None)
    assert len({totals[name][1] for name in TABLES[1:]}) == 1


def test_groups_without_new_sales_keep_their_run_time(spark, scratch):
    cycle.run_cycle(spark, envelope(spark, [sale(), sale(pays="Italie", client_id=None), sale(pays=None, quantite=None)]), scratch, DAY[0])
    cycle.run_cycle(spark, envelope(spark, [sale(client_id=8), sale(pays=None), sale(client_id=8)], start_offset=200), scratch, DAY[1])
    found = {r.pays: (r.nombre_ventes, r.clients_uniques, r.processed_at.day) for r in cycle.open_tables(spark, scratch).read(cycle.MONTHLY).collect()}
    assert found == {"France": (3, 2, 2), "Italie": (1, 0, 1), None: (2, 1, 2)}
    clean = cycle.open_tables(spark, scratch).read(cycle.CLEAN)
    assert {r.offset: r.processed_at.day for r in clean.collect()} == {100: 1, 101: 1, 102: 1, 200: 2, 201: 2, 202: 2}


def test_a_failed_cycle_changes_nothing(spark, scratch, monkeypatch):
    cycle.run_cycle(spark, envelope(spark, [sale()]), scratch, DAY[0])
    before = rows(cycle.table_totals(spark, scratch))
    batch = envelope(spark, [sale(), sale()], start_offset=500)
    monkeypatch.setattr(metrics, "hourly_sums", lambda clean: clean.limit(0).groupBy("heure").agg(F.count("*").alias("_n"), F.sum("montant").alias("_cents")))
    with pytest.raises(RuntimeError, match="nothing was published"):
        cycle.run_cycle(spark, batch, scratch, DAY[1])
    assert rows(cycle.table_totals(spark, scratch)) == before
    monkeypatch.undo()
    assert cycle.run_cycle(spark, batch, scratch, DAY[2]) == 2
    assert {r.row_count for r in cycle.table_totals(spark, scratch).where("table_name like 'ventes_%' and table_name <> 'ventes_aggreges'").collect()} == {3}


def test_readers_keep_the_tables_they_opened(spark, scratch):
    cycle.run_cycle(spark, envelope(spark, [sale()]), scratch, DAY[0])
    reader = cycle.open_tables(spark, scratch)
    cycle.run_cycle(spark, envelope(spark, [sale()], start_offset=500), scratch, DAY[1])
    assert reader.read(cycle.CLEAN).count() == 1 and reader.read(cycle.HOURLY).first().ventes_count == 1


def test_an_empty_topic_publishes_empty_typed_tables(spark, scratch):
    assert cycle.run_cycle(spark, envelope(spark, []), scratch) == 0
    stored = cycle.open_tables(spark, scratch)
    for name in TABLES:
        assert len(stored.folders(name)) == 1 and stored.read(name).isEmpty()
        assert spark.read.parquet(*stored.folders(name)).schema == cycle.SCHEMAS[name]


def test_upkeep_archives_old_sales_and_leaves_one_file_each(spark, scratch):
    texts = ["2024-11-03T10:00:00", "2025-02-01T10:00:00", None, "bad", "2024-12-31T23:59:59-05:00"]
    for k in range(3):
        cycle.run_cycle(spark, envelope(spark, [sale(timestamp=t, client_id=k) for t in texts], start_offset=100 * k), scratch, DAY[k])
    before = {name: multiset(map(tuple, cycle.open_tables(spark, scratch).read(name).collect())) for name in TABLES}
    sizes = {(r.table_name, r.place): (r.row_count, r.file_count) for r in upkeep.tidy_tables(spark, scratch, dt.date(2025, 1, 1)).collect()}
    assert sizes[cycle.BRONZE, "live"] == sizes[cycle.CLEAN, "live"] == (9, 1)
    assert sizes[cycle.BRONZE, "archive"] == sizes[cycle.CLEAN, "archive"] == (6, 1)
    stored = cycle.open_tables(spark, scratch)
    for name, old in ((cycle.BRONZE, cycle.OLD_BRONZE), (cycle.CLEAN, cycle.OLD_CLEAN)):
        assert multiset(map(tuple, stored.read(name).unionByName(stored.read(old)).collect())) == before[name]
    assert all(multiset(map(tuple, stored.read(name).collect())) == before[name] for name in TABLES[2:])
    upkeep.tidy_tables(spark, scratch, dt.date(2025, 1, 1))
    assert cycle.open_tables(spark, scratch).versions == stored.versions
    assert cycle.run_cycle(spark, envelope(spark, [sale(timestamp=t) for t in texts]), scratch) == 0


def test_an_archive_has_as_many_files_as_its_own_size_needs(spark, scratch, monkeypatch):
    texts = [(dt.datetime(2025, 1, 1) + dt.timedelta(minutes=977 * k)).isoformat() for k in range(400)]
    for k in range(2):
        batch = [sale(timestamp=t, vente_id=n, montant=n * 1.37 + k + 1) for n, t in enumerate(["2024-11-03T10:00:00"] * 5 + texts)]
        cycle.run_cycle(spark, envelope(spark, batch, start_offset=1000 * k), scratch, DAY[k])
    tables_ = cycle.open_tables(spark, scratch)
    monkeypatch.setattr(upkeep, "FILE_BYTES", upkeep._stored_bytes(tables_, cycle.CLEAN) // 4)
    sizes = {(r.table_name, r.place): (r.row_count, r.file_count) for r in upkeep.tidy_tables(spark, scratch, dt.date(2025, 1, 1)).collect()}
    assert sizes[cycle.BRONZE, "archive"] == sizes[cycle.CLEAN, "archive"] == (10, 1)
    assert sizes[cycle.BRONZE, "live"][0] == sizes[cycle.CLEAN, "live"][0] == 800


def test_reports_on_published_tables_never_read_the_topic(spark, sf001, scratch):
    messages = tables.messages(spark, sf001)
    cycle.rebuild_tables(spark, messages, scratch, DAY[0])
    for report in (reports.category_revenue_from_monthly, reports.country_month_slice, reports.dashboard_top_products, reports.reconcile_revenue):
        assert multiset(map(tuple, report(spark, "/no/such/folder", root=scratch).collect())) == multiset(map(tuple, report(spark, sf001).collect()))


def test_loading_the_sales_history_again_adds_nothing(spark, sf001, scratch):
    first = reports.sales_history(spark, sf001, scratch).count()
    assert first and reports.sales_history(spark, sf001, scratch).count() == first
