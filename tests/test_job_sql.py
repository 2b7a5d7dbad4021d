"""Jobs and streams against reference SQL, with run-time columns left out of the comparison."""

import pytest

from caisse.operators import clean, dedupe
from caisse.plans import  reports

TIMES = ["date_ingestion", "processed_at"]


def test_preview_rows_come_from_bronze(spark, sf001):
    from caisse.sources import tables

    preview = reports.preview_sample(spark, sf001)
    cols = preview.columns
    assert preview.count() == 5
    assert preview.exceptAll(tables.bronze(spark, sf001).select(*cols)).count() == 0
