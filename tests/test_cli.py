"""The command line lists jobs and writes a report."""

import os

from caisse.__main__ import main


def test_report_written_to_a_folder(spark, sf001, scratch):
    out = os.path.join(scratch, "category_revenue")
    assert main(["report", "category_revenue", "--tables", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["categorie", "total_revenue"] and written.count() > 0
