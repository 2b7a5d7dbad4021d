import os

import corpus_pipeline
from caisse.sources.tables import read_table


def test_stages_fit_together(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == before and result.where("not round_trip").count() == 0


def test_rows_with_nulls(spark, data_root):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, None, "en", None, 0), (2, "", None, "a", None)], "doc_id long, text string, lang string, source string, n_chars long")
    folder = os.path.join(data_root, "sf0.001")
    for _name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 3
