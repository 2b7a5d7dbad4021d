"""Turns a table of raw documents into token ids for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder with the
other tables. Its result is written and read again before the next stage starts, so a lost
machine never sets a run back by more than one stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caisse.llm.decontamination import drop_leaks
from caisse.llm.pieces import default_model, encode_texts
from caisse.llm.pii import mask_personal_data
from caisse.llm.similar import keep_one_of_each
from caisse.llm.storage import stored
from caisse.llm.toxicity import drop_toxic, learn_from_tables
from caisse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the clause grammar scores as toxic."""
    return drop_toxic(docs, learn_from_tables(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, default_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_items),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
