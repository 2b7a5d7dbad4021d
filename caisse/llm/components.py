"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.llm.storage import stored

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in the edges (``a``, ``b``); the component is its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour. Paths at least halve, so the number of passes follows the logarithm of the longest
    path. Minima are combined before the shuffle, so nodes with very many neighbours are no burden.
    Edges with a null end are ignored.
    """
    edges = _distinct(edges.select("a", "b").where("a <> b"))
    edges, before = _measured(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tasks = 1 + before[0] // EDGES_PER_TASK
        larger = _hang(both, edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        edges, after = _measured(_hang(larger, larger).coalesce(tasks))
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


def _distinct(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Replace each edge (``a``, ``b``) of ``moved`` by ``b`` and the smallest in ``a``'s neighbourhood, ``a`` included."""
    lowest = neighbours.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    kept = moved.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _distinct(kept.unionByName(lowest.select("a", F.col("low").alias("b"))))


def _measured(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = stored(edges, "edges")
    return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
