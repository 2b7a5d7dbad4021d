"""Exact medians of groups of any size, from the number of rows per value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str, width: int = 1000) -> DataFrame:
    """(``keys``, ``name``): the median of whole numbers per group; of an even number, the mean of the middle two.

    Values are counted first. Counts of ranges of ``width`` values then show which range holds the middle, and only
    its values are put in order, so no task sees more than the ranges of a group or the values of a range.
    """
    counted = rows.groupBy(*keys, value).agg(F.count("*").alias("_n")).withColumn("_range", F.floor(F.col(value) / width))
    ranges = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
    group = Window.partitionBy(*keys)
    ranges = ranges.withColumns({"_until": F.sum("_in_range").over(group.orderBy("_range")), "_total": F.sum("_in_range").over(group)})
    middle = ranges.withColumns({"_low": F.expr("(_total + 1) div 2"), "_high": F.expr("(_total + 2) div 2"), "_before": F.col("_until") - F.col("_in_range")})
    middle = middle.where("_low <= _until and _high > _before")
    held = middle.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"), "_before", "_low", "_high")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = counted.join(held, [F.col("_range") == F.col("_r"), *same])
    place = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value)) + F.col("_before")
    placed = inside.withColumn("_last", place).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    def at(position: str):
        return F.max(F.when(F.col(position).between(F.col("_first"), F.col("_last")), F.col(value)))

    return placed.groupBy(*keys).agg(((at("_low") + at("_high")) / 2).alias(name))
