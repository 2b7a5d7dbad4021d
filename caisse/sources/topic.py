"""Reading the sale topic.

Deployment reads a Kafka topic through Spark's ``kafka`` source. Offline, and
in tests, the topic is a table of envelope rows with the same columns the Kafka
source returns (key, value, topic, partition, offset, timestamp,
timestampType), stored in any format Spark reads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = "earliest"
LATEST = "latest"


def read_messages(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded read of the whole topic (every partition, earliest to latest).

    ``fmt="kafka"`` takes ``source`` as the topic name and passes ``options``
    (bootstrap servers and security settings) through; offsets that were
    deleted by retention are skipped rather than failing the read.

    ``min_partitions`` spreads the decoding of a topic with few splits: Kafka
    cuts its offset ranges further, files are shuffled on (partition, offset).
    Without it the input is read in the splits it comes in, with no shuffle.
    """
    if fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", EARLIEST)
            .option("endingOffsets", LATEST)
            .option("failOnDataLoss", "false")
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(source)
    return df.repartition(min_partitions, "partition", "offset") if min_partitions else df


def partition_bounds(messages: DataFrame) -> DataFrame:
    """First and last offset present per partition (one small row per partition)."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


OffsetSpec = int | str | tuple[str, int]


def read_offset_range(
    messages: DataFrame,
    starts: Mapping[int, OffsetSpec] | OffsetSpec = EARLIEST,
    ends: Mapping[int, OffsetSpec] | OffsetSpec = LATEST,
) -> DataFrame:
    """Envelope rows whose offset lies in [start, end) of their partition.

    A spec is an offset, ``"earliest"`` (the partition's smallest offset),
    ``"latest"`` (one past its largest), or ``("earliest", k)`` /
    ``("latest", -k)`` relative to those. With mappings, partitions that are
    not named are not read. Offsets missing inside a range are skipped.
    """
    spark = messages.sparkSession
    if starts == EARLIEST and ends == LATEST:
        return messages
    bounds = partition_bounds(messages)
    if isinstance(starts, Mapping) or isinstance(ends, Mapping):
        named = (set(starts) if isinstance(starts, Mapping) else set()) | (
            set(ends) if isinstance(ends, Mapping) else set()
        )
        rows = []
        for p in sorted(named):
            s = starts.get(p, EARLIEST) if isinstance(starts, Mapping) else starts
            e = ends.get(p, LATEST) if isinstance(ends, Mapping) else ends
            rows.append((int(p), *_spec_parts(s), *_spec_parts(e)))
        ranges = spark.createDataFrame(
            rows, "partition int, s_base string, s_delta long, e_base string, e_delta long"
        ).join(bounds, "partition", "inner")
    else:
        s_base, s_delta = _spec_parts(starts)
        e_base, e_delta = _spec_parts(ends)
        ranges = bounds.select(
            "*",
            F.lit(s_base).alias("s_base"),
            F.lit(s_delta).cast("long").alias("s_delta"),
            F.lit(e_base).alias("e_base"),
            F.lit(e_delta).cast("long").alias("e_delta"),
        )
    resolved = ranges.select(
        "partition",
        _resolve(F.col("s_base"), F.col("s_delta")).alias("start_offset"),
        _resolve(F.col("e_base"), F.col("e_delta")).alias("end_offset"),
    )
    # One row per topic partition: bounded by the topic's partition count, so
    # broadcasting it is safe whatever the message volume.
    return (
        messages.join(F.broadcast(resolved), "partition", "inner")
        .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
        .drop("start_offset", "end_offset")
    )


def _spec_parts(spec: OffsetSpec) -> tuple[str, int]:
    if isinstance(spec, tuple):
        base, delta = spec
        if base not in (EARLIEST, LATEST):
            raise ValueError(f"unknown offset base {base!r}")
        return base, int(delta)
    if isinstance(spec, str):
        if spec not in (EARLIEST, LATEST):
            raise ValueError(f"unknown offset spec {spec!r}")
        return spec, 0
    return "absolute", int(spec)


def _resolve(base, delta):
    return (
        F.when(base == F.lit(EARLIEST), F.col("first_offset") + delta)
        .when(base == F.lit(LATEST), F.col("last_offset") + 1 + delta)
        .otherwise(delta)
    )
