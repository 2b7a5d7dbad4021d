"""Health checks on the topic itself: offset gaps, consumer lag, redeliveries,
late events, payload schema drift, and commit-based read positions.

A topic partition can hold a large share of all messages, so nothing here
sorts a whole topic partition in one task: ordered scans are split into
fixed-size offset or time buckets and the buckets are stitched together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import event_instant
from caisse.operators.clean import EVENT_INSTANT_SQL
from caisse.operators.decode import DECODED_MESSAGES_SQL
from caisse.schemas import PAYLOAD_COLUMNS

# Offsets per bucket when a partition's offsets are scanned in order.
OFFSET_BUCKET = 1 << 16
# Broker-time bucket (seconds) for as-of lookups by commit time.
TIME_BUCKET_SECONDS = 3600


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of offsets missing between each partition's first and last offset.

    Gaps inside a bucket come from a window ordered within that bucket (bounded
    by ``bucket`` rows); gaps across buckets come from consecutive non-empty
    buckets' last and first offsets (one row per bucket).
    """
    present = messages.select("partition", "offset").where(F.col("offset").isNotNull()).distinct()
    present = present.withColumn("_b", F.floor(F.col("offset") / F.lit(bucket)))
    inner_w = Window.partitionBy("partition", "_b").orderBy("offset")
    inner = (
        present.withColumn("_prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    per_bucket = present.groupBy("partition", "_b").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last")
    )
    across_w = Window.partitionBy("partition").orderBy("_b")
    across = (
        per_bucket.withColumn("_prev_last", F.lag("_last").over(across_w))
        .where(F.col("_first") - F.col("_prev_last") > 1)
        .select("partition", (F.col("_prev_last") + 1).alias("gap_start"), (F.col("_first") - 1).alias("gap_end"))
    )
    return inner.unionByName(across).withColumn(
        "missing_count", F.col("gap_end") - F.col("gap_start") + 1
    )


def consumer_lag(commits: DataFrame, messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """How far each distinct commit was behind its partition's end at commit time."""
    c = commits.select("group_id", "partition", "committed_at", "committed_offset").distinct()
    ends = end_offsets_at(messages, c.select("partition", "committed_at").distinct(), "committed_at")
    with_end = c.join(ends, ["partition", "committed_at"], "left")
    # Pending offsets lie in [committed_offset, end_offset): scan only the offset
    # buckets of that range, so the work follows the lag, not the partition size.
    ranges = with_end.where(F.col("end_offset") > F.col("committed_offset")).select(
        "group_id", "partition", "committed_at", "committed_offset", "end_offset",
        F.explode(
            F.sequence(
                F.floor(F.col("committed_offset") / F.lit(bucket)),
                F.floor((F.col("end_offset") - 1) / F.lit(bucket)),
            )
        ).alias("_b"),
    )
    present = (
        messages.select("partition", "offset", "timestamp")
        .groupBy("partition", "offset").agg(F.min("timestamp").alias("timestamp"))
        .withColumn("_b", F.floor(F.col("offset") / F.lit(bucket)))
    )
    pending = (
        ranges.join(present, ["partition", "_b"])
        .where(
            (F.col("offset") >= F.col("committed_offset"))
            & (F.col("offset") < F.col("end_offset"))
            & (F.col("timestamp") <= F.col("committed_at"))
        )
        .groupBy("group_id", "partition", "committed_at", "committed_offset")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    keys = ["group_id", "partition", "committed_at", "committed_offset"]
    return with_end.join(pending, keys, "left").select(
        *keys,
        "end_offset",
        F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
        (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
    )


def end_offsets_at(messages: DataFrame, points: DataFrame, time_col: str) -> DataFrame:
    """(partition, time_col, end_offset): 1 + largest offset with broker time <= time_col, or null.

    Exact as-of lookup without sorting a whole topic partition. Whole earlier
    hours come from a running maximum over one row per (partition, hour); the
    point's own hour comes from a join with that hour's messages only.
    """
    msgs = messages.select("partition", "offset", "timestamp", _hour_bucket("timestamp").alias("_h"))
    hourly = msgs.groupBy("partition", "_h").agg(F.max("offset").alias("_hmax")).withColumn("_pt", F.lit(0))
    pts = points.select("partition", time_col).distinct().withColumn("_h", _hour_bucket(time_col))
    marks = pts.select("partition", "_h").distinct().select(
        "partition", "_h", F.lit(None).cast("long").alias("_hmax"), F.lit(1).alias("_pt")
    )
    # A point's hour sorts before that hour's own maximum, so only earlier hours count.
    w = (
        Window.partitionBy("partition")
        .orderBy(F.col("_h"), F.col("_pt").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = (
        hourly.unionByName(marks)
        .withColumn("_earlier", F.max("_hmax").over(w))
        .where(F.col("_pt") == 1)
        .select("partition", "_h", "_earlier")
    )
    same = (
        pts.join(msgs, ["partition", "_h"])
        .where(F.col("timestamp") <= F.col(time_col))
        .groupBy("partition", time_col)
        .agg(F.max("offset").alias("_same"))
    )
    return (
        pts.join(earlier, ["partition", "_h"], "left")
        .join(same, ["partition", time_col], "left")
        .select("partition", time_col, (F.greatest("_earlier", "_same") + 1).alias("end_offset"))
    )


def _hour_bucket(col: str) -> Column:
    return F.floor(F.unix_seconds(F.col(col)) / F.lit(TIME_BUCKET_SECONDS))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Payloads found at two or more distinct (partition, offset) pairs.

    Hashes tell which payloads may have copies, so that only those few are shuffled and compared.
    """
    rows = messages.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "value", "partition", "offset", "timestamp", F.xxhash64("value").alias("_hash")
    )
    place = F.struct("partition", "offset")
    repeated = rows.groupBy("_hash").agg(F.min(place).alias("_low"), F.max(place).alias("_high")).where("_low <> _high")
    rows = rows.join(repeated, "_hash", "left_semi")
    # Collapse re-landed rows first (same pair), so each copy is one row.
    copies = rows.groupBy("value", "partition", "offset").agg(
        F.min("timestamp").alias("t_min"), F.max("timestamp").alias("t_max")
    )
    agg = copies.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("t_min", "partition", "offset")).alias("_first"),
        F.min("t_min").alias("first_seen"),
        F.max("t_max").alias("last_seen"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "first_seen",
        "last_seen",
    )


def late_arrivals(decoded: DataFrame, max_delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Messages whose event time is more than ``max_delay`` before their broker time."""
    limit_us = int(max_delay.total_seconds() * 1_000_000)
    ev = decoded.select("partition", "offset", "kafka_timestamp", event_instant("timestamp").alias("event_time"))
    delay_us = F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")
    return (
        ev.where(F.col("event_time").isNotNull() & (delay_us > F.lit(limit_us)))
        .dropDuplicates(["partition", "offset"])
        .select("partition", "offset", "event_time", "kafka_timestamp", (delay_us / 1e6).alias("delay_seconds"))
    )


EXPECTED_KEYS = PAYLOAD_COLUMNS


# Bare non-finite number tokens (NaN, Infinity) that the payload decoder accepts
# but Spark's key listing does not; they are read as 0 when listing keys.
_NON_FINITE_TOKEN = r"([:\[,]\s*)[+-]?(NaN|Infinity|INF)(\s*[,}\]])"


def payload_keys(value: Column | str = "value") -> Column:
    """Top-level keys of a JSON object payload; null when it is not a JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    return F.json_object_keys(F.regexp_replace(v.cast("string"), _NON_FINITE_TOKEN, "$10$3"))


def key_drift_events(messages: DataFrame, expected: list[str] = EXPECTED_KEYS) -> DataFrame:
    """One row per (message, key, kind) where a key is unexpected or an expected key is missing."""
    exp = F.array(*[F.lit(k) for k in expected])
    # Keys come out of a generator so that the filter and both set differences
    # below read one computed column instead of listing the keys three times.
    keyed = messages.select(
        "timestamp", F.inline(F.array(F.struct(payload_keys("value").alias("_keys"))))
    ).where(F.col("_keys").isNotNull())
    drift = F.concat(
        F.transform(F.array_except("_keys", exp), lambda k: F.struct(k.alias("key_name"), F.lit("unexpected").alias("kind"))),
        F.transform(F.array_except(exp, "_keys"), lambda k: F.struct(k.alias("key_name"), F.lit("missing").alias("kind"))),
    )
    return keyed.select("timestamp", F.explode(drift).alias("_d")).select("_d.key_name", "_d.kind", "timestamp")


def schema_drift(messages: DataFrame, expected: list[str] = EXPECTED_KEYS) -> DataFrame:
    """Counts of unexpected and missing payload keys, with first and last broker time seen."""
    return (
        key_drift_events(messages, expected)
        .groupBy("key_name", "kind")
        .agg(
            F.count(F.lit(1)).alias("message_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def latest_commits(commits: DataFrame, group_id: str, at_or_before: dt.datetime | None = None) -> DataFrame:
    """Per partition, the offset of the group's latest commit (by time, then the larger offset).

    Commits are few per partition compared with messages; a max over a struct is
    a partial aggregate, so even a partition with many commits is combined map-side.
    """
    c = commits.where(F.col("group_id") == F.lit(group_id))
    if at_or_before is not None:
        if at_or_before.tzinfo is None:
            at_or_before = at_or_before.replace(tzinfo=dt.timezone.utc)
        c = c.where(F.col("committed_at") <= F.lit(at_or_before))
    return c.groupBy("partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).getField("committed_offset").alias("resume_offset")
    )


def unread_messages(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Envelope rows at or after the group's resume point; partitions without a commit from the start."""
    # One row per topic partition, whatever the number of messages and commits.
    resume = F.broadcast(latest_commits(commits, group_id))
    joined = messages.join(resume, "partition", "left")
    return joined.where(
        F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    ).drop("resume_offset")


def committed_as_of(messages: DataFrame, commits: DataFrame, group_id: str, at: dt.datetime) -> DataFrame:
    """Envelope rows below the group's committed offset as of ``at``, one per (partition, offset)."""
    cutoff = F.broadcast(latest_commits(commits, group_id, at))  # one row per topic partition
    return (
        messages.join(cutoff, "partition", "inner")
        .where(F.col("offset") < F.col("resume_offset"))
        .drop("resume_offset")
        .dropDuplicates(["partition", "offset"])
    )


# Reference SQL (DuckDB) for the topic checks, over the views sale_messages and consumer_commits.
OFFSET_GAPS_SQL = """
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing_count
FROM (
  SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT "partition", "offset" FROM sale_messages)
) WHERE "offset" - prev > 1
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT DISTINCT group_id, "partition", timezone('UTC', committed_at) AS committed_at, committed_offset
  FROM consumer_commits
),
m AS (SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts FROM sale_messages),
e AS (
  SELECT c.group_id, c."partition", c.committed_at, c.committed_offset,
         max(m."offset") + 1 AS end_offset,
         count(DISTINCT CASE WHEN m."offset" >= c.committed_offset THEN m."offset" END) AS pending
  FROM c LEFT JOIN m ON m."partition" = c."partition" AND m.ts <= c.committed_at
  GROUP BY ALL
)
SELECT group_id, "partition", committed_at, committed_offset, end_offset, pending,
       end_offset - committed_offset AS lag_offsets
FROM e
"""

REDELIVERED_MESSAGES_SQL = """
WITH r AS (
  SELECT value, "partition", "offset", min(timezone('UTC', "timestamp")) AS t_min, max(timezone('UTC', "timestamp")) AS t_max
  FROM sale_messages WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY t_min, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies,
         min(t_min) OVER (PARTITION BY value) AS first_seen, max(t_max) OVER (PARTITION BY value) AS last_seen
  FROM r
)
SELECT value, copies, "partition" AS first_partition, "offset" AS first_offset, first_seen, last_seen
FROM ranked WHERE rn = 1 AND copies >= 2
"""

LATE_ARRIVALS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
ev AS (SELECT DISTINCT "partition", "offset", {EVENT_INSTANT_SQL} AS event_time, kafka_timestamp FROM decoded)
SELECT "partition", "offset", event_time, kafka_timestamp,
       (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM ev WHERE event_time IS NOT NULL AND epoch_us(kafka_timestamp) - epoch_us(event_time) > 3600000000
"""

_EXPECTED_KEYS_SQL = "[" + ", ".join(f"'{k}'" for k in PAYLOAD_COLUMNS) + "]"

SCHEMA_DRIFT_SQL = f"""
WITH o AS (
  SELECT timezone('UTC', "timestamp") AS ts, list_distinct(json_keys(s)) AS ks
  FROM (SELECT *, TRY(decode(value)) AS s FROM sale_messages)
  WHERE json_valid(s) AND json_type(s) = 'OBJECT'
),
events AS (
  SELECT unnest(list_filter(ks, lambda k: NOT list_contains({_EXPECTED_KEYS_SQL}, k))) AS key_name, 'unexpected' AS kind, ts FROM o
  UNION ALL
  SELECT unnest(list_filter({_EXPECTED_KEYS_SQL}, lambda k: NOT list_contains(ks, k))) AS key_name, 'missing' AS kind, ts FROM o
)
SELECT key_name, kind, count(*) AS message_count, min(ts) AS first_seen, max(ts) AS last_seen
FROM events GROUP BY key_name, kind
"""

READ_OFFSET_RANGE_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
b AS (SELECT "partition", min("offset") + 1000 AS lo FROM sale_messages GROUP BY "partition")
SELECT decoded.* FROM decoded JOIN b USING ("partition") WHERE decoded."offset" >= b.lo
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
r AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume
  FROM consumer_commits WHERE group_id = 'bronze-loader' GROUP BY "partition"
)
SELECT decoded.* FROM decoded LEFT JOIN r USING ("partition")
WHERE r.resume IS NULL OR decoded."offset" >= r.resume
"""

BRONZE_AS_OF_SQL = f"""
WITH decoded AS ({DECODED_MESSAGES_SQL}),
r AS (
  SELECT "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS cutoff
  FROM consumer_commits
  WHERE group_id = 'bronze-loader' AND committed_at <= TIMESTAMPTZ '2025-06-30 23:59:59+00'
  GROUP BY "partition"
)
SELECT DISTINCT decoded.* FROM decoded JOIN r USING ("partition") WHERE decoded."offset" < r.cutoff
"""
