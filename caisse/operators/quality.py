"""Data-quality reports on a layer (bronze or clean rows).

Each report is one aggregate pass over a layer, reshaped into one row per
column with ``inline``; the outlier report is a second pass that joins the
layer with its own statistics (one small row per layer, keyed by layer name).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.operators.clean import WITH_CLEAN_SQL
from caisse.session import checkpoint_root


KEY_COLUMNS = ["vente_id", "client_id", "produit_id", "montant", "timestamp"]
NUMERIC_TYPES = (T.IntegerType, T.DoubleType, T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame, limit: int = 5) -> list[str]:
    """The first ``limit`` columns of type int, double, float or decimal (64-bit ints skipped)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)][:limit]


def table_summary(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and each column's 1-based position, name and type, per layer; empty layers give no rows."""
    out = None
    for layer, df in layers.items():
        spark = df.sparkSession
        cols = spark.createDataFrame(
            [(layer, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "layer string, position int, column_name string, data_type string",
        )
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("layer", F.lit(layer))
        part = cols.join(counted.where(F.col("row_count") > 0), "layer")
        out = part if out is None else out.unionByName(part)
    return out.select("layer", "position", "column_name", "data_type", "row_count")


def _profile_aggs(df: DataFrame, key_columns: list[str], numeric: list[str]):
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in key_columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"_n_{c}"),
            F.avg(v).alias(f"_mean_{c}"),
            F.stddev_samp(v).alias(f"_sd_{c}"),
            F.min(v).alias(f"_min_{c}"),
            F.max(v).alias(f"_max_{c}"),
        ]
    return aggs


def layer_profile(layer: str, df: DataFrame, key_columns: list[str] = KEY_COLUMNS, limit: int = 5) -> DataFrame:
    """One pass over a layer: row count, null counts of the key columns and numeric statistics.

    Returns one row per (layer, column) with every figure; columns not in a
    report carry nulls for that report's figures.
    """
    keys = [c for c in key_columns if c in df.columns]
    numeric = numeric_columns(df, limit)
    wide = df.agg(*_profile_aggs(df, keys, numeric))
    columns = list(dict.fromkeys(keys + numeric))
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    entries = []
    for c in columns:
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(f"_null_{c}") if c in keys else null_long).alias("null_count"),
                F.lit(c in keys).alias("_in_nulls"),
                F.lit(c in numeric).alias("_in_profile"),
                (F.col(f"_n_{c}") if c in numeric else null_long).alias("value_count"),
                (F.col(f"_mean_{c}") if c in numeric else null_double).alias("mean"),
                (F.col(f"_sd_{c}") if c in numeric else null_double).alias("stddev"),
                (F.col(f"_min_{c}") if c in numeric else null_double).alias("min"),
                (F.col(f"_max_{c}") if c in numeric else null_double).alias("max"),
            )
        )
    return wide.select(F.lit(layer).alias("layer"), F.col("_rows").alias("row_count"), F.inline(F.array(*entries))).where(
        F.col("row_count") > 0
    )


def _status(pct):
    return F.when(pct == 0, F.lit("ok")).when(pct < 5, F.lit("warn")).otherwise(F.lit("fail"))


def profiles(layers: Mapping[str, DataFrame], key_columns: list[str] = KEY_COLUMNS, limit: int = 5) -> DataFrame:
    """The first pass over every layer, materialised once.

    The result has one row per (layer, column); it is checkpointed so that the
    reports built from it, and the outlier pass that joins it, do not scan the
    layers again. Together with the outlier pass that is two scans per layer.
    """
    out = None
    for layer, df in layers.items():
        p = layer_profile(layer, df, key_columns, limit)
        out = p if out is None else out.unionByName(p)
    checkpoint_root(out.sparkSession)
    return out.checkpoint()


def null_report_from(profile: DataFrame) -> DataFrame:
    pct = F.col("null_count") * 100.0 / F.col("row_count")
    return profile.where("_in_nulls").select(
        "layer", "column_name", "null_count", pct.alias("null_percent"), _status(pct).alias("status")
    )


def numeric_profile_from(profile: DataFrame) -> DataFrame:
    return profile.where("_in_profile").select("layer", "column_name", "value_count", "mean", "stddev", "min", "max")


def outlier_report_from(profile: DataFrame, layers: Mapping[str, DataFrame], k: float = 3.0,
                        limit: int = 5) -> DataFrame:
    """Second pass: values strictly outside mean +- k stddev, per profiled column with positive stddev."""
    stats = numeric_profile_from(profile).where(
        F.col("stddev").isNotNull() & ~F.isnan("stddev") & (F.col("stddev") > 0)
    )
    out = None
    for layer, df in layers.items():
        numeric = numeric_columns(df, limit)
        if not numeric:
            continue
        # Wide one-row-per-layer statistics, joined on the layer name (a broadcast of one row).
        wide = stats.where(F.col("layer") == F.lit(layer)).groupBy("layer").agg(
            *[
                F.max(
                    F.when(F.col("column_name") == F.lit(c), F.struct("mean", "stddev", "value_count"))
                ).alias(c)
                for c in numeric
            ]
        )
        tagged = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).withColumn("layer", F.lit(layer))
        joined = tagged.join(F.broadcast(wide.select("layer", *[F.col(c).alias(f"_s_{c}") for c in numeric])), "layer")
        counts = []
        for c in numeric:
            lo = F.col(f"_s_{c}.mean") - F.lit(k) * F.col(f"_s_{c}.stddev")
            hi = F.col(f"_s_{c}.mean") + F.lit(k) * F.col(f"_s_{c}.stddev")
            counts.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"_o_{c}"))
            counts.append(F.first(f"_s_{c}.value_count", ignorenulls=True).alias(f"_vc_{c}"))
            counts.append(F.count(f"_s_{c}.stddev").alias(f"_has_{c}"))
        agg = joined.groupBy("layer").agg(*counts)
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_o_{c}").alias("outlier_count"),
                (F.col(f"_o_{c}") * 100.0 / F.col(f"_vc_{c}")).alias("outlier_percent"),
                (F.col(f"_has_{c}") > 0).alias("_has"),
            )
            for c in numeric
        ]
        part = agg.select("layer", F.inline(F.array(*entries))).where("_has").drop("_has")
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(layers: Mapping[str, DataFrame], key_columns: list[str] = KEY_COLUMNS, k: float = 3.0) -> DataFrame:
    """Null, range and outlier figures per (layer, column) in one table: two passes per layer."""
    profile = profiles(layers, key_columns)
    nulls = null_report_from(profile)
    stats = numeric_profile_from(profile)
    outliers = outlier_report_from(profile, layers, k)
    rows = profile.select("layer", "column_name", "row_count")
    return (
        rows.join(nulls, ["layer", "column_name"], "left")
        .join(stats, ["layer", "column_name"], "left")
        .join(outliers, ["layer", "column_name"], "left")
        .select(
            "layer", "column_name", "row_count", "null_count", "null_percent", "status",
            "value_count", "mean", "stddev", "min", "max", "outlier_count", "outlier_percent",
        )
    )



# Reference SQL (DuckDB) for the quality reports of bronze ('bronze') and clean rows ('silver').
_LAYERS_SQL = WITH_CLEAN_SQL + """, layers AS (
  SELECT 'bronze' AS layer, vente_id, client_id, produit_id, "timestamp", quantite, montant FROM decoded
  UNION ALL
  SELECT 'silver' AS layer, vente_id, client_id, produit_id, "timestamp", quantite, montant FROM clean
)
"""

_CHECKED = ["vente_id", "client_id", "produit_id", "montant", "timestamp"]
_PROFILED = ["vente_id", "client_id", "produit_id", "quantite", "montant"]

_NULLS_SQL = " UNION ALL ".join(
    f"SELECT layer, '{c}' AS column_name, count(*) AS row_count, count_if(\"{c}\" IS NULL) AS null_count "
    f"FROM layers GROUP BY layer" for c in _CHECKED
)
_STATS_SQL = " UNION ALL ".join(
    f"SELECT layer, '{c}' AS column_name, count(\"{c}\") AS value_count, avg(\"{c}\"::DOUBLE) AS mean, "
    f"stddev_samp(\"{c}\"::DOUBLE) AS stddev, min(\"{c}\"::DOUBLE) AS min, max(\"{c}\"::DOUBLE) AS max "
    f"FROM layers GROUP BY layer" for c in _PROFILED
)
_OUTLIERS_SQL = " UNION ALL ".join(
    f"SELECT l.layer, '{c}' AS column_name, count_if(l.\"{c}\"::DOUBLE < s.mean - 3 * s.stddev "
    f"OR l.\"{c}\"::DOUBLE > s.mean + 3 * s.stddev) AS outlier_count, max(s.value_count) AS value_count "
    f"FROM layers l JOIN stats s ON s.layer = l.layer AND s.column_name = '{c}' "
    f"WHERE s.stddev IS NOT NULL AND NOT isnan(s.stddev) AND s.stddev > 0 GROUP BY l.layer" for c in _PROFILED
)

NULL_REPORT_SQL = _LAYERS_SQL + f"""
SELECT layer, column_name, null_count, null_count * 100.0 / row_count AS null_percent,
       CASE WHEN null_count = 0 THEN 'ok' WHEN null_count * 100.0 / row_count < 5 THEN 'warn' ELSE 'fail' END AS status
FROM ({_NULLS_SQL})
"""

NUMERIC_PROFILE_SQL = _LAYERS_SQL + f"SELECT * FROM ({_STATS_SQL})"

OUTLIER_REPORT_SQL = _LAYERS_SQL + f""", stats AS ({_STATS_SQL})
SELECT layer, column_name, outlier_count, outlier_count * 100.0 / value_count AS outlier_percent
FROM ({_OUTLIERS_SQL})
"""

QUALITY_REPORT_SQL = _LAYERS_SQL + f""", nulls AS ({_NULLS_SQL}), stats AS ({_STATS_SQL}),
outliers AS ({_OUTLIERS_SQL}),
counts AS (SELECT layer, count(*) AS row_count FROM layers GROUP BY layer),
pairs AS (SELECT layer, column_name FROM nulls UNION SELECT layer, column_name FROM stats)
SELECT p.layer, p.column_name, c.row_count, n.null_count, n.null_count * 100.0 / c.row_count AS null_percent,
       CASE WHEN n.null_count IS NULL THEN NULL WHEN n.null_count = 0 THEN 'ok'
            WHEN n.null_count * 100.0 / c.row_count < 5 THEN 'warn' ELSE 'fail' END AS status,
       s.value_count, s.mean, s.stddev, s.min, s.max, o.outlier_count,
       o.outlier_count * 100.0 / o.value_count AS outlier_percent
FROM pairs p JOIN counts c USING (layer)
LEFT JOIN nulls n USING (layer, column_name)
LEFT JOIN stats s USING (layer, column_name)
LEFT JOIN outliers o USING (layer, column_name)
"""

_BRONZE_TYPES = [("vente_id", "int"), ("client_id", "int"), ("produit_id", "int"), ("timestamp", "string"),
                 ("quantite", "int"), ("montant", "double"), ("client_nom", "string"), ("produit_nom", "string"),
                 ("categorie", "string"), ("pays", "string"), ("segment", "string"),
                 ("kafka_timestamp", "timestamp"), ("partition", "int"), ("offset", "bigint"),
                 ("date_ingestion", "timestamp")]
_BRONZE_COLUMNS = _BRONZE_TYPES + [("jour", "date")]
_SILVER_COLUMNS = _BRONZE_TYPES + [("jour", "int"), ("annee", "int"), ("mois", "int"), ("jour_semaine", "string"),
                                   ("heure", "int"), ("processed_at", "timestamp")]
_SCHEMA_ROWS = ", ".join(
    [f"('bronze', {i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_BRONZE_COLUMNS)]
    + [f"('silver', {i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_SILVER_COLUMNS)]
)

TABLE_SUMMARY_SQL = WITH_CLEAN_SQL + f""",
counts AS (SELECT 'bronze' AS layer, count(*) AS row_count FROM decoded
           UNION ALL SELECT 'silver', count(*) FROM clean),
cols(layer, position, column_name, data_type) AS (VALUES {_SCHEMA_ROWS})
SELECT cols.layer, CAST(position AS INTEGER) AS position, column_name, data_type, row_count
FROM cols JOIN counts USING (layer) WHERE row_count > 0
"""
