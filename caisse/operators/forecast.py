"""Daily revenue forecast per category.

Daily revenue per category is aggregated in Spark. Each category's whole series
(one row per day, so bounded by the calendar span) is then fitted in a pandas
function: a ridge regression with a linear trend, day-of-week effects and
waves over the year. All forecasts start after the last sale date of the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.eventtime import written_date
from caisse.functions.money import from_cents, sum_cents

FORECAST_SCHEMA = "categorie string, date date, forecast_revenue double, history_days int"


def daily_category_revenue(clean: DataFrame) -> DataFrame:
    return (
        clean.withColumn("date", written_date("timestamp"))
        .where(F.col("date").isNotNull())
        .groupBy("categorie", "date")
        .agg(sum_cents("montant").alias("_cents"))
        .select("categorie", "date", from_cents("_cents").alias("revenue"))
    )


def _design(days: np.ndarray, end: int, waves: int = 4) -> np.ndarray:
    """One row per day (counted from 1970): constant, trend in years, weekday and seasonal waves."""
    angle = 2 * np.pi * np.outer(days, np.arange(1, waves + 1)) / 365.2425
    weekday = (days[:, None] + 3) % 7 == np.arange(7)
    return np.column_stack([np.ones(len(days)), (days - end) / 365.2425, weekday, np.sin(angle), np.cos(angle)])


def _fit_and_project(horizon: int, ridge: float = 5.0):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        known = np.array(pdf["date"].tolist(), "datetime64[D]").astype(np.int64)
        end = int(np.datetime64(pdf["last_date"].iloc[0], "D").astype(np.int64))
        days = np.arange(known.min(), end + 1)
        revenue = np.zeros(len(days))
        revenue[known - days[0]] = pdf["revenue"]
        x, future = _design(days, end), np.arange(end + 1, end + 1 + horizon)
        penalty = ridge * np.eye(x.shape[1])
        penalty[0, 0] = 1e-6
        weights = np.linalg.solve(x.T @ x + penalty, x.T @ revenue)
        return pd.DataFrame({
            "categorie": pdf["categorie"].iloc[0],
            "date": future.astype("datetime64[D]").astype(object),
            "forecast_revenue": np.clip(_design(future, end) @ weights, 0.0, None),
            "history_days": len(days),
        })

    return fit


def sales_forecast(clean: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast daily revenue per category for the ``horizon`` days after the last sale of any category."""
    # The window covers one row per category and day, whatever the number of sales.
    daily = daily_category_revenue(clean).withColumn("last_date", F.max("date").over(Window.partitionBy()))
    return daily.groupBy("categorie").applyInPandas(_fit_and_project(horizon), FORECAST_SCHEMA)
