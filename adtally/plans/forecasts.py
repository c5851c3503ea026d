"""Forecasts from the hourly history.

Each job is a function of ``(spark, root)`` over the tables in ``root``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import events, rollup
from adtally.session import use_utc
from adtally.sources.tables import read_tracking

#: Weight of the latest day in the smoothed level of an hour. With 1 the forecast is the day before.
WEIGHTS = (0.05, 0.1, 0.2, 0.4, 0.7, 1.0)


def smoothed(days: np.ndarray, weight: float) -> np.ndarray:
    """For each day and the one after the last, the level of every hour from the days before it (0 for the first).

    ``days`` has a row for each day and a column for each hour. Early levels are averages of what there is.
    """
    level, seen, out = np.zeros(days.shape[1]), 0.0, [np.zeros(days.shape[1])]
    for day in days:
        level, seen = (1 - weight) * level + weight * day, (1 - weight) * seen + weight
        out.append(level / seen)
    return np.array(out)


def hourly_forecast(days: np.ndarray) -> np.ndarray:
    """``smoothed`` with, for each day, the weight whose forecasts had the least squared error on the days before it."""
    levels = np.array([smoothed(days, w) for w in WEIGHTS])
    errors = ((levels[:, 1:-1] - days[1:]) ** 2).sum(axis=2).cumsum(axis=1)
    # the first two days have no forecast before them to judge by: they follow the day before
    best = np.concatenate([[len(WEIGHTS) - 1] * min(2, len(days) + 1), errors.argmin(axis=0)])[: len(days) + 1]
    return levels[best, np.arange(len(days) + 1)]


def forecaster(first: date, last: date, tested: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Forecasts of one publisher from its clicks per day and hour, for the last ``tested`` days and the next."""
    span = (last - first).days + 1

    def work(clicks: pd.DataFrame) -> pd.DataFrame:
        days = np.zeros((span, 24))
        days[[(d - first).days for d in clicks["dates"]], clicks["hours"]] = clicks["clicks"]
        forecast = hourly_forecast(days)
        shown = range(span - tested, span + 1)
        return pd.DataFrame({
            "publisher_id": clicks["publisher_id"].iloc[0],
            "dates": [first + timedelta(days=d) for d in shown for _ in range(24)],
            "hours": [h for _ in shown for h in range(24)],
            "clicks": pd.array([int(days[d, h]) if d < span else None for d in shown for h in range(24)], "Int64"),
            "forecast": [float(forecast[d, h]) for d in shown for h in range(24)],
        })

    return work


def publisher_click_forecast(spark: SparkSession, root: str, tested: int = 7) -> DataFrame:
    """Clicks to expect from each publisher in every hour of the next day, and what would have been expected in the last week.

    The log is reduced to clicks per publisher, day and hour; a task then holds one publisher's days.
    """
    use_utc(spark)
    clicks = events.accepted_events(read_tracking(spark, root)).where(F.col("custom_track") == rollup.CLICK)
    hourly = clicks.groupBy("publisher_id", "dates", "hours").agg(F.count("*").alias("clicks"))
    first, last = hourly.agg(F.min("dates"), F.max("dates")).first()
    schema = "publisher_id bigint, dates date, hours int, clicks bigint, forecast double"
    if last is None:
        return spark.createDataFrame([], schema)
    return hourly.groupBy("publisher_id").applyInPandas(forecaster(min(first, last - timedelta(days=tested)), last, tested), schema)
