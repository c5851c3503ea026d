"""Metric rollups over accepted events.

All counted types are measured in one conditional aggregate per grain, so the
events are shuffled once (after map-side partial aggregation) instead of once
per type and re-joined with full outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.schemas import GRAIN

CLICK, CONVERSION, QUALIFIED, UNQUALIFIED = "click", "conversion", "qualified", "unqualified"


def _is(event_type: str) -> Column:
    return F.col("custom_track") == F.lit(event_type)


def count_of(event_type: str) -> Column:
    return F.count_if(_is(event_type))


def click_spend() -> Column:
    """Sum of click bids with a NULL bid counting as 0; 0 when there are no clicks."""
    return F.coalesce(F.sum(F.when(_is(CLICK), F.coalesce(F.col("bid"), F.lit(0)).cast("bigint"))), F.lit(0).cast("bigint"))


def mean_bid(spend: str = "spend_hour", clicks: str = "clicks") -> Column:
    """spend / clicks rounded half-up to 2 places, exact on integers; 0 without clicks.

    ``(200 * spend + clicks) div (2 * clicks)`` is the half-up rounding of
    ``100 * spend / clicks`` in integer arithmetic, so no floating tie is lost.
    """
    s, c = f"`{spend}`", f"`{clicks}`"
    return F.expr(f"CAST(CASE WHEN {c} > 0 THEN ((200 * {s} + {c}) div (2 * {c})) / 100.0 ELSE 0 END AS DOUBLE)")


def type_measures() -> list[Column]:
    """clicks, spend_hour, conversion, qualified_application, disqualified_application."""
    return [
        count_of(CLICK).alias("clicks"),
        click_spend().alias("spend_hour"),
        count_of(CONVERSION).alias("conversion"),
        count_of(QUALIFIED).alias("qualified_application"),
        count_of(UNQUALIFIED).alias("disqualified_application"),
    ]


def hourly_rollup(events: DataFrame) -> DataFrame:
    """One row per hourly grain holding an accepted event, every type measured."""
    agg = events.groupBy(*GRAIN).agg(*type_measures())
    return agg.withColumn("bid_set", mean_bid())


def single_type_rollup(events: DataFrame, event_type: str, measure: str) -> DataFrame:
    """Count of one event type per grain, only grains where it occurs."""
    return events.where(_is(event_type)).groupBy(*GRAIN).agg(F.count("*").alias(measure))


def hourly_clicks(events: DataFrame) -> DataFrame:
    clicks = events.where(_is(CLICK)).groupBy(*GRAIN).agg(F.count("*").alias("clicks"), click_spend().alias("spend_hour"))
    return clicks.select(*GRAIN, mean_bid().alias("bid_set"), "clicks", "spend_hour")


def daily_rollup(events: DataFrame, key: str) -> DataFrame:
    """Daily measures per ``key``: clicks, spend, conversion and both application counts."""
    agg = events.groupBy(key, "dates").agg(*type_measures())
    return agg.select(
        key, "dates", "clicks", F.col("spend_hour").alias("spend"), "conversion",
        "qualified_application", "disqualified_application",
    )
