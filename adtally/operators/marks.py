"""Progress marks: the newest event in the source and the newest write in the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.eventtime import MARK_SENTINEL, format_time, is_time_uuid, uuid_event_time


def source_high_water(tracking: DataFrame) -> DataFrame:
    """One row, ``high_water``: the latest UUID event time over all decodable rows (NULL if none).

    Every decodable row counts, whatever its type, job or stored time. The time
    is decoded before taking the maximum, since UUID text does not sort by time.
    """
    return tracking.where(is_time_uuid("create_time")).agg(F.max(uuid_event_time("create_time")).alias("high_water"))


def sink_high_water(report: DataFrame, column: str = "updated_at") -> DataFrame:
    """One row, ``high_water``: the latest non-NULL write stamp, cut to whole seconds."""
    return report.agg(F.date_trunc("second", F.max(column)).alias("high_water"))


def mark_text(high_water: DataFrame, sentinel: str | None = MARK_SENTINEL) -> DataFrame:
    """Render a one-row high water as ``mark`` text, or the sentinel when it is NULL."""
    text = format_time("high_water")
    if sentinel is not None:
        text = F.coalesce(text, F.lit(sentinel))
    return high_water.select(text.alias("mark"))


def freshness(tracking: DataFrame, report: DataFrame) -> DataFrame:
    """One row: both high waters, ``run`` (source strictly newer) and ``lag_seconds``.

    The two one-row aggregates are stacked with a union and folded by one more
    aggregate, so no join is needed to put them side by side.
    """
    src = source_high_water(tracking).select(F.col("high_water").alias("src"), F.lit(None).cast("timestamp").alias("snk"))
    snk = sink_high_water(report).select(F.lit(None).cast("timestamp").alias("src"), F.col("high_water").alias("snk"))
    both = src.unionByName(snk).agg(F.max("src").alias("source_high_water"), F.max("snk").alias("sink_high_water"))
    run = F.col("source_high_water").isNotNull() & (
        F.col("sink_high_water").isNull() | (F.col("source_high_water") > F.col("sink_high_water"))
    )
    lag = F.unix_timestamp("source_high_water") - F.unix_timestamp("sink_high_water")
    return both.select(
        "source_high_water", "sink_high_water", run.alias("run"), lag.cast("bigint").alias("lag_seconds")
    )
