"""Clicks matched with the conversions they led to, as events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally import schemas
from adtally.functions.eventtime import uuid_event_time
from adtally.operators import events, rollup
from adtally.session import keep_state_on_disk

MATCHES = schemas.flat_schema(
    "click_key STRING, conversion_key STRING, job_id BIGINT, uid STRING, publisher_id BIGINT, click_time TIMESTAMP, conversion_time TIMESTAMP"
)


def events_of(stream: DataFrame, event_type: str, side: str, delay: str | None) -> DataFrame:
    """Accepted events of one type with a visitor, exact repeats dropped across batches."""
    rows = stream.where(events.accepted_filter() & (F.col("custom_track") == event_type) & (F.col("uid") != ""))
    narrow = rows.select(
        F.col("create_time").alias(f"{side}_key"), F.col("job_id").alias(f"{side}_job"), F.col("uid").alias(f"{side}_uid"),
        F.coalesce("publisher_id", F.lit(0)).cast("bigint").alias(f"{side}_publisher"), uuid_event_time("create_time").alias(f"{side}_time"),
        events.rest_digest([f.name for f in schemas.TRACKING.fields]).alias(f"{side}_row"),
    )
    if delay:
        narrow = narrow.withWatermark(f"{side}_time", delay)
    return narrow.dropDuplicates([f"{side}_key", f"{side}_time", f"{side}_row"]).drop(f"{side}_row")


def click_matches(stream: DataFrame, window: str = "7 days", delay: str | None = None) -> DataFrame:
    """Every click with every later conversion of its visitor on the same job within ``window``.

    Either may arrive first. By default the state keeps all events, so that one of any age finds its partner. With
    ``delay`` (how late events may come), events are forgotten once no partner can come any more, and later ones are dropped.
    """
    clicks, conversions = (events_of(stream, kind, side, delay) for kind, side in ((rollup.CLICK, "click"), (rollup.CONVERSION, "conversion")))
    led_to = F.expr(f"""
        click_job = conversion_job AND click_uid = conversion_uid
        AND conversion_time >= click_time AND conversion_time <= click_time + INTERVAL {window}
    """)
    return clicks.join(conversions, led_to).select(
        "click_key", "conversion_key", F.col("click_job").alias("job_id"), F.col("click_uid").alias("uid"),
        F.col("click_publisher").alias("publisher_id"), "click_time", "conversion_time",
    )


def start_click_matches(
    stream: DataFrame, out: str, checkpoint: str, window: str = "7 days", delay: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append each batch's new matches to Parquet files in ``out``. A restart neither loses nor repeats any."""
    keep_state_on_disk(stream.sparkSession)
    writer = click_matches(stream, window, delay).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start()
