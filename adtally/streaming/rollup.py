"""Streaming hourly rollup, job-key upserts and the topic-to-table sink.

Each runs as ``foreachBatch``: every micro-batch is an ordinary DataFrame, so
the batch jobs' transforms apply unchanged. ``foreachBatch`` is at-least-once,
so every write is keyed by the batch id and replaces what an earlier attempt of
the same batch wrote. Progress lives in the checkpoint folder, so a restarted
query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtally import schemas
from adtally.functions.conform import parse_date, parse_timestamp, round_half_up_long
from adtally.functions.eventtime import TEXT_TIME_FORMAT
from adtally.operators import enrich, events, jobs, report
from adtally.plans.hourly import metrics_from_events, write_hourly_batch
from adtally.session import keep_state_on_disk
from adtally.sources import versioned

# Returns the job keys (job_id, company_id, campaign_id, group_id) for one micro-batch.
JobKeysLoader = Callable[[], DataFrame]


def distinct_accepted_rows(stream: DataFrame) -> DataFrame:
    """Accepted rows narrowed to the metric columns, exact repeats dropped across batches.

    The streaming state keeps the key text and a 96-bit fingerprint per distinct
    accepted row.
    """
    cols = [f.name for f in schemas.TRACKING.fields]
    keep = schemas.TRACKING_METRIC_COLUMNS
    narrow = stream.where(events.accepted_filter()).select(*keep, events.rest_digest(cols).alias("_row"))
    return narrow.dropDuplicates(["create_time", "_row"]).drop("_row")


def batch_name(epoch: int) -> str:
    return f"epoch-{epoch:012d}"


def start_hourly_rollup(
    stream: DataFrame,
    load_job_keys: JobKeysLoader,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    after_batch: Callable[[int, bool], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch's partial hourly rows to the reporting table.

    ``load_job_keys`` is called for every batch, so job changes apply from the
    next batch on: pass the topic's current images
    (``jobs.job_dimension(read_topic(...))``), or, where replaying the whole
    topic each trigger is too costly, the table kept by
    :func:`start_job_key_upsert`, which holds one row per job. Late events go to their own event hour; nothing is
    dropped, because no watermark is used.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        stamp = F.to_timestamp(F.lit(_now_text()), TEXT_TIME_FORMAT)
        metrics = metrics_from_events(events.finish_accepted(batch), load_job_keys(), stamp)
        written = write_hourly_batch(metrics, report_path, batch_name(epoch))
        if after_batch is not None:
            after_batch(epoch, written)

    keep_state_on_disk(stream.sparkSession)
    writer = distinct_accepted_rows(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _now_text() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def final_rollup(report_rows: DataFrame, job_keys: DataFrame) -> DataFrame:
    """Partial rows summed per hourly grain, the mean bid recomputed from the totals.

    The company is attached anew from the current ``job_keys``: a job may have
    moved between batches, and its partial rows then name different companies.
    """
    merged = enrich.enrich_company(report.recombine(report_rows).drop("company_id"), job_keys)
    exact_bid = F.expr(
        "CAST(CASE WHEN clicks > 0 THEN ((200 * spend_hour + clicks) div (2 * clicks)) / 100.0 ELSE 0 END AS DOUBLE)"
    )
    return merged.select(
        "job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id", "group_id",
        "disqualified_application", "qualified_application", "conversion", "clicks",
        F.col("spend_hour").cast("bigint").alias("spend_hour"),
        F.lit(report.SOURCE_LABEL).alias("sources"),
    ).withColumn("bid_set", exact_bid).select(
        "job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id", "group_id",
        "disqualified_application", "qualified_application", "conversion", "clicks", "bid_set", "spend_hour", "sources",
    )


# --- job keys kept current from the job topic -------------------------------------------

IMAGE = schemas.flat_schema(
    "offset BIGINT, partition INT, timestamp TIMESTAMP, company_id BIGINT, campaign_id BIGINT, group_id BIGINT"
)
KEY_TABLE = T.StructType(
    schemas.flat_schema("job_id BIGINT, min_partition INT, max_partition INT").fields
    + [T.StructField("by_offset", IMAGE), T.StructField("by_time", IMAGE)]
)
#: Versions of the key table that a running stream leaves for readers that still have them open.
VERSIONS_KEPT = 3


def _merge_state(rows: DataFrame) -> DataFrame:
    """Fold image candidates per id: the highest-offset image, the latest image and the
    partitions seen. All three are associative, so merging batch by batch gives the
    same result as one pass over the whole topic."""
    return rows.groupBy("job_id").agg(
        F.min("min_partition").alias("min_partition"),
        F.max("max_partition").alias("max_partition"),
        F.max_by("by_offset", F.col("by_offset.offset")).alias("by_offset"),
        F.max_by("by_time", F.struct("by_time.timestamp", "by_time.partition", "by_time.offset")).alias("by_time"),
    )


def _image_candidates(topic_batch: DataFrame) -> DataFrame:
    images = jobs.valid_images(topic_batch)
    payload = F.struct("offset", "partition", "timestamp", *jobs.KEY_FIELDS)
    return images.select(
        "job_id",
        F.col("partition").alias("min_partition"),
        F.col("partition").alias("max_partition"),
        payload.alias("by_offset"),
        payload.alias("by_time"),
    )


def merge_job_images(spark: SparkSession, topic_batch: DataFrame, table_path: str) -> str | None:
    """Upsert one batch of job images into the keyed table; returns the version published.

    The merged table (six numbers and two stamps per job) is written once, to a new
    folder, and published by a marker. A crash before that leaves the old version in
    place, and replaying the batch gives the same table again.
    """
    fresh = _merge_state(_image_candidates(topic_batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if fresh.isEmpty():
            return None
        return versioned.replace(_merge_state(versioned.read_current(spark, table_path, KEY_TABLE).unionByName(fresh)), table_path)
    finally:
        fresh.unpersist()


def read_job_keys(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table as ``job_id, company_id, campaign_id, group_id``, one row per id."""
    t = versioned.read_current(spark, table_path, KEY_TABLE)
    win = F.when(F.col("min_partition") != F.col("max_partition"), F.col("by_time")).otherwise(F.col("by_offset"))
    return t.select("job_id", *[win[k].alias(k) for k in jobs.KEY_FIELDS])


def start_job_key_upsert(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the keyed table current from the job topic. Versions that this run published and
    replaced are removed, except for the last ``VERSIONS_KEPT``."""
    published: list[str] = []

    def upsert(batch: DataFrame, epoch: int) -> None:
        if version := merge_job_images(batch.sparkSession, batch, table_path):
            published.append(version)
        while len(published) > VERSIONS_KEPT:
            versioned.discard(batch.sparkSession, table_path, published.pop(0))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- metric messages inserted into the reporting table ------------------------------------

METRIC_MESSAGE = schemas.flat_schema(
    "job_id BIGINT, dates STRING, hours INT, disqualified_application BIGINT, qualified_application BIGINT, "
    "conversion BIGINT, company_id BIGINT, group_id BIGINT, campaign_id BIGINT, publisher_id BIGINT, "
    "bid_set DOUBLE, clicks BIGINT, impressions STRING, spend_hour DOUBLE, sources STRING, updated_at STRING"
)


def message_rows(messages: DataFrame) -> DataFrame:
    """Parse metric messages into reporting-table rows with the table's fixed schema.

    Fields outside the schema are ignored (no schema evolution); ``impressions``
    is dropped; spend is rounded half-up to an integer.
    """
    m = messages.select(F.from_json(F.col("value").cast("string"), METRIC_MESSAGE).alias("m")).select("m.*")
    return m.select(
        "job_id", parse_date("dates").alias("dates"), "hours", "publisher_id", "company_id", "campaign_id", "group_id",
        *[F.col(c).cast("bigint").alias(c) for c in report.COUNT_COLUMNS],
        "bid_set", round_half_up_long("spend_hour").alias("spend_hour"), "sources",
        parse_timestamp("updated_at", ("yyyy-MM-dd HH:mm:ss.SSSSSS", "yyyy-MM-dd HH:mm:ss")).alias("updated_at"),
    )


def start_topic_sink(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Insert every message as one row (no keys, no upserts); a replayed batch replaces its rows."""

    def insert(batch: DataFrame, epoch: int) -> None:
        report.write_batch(message_rows(batch), table_path, batch_name(epoch))

    writer = stream.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
