"""Streaming jobs as functions of ``(spark, root)``.

Each starts its query over the table's file in ``root`` with an
``availableNow`` trigger, so it consumes everything present and stops; state,
outputs and checkpoints live in a fresh run folder under the shared
``spark.checkpoint.dir``. The returned DataFrame reads the committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import jobs
from adtally.operators.report import read_report
from adtally.plans.metrics import output_growth_snapshot
from adtally.session import run_dir, use_utc
from adtally.sources.paths import path_exists
from adtally.sources.tables import read_job_topic, table_path
from adtally.sources.topic import read_topic_stream
from adtally.streaming import ingest, matches, rollup


def _job_keys_from_topic(spark: SparkSession, root: str):
    """A loader that replays the whole job topic for every micro-batch."""

    def load() -> DataFrame:
        return jobs.job_dimension(read_job_topic(spark, root))

    return load


def continuous_tracking_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event log into event-date partitions with event time; bad keys quarantined."""
    use_utc(spark)
    out = run_dir(spark, "continuous_tracking_ingest")
    stream = ingest.read_tracking_stream(spark, ingest.stream_source(spark, table_path(root, "tracking")))
    ingest.run_until_caught_up(
        ingest.start_tracking_ingest(stream, f"{out}/events", f"{out}/quarantine", f"{out}/checkpoint")
    )
    return ingest.read_ingested(spark, f"{out}/events")


def continuous_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event log through the hourly rollup; returns the appended rows merged per grain."""
    use_utc(spark)
    out = run_dir(spark, "continuous_hourly_rollup")
    stream = ingest.read_tracking_stream(spark, ingest.stream_source(spark, table_path(root, "tracking")))
    q = rollup.start_hourly_rollup(stream, _job_keys_from_topic(spark, root), f"{out}/report", f"{out}/checkpoint")
    ingest.run_until_caught_up([q])
    return rollup.final_rollup(read_report(spark, f"{out}/report"), jobs.job_dimension(read_job_topic(spark, root)))


GROWTH_LOG = "batch_id BIGINT, measured_at TIMESTAMP, total_events BIGINT"


def record_growth(spark: SparkSession, report_path: str, log_path: str, epoch: int) -> None:
    """Append the reporting table's row count after batch ``epoch`` to the growth log.

    The log is partitioned by batch, so a replayed batch replaces its own entry.
    """
    total = output_growth_snapshot(spark, report_path)
    (
        total.select(F.lit(epoch).cast("bigint").alias("batch_id"), F.current_timestamp().alias("measured_at"), "total_events")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(log_path)
    )


def run_rollup_with_growth(spark: SparkSession, stream: DataFrame, load_job_keys, out: str) -> DataFrame:
    """Run the streaming rollup into ``out`` and log the table's size after each written batch."""
    report_path, log_path = f"{out}/report", f"{out}/growth"

    def record(epoch: int, written: bool) -> None:
        if written:
            record_growth(spark, report_path, log_path, epoch)

    q = rollup.start_hourly_rollup(stream, load_job_keys, report_path, f"{out}/checkpoint", after_batch=record)
    ingest.run_until_caught_up([q])
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], GROWTH_LOG)
    return spark.read.schema(GROWTH_LOG).parquet(log_path).select("batch_id", "measured_at", "total_events")


def output_growth(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming rollup and record the reporting table's total row count after each batch."""
    use_utc(spark)
    stream = ingest.read_tracking_stream(spark, ingest.stream_source(spark, table_path(root, "tracking")))
    return run_rollup_with_growth(spark, stream, _job_keys_from_topic(spark, root), run_dir(spark, "output_growth"))


def job_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the job topic into a keyed job-key table, newest image per id."""
    out = run_dir(spark, "job_dimension_upsert")
    stream = read_topic_stream(spark, "job_feed", path=ingest.stream_source(spark, table_path(root, "job_feed")))
    q = rollup.start_job_key_upsert(stream, f"{out}/keys", f"{out}/checkpoint")
    ingest.run_until_caught_up([q])
    return rollup.read_job_keys(spark, f"{out}/keys")


def tracking_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the event log (snapshot, then later files) as JSON messages; returns the topic."""
    out = run_dir(spark, "tracking_change_feed")
    stream = ingest.read_tracking_stream(spark, ingest.stream_source(spark, table_path(root, "tracking")))
    q = ingest.start_change_feed(stream, f"{out}/topic", f"{out}/checkpoint")
    ingest.run_until_caught_up([q])
    return spark.read.parquet(f"{out}/topic").select("key", "value", "topic")


def click_conversion_stream(spark: SparkSession, root: str, window: str = "7 days") -> DataFrame:
    """Stream the event log and report each conversion with the clicks that led to it once both have arrived."""
    use_utc(spark)
    out = run_dir(spark, "click_conversion_stream")
    stream = ingest.read_tracking_stream(spark, ingest.stream_source(spark, table_path(root, "tracking")))
    ingest.run_until_caught_up([matches.start_click_matches(stream, f"{out}/matches", f"{out}/checkpoint", window)])
    return spark.read.schema(matches.MATCHES).parquet(f"{out}/matches")
