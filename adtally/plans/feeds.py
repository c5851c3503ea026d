"""Job-topic jobs: extract new job rows, publish them, and rebuild job keys from the topic.

Each is a function of ``(spark, root)``; topics are written as Parquet files
with Kafka's columns unless broker options are given to the lower-level
functions in :mod:`adtally.sources.topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas
from adtally.operators import jobs
from adtally.plans.metrics import hourly_metrics_view
from adtally.session import run_dir, use_utc
from adtally.sources import topic as topics
from adtally.sources.paths import path_exists
from adtally.sources.tables import read_job_topic, read_table

# Default topic naming: a prefix plus the table name, and the topic metric rows go to.
TOPIC_PREFIX = "adtally.jobs."
METRICS_TOPIC = "processed-events"


def extract_since(job_rows: DataFrame, last_id: int) -> DataFrame:
    """Job rows with ``id > last_id`` (inserts only; changes to older ids are not seen).

    The predicate is on the source column, so Parquet and JDBC sources push it down.
    """
    return job_rows.where(F.col("id") > F.lit(last_id))


def read_offset(spark: SparkSession, state_path: str, default: int = 0) -> int:
    """The last id stored by a previous poll, or ``default`` on the first poll."""
    if not path_exists(spark, state_path):
        return default
    row = spark.read.schema("last_id BIGINT").json(state_path).agg(F.max("last_id")).first()
    return default if row is None or row[0] is None else int(row[0])


def poll_new_jobs(spark: SparkSession, job_rows: DataFrame, state_path: str, out_path: str) -> tuple[int, int]:
    """One poll: write rows newer than the stored last id, then store the new last id.

    Returns (previous last id, new last id). The offset is stored only after the
    rows are written, so a failed poll is simply repeated; earlier ids stay beside
    it, and the greatest counts.
    """
    last_id = read_offset(spark, state_path)
    new_rows = extract_since(job_rows, last_id)
    new_rows.write.mode("overwrite").parquet(out_path)
    top = spark.read.schema(new_rows.schema).parquet(out_path).agg(F.max("id")).first()[0]
    new_last = last_id if top is None else int(top)
    spark.createDataFrame([(new_last,)], "last_id BIGINT").coalesce(1).write.mode("append").json(state_path)
    return last_id, new_last


def job_topic_extract(spark: SparkSession, root: str) -> DataFrame:
    """First poll of the job table from last id 0: every row, all 30 columns unchanged."""
    out = run_dir(spark, "job_topic_extract")
    poll_new_jobs(spark, read_table(spark, root, "job"), f"{out}/offset", f"{out}/rows")
    return spark.read.schema(schemas.JOB).parquet(f"{out}/rows")


def job_messages(job_rows: DataFrame, prefix: str = TOPIC_PREFIX, table: str = "job") -> DataFrame:
    """Schemaless JSON message per job row, keyed by the id as decimal text."""
    return topics.json_messages(job_rows, F.col("id"), prefix + table, [f.name for f in schemas.JOB.fields])


def job_topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every job row to the job topic (Parquet stand-in) and return ``id, key, value``."""
    out = f"{run_dir(spark, 'job_topic_publish')}/topic"
    rows = read_table(spark, root, "job")
    topics.publish(job_messages(rows), path=out)
    published = spark.read.schema(schemas.TOPIC).parquet(out)
    key = F.col("key").cast("string")
    return published.select(key.cast("bigint").alias("id"), key.alias("key"), F.col("value").cast("string"))


def job_dimension_from_topic(spark: SparkSession, root: str) -> DataFrame:
    """Current job keys (company, campaign, group) from a full replay of the job topic."""
    return jobs.job_dimension(read_job_topic(spark, root))


def job_feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every job-topic message accounted for: kept, superseded, or dropped and why."""
    return jobs.feed_outcomes(read_job_topic(spark, root))


def job_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose company, campaign or group changed between their images in the topic."""
    return jobs.key_changes(read_job_topic(spark, root))


METRIC_KEY = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]


def metric_messages(metrics: DataFrame) -> DataFrame:
    """One JSON message per hourly metric row; dates and stamps as fixed text, nulls kept."""
    value = F.to_json(
        F.struct(*[F.col(f.name) for f in schemas.HOURLY_METRICS.fields]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss"},
    )
    return metrics.select(*METRIC_KEY, value.alias("value"))


def publish_metrics_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publish hourly metric rows to the metrics topic and return them with their key columns."""
    use_utc(spark)
    out = f"{run_dir(spark, 'publish_metrics_topic')}/topic"
    msgs = metric_messages(hourly_metrics_view(spark, root))
    keyed = msgs.select(
        F.to_json(F.struct(*METRIC_KEY), {"dateFormat": "yyyy-MM-dd"}).alias("key"),
        "value",
        F.lit(METRICS_TOPIC).alias("topic"),
    )
    topics.publish(keyed, path=out)
    back = spark.read.schema(schemas.TOPIC).parquet(out)
    value = F.col("value").cast("string")
    parsed = F.from_json(value, schemas.HOURLY_METRICS, {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss"})
    return back.select(parsed.alias("m"), value.alias("value")).select(*[F.col(f"m.{c}").alias(c) for c in METRIC_KEY], "value")
