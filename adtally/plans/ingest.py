"""Batch ingest of the raw event log into event-date partitions.

Accepted rows (a version-1 UUID key) are deduplicated on the whole row, given
their UUID event time and date, and written as Parquet partitioned by
``event_date``; rows whose key does not decode go, every repeat included, to a
quarantine. The write replaces only the dates it produces, so rerunning over
the same input leaves the written data unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.eventtime import uuid_event_time
from adtally.operators import keyed
from adtally.operators.events import bad_uuid_rows, valid_uuid_rows
from adtally.session import run_dir, use_utc
from adtally.sources.tables import read_tracking

INGESTED_COLUMNS = [f.name for f in schemas.TRACKING.fields] + ["event_time", "event_date"]


def ingest_rows(tracking: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Distinct decodable rows, without those in ``known``, with ``event_time`` and ``event_date``.

    Equal rows have the same ``create_time``, so the rows of keys that occur
    once are not shuffled.
    """
    t = uuid_event_time("create_time")
    return keyed.distinct_rows(valid_uuid_rows(tracking), "create_time", known).select("*", t.alias("event_time"), F.to_date(t).alias("event_date"))


def write_ingested(rows: DataFrame, out_path: str) -> None:
    """Replace the event-date partitions present in ``rows``; other dates stay as they are.

    Sorting each task's rows by date keeps one open file per task at a time.
    The rows are not reshuffled by date first: that would move the whole log a
    second time, so a task writes one file for each date it holds.
    """
    (
        rows.sortWithinPartitions("event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(out_path)
    )


def ingest_partitioned(tracking: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write accepted rows by event date and the undecodable rows to the quarantine."""
    write_ingested(ingest_rows(tracking), out_path)
    bad_uuid_rows(tracking).write.mode("overwrite").parquet(quarantine_path)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(schemas.INGESTED).parquet(out_path).select(*INGESTED_COLUMNS)


def tracking_ingest_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole event log into a fresh folder and return the accepted rows as written."""
    use_utc(spark)
    out = run_dir(spark, "tracking_ingest_partitioned")
    ingest_partitioned(read_tracking(spark, root), f"{out}/events", f"{out}/quarantine")
    return read_ingested(spark, f"{out}/events")
