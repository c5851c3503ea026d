"""Streaming ingest of the raw event log and its change feed.

The event log is read as a file stream: files already present form the
initial snapshot, files added later are the changes. Accepted rows are written
by event date and, within it, by micro-batch, so a batch replayed after a failure
replaces its own rows. The quarantine and the change feed use Spark's file sink,
whose commit log leaves no second copy either.

Exact repeated rows are removed across batches by comparing a batch with what
earlier ones wrote for the same dates: equal rows have the same key, and so the
same date. Only rows whose key occurs again are shuffled for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adtally import schemas
from adtally.functions.eventtime import uuid_event_time
from adtally.operators.events import bad_uuid_rows, valid_uuid_rows
from adtally.plans.ingest import ingest_rows
from adtally.sources.paths import filesystem, path_exists
from adtally.sources.topic import json_messages


def stream_source(spark: SparkSession, path: str) -> str:
    """The path to stream a table from: a folder as it is, a lone file as a one-name glob.

    The file source lists folders, so a lone file is addressed through its own.
    """
    fs, location = filesystem(spark, path)
    if fs.getFileStatus(location).isDirectory():
        return path
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def read_tracking_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TRACKING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


#: Accepted rows as they are stored.
WRITTEN = T.StructType([*schemas.INGESTED.fields, T.StructField("batch_id", T.LongType())])
#: Files that one trigger of the ingest writes for a date, at most.
FILES_PER_DATE = 4


def _apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def earlier_rows(batch: DataFrame, out_path: str, epoch: int) -> DataFrame | None:
    """What batches before ``epoch`` wrote for the dates that ``batch`` has rows of; None if nothing is written."""
    spark = batch.sparkSession
    if not path_exists(spark, out_path):
        return None
    dates = valid_uuid_rows(batch).select(F.to_date(uuid_event_time("create_time")).alias("date")).distinct()
    found = [r.date for r in dates.collect()]
    return spark.read.schema(WRITTEN).parquet(out_path).where(F.col("event_date").isin(found) & (F.col("batch_id") < epoch))


def write_accepted(batch: DataFrame, epoch: int, out_path: str) -> None:
    """Add the rows of ``batch`` that no earlier batch wrote. Writing the same batch again replaces its rows."""
    near = F.pmod(F.xxhash64("create_time"), F.lit(FILES_PER_DATE))
    (
        ingest_rows(batch, earlier_rows(batch, out_path, epoch))
        .withColumn("batch_id", F.lit(epoch).cast("bigint"))
        .repartition("event_date", near)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(out_path)
    )


def start_tracking_ingest(
    stream: DataFrame, out_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the two sinks of the ingest: accepted rows by event date, and the quarantine.

    Each trigger's rows are gathered by date, so it adds ``FILES_PER_DATE`` files to a date at most.
    """
    accepted = _apply_trigger(
        stream.writeStream.foreachBatch(lambda batch, epoch: write_accepted(batch, epoch, out_path))
        .option("checkpointLocation", f"{checkpoint}/accepted"),
        trigger,
    ).start()
    quarantine = _apply_trigger(
        bad_uuid_rows(stream).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine"),
        trigger,
    ).start(quarantine_path)
    return [accepted, quarantine]


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; surface the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """Accepted rows as written (event_date comes from the folder); none before the first batch."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], schemas.INGESTED)
    return spark.read.schema(WRITTEN).parquet(out_path).select(*schemas.INGESTED.names)


def tracking_from_messages(messages: DataFrame) -> DataFrame:
    """Event rows back from change-feed messages (batch or stream), under the fixed schema.

    Lets the rollup and the ingest consume the event log from a topic instead
    of from files.
    """
    parsed = messages.select(F.from_json(F.col("value").cast("string"), schemas.TRACKING).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schemas.TRACKING.fields])


def start_change_feed(
    stream: DataFrame, topic_path: str, checkpoint: str, topic: str = "tracking", trigger: dict | None = None
) -> StreamingQuery:
    """Publish every row of the event log, snapshot first, as a JSON message keyed by its create_time."""
    msgs = json_messages(stream, F.col("create_time"), topic)
    return _apply_trigger(
        msgs.writeStream.format("parquet").option("checkpointLocation", checkpoint), trigger
    ).start(topic_path)
