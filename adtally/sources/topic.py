"""Message topics: bounded reads and JSON publishing.

A topic is a DataFrame with the columns of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). With ``kafka.bootstrap.servers`` set the real broker is
read or written through the ``kafka`` format; otherwise Parquet files with the
same columns stand in for the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas
from adtally.sources.paths import path_exists


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of a whole topic, earliest to latest offset."""
    if kafka_options:
        return (
            spark.read.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    if path is None:
        raise ValueError("either a path or kafka options are required")
    return spark.read.schema(schemas.TOPIC).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    *,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream from its earliest offset; progress is kept by the query's checkpoint.

    ``max_per_trigger`` caps each micro-batch (offsets for Kafka, files for the
    Parquet stand-in).
    """
    if kafka_options:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    if path is None:
        raise ValueError("either a path or kafka options are required")
    reader = spark.readStream.schema(schemas.TOPIC)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(path)


def json_messages(df: DataFrame, key: Column, topic: str, columns: list[str] | None = None) -> DataFrame:
    """One schemaless JSON message per row: ``key`` text and the row as ``value``.

    Null fields are written as JSON null rather than omitted, so parsing a
    message gives back every column.
    """
    cols = columns or df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(key.cast("string").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def publish(
    messages: DataFrame,
    *,
    path: str | None = None,
    partitions: int = 3,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Append ``key, value, topic`` messages to a broker, or to Parquet files.

    Messages with the same key land in the same partition: Kafka hashes the key,
    and the file stand-in assigns ``partition = pmod(xxhash64(key), partitions)``.
    The stand-in gives each message an offset above the partition's current
    highest, increasing in write order within the partition.
    """
    if kafka_options:
        messages.select("key", "value", "topic").write.format("kafka").options(**kafka_options).save()
        return
    if path is None:
        raise ValueError("either a path or kafka options are required")
    spark = messages.sparkSession
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    keyed = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        part.alias("partition"),
    )
    # one row per topic partition: the offset the next message continues from
    if path_exists(spark, path):
        existing = spark.read.schema(schemas.TOPIC).parquet(path)
        base = existing.groupBy("partition").agg((F.max("offset") + 1).alias("base"))
    else:
        base = spark.createDataFrame([], "partition INT, base BIGINT")
    out = keyed.join(F.broadcast(base), "partition", "left").select(
        "key", "value", "topic", "partition",
        (F.coalesce(F.col("base"), F.lit(0)) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)
