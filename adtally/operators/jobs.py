"""Job images from the job topic: parsing, choosing the current image, auditing.

A message counts when its value is a JSON object whose top-level ``id`` is a
JSON integer. Per id the message with the highest offset wins; offsets only
order messages within one partition, so an id seen in several partitions is
settled by the latest timestamp, then the highest partition (then offset).

The winner is picked with ``max_by`` in one aggregate, which combines
partially on the map side: the topic is shuffled once, however many images an
id has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import schemas

KEY_FIELDS = ["company_id", "campaign_id", "group_id"]

#: A name that no message has, for the field behind a parsed text.
END = "end_7f3a"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def job_keys_of(text: Column) -> Column:
    """The job keys of one JSON object; NULL for any other text.

    Parsing a struct stops at the object's end and would let anything follow. So the
    text is parsed as the only element of an array, which finds a second object or words behind it,
    and as a field before another one, which must still be found: a bracket or brace too many hides it.
    """
    only = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schemas.JOB_KEYS), STRICT_JSON)
    whole = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{END}":1}}')), f"{END} int", STRICT_JSON)
    return F.when((F.size(only) == 1) & (whole[END] == 1), F.get(only, F.lit(0)))


def parse_job_images(topic: DataFrame) -> DataFrame:
    """Parse each message: ``is_null``, ``is_object`` and the four integer job keys.

    Fields that are not JSON integers (quoted, non-numeric, missing) read NULL.
    """
    parsed = topic.select(
        "partition", "offset", "timestamp",
        F.col("value").isNull().alias("is_null"),
        job_keys_of(F.col("value").cast("string")).alias("j"),
    )
    return parsed.select(
        "partition", "offset", "timestamp", "is_null", F.col("j").isNotNull().alias("is_object"),
        F.col("j.id").alias("job_id"),
        *[F.col(f"j.{k}").alias(k) for k in KEY_FIELDS],
    )


def valid_images(topic: DataFrame) -> DataFrame:
    """Messages that carry a job image: a JSON object with a top-level integer id."""
    return parse_job_images(topic).where(F.col("job_id").isNotNull()).drop("is_null", "is_object")


def _order_key() -> Column:
    return F.struct("timestamp", "partition", "offset")


def current_images(images: DataFrame) -> DataFrame:
    """The winning image per id, as ``job_id, company_id, campaign_id, group_id`` (+ order)."""
    payload = F.struct("offset", "partition", "timestamp", *KEY_FIELDS)
    agg = images.groupBy("job_id").agg(
        F.max_by(payload, F.col("offset")).alias("by_offset"),
        F.max_by(payload, _order_key()).alias("by_time"),
        (F.min("partition") != F.max("partition")).alias("multi"),
    )
    win = F.when(F.col("multi"), F.col("by_time")).otherwise(F.col("by_offset"))
    return agg.select(
        "job_id",
        *[win[k].alias(k) for k in KEY_FIELDS],
        win["partition"].alias("win_partition"),
        win["offset"].alias("win_offset"),
    )


def key_periods(images: DataFrame) -> DataFrame:
    """Which company, campaign and group each job had when: ``job_id, since, until`` and the three keys.

    An image holds from its timestamp (inclusive) to the next one's; of images with one timestamp that of the
    highest partition and offset counts. The first period has no start and the last no end (NULL), so every
    moment lies in exactly one period of a job that has images. Images that repeat the keys start no new period.
    """
    keys = F.struct(*KEY_FIELDS)
    at_once = images.groupBy("job_id", "timestamp").agg(F.max_by(keys, F.struct("partition", "offset")).alias("keys"))
    by_time = Window.partitionBy("job_id").orderBy("timestamp")
    started = at_once.withColumn("before", F.lag("keys").over(by_time)).where(~F.col("keys").eqNullSafe(F.col("before")))
    since = F.when(F.col("before").isNotNull(), F.col("timestamp"))
    return started.select("job_id", since.alias("since"), F.lead("timestamp").over(by_time).alias("until"), "keys.*")


def job_dimension(topic: DataFrame) -> DataFrame:
    """Current job keys from a full replay of the topic: one row per job id."""
    return current_images(valid_images(topic)).select("job_id", *KEY_FIELDS)


def feed_outcomes(topic: DataFrame) -> DataFrame:
    """Count messages by outcome: null_value, unparsable, no_id, superseded, kept.

    Every message lands in exactly one outcome; all five rows are always present.
    """
    parsed = parse_job_images(topic)
    valid = parsed.where(F.col("is_object") & F.col("job_id").isNotNull())
    winners = current_images(valid).select(
        F.col("win_partition").alias("partition"), F.col("win_offset").alias("offset"), F.lit(True).alias("won")
    )
    is_valid = F.col("is_object") & F.col("job_id").isNotNull()
    counts = (
        parsed.join(winners, ["partition", "offset"], "left")
        .groupBy()
        .agg(
            F.count_if(F.col("is_null")).alias("null_value"),
            F.count_if(~F.col("is_null") & ~F.col("is_object")).alias("unparsable"),
            F.count_if(F.col("is_object") & F.col("job_id").isNull()).alias("no_id"),
            F.count_if(is_valid & F.col("won").isNull()).alias("superseded"),
            F.count_if(is_valid & F.col("won").isNotNull()).alias("kept"),
        )
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("outcome"), F.col(n).cast("bigint").alias("messages"))
                    for n in ("null_value", "unparsable", "no_id", "superseded", "kept")
                ]
            )
        ).alias("o")
    ).select("o.outcome", "o.messages")


def key_changes(topic: DataFrame) -> DataFrame:
    """Jobs whose (company, campaign, group) differs between their valid images.

    ``images`` counts valid images, ``versions`` distinct key triples (NULL equal
    to NULL); first and last company come from the lowest-offset image and the
    winning image.
    """
    images = valid_images(topic)
    triple = F.struct(*KEY_FIELDS)
    per_id = images.groupBy("job_id").agg(
        F.count("*").alias("images"),
        F.count_distinct(F.to_json(triple, {"ignoreNullFields": "false"})).alias("versions"),
        F.min_by(F.col("company_id"), F.col("offset")).alias("first_company_id"),
    )
    winners = current_images(images).select("job_id", F.col("company_id").alias("last_company_id"))
    return (
        per_id.where(F.col("versions") >= 2)
        .join(winners, "job_id", "inner")
        .select("job_id", "images", "versions", "first_company_id", "last_company_id")
    )
