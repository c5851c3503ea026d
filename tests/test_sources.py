"""Sources: topic reads, versioned tables and path checks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adtally import schemas
from adtally.sources import topic
from adtally.sources.tables import read_job_topic, read_table


def test_topic_read_matches_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    via_topic = topic.read_topic(spark, "job_feed", path=os.path.join(root, "job_feed.parquet"))
    assert via_topic.schema == schemas.TOPIC
    assert via_topic.count() == read_job_topic(spark, root).count()


def test_json_messages_keep_nulls(spark, data_dir):
    rows = read_table(spark, os.path.join(data_dir, "odd"), "publisher")
    msgs = topic.json_messages(rows, F.col("id"), "pub")
    nulls = msgs.where(F.col("value").contains('"email":null')).count()
    assert nulls == rows.where(F.col("email").isNull()).count()


def test_published_metric_messages_keep_keys_in_one_partition(spark, data_dir, scratch):
    from adtally.plans import feeds, hourly
    from adtally.sources.tables import read_tracking

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = os.path.join(data_dir, "odd")
    msgs = feeds.metric_messages(hourly.hourly_metrics_frame(read_tracking(spark, root), read_job_topic(spark, root)))
    keyed = msgs.select(F.to_json(F.struct(*feeds.METRIC_KEY)).alias("key"), "value", F.lit("m").alias("topic"))
    topic.publish(keyed, path=f"{scratch}/t")
    topic.publish(keyed, path=f"{scratch}/t")
    out = spark.read.schema(schemas.TOPIC).parquet(f"{scratch}/t")
    per_key = out.groupBy("key").agg(F.countDistinct("partition").alias("p"), F.countDistinct("offset").alias("o"), F.count("*").alias("n"))
    assert per_key.where((F.col("p") != 1) | (F.col("o") != F.col("n"))).count() == 0
