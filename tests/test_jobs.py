"""Properties of the writing and streaming jobs, checked against batch recomputation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adtally import schemas
from adtally.operators import events, jobs, keyed
from adtally.operators.conform import conform_campaign, conform_declared
from adtally.plans import feeds, hourly, loads
from adtally.sources import delimited
from adtally.sources.tables import read_hourly_report, read_job_topic, read_table, read_tracking
from adtally.streaming import ingest, rollup
from tests.compare import assert_same_rows

FOLDER = "odd"


@pytest.fixture(scope="module")
def root(data_dir):
    path = os.path.join(data_dir, FOLDER)
    if not os.path.exists(os.path.join(path, "tracking.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def _split_files(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` separate Parquet files, one per stream batch."""
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i}"
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _metric_rows(df):
    return df.select(
        "job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id", "group_id",
        "disqualified_application", "qualified_application", "conversion", "clicks", "bid_set", "spend_hour", "sources",
    ).collect()


def test_stream_ingest_equals_batch(spark, root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tracking = read_tracking(spark, root)
    parts = _split_files(spark, tracking, f"{scratch}/src")
    out, quarantine, ckpt = f"{scratch}/out", f"{scratch}/q", f"{scratch}/ckpt"
    stream = ingest.read_tracking_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
    ingest.run_until_caught_up(ingest.start_tracking_ingest(stream, out, quarantine, ckpt))
    got = ingest.read_ingested(spark, out)
    expected = events.valid_uuid_rows(tracking).distinct().select(
        "*", events.uuid_event_time().alias("event_time"), F.to_date(events.uuid_event_time()).alias("event_date")
    )
    assert len(parts) == 3
    assert_same_rows(got.collect(), expected.collect(), "ingest")
    assert spark.read.parquet(quarantine).count() == events.bad_uuid_rows(tracking).count()


def test_delimited_loads_round_trip(spark, root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    campaign = read_table(spark, root, "campaign")
    delimited.write_delimited(campaign, f"{scratch}/campaign", ";")
    got = loads.load_campaign_files(spark, f"{scratch}/campaign", f"{scratch}/campaign_out")
    assert_same_rows(got.collect(), conform_campaign(campaign)[0].collect(), "campaign")
    company = read_table(spark, root, "company")
    delimited.write_delimited(company, f"{scratch}/company", ",")
    got = loads.load_company_files(spark, f"{scratch}/company", f"{scratch}/company_out")
    assert_same_rows(got.collect(), conform_declared(company).collect(), "company")


def test_company_lines_with_bad_integers_are_rejected(spark, scratch):
    path = f"{scratch}/bad.csv"
    header = ",".join(f.name for f in schemas.COMPANY.fields)
    # made-up company lines for the test, one with a non-numeric integer field
    good = "1,a,,,,1,\"Acme, Inc\",1,0,x@example.test,1,1,1,1,,\"1,200\",15%,logo"
    bad = "2,a,,,,yes,B,1,0,,1,1,1,1,,,,"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    raw = delimited.read_delimited(spark, path, ",", schemas.COMPANY)
    typed, rejected = delimited.type_fields(raw, schemas.COMPANY)
    rows = typed.collect()
    assert [r["id"] for r in rows] == [1]
    assert rows[0]["name"] == "Acme, Inc" and rows[0]["flat_rate"] == "1,200"
    assert [r["id"] for r in rejected.collect()] == ["2"]


def test_job_key_upsert_equals_full_replay(spark, root, scratch):
    topic = read_job_topic(spark, root)
    _split_files(spark, topic, f"{scratch}/src")
    table, ckpt = f"{scratch}/keys", f"{scratch}/ckpt"
    stream = spark.readStream.schema(schemas.TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/src/*")
    ingest.run_until_caught_up([rollup.start_job_key_upsert(stream, table, ckpt)])
    # replaying every message again changes nothing
    rollup.merge_job_images(spark, topic, table)
    assert_same_rows(rollup.read_job_keys(spark, table).collect(), jobs.job_dimension(topic).collect(), "upsert")


def test_keyed_loads(spark, root):
    tracking = read_tracking(spark, root)
    one = keyed.one_row_per_key(tracking, "create_time")
    assert one.count() == tracking.select("create_time").distinct().count()
    assert one.exceptAll(tracking.distinct()).count() == 0
    search = read_table(spark, root, "search")
    latest = keyed.latest_listing(search)
    assert latest.count() == search.select("job_id").distinct().count()


def test_job_messages_parse_back(spark, root):
    job = read_table(spark, root, "job")
    msgs = feeds.job_messages(job)
    parsed = msgs.select(F.from_json("value", schemas.JOB).alias("j")).select("j.*")
    assert_same_rows(parsed.collect(), job.collect(), "job messages")
    assert msgs.where(F.col("key") != F.get_json_object("value", "$.id")).count() == 0


def test_approximate_jobs_within_bounds(spark, root):
    from adtally.plans import metrics

    approx = metrics.approx_unique_visitors(spark, root)
    sketch = metrics.approx_unique_visitors(spark, root, sketch=True)
    exact = events.accepted_events(read_tracking(spark, root), ["uid"]).groupBy("job_id", "dates").agg(
        F.count_distinct("uid").alias("exact")
    )
    j = approx.join(exact, ["job_id", "dates"]).collect()
    assert all(abs(r["visitors"] - r["exact"]) <= 0.1 * r["exact"] for r in j)
    js = sketch.join(exact, ["job_id", "dates"]).collect()
    assert sum(abs(r["visitors"] - r["exact"]) <= 0.05 * r["exact"] for r in js) >= 0.95 * len(js)
    quant = metrics.approx_bid_quantiles(spark, root).collect()
    bids = (
        events.accepted_events(read_tracking(spark, root))
        .where(F.col("custom_track") == "click")
        .groupBy("publisher_id")
        .agg(F.sort_array(F.collect_list(F.coalesce("bid", F.lit(0)))).alias("b"))
        .collect()
    )
    sorted_bids = {r["publisher_id"]: r["b"] for r in bids}
    for r in quant:
        b = sorted_bids[r["publisher_id"]]
        n = len(b)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(b) if v == r[col]]
            assert ranks and min(abs(k - max(target, 1)) for k in ranks) <= 0.01 * n + 1


def test_batch_ingest_is_stable_on_rerun(spark, root, scratch):
    from adtally.plans import ingest as batch_ingest

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tracking = read_tracking(spark, root)
    out, quarantine = f"{scratch}/events", f"{scratch}/q"
    batch_ingest.ingest_partitioned(tracking, out, quarantine)
    first = batch_ingest.read_ingested(spark, out).collect()
    batch_ingest.ingest_partitioned(tracking, out, quarantine)
    second = batch_ingest.read_ingested(spark, out).collect()
    assert_same_rows(second, first, "rerun")
    expected = events.valid_uuid_rows(tracking).distinct().select(
        "*", events.uuid_event_time().alias("event_time"), F.to_date(events.uuid_event_time()).alias("event_date")
    )
    assert_same_rows(first, expected.collect(), "ingest")
    accepted_in = events.valid_uuid_rows(tracking).count()
    quarantined = spark.read.parquet(quarantine).count()
    assert accepted_in + quarantined == tracking.count()


def test_published_job_topic_rebuilds_job_keys(spark, root, scratch):
    from adtally.sources import topic as topics

    job = read_table(spark, root, "job")
    path = f"{scratch}/topic"
    topics.publish(feeds.job_messages(job), path=path)
    # publishing the same rows again appends later images of the same ids
    topics.publish(feeds.job_messages(job), path=path)
    topic = spark.read.schema(schemas.TOPIC).parquet(path)
    assert topic.count() == 2 * job.count()
    per_id = topic.groupBy("key").agg(F.countDistinct("partition").alias("p"), F.countDistinct("offset").alias("o"))
    assert per_id.where((F.col("p") != 1) | (F.col("o") != 2)).count() == 0
    expected = job.select(F.col("id").alias("job_id"), "company_id", "campaign_id", "group_id")
    assert_same_rows(jobs.job_dimension(topic).collect(), expected.collect(), "topic round trip")


def test_job_extract_resumes_from_stored_id(spark, root, scratch):
    job = read_table(spark, root, "job")
    state = f"{scratch}/offset"
    first, last = feeds.poll_new_jobs(spark, job, state, f"{scratch}/rows1")
    assert first == 0 and last == job.agg(F.max("id")).first()[0]
    assert spark.read.parquet(f"{scratch}/rows1").count() == job.count()
    again, same = feeds.poll_new_jobs(spark, job, state, f"{scratch}/rows2")
    assert (again, same) == (last, last)
    assert spark.read.parquet(f"{scratch}/rows2").count() == 0


def test_empty_input_writes_nothing(spark, root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tracking, topic = read_tracking(spark, root), read_job_topic(spark, root)
    empty_report = spark.createDataFrame([], schemas.HOURLY_METRICS)
    _, _, written = hourly.run_incremental(
        spark, tracking, topic, f"{scratch}/none", empty_report, until="0001-01-01 00:00:01"
    )
    assert written is False and not os.path.exists(f"{scratch}/none")
    written = hourly.run_hourly_metrics(spark, tracking.limit(0), topic, f"{scratch}/full", f"{scratch}/q")
    assert written is False and not os.path.exists(f"{scratch}/full")


def test_change_feed_round_trip(spark, root, scratch):
    tracking = read_tracking(spark, root)
    _split_files(spark, tracking, f"{scratch}/src")
    stream = ingest.read_tracking_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
    ingest.run_until_caught_up([ingest.start_change_feed(stream, f"{scratch}/topic", f"{scratch}/ckpt")])
    msgs = spark.read.parquet(f"{scratch}/topic")
    assert_same_rows(ingest.tracking_from_messages(msgs).collect(), tracking.collect(), "change feed")
    assert msgs.where(F.col("key") != F.get_json_object("value", "$.create_time")).count() == 0


def test_metric_messages_round_trip(spark, root):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    metrics = hourly.hourly_metrics_frame(read_tracking(spark, root), read_job_topic(spark, root)).cache()
    msgs = feeds.metric_messages(metrics)
    parsed = msgs.select(F.from_json("value", schemas.HOURLY_METRICS, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("m")).select("m.*")
    cols = [c for c in parsed.columns if c != "updated_at"]
    assert_same_rows(parsed.select(*cols).collect(), metrics.select(*cols).collect(), "metric messages")
    metrics.unpersist()


def test_declaring_tables_leaves_those_of_others_alone(spark, root, scratch):
    spark.sql("DROP DATABASE IF EXISTS ads CASCADE")
    spark.sql(f"CREATE DATABASE ads LOCATION '{scratch}/own'")
    spark.sql("CREATE TABLE ads.campaign USING parquet AS SELECT 1 AS own")
    try:
        with pytest.raises(ValueError, match="campaign"):
            loads.declare_tables(spark, root, f"{scratch}/new")
        assert [r.own for r in spark.table("ads.campaign").collect()] == [1]
        assert not spark.catalog.tableExists("ads.company")
    finally:
        spark.sql("DROP DATABASE ads CASCADE")
    # declarations made here may move to another folder
    for folder in ("new", "newer"):
        assert loads.declare_tables(spark, root, f"{scratch}/{folder}").count() == 8


def test_declared_tables_load_once(spark, root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = {r["table_name"]: r["records"] for r in loads.declare_tables(spark, root, f"{scratch}/w").collect()}
    again = {r["table_name"]: r["records"] for r in loads.declare_tables(spark, root, f"{scratch}/w").collect()}
    assert first == again
    assert first["tracking"] == read_tracking(spark, root).count()
    assert first["search"] == read_table(spark, root, "search").select("job_id").distinct().count()
    assert first["hourly_metrics"] == read_hourly_report(spark, root).count()


def test_ingested_log_gives_the_same_metrics_and_prunes_dates(spark, root, scratch):
    import contextlib
    import io

    from adtally.plans import ingest as batch_ingest

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tracking, topic = read_tracking(spark, root), read_job_topic(spark, root)
    batch_ingest.ingest_partitioned(tracking, f"{scratch}/events", f"{scratch}/q")
    ingested = batch_ingest.read_ingested(spark, f"{scratch}/events")
    from_ingest = hourly.metrics_from_ingested(ingested, topic)
    assert_same_rows(_metric_rows(from_ingest), _metric_rows(hourly.hourly_metrics_frame(tracking, topic)), "ingested")
    restated = hourly.restate_dates_from_ingested(ingested, topic, f"{scratch}/target", "2026-03-10", "2026-03-12")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        restated.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(event_date" in buf.getvalue()
    back = spark.read.schema(schemas.HOURLY_METRICS).parquet(f"{scratch}/target")
    expected = hourly.hourly_metrics_frame(tracking, topic).where(F.col("dates").between("2026-03-10", "2026-03-12"))
    assert_same_rows(_metric_rows(back), _metric_rows(expected), "restated from ingest")


def test_conform_to_schema_fills_missing_and_reports(spark):
    import datetime as dt

    from pyspark.sql import types as T

    from adtally.operators.conform import conform_to_schema

    # made-up rows for the test
    raw = spark.createDataFrame([("1", "2026-03-01", "12"), ("2", "01/03/2026", "n/a"), ("3", "", "")], "id STRING, day STRING, n STRING")
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("n", T.IntegerType()), T.StructField("extra", T.StringType())]
    )
    typed, rejected = conform_to_schema(raw, schema, "t", "id")
    rows = sorted(typed.collect())
    assert [tuple(r) for r in rows] == [
        (1, dt.date(2026, 3, 1), 12, None),
        (2, dt.date(2026, 3, 1), None, None),
        (3, None, None, None),
    ]
    assert [tuple(r) for r in rejected.collect()] == [("t", "2", "n", "n/a")]


def test_restate_empties_dates_without_events(spark, root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tracking, topic = read_tracking(spark, root), read_job_topic(spark, root)
    target = f"{scratch}/target"
    full = hourly.hourly_metrics_frame(tracking, topic).cache()
    seed = full.where(F.col("dates").between("2026-03-28", "2026-03-30"))
    # a made-up stale row on a day that has no events
    stale = full.limit(1).withColumn("dates", F.lit("2026-04-02").cast("date"))
    seed.unionByName(stale).write.partitionBy("dates").parquet(target)
    hourly.restate_dates(tracking, topic, target, "2026-03-30", "2026-04-02")
    after = spark.read.schema(schemas.HOURLY_METRICS).parquet(target)
    assert after.where(F.col("dates") == "2026-04-02").count() == 0
    kept = after.where(F.col("dates") < "2026-03-30")
    assert_same_rows(_metric_rows(kept), _metric_rows(full.where(F.col("dates").between("2026-03-28", "2026-03-29"))), "kept")
    redone = after.where(F.col("dates") == "2026-03-30")
    assert_same_rows(_metric_rows(redone), _metric_rows(full.where(F.col("dates") == "2026-03-30")), "restated")
    full.unpersist()
