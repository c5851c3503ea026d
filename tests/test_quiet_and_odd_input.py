"""Quiet hours, malformed messages, logs laid out by date, and crashes halfway."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from adtally import schemas
from adtally.catalog import JOBS
from adtally.operators import events, jobs
from adtally.plans import hourly, loads
from adtally.sources.tables import read_tracking
from adtally.streaming import ingest
from tests.compare import assert_same_rows


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _linked(root, folder, without):
    os.makedirs(folder)
    for path in glob.glob(f"{root}/*.parquet"):
        if os.path.basename(path) != f"{without}.parquet":
            os.symlink(path, f"{folder}/{os.path.basename(path)}")
    return folder


@pytest.mark.parametrize(
    "name", ["hourly_metrics", "continuous_hourly_rollup", "output_growth", "tracking_ingest_partitioned", "continuous_tracking_ingest"]
)
def test_a_log_without_events_gives_no_rows(spark, root, scratch, name):
    quiet = _linked(root, f"{scratch}/quiet", "tracking")
    spark.createDataFrame([], schemas.TRACKING).coalesce(1).write.parquet(f"{quiet}/tracking.parquet")
    found = JOBS[name](spark, quiet)
    assert found.count() == 0
    assert found.columns == JOBS[name](spark, root).columns


def test_jobs_read_a_log_laid_out_by_stored_date(spark, root, scratch):
    dated = _linked(root, f"{scratch}/dated", "tracking")
    events.with_stored_date(read_tracking(spark, root)).write.partitionBy("ts_date").parquet(f"{dated}/tracking.parquet")
    since = JOBS["events_since_mark"](spark, dated)
    assert "PartitionFilters: [isnotnull(ts_date" in since._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert_same_rows(since.collect(), JOBS["events_since_mark"](spark, root).collect(), "increment")
    for name in ("continuous_tracking_ingest", "continuous_hourly_rollup"):
        assert JOBS[name](spark, dated).count() == JOBS[name](spark, root).count()


def test_whole_rows_are_quarantined_and_line_breaks_do_not_pass(spark, root, scratch):
    # keys made up for the test: a valid one, and two with a line break after it
    row = read_tracking(spark, root).where(events.accepted_filter()).limit(1)
    keys = row.select(F.explode(F.array("create_time", F.concat("create_time", F.lit("\n")), F.concat("create_time", F.lit("\r\n")))).alias("create_time"))
    log = keys.crossJoin(row.drop("create_time")).select(*events.tracking_columns())
    assert events.accepted_events(log).count() == 1
    hourly.quarantine_bad_uuids(log, f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert (bad.count(), bad.columns) == (2, events.tracking_columns())


def test_only_valid_json_objects_are_job_images(spark):
    # messages made up for the test
    values = ['{"id":1,"company_id":5}', ' {"id":2} ', '{"id":3}}', '{"id":4} junk', "{'id':5}", '{"id":6,"x":NaN}', '{"id":7},{"id":8}', '[{"id":9}]', '{"id":"10"}', '{"payload":{"id":11}}', "12", "null", "", None]
    topic = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string").select(
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value"))
    assert sorted(r.job_id for r in jobs.job_dimension(topic).collect()) == [1, 2]
    assert {r.outcome: r.messages for r in jobs.feed_outcomes(topic).collect()} == {"null_value": 1, "unparsable": 9, "no_id": 2, "superseded": 0, "kept": 2}


def test_create_tables_loads_the_folder_it_is_given(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        own = os.path.join(data_dir, folder)
        counts = {r.table_name: r.records for r in loads.create_tables(spark, own).collect()}
        assert counts["tracking"] == read_tracking(spark, own).count()


def _stopped(*args):
    raise RuntimeError("stopped")


def test_one_trigger_writes_few_files_for_a_date(spark, root):
    files = JOBS["continuous_tracking_ingest"](spark, root).select("event_date", F.input_file_name().alias("f")).distinct()
    assert max(r["count"] for r in files.groupBy("event_date").count().collect()) <= ingest.FILES_PER_DATE


def _made_up_events(spark, n):
    """Events on two days, each with a key of its own."""
    key = F.format_string("%08x-%s-11f1-8000-000000000001", F.col("id"), F.when(F.col("id") % 2 == 0, "1000").otherwise("1100"))
    given = {"create_time": key, "job_id": F.col("id")}
    return spark.range(n).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.TRACKING.fields])


def test_replayed_ingest_batches_leave_the_output_unchanged(spark, scratch):
    rows = _made_up_events(spark, 400)
    first, second = rows.where("job_id % 4 < 3"), rows.where("job_id % 4 > 1")
    for epoch, batch in ((0, first.union(first)), (1, second), (0, first.union(first)), (1, second)):
        ingest.write_accepted(batch, epoch, f"{scratch}/out")
        if epoch:
            assert_same_rows(ingest.read_ingested(spark, f"{scratch}/out").select(*rows.columns).collect(), rows.collect(), "ingest")


def test_ingest_keeps_no_copy_of_the_log_in_its_state(spark, scratch):
    rows = _made_up_events(spark, 400)
    for part in ("a", "b"):
        rows.coalesce(1).write.parquet(f"{scratch}/src/{part}")
    stream = ingest.read_tracking_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
    queries = ingest.start_tracking_ingest(stream, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ckpt")
    ingest.run_until_caught_up(queries)
    assert ingest.read_ingested(spark, f"{scratch}/out").count() == 400
    assert all(not p["stateOperators"] for q in queries for p in q.recentProgress)
