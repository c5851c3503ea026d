"""Physical-plan checks: one scan of the event log, filters pushed to it, no Python in the plan."""

from __future__ import annotations

import contextlib
import io
import os

from adtally.plans import hourly
from adtally.sources.tables import read_job_topic, read_tracking


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_hourly_metrics_plan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = hourly.hourly_metrics_frame(read_tracking(spark, root), read_job_topic(spark, root))
    plan = formatted_plan(df)
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "tracking.parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(job_id), IsNotNull(ts), In(custom_track" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    # repeat removal and the hourly aggregate on the fact side, one for the job images
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line and line.startswith("Arguments")]
    assert len(exchanges) == 3


def test_ingested_rollup_reads_only_metric_columns(spark, data_dir, scratch):
    from adtally.plans import ingest

    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ingest.ingest_partitioned(read_tracking(spark, root), f"{scratch}/events", f"{scratch}/q")
    df = hourly.metrics_from_ingested(ingest.read_ingested(spark, f"{scratch}/events"), read_job_topic(spark, root))
    plan = formatted_plan(df)
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema:") and "create_time" in line)
    for payload in ("ed:", "ua:", "dl:", "uid:"):
        assert payload not in read_schema
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line and line.startswith("Arguments")]
    # the hourly aggregate and the job images: no repeat-removal shuffle
    assert len(exchanges) == 2
