"""The hourly metrics jobs: full rollup, incremental append, date restatement, compaction.

All of them share one plan: accepted events -> one conditional aggregate per
hourly grain -> left join of the job's company -> 15 reporting columns. The
plan scans the event log once, shuffles it once to remove exact repeats (eight
columns plus a digest) and once more after map-side partial aggregation, which
leaves one row per grain for the company join.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.eventtime import MARK_SENTINEL, TEXT_TIME_FORMAT, format_time
from adtally.operators import enrich, events, jobs, marks, report, rollup
from adtally.sources.paths import path_exists


def increment_rows(tracking: DataFrame, since: str | None = None, until: str | None = None) -> DataFrame:
    """Tracking rows whose stored text ``ts`` lies in ``[since, until)`` (either bound optional).

    The bounds are plain comparisons on the stored column, so Parquet row-group
    statistics can skip data outside the increment. When the log is laid out by
    stored date (a ``ts_date`` partition column, see
    :func:`adtally.operators.events.with_stored_date`), the same bounds on the
    first ten characters are added: they follow from the text comparison, so
    no row changes, but whole date folders outside the increment are skipped.
    """
    dated = events.STORED_DATE_COLUMN in tracking.columns
    if since is not None:
        tracking = tracking.where(F.col("ts") >= F.lit(since))
        if dated:
            tracking = tracking.where(F.col(events.STORED_DATE_COLUMN) >= F.lit(since[:10]))
    if until is not None:
        tracking = tracking.where(F.col("ts") < F.lit(until))
        if dated:
            tracking = tracking.where(F.col(events.STORED_DATE_COLUMN) <= F.lit(until[:10]))
    return tracking


def hourly_metrics_frame(
    tracking: DataFrame,
    topic: DataFrame,
    *,
    since: str | None = None,
    until: str | None = None,
    updated_at: Column | None = None,
) -> DataFrame:
    """Hourly metrics over accepted events, optionally only those with ``since <= ts < until``.

    ``since``/``until`` compare the stored text ``ts`` (the increment bound), while
    the UUID event time still decides each event's date and hour.
    """
    rows = increment_rows(tracking, since, until)
    return metrics_from_events(events.accepted_events(rows), jobs.job_dimension(topic), updated_at)


def has_accepted_events(tracking: DataFrame) -> bool:
    """Whether any row would be counted: a ``LIMIT 1`` probe that reads only the filter columns.

    Every accepted event lands in some hourly row, so this decides whether a
    rollup of ``tracking`` has output without computing the rollup.
    """
    return not tracking.where(events.accepted_filter()).select("create_time").isEmpty()


def metrics_from_events(accepted: DataFrame, job_keys: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Roll accepted events up per hourly grain and attach each job's company.

    ``job_keys`` holds ``job_id, company_id, campaign_id, group_id``, one row per
    job: the topic's current images, or a table kept current from the topic.
    """
    metrics = rollup.hourly_rollup(accepted)
    enriched = enrich.enrich_company(metrics, job_keys)
    return report.shape_output(enriched, updated_at)


def write_hourly_batch(
    metrics: DataFrame,
    report_path: str,
    batch_id: str,
    source: DataFrame | None = None,
) -> bool:
    """Append one batch to the reporting table; write nothing when it has no rows.

    With ``source`` (the tracking rows the batch rolls up) emptiness is decided
    by a cheap probe of the input and the rollup runs once, for the write.
    Without it the rollup is persisted so the check and the write share one
    computation (the micro-batch case, where recomputing would replay the
    stream's stateful steps).
    """
    if source is not None:
        if not has_accepted_events(source):
            return False
        report.write_batch(metrics, report_path, batch_id)
        return True
    cached = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if cached.isEmpty():
            return False
        report.write_batch(cached, report_path, batch_id)
        return True
    finally:
        cached.unpersist()


def quarantine_bad_uuids(tracking: DataFrame, path: str) -> None:
    """Write the rows whose key is not a version-1 UUID, repeats kept, for inspection.

    Rows are kept whole: one whose key is empty or ``n/a`` could not be found
    again in the raw log, so only its copy here can be repaired and replayed.
    """
    events.bad_uuid_rows(tracking).write.mode("overwrite").parquet(path)


def run_hourly_metrics(
    spark: SparkSession,
    tracking: DataFrame,
    topic: DataFrame,
    report_path: str,
    quarantine_path: str,
    batch_id: str | None = None,
) -> bool:
    """Full-history rollup appended to the reporting table as one batch.

    The write time is fixed once on the driver and stamped on every row, so the
    batch carries a single ``updated_at`` that later runs can use as their mark.
    """
    now = _now_text()
    stamp = F.to_timestamp(F.lit(now), TEXT_TIME_FORMAT)
    quarantine_bad_uuids(tracking, quarantine_path)
    metrics = hourly_metrics_frame(tracking, topic, updated_at=stamp)
    return write_hourly_batch(metrics, report_path, batch_id or f"full-{_compact(now)}", source=tracking)


def _now_text() -> str:
    """The current UTC time as mark text; rows are stamped with this one value."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def default_until(tracking: DataFrame) -> str | None:
    """Latest decodable event time plus one second, as mark text (None without events)."""
    hw = marks.source_high_water(tracking)
    row = hw.select(format_time(F.col("high_water") + F.expr("INTERVAL 1 SECOND")).alias("u")).first()
    return row["u"] if row else None


def read_mark(report_rows: DataFrame) -> str:
    """The reporting table's mark: latest write stamp as text, or the sentinel."""
    return marks.mark_text(marks.sink_high_water(report_rows)).first()["mark"]


def batch_key(since: str, until: str) -> str:
    """Partition-safe name for the increment ``[since, until)``."""
    return f"inc-{_compact(since)}-{_compact(until)}"


def _compact(mark: str) -> str:
    return mark.replace(" ", "T").replace(":", "")


def run_incremental(
    spark: SparkSession,
    tracking: DataFrame,
    topic: DataFrame,
    report_path: str,
    report_rows: DataFrame,
    until: str | None = None,
) -> tuple[str, str | None, bool]:
    """Append metrics for events with ``mark <= ts < until``; returns (since, until, written).

    Rows are stamped with ``until`` as their ``updated_at``, which becomes the next
    run's mark. The batch is keyed by its range, so a rerun replaces its own rows.
    """
    since = read_mark(report_rows)
    until = until or default_until(tracking)
    if until is None:
        return since, None, False
    stamp = F.to_timestamp(F.lit(until), TEXT_TIME_FORMAT)
    metrics = hourly_metrics_frame(tracking, topic, since=since, until=until, updated_at=stamp)
    written = write_hourly_batch(
        metrics, report_path, batch_key(since, until), source=increment_rows(tracking, since, until)
    )
    return since, until, written


def run_when_fresh(
    spark: SparkSession,
    tracking: DataFrame,
    topic: DataFrame,
    report_path: str,
    report_rows: DataFrame,
) -> tuple[str, str | None, bool] | None:
    """One scheduling cycle: append an increment only if the source has newer events.

    The gate compares the newest event time with the reporting table's newest
    write; ``None`` means the gate was closed and nothing ran. Each increment is
    stamped with its upper bound (the newest event plus one second), so the gate
    stays closed until later events arrive.
    """
    gate = marks.freshness(tracking, report_rows).select("run").first()
    if not gate["run"]:
        return None
    return run_incremental(spark, tracking, topic, report_path, report_rows)


def restate_dates(
    tracking: DataFrame,
    topic: DataFrame,
    target_path: str,
    from_date: str,
    to_date: str,
) -> DataFrame:
    """Recompute every hourly row dated ``from_date..to_date`` and replace those dates in the target.

    The target is partitioned by ``dates`` only; dynamic partition overwrite
    replaces exactly the dates written and leaves all other dates untouched.
    Events are filtered on their UUID date before aggregation, so only the
    range's events reach the shuffle.
    """
    stamp = F.to_timestamp(F.lit(_now_text()), TEXT_TIME_FORMAT)
    in_range = events.uuid_date_between(from_date, to_date)
    metrics = hourly_metrics_frame(tracking.where(in_range), topic, updated_at=stamp)
    replace_dates(metrics, target_path, from_date, to_date)
    return metrics


def replace_dates(metrics: DataFrame, target_path: str, from_date: str, to_date: str) -> None:
    """Make the dates ``from_date..to_date`` of a ``dates``-partitioned table hold exactly ``metrics``.

    Dates with rows are replaced by dynamic partition overwrite; dates of the
    range that now have no rows are emptied by a static-partition overwrite
    with no rows, so no stale row survives. The rollup is persisted while its
    dates are listed (at most one per day of the range) and written.
    """
    spark = metrics.sparkSession
    cached = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r["dates"] for r in cached.select("dates").distinct().collect()}
        (
            cached.hint("rebalance", "dates")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dates")
            .parquet(target_path)
        )
    finally:
        cached.unpersist()
    first, last = date.fromisoformat(from_date), date.fromisoformat(to_date)
    emptied = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    emptied = [d for d in emptied if d not in present]
    if emptied and path_exists(spark, target_path):
        _empty_dates(spark, metrics, target_path, emptied)


def _empty_dates(spark: SparkSession, metrics: DataFrame, target_path: str, days: list[date]) -> None:
    """Overwrite each of ``days`` with no rows, through a catalog table over the target folder."""
    name = f"adtally_restate_{uuid.uuid4().hex}"
    data_cols = [f for f in metrics.schema.fields if f.name != "dates"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(f"CREATE TABLE {name} ({ddl}, `dates` date) USING parquet PARTITIONED BY (dates) LOCATION '{target_path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (dates = DATE'{d.isoformat()}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def metrics_from_ingested(ingested: DataFrame, topic: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Hourly metrics over the ingested event log (already free of exact repeats, with event time).

    Reading the ingested table skips the repeat-removal shuffle, and a filter on
    ``event_date`` prunes whole date partitions before any file is opened.
    """
    return metrics_from_events(events.accepted_from_ingested(ingested), jobs.job_dimension(topic), updated_at)


def restate_dates_from_ingested(
    ingested: DataFrame,
    topic: DataFrame,
    target_path: str,
    from_date: str,
    to_date: str,
) -> DataFrame:
    """Restate ``from_date..to_date`` from the event-date-partitioned ingest output.

    Only the range's date partitions are read, so a three-day restatement costs
    three days of input however long the history is.
    """
    stamp = F.to_timestamp(F.lit(_now_text()), TEXT_TIME_FORMAT)
    in_range = F.col("event_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    metrics = metrics_from_ingested(ingested.where(in_range), topic, stamp)
    replace_dates(metrics, target_path, from_date, to_date)
    return metrics


__all__ = [
    "MARK_SENTINEL",
    "hourly_metrics_frame",
    "run_hourly_metrics",
    "run_incremental",
    "restate_dates",
    "restate_dates_from_ingested",
    "metrics_from_ingested",
    "write_hourly_batch",
]
