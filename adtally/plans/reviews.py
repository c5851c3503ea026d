"""Jobs that look back over the history: fraud review, visits, attribution, key changes.

Each is a function of ``(spark, root)`` over the tables in ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.conform import parse_date
from adtally.operators import enrich, events, jobs, rollup, sequences
from adtally.session import run_dir, use_utc
from adtally.sources import versioned
from adtally.sources.tables import read_hourly_report, read_job_topic, read_tracking

TRAILING_HOURS = 24


def publisher_hourly_anomalies(spark: SparkSession, root: str, factor: float = 3, min_clicks: int = 10) -> DataFrame:
    """Hours where a publisher's clicks exceed ``factor`` times the median of its 24 hours before.

    Hours without clicks count as 0 in the median. The first 24 hours of the log have
    no full day before them and are not judged.
    """
    use_utc(spark)
    hour = F.floor(F.unix_timestamp("event_time") / 3600)
    counted = events.accepted_events(read_tracking(spark, root)).groupBy("publisher_id", hour.alias("hour")).agg(rollup.count_of(rollup.CLICK).alias("clicks"))
    # one row per publisher and hour, written so that the log is read once for both uses
    path = f"{run_dir(spark, 'publisher_hourly_anomalies')}/hours"
    counted.write.parquet(path)
    hours = spark.read.schema(counted.schema).parquet(path)
    first = hours.agg(F.min("hour")).first()[0] or 0
    before = Window.partitionBy("publisher_id").orderBy("hour").rangeBetween(-TRAILING_HOURS, -1)
    seen = F.collect_list("clicks").over(before)
    day = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("bigint"), F.lit(TRAILING_HOURS) - F.size("seen")), "seen"))
    middle = (F.get("day", F.lit(TRAILING_HOURS // 2 - 1)) + F.get("day", F.lit(TRAILING_HOURS // 2))) / 2
    judged = hours.withColumn("seen", seen).withColumn("day", day).withColumn("median_clicks", middle.cast("double"))
    start = F.timestamp_seconds(F.col("hour") * 3600)
    odd = (F.col("clicks") >= min_clicks) & (F.col("clicks") > factor * F.col("median_clicks")) & (F.col("hour") >= first + TRAILING_HOURS)
    return judged.where(odd).select(
        "publisher_id", F.to_date(start).alias("dates"), F.hour(start).alias("hours"), F.col("clicks").cast("bigint").alias("clicks"), "median_clicks"
    )


def job_company_history(spark: SparkSession, root: str) -> DataFrame:
    """Every company a job's images named, and what the reporting table attributes to each."""
    use_utc(spark)
    images = jobs.valid_images(read_job_topic(spark, root))
    named = images.groupBy("job_id", "company_id").agg(F.count("*").alias("images"), F.min("timestamp").alias("first_assigned"))
    current = jobs.current_images(images).select(F.col("job_id").alias("id"), F.col("company_id").alias("now"))
    per_hour = (
        read_hourly_report(spark, root)
        .groupBy("job_id", "company_id", parse_date("dates").alias("date"), "hours")
        .agg(F.sum("clicks").alias("clicks"), F.sum("spend_hour").alias("spend"))
    )
    reported = per_hour.groupBy(F.col("job_id").alias("job"), F.col("company_id").alias("company")).agg(
        F.count("*").alias("report_hours"), F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")
    )
    same = (F.col("job_id") == F.col("job")) & F.col("company_id").eqNullSafe(F.col("company"))
    return named.join(current, F.col("job_id") == F.col("id")).join(reported, same, "left").select(
        "job_id", "company_id", "images", "first_assigned", F.col("company_id").eqNullSafe(F.col("now")).alias("is_current"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("report_hours", "clicks")],
        F.coalesce("spend", F.lit(0)).cast("double").alias("spend"),
    )


def _known_visitor():
    return F.coalesce(F.col("uid") != "", F.lit(False))


def visits(seen: DataFrame, gap_seconds: int, span: int | None) -> DataFrame:
    """Visits of each ``uid``, whose events are ordered in spans of so many seconds, or as a whole."""
    # events of one second are always in one visit
    order = F.struct("custom_track", "job_id")
    seen = sequences.with_previous(seen, ["uid"], "event_time", [order], F.col("event_time"), "before", span)
    starts = F.col("before").isNull() | (F.unix_timestamp("event_time") - F.unix_timestamp("before") > gap_seconds)
    begun = F.when(starts, F.col("event_time"))
    seen = sequences.with_previous(seen.withColumn("begun", begun), ["uid"], "event_time", [order], F.col("begun"), "earlier", span)
    applied = rollup.count_of(rollup.QUALIFIED) + rollup.count_of(rollup.UNQUALIFIED)
    return seen.groupBy("uid", F.coalesce("begun", "earlier").alias("session_start")).agg(
        F.max("event_time").alias("session_end"), F.count("*").alias("events"),
        rollup.count_of(rollup.CLICK).cast("bigint").alias("clicks"), applied.cast("bigint").alias("applications"),
        F.size(F.collect_set("job_id")).cast("bigint").alias("jobs"),
    )


def visitor_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each visitor's events grouped into visits that end with a pause longer than the gap.

    An event starts a visit if none came within the gap before it, and belongs to the last visit that
    started. For robots both are found in spans of an hour, so that their events do not gather in one task.
    """
    use_utc(spark)
    tracking = read_tracking(spark, root).where(_known_visitor())
    path = f"{run_dir(spark, 'visitor_sessions')}/busy"
    sequences.busy_keys(tracking, ["uid"]).write.parquet(path)
    busy = spark.read.schema("uid string").parquet(path)
    seen = lambda rows: events.accepted_events(rows, ["uid"]).select("uid", "event_time", "custom_track", "job_id")
    if busy.isEmpty():
        return visits(seen(tracking), gap_seconds, None)
    others, robots = (tracking.join(F.broadcast(busy), "uid", how) for how in ("left_anti", "left_semi"))
    return visits(seen(others), gap_seconds, None).union(visits(seen(robots), gap_seconds, 3600))


def last_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Conversions and applications credited to the publisher of the visitor's last click on the job.

    Events without a visitor match no click and skip the ordering. The others are ordered in spans
    of an hour, so those of one visitor or job do not gather in one task.
    """
    use_utc(spark)
    accepted = events.accepted_events(read_tracking(spark, root), ["uid"]).select("job_id", "uid", "event_time", "custom_track", "publisher_id", "dates")
    is_click = F.col("custom_track") == rollup.CLICK
    # a click of the same second comes first, and of those the greatest publisher last
    order = [F.when(is_click, 0).otherwise(1), F.col("publisher_id")]
    clicked = F.when(is_click, F.col("publisher_id"))
    known = sequences.with_previous(accepted.where(_known_visitor()), ["job_id", "uid"], "event_time", order, clicked, "credited")
    unknown = accepted.where(~_known_visitor()).withColumn("credited", F.lit(None).cast("bigint"))
    return (
        known.unionByName(unknown).where(~is_click).groupBy(F.col("credited").alias("publisher_id"), "dates")
        .agg(
            rollup.count_of(rollup.CONVERSION).cast("bigint").alias("conversion"),
            rollup.count_of(rollup.QUALIFIED).cast("bigint").alias("qualified_application"),
            rollup.count_of(rollup.UNQUALIFIED).cast("bigint").alias("disqualified_application"),
        )
    )


def fill_company(report_rows: DataFrame, job_keys: DataFrame) -> DataFrame:
    """Report rows whose missing company is taken from the job's current image; all else as stored."""
    found = enrich.enrich_company(report_rows.withColumnRenamed("company_id", "stored"), job_keys)
    return found.withColumn("company_id", F.coalesce("stored", "company_id")).select(*report_rows.columns)


def backfill_report_company(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the reporting table with missing companies filled in, and publish it as a whole."""
    use_utc(spark)
    path = f"{run_dir(spark, 'backfill_report_company')}/report"
    versioned.replace(fill_company(read_hourly_report(spark, root), jobs.job_dimension(read_job_topic(spark, root))), path)
    return versioned.read_current(spark, path, schemas.HOURLY_REPORT_RAW)
