"""Metric jobs over the event log, each a function of ``(spark, root)``.

``root`` is the folder holding the tables as ``<name>.parquet``. Every job
reads the whole event log and counts only accepted events (see
:mod:`adtally.operators.events`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.conform import try_cast
from adtally.operators import events, jobs, keyed, rollup
from adtally.operators.conform import conform_campaign_rows
from adtally.operators.report import read_report, recombine, typed_report_rows
from adtally.plans import hourly
from adtally.session import run_dir, use_utc
from adtally.sources.tables import read_hourly_report, read_job_topic, read_table, read_tracking


def _accepted(spark: SparkSession, root: str, extra: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return events.accepted_events(read_tracking(spark, root), extra)


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Flagship batch: hourly clicks, spend, mean bid, conversions and applications with the company.

    Runs the full-history job (quarantine, rollup, append to a reporting table
    in a fresh run folder) and returns the rows it appended.
    """
    use_utc(spark)
    out = run_dir(spark, "hourly_metrics")
    tracking = read_tracking(spark, root)
    topic = read_job_topic(spark, root)
    hourly.run_hourly_metrics(spark, tracking, topic, f"{out}/report", f"{out}/quarantine")
    return read_report(spark, f"{out}/report")


def hourly_metrics_view(spark: SparkSession, root: str) -> DataFrame:
    """The hourly metrics as a lazy DataFrame (no write), stamped with the query time."""
    use_utc(spark)
    return hourly.hourly_metrics_frame(read_tracking(spark, root), read_job_topic(spark, root))


def hourly_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, spend and exact half-up mean bid per hourly grain, grains with clicks only."""
    return rollup.hourly_clicks(_accepted(spark, root))


def hourly_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversions per hourly grain, grains with a conversion only."""
    return rollup.single_type_rollup(_accepted(spark, root), rollup.CONVERSION, "conversions")


def hourly_qualified(spark: SparkSession, root: str) -> DataFrame:
    """Qualified applications per hourly grain, grains with one only."""
    return rollup.single_type_rollup(_accepted(spark, root), rollup.QUALIFIED, "qualified")


def hourly_unqualified(spark: SparkSession, root: str) -> DataFrame:
    """Unqualified applications per hourly grain, grains with one only."""
    return rollup.single_type_rollup(_accepted(spark, root), rollup.UNQUALIFIED, "unqualified")


def daily_job_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, spend, conversions and applications per job."""
    return rollup.daily_rollup(_accepted(spark, root), "job_id")


def publisher_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, spend, conversions and applications per publisher (0 = unknown)."""
    return rollup.daily_rollup(_accepted(spark, root), "publisher_id")


def group_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, spend, conversions and applications per ad group (0 = unknown)."""
    return rollup.daily_rollup(_accepted(spark, root), "group_id")


def campaign_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks and spend per campaign as carried on each click."""
    clicks = _accepted(spark, root).where(F.col("custom_track") == rollup.CLICK)
    return clicks.groupBy("campaign_id", "dates").agg(
        F.count("*").alias("clicks"), rollup.click_spend().alias("spend")
    )


def job_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per job: clicks, applications, conversions and the (unrounded) rates between them."""
    agg = _accepted(spark, root).groupBy("job_id").agg(
        rollup.count_of(rollup.CLICK).alias("clicks"),
        rollup.count_of(rollup.QUALIFIED).alias("qualified_application"),
        rollup.count_of(rollup.UNQUALIFIED).alias("disqualified_application"),
        rollup.count_of(rollup.CONVERSION).alias("conversion"),
    )
    clicks = F.col("clicks")
    apps = F.col("qualified_application") + F.col("disqualified_application")
    return agg.select(
        "job_id", "clicks", "qualified_application", "disqualified_application", "conversion",
        F.when(clicks > 0, apps / clicks).alias("application_rate"),
        F.when(clicks > 0, F.col("conversion") / clicks).alias("conversion_rate"),
    )


def publisher_cost_per_application(spark: SparkSession, root: str) -> DataFrame:
    """Click spend per application for each publisher over the whole history."""
    agg = _accepted(spark, root).groupBy("publisher_id").agg(
        rollup.click_spend().alias("spend"),
        (rollup.count_of(rollup.QUALIFIED) + rollup.count_of(rollup.UNQUALIFIED)).alias("applications"),
    )
    return agg.select(
        "publisher_id", "spend", "applications",
        F.when(F.col("applications") > 0, F.col("spend") / F.col("applications")).alias("cost_per_application"),
    )


def top_jobs_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The ten jobs with the highest click spend on each event date.

    Ranking runs per date over the (job, date) aggregate, so each window
    partition holds one day's jobs, never raw events.
    """
    daily = _accepted(spark, root).groupBy("dates", "job_id").agg(
        rollup.click_spend().alias("spend"), rollup.count_of(rollup.CLICK).alias("clicks")
    )
    w = Window.partitionBy("dates").orderBy(F.desc("spend"), F.desc("clicks"), F.asc("job_id"))
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= 10).select("dates", F.col("rank").cast("int"), "job_id", "spend", "clicks")


def top_publishers_by_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The ten publishers with the most clicks over the whole history (0 = unknown)."""
    per_pub = (
        _accepted(spark, root)
        .where(F.col("custom_track") == rollup.CLICK)
        .groupBy("publisher_id")
        .agg(F.count("*").alias("clicks"))
    )
    w = Window.orderBy(F.desc("clicks"), F.asc("publisher_id"))
    top = per_pub.orderBy(F.desc("clicks"), F.asc("publisher_id")).limit(10)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "publisher_id", "clicks")


def hourly_totals_gapfilled(spark: SparkSession, root: str) -> DataFrame:
    """Every UTC hour from the first to the last accepted event, zeros where nothing happened.

    Each hour with events is followed by the empty hours up to the next one. That works
    on one row per hour, whatever the number of events.
    """
    acc = _accepted(spark, root).withColumn("hour_start", F.date_trunc("hour", "event_time"))
    per_hour = acc.groupBy("hour_start").agg(
        F.count("*").alias("events"), rollup.count_of(rollup.CLICK).alias("clicks"), rollup.click_spend().alias("spend")
    )
    hour = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour_start").over(Window.orderBy("hour_start"))
    last = F.coalesce(following - hour, F.col("hour_start"))
    filled = per_hour.withColumn("last", last).withColumn("at", F.explode(F.sequence("hour_start", "last", hour)))
    counted = lambda c: F.when(F.col("at") == F.col("hour_start"), F.col(c)).otherwise(0).cast("bigint").alias(c)
    return filled.select(
        F.to_date("at").alias("dates"), F.hour("at").alias("hours"), counted("events"), counted("clicks"), counted("spend")
    )


def category_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, spend and applications per listing category of each event's job.

    Events are first reduced to (job, date) totals, so the listing join sees one
    row per job and day instead of one per event, and a hot job does not skew it.
    """
    per_job = _accepted(spark, root).groupBy("job_id", "dates").agg(
        rollup.count_of(rollup.CLICK).alias("clicks"),
        rollup.click_spend().alias("spend"),
        (rollup.count_of(rollup.QUALIFIED) + rollup.count_of(rollup.UNQUALIFIED)).alias("applications"),
    )
    listings = keyed.latest_listing(read_table(spark, root, "search").select("job_id", "row_index", "major_category")).drop("row_index")
    joined = per_job.join(listings, "job_id", "left")
    return joined.groupBy("major_category", "dates").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend").cast("bigint").alias("spend"),
        F.sum("applications").cast("bigint").alias("applications"),
    )


def campaign_budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's total click spend against its conformed budget."""
    campaigns = conform_campaign_rows(read_table(spark, root, "campaign")).select(
        F.col("id").alias("raw_id"), "budget_total"
    )
    campaigns = campaigns.select(
        F.when(F.col("raw_id").rlike(r"^[+-]?[0-9]+\z"), try_cast("raw_id", "bigint")).alias("campaign_id"),
        "budget_total",
    )
    spend = (
        _accepted(spark, root)
        .where(F.col("custom_track") == rollup.CLICK)
        .groupBy("campaign_id")
        .agg(rollup.click_spend().alias("spend"))
    )
    joined = campaigns.join(spend, "campaign_id", "left")
    total = F.coalesce(F.col("spend"), F.lit(0)).cast("bigint")
    return joined.select(
        "campaign_id",
        "budget_total",
        total.alias("spend"),
        (F.col("budget_total") - total.cast("decimal(19,0)")).cast("decimal(20,2)").alias("remaining"),
        F.when(F.col("budget_total").isNotNull(), total.cast("decimal(20,2)") > F.col("budget_total")).alias(
            "over_budget"
        ),
    )


def group_budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Each ad group's total click spend against its budget, flagging groups that overspent.

    Spend follows the group carried on each click (as campaign pacing follows
    the campaign); groups without a budget get NULL remaining and flag.
    """
    groups = read_table(spark, root, "ad_group").select(F.col("id").alias("group_id"), "budget_group")
    spend = (
        _accepted(spark, root)
        .where(F.col("custom_track") == rollup.CLICK)
        .groupBy("group_id")
        .agg(rollup.click_spend().alias("spend"))
    )
    total = F.coalesce(F.col("spend"), F.lit(0)).cast("bigint")
    return groups.join(spend, "group_id", "left").select(
        "group_id",
        "budget_group",
        total.alias("spend"),
        (F.col("budget_group") - total.cast("decimal(19,0)")).cast("decimal(20,2)").alias("remaining"),
        F.when(F.col("budget_group").isNotNull(), total.cast("decimal(20,2)") > F.col("budget_group")).alias(
            "over_budget"
        ),
    )


def company_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per company over the enriched hourly metrics (NULL company is its own group)."""
    m = hourly_metrics_view(spark, root)
    return m.groupBy("company_id", "dates", "hours").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("spend_hour").cast("bigint").alias("spend"),
        F.sum("conversion").cast("bigint").alias("conversion"),
        F.sum("qualified_application").cast("bigint").alias("qualified_application"),
        F.sum("disqualified_application").cast("bigint").alias("disqualified_application"),
    )


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per date: clicks and spend already reported against a recomputation from the events.

    Both sides are reduced to one row per date before they meet, and stacked
    with a union instead of a full outer join.
    """
    use_utc(spark)
    rep = typed_report_rows(read_hourly_report(spark, root)).select(
        "dates",
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("rc"),
        F.coalesce("spend_hour", F.lit(0.0)).cast("double").alias("rs"),
        F.lit(0).cast("bigint").alias("cc"),
        F.lit(0.0).alias("cs"),
    )
    acc = events.accepted_events(read_tracking(spark, root))
    is_click = F.col("custom_track") == rollup.CLICK
    rec = acc.select(
        "dates",
        F.lit(0).cast("bigint").alias("rc"),
        F.lit(0.0).alias("rs"),
        F.when(is_click, 1).otherwise(0).cast("bigint").alias("cc"),
        F.when(is_click, F.coalesce("bid", F.lit(0))).otherwise(0).cast("double").alias("cs"),
    )
    agg = rep.unionByName(rec).groupBy("dates").agg(
        F.sum("rc").cast("bigint").alias("reported_clicks"),
        F.sum("cc").cast("bigint").alias("recomputed_clicks"),
        F.sum("rs").alias("reported_spend"),
        F.sum("cs").alias("recomputed_spend"),
    )
    return agg.select(
        "dates", "reported_clicks", "recomputed_clicks",
        (F.col("reported_clicks") - F.col("recomputed_clicks")).alias("clicks_diff"),
        "reported_spend", "recomputed_spend",
        (F.col("reported_spend") - F.col("recomputed_spend")).alias("spend_diff"),
    )


def approx_unique_visitors(spark: SparkSession, root: str, sketch: bool = False) -> DataFrame:
    """Distinct visitors (non-NULL ``uid``) and accepted events per job and day.

    By default the count is exact, in two narrow aggregations: (job, day, uid)
    first, then (job, day). Both combine partially on the map side, so a hot job
    or visitor reaches each reducer as one row per map task, and only three
    columns are shuffled. Sketches were rejected as the default because small
    groups need an exact answer: a HyperLogLog register collision turns 3
    visitors into 2. ``sketch=True`` uses HyperLogLog++ (2% relative standard
    deviation, about 3 KB per group) for dashboards that can accept that.
    """
    acc = _accepted(spark, root, ["uid"])
    if sketch:
        agg = acc.groupBy("job_id", "dates").agg(
            F.count("*").alias("events"), F.approx_count_distinct("uid", 0.02).alias("visitors")
        )
        return agg.select("job_id", "dates", "events", F.col("visitors").cast("double"))
    per_uid = acc.groupBy("job_id", "dates", "uid").agg(F.count("*").alias("n"))
    agg = per_uid.groupBy("job_id", "dates").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("uid").cast("double").alias("visitors")
    )
    return agg.select("job_id", "dates", "events", "visitors")


def approx_bid_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th/90th/99th percentile click bid per publisher (NULL bid as 0).

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a publisher holding a third of all clicks costs no
    more memory than a small one. Its rank error is at most n/accuracy.
    """
    clicks = _accepted(spark, root).where(F.col("custom_track") == rollup.CLICK)
    bid = F.coalesce(F.col("bid"), F.lit(0))
    agg = clicks.groupBy("publisher_id").agg(
        F.count("*").alias("clicks"),
        F.percentile_approx(bid, [0.5, 0.9, 0.99], 10000).alias("q"),
    )
    return agg.select(
        "publisher_id", "clicks",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )


def recombine_partial_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reader view of the reporting table: one merged row per hourly grain."""
    use_utc(spark)
    merged = recombine(typed_report_rows(read_hourly_report(spark, root)))
    return merged.select(
        "job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id", "company_id",
        "disqualified_application", "qualified_application", "conversion", "clicks", "spend_hour", "bid_set", "rows",
    )


# Why an accepted event gets no company, in the order the checks apply.
REASONS = ("unknown_job", "job_without_group", "campaign_mismatch", "group_mismatch", "matched")


def unmatched_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Why accepted events get no company: count per first reason that applies."""
    acc = _accepted(spark, root)
    per_key = acc.groupBy("job_id", "campaign_id", "group_id").agg(F.count("*").alias("n"))
    dim = jobs.job_dimension(read_job_topic(spark, root)).select(
        "job_id", F.col("campaign_id").alias("img_campaign"), F.col("group_id").alias("img_group"), F.lit(True).alias("known")
    )
    j = per_key.join(dim, "job_id", "left")
    reason = (
        F.when(F.col("known").isNull(), "unknown_job")
        .when(F.col("img_group").isNull(), "job_without_group")
        .when(F.col("img_campaign").isNull() | (F.col("img_campaign") != F.col("campaign_id")), "campaign_mismatch")
        .when(F.col("img_group") != F.col("group_id"), "group_mismatch")
        .otherwise("matched")
    )
    counts = j.groupBy().agg(
        *[F.sum(F.when(reason == F.lit(r), F.col("n")).otherwise(F.lit(0))).alias(r) for r in REASONS]
    )
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("events")) for r in REASONS])
        ).alias("o")
    ).select("o.reason", "o.events")


def unknown_job_events(spark: SparkSession, root: str) -> DataFrame:
    """Jobs with accepted events but no image in the job topic, with counts and time range."""
    acc = _accepted(spark, root)
    per_job = acc.groupBy("job_id").agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    dim = jobs.job_dimension(read_job_topic(spark, root)).select("job_id")
    return per_job.join(dim, "job_id", "left_anti")


def idle_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Publishers that appear on no accepted event over the whole history."""
    used = _accepted(spark, root).select("publisher_id").distinct()
    pubs = read_table(spark, root, "publisher").select(F.col("id").alias("publisher_id"), "publisher_name")
    return pubs.join(used, "publisher_id", "left_anti")


def output_growth_snapshot(spark: SparkSession, report_path: str) -> DataFrame:
    """Total rows in a reporting table written by the jobs here."""
    return read_report(spark, report_path).agg(F.count("*").alias("total_events"))

