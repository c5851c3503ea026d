"""Jobs about who pays for what: spend by owner at the time, by every subtotal, and credit for repeated clicks.

Each is a function of ``(spark, root)`` over the tables in ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import enrich, events, jobs, rollup
from adtally.session import use_utc
from adtally.sources.tables import read_job_topic, read_tracking


def company_at_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, spend and outcomes per company, each event counted for the job's owner at that moment.

    Where a job moved to another company, its earlier events stay with the earlier one. Events whose campaign
    or group differ from the job's at that time, and those of jobs without image, have no company (NULL).
    """
    use_utc(spark)
    accepted = events.accepted_events(read_tracking(spark, root))
    owned = jobs.key_periods(jobs.valid_images(read_job_topic(spark, root))).select(
        F.col("job_id").alias("owned_job"), "since", "until", "company_id", *[F.col(k).alias(f"owned_{k}") for k in ("campaign_id", "group_id")])
    in_force = (
        (F.col("job_id") == F.col("owned_job"))
        & (F.col("since").isNull() | (F.col("event_time") >= F.col("since")))
        & (F.col("until").isNull() | (F.col("event_time") < F.col("until")))
    )
    same = (F.col("campaign_id") == F.col("owned_campaign_id")) & (F.col("group_id") == F.col("owned_group_id"))
    return rollup.daily_rollup(accepted.join(owned, in_force, "left").withColumn("company_id", F.when(same, F.col("company_id"))), "company_id")


CUBE = ["company_id", "campaign_id", "group_id", "dates"]
COVERED = ["all_companies", "all_campaigns", "all_groups", "all_dates"]


def spend_cube(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and spend by company, campaign, group and day, with every subtotal.

    A column that a row covers as a whole is NULL and its ``all_`` flag true; an unknown company is NULL
    with the flag false. Subtotals are formed from one row for each combination, not from the events.
    """
    use_utc(spark)
    clicks = events.accepted_events(read_tracking(spark, root)).where(F.col("custom_track") == rollup.CLICK)
    per_job = clicks.groupBy("job_id", "campaign_id", "group_id", "dates").agg(F.count("*").alias("clicks"), rollup.click_spend().alias("spend"))
    owned = enrich.enrich_company(per_job, jobs.job_dimension(read_job_topic(spark, root)))
    cells = owned.groupBy(*CUBE).agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in zip(CUBE, COVERED)]
    return cells.cube(*CUBE).agg(*flags, F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))


def charged_seconds(seconds: str, pause: int):
    """Of ascending times, those at least ``pause`` after the last one that was taken; the first is taken."""
    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.array().cast("array<bigint>").alias("taken"))
    step = lambda acc, t: F.when(
        acc["last"].isNull() | (t - acc["last"] >= pause), F.struct(t.alias("last"), F.concat(acc["taken"], F.array(t)).alias("taken"))
    ).otherwise(acc)
    return F.aggregate(seconds, start, step, lambda acc: acc["taken"])


def repeat_click_credit(spark: SparkSession, root: str, pause_hours: float = 24) -> DataFrame:
    """What to credit each campaign and day for clicks that a visitor repeats on a job within ``pause_hours``.

    A click is charged if it comes at least the pause after the visitor's last charged click on the job. Of clicks in one
    second the highest bid comes first, then the smallest campaign. Clicks without a visitor are all charged.

    A visitor's clicks on a job are reduced to their distinct seconds before they meet, so a robot that clicks all day
    is no longer a sequence than the log has seconds.
    """
    use_utc(spark)
    clicks = events.accepted_events(read_tracking(spark, root), ["uid"]).where(F.col("custom_track") == rollup.CLICK)
    clicks = clicks.select("campaign_id", "dates", "job_id", "uid", F.unix_timestamp("event_time").alias("second"), F.coalesce(F.col("bid"), F.lit(0)).cast("bigint").alias("bid"))
    total = clicks.groupBy("campaign_id", "dates").agg(F.count("*").alias("clicks"), F.sum("bid").alias("spend"), F.count_if(F.col("uid") != "").alias("known"), F.sum(F.when(F.col("uid") != "", F.col("bid"))).alias("known_spend"))
    first = F.max_by(F.struct("campaign_id", "dates", "bid"), F.struct("bid", -F.col("campaign_id")))
    per_second = clicks.where(F.col("uid") != "").groupBy("job_id", "uid", "second").agg(first.alias("click"))
    seconds = per_second.groupBy("job_id", "uid").agg(F.sort_array(F.collect_set("second")).alias("seconds"))
    charged = seconds.select("job_id", "uid", F.explode(charged_seconds("seconds", int(pause_hours * 3600))).alias("second"))
    paid = per_second.join(charged, ["job_id", "uid", "second"]).select("click.*").groupBy("campaign_id", "dates").agg(F.count("*").alias("charged"), F.sum("bid").alias("charged_spend"))
    less = lambda all_, part: (F.coalesce(all_, F.lit(0)) - F.coalesce(part, F.lit(0))).cast("bigint")
    return total.join(paid, ["campaign_id", "dates"], "left").select(
        "campaign_id", "dates", "clicks", "spend", less("known", "charged").alias("repeat_clicks"), less("known_spend", "charged_spend").alias("credit"))
