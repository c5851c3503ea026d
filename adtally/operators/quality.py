"""Data-quality reports over the event log and the loaded tables.

Repeat detection never shuffles whole rows: each row is reduced to its key and
a fingerprint of all its columns (two hashes over the values and a NULL mask),
and the fingerprints are counted per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.eventtime import is_time_uuid, uuid_event_time
from adtally.operators.events import accepted_filter, rest_digest
from adtally.schemas import EVENT_TYPES

# A readable stored time: date, space or 'T', time, optional fraction of 1-6 digits.
READABLE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Gaps between stored and event time that count as late or early delivery, in seconds.
LATE_SECONDS = 60


def row_copies(tracking: DataFrame) -> DataFrame:
    """Distinct rows as ``create_time, digest, copies`` plus the flags the reports need.

    Identical rows share every flag, so the flags ride along as ``max`` values.
    """
    d = tracking.select(
        "create_time",
        rest_digest(tracking.columns).alias("digest"),
        F.col("job_id").isNull().alias("null_job_id"),
        F.col("ts").isNull().alias("null_ts"),
        (~is_time_uuid("create_time")).alias("bad_uuid"),
        (F.col("custom_track").isNull() | ~F.col("custom_track").isin(*EVENT_TYPES)).alias("unknown_type"),
        accepted_filter().alias("accepted"),
    )
    flags = ["null_job_id", "null_ts", "bad_uuid", "unknown_type", "accepted"]
    return d.groupBy("create_time", "digest").agg(F.count("*").alias("copies"), *[F.max(f).alias(f) for f in flags])


def duplicate_keys(tracking: DataFrame) -> DataFrame:
    """Keys held by more than one row: ``copies`` and ``versions`` (distinct rows among them)."""
    per_key = row_copies(tracking).groupBy("create_time").agg(
        F.sum("copies").cast("bigint").alias("copies"), F.count("*").alias("versions")
    )
    return per_key.where(F.col("copies") > 1)


def tracking_quality(tracking: DataFrame) -> DataFrame:
    """One row per check: rows, null_job_id, null_ts, bad_uuid, unknown_type,
    exact_repeats, reused_keys, accepted."""
    rows = row_copies(tracking)
    per_key = rows.groupBy("create_time").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        *[F.sum(F.when(F.col(f), F.col("copies")).otherwise(0)).alias(f) for f in ("null_job_id", "null_ts", "bad_uuid", "unknown_type")],
        F.count_if("accepted").alias("accepted"),
    )
    totals = per_key.groupBy().agg(
        F.sum("copies").alias("rows"),
        F.sum("null_job_id").alias("null_job_id"),
        F.sum("null_ts").alias("null_ts"),
        F.sum("bad_uuid").alias("bad_uuid"),
        F.sum("unknown_type").alias("unknown_type"),
        (F.sum("copies") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("reused_keys"),
        F.sum("accepted").alias("accepted"),
    )
    checks = ["rows", "null_job_id", "null_ts", "bad_uuid", "unknown_type", "exact_repeats", "reused_keys", "accepted"]
    return unpivot_counts(totals, checks, "check", "records")


def unpivot_counts(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into ``(name, count)`` rows; NULL counts become 0."""
    items = [F.struct(F.lit(n).alias(name_col), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(value_col)) for n in names]
    return one_row.select(F.explode(F.array(*items)).alias("o")).select(f"o.{name_col}", f"o.{value_col}")


def readable_ts(c: str = "ts") -> Column:
    """The stored text time as a UTC timestamp when it is readable, else NULL (fraction dropped)."""
    text = F.col(c)
    base = F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    return F.when(text.rlike(READABLE_TS_PATTERN), F.try_to_timestamp(base, F.lit("yyyy-MM-dd HH:mm:ss")))


def late_events(tracking: DataFrame) -> DataFrame:
    """Per event date: late and early deliveries, unreadable stored times, largest delay."""
    t = uuid_event_time("create_time")
    rows = tracking.where(is_time_uuid("create_time")).select(
        F.to_date(t).alias("event_date"),
        (F.unix_timestamp(readable_ts()) - F.unix_timestamp(t)).alias("delay"),
    )
    return rows.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") >= LATE_SECONDS).alias("late_events"),
        F.count_if(F.col("delay") <= -LATE_SECONDS).alias("early_events"),
        F.count_if(F.col("delay").isNull()).alias("unreadable_ts"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    )


def event_types(tracking: DataFrame) -> DataFrame:
    """Rows per raw event-type value as stored, and whether the metrics accept it."""
    return tracking.groupBy("custom_track").agg(F.count("*").alias("events")).select(
        "custom_track", "events", F.coalesce(F.col("custom_track").isin(*EVENT_TYPES), F.lit(False)).alias("accepted")
    )


def dangling_references(name: str, refs: DataFrame, ref_col: str, targets: DataFrame, target_col: str) -> DataFrame:
    """One row ``(relation, checked, missing)`` for references from ``refs`` into ``targets``.

    References are counted per value before the join, so a value shared by a
    third of all rows reaches the join as a single row.
    """
    counted = refs.where(F.col(ref_col).isNotNull()).groupBy(F.col(ref_col).alias("ref")).agg(F.count("*").alias("n"))
    ids = targets.select(F.col(target_col).alias("ref"), F.lit(True).alias("found")).where(F.col("ref").isNotNull()).distinct()
    joined = counted.join(ids, "ref", "left")
    return joined.groupBy().agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing"),
    ).select(F.lit(name).alias("relation"), "checked", "missing")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, records)`` row per table, repeats included."""
    return union_all(
        [df.agg(F.count("*").cast("bigint").alias("records")).select(F.lit(n).alias("table_name"), "records") for n, df in tables.items()]
    )
