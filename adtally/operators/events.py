"""From the raw event log to the events the metrics count.

An event is *accepted* when it has a job and a stored time, its type is exactly
one of the four counted types, and its key is a version-1 UUID. Exact repeated
rows (equal in all columns) count once. Event time comes from the UUID, never
from the stored text ``ts``.

Deduplicating on all 29 columns would shuffle every column of the log,
including multi-kilobyte payload text. Instead the shuffle carries the eight
metric columns plus a 96-bit fingerprint of the other columns; rows are merged
only when all eight columns are equal *and* the fingerprints match. Two rows
can only be confused when they already agree on those eight columns (key,
stored time, job, type, bid and ids) and their other columns collide in both
hashes, about one chance in 2**96 per such pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.eventtime import is_time_uuid, uuid_event_time
from adtally.schemas import EVENT_TYPES, TRACKING, TRACKING_METRIC_COLUMNS

ID_COLUMNS = ["publisher_id", "campaign_id", "group_id"]


def valid_uuid_rows(tracking: DataFrame) -> DataFrame:
    """Rows whose ``create_time`` is a version-1 UUID (repeats kept)."""
    return tracking.where(is_time_uuid("create_time"))


# What the list of rejected keys shows of each row.
QUARANTINE_COLUMNS = ["create_time", "ts", "job_id", "custom_track"]


def bad_uuid_rows(tracking: DataFrame) -> DataFrame:
    """Rows whose ``create_time`` is not a decodable version-1 UUID (NULL and empty included)."""
    return tracking.where(~is_time_uuid("create_time"))


def with_event_time(tracking: DataFrame) -> DataFrame:
    """Add ``event_time`` decoded from ``create_time`` (NULL when it does not decode)."""
    return tracking.withColumn("event_time", uuid_event_time("create_time"))


def rest_digest(columns: list[str]) -> Column:
    """Fingerprint of ``columns``: xxHash64 and Murmur3 over the values and a NULL mask.

    Spark's hashes skip NULL inputs, so a bit mask of which columns are NULL is
    hashed too; that keeps NULL apart from empty text and from a value that
    moved to a neighbouring column. Both hashes run inside generated code.
    """
    if len(columns) > 63:
        raise ValueError("at most 63 columns fit the NULL mask")
    cols = [F.col(c) for c in columns]
    mask = sum(
        (F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
        F.lit(0),
    ).cast("bigint")
    return F.struct(F.xxhash64(mask, *cols).alias("h64"), F.hash(mask, *cols).alias("h32"))


def accepted_filter() -> Column:
    return (
        F.col("job_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("custom_track").isin(*EVENT_TYPES)
        & is_time_uuid("create_time")
    )


def accepted_rows(tracking: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Accepted raw rows narrowed to the metric columns plus ``_rest``, a digest of the others.

    Two rows are the same event exactly when every kept column and the digest
    are equal; deduplicating on them shuffles a few columns instead of the row.
    """
    keep = metric_columns(extra_columns)
    rest = [c for c in tracking.columns if c not in keep]
    return tracking.where(accepted_filter()).select(*[F.col(c) for c in keep], rest_digest(rest).alias("_rest"))


def metric_columns(extra_columns: list[str] | None = None) -> list[str]:
    return TRACKING_METRIC_COLUMNS + [c for c in (extra_columns or []) if c not in TRACKING_METRIC_COLUMNS]


def dedup_key(extra_columns: list[str] | None = None) -> list[str]:
    return metric_columns(extra_columns) + ["_rest"]


def finish_accepted(rows: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Decode event time, derive ``dates``/``hours`` and turn NULL ids into 0."""
    keep = metric_columns(extra_columns)
    t = uuid_event_time("create_time")
    return rows.select(
        *[F.col(c) for c in keep if c not in ID_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ID_COLUMNS],
        t.alias("event_time"),
        F.to_date(t).alias("dates"),
        F.hour(t).alias("hours"),
    )


def accepted_events(tracking: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Accepted events, one per distinct raw row, with ``event_time``, ``dates`` and ``hours``.

    NULL publisher, campaign and group ids become 0. ``extra_columns`` keeps more
    raw columns beside the eight metric columns (for example ``uid``).
    """
    rows = accepted_rows(tracking, extra_columns).dropDuplicates(dedup_key(extra_columns))
    return finish_accepted(rows, extra_columns)


def accepted_from_ingested(ingested: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Accepted events from the ingested log, which is already free of exact repeats.

    Only the metric columns are read, so Parquet skips the payload columns
    entirely; no repeat-removal shuffle is needed.
    """
    keep = metric_columns(extra_columns)
    return finish_accepted(ingested.where(accepted_filter()).select(*keep), extra_columns)


# Partition column for an event log laid out by the date part of its stored text time.
STORED_DATE_COLUMN = "ts_date"


def with_stored_date(tracking: DataFrame) -> DataFrame:
    """Add ``ts_date``: the first ten characters of the stored time (NULL when ``ts`` is NULL).

    Text order on ``ts`` implies the same order on this prefix, so a ``ts``
    range can also be stated on ``ts_date`` and prune its partitions.
    """
    return tracking.withColumn(STORED_DATE_COLUMN, F.substring("ts", 1, 10))


def since_mark(tracking: DataFrame, since: str, until: str | None = None) -> DataFrame:
    """Rows with a job whose stored text ``ts`` is ``>= since`` (and ``< until``), text order."""
    cond = F.col("job_id").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") >= F.lit(since))
    if STORED_DATE_COLUMN in tracking.columns:
        cond = cond & (F.col(STORED_DATE_COLUMN) >= F.lit(since[:10]))
    if until is not None:
        cond = cond & (F.col("ts") < F.lit(until))
        if STORED_DATE_COLUMN in tracking.columns:
            cond = cond & (F.col(STORED_DATE_COLUMN) <= F.lit(until[:10]))
    return tracking.where(cond).select(*TRACKING_METRIC_COLUMNS)


def uuid_date_between(from_date: str, to_date: str) -> Column:
    """True for rows whose UUID event date lies in ``[from_date, to_date]``."""
    d = F.to_date(uuid_event_time("create_time"))
    return d.between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))


def tracking_columns() -> list[str]:
    return [f.name for f in TRACKING.fields]
