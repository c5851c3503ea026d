"""Column expressions for event time carried in version-1 (time-based) UUIDs.

A version-1 UUID stores a 60-bit count of 100 ns ticks since 1582-10-15 UTC,
split over its first three groups (RFC 4122): the time-high digits (after the
version digit), then time-mid, then time-low. The decode below is made of
native string and integer expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits of either case, version digit 1.
TIME_UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-1[0-9A-Fa-f]{3}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

# Seconds from the UUID epoch (1582-10-15) to the Unix epoch, and ticks per second.
UUID_EPOCH_OFFSET_SECONDS = 12219292800
TICKS_PER_SECOND = 10_000_000

# Fixed-width text form of a time, which sorts in time order; and the mark of an empty sink.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MARK_SENTINEL = "0001-01-01 00:00:00"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def is_time_uuid(name: str = "create_time") -> Column:
    """True when the column holds a version-1 UUID; false otherwise, NULL included."""
    return F.coalesce(F.col(name).rlike(TIME_UUID_PATTERN), F.lit(False))


def uuid_event_time(name: str = "create_time") -> Column:
    """Event time of a version-1 UUID in column ``name``, cut to whole seconds.

    NULL when the text is not a version-1 UUID. ``div`` keeps integer precision:
    tick counts exceed 2**53, so floating division would round them.
    """
    c = f"lower({_quoted(name)})"
    ticks = f"cast(conv(concat(substring({c}, 16, 3), substring({c}, 10, 4), substring({c}, 1, 8)), 16, 10) as bigint)"
    seconds = f"({ticks} div {TICKS_PER_SECOND}) - {UUID_EPOCH_OFFSET_SECONDS}"
    return F.when(is_time_uuid(name), F.expr(f"timestamp_seconds({seconds})"))


def format_time(c: str | Column) -> Column:
    """Render a timestamp as fixed-width ``yyyy-MM-dd HH:mm:ss`` text, which sorts by time."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, TEXT_TIME_FORMAT)


def event_date_hour(time_col: str = "event_time") -> list[Column]:
    """The UTC date and hour (0-23) of an instant, as ``dates`` and ``hours``."""
    return [F.to_date(F.col(time_col)).alias("dates"), F.hour(F.col(time_col)).alias("hours")]
