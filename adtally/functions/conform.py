"""Column expressions that coerce raw text into declared types.

Each helper returns a native expression (no Python UDF). Parsers return NULL on
failure instead of raising, so one bad value never fails a whole load; callers
pair them with :func:`rejected` to report what did not fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text shapes accepted for datetime columns, tried in order (all read as UTC).
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dd/MM/yyyy H:mm",
    "yyyy-MM-dd",
)

# Text shapes accepted for date columns, tried in order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; everything else is kept byte for byte (no trim)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Apply :func:`blank_to_null` to every string column of ``df``."""
    return df.select(
        [
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def parse_timestamp(c: str | Column, formats=TIMESTAMP_FORMATS) -> Column:
    """First format that parses the whole text wins; NULL when none does."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])


def parse_date(c: str | Column, formats=DATE_FORMATS) -> Column:
    """First date format that parses the whole text wins; NULL when none does."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.to_date(F.try_to_timestamp(col, F.lit(f))) for f in formats])


def try_cast(c: str | Column, type_name: str) -> Column:
    """Cast that yields NULL instead of failing (ANSI-safe)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(type_name)


def round_half_up_long(c: str | Column) -> Column:
    """Round a fractional value half away from zero to a BIGINT (4.5 gives 5).

    A plain cast truncates, so the value is rounded first.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 0).cast("bigint")


def rejected(raw: Column, typed: Column) -> Column:
    """True where a non-empty raw value did not survive its conversion."""
    return raw.isNotNull() & (raw != F.lit("")) & typed.isNull()
