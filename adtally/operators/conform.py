"""Conform raw rows to their declared tables.

Text columns turn the empty string into NULL and keep everything else byte for
byte. Typed columns are parsed with NULL-on-failure expressions; a non-empty
value that does not fit its type becomes NULL in the table and is reported as
``(table_name, key, column_name, raw_value)`` in a rejects output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally import schemas
from adtally.functions.conform import blank_to_null, blanks_to_null, parse_date, parse_timestamp, rejected, try_cast
from adtally.operators.report import conform_report

REJECT_SCHEMA = "table_name STRING, key STRING, column_name STRING, raw_value STRING"


def parse_text(raw: Column, target: T.DataType) -> Column:
    """Raw text (empty as NULL) parsed into ``target``; NULL when it does not fit."""
    text = blank_to_null(raw)
    if isinstance(target, T.TimestampType):
        return parse_timestamp(text)
    if isinstance(target, T.DateType):
        return parse_date(text)
    if isinstance(target, T.StringType):
        return text
    return try_cast(text, target.simpleString())


def rejects(raw: DataFrame, table: str, key: str, targets: dict[str, T.DataType]) -> DataFrame:
    """One row per non-empty raw text value that did not survive parsing into its target type."""
    if not targets:
        return raw.sparkSession.createDataFrame([], REJECT_SCHEMA)
    checks = [
        F.when(
            rejected(F.col(name), parse_text(F.col(name), target)),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, target in targets.items()
    ]
    failed = raw.select(
        F.col(key).cast("string").alias("key"),
        F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("bad"),
    ).where(F.size("bad") > 0)
    return failed.select(F.lit(table).alias("table_name"), "key", F.explode("bad").alias("r")).select(
        "table_name", "key", "r.column_name", "r.raw_value"
    )


def conform_to_schema(raw: DataFrame, schema: T.StructType, table: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Coerce ``raw`` to ``schema``: (typed rows, rejected values).

    Text columns are parsed into their target types (blank as NULL); columns of
    another type are cast without failing; a target column the input lacks
    becomes NULL. Every non-empty value that does not fit is reported.
    """
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols, targets = [], {}
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(present[f.name], T.StringType):
            cols.append(parse_text(F.col(f.name), f.dataType).alias(f.name))
            if not isinstance(f.dataType, T.StringType):
                targets[f.name] = f.dataType
        else:
            cols.append(try_cast(f.name, f.dataType.simpleString()).alias(f.name))
    return raw.select(*cols), rejects(raw, table, key, targets)


def conform_campaign(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Campaign's raw text fields typed as declared, plus the values that failed to convert.

    Datetime fields accept four text shapes, date fields two; amounts are
    DECIMAL(19,2), so values beyond 32 bits are kept exactly.
    """
    return conform_to_schema(raw, schemas.CAMPAIGN, "campaign", "id")


def conform_campaign_rows(raw: DataFrame) -> DataFrame:
    return conform_campaign(raw)[0]


def conform_declared(raw: DataFrame) -> DataFrame:
    """Tables typed upstream (job, company, publisher): only blank text becomes NULL."""
    return blanks_to_null(raw)


AD_GROUP_DATES = ("created_date", "last_modified_date")


def conform_ad_group(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ad groups with mixed date text parsed into UTC timestamps, plus unparsable dates."""
    clean = blanks_to_null(raw)
    typed = clean.select(
        *[parse_timestamp(F.col(c)).alias(c) if c in AD_GROUP_DATES else F.col(c) for c in clean.columns]
    )
    targets = {c: T.TimestampType() for c in AD_GROUP_DATES}
    return typed, rejects(raw, "ad_group", "id", targets)


def conform_hourly_report(raw: DataFrame) -> DataFrame:
    """Stored report rows typed as hourly metrics (see :func:`conform_report`)."""
    return conform_report(raw)
