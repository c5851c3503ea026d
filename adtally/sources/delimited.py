"""Delimited text files: typed loads by position and the matching writer.

Files carry one header line, then one line per row. Fields bind to the schema
by position (header names are not consulted). A field holding the delimiter, a
double quote or a line break is enclosed in double quotes with inner quotes
doubled; ``escape='"'`` makes the reader undo the doubling, which Spark's
default backslash escape would not. Outer spaces are kept on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.functions.conform import blank_to_null, try_cast

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names, every field as text: the fixed shape a file is bound to."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Read delimited files under an all-text schema, skipping one header line per file.

    ``multiLine`` lets quoted fields span lines; each file is then read by one
    task, so large inputs should arrive as many files.
    """
    return spark.read.schema(all_text(schema)).options(**CSV_OPTIONS).option("sep", sep).csv(path)


def write_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Write rows as delimited text: empty and NULL as empty fields, quoting only when needed."""
    (
        df.select([F.col(c).cast("string").alias(c) for c in df.columns])
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .csv(path)
    )


def type_fields(text_rows: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Turn text fields into ``schema``'s types; empty becomes NULL.

    Returns (rows whose non-text fields all parse, rejected lines). A line is
    rejected when a non-empty field does not parse into its integer type.
    """
    typed_cols, bad = [], []
    for f in schema.fields:
        text = blank_to_null(F.col(f.name))
        if isinstance(f.dataType, T.StringType):
            typed_cols.append(text.alias(f.name))
            continue
        value = try_cast(text, f.dataType.simpleString())
        typed_cols.append(value.alias(f.name))
        bad.append(text.isNotNull() & value.isNull())
    failed = F.lit(False)
    for b in bad:
        failed = failed | b
    marked = text_rows.withColumn("_bad", failed)
    good = marked.where(~F.col("_bad")).select(*typed_cols)
    rejected = marked.where(F.col("_bad")).drop("_bad")
    return good, rejected
