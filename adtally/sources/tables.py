"""Batch reads of the raw tables, always under an explicit schema.

Tables live as Parquet under a root folder (``<root>/<name>.parquet``). Each
read projects to the declared columns, so Parquet column pruning and predicate
pushdown apply to everything downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select([F.col(f.name) for f in schema.fields])


def read_tracking(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracking")


def read_tracking_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The event log with the columns of its folders too, so that a log laid out by stored
    date (``ts_date``) can be read for some dates only."""
    return spark.read.schema(schemas.TRACKING).parquet(table_path(root, "tracking"))


def read_job_topic(spark: SparkSession, root: str) -> DataFrame:
    """The whole job topic, from the earliest to the latest offset."""
    return read_table(spark, root, "job_feed")


def read_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_report")
