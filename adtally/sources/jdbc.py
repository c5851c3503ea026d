"""Relational sources and sinks through Spark's JDBC data source.

The database evaluates the pushed query (for example an aggregate such as
``SELECT MAX(updated_at) ...``), so only its result crosses the wire. Large
tables are read in parallel ranges of a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``query`` as evaluated by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def read_table_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table read by ``partitions`` parallel range queries on ``column``; filters push down."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to an existing table (no keys, no upserts)."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).mode("append").save()


def read_event_log(spark: SparkSession, fmt: str = "parquet", path: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The event log from Parquet files, or from another store through its Spark connector."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        reader = reader.schema(schemas.TRACKING)
    return reader.load(path) if path else reader.load()
