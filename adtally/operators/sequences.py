"""Order within a key without gathering the key in one task.

A window over all events of one visitor or job sorts them in a single task, which a
robot or a popular job can overload. Here each key is cut into spans of time that are
sorted on their own; what stands before a span comes from one row for each earlier span.
That takes several shuffles, so keys with few rows can be set apart and ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of one key that a task may well order as a whole.
FEW = 100_000


def busy_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with more than ``FEW`` rows. There are few such keys: one for that many rows at most."""
    return rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > FEW).select(*keys)


def with_previous(rows: DataFrame, keys: list[str], time: str, order: list[Column], value: Column, name: str, seconds: int | None = 3600) -> DataFrame:
    """``rows`` with ``name``: the last non-NULL ``value`` of the rows before each in its key, by ``time``, then ``order``.

    ``time`` is a timestamp. ``value`` may be NULL for rows that later ones look past. Without ``seconds``, the length
    of a span, each key is ordered as a whole.
    """
    if seconds is None:
        whole = Window.partitionBy(*keys).orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.last(value, ignorenulls=True).over(whole))
    spanned = rows.withColumn("_span", F.floor(F.unix_timestamp(time) / seconds)).withColumn("_value", value)
    by = F.struct(F.col(time).alias("t"), *[c.alias(f"o{i}") for i, c in enumerate(order)])
    # spans without any value still need what stands before them
    spans = spanned.groupBy(*keys, "_span").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), by)).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(*keys, "_span", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    within = Window.partitionBy(*keys, "_span").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        spanned.withColumn("_last", F.last("_value", ignorenulls=True).over(within)).join(before, [*keys, "_span"])
        .withColumn(name, F.coalesce("_last", "_before")).drop("_span", "_value", "_last", "_before")
    )
