"""Keyed loads on small tables that the tests make up."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtally.operators import keyed


def test_only_rows_with_repeated_keys_are_set_apart(spark):
    rows = spark.range(3000).select(F.concat(F.lit("k"), F.col("id") % 2900).alias("key"), (F.col("id") % 7).alias("value"))
    alone, repeated = keyed.split_repeated(rows, "key")
    assert repeated.count() == 200 and alone.count() == 2800
    assert not {r.key for r in alone.collect()} & {r.key for r in repeated.collect()}
    assert keyed.one_row_per_key(rows, "key").count() == 2900
    assert sorted(keyed.distinct_rows(rows, "key").collect()) == sorted(rows.distinct().collect())


def test_shared_marks_lose_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MARKS", 128)
    monkeypatch.setattr(keyed, "MARKS_PER_ROW", 64)
    rows = spark.range(1000).select((F.col("id") % 970).cast("string").alias("key"), F.lit(1).alias("value"))
    alone, repeated = keyed.split_repeated(rows.union(spark.createDataFrame([(None, 1), (None, 1)], rows.schema)), "key")
    assert alone.count() + repeated.count() == 1002 and alone.groupBy("key").count().where("count > 1").isEmpty()
    assert keyed.one_row_per_key(rows, "key").count() == 970


def test_known_rows_are_left_out(spark):
    rows = spark.range(300).select((F.col("id") % 250).cast("string").alias("key"), F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("value"))
    known = rows.where("key < '2'").union(spark.createDataFrame([("3", 7), (None, 1)], rows.schema))
    expected = set(rows.collect()) - set(known.collect())
    assert sorted(map(str, keyed.distinct_rows(rows, "key", known).collect())) == sorted(map(str, expected))
