"""Search among job listings.

Each job is a function of ``(spark, root)`` over the tables in ``root``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.operators import keyed
from adtally.session import run_dir
from adtally.sources.tables import read_table

#: BM25: how soon repeats of a word stop to count, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Matches of a word in a document that one task sums up, about.
MATCHES = 250_000


def words_of(text: Column) -> Column:
    """Runs of letters, combining marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))


def inverted_index(docs: DataFrame, key: str, text: Column) -> DataFrame:
    """``word``, ``key`` and the ``weight`` that the word gives the document in a search (BM25), one row for each word of a document."""
    placed = docs.select(key, words_of(text).alias("words")).where(F.size("words") > 0).select(key, F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = placed.groupBy("word", key).agg(F.count("*").alias("times"), F.first("length").alias("length"))
    holding = counted.groupBy("word").agg(F.count("*").alias("holding"))
    size = docs.agg(F.count("*").alias("n"), F.avg(F.size(words_of(text))).alias("mean")).first()
    rarity = F.log(1 + (size["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size["mean"]))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    return counted.join(holding, "word").select("word", key, weight.alias("weight"))


def best_matches(queries: DataFrame, index: DataFrame, key: str, top: int) -> DataFrame:
    """The ``top`` documents for each text in ``queries`` (``query``): ``query``, ``rank``, ``key`` and ``score``.

    Texts with the same words are searched once. Ties go to the smaller key. A common word gives a small index many
    matches, so these are counted first and dealt to as many tasks as they need. ``index`` is read twice.
    """
    asked = queries.select("query", F.array_sort(F.array_distinct(words_of(F.col("query")))).alias("words"))
    sets = asked.select("words").distinct()
    wanted = sets.select("words", F.explode("words").alias("word"))
    count = index.join(wanted.groupBy("word").agg(F.count("*").alias("texts")), "word").agg(F.sum("texts")).first()[0] or 0
    matches = wanted.join(index, "word").select("words", key, "weight").repartition(max(1, math.ceil(count / MATCHES)), "words", key)
    scores = matches.groupBy("words", key).agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("words").orderBy(F.desc("score"), key)
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return asked.join(ranked, "words").select("query", "rank", key, "score")


def listing_search(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ten listings that best match each job title, by the words of their title and description."""
    listings = keyed.latest_listing(read_table(spark, root, "search").select("job_id", "row_index", "title", "description"))
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    titles = read_table(spark, root, "job").select(F.col("title").alias("query")).where(F.col("query").isNotNull()).distinct()
    index, path = inverted_index(listings, "job_id", text), f"{run_dir(spark, 'listing_search')}/index"
    index.write.parquet(path)
    return best_matches(titles, spark.read.schema(index.schema).parquet(path), "job_id", top).withColumnRenamed("query", "title")
