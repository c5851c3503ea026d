"""Benchmark decontamination by a prefix-filtered set join.

An item's window occurs in a document only if all of the window's shingles do, so
it is enough to look for one of them: the rarest over all documents, which is the
necessary prefix of the window's shingles ordered by rarity. A document's shingles
are joined with those prefixes; where one meets, the window would have to start at
a fixed place, so candidates that would begin before the text or end after it are
dropped, and the rest are verified word for word.

Everything runs on DataFrame functions. The prefixes are broadcast in blocks of at
most ``BLOCK_BYTES``, with one pass over the documents for each block; a benchmark of
some ten thousand items fits in one.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.llm.frames import kept, marked_apart, row_mark, unused

#: What stands between words: ASCII characters that are neither letters nor digits.
GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for NULL."""
    flat = F.translate(text, ascii_uppercase + GAPS, ascii_lowercase + " " * len(GAPS))
    return F.coalesce(F.array_remove(F.split(flat, " "), ""), F.array().cast("array<string>"))


def shingle_at(words: Column, at: Column, length: int) -> Column:
    """Hash of the ``length`` words from the 0-based place ``at``."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(length)))


def benchmark_windows(benchmark: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``item`` and ``words`` of every run of ``window`` words; a shorter item that has words is one run."""
    items = benchmark.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return items.where(F.size("all") > 0).select("item", "all", F.explode(starts).alias("start")).select("item", F.slice("all", F.col("start"), window).alias("words")).distinct()


def _document_shingles(docs: DataFrame, length: int) -> DataFrame:
    placed = docs.select("id", "words", F.posexplode_outer("words").alias("at", "word"))
    return placed.where(F.col("at") <= F.size("words") - length).withColumn("shingle", shingle_at(F.col("words"), F.col("at"), length))


def occurrences(docs: DataFrame, windows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id``, ``start`` (0-based word), ``length`` and ``words`` of every place where a window occurs.

    ``docs`` has ``id`` and ``words``; ``windows`` has distinct ``words``.
    """
    size = F.least(F.size("words"), F.lit(SHINGLE))
    sized = windows.select("words", size.alias("size"))
    found = []
    for length in sorted(r.size for r in sized.select("size").distinct().collect()):
        own = sized.where(F.col("size") == length).select("words", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("offset"))
        own = own.withColumn("shingle", shingle_at(F.col("words"), F.col("offset"), length))
        distinct = own.select("shingle").distinct()
        counts = [
            _document_shingles(docs, length).join(F.broadcast(block), "shingle").groupBy("shingle").count()
            for block in blocks(distinct, F.lit(64), block_bytes)
        ]
        if not counts:
            continue
        rarity = kept(reduce(DataFrame.union, counts), "rarity")
        # a window with a shingle that no document has cannot occur
        ranked = own.join(rarity, "shingle", "left").groupBy("words").agg(
            F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
        prefixes = kept(ranked.where("rarest.count > 0").select("words", "rarest.shingle", "rarest.offset"), "prefixes")
        for block in blocks(prefixes, 64 + 2 * F.length(F.array_join("words", " ")) + 16 * F.size("words"), block_bytes):
            block = block.withColumnRenamed("words", "window")
            met = _document_shingles(docs, length).join(F.broadcast(block), "shingle").withColumn("start", F.col("at") - F.col("offset"))
            inside = (F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.size("words"))
            here = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.size("window"))
            found.append(met.where(inside).where(here == F.col("window")).select("id", "start", F.size("window").alias("length"), F.col("window").alias("words")))
    if not found:
        return docs.select("id", F.lit(0).alias("start"), F.lit(0).alias("length"), "words").limit(0)
    return reduce(DataFrame.union, found)


def blocks(frame: DataFrame, row_bytes: Column, most: int) -> list[DataFrame]:
    """``frame`` in parts of about ``most`` bytes each, small enough to broadcast; none if it is empty."""
    total = frame.agg(F.sum(row_bytes.cast("long"))).first()[0]
    n = math.ceil((total or 0) / most)
    return [frame] if n == 1 else [frame.where(F.pmod(F.xxhash64("shingle"), F.lit(n)) == i) for i in range(n)]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_hit``, ``items`` of every document.

    ``n_hit`` counts the words that lie in an occurrence of some item's window,
    each once; ``items`` lists the ids of the items with such windows, sorted as
    text. NULL texts have no words. An item with a NULL id still marks words but is
    not listed. Repeated rows of a document or an item change nothing and each
    document row gives one row. Other columns are not read.
    """
    words = docs.select(F.col(key).alias("key"), row_mark(key, text).alias("id"), words_of(F.col(text)).alias("words"))
    windows = kept(benchmark_windows(benchmark, item, item_text, window), "windows")
    hits = kept(occurrences(words, windows.select("words").distinct()), "hits")
    reach = F.max(F.col("start") + F.col("length")).over(_before("id", "start"))
    places = hits.groupBy("id", "start").agg(F.max("length").alias("length")).withColumn("reach", F.coalesce(reach, F.lit(0)))
    end = F.col("start") + F.col("length")
    covered = places.groupBy("id").agg(F.sum(F.greatest(end - F.greatest("start", "reach"), F.lit(0))).alias("n_hit"))
    named = hits.select("id", "words").distinct().join(windows, "words").groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        words.select("key", "id", F.size("words").cast("long").alias("n_words"))
        .join(covered.join(named, "id"), "id", "left")
        .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def _before(group: str, order: str) -> WindowSpec:
    return Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


#: A document is contaminated if at least one word in this many is hit.
SHARE = 20


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination of each document, with a digest of the items found in it."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that are not contaminated.

    What is to go is written first, and only texts that it may name are shuffled.
    """
    row = unused("_row", docs)
    marked = docs.withColumn(row, row_mark(key))
    flagged = kept(contamination(marked, benchmark, key=row).where(is_contaminated()).select(row), "contaminated")
    alone, rest = marked_apart(marked, row, flagged)
    return alone.union(rest.join(flagged, row, "left_anti").select(marked.columns)).select(docs.columns)
