"""MinHash near-duplicates by min-max hashing.

Each permutation of the shingles gives two values, the smallest and the greatest,
so a signature takes half the hashing of one that keeps minima only, and both
agree between two sets as often as the sets are similar. The values of three
permutations form a band. Two sets that share 80% of their shingles miss each
other in all bands about once in a million times.

Sets that meet in a band are confirmed on their shingles. A band shared by many is
not paired out: all its sets are compared with the one in their middle, which joins
a large group in one step. Sets that this leaves apart are compared with the others
by the few shingles in which each differs from the middle, and only links are put out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.components import connected_components
from adtally.llm.frames import kept, portions, rows_of

BANDS = 48
#: Permutations in a band; each gives two values.
ROWS = 3
#: Shingles hashed at once, so that a very long text needs little memory.
BLOCK = 4096


class WordHashes(dict):
    """XXH64 by word, remembered."""

    FULL = 500_000

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.FULL:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def scrambled(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of ``x`` (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, one without words has none.

    A-Z count as a-z; ASCII white space splits words.
    """
    found = np.array([hashes[w] for w in text.lower().split()], np.uint64)
    size = min(words, len(found))
    if not size:
        return found
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        runs = scrambled(runs ^ found[i : len(found) - size + 1 + i])
    return np.unique(runs)


def multipliers(n: int, seed: int = 11) -> np.ndarray:
    """Odd numbers, each of which permutes the 64-bit hashes by multiplication."""
    return scrambled(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def signature(found: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and greatest shingle under each permutation."""
    least, greatest = np.full(len(factors), np.iinfo(np.int64).max), np.full(len(factors), np.iinfo(np.int64).min)
    for at in range(0, len(found), BLOCK):
        permuted = np.multiply.outer(factors, found[at : at + BLOCK]).view(np.int64)
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(greatest, permuted.max(axis=1), out=greatest)
    return least, greatest


def band_keys(found: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    """One number for each band, equal for sets whose values of that band are all equal."""
    least, greatest = (x.view(np.uint64).reshape(-1, rows) for x in signature(found, factors))
    keys = np.arange(len(least), dtype=np.uint64)
    for values in (*least.T, *greatest.T):
        keys = scrambled(keys ^ values) + np.uint64(1)
    return keys.view(np.int64)


SIGNED = T.StructType([
    T.StructField("node", T.BinaryType()), T.StructField("source", T.BinaryType()),
    T.StructField("size", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
])


def signatures(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """Per row: ``id`` (its key), ``node`` (digest of its set, NULL if empty), ``source`` (MD5 of its text),
    ``size`` of the set and its ``bands``."""
    factors = multipliers(BANDS * ROWS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in portions(batches, 1):
            nodes, sources, sizes, bands = [], [], [], []
            for t in rows_of(batch.column(1)):
                found = shingles(t, words, hashes)
                nodes.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                sources.append(hashlib.md5(t).digest())
                sizes.append(len(found))
                bands.append(band_keys(found, factors, ROWS) if len(found) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))
            columns = [batch.column(0), pa.array(nodes, pa.binary()), pa.array(sources, pa.binary()), pa.array(sizes, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), *SIGNED.fields])
    names = schema.names
    return docs.select(key, text).mapInArrow(work, schema)


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """``node`` and ``shingles`` of rows with ``node`` and ``text``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in portions(batches, 1):
            sets = [shingles(t, words, hashes).view(np.int64) for t in rows_of(batch.column(1))]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(work, "node binary, shingles array<long>")


def similar(total: Column, apart: Column, percent: int) -> Column:
    """Whether sets with ``total`` shingles between them, of which ``apart`` are in one only, share ``percent`` of all."""
    return 100 * (total - apart) >= percent * (total + apart)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the ``size`` of both sets, the shingles that only one of them has (``apart``) and ``linked``."""
    # the many pairs of one set bring small rows to the first join, and are spread by their other end in the second
    first = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a")), "a")
    both = first.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b")), "b")
    apart = F.concat(F.array_except("_a", "_b"), F.array_except("_b", "_a"))
    sized = both.select("a", "b", F.size("_a").alias("size_a"), F.size("_b").alias("size_b"), apart.alias("apart"))
    return sized.withColumn("linked", similar(F.col("size_a") + F.col("size_b"), F.size("apart"), percent))


def similar_sets(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct sets similar by ``percent`` or more that meet in a band.

    ``nodes`` has ``node``, ``source`` and ``bands``; ``texts`` has ``source`` and ``text``.
    """
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
    meeting = kept(banded.join(shared, "band"), "meeting")
    # the set that meets most others stands in the middle of its group, and links to more of it than any other
    central = meeting.groupBy("node").agg(F.sum("sets").alias("met"))
    middles = meeting.join(central, "node").groupBy("band").agg(F.max(F.struct("met", "node")).alias("middle")).select("band", F.col("middle.node").alias("a"))
    pairs = kept(meeting.join(middles, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct(), "pairs")

    partners = nodes.join(meeting.select("node").distinct(), "node", "left_semi").select("node", "source")
    sets = kept(shingle_sets(texts.join(partners, "source").dropDuplicates(["node"]), words), "sets")
    stars = kept(compared(pairs, sets, percent), "stars")
    links = stars.where("linked").select("a", "b")

    # sets around one middle that are not yet connected: how they differ from it tells how they differ from each other
    groups = connected_components(links).withColumnRenamed("node", "b")
    around = stars.join(groups, "b", "left").select("a", "b", "size_b", "apart", "linked", F.coalesce("root", "b").alias("group"))
    split = around.groupBy("a").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("a")
    around = kept(around.join(split, "a"), "around")
    x = around.select("a", *(F.col(c).alias(f"{c}_x") for c in ("b", "size_b", "apart", "group")))
    y = around.where(~F.col("linked")).select("a", *(F.col(c).alias(f"{c}_y") for c in ("b", "size_b", "apart", "group")))
    total, both = F.col("size_b_x") + F.col("size_b_y"), F.size("apart_x") + F.size("apart_y")
    near = (
        (F.col("group_x") != F.col("group_y")) & similar(total, F.abs(F.size("apart_x") - F.size("apart_y")), percent)
        & similar(total, both - 2 * F.size(F.array_intersect("apart_x", "apart_y")), percent)
    )
    return links.union(x.join(y, (x.a == y.a) & near).select(F.col("b_x").alias("a"), F.col("b_y").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` of every row: the smallest key that it reaches over links between
    texts which share ``percent`` of their distinct shingles of ``words`` words.

    A text with fewer words is one shingle. NULL and empty texts and those of white space have none, are linked
    with nothing and are their own component. Rows with a NULL key link others but name no component; where no
    row of a component has a key, it is NULL. Repeated rows each give a row. Other columns are not read.
    """
    signed = kept(signatures(docs, words, key, text), "signatures")
    filled = signed.where(F.col("node").isNotNull())
    nodes = kept(filled.groupBy("node").agg(
        F.min("id").alias("name"), F.min("source").alias("source"), F.first("bands").alias("bands")), "nodes")
    texts = docs.where(F.col(text).isNotNull()).select(F.unhex(F.md5(F.col(text).cast("binary"))).alias("source"), F.col(text).alias("text"))
    groups = connected_components(similar_sets(nodes, texts, words, percent))
    rooted = nodes.select("node", "name").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("name").alias("component"))
    named = rooted.join(names, "root").select("node", "component")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component"))
    return signed.select("id", "node", "size").join(named, "node", "left").select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component"))


def document_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles, and which document of each to keep."""
    same = F.col("doc_id").eqNullSafe(F.col("component"))
    return near_duplicates(docs, words=2).select("doc_id", "n_shingles", F.col("component").alias("component_id"), same.alias("kept"))
