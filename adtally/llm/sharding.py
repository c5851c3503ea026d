"""A uniform shuffle into shards of exact size.

Shuffling N rows uniformly means that how many rows go from each block to each
shard follows a multivariate hypergeometric law. The matrix of these counts is
drawn first; then each block permutes its own rows and deals them out by its line
of the matrix, the rows are exchanged, and each shard permutes what it got. Every
arrangement of rows in shards is equally likely, no shard is over or under its
size, and no step needs more than one block's rows together.

Permutations order rows by a hash of their key and a seed, so a task that is run
again after a loss deals the same rows to the same places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import kept

SHARDS = 24
#: Blocks at least, and rows in a block about.
BLOCKS = 480
BLOCK_ROWS = 500_000
#: Repeats of one row that a task writes out one by one, at most.
COPIES = 100_000


def drawn(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn from ``good + bad``, are good.

    The law is summed up around its most likely value from the ratios of neighbouring
    chances, as far as a random double can tell, so it is exact for any number of rows.
    """
    low, high, total = max(0, taken - bad), min(good, taken), good + bad
    if low == high:
        return low
    likely = (taken + 1) * (good + 1) // (total + 2)
    reach = 40 + int(10 * (taken * (good / total) * (bad / total) * (total - taken) / (total - 1)) ** 0.5)
    counts = np.arange(max(low, likely - reach), min(high, likely + reach) + 1)
    k = counts[:-1]
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    chances = np.append(0.0, steps.cumsum())
    sums = np.exp(chances - chances.max()).cumsum()
    return int(counts[np.searchsorted(sums, rng.random() * sums[-1], "right")])


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that go from each block to each shard. Lines add up to the blocks' sizes, columns to the shards'."""
    rng, left = np.random.default_rng(seed), list(shards)
    out = np.zeros((len(blocks), len(shards)), np.int64)
    for i, rows in enumerate(blocks):
        rest = sum(left)
        for j, room in enumerate(left):
            rest -= room
            out[i, j] = drawn(rng, room, rest, rows)
            rows -= out[i, j]
        left = [a - int(b) for a, b in zip(left, out[i])]
    return out


def numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_copy``, which tells equal rows apart and does not depend on how they are stored.

    Equal rows are counted, then written out again in pieces by many tasks.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES).cast("long")))
    pieces = counted.withColumn("_first", first).repartition(*rows.columns, "_first")
    last = F.least(F.col("_first") + COPIES, F.col("_copies")) - 1
    return pieces.select(*rows.columns, F.explode(F.sequence("_first", last)).alias("_copy"))


def in_blocks(rows: DataFrame, blocks: int, seed: int) -> DataFrame:
    """``rows`` with ``_copy`` and a random but repeatable ``_block``."""
    return numbered_copies(rows).withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), F.lit("block"), *rows.columns, "_copy"), F.lit(blocks)).cast("int"))


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 1, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (0 up) and ``slot`` (0 up in each shard, without gaps).

    Shard sizes differ by one row at most. ``rows`` should be narrow, and its other
    columns must not be called ``shard``, ``slot``, ``_copy``, ``_copies``, ``_first``, ``_block``, ``_rank`` or ``_start``.
    Rows with a NULL key and repeated rows are dealt out like any other.
    """
    spark, columns = rows.sparkSession, rows.columns
    total = rows.count()
    blocks = max(BLOCKS, -(-total // BLOCK_ROWS))
    order = lambda salt: F.xxhash64(F.lit(seed), F.lit(salt), *columns, "_copy")
    dealt = in_blocks(rows, blocks, seed)
    sizes = [0] * blocks
    for r in dealt.groupBy("_block").count().collect():
        sizes[r["_block"]] = r["count"]
    matrix = communication_matrix(sizes, [total // shards + (j < total % shards) for j in range(shards)], seed)
    # one short line for each block of half a million rows
    ends = F.broadcast(spark.createDataFrame([(i, line.tolist()) for i, line in enumerate(matrix.cumsum(axis=1))], "_block int, _ends array<long>"))
    local = Window.partitionBy("_block").orderBy(order("deal"), key, "_copy")
    ranked = dealt.withColumn("_rank", F.row_number().over(local) - 1).join(ends, "_block")
    shard = F.size(F.filter("_ends", lambda end: end <= F.col("_rank")))
    exchanged = kept(ranked.select(*columns, "_copy", shard.alias("shard")), "exchanged")

    # the shard's permutation, again in blocks: each starts where those before it end
    parts = max(1, blocks // shards)
    exchanged = exchanged.withColumn("_block", F.pmod(order("part"), F.lit(parts)).cast("int"))
    starts = exchanged.groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(order("slot"), key, "_copy")
    return (
        exchanged.withColumn("_rank", F.row_number().over(within) - 1).join(F.broadcast(starts), ["shard", "_block"])
        .select(*columns, "shard", (F.col("_start") + F.col("_rank")).alias("slot"))
    )


def document_shards(docs: DataFrame) -> DataFrame:
    """All documents dealt uniformly into 24 shards of equal row counts, with each one's size and checksum.

    A NULL text has no bytes.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
