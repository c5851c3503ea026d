"""Keyed loads: one row per key, where a later row for the same key overwrites an earlier one.

Spark does not enforce keys, so the key is enforced on load with an aggregate
that keeps the whole winning row (``max_by`` over an explicit ordering column).
The input's physical row order never decides the winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, all columns unchanged."""
    cols = df.columns
    agg = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("r"))
    return agg.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def latest_listing(search: DataFrame) -> DataFrame:
    """Job listings keyed by job id: the greatest ``row_index`` per ``job_id`` wins."""
    return latest_by_key(search, "job_id", "row_index")


def unused(name: str, frame: DataFrame) -> str:
    """``name``, or a longer one if ``frame`` has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bits that mark keys, and how many of them make a row of marks.
MARKS, MARKS_PER_ROW = 1 << 27, 1 << 12


def key_marks(keys: DataFrame) -> DataFrame:
    """A field of bits, whose size does not grow, with a bit set for each of the ``hash`` values of keys."""
    per_row = MARKS_PER_ROW // 64
    marked = keys.select(F.pmod("hash", F.lit(MARKS)).alias("mark"))
    words = marked.groupBy(F.floor(F.col("mark") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits"))
    held = F.map_from_entries(F.collect_list(F.struct((F.col("word") % per_row).cast("int"), "bits")))
    filled = F.transform(F.sequence(F.lit(0), F.lit(per_row - 1)), lambda i: F.coalesce(F.col("held")[i], F.lit(0).cast("bigint")))
    return words.groupBy(F.floor(F.col("word") / per_row).cast("int").alias("_row")).agg(held.alias("held")).select("_row", filled.alias("_marks"))


def split_marked(df: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts, without a shuffle: rows whose ``key`` has no mark, and all others.

    Where keys share a mark, some rows that have none of the marked keys come with the others, never the other way round.
    """
    mark, row, bits = (unused(name, df) for name in ("_mark", "_row", "_bits"))
    place = F.pmod(F.xxhash64(key), F.lit(MARKS))
    placed = df.withColumns({mark: place, row: F.floor(place / MARKS_PER_ROW).cast("int")}).join(F.broadcast(marks.toDF(row, bits)), row, "left")
    word = F.get(F.col(bits), F.floor(F.col(mark) % MARKS_PER_ROW / 64).cast("int"))
    marked = F.coalesce(F.call_function("shiftright", word, (F.col(mark) % 64).cast("int")).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return placed.where(~marked).select(*df.columns), placed.where(marked).select(*df.columns)


def repeated_marks(keys: DataFrame) -> DataFrame:
    """Marks of the keys that occur more than once in the only column of ``keys``. Just their hashes are shuffled."""
    return key_marks(keys.select(F.xxhash64(*keys.columns).alias("hash")).groupBy("hash").count().where("count > 1"))


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` no other row has, and all others.

    Most keys of a log occur once, so their rows need not be shuffled to find repeats.
    """
    return split_marked(df, key, repeated_marks(df.select(key)))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One whole row per ``key``; exact repeats collapse, and which of several differing
    rows survives is left open (the event store keeps whichever write came last).

    The greatest whole row wins, so the choice is repeatable; the aggregate
    combines on the map side, so a key repeated across a third of the log
    reaches the reducer once per task. Rows with a key of their own skip it.
    (``dropDuplicates`` measured faster but, composed with ``exceptAll``,
    failed to plan on Spark 4.1.)
    """
    cols = df.columns
    alone, repeated = split_repeated(df, key)
    agg = repeated.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("r"))
    return alone.union(agg.select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def distinct_rows(df: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``df`` that ``known`` does not have; only rows whose ``key`` repeats, in either, are compared."""
    if known is None:
        alone, repeated = split_repeated(df, key)
        return alone.union(repeated.distinct())
    marks = repeated_marks(df.select(key).union(known.select(key)))
    alone, repeated = split_marked(df, key, marks)
    return alone.union(repeated.subtract(split_marked(known.select(df.columns), key, marks)[1]))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` values: repeatable, unlike a bare LIMIT."""
    return df.orderBy(F.asc(key)).limit(n)
