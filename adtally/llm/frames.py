"""What the text operators share: reading Arrow text as bytes, bounded portions,
bounded samples of labelled rows, and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators.keyed import key_marks, split_marked, unused
from adtally.session import run_dir

PORTION_BYTES = 8 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def kept(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage, so later steps neither repeat the work nor lose it
    with an executor.
    """
    spark = frame.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all rows one after another, and the n + 1 row offsets. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return b"", np.zeros(len(column) + 1, np.int64)
    return column.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes(), offsets - offsets[0]


def rows_of(column: pa.Array) -> list[bytes]:
    """Each row's UTF-8 bytes; NULL is empty."""
    data, offsets = text_bytes(column)
    ends = offsets.tolist()
    return [data[i:j] for i, j in zip(ends, ends[1:])]


def portions(batches: Iterable[pa.RecordBatch], text: int, limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` text bytes (one row at least), so that
    very long texts do not meet in memory. ``text`` is the index of the text column."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
            # Arrow keeps what it no longer uses, and the task's process lives on for later tasks
            pa.default_memory_pool().release_unused()


def crc32_of(key: str) -> Column:
    """CRC-32 of a column's text form, by which rows are held out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary"))


def row_mark(key: str, text: str = "text") -> Column:
    """Tells rows apart by key and text, so that results which follow from the text find back to rows
    whose key is NULL or shared. Rows alike in both have the same mark."""
    return F.md5(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit("\0"), F.coalesce(F.col(text), F.lit(""))).cast("binary"))


def marked_apart(docs: DataFrame, row: str, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: rows that ``found`` surely does not name in its column ``row``, and all others.

    However many rows are found, what is sent to every task does not grow, and the texts of the first part are not shuffled.
    """
    return split_marked(docs, row, key_marks(found.select(F.xxhash64(row).alias("hash"))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, picked by a hash of the key.

    The sample has a fixed largest size, so it is broadcast and the documents
    are not shuffled. Rows without key or label are left out.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).alias("label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(rows)
    )
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key").select("text", "label")
