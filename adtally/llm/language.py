"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent runs of one to three
letters. A document's own ranking is compared with each profile: every run adds
how far out of place it is, or the full ``RANKS`` if the profile lacks it. The
nearest profile gives the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.frames import crc32_of, labelled_sample, portions, rows_of

#: Labelled documents that profiles are counted over, at most.
TRAINING_ROWS = 12_000
#: Runs in a profile, and of a document that are compared.
RANKS = 400
UNKNOWN = "und"
GAP = 1


def letters() -> np.ndarray:
    """By code point: the lower-case letter's code point, or ``GAP``. Each task builds it once."""
    table = np.full(0x110000, GAP, np.int64)
    for code in range(0x30000):
        c = chr(code)
        if c.isalpha():
            table[code] = ord(c.lower()[0])
    return table


def runs(text: bytes, folded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three letters (a word's edges count as one) and how often each occurs."""
    codes = folded[np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([[GAP], codes, [GAP]])
    codes = codes[np.append(True, (codes[1:] != GAP) | (codes[:-1] != GAP))]
    if len(codes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = (pairs[:-1] & 0x1FFFFF) | (codes[:-2] << 21)
    triples = triples << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes != GAP], pairs, triples]), return_counts=True)


class Model(NamedTuple):
    languages: list[str]
    known: np.ndarray  # runs in any profile, ascending
    places: np.ndarray  # rank of each run in each language; the last row is for runs in no profile

    def predict(self, text: bytes, folded: np.ndarray) -> tuple[str, float]:
        """The nearest language, and by what share its distance is below the next one's."""
        values, counts = runs(text, folded)
        if not len(values) or not self.languages:
            return UNKNOWN, 0.0
        top = np.lexsort((values, -counts))[:RANKS]
        at = np.minimum(np.searchsorted(self.known, values[top]), len(self.known) - 1)
        at = np.where(self.known[at] == values[top], at, len(self.known))
        places = self.places[at]
        distance = np.where(places == RANKS, RANKS, np.abs(places - np.arange(len(top))[:, None])).sum(0)
        order = np.argsort(distance, kind="stable")
        best, following = distance[order[0]], distance[order[1]] if len(order) > 1 else RANKS * len(top)
        return self.languages[order[0]], float(1 - best / following) if following else 0.0


def train(sample: DataFrame) -> Model:
    """Profiles from ``text`` and ``label`` (the language): runs are counted on the executors,
    summed per language, and only the top ``RANKS`` of each come back."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded = letters()
        for batch in portions(batches, 0):
            together: dict[str, list[bytes]] = {}
            for text, label in zip(rows_of(batch.column(0)), batch.column(1).to_pylist()):
                together.setdefault(label, []).append(text)
            for label, texts in together.items():
                values, counts = runs(b"\n".join(texts), folded)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["language", "run", "n"])

    counted = sample.mapInArrow(work, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "run"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= RANKS).collect()
    languages, known = sorted({r.language for r in top}), np.array(sorted({r.run for r in top}), np.int64)
    places = np.full((len(known) + 1, len(languages)), RANKS)
    for r in top:
        places[np.searchsorted(known, r.run), languages.index(r.language)] = r["rank"] - 1
    return Model(languages, known, places)


def identify(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row; ``und`` and 0 for texts without a
    letter, NULL included. Repeated rows each give a row; other columns are not read."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folded = letters()
        for batch in portions(batches, 1):
            found = [model.predict(t, folded) for t in rows_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], [key, "lang_pred", "score"])

    outputs = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select(key, text).mapInArrow(work, T.StructType([T.StructField(key, docs.schema[key].dataType), *outputs]))


#: One document in this many is held out of training: those with remainder ``HELD_OUT``.
FOLDS, HELD_OUT = 4, 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of each document by profiles that have not seen the held-out quarter."""
    learned = docs.where(crc32_of("doc_id") % FOLDS != HELD_OUT).select("doc_id", "lang")
    model = train(labelled_sample(docs, learned, "lang", TRAINING_ROWS))
    return identify(docs, model).select("doc_id", (F.coalesce(crc32_of("doc_id"), F.lit(0)) % FOLDS == HELD_OUT).alias("held_out"), "lang_pred", "score")
