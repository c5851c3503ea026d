"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own make-up (symbols, capitals,
repeated words, ...), that of the lines beside it, and the labels beside it. A
document's quality is the mean probability of "good" over its lines, weighted by
their length. Training takes each line of a labelled document to have the
document's label; the transitions learn how seldom lines of both kinds meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.frames import crc32_of, labelled_sample, portions, rows_of
from adtally.session import send_small_batches

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 4000
#: Training cuts documents into runs of so many lines, and takes so many runs at most.
RUN = 64
TRAINING_RUNS = 20_000
ROUNDS = 300
PENALTY = 1e-5
#: Documents that score less are rejected.
ACCEPTED = 0.3

#: Bytes of text whose lines are read at once; the arrays for them take some 40 times as much.
READ_BYTES = 1 << 20

OWN = ("symbols", "capitals", "digits", "marks", "repeats", "word length", "length")
BESIDE = (0, 1, 4)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(characters)] = 1
    return table


CAPITALS = _members(bytes(range(65, 91)))
LETTERS = CAPITALS + _members(bytes(range(97, 123)) + bytes(range(128, 256)))
DIGITS = _members(b"0123456789")
MARKS = _members(b".,;:?'\"()-")
BLANKS = _members(b" \t\r\v\f\n")
SYMBOLS = 1 - LETTERS - DIGITS - MARKS - BLANKS


class Lines(NamedTuple):
    features: np.ndarray  # one row per line
    length: np.ndarray  # bytes of each line
    counts: np.ndarray  # lines of each document


def read_lines(texts: list[bytes]) -> Lines:
    """Features of every line; an empty text is one empty line."""
    b = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(b == 10)
    starts = np.append(0, ends[:-1] + 1)
    length = ends - starts
    counts = np.array([t.count(b"\n") + 1 for t in texts])

    def share(table: np.ndarray, of: np.ndarray | int = 1) -> np.ndarray:
        total = np.append(0, np.cumsum(table[b]))
        return (total[ends] - total[starts]) / np.maximum(of, 1)

    words, repeats = _repeated_words(b, starts)
    own = np.stack([
        np.tanh(15 * share(SYMBOLS, length)), share(CAPITALS, share(LETTERS)), share(DIGITS, length), share(MARKS, length),
        np.tanh(5 * repeats / np.maximum(words, 1)), np.minimum(length / np.maximum(words, 1), 40) / 10, np.log1p(length) / 5,
    ], axis=1)
    first = np.zeros(len(ends), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own[:, BESIDE], 1, axis=0), np.roll(own[:, BESIDE], -1, axis=0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return Lines(np.hstack([np.ones((len(ends), 1)), own, before, after]), length, counts)


def _repeated_words(b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line: its words, and how many of them repeat the word before them in that line."""
    blank = np.append(True, BLANKS[b] == 1)
    begin, end = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    power = np.cumprod(np.full(len(b), MULTIPLIER))
    total = np.append(np.uint64(0), np.cumsum(b * power))
    value = (total[end] - total[begin]) * np.cumprod(np.full(len(b) + 1, INVERSE))[begin]
    line = np.searchsorted(starts, begin, "right") - 1
    same = (value[1:] == value[:-1]) & (line[1:] == line[:-1])
    return np.bincount(line, minlength=len(starts)), np.bincount(line[1:][same], minlength=len(starts))


def marginals(score: np.ndarray, counts: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once, line by line.

    ``score`` is each line's log-odds of "good" by itself, ``transition`` the log
    weights of (label, next label). Returns each line's probability of "good" and
    the expected number of each label pair.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    good = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    node = np.stack([1 - good, good], axis=1)
    weights = np.exp(transition)
    forward, backward = node.copy(), np.ones_like(node)
    longer = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")  # documents with a line after line t
    for t in range(1, len(longer)):
        at = first[: longer[t]] + t
        step = node[at] * (forward[at - 1] @ weights)
        forward[at] = step / step.sum(1, keepdims=True)
    for t in range(len(longer) - 1, 0, -1):
        at = first[: longer[t]] + t
        step = (node[at] * backward[at]) @ weights.T
        backward[at - 1] = step / step.sum(1, keepdims=True)
    both = forward * backward
    starting = np.zeros(len(node), bool)
    starting[first] = True
    later = np.flatnonzero(~starting)
    pairs = forward[later - 1][:, :, None] * weights * (node[later] * backward[later])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


class Model(NamedTuple):
    weights: np.ndarray
    transition: np.ndarray
    usual: float  # share of good documents, the score of a text without characters

    def score(self, texts: list[bytes]) -> np.ndarray:
        lines = read_lines(texts)
        good, _ = marginals(lines.features @ self.weights, lines.counts, self.transition)
        first = np.cumsum(lines.counts) - lines.counts
        total = np.add.reduceat(lines.length, first)
        return np.where(total > 0, np.add.reduceat(good * lines.length, first) / np.maximum(total, 1), self.usual)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions of greatest likelihood, by gradient steps of adapted size (Adam)."""
    truth = np.repeat(labels, counts)
    seen = np.diag([float(((counts - 1) * (labels == k)).sum()) for k in (0, 1)])
    size = features.shape[1]
    x, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for k in range(1, ROUNDS + 1):
        good, pairs = marginals(features @ x[:size], counts, x[size:].reshape(2, 2))
        slope = np.append(features.T @ (truth - good), (seen - pairs).ravel()) / len(truth) - PENALTY * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return x[:size], x[size:].reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> Model:
    """Fit on at most ``rows`` labelled documents (1: good), and ``TRAINING_RUNS`` runs of their lines, which
    are read on the executors.

    Without labels the model knows nothing and scores every text 0.5.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0, READ_BYTES):
            lines = read_lines(rows_of(batch.column(0)))
            texts = np.split(lines.features.astype("<f4"), np.cumsum(lines.counts)[:-1])
            runs = [(x[at : at + RUN].tobytes(), good, at == 0) for x, good in zip(texts, batch.column(1).to_pylist()) for at in range(0, len(x), RUN)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs), (pa.binary(), pa.int32(), pa.bool_()))], ["lines", "label", "first"])

    runs = labelled_sample(docs, labels, label, rows, key, text).mapInArrow(work, "lines binary, label int, first boolean")
    found = runs.orderBy(F.xxhash64("lines"), "label", "first").limit(TRAINING_RUNS).collect()
    width = 1 + len(OWN) + 2 * len(BESIDE)
    if not found:
        return Model(np.zeros(width), np.zeros((2, 2)), 0.5)
    features = [np.frombuffer(r.lines, "<f4").reshape(-1, width) for r in found]
    truth = np.array([r.label for r in found])
    return Model(*fit(np.vstack(features).astype(float), np.array([len(f) for f in features]), truth), float(truth[[r.first for r in found]].mean()))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row.

    NULL and empty texts get the share of good documents in training. Repeated rows
    each give a row; other columns are not read.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, READ_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows_of(batch.column(1))), pa.float64())], [key, "score"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.DoubleType())])
    send_small_batches(docs.sparkSession)
    return docs.select(key, text).mapInArrow(work, schema)


def accepted(docs: DataFrame, model: Model, text: str = "text", least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns, filtered where they are read."""
    at = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at, READ_BYTES):
            yield batch.filter(pa.array(model.score(rows_of(batch.column(at))) >= least))

    send_small_batches(docs.sparkSession)
    return docs.mapInArrow(work, docs.schema)


#: One labelled document in this many is held out of training.
FOLDS = 5


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of each document by a model that has not seen the held-out fifth of the labels."""
    model = train(docs, labels.where(crc32_of("doc_id") % FOLDS != 0))
    return score(docs, model).select(
        "doc_id", (F.coalesce(crc32_of("doc_id"), F.lit(0)) % FOLDS == 0).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
