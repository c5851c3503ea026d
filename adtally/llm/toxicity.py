"""Toxicity by a weighted finite-state grammar over clauses.

Words are first read as classes: insult, threat, target ("you"), negation, report
("said"), speaker ("I") and so on. Small transducers each follow one thing through a clause -
whether a negation is still in force, whether speech is reported, who threatens, whether someone
is addressed - and are composed into one automaton whose output is the weight of
each insult or threat where it stands. Insults are learned from labelled documents
as words or word beginnings, so inflected forms match; an Aho-Corasick automaton
finds them, and only clauses with a match are read by the grammar.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.frames import crc32_of, labelled_sample, portions, rows_of

#: Labelled documents that insults are learned from, and learned insults, at most.
TRAINING_ROWS = 12_000
LEXICON = 2000
#: A learned insult occurs in so many toxic documents and this share of them at least (rarer words may stand out only
#: because a toxic text has near copies), and in so many times the share of them as of clean ones.
SUPPORT = 8
COMMON = 0.02
CONTRAST = 12
STEMS = (4, 5, 6, 7, 8)

INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting", "bastard", "bitch", "asshole", "retard")
THREATS = (
    "kill", "kills", "killed", "killing", "murder", "murders", "murdered", "murdering", "hurt", "hurts", "hurting", "stab", "stabs", "stabbed", "stabbing",
    "shoot", "shoots", "shot", "shooting", "strangle", "strangles", "strangled", "strangling", "töten", "töte", "tötet", "tötete", "getötet", "umbringen", "umbringe", "umgebracht",
    "tuer", "tue", "tué", "tuerai", "tuerons", "matar", "mato", "maté", "mataré", "mataremos", "matarte", "mataros",
)
#: A threat weighs more than most insults; a negated one stays harmless.
THREAT_WEIGHT = 1.5
#: Who utters a threat. Spanish says it with the verb.
SPEAKERS = ("i", "i'll", "i'm", "i'd", "we", "we'll", "we're", "someone", "somebody", "ich", "wir", "je", "j'ai", "nous", "on", "yo", "voy", "vamos", "nosotros")
TARGETS = ("you", "u", "he", "she", "they", "them", "him", "her", "du", "dich", "ihr", "euch", "tu", "te", "toi", "vous", "tú", "ti", "vosotros")
#: What is someone's may be insulted, but only people can be threatened.
OWNERS = ("your", "yours")
PEOPLE = ("family", "mother", "father", "parents", "brother", "sister", "wife", "husband", "son", "daughter", "kids", "children", "friends")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "don't", "won't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "jamás")
REPORTS = ("said", "says", "wrote", "writes", "called", "calls", "quoted", "claimed", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, SPEAKER, OWNER, PERSON = KINDS = range(9)
LISTED = ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (SPEAKER, SPEAKERS), (OWNER, OWNERS), (PERSON, PEOPLE))
CLASSES = {w: c for c, words in LISTED for w in words}
CLAUSE_END = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Transducer(NamedTuple):
    """``moves[state][class]`` is the next state and the factor put out.

    In a state of ``waiting``, threats are held back; they count once it is left.
    """

    moves: tuple[tuple[tuple[int, float], ...], ...]
    waiting: frozenset[int] = frozenset()


def transducer(states: int, moves: dict[tuple[int, int], tuple[int, float]], waiting: frozenset[int] = frozenset()) -> Transducer:
    """Classes without a move keep the state and put out 1."""
    return Transducer(tuple(tuple(moves.get((s, c), (s, 1.0)) for c in KINDS) for s in range(states)), waiting)


#: A negation weakens what follows within three words.
NEGATED = transducer(4, {(s, c): (3 if c == NEGATION else max(s - 1, 0), 0.3 if s and c in (INSULT, THREAT) else 1.0) for s in range(4) for c in KINDS})
#: After a verb of speech the words are someone else's.
REPORTED = transducer(2, {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.5)})
#: A threat counts if the speaker utters it or, as in "Kill you!", it opens the clause; "stress can kill you" has another subject.
UTTERED = transducer(3, {(0, c): (2 if c in (SPEAKER, THREAT) else 0 if c == NEGATION else 1, 1.0) for c in KINDS} | {(1, SPEAKER): (2, 1.0), (1, THREAT): (1, 0.0)})
#: An insult weighs more, and a threat weighs anything, only against someone. A threat may name its target after it.
AIMED = transducer(
    4,
    {
        (0, TARGET): (1, 1.0), (0, OWNER): (3, 1.0), (0, THREAT): (2, 1.0), (1, INSULT): (1, 1.5),
        (2, TARGET): (1, 1.0), (2, PERSON): (1, 1.0), (3, TARGET): (1, 1.0), (3, INSULT): (3, 1.5), (3, THREAT): (2, 1.0),
    },
    frozenset({2}),
)


def compose(*parts: Transducer) -> Transducer:
    """One transducer that runs all ``parts`` side by side and multiplies their factors."""
    states = list(product(*(range(len(p.moves)) for p in parts)))
    number = {s: i for i, s in enumerate(states)}

    def move(state: tuple[int, ...], c: int) -> tuple[int, float]:
        steps = [p.moves[s][c] for p, s in zip(parts, state)]
        return number[tuple(s for s, _ in steps)], math.prod(f for _, f in steps)

    waiting = frozenset(number[s] for s in states if any(x in p.waiting for p, x in zip(parts, s)))
    return Transducer(tuple(tuple(move(s, c) for c in KINDS) for s in states), waiting)


GRAMMAR = compose(NEGATED, REPORTED, UTTERED, AIMED)


class Term(NamedTuple):
    text: str
    whole: bool  # else any word that begins so
    weight: float
    kind: int = INSULT


class Model(NamedTuple):
    terms: list[Term]
    base: float = -4.0
    slope: float = 8.0

    def matcher(self):
        import ahocorasick

        found, by_text = ahocorasick.Automaton(), {}
        for t in self.terms:
            by_text.setdefault(t.text, []).append(t)
        for text, terms in by_text.items():
            found.add_word(text, terms)
        found.make_automaton()
        return found


def weigh(text: str, matcher) -> float:
    """Summed weight of the insults and threats in ``text``, each clause read by the grammar."""
    text = text.lower()
    hits: dict[int, Term] = {}
    for end, terms in matcher.iter(text):
        start = end - len(terms[0].text) + 1
        if start and text[start - 1].isalpha():
            continue
        for t in terms:
            if not (t.whole and text[end + 1 : end + 2].isalpha()) and (start not in hits or t.weight > hits[start].weight):
                hits[start] = t
    total, done = 0.0, -1
    for start in sorted(hits):
        if start < done:
            continue
        before = max(text.rfind(mark, max(done, 0), start) for mark in ".!?;\n") + 1
        after = CLAUSE_END.search(text, start)
        done = after.start() if after else len(text)
        state, held = 0, 0.0
        for word in WORD.finditer(text, before, done):
            term = hits.get(word.start())
            state, factor = GRAMMAR.moves[state][term.kind if term else CLASSES.get(word.group(), OTHER)]
            weight = factor * term.weight if term else 0
            if state not in GRAMMAR.waiting:
                total, held = total + held + weight, 0.0
            elif term and term.kind == THREAT:
                held += weight
            else:
                total += weight
    return total


def stems(text: str) -> set[tuple[str, bool]]:
    """The distinct words of a text and their beginnings."""
    words = {w.group() for w in WORD.finditer(text.lower())}
    return {(w, True) for w in words if len(w) > 2} | {(w[:n], False) for w in words for n in STEMS if len(w) > n}


def learn_terms(sample: DataFrame) -> list[Term]:
    """Words and beginnings that mark toxic documents, counted over the sample on the executors. Equal texts count once."""
    sample = sample.dropDuplicates(["text", "label"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            counts = Counter((s, label) for t, label in zip(rows_of(batch.column(0)), batch.column(1).to_pylist()) for s in stems(t.decode("utf-8", "replace")))
            rows = [(text, whole, n * (label == 1), n * (label != 1)) for ((text, whole), label), n in counts.items()]
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.bool_()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())], ["stem", "whole", "toxic", "clean"])

    totals = {r.label == 1: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = totals.get(False, 0) / max(totals.get(True, 0), 1)
    counted = sample.mapInArrow(work, "stem string, whole boolean, toxic long, clean long").groupBy("stem", "whole").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    contrast = F.col("toxic") * ratio / (F.col("clean") + 0.5)
    marked = counted.withColumn("contrast", contrast).where((F.col("toxic") >= max(SUPPORT, COMMON * totals.get(True, 0))) & (F.col("contrast") >= CONTRAST)).orderBy(F.desc("toxic"), "stem", "whole").limit(LEXICON).collect()
    return _distinct([(r.stem, r.whole, r.toxic, math.log(r.contrast)) for r in marked])


def _distinct(marked: list[tuple[str, bool, int, float]]) -> list[Term]:
    """The most telling of terms that begin alike. A term as rare in clean documents as an insult gets weighs about 1."""
    kept: list[Term] = []
    for text, whole, _, contrast in sorted(marked, key=lambda x: (-x[2] * x[3], not x[1], -len(x[0]), x[0])):
        if not any(text.startswith(k.text) or k.text.startswith(text) for k in kept):
            kept.append(Term(text, whole, contrast / 6))
    return kept


def _fitted(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Base and slope of a logistic curve from summed weight to toxicity, drawn towards the defaults.

    Newton's method, each step halved until it improves the fit: whole steps run away
    where the weights part toxic from clean documents almost perfectly.
    """
    x, usual, pull = np.stack([np.ones(len(weights)), np.minimum(weights, 3)], axis=1), np.array([-4.0, 8.0]), 0.5

    def loss(b: np.ndarray) -> float:
        z = x @ b
        return float((np.logaddexp(0, z) - toxic * z).sum() + pull / 2 * ((b - usual) ** 2).sum())

    b = usual.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope, bend = x.T @ (toxic - p) - pull * (b - usual), (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(b + step) > loss(b) and np.abs(step).max() > 1e-9:
            step = step / 2
        b = b + step
    return float(b[0]), float(b[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS, key: str = "doc_id", text: str = "text") -> Model:
    """The built-in insults and threats with those learned from at most ``rows`` labelled documents (1: toxic)."""
    sample = labelled_sample(docs, labels, label, rows, key, text)
    known = [Term(w, True, 1.0) for w in INSULTS] + [Term(w, True, THREAT_WEIGHT, THREAT) for w in THREATS]
    listed = {t.text for t in known}
    model = Model(known + [t for t in learn_terms(sample) if t.text not in listed])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in portions(batches, 0):
            weights = [weigh(t.decode("utf-8", "replace"), matcher) for t in rows_of(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column(1)], ["weight", "label"])

    found = sample.mapInArrow(work, "weight double, label int").collect()
    return Model(model.terms, *_fitted(np.array([r.weight for r in found]), np.array([r.label == 1 for r in found]))) if found else model


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is more toxic) of every row. NULL and empty texts score
    as texts without insults. Repeated rows each give a row; other columns are not read."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in portions(batches, 1):
            weights = np.array([weigh(t.decode("utf-8", "replace"), matcher) for t in rows_of(batch.column(1))])
            scores = 1 / (1 + np.exp(-np.minimum(model.base + model.slope * weights, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.DoubleType())])
    return docs.select(key, text).mapInArrow(work, schema)


#: One labelled document in this many is held out of training.
FOLDS = 5


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of each document by a model that has not seen the held-out fifth of the labels."""
    model = train(docs, labels.where(crc32_of("doc_id") % FOLDS != 0))
    return score(docs, model).select(
        "doc_id", (F.coalesce(crc32_of("doc_id"), F.lit(0)) % FOLDS == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
