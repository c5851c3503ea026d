"""Alignment of two tokenizers' tokens over the same texts.

Where tokens of both end together, a text is cut into groups; tokens of one group
correspond. The ends of the byte-level tokens come from the spans that their tokenizer
reports. Spans only cut between characters, so tokens that split a character are refined
by the length of what they decode to. Pieces end after the bytes that they stand for.

Where no token of either vocabulary reaches over a space, both end before it, so
texts are aligned in fragments from such a space to the next. Fragments recur, and each is tokenized
once in a task. Documents are taken in blocks: a block's pairs of tokens are looked up
in the counts over all documents once, not once for each document.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.bpe import token_bytes
from adtally.llm.frames import kept, portions, rows_of
from adtally.session import send_small_batches

#: Fragments remembered by one task; when full, remembering starts afresh.
REMEMBERED = 600_000
#: Bytes of text in a block of documents.
BLOCK_BYTES = 2 << 20
#: Bytes of text whose links are listed at once, which takes many times as much memory.
LISTED_BYTES = 1 << 18
#: How sentencepiece writes a space, and a byte that no piece has.
SPACE = "▁"
BYTE = re.compile(r"<0x([0-9A-F]{2})>")

#: Fragments aligned at once, and how many of them make a text for the tokenizers.
BATCH = 4_000
JOINED = 100


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(BYTE.fullmatch(piece)[1], 16)]) if is_byte else piece.replace(SPACE, " ").encode()


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from the tokens' spans one after another. A span's end holds if the next token starts
    there or later; tokens that end inside a character end after the bytes that they decode to."""
    whole = np.r_[starts[1:] >= ends[:-1], True] & (ends > starts) if len(ends) else np.empty(0, bool)
    return np.where(whole, ends, np.cumsum(sizes))


class Tokens(NamedTuple):
    """One tokenizer's tokens of several fragments, one after another."""

    ids: np.ndarray
    ends: np.ndarray
    right: bool


class Aligner:
    """Aligns whole texts and remembers fragments, numbered in the order in which they were first met.

    The second tokenizer puts a space before a text, so a fragment is kept without the space it starts with.
    """

    def __init__(self, vocabulary: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(vocabulary)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = token_bytes(self.first)
        self.second_bytes = [piece_bytes(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, known))) for known in (self.first_bytes, self.second_bytes))
        self.names = list(map(str, range(max(len(self.first_bytes), len(self.second_bytes)))))
        self.digits = np.array(list(map(len, self.names)))
        joined = {t[i] for t in (*self.first_bytes, *self.second_bytes) for i in range(len(t) - 1) if t[i + 1] == 0x20}
        # spaces at the end of a text stay with the last word
        self.uncertain = joined | {0x20}
        self.cut = re.compile(b"(?<=[^" + re.escape(bytes(sorted(self.uncertain))) + rb"]) (?! *\Z)")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        #: The groups' ids of all fragments, a semicolon behind each group, and where each fragment's begin.
        self.written = bytearray()
        self.written_from = array("q", [0])
        #: Per fragment: tokens of both, groups and links; no groups if one of them changes it.
        self.sizes = array("i")
        self.starts = array("q", [0])
        self.pairs = array("q")

    def first_tokens(self, texts: list[str], data: bytes, bases: np.ndarray) -> Tokens:
        # one by one, as encode_batch starts a thread for every core, each with memory of its own
        found = [self.first.encode(t, add_special_tokens=False) for t in texts]
        counts = list(map(len, found))
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64, sum(counts))
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64, 2 * len(ids)).reshape(-1, 2)
        # from characters of a fragment to bytes of all
        byte = np.frombuffer(data, np.uint8)
        at = np.append(np.flatnonzero((byte & 0xC0) != 0x80), len(byte))
        spans = at[spans + np.repeat(np.searchsorted(at, bases), counts)[:, None]]
        return Tokens(ids, token_ends(spans[:, 0], spans[:, 1], self.first_sizes[ids]), self.same(ids, self.first_bytes, data))

    def second_tokens(self, texts: list[str], data: bytes) -> Tokens:
        found = self.second.encode(texts, out_type=int, num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))
        # where the pieces' bytes are the text's, their lengths say where each ends
        return Tokens(ids, np.cumsum(self.second_sizes[ids]), self.same(ids, self.second_bytes, data))

    @staticmethod
    def same(ids: np.ndarray, known: list[bytes], data: bytes) -> bool:
        return b"".join(map(known.__getitem__, ids.tolist())) == data

    def align(self, fragments: list[bytes]) -> None:
        """Tokenize fragments and remember their groups. Those that end in a certain cut are tokenized as one text."""
        data = b"".join(b" " + f for f in fragments)
        limits = np.cumsum([0, *(len(f) + 1 for f in fragments)])
        # the number of the first fragment of each text
        firsts = [i for i in range(len(fragments)) if i % JOINED == 0 or fragments[i - 1][-1] in self.uncertain]
        texts = [data[i:j].decode() for i, j in pairwise(limits[[*firsts, len(fragments)]].tolist())]
        bases = limits[firsts]
        a, b = self.first_tokens(texts, data, bases), self.second_tokens([t[1:] for t in texts], data)
        together = np.intersect1d(a.ends, b.ends, assume_unique=True) if a.right and b.right else None
        if together is None or not np.isin(limits[1:], together).all():
            # one of them changes a text; find out which
            if len(fragments) == 1:
                self.remember(fragments, *[np.empty(0, np.int64)] * 4, limits, right=False)
            else:
                self.align(fragments[: len(fragments) // 2])
                self.align(fragments[len(fragments) // 2 :])
            return
        self.remember(fragments, a.ids, np.searchsorted(together, a.ends), b.ids, np.searchsorted(together, b.ends), limits, together)

    def remember(self, fragments: list[bytes], a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, limits: np.ndarray, together: np.ndarray = np.empty(0, np.int64), right: bool = True) -> None:
        """Add fragments with their tokens and the group of each, which ends at a place in ``together``."""
        groups = np.r_[0, np.searchsorted(together, limits[1:], "right")] if right else np.zeros(2, np.int64)
        first_b = np.searchsorted(b_group, np.arange(len(together) + 1))
        at, owner = expanded(first_b, a_group)
        a_ends, b_ends, links = np.searchsorted(a_group, groups), np.searchsorted(b_group, groups), np.searchsorted(a_group[owner], groups)

        # ids in the order a, b of each group, each with what follows it
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        side = np.r_[2 * a_group, 2 * b_group + 1][order]
        last = np.r_[side[1:] != side[:-1], True] if len(side) else np.empty(0, bool)
        follows = np.where(last, np.where(side % 2, 2, 1), 0)
        ids = np.r_[a, b][order]
        words = chain.from_iterable(zip(map(self.names.__getitem__, ids.tolist()), map(",|;".__getitem__, follows.tolist())))
        ends = np.r_[0, np.cumsum(self.digits[ids] + 1)][(a_ends + b_ends)[1:]]
        self.written_from.frombytes((ends + len(self.written)).astype(np.int64).tobytes())
        self.written += "".join(words).encode()

        for fragment in fragments:
            self.numbers[fragment] = len(self.numbers)
        self.sizes.frombytes(np.stack([np.diff(a_ends), np.diff(b_ends), np.diff(groups), np.diff(links)], axis=1).astype(np.int32).tobytes())
        self.starts.frombytes((links[1:] + len(self.pairs)).astype(np.int64).tobytes())
        self.pairs.frombytes((a[owner] << 32 | b[at]).astype(np.int64).tobytes())

    def fragments(self, texts: list[bytes]) -> list[np.ndarray]:
        """Numbers of each text's fragments, the new ones tokenized together."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        parts = [self.cut.split(t) if t else [] for t in texts]
        if new := list({p for part in parts for p in part if p not in self.numbers}):
            for i in range(0, len(new), BATCH):
                self.align(new[i : i + BATCH])
        return [np.fromiter(map(self.numbers.__getitem__, part), np.int64, len(part)) for part in parts]


def expanded(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places from ``starts[w]`` to ``starts[w + 1]`` for every ``w`` in ``which``, and the number of each ``w`` in it."""
    lengths = starts[which + 1] - starts[which]
    owner = np.repeat(np.arange(len(which)), lengths)
    first = np.cumsum(lengths) - lengths
    return np.arange(len(owner)) - first[owner] + starts[which][owner], owner


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = [
    T.StructField("block", T.LongType()), *(T.StructField(m, T.LongType()) for m in MEASURES), T.StructField("groups_sha256", T.StringType()),
    T.StructField("which", T.ArrayType(T.IntegerType())), T.StructField("times", T.ArrayType(T.LongType())),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("documents", T.ArrayType(T.LongType())),
]


def lists(ends: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


class Held(NamedTuple):
    """What some documents hold: ``MEASURES`` and digest of each, where its pairs end, and the pairs with how often it has them."""

    measures: np.ndarray
    digests: list[str]
    ends: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def held_pairs(aligner: Aligner, texts: list[bytes]) -> Held:
    parts = aligner.fragments(texts)
    sizes = np.frombuffer(aligner.sizes, np.int32).reshape(-1, 4)
    parts = [p if sizes[p, 2].all() else p[:0] for p in parts]
    measures = np.array([sizes[p].sum(axis=0, dtype=np.int64) for p in parts])
    written, written_from = memoryview(aligner.written), np.frombuffer(aligner.written_from, np.int64)
    spans = (map(slice, written_from[p].tolist(), written_from[p + 1].tolist()) for p in parts)
    digests = [hashlib.sha256(b"".join(map(written.__getitem__, s))[:-1]).hexdigest() if len(p) else "" for p, s in zip(parts, spans)]

    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    at, part = expanded(np.frombuffer(aligner.starts, np.int64), np.concatenate(parts))
    known, which = np.unique(np.frombuffer(aligner.pairs, np.int64)[at], return_inverse=True)
    held, times = np.unique(owner[part] * max(1, len(known)) + which, return_counts=True)
    document, which = np.divmod(held, max(1, len(known)))
    return Held(measures, digests, np.searchsorted(document, np.arange(1, len(parts) + 1)), known[which], times)


def aligned_block(aligner: Aligner, batch: pa.RecordBatch) -> list[pa.Array]:
    """The columns of ``ALIGNED`` after ``block`` for some documents. The first row also has the block's pairs of tokens,
    with the number of documents that hold each; ``which`` says which of them a document has."""
    found = [held_pairs(aligner, rows_of(some.column(1))) for some in portions([batch], 1, LISTED_BYTES)]
    before = np.cumsum([0, *(len(f.pairs) for f in found)])
    ends = np.concatenate([[0], *(f.ends + n for f, n in zip(found, before))])
    known, which = np.unique(np.concatenate([f.pairs for f in found]), return_inverse=True)
    first = np.r_[0, np.full(len(batch), len(known))]
    return [
        *(pa.array(m) for m in np.concatenate([f.measures for f in found]).T), pa.array(chain.from_iterable(f.digests for f in found), pa.string()),
        lists(ends, which, pa.int32()), lists(ends, np.concatenate([f.times for f in found]), pa.int64()),
        lists(first, known, pa.int64()), lists(first, np.bincount(which, minlength=len(known)), pa.int64()),
    ]


def aligned(docs: DataFrame, vocabulary: str, pieces: bytes, key: str, text: str) -> DataFrame:
    """``id`` and the columns of ``ALIGNED`` for every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, pieces)
        first = TaskContext.get().partitionId() << 33
        for i, batch in enumerate(portions(batches, 1, BLOCK_BYTES)):
            columns = aligned_block(aligner, batch)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([first + i] * len(batch), pa.int64()), *columns], schema.names)

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), *ALIGNED])
    send_small_batches(docs.sparkSession)
    return docs.select(key, text).mapInArrow(work, schema)


def weighed(left: pa.Table, right: pa.Table) -> pa.Table:
    """Sums over the links of each document of a block (``left``), given count and rank of the block's pairs."""
    size = int(max(right["at"].to_numpy(), default=-1)) + 1
    count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    count[right["at"].to_numpy()] = right["count"].to_numpy()
    best[right["at"].to_numpy()] = right["best"].to_numpy()
    which, times = (left[c].combine_chunks() for c in ("which", "times"))
    flat, n = which.flatten().to_numpy(), times.flatten().to_numpy()
    ends = np.r_[0, np.cumsum(which.value_lengths().to_numpy())]
    sums = [np.r_[0, np.cumsum(n * x[flat])] for x in (best, count)]
    kept_columns = [left[c] for c in ("id", *MEASURES, "groups_sha256")]
    return pa.table([*kept_columns, *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)], ["id", *MEASURES, "groups_sha256", "n_best", "count_sum"])


def token_alignment(docs: DataFrame, vocabulary: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level vocabulary (``a``) and a sentencepiece model (``b``) correspond in each document.

    Both encode the text with a space before it. Returns ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens of one group), ``n_best`` (links to the ``b`` that most documents link with that ``a``, ties included), ``count_sum`` (the
    number of documents with the same pair, summed over links) and ``groups_sha256`` (digest of the ids, ``a1,a2|b1;a3|b2``).

    NULL and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an empty digest. Repeated rows count as
    documents of their own. Rows with a NULL key are treated alike. Other columns are not read.
    """
    found = kept(aligned(docs, vocabulary, pieces, key, text), "aligned")
    met = found.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "pair"))
    met = met.select("block", "at", F.col("pair.pairs").alias("pair"), F.col("pair.documents").alias("documents"))
    counts = kept(met.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pair", 32)), "counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    answers = met.join(ranked, "pair").select(F.col("block").alias("asked_by"), "at", "count", "best")
    schema = T.StructType([found.schema["id"], *(found.schema[c] for c in (*MEASURES, "groups_sha256")), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    documents = found.select("block", "id", *MEASURES, "groups_sha256", "which", "times")
    return documents.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(weighed, schema).withColumnRenamed("id", key)


def document_alignment(docs: DataFrame, folder: str) -> DataFrame:
    """Alignment of the 50,257-token byte-level vocabulary with the 32,000-piece model in ``folder``."""
    vocabulary = (Path(folder) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    found = token_alignment(docs, vocabulary, (Path(folder) / "piece_bpe_32k.model").read_bytes())
    return found.select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256")
