"""Byte-level BPE by forced-boundary splitting.

A merge can only join bytes that stand side by side inside some token. Where a
text has a byte pair that no token of the vocabulary holds, no merge can cross,
so the text can be cut there, the fragments encoded on their own, and their ids
put one after another. Nearly every word start is such a cut, so most fragments
recur and their ids are remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.frames import portions, rows_of
from adtally.session import send_small_batches

SPACES = b" \t\n\v\f\r"
#: Fragments remembered by one task; when full, remembering starts afresh.
REMEMBERED = 300_000
#: Longest fragment worth remembering, in bytes.
SHORT = 48
#: Fragments looked up at once, so that a very long text needs little memory.
BLOCK = 50_000


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each token, by id."""
    table, out = byte_of_character(), [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, number in tokenizer.get_vocab(with_added_tokens=True).items():
        known = all(c in table for c in token)
        out[number] = bytes(table[c] for c in token) if known else token.encode()
    return out


def certain_cuts(tokens: Iterable[bytes]) -> np.ndarray:
    """For each byte pair ``256 * a + b``, whether a text may be cut between ``a`` and ``b``.

    Besides standing in no token, a cut must leave the splitting into words as
    it is: none before an apostrophe (it may start a contraction), none inside a
    character, and none between white space and what follows it.
    """
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        b = np.frombuffer(token, np.uint8)
        inside[b[:-1], b[1:]] = True
    left, right = np.indices((256, 256))
    visible = (left > 0x20) & (left < 0x7F) & (right != ord("'")) & ((right & 0xC0) != 0x80)
    word_end = np.isin(right, list(SPACES)) & ~np.isin(left, list(SPACES))
    return (~inside & (visible | word_end)).ravel()


class FragmentCodec:
    """Encodes and decodes whole texts. Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokens = token_bytes(tokenizer)
        self.cuts = certain_cuts(self.tokens)
        self.ids = _FragmentIds(tokenizer)

    def fragments(self, text: bytes) -> np.ndarray:
        """End of each fragment of ``text``."""
        b = np.frombuffer(text, np.uint8)
        pairs = b[:-1].astype(np.uint16) << 8 | b[1:]
        return np.append(np.flatnonzero(self.cuts[pairs]) + 1, len(b))

    def encode(self, text: bytes) -> bytes:
        if not text:
            return b""
        ends, start, out = self.fragments(text), 0, []
        for at in range(0, len(ends), BLOCK):
            stops = ends[at : at + BLOCK].tolist()
            out += map(self.ids.__getitem__, [text[i:j] for i, j in zip([start, *stops], stops)])
            start = stops[-1]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, numbers)).decode("utf-8", "replace")


class _FragmentIds(dict):
    """Packed ids by fragment, found with the tokenizer where a fragment is new."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, fragment: bytes) -> bytes:
        found = self.tokenizer.encode(fragment.decode("utf-8", "replace"), add_special_tokens=False).ids
        packed = np.array(found, "<u4").tobytes()
        if len(fragment) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[fragment] = packed
        return packed


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text; it travels with the tasks, so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def _mapped(frame: DataFrame, key: str, column: str, outputs: list[T.StructField], work: Callable) -> DataFrame:
    schema = T.StructType([T.StructField(key, frame.schema[key].dataType), *outputs])
    send_small_batches(frame.sparkSession)
    return frame.select(key, column).mapInArrow(work, schema)


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key``, ``ids`` (packed), ``n_tokens`` and, if ``decoded``, the text decoded from the ids.

    Ids equal the tokenizer's own over the whole text, without added special
    tokens. NULL and empty texts have no ids. Every row gives one row, repeated
    rows and NULL keys too; other columns are not read.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(vocabulary)
        for batch in portions(batches, 1):
            ids = [codec.encode(t) for t in rows_of(batch.column(1))]
            columns = [batch.column(0), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
            if decoded:
                columns.append(pa.array(map(codec.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    outputs = [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())]
    outputs += [T.StructField("decoded", T.StringType())] * decoded
    names = [key, *(f.name for f in outputs)]
    return _mapped(docs, key, text, outputs, work)


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``decoded``, the text of packed ids. NULL ids give an empty text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = FragmentCodec(vocabulary)
        for batch in portions(batches, 1):
            texts = [codec.decode(x or b"") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [key, "decoded"])

    return _mapped(encoded, key, ids, [T.StructField("decoded", T.StringType())], work)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: token count and SHA-256 of its packed ids and of the text decoded from them."""
    return encode(docs, vocabulary, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
