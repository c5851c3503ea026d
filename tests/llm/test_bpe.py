import os
import random

import pytest
from tokenizers import Tokenizer

from adtally.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["the", " the", "'s", "'", "!'s", "%'re", "  ", "\n", "\n\n ", "\t", "\u00a0", "\u00a0\u00a0x", "é", " à", "ß", "日本", "🙂", "e\u0301", "<|endoftext|>", "<|endof", "'ll", "zq", "qj", "XV", "12", "\x00", "\x1c", "\u2028", "...", "%%%", " 'd", "don't", "\r\n", "\x85"]


@pytest.fixture(scope="module")
def codec():
    return bpe.FragmentCodec(bpe.read_vocabulary(PATH))


def test_ids_equal_the_tokenizers_on_mixed_texts(codec):
    whole = Tokenizer.from_file(PATH)
    rng = random.Random(7)
    for _ in range(4000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14)))
        ids = whole.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text.encode())
        assert [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)] == ids, repr(text)
        assert codec.decode(packed) == whole.decode(ids, skip_special_tokens=False) == text


def test_cuts_split_words_but_no_token(codec):
    for token in codec.tokens:
        assert len(codec.fragments(token)) == 1 if token else True
    assert len(codec.fragments(b"one two three")) == 3


def test_long_texts_are_encoded_in_blocks(codec, monkeypatch):
    text = b"one two, three. " * 500
    whole = codec.encode(text)
    monkeypatch.setattr(bpe, "BLOCK", 7)
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    assert codec.encode(text) == whole


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b", None), (3, "a b", None), (None, "c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.read_vocabulary(PATH)
    encoded = bpe.encode(docs, vocabulary)
    assert sorted((r.doc_id or 0, r.n_tokens) for r in encoded.collect()) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2)]
    decoded = bpe.decode(encoded, vocabulary).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in decoded) == [(0, "c"), (1, ""), (2, ""), (3, "a b"), (3, "a b")]
    assert bpe.token_digests(docs.limit(0), vocabulary).count() == 0
