import hashlib
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adtally.llm import alignment
from adtally.llm.bpe import token_bytes

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain():
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    known = token_bytes(first)

    def groups(text):
        """Whole texts tokenized at once, cut by decoded bytes alone."""
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_parts = [known[x] for x in a]
        b_parts = [alignment.piece_bytes(second.id_to_piece(x), second.is_byte(x)) for x in b]
        if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            return []
        sides = []
        for ids, parts in ((a, a_parts), (b, b_parts)):
            at, ends = 0, []
            for part in parts:
                at += len(part)
                ends.append(at)
            sides.append(list(zip(ids, ends)))
        cuts = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        return [[[x for x, e in side if low < e <= high] for side in sides] for low, high in zip([0, *cuts], cuts)]

    return groups


def odd_texts(n=400, seed=6):
    rng = random.Random(seed)
    parts = ["a", "word", "Ünïcode", "漢字", "龘", "😀", "👩‍👩‍👧", " ", "  ", "   ", "\n", "\n\n", "\t", " ", "  ", "    ", "　", "'s", "'", "1234", "3.14", "...", "!!", "<s>", "<|endoftext|>", "<0x41>", "▁", "\0", "é", "é", "naïve", "x" * 40, "=" * 30, "\r\n", "ﬁ"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_alignment_equals_whole_texts(spark, plain):
    texts = [None, "", " ", "  ", "plain words", "plain words"] + odd_texts() + ["many words " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(4)
    found = {r.doc_id: r for r in alignment.document_alignment(docs, FOLDER).collect()}
    groups = {i: plain(t) for i, t in enumerate(texts)}
    links = {i: Counter((a, b) for x, y in g for a in x for b in y) for i, g in groups.items()}
    count = Counter(pair for held in links.values() for pair in held)
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, g in groups.items():
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[i].total(),
            sum(n for (a, b), n in links[i].items() if count[a, b] == highest[a]), sum(n * count[p] for p, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        ), repr(texts[i])
    assert sum(map(bool, groups.values())) > 200


def test_tokens_inside_a_character_end_after_their_bytes():
    for spans, sizes, ends in (
        ([(0, 1), (1, 4), (1, 4), (1, 4), (4, 6)], [1, 1, 1, 1, 2], [1, 2, 3, 4, 6]),
        ([(0, 2), (2, 2), (2, 2), (2, 5)], [2, 1, 1, 1], [2, 3, 4, 5]),
    ):
        assert alignment.token_ends(*np.array(spans).T, np.array(sizes)).tolist() == ends


def test_unnamed_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    found = alignment.document_alignment(docs, FOLDER).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"]
    assert {r.count_sum for r in found} == {3 * found[0].n_links}
    assert alignment.document_alignment(docs.limit(0), FOLDER).count() == 0


def test_memory_of_a_block_is_small_beside_its_links():
    aligner = alignment.Aligner(Path(FOLDER, "byte_bpe_50k.json").read_text(encoding="utf-8"), Path(FOLDER, "piece_bpe_32k.model").read_bytes())
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["of", "the", "market", "a", "is", "to", "river"], k=2_500)) for _ in range(200)]
    block = pa.record_batch({"id": range(len(texts)), "text": texts})
    tracemalloc.start()
    alignment.aligned_block(aligner, block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * sum(map(len, texts))
