import random

import numpy as np

from adtally.llm import minhash
from tests.llm.test_simhash import groups


def plain_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
    return words


def drifting_texts(seed=4):
    """Made-up texts: chains of edits, so that the ends of a group are no longer alike; many copies of one text,
    each with its own edit; and texts that share half of their words."""
    rng = random.Random(seed)
    out = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(8, 90))]
        for _ in range(8):
            out.append(" ".join(words))
            words = edited(rng, words, max(1, len(words) // 25))
    base = [f"v{rng.randrange(900)}" for _ in range(60)]
    out += [" ".join(edited(rng, base, rng.randint(1, 4))) for _ in range(120)]
    out += [" ".join(base[:30] + [f"u{rng.randrange(900)}" for _ in range(30)]) for _ in range(60)]
    return out


def test_groups_equal_brute_force(spark):
    texts = [None, "", " \t\n", None, "one", "One", "a b", "A  b\n", "a b a b", "b a b", "x " * 70_000, "é É", "É é"] + drifting_texts()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(5)
    found = {r.doc_id: r for r in minhash.document_groups(docs).collect()}
    sets = {i: plain_set(t, 2) for i, t in enumerate(texts)}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    wanted = groups(near, sets)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), wanted[i], wanted[i] == i) for i, s in sets.items()}


def test_unnamed_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(7, text + " end"), (7, text + " end"), (None, text), (9, "start " + text), (None, "alone here"), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component) for r in minhash.near_duplicates(docs, 2).collect()), key=str)
    assert found == sorted([(7, 7), (7, 7), (None, 7), (9, 7), (None, None), (None, None), (3, 3)], key=str)
    assert minhash.document_groups(docs.limit(0)).count() == 0


def test_both_values_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    factors = minhash.multipliers(2000)
    for shared in (300, 600, 900):
        a, b = (minhash.signature(s, factors) for s in (x[: (1000 + shared) // 2], x[(1000 - shared) // 2 :]))
        agree = np.mean([(p == q).mean() for p, q in zip(a, b)])
        assert abs(agree - shared / 1000) < 0.04
