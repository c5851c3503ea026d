"""Held-out accuracy of the trained operators on small corpora made up for the test, and odd rows."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm import language, quality, toxicity

WORDS = "river stone paper garden window market letter morning evening bridge summer winter teacher doctor music history".split()
#: Rows that any text column may hold.
ODD = [None, "", " \n\n", "...", "x" * 50_000, " ", "🙂", "a\x00b"]


def sentence(rng, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(rng.randint(5, 12))).capitalize() + "."


def frames(spark, rows, label):
    rows = [*rows, *((t, None) for t in ODD)]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(rows)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(None, 1)], f"doc_id long, {label} int")
    return docs, labels, rows


def check(found, rows, docs):
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 for r in found)
    judged = [(r.predicted, rows[r.doc_id][1]) for r in found if r.held_out and rows[r.doc_id][1] is not None]
    assert len(judged) > 20
    return sum(p == y for p, y in judged) / len(judged)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    bad = [lambda s: s.replace(" ", " | "), lambda s: s.replace(" ", "%% "), lambda s: " ".join([s.split()[0]] * 12)]
    rows = [("\n".join(sentence(rng) for _ in range(rng.randint(1, 9))), 1) for _ in range(150)]
    rows += [("\n".join([sentence(rng)] * rng.randint(0, 1) + [rng.choice(bad)(sentence(rng)) for _ in range(rng.randint(2, 9))]), 0) for _ in range(100)]
    docs, labels, rows = frames(spark, rows, "quality")
    assert check(quality.document_quality(docs, labels).collect(), rows, docs) > 0.9
    kept = quality.accepted(docs, quality.train(docs, labels))
    assert kept.columns == docs.columns and 140 <= kept.count() <= 175
    assert {r.score for r in quality.document_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.document_quality(docs.limit(0), labels).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    counts, transition = np.array([3, 1, 5]), rng.normal(size=(2, 2))
    score = rng.normal(size=9)
    good, pairs = quality.marginals(score, counts, transition)
    wanted, both, at = [], np.zeros((2, 2)), 0
    for n in counts:
        total, on, joint = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(sum(score[at + i] * y for i, y in enumerate(labels)) + sum(transition[s] for s in steps))
            total += weight
            on += weight * np.array(labels)
            for s in steps:
                joint[s] += weight
        wanted += list(on / total)
        both += joint / total
        at += n
    assert np.allclose(good, wanted) and np.allclose(pairs, both)


def test_toxicity_of_held_out_documents(spark):
    # "gnarf" with its endings is an insult made up for the test
    rng = random.Random(3)
    rows = [(" ".join(sentence(rng) for _ in range(5)), 0) for _ in range(150)]
    rows += [(" ".join(sentence(rng) for _ in range(3)) + f" gnarf{rng.choice(WORDS)} " + sentence(rng) + f" gnarf{rng.choice(WORDS)}.", 1) for _ in range(100)]
    docs, labels, rows = frames(spark, rows, "toxic")
    assert check(toxicity.document_toxicity(docs, labels).collect(), rows, docs) > 0.95
    assert toxicity.document_toxicity(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("You are an idiot.", 1.5), ("What an idiot.", 1.0), ("You are not an idiot.", 0.45), ("She said he was an idiot", 0.9),
        ("I will kill you", 1.0), ("You I will kill", 1.0), ("Kill the lights.", 0.0),
        ("I will not kill you", 0.3), ("Kill the lights. You know", 0.0), ("Kill the idiot", 1.0), ("Kill, kill you", 2.0), ("idiotic", 0.0), ("You. Idiot", 1.0), ("", 0.0),
        ("Stress can kill you", 0.0), ("We kill your time", 0.0), ("We will kill your family", 1.0), ("I kill your dog and you are next", 1.0), ("Your idiot", 1.5),
    ],
)
def test_clauses_are_weighed_in_context(text, weight):
    model = toxicity.Model([toxicity.Term("idiot", True, 1.0), toxicity.Term("kill", True, 1.0, toxicity.THREAT)])
    assert toxicity.weigh(text, model.matcher()) == pytest.approx(weight)


def test_threats_are_told_from_harmless_sentences(spark):
    # the sentences are made up for the test
    threats = ["I will kill you", "I killed your dog and you are next", "We are going to shoot you tomorrow.", "Someone will stab your brother", "Ich werde dich umbringen", "Je vais te tuer", "Te voy a matar"]
    harmless = ["Stress can hurt your health", "We will shoot your wedding", "Smoking kills you slowly", "The killing of the lights", "I will not hurt you", "Your family photos were shot here"]
    rng = random.Random(4)
    rows = [(" ".join(sentence(rng) for _ in range(5)), 0) for _ in range(300)]
    rows += [(" ".join(sentence(rng) for _ in range(3)) + f" gnarf{rng.choice(WORDS)} " + sentence(rng), 1) for _ in range(100)]
    docs, labels, _ = frames(spark, rows, "toxic")
    model = toxicity.train(docs, labels)
    asked = spark.createDataFrame(list(enumerate(threats + harmless)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(asked, model).collect()}
    assert [scores[i] > 0.5 for i in range(len(scores))] == [True] * len(threats) + [False] * len(harmless)


def test_language_of_held_out_documents(spark):
    rng = random.Random(5)
    own = {"en": WORDS, "de": "strasse schnell nicht zwischen fenster garten brücke lehrer sommer geschichte".split(), "fr": "maison jardin fenêtre été hiver musique médecin marché lettre soirée".split()}
    rows = [(" ".join(sentence(rng, own[x]) for _ in range(4)), x) for x in own for _ in range(60)]
    everything = [*rows, *((t, "en") for t in ODD), ("Nameless house", None)]
    docs = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(everything)], "doc_id long, text string, lang string")
    found = language.document_languages(docs).collect()
    assert len(found) == len(everything)
    assert all(r.lang_pred == rows[r.doc_id][1] for r in found if r.doc_id < len(rows))
    odd = {everything[r.doc_id][0]: r for r in found if r.doc_id >= len(rows)}
    assert [odd[t].lang_pred for t in (None, "", "...", "🙂")] == ["und"] * 4 and odd["a\x00b"].lang_pred in own
    assert {r.lang_pred for r in language.document_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


@pytest.mark.parametrize(("clean", "toxic", "hidden"), [(10_000, 1_300, 0), (10_000, 1_300, 60), (50, 50, 0), (20, 0, 0), (0, 20, 0)])
def test_curve_stays_sound_where_weights_part_the_classes(clean, toxic, hidden):
    rng = np.random.default_rng(1)
    weights = np.concatenate([np.zeros(clean), rng.uniform(0.4, 6, toxic), np.zeros(hidden)])
    base, slope = toxicity._fitted(weights, np.arange(len(weights)) >= clean)
    assert base < -2 and base + slope * 1.0 > 0


def test_a_long_text_is_read_clause_by_clause_in_linear_time():
    model = toxicity.Model([toxicity.Term("idiot", True, 1.0)])
    text = "He said you are an idiot, \nyou idiot\n" * 50_000
    started = time.monotonic()
    assert toxicity.weigh(text, model.matcher()) == pytest.approx(50_000 * (0.6 * 1.5 + 1.5))
    assert time.monotonic() - started < 20
