import math

import numpy as np
from pyspark.sql import functions as F

from adtally.llm import neighbours, secret_examples, secret_scan, sharding


def brute_force(rows, queries, k):
    out = {}
    for q in queries:
        own = np.array(rows[q], float)
        near = sorted(((-float(np.dot(own, np.array(v, float))), i) for i, v in rows.items() if i != q))[:k]
        out[q] = [i for _, i in near]
    return out


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = {i: [float(x) for x in rng.normal(size=8).astype(np.float32) * (1 + i % 3)] for i in range(1, 900)}
    rows |= {i: rows[20] for i in range(900, 1000)}  # one vector with a hundred copies
    odd = [(2000, None), (2020, [0.0] * 8), (2040, [1.0] * 7 + [None]), (2060, [1.0] * 7 + [float("nan")]), (2080, [float("inf")] * 8), (2100, [1.0, 2.0]), (None, [1.0] * 8), (20, rows[20])]
    odd += [(900, rows[20])] * 60  # a row that repeats leaves room for the other copies
    frame = spark.createDataFrame([(i, v, 0) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<float>, rank int")
    found: dict = {}
    for r in neighbours.neighbour_search(frame).orderBy("query_id", "rank").collect():
        assert r.vec_id != r.query_id and r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append(r.vec_id)
    wanted = brute_force(rows, [i for i in rows if i % 20 == 0], 20)
    assert set(found) == set(wanted) and all(len(v) == 20 for v in found.values())
    assert sum(len(set(found[q]) & set(w)) for q, w in wanted.items()) >= 0.9 * 20 * len(wanted)
    assert found[20] == list(range(900, 920))


def test_search_goes_far_enough_for_clusters_of_unequal_length():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(100, 32))
    m = centres[rng.integers(100, size=5000)] + 0.5 * rng.normal(size=(5000, 32))
    m *= rng.lognormal(sigma=0.5, size=(5000, 1)) / np.linalg.norm(m, axis=1, keepdims=True)
    square = (m * m).sum(1)
    known = np.hstack([m, np.sqrt(square.max() - square)[:, None]])
    forest = neighbours.plant(known, neighbours.TREES, neighbours.DEPTH)
    leaves = [forest.leaves(known, tree) for tree in range(neighbours.TREES)]
    rows = np.array([np.bincount(x, minlength=2**neighbours.DEPTH) for x in leaves])
    enough, found = neighbours.rows_to_search(forest, known, 20) * len(m), []
    for q in range(1000, 1200):
        near = [i for i in np.argsort(-(m @ m[q])) if i != q][:20]
        reached = set(forest.search(np.append(m[q], 0.0), rows, enough))
        found += [any((tree, x[i]) in reached for tree, x in enumerate(leaves)) for i in near]
    assert np.mean(found) > 0.9


def test_few_vectors_give_all_others(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.neighbour_search(frame).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert neighbours.neighbour_search(frame.limit(1)).count() == 0
    assert neighbours.neighbour_search(frame.limit(0)).count() == 0


def test_shards_are_exact_and_repeatable(spark):
    docs = spark.createDataFrame([(i, "é" if i % 2 else None, i) for i in range(1003)] + [(5, "é", 5)] * 2 + [(None, "", 0)], "doc_id long, text string, shard int")
    rows = sharding.document_shards(docs).collect()
    assert sorted((r.doc_id or 0) for r in rows) == sorted((r.doc_id or 0) for r in docs.collect())
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r["size"], r.text_crc32) == ((10, 0xC6BBF9D3) if r.doc_id and r.doc_id % 2 else (8, 0)) or r.text_crc32 > 0
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {1006 // 24, 1006 // 24 + 1}
    again = sharding.document_shards(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert sharding.document_shards(docs.limit(0)).count() == 0


def test_communication_matrix_follows_the_hypergeometric_law():
    drawn = np.array([sharding.communication_matrix([30, 50, 20], [60, 40], seed) for seed in range(3000)])
    assert (drawn.sum(2) == [30, 50, 20]).all() and (drawn.sum(1) == [60, 40]).all()
    assert abs(drawn[:, 0, 0].mean() - 18) < 0.2
    assert abs(drawn[:, 0, 0].var() - 30 * 0.6 * 0.4 * 70 / 99) < 0.4


def test_draws_follow_the_law_at_any_size():
    good, bad, taken = 7, 9, 6
    law = np.array([math.comb(good, k) * math.comb(bad, taken - k) for k in range(7)]) / math.comb(good + bad, taken)
    rng = np.random.default_rng(1)
    found = np.bincount([sharding.drawn(rng, good, bad, taken) for _ in range(20_000)], minlength=7) / 20_000
    assert np.abs(found - law).max() < 0.015
    # 500,000 rows of a hundred billion
    many = np.array([sharding.drawn(rng, 4 * 10**9, 96 * 10**9, 500_000) for _ in range(4000)])
    assert abs(many.mean() - 20_000) < 10 and abs(many.std() / (500_000 * 0.04 * 0.96) ** 0.5 - 1) < 0.05
    assert (sharding.drawn(rng, 0, 5, 3), sharding.drawn(rng, 5, 0, 3), sharding.drawn(rng, 2, 3, 5), sharding.drawn(rng, 0, 0, 0)) == (0, 3, 2, 0)


def test_equal_rows_are_spread_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "COPIES", 1000)
    rows = spark.range(90_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit(1).alias("size"))
    sizes = [r["count"] for r in sharding.in_blocks(rows, 60, 1).groupBy("_block").count().collect()]
    assert sum(sizes) == 90_000 and len(sizes) == 60 and max(sizes) < 2 * 1500


def test_secrets_are_found_and_masked(spark):
    # credentials made up for the test
    key = "AKIA" + "Q7X2" * 4
    texts = [f'token = "{i:040x}" set'.replace("0" * 20, "a1b2c3d4e5f6a7b8c9d0") for i in range(40)]
    texts += [f"call {4000000000000000 + i} or commit {i:040x} now" for i in range(40)]
    texts += [f"use {key} here, {key}", None, "", "plain words", "password=hunter2hunter2 and password=hunter2hunter2x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, value int")
    report = secret_scan.secret_report(docs)
    said = {i: {r.secret for r in report.where(F.col("doc_id") == i).collect()} for i in (3, 50, 80, 84)}
    assert said == {3: {True}, 50: {False}, 80: {True}, 84: {True}}
    masked = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert masked[80] == "use [secret] here, [secret]" and masked[84] == "password=[secret] and password=[secret]"
    assert all(masked[i] == texts[i] for i in (50, 81, 82, 83))
    assert secret_scan.secret_report(docs.limit(0)).count() == 0


def test_every_candidate_of_a_word_is_found(spark):
    # credentials made up for the test
    text = 'see {"order":"123456789012","password":"hunter2hunter2","note":"nothing-to-see"},https://host?token=a1b2c3d4e5f6a7b8 end'
    found = secret_scan.findings(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("value").collect()
    assert [(r.place, r.value, r.before, r.after) for r in found] == [
        (1, "123456789012", ' see {"order":"', '","password":"'),
        (1, "a1b2c3d4e5f6a7b8", '"},https://host?token=', "end"),
        (1, "hunter2hunter2", '","password":"', '","note":"'),
    ]


def test_whatever_is_assigned_to_a_credential_is_judged(spark):
    # credentials made up for the test
    texts = [f'token = "{i:040x}" set'.replace("0" * 20, "a1b2c3d4e5f6a7b8c9d0") for i in range(40)]
    texts += [f"call {4000000000000000 + i} or commit {i:040x} now" for i in range(40)]
    cases = {
        "password=hunter2, then hunter2": "password=[secret], then [secret]",
        "my password=Summer#2024! ok": "my password=[secret] ok",
        "password=correcthorsebattery": "password=[secret]",
        'a {"password": "correct horse battery"} horse': 'a {"password": "[secret]"} horse',
        "Author: Smith and the secretary: Jones": "Author: Smith and the secretary: Jones",
    }
    docs = spark.createDataFrame(list(enumerate([*texts, *cases])), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert [masked[80 + i] for i in range(len(cases))] == list(cases.values())
    found = secret_scan.findings(docs.where("doc_id in (81, 83)")).orderBy("id").collect()
    assert [(r.place, r.value) for r in found] == [(1, "Summer#2024!"), (2, "correct horse battery")]


def test_rare_secrets_are_learned_from(spark, monkeypatch):
    # credentials made up for the test
    monkeypatch.setattr(secret_scan, "TRAINING_ROWS", 20)
    keys = [f"AKIA{x * 4}" for x in ("Q7X2", "Z3KD", "W9PL", "M4TB", "H8RC", "V5NG")]
    texts = [" ".join(str(4000000000000000 + 100 * i + j) for j in range(100)) for i in range(40)] + [f"use {k} here" for k in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.value for r in secret_scan.scan(docs).where("secret").collect()} == set(keys)
    harmless = secret_scan.findings(docs.where("doc_id < 2")).withColumn("label", F.lit(0))
    assert {r.value for r in secret_scan.scan(docs, harmless).where("secret").collect()} == set(keys)


def test_secrets_are_masked_in_rows_without_a_key(spark):
    # credentials made up for the test
    docs = spark.createDataFrame([(None, "password=hunter2hunter2"), (None, "plain words"), (1, "call 4000000000000000")], "doc_id long, text string")
    assert sorted(r.text for r in secret_scan.redacted(docs).collect()) == ["call 4000000000000000", "password=[secret]", "plain words"]


def test_documents_without_secrets_stay_as_they_are(spark):
    docs = spark.createDataFrame([(81, None), (82, ""), (83, "plain words")], "doc_id long, text string")
    assert {tuple(r) for r in secret_scan.redacted(docs).collect()} == {tuple(r) for r in docs.collect()}


def test_secrets_are_told_from_text_that_looks_like_them(spark):
    # credentials made up for the test
    harmless = [
        "Password: must contain eight characters", "Authentication: required for all users", "The secret: use fresh basil",
        "read https://news.example.org/2024/05/12/some-article-with-a-title today", "fixed in 3f786850e387550fdab836ed7e6dc881de23001b",
    ]
    leaking = {
        "password=123456": "password=[secret]", "password: 20240101": "password: [secret]",
        "postgres://admin:tr0ub4dor@db.host/x": "postgres://admin:[secret]@db.host/x",
    }
    docs = spark.createDataFrame(list(enumerate([*harmless, *leaking])), "doc_id long, text string")
    assert [r.text for r in secret_scan.redacted(docs).orderBy("doc_id").collect()] == [*harmless, *leaking.values()]


def test_precision_and_recall_on_examples_held_out(spark):
    held_out = secret_examples.examples(spark, 3000, seed=7)
    found = secret_scan.scan(held_out, key="row").join(held_out.select(F.col("row").alias("id"), "planted", "label"), "id").where("value = planted")
    n = {(r.label, r.secret): r["count"] for r in found.groupBy("label", "secret").count().collect()}
    hit, missed, false = n[1.0, True], n.get((1.0, False), 0), n.get((0.0, True), 0)
    assert hit / (hit + missed) > 0.97 and hit / (hit + false) > 0.97
    assert n[0.0, False] > 1000
