import random

import xxhash
from pyspark.sql import functions as F

from adtally.llm import simhash
from adtally.llm.components import connected_components
from adtally.llm.frames import marked_apart


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)] + ["É", "\u00a0", "THE"]
    texts = [None, "", " \t", "one", "One", "a b", "a  B\n", "x " * 70_000]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [t.replace("w1", "w2") for t in texts[8:30]]
    docs = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, bits string")
    found = {r.doc_id: r for r in simhash.fingerprint_groups(docs).collect()}
    bits = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{b:016x}" for i, b in bits.items()}
    near = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == groups(near, bits)


def flipped_fingerprints(seed=5, centres=40, each=12):
    rng = random.Random(seed)
    out = set()
    for _ in range(centres):
        x = rng.getrandbits(64)
        for _ in range(each):
            out.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    return [(i, simhash._signed(b)) for i, b in enumerate(sorted(out))]


def test_links_connect_what_brute_force_connects_crowded_or_not(spark):
    rows = flipped_fingerprints()
    distinct = spark.createDataFrame(rows, "id long, bits long").cache()
    near = [(a, b) for a, x in rows for b, y in rows if a < b and ((x ^ y) % (1 << 64)).bit_count() <= 2]
    wanted = groups(near, [i for i, _ in rows])
    thirds = [simhash.Part(tuple(range(a, b)), 0) for a, b in ((0, 21), (21, 42), (42, 64))]
    halves = [simhash.Part(tuple(range(32)), 1), simhash.Part(tuple(range(32, 64)), 0)]
    for parts, crowded in ((simhash.plan_parts(distinct, 2), 256), (thirds, 256), (thirds, 2), (halves, 256), (halves, 1)):
        assert sum(p.threshold + 1 for p in parts) == 3
        found = [(r.a, r.b) for r in simhash.links(distinct, parts, 2, crowded).collect()]
        assert groups(found, [i for i, _ in rows]) == wanted


def test_thresholds_are_the_cheapest_that_add_up():
    cost, thresholds = simhash.allocate([[0, 5, 6, 50], [0, 9, 40, 90], [0, 1, 30, 80]], 2)
    assert (cost, thresholds) == (7, [1, -1, 0])


def test_one_of_each_keeps_the_smallest_key_and_all_columns(spark):
    docs = spark.createDataFrame([(4, "a b c d", 1), (2, "A b  c d", 2), (3, "other words stand here", 3)], "doc_id long, text string, component int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_one_of_each_keeps_one_of_repeated_and_unnamed_rows(spark):
    rows = [(1, "a b c d")] * 5 + [(2, "a b c d"), (2, "words that stand alone")] + [(None, "no key has this text")] * 3 + [(None, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, simhash.one_of_each(docs).collect()), key=str) == [(1, "a b c d"), (2, "words that stand alone"), (None, "no key has this text")]


def test_rows_without_a_key_link_their_neighbours(spark, monkeypatch):
    # fingerprints 0, 3 and 15: only the middle one is near both others
    bits = {"a": 0, "b": 3, "c": 15}
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, words, key, text: docs.select(F.col(key).alias("id"), F.create_map(*(F.lit(x) for p in bits.items() for x in p))[F.col(text)].cast("long").alias("bits")))
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "doc_id long, text string")
    assert {r.component for r in simhash.near_duplicates(docs).collect()} == {1}


def test_one_of_each_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (2, "a b c d", "y"), (3, "other words stand here", "z")], "doc_id long, text string, _row string")
    assert sorted(r._row for r in simhash.one_of_each(docs).collect()) == ["x", "z"]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(5, 5), (100, 101), (101, 100), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_texts_that_stay_are_not_shuffled(spark):
    """However many rows are removed, the others do not go through a join with them."""
    docs = spark.range(600).select("id", F.concat_ws(" ", F.lit("text"), F.sha2((F.col("id") % 590).cast("string"), 256), F.sha2((F.col("id") % 590 + 1000).cast("string"), 256)).alias("text"))
    gone = docs.where("id >= 590").select(F.md5(F.col("id").cast("string").cast("binary")).alias("_row"))
    marked = docs.withColumn("_row", F.md5(F.col("id").cast("string").cast("binary")))
    alone, rest = marked_apart(marked, "_row", gone)
    assert rest.count() == 10 and alone.count() == 590
    assert {r.id for r in simhash.one_of_each(docs, key="id").collect()} == set(range(590))
