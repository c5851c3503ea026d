import hashlib
import random
import re

from adtally.llm import decontamination


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items):
    out = {}
    for key, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(13, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[key] = (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "é", "Kelvin", "日本"]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(say(rng.randint(13, 40)))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "..."), (15, "zz"), (16, "zz yy"), (17, "É zz yy xx"), (3, items[4][1]), (18, items[4][1]), (18, items[4][1])]
    docs = [(0, None), (1, ""), (2, "--"), (3, "zz"), (4, "É ZZ, yy-xx"), (5, "é zz yy xx"), (6, items[0][1] + " " + items[4][1])]
    for i in range(7, 60):
        passage = words(rng.choice(items[:12])[1])
        start = rng.randint(0, 5)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(say(rng.randint(0, 300)) + passage[start : start + rng.randint(10, 20)] + say(rng.randint(0, 9)))))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, words int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination_report(frame, benchmark).collect()}
    assert found == brute_force(docs, items)
    assert decontamination.without_contaminated(frame, benchmark).columns == frame.columns
    assert decontamination.contamination_report(frame, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination_report(frame.limit(0), benchmark).count() == 0


def test_rows_without_a_key_or_with_a_shared_one_are_judged_by_their_text(spark):
    copy, own = "one two three four five six", "nothing of the kind"
    docs = spark.createDataFrame([(None, copy), (None, own), (1, copy), (1, own)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, copy)], "item_id long, text string")
    report = decontamination.contamination_report(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_hit, r.contaminated) for r in report) == [(0, 0, False), (0, 6, True), (1, 0, False), (1, 6, True)]
    assert sorted((r.doc_id or 0, r.text) for r in decontamination.without_contaminated(docs, benchmark).collect()) == [(0, own), (1, own)]


def test_blocks_find_the_same(spark):
    items = [f"a{i} b{i} c{i} d{i}" for i in range(30)]
    windows = spark.createDataFrame([(w.split(),) for w in items], "words array<string>")
    docs = spark.createDataFrame([(i, ("x " + w + " " + w).split()) for i, w in enumerate(items)], "id long, words array<string>")
    for size in (1 << 20, 1500):
        found = decontamination.occurrences(docs, windows, size)
        assert sorted((r.id, r.start, r.length) for r in found.collect()) == [(i, s, 4) for i in range(30) for s in (1, 5)]
