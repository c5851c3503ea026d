import hashlib
import random
import zlib

from adtally.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its run's others with its place among them, level by level."""
    proofs, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            proofs[leaf].append((run[: place % 16], run[place % 16 + 1 :]))
        nodes, at = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], proofs


def plain_manifest(rows):
    """(doc_id, source, lang, n_chars, text) to the columns after doc_id."""
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    lower = lambda t: t if t is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    leaf = lambda r: h(*map(written, r))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    built = [plain_tree([leaf(r) for r in t]) for t in trees]
    root, above = plain_tree([b[0] for b in built])
    out = {}
    for tree, (subroot, proofs), higher in zip(trees, built, above):
        for row, proof in zip(tree, proofs):
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
            found = leaf((*row[:4], lower(row[4]))) if changed else leaf(row)
            for left, right in proof + higher:
                found = h(*left, found, *right)
            siblings = [d for left, right in proof + higher for d in left + right]
            out[row[0]] = (leaf(row), subroot, root, h(*siblings), found, found == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def made_up_rows(n, seed=3):
    rng = random.Random(seed)
    sources = ["hot"] * 20 + [None, "", "é", "z", "Z", "lone"] + [f"s{i}" for i in range(40)]
    texts = [None, "", "a", "Capital", "É only", "two\nlines", "x" * 5000]
    return [(i * 3, rng.choice(sources), rng.choice(["en", None]), rng.choice([None, 5]), rng.choice(texts)) for i in range(n)]


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in merkle.document_manifest(docs).collect()}
    assert found == plain_manifest(rows)


def test_manifest_equals_plain_trees(spark):
    check(spark, made_up_rows(900))
    check(spark, made_up_rows(1))


def test_tall_trees_are_raised_in_several_rounds(spark):
    rows = made_up_rows(700)
    leaves = spark.createDataFrame([(r[0], r[1] or "", h(str(r)), h(str(r))) for r in rows], "id long, tree string, digest string, presented string")
    flat, tall = ({r.id: tuple(r) for r in merkle.verified(leaves, height).collect()} for height in (3, 1))
    assert flat == tall and all(r[-1] for r in flat.values()) and len(flat) == 700


def test_repeated_unnamed_and_no_rows(spark):
    rows = [(5, "s", "en", 1, "T")] * 40 + [(None, "s", "en", 1, "T")] * 3 + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.document_manifest(docs).collect()
    assert len(found) == 44 and len({r.root for r in found}) == 1
    assert all(r.verified == (zlib.crc32(b"5") % 5 != 0 or r.doc_id is None) for r in found)
    assert merkle.document_manifest(docs.limit(0)).count() == 0
