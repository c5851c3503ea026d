"""A Merkle manifest of a dataset by time-forward processing.

Every row's digest is a leaf. Nodes are labelled by tree, level and place, so that
each comes after its children; a node's digest is a message to its parent, and a
priority queue ordered by label hands every node all its messages at once. Runs of
``SPAN`` leaves have their own queue in memory. Between runs Spark's sort is the
queue: it orders messages by label on disk, so that a tree of any size, a single
source with a third of all rows too, is raised and proved in bounded memory. A second sweep in
reversed order takes every node's proof from its parent: the siblings met on the way
to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import kept
from adtally.llm.text import ascii_lower

#: Children of a node.
FAN = 16
#: Levels raised in one task, and the leaves below so many.
HEIGHT = 3

Path = list[str]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def height_of(nodes: int, fan: int = FAN) -> int:
    """Levels above ``nodes`` nodes until one is left; a lone node has none."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // fan), height + 1
    return height


def raised(leaves: list[str], height: int, fan: int = FAN) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest ``height`` levels above ``leaves``, and the children of every node on the way by label."""
    queue = [((1, i // fan), i, leaf) for i, leaf in enumerate(leaves)]
    children: dict[tuple[int, int], list[str]] = {}
    top = leaves[0]
    while height and queue:
        (level, at), _, first = heappop(queue)
        run = [first]
        while queue and queue[0][0] == (level, at):
            run.append(heappop(queue)[2])
        children[level, at] = run
        top = digest(*run)
        if level < height:
            heappush(queue, ((level + 1, at // fan), at, top))
    return top, children


def proofs(leaves: int, children: dict[tuple[int, int], list[str]], above: Path, fan: int = FAN) -> list[Path]:
    """For each leaf the digests to its left and to its right, joined, level by level up to the root."""
    at_node = {max(children, default=(0, 0)): above}
    for level, at in sorted(children, reverse=True):
        path, run = at_node.pop((level, at)), children[level, at]
        for i in range(len(run)):
            at_node[level - 1, at * fan + i] = ["".join(run[:i]), "".join(run[i + 1 :]), *path]
    return [at_node[0, i] for i in range(leaves)]


def folded(leaf: str, path: Path) -> str:
    """The root that ``leaf`` and its proof lead to."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left, leaf, right)
    return leaf


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place (0 up) in their ``tree`` by ``order``, and ``nodes``, the tree's size.

    Rows are sorted by range, so no tree has to fit in one task; equal rows are spread too.
    """
    by = ["tree", *order, "_tie"]
    ranged = kept(rows.withColumn("_tie", F.monotonically_increasing_id()), "unordered").repartitionByRange(*by).sortWithinPartitions(*by)
    placed = kept(ranged.withColumn("_tie", F.monotonically_increasing_id()), "ordered").withColumn("_task", F.shiftright("_tie", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("tree", "_task").agg(F.count("*").alias("n"), F.min("_tie").alias("_first"))
    starts = starts.select("tree", "_task", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("n").over(tree).alias("nodes"))
    return placed.join(starts, ["tree", "_task"]).withColumn("at", F.col("_tie") + F.col("_shift")).drop("_tie", "_task", "_shift")


NODE = "tree string, at long, nodes long, digest string"
PROOF = "tree string, at long, subroot string, path array<string>"


def by_run(rows: DataFrame, height: int, work: Callable[[Iterable[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``work`` over the rows of each run of ``FAN ** height`` places of a tree, in their order."""
    span = FAN**height
    sent = rows.withColumn("run", F.floor(F.greatest("at", F.lit(0)) / span) if "run" not in rows.columns else F.col("run"))
    label = itemgetter("tree", "run")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = (row for batch in batches for part in range(0, len(batch), 2048) for row in batch.slice(part, 2048).to_pylist())
        out: list[dict] = []
        for _, run in groupby(received, key=label):
            out += work(run)
            if len(out) >= 2048:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return sent.repartition("tree", "run").sortWithinPartitions("tree", "run", "at").mapInArrow(task, schema)


def climb(nodes: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """``nodes`` and the levels above them, ``height`` at a time, up to one node in each tree."""
    span = FAN**height

    def work(run: Iterable[dict]) -> Iterator[dict]:
        run = list(run)
        first = run[0]
        top, _ = raised([r["digest"] for r in run], height if first["nodes"] > span else height_of(first["nodes"]))
        yield {"tree": first["tree"], "at": first["at"] // span, "nodes": -(-first["nodes"] // span), "digest": top}

    levels = [nodes.select("tree", "at", "nodes", "digest")]
    while True:
        levels.append(kept(by_run(levels[-1], height, work, NODE), "level"))
        if not levels[-1].where("nodes > 1").limit(1).count():
            return levels


def delivered(nodes: DataFrame, messages: DataFrame, height: int, answer: Callable[[dict, Path, str], dict], schema: str) -> DataFrame:
    """``answer`` for every node from its row, its proof and its tree's root; ``messages`` has the proofs one step up."""
    span = FAN**height

    def work(run: Iterable[dict]) -> Iterator[dict]:
        run = iter(run)
        message, rows = next(run), list(run)
        count = rows[0]["nodes"]
        _, children = raised([r["digest"] for r in rows], height if count > span else height_of(count))
        for row, path in zip(rows, proofs(len(rows), children, message["path"])):
            yield answer(row, path, message["subroot"])

    # a run's message is sorted before its nodes
    sent = messages.withColumn("run", F.col("at")).withColumn("at", F.lit(-1).cast("long"))
    below = nodes.withColumn("run", F.floor(F.col("at") / span))
    return by_run(sent.unionByName(below, allowMissingColumns=True), height, work, schema)


def descend(levels: list[DataFrame], proofs_of_roots: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proofs of the nodes of ``levels[1]``, from those of the highest level."""
    messages = proofs_of_roots

    def answer(row: dict, path: Path, subroot: str) -> dict:
        return {"tree": row["tree"], "at": row["at"], "subroot": subroot, "path": path}

    for level in reversed(levels[1:-1]):
        messages = delivered(level, messages, height, answer, PROOF)
    return messages


def verified(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Prove every leaf and check what is presented in its place.

    ``leaves`` has ``id``, ``tree`` (no NULL), ``digest`` and ``presented``, the digest of the row as found
    now. Trees are ordered by name; in a tree, leaves are ordered by ``id`` (NULL first), then digest. Returns ``id``,
    ``leaf``, ``subroot`` (the tree's), ``root`` (of all trees), ``proof_sha256`` (digest of the leaf's siblings up to the
    root), ``folded_root`` (to which the presented digest and the siblings lead) and ``verified`` (whether it is the root).
    Repeated rows are leaves of their own. Without leaves there are no rows.
    """
    placed = numbered(leaves, "id", "digest")
    trees = climb(placed, height)
    subroots = numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    forest = climb(subroots, height)
    if not (top := forest[-1].first()):
        return leaves.select("id", F.col("digest").alias("leaf"), *(F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")), F.lit(True).alias("verified")).limit(0)
    root = top["digest"]

    start = forest[-1].select("tree", "at", F.lit("").alias("subroot"), F.array().cast("array<string>").alias("path"))
    above = lambda row, path, _: {"tree": row["name"], "at": 0, "subroot": row["digest"], "path": path}
    messages = descend(trees, delivered(subroots, descend(forest, start, height), height, above, PROOF), height)

    def answer(row: dict, path: Path, subroot: str) -> dict:
        found = folded(row["presented"], path)
        return {"id": row["id"], "leaf": row["digest"], "subroot": subroot, "root": root, "proof_sha256": digest(*path), "folded_root": found, "verified": found == root}

    kind = leaves.schema["id"].dataType.simpleString()
    return delivered(placed, messages, height, answer, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as ``-`` if NULL, else as its length in bytes, a colon and the value."""
    written = (F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns)
    return F.sha2(F.concat(*written).cast("binary"), 256)


def document_manifest(docs: DataFrame) -> DataFrame:
    """Manifest of the documents with a tree for each source, tried on a copy in which every document whose key has a
    CRC-32 divisible by five lost its capital letters."""
    found = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    leaf = found(F.col("text"))
    # no source comes first, then sources by their bytes
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.select(F.col("doc_id").alias("id"), tree.alias("tree"), leaf.alias("digest"), F.when(changed, found(ascii_lower(F.col("text")))).otherwise(leaf).alias("presented"))
    return verified(leaves).withColumnRenamed("id", "doc_id")
