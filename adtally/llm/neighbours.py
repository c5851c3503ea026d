"""Approximate nearest neighbours by largest inner product, from a forest of
random-projection trees.

Each tree halves the vectors again and again by a random hyperplane. A query walks
all trees through one priority queue, always down the branch whose hyperplane it
is least far beyond, until the leaves it has reached hold enough rows; these
candidates are then ranked by the exact inner product. How many are enough is
measured against brute force on a sample: few for vectors in clusters, a large part
of the table for vectors without structure. The hyperplanes are fitted
on a bounded sample, but every vector is put in a leaf of each tree.

Equal vectors are one row in the forest, so a vector with very many copies does
not crowd a leaf. An extra coordinate evens out lengths, which turns the largest
inner product into the smallest angle.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import kept

#: Vectors that the hyperplanes are fitted on, at most.
SAMPLE = 20_000
TREES = 6
#: Each tree has 2 ** DEPTH leaves. More suit large tables whose vectors lie in clusters.
DEPTH = 6
#: Rows of a leaf that are ranked together, and queries that are ranked against them together, at most about.
BLOCK = 20_000
#: Share of the true neighbours that a search is to find, and sampled queries that tell how far it has to go for that.
RECALL = 0.95
TRIALS = 200
SEED = 11


class Forest(NamedTuple):
    normals: np.ndarray  # tree, node, coordinate; node n has the children 2n + 1 and 2n + 2
    cuts: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", vectors, self.normals[tree, node]) > self.cuts[tree, node]
            node = 2 * node + 1 + side
        return node - (2**self.depth - 1)

    def search(self, query: np.ndarray, rows: np.ndarray, enough: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs nearest to ``query`` that hold ``enough`` rows; ``rows`` counts each leaf's."""
        beyond = (self.normals @ query - self.cuts).tolist()
        queue, found, seen, inner = [(0.0, tree, 0) for tree in range(len(beyond))], [], 0, 2**self.depth - 1
        while queue and seen < enough:
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                side = beyond[tree][node]
                heapq.heappush(queue, (max(distance, abs(side)), tree, 2 * node + 1 + (side <= 0)))
                node = 2 * node + 1 + (side > 0)
            found.append((tree, node - inner))
            seen += rows[tree, node - inner]
        return found


def plant(sample: np.ndarray, trees: int, depth: int) -> Forest:
    """Hyperplanes midway through the sample, each across the line between two of its vectors."""
    rng, nodes, width = np.random.default_rng(SEED), 2**depth - 1, sample.shape[1]
    normals, cuts = np.zeros((trees, nodes, width)), np.zeros((trees, nodes))
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = members.pop(node)
            normal = np.subtract(*sample[rng.choice(own, 2, replace=False)]) if len(own) > 1 else rng.normal(size=width)
            normal = normal / (np.linalg.norm(normal) or 1)
            side = sample[own] @ normal
            normals[tree, node], cuts[tree, node] = normal, np.median(side) if len(own) else 0
            members[2 * node + 1], members[2 * node + 2] = own[side <= cuts[tree, node]], own[side > cuts[tree, node]]
    return Forest(normals, cuts, depth)


def rows_to_search(forest: Forest, sample: np.ndarray, k: int) -> float:
    """Rows that a search must reach for ``RECALL``, as a share of all rows, each tree's rows counted.

    Brute force finds the true neighbours of some sampled vectors within the sample;
    each is reached with the first of its leaves that the search comes to. The last
    coordinate of ``sample`` evens out lengths; as in every search, queries have 0 there.
    """
    if len(sample) < 2:
        return 1.0
    leaves = [forest.leaves(sample, tree) for tree in range(len(forest.cuts))]
    rows = np.array([np.bincount(x, minlength=2**forest.depth) for x in leaves])
    needed = []
    for q in range(min(TRIALS, len(sample))):
        query = np.append(sample[q, :-1], 0.0)
        turn = np.zeros(rows.shape)
        seen = 0
        for tree, leaf in forest.search(query, rows, len(leaves) * len(sample)):
            seen += rows[tree, leaf]
            turn[tree, leaf] = seen
        near = np.argsort(-(sample @ query))[: k + 1]
        near = near[near != q][:k]
        needed.append(np.min([turn[tree, x[near]] for tree, x in enumerate(leaves)], axis=0))
    return float(np.quantile(np.concatenate(needed), RECALL)) / len(sample)


def is_usable(vector: Column) -> Column:
    """Not NULL, not zero, and without NULL or non-finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(broken, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(packed: pd.Series | list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, depth: int = DEPTH, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` nearest other rows.

    ``is_query`` marks the rows to search for. Nearest is the largest inner product
    in double precision; ties go to the smaller key. Unusable vectors (see
    ``is_usable``), rows with a NULL key and vectors not as long as most take no part;
    repeated rows count once. With fewer than ``k`` other rows a query gets them all.
    """
    rows = vectors.where(F.col(key).isNotNull() & is_usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    empty = f"query_id {vectors.schema[key].dataType.simpleString()}, rank int, {key} {vectors.schema[key].dataType.simpleString()}, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], empty)
    width = usual.width
    rows = rows.where(F.size("vector") == width)

    # of equal vectors only the k + 1 smallest keys can be among any query's nearest k
    alike = Window.partitionBy("vector")
    first = rows.select("id", "vector").withColumn("place", F.dense_rank().over(alike.orderBy("id"))).where(F.col("place") <= k + 1).dropDuplicates(["vector", "id"])
    copies = kept(first.withColumn("same", F.min("id").over(alike)), "copies")
    distinct = copies.where(F.col("id") == F.col("same")).select("id", "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, longest = distinct.agg(F.count("*"), F.max(square)).first()

    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    even = lambda m: np.hstack([m, np.sqrt(np.maximum(longest - (m * m).sum(1), 0))[:, None]])
    known = even(np.array([r.vector for r in sample]))
    forest = plant(known, TREES, depth)
    searched = max(math.ceil(rows_to_search(forest, known, k) * n), 2 * TREES * (k + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            packed = pa.array([x.tobytes() for x in m], pa.binary())
            for tree in range(TREES):
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(m), pa.int32()), pa.array(forest.leaves(even(m), tree)), batch.column(0), packed], ["tree", "leaf", "id", "packed"])

    id_type = rows.schema["id"].dataType.simpleString()
    index = kept(distinct.mapInArrow(place, f"tree int, leaf long, id {id_type}, packed binary"), "index")
    counts = np.zeros((TREES, 2**depth), np.int64)
    for r in index.groupBy("tree", "leaf").count().collect():
        counts[r.tree, r.leaf] = r["count"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for i, q in enumerate(m):
                found = forest.search(np.append(q, 0.0), counts, searched)
                trees, leaves = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(trees, pa.int32()), pa.array(leaves, pa.int64()), batch.column(0).take(pa.array([i] * len(found))), pa.array([q.tobytes()] * len(found), pa.binary())], ["tree", "leaf", "query_id", "asked"])

    queries = rows.where("query").select("id", "vector").dropDuplicates(["id"])
    asked = queries.mapInArrow(ask, f"tree int, leaf long, query_id {id_type}, asked binary")
    pieces, shares = math.ceil(int(counts.max()) / BLOCK), max(1, math.ceil(queries.count() / BLOCK))

    def rank(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "same": [], "score": []})]
        if len(found) and len(wanted):
            m, ids = _matrix(found["packed"], width), found["id"].to_numpy()
            for at in range(0, len(wanted), 500):
                some = wanted.iloc[at : at + 500]
                scores = _matrix(some["asked"], width) @ m.T
                top = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1] if len(ids) <= 4 * k else np.argpartition(-scores, k + 1, axis=1)[:, : k + 1]
                out.append(pd.DataFrame({"query_id": np.repeat(some["query_id"].to_numpy(), top.shape[1]), "same": ids[top].ravel(), "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pd.concat(out[1:] or out)

    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    one = lambda column, m: F.pmod(F.xxhash64(column), F.lit(m)).cast("int")
    place_of = ["tree", "leaf", "piece", "share"]
    found = (
        index.withColumn("piece", one("id", pieces)).withColumn("share", every(shares)).groupBy(place_of)
        .cogroup(asked.withColumn("piece", every(pieces)).withColumn("share", one("query_id", shares)).groupBy(place_of))
        .applyInPandas(rank, f"query_id {id_type}, same {id_type}, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "same")
    best = found.groupBy("query_id", "same").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
    by_key = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.join(copies.select("id", "same"), "same").where("id <> query_id")
        .withColumn("rank", F.row_number().over(by_key)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def neighbour_search(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(embeddings, F.col("vec_id") % 20 == 0)
