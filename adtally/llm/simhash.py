"""SimHash near-duplicates by the generalised pigeonhole principle.

Two fingerprints that differ in at most ``r`` bits, cut into parts with
thresholds t1..tk where the sum of (ti + 1) is r + 1, differ in at most ti bits
in some part i. Bits that vary together go into one part, which keeps the other
parts' values spread out; dynamic programming then gives each part the threshold
(-1: not searched) that makes the estimated number of candidates smallest. Each
fingerprint is looked up under its own value of a part and the values within the
part's threshold, and candidates are verified on all 64 bits.

Equal fingerprints are one row from the start. A part value shared by more than
``CROWDED`` distinct fingerprints is not paired out: its members are linked
through the 65 values within one bit of each, which finds the same links (for
``r`` up to 2) with work in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.llm.components import connected_components
from adtally.llm.frames import kept, marked_apart, portions, row_mark, rows_of, unused
from adtally.session import send_small_batches

BITS = 64
SEED = 42
CROWDED = 256


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of ``text`` over the XXH64 of its word shingles, as a signed number.

    A-Z count as a-z; white space splits words. A bit is set if more than half of
    the shingles, repeats included, have it set. Fewer words than a shingle has
    make one shingle; a text without words has fingerprint zero.
    """
    import xxhash

    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts, last)], ">u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a long) of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            bits = [fingerprint(t, words) for t in rows_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("bits", T.LongType())])
    send_small_batches(docs.sparkSession)
    return docs.select(key, text).mapInArrow(work, schema)


class Part(NamedTuple):
    """Some of the 64 bits, and by how many of them a candidate may differ (-1: not searched)."""

    bits: tuple[int, ...]
    threshold: int = -1

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    @property
    def flips(self) -> list[int]:
        """What to flip to reach every value within the threshold."""
        near = [0, *(_signed(1 << b) for b in self.bits)]
        return [0] if self.threshold == 0 else near if self.threshold == 1 else list({x ^ y for x in near for y in near})


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def joint_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, over all of them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            on = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += on.T @ on
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(both.ravel().astype(np.int64))], ["i", "j", "n"])

    out = np.zeros((BITS, BITS))
    for i, j, n in distinct.select("bits").mapInArrow(work, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        out[i, j] = n
    return out


def correlated_parts(both: np.ndarray, n: int, parts: int) -> list[Part]:
    """Bits in ``parts`` equal groups, each grown by the bit most correlated with those it has."""
    p = np.diag(both) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((both / n - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    left, out = list(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [left.pop(int(np.argmax(related[np.ix_(left, left)].max(1))))]
        while len(group) < (len(left) + len(group)) // k if k > 1 else left:
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(1)))))
        out.append(Part(tuple(sorted(group))))
    return out


def allocate(costs: list[list[float]], radius: int) -> tuple[float, list[int]]:
    """Thresholds of least summed cost whose (threshold + 1) add up to ``radius + 1``.

    ``costs[i][t + 1]`` is the cost of searching part i with threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t1, c in enumerate(cost[: radius + 2 - spent]):
                if spent + t1 not in step or total + c < step[spent + t1][0]:
                    step[spent + t1] = (total + c, [*chosen, t1 - 1])
        best = step
    return best[radius + 1]


def plan_parts(distinct: DataFrame, radius: int) -> list[Part]:
    """The parts to search: for two to four parts, estimate the candidates of each threshold from
    how often values recur over all fingerprints, allocate, and take the cheapest."""
    n = distinct.count()
    if not n:
        return []
    both = joint_counts(distinct)
    plans = [correlated_parts(both, n, k) for k in (2, 3, 4)]
    masks = [(i, p.mask) for i, p in enumerate(part for plan in plans for part in plan)]
    values = distinct.select(F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in masks))).alias("x"))
    sizes = values.groupBy("x.part", "x.value").count()
    pairs = {r.part: r.pairs for r in sizes.groupBy("part").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("pairs")).collect()}
    p = np.diag(both) / n
    differ = 2 * p * (1 - p)
    options = []
    at = 0
    for plan in plans:
        costs = []
        for part in plan:
            odds = float(sum(differ[b] / (1 - differ[b]) for b in part.bits))
            probes, candidates = [1, 1 + len(part.bits), len(part.bits) ** 2 / 2], [1, 1 + odds, (1 + odds) ** 2]
            costs.append([0.0, *(n * a + (pairs[at] or 0) * c for a, c in zip(probes, candidates))])
            at += 1
        cost, thresholds = allocate(costs, radius)
        options.append((cost, [Part(part.bits, t) for part, t in zip(plan, thresholds) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def links(distinct: DataFrame, parts: list[Part], radius: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` of distinct fingerprints within ``radius`` bits: all of them
    outside crowded part values, and enough to connect the same fingerprints within those."""
    if radius > 2:
        raise ValueError("crowded part values can be searched within 2 bits at most")

    def keyed(flipped: bool) -> DataFrame:
        return distinct.select("id", "bits", F.explode(F.array(*(
            F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(x)).alias("value"))
            for i, p in enumerate(parts) for x in (p.flips if flipped else [0])))).alias("at")).select("id", "bits", "at.part", "at.value")

    index, probes = keyed(False), keyed(True)
    sizes = index.groupBy("part", "value").count()
    sparse = index.join(sizes.where(F.col("count") <= crowded), ["part", "value"]).select("part", "value", F.col("id").alias("b"), F.col("bits").alias("other"))
    pairs = probes.join(sparse, ["part", "value"]).where((F.col("bits") < F.col("other")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= radius))
    members = probes.join(sizes.where(F.col("count") > crowded), ["part", "value"], "left_semi").select("id", "bits").distinct()
    near = [0, *(_signed(1 << b) for b in range(BITS))]
    shared = members.select("id", F.explode(F.array(*(F.col("bits").bitwiseXOR(F.lit(x)) for x in near))).alias("value"))
    met = shared.groupBy("value").agg(F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    stars = met.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).where("a < b")
    return pairs.select(F.col("id").alias("a"), "b").union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``bits`` and ``component`` of every row: the smallest key that its fingerprint
    reaches over links of at most ``radius`` differing bits, its own included.

    Texts without words (NULL too) share fingerprint zero and are linked like any
    other. Rows with a NULL key link others but name no component; where no row of a
    component has a key, it is NULL. Repeated rows each give a row. Other columns are not read.
    """
    marked = kept(fingerprints(docs, words, key, text), "fingerprints")
    distinct = kept(marked.groupBy("bits").agg(F.min("id").alias("name")), "distinct")
    # fingerprints are linked by themselves and named afterwards
    nodes = distinct.select(F.col("bits").alias("id"), "bits")
    if not (parts := plan_parts(nodes, radius)):
        return marked.select(F.col("id").alias(key), "bits", F.col("id").alias("component"))
    found = connected_components(links(nodes, parts, radius))
    rooted = distinct.join(found, F.col("bits") == F.col("node"), "left").select("bits", "name", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("name").alias("component")), "root").select("bits", "component")
    return marked.join(named, "bits").select(F.col("id").alias(key), "bits", "component")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Fingerprints of three-word shingles as 16 hex digits, linked at two or fewer differing bits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def one_of_each(docs: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` from each group: that with the smallest key, NULL coming last.

    Only texts of rows that may have to go are shuffled, with digests of those that do. Rows alike in key and text
    are one: the first of them stays.
    """
    row, stays = unused("_row", docs), unused("_stays", docs)
    marked = docs.withColumn(row, row_mark(key, text))
    # ordered so that the smallest of a group is the one to stay
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("mark"))
    groups = near_duplicates(marked.select(place.alias("place"), F.col(text).alias("text")), words, radius, "place", "text")
    same = groups.groupBy("place", "component").agg((F.count("*") > 1).alias("repeated"))
    others = kept(same.where((F.col("place") != F.col("component")) | F.col("repeated")).select(
        F.col("place.mark").alias(row), (F.col("place") == F.col("component")).alias(stays)), "others")
    alone, rest = marked_apart(marked, row, others)
    staying = rest.join(others, row, "left").where(F.coalesce(stays, F.lit(True))).dropDuplicates([row])
    return alone.select(docs.columns).union(staying.select(docs.columns))
