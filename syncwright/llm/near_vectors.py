"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits all vectors again and again along random directions, where that leaves the fewest pairs.
Vectors close to a split go to both sides, so that close pairs seldom part, and several trees find what one
has parted. A dense group that a split would only double stays whole. The vectors of one leaf are compared
with one another, those of a large leaf in parts, each two parts in a task of their own. A pair that meets in
several leaves counts in the first alone, so links are added up without a list of pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import durable, read
from syncwright.llm.components import connected_components, find_roots

TREES, LEAF = 6, 2_000
#: Vectors that the splits are fitted on, at most; taken by a hash. All vectors are then put into leaves.
SAMPLE = 50_000
BLOCK = 1_024
#: Vectors of a leaf that one task holds against as many others.
PART = 16_384


class Tree:
    """Splits as (direction, place), numbered as in a heap: below split n are 2n + 1 and 2n + 2.

    At an infinite place all vectors go to the first side."""

    def __init__(self, sample: np.ndarray, depth: int, overlap: float, seed: int):
        rng = np.random.default_rng(seed)
        self.depth, self.overlap = depth, overlap
        self.directions = rng.standard_normal((2**depth - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.places = np.zeros(2**depth - 1)
        members = [np.arange(len(sample))]
        for n in range(2**depth - 1):
            own = members[n]
            x = sample[own] @ self.directions[n]
            self.places[n] = self._best(np.sort(x)) if len(own) else 0.0
            members += [own[x < self.places[n]], own[x >= self.places[n]]]

    def _best(self, x: np.ndarray) -> float:
        """Where to split the sorted ``x``; infinite if no split saves a fifth of the pairs."""
        at = np.quantile(x, np.linspace(0.1, 0.9, 17))
        left, right = np.searchsorted(x, at + self.overlap), len(x) - np.searchsorted(x, at - self.overlap)
        pairs = left.astype(float) ** 2 + right.astype(float) ** 2
        return float(at[pairs.argmin()]) if pairs.min() <= 0.8 * len(x) ** 2 else np.inf

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that each vector is in."""
        row, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            x = np.einsum("ij,ij->i", vectors[row], self.directions[at]) - self.places[at]
            left, right = x < self.overlap, x >= -self.overlap
            row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
        return row, at


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _padded(leaves: pd.Series) -> np.ndarray:
    width = max(map(len, leaves))
    out = np.full((len(leaves), width), -1, np.int64)
    for n, x in enumerate(leaves):
        out[n, :len(x)] = x
    return out


def _apart(one: np.ndarray, other: np.ndarray, here: int) -> np.ndarray:
    """Whether each two vectors, given by their leaves, are together in no leaf before ``here``."""
    both = np.intersect1d(one, other)
    both = both[(both >= 0) & (both < here)]
    if not len(both):
        return np.ones((len(one), len(other)), bool)
    inside = []
    for leaves in (one, other):
        at = np.minimum(np.searchsorted(both, leaves), len(both) - 1)
        row, column = np.nonzero(both[at] == leaves)
        inside.append(np.zeros((len(leaves), len(both)), np.float32))
        inside[-1][row, at[row, column]] = 1
    return inside[0] @ inside[1].T == 0


def _joined(root: np.ndarray, x: np.ndarray, y: np.ndarray, near: np.ndarray) -> np.ndarray:
    """``root`` after the links ``near`` between ``x`` and ``y``, with a link for each row at a time."""
    while True:
        new = near & (root[x][:, None] != root[y])
        row = np.flatnonzero(new.any(axis=1))
        if not len(row):
            return root
        roots = find_roots([*enumerate(root.tolist()), *zip(x[row].tolist(), y[new[row].argmax(axis=1)].tolist())])
        root = np.array([roots[n] for n in range(len(root))])


def _compare(least: float):
    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        """Links between two parts of a leaf, or within one: their number by node, without those of earlier leaves, and a forest."""
        here, first, second = (int(leaf[c].iloc[0]) for c in ("leaf", "first", "second"))
        node, copies, part = (leaf[c].to_numpy() for c in ("node", "copies", "part"))
        unit, leaves = _unit(leaf["vector"]), _padded(leaf["leaves"])
        one, other = np.flatnonzero(part == first), np.flatnonzero(part == second)
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        for a in range(0, len(one), BLOCK):
            for b in range(a if first == second else 0, len(other), BLOCK):
                x, y = one[a:a + BLOCK], other[b:b + BLOCK]
                near = unit[x] @ unit[y].T >= least
                if first == second and a == b:
                    near = np.triu(near, 1)
                i, j = near.any(axis=1), near.any(axis=0)
                if not i.any():
                    continue
                x, y, near = x[i], y[j], near[np.ix_(i, j)]
                root = _joined(root, x, y, near)
                near &= _apart(leaves[x], leaves[y], here)
                links[x] += near @ copies[y]
                links[y] += copies[x] @ near
        own = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pd.DataFrame({"node": node[own], "links": links[own], "root": node[root[own]]})
    return compare


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.98) -> DataFrame:
    """(``id_col``, n_links, component_id, kept) for each row.

    Two rows are linked if their labels are equal and the cosine of their vectors is at least ``least``.
    Rows without an id or a label, and null, empty or zero vectors and those with null or non-finite
    components, are linked with nothing. All vectors of a table have one length, or those of another length
    than the most frequent are linked with nothing. ``component_id`` is the smallest id within reach."""
    rows = durable(vectors.select(F.col(id_col).cast("long").alias("doc"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("doc").isNotNull(), F.lit(False))
    lengths = rows.filter(usable).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable & (F.size("vector") == (lengths["n"] if lengths else 0))
    rows = rows.withColumn("same", F.when(usable, F.struct(F.xxhash64("label", "vector").alias("one"), F.xxhash64(F.reverse("vector"), "label").alias("two"))))
    nodes = durable(rows.filter("same is not null").groupBy("same").agg(F.min("doc").alias("doc"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    total = nodes.count()
    if total:
        share = min(1.0, SAMPLE / total)
        picked = nodes.filter(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).select("vector").limit(SAMPLE).toPandas()
        depth = max(0, int(np.ceil(np.log2(total / LEAF))))
        sample = _unit(picked["vector"]) if len(picked) else np.ones((1, lengths["n"]))
        overlap = 0.5 * np.sqrt(2 * (1 - least) / sample.shape[1])
        forest = rows.sparkSession.sparkContext.broadcast([Tree(sample, depth, overlap, t) for t in range(TREES)])

        @F.pandas_udf("array<int>")
        def leaves(vectors: pd.Series) -> pd.Series:
            unit, out = _unit(vectors), [[] for _ in range(len(vectors))]
            for t, tree in enumerate(forest.value):
                for r, n in zip(*(x.tolist() for x in tree.leaves(unit))):
                    out[r].append((t << 24) + n)
            return pd.Series(out)

        placed = durable(nodes.select("node", "label", "copies", "vector", leaves("vector").alias("leaves")))
        placed = placed.withColumn("leaf", F.explode("leaves"))
        large = placed.groupBy("label", "leaf").count().filter(F.col("count") > PART)
        large = large.select("label", "leaf", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
        placed = placed.join(F.broadcast(large), ["label", "leaf"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        placed = placed.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        placed = placed.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")).drop("parts", "other")
        found = durable(placed.groupBy("label", "leaf", "first", "second").applyInPandas(_compare(least), "node long, links long, root long"))
    else:
        found = rows.sparkSession.createDataFrame([], "node long, links long, root long")
    reached = connected_components(found.filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    heads = nodes.drop("vector", "label").join(counted, "node", "left").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    heads = heads.join(heads.groupBy("component").agg(F.min("doc").alias("component_id")), "component")
    heads = heads.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.drop("vector", "label").join(heads, "same", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    return out.select(F.col("doc").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                      F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vector_groups(read(spark, folder, "embeddings"))
