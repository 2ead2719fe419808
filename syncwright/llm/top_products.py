"""Exact search for the largest inner products, by an index in order of impact.

The index holds, for each dimension, the rows in order of their component's size, cut into segments of like
size. A query takes the segments of all dimensions by falling impact and adds each row's share to its score.
What is still to come can add no more than a known bound. The query stops once that bound leaves only a few
rows that may belong to the best, and works their scores out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.common import durable, read

ROWS, QUERIES, TOGETHER = 16_384, 256, 16  # rows of an index, queries of a block, blocks that one task takes to an index
STEP, CHECKED, FEW = 16, 48, 64


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """``vectors``: whole numbers, a row for each of ``ids``."""
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        self.order = np.argsort(-size, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        segments = []
        for d, values in enumerate(np.abs(self.values)):
            level = values // STEP
            starts = np.flatnonzero(np.append([True], level[1:] != level[:-1]))
            ends = np.append(starts[1:], len(values))
            after = np.append(values[starts[1:]], 0)  # the largest size that comes later
            segments += [(d, a, b, values[a], c) for a, b, c in zip(starts, ends, after)]
        self.segments = np.array(segments, np.int64)

    def best(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """(id, score) of the ``k`` best rows other than ``own``; ties go to smaller ids."""
        dim, start, end, top, after = self.segments.T
        weight = np.abs(query)
        order = np.argsort(-(weight[dim] * top), kind="stable")
        left = int((weight * np.abs(self.values[:, 0])).sum())
        score = np.zeros(len(self.ids), np.int64)
        most, k = k, min(k + int((self.ids == own).sum()), len(score))  # the row itself may be among them, more than once
        possible = np.arange(len(score))
        for n, s in enumerate(order.tolist(), 1):
            d, a, b = dim[s], start[s], end[s]
            score[self.order[d, a:b]] += query[d] * self.values[d, a:b]
            left -= int(weight[d] * (top[s] - after[s]))
            if n % CHECKED == 0:
                least = np.partition(score, len(score) - k)[len(score) - k] - left
                possible = np.flatnonzero(score + left >= least)
                if len(possible) <= FEW:
                    break
        else:
            possible = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        possible = possible[self.ids[possible] != own]
        exact = self.vectors[possible] @ query
        chosen = np.lexsort((self.ids[possible], -exact))[:most]
        return list(zip(self.ids[possible[chosen]].tolist(), exact[chosen].tolist()))


def _packed(block: pd.DataFrame) -> pd.DataFrame:
    x = np.array(block["vector"].tolist(), np.int64)
    own = block[["width", "block"]].iloc[:1].reset_index(drop=True)
    return own.assign(ids=[block["doc"].to_numpy(np.int64).tobytes()], vectors=[x.tobytes()])


def top_products(vectors: DataFrame, every: int, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_col``, score): for each row whose id is divisible by ``every``, the ``k`` other rows with
    the largest inner products, ranks from 1, ties to smaller ids.

    Components x count as floor(256 * x). Vectors are only held against ones of their length. Rows without an id, null and
    empty vectors and those with null or non-finite components take no part, nor do those with a component so large that
    products might not fit 64 bits. Rows with a query's own id are not its results; other repeated ids are results like any.
    Equal rows of one id ask once."""
    rows = vectors.select(F.col(id_col).cast("long").alias("doc"), F.col(vector_col).cast("array<double>").alias("vector"))
    fits = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.sqrt(F.lit(2.0**62) / F.size("vector")) / 256 - 1), F.lit(False))
    rows = rows.filter(F.col("doc").isNotNull() & (F.size("vector") > 0) & F.forall("vector", fits))
    rows = durable(rows.select("doc", F.size("vector").alias("width"), F.transform("vector", lambda x: F.floor(x * 256)).alias("vector")))
    asks = F.col("doc") % every == 0
    blocks = lambda n, size: F.ceil(F.greatest(n, F.lit(1)) / size)
    sizes = durable(rows.groupBy("width").agg(blocks(F.count("*"), ROWS).alias("indexes"), blocks(F.count(F.when(asks, 1)), QUERIES).alias("asked")))
    parts = F.ceil(F.col("asked") / TOGETHER)

    def packed(df: DataFrame, n: str) -> DataFrame:
        df = df.join(sizes, "width").withColumn("block", F.pmod(F.xxhash64("doc", "vector"), F.col(n)))
        return df.select("doc", "vector", "width", "block").groupBy("width", "block").applyInPandas(_packed, "width int, block long, ids binary, vectors binary").join(sizes, "width")

    # Every block of queries visits every index of its length; an index goes to as many tasks as its queries need.
    index = packed(rows, "indexes").select("width", "block", "ids", "vectors", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    asked = packed(rows.filter(asks).distinct(), "asked").select("width", F.pmod("block", parts).alias("part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                                                      F.explode(F.sequence(F.lit(0), F.col("indexes") - 1)).alias("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, made = None, None
        for batch in batches:
            for width, block, ids, x, query_ids, queries in zip(*(batch[c] for c in ("width", "block", "ids", "vectors", "query_ids", "queries"))):
                if (width, block) != last:
                    last, made = (width, block), ImpactIndex(np.frombuffer(ids, np.int64), np.frombuffer(x, np.int64).reshape(-1, width))
                own = np.frombuffer(query_ids, np.int64)
                found = [(q, i, s) for q, v in zip(own.tolist(), np.frombuffer(queries, np.int64).reshape(-1, width)) for i, s in made.best(v, q, k)]
                yield pd.DataFrame(found, columns=["query_id", "doc", "score"], dtype="int64")

    found = asked.join(index, ["width", "block", "part"]).mapInPandas(search, "query_id long, doc long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("doc").alias(id_col), "score")


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours by inner product of every fiftieth embedding."""
    return top_products(read(spark, folder, "embeddings"), every=50, k=5)
