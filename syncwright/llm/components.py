"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.common import durable


def find_roots(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node is connected to."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = parent[p]
            x = p
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    roots = find_roots((a, b) for batch in batches for a, b in zip(batch["a"].tolist(), batch["b"].tolist()))
    yield pd.DataFrame([(x, r) for x, r in roots.items() if x != r], columns=["a", "b"], dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long): the smallest node within reach.

    Each partition first replaces its links by a forest. Then every node's neighbours are linked to the
    smallest of them, larger neighbours and smaller ones in turn, until nothing changes; a long chain
    halves in each round, and no node's neighbours are ever gathered in one place."""
    links = durable(links.select("a", "b").mapInPandas(_contract, "a long, b long"))  # now a > b
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = durable(moved.union(least).filter("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
