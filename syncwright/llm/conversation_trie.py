"""The tree of shared openings of many conversations, and what storing each opening once would save.

Sequences are cut at half depth, the halves again, and so on. From the smallest pieces up, all pairs of halves
of one size are joined at the same time: what lies below a cut is named by the opening above the cut and its
own name, so that equal names mean equal openings. When all nodes are known, totals go up the same way: what
hangs below a cut is added to everything above it. For a depth of d this takes 2 log d joins of narrow rows,
and neither a conversation nor the conversations of one node are ever gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.session import fresh_folder

CELL = 1024  # turns that are numbered together
BLOCK = 4096  # ids that are put into one text together
NODE = ["one", "two"]  # the name of an opening


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the folder that all executors share, and read from there."""
    path = fresh_folder(df.sparkSession, "trie")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _numbered(turns: DataFrame) -> DataFrame:
    """``turns`` (conv, turn, ...) with ``at``, the place in the conversation from 1. Ranges of turns are numbered by themselves."""
    turns = turns.withColumn("cell", F.floor(F.col("turn") / CELL))
    counts = turns.groupBy("conv", "cell").count()
    before = Window.partitionBy("conv").orderBy(F.asc_nulls_first("cell")).rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(F.col("conv").alias("c"), F.col("cell").alias("l"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    turns = turns.withColumn("at", F.row_number().over(Window.partitionBy("conv", "cell").orderBy(F.asc_nulls_first("turn"), *NODE)))
    joined = turns.join(begins, (F.col("conv") == F.col("c")) & F.col("cell").eqNullSafe(F.col("l")))
    return joined.withColumn("at", F.col("at") + F.col("begin")).drop("c", "l", "begin", "cell", "turn")


def _join_halves(rows: DataFrame, deepest: int, take_lower: bool, change: Callable[[], dict[str, Column]], carried: list[str]) -> DataFrame:
    """Join pieces of 1, 2, 4, ... places of ``rows`` (conv, at, ...). Each row of one half (the lower one, or the upper)
    gets new values from the nearest row across the cut, whose ``carried`` columns are named with ``across_``."""
    size = 1
    while size <= deepest:
        place, piece = F.col("at") % (2 * size), F.floor(F.col("at") / (2 * size))
        rows = rows.withColumn("piece", piece)
        half, edge = (place >= size, size - 1) if take_lower else (place < size, size)
        across = rows.filter(place == edge).select("conv", "piece", *[F.col(c).alias("across_" + c) for c in carried])
        changed = rows.filter(half).join(across, ["conv", "piece"], "left")
        known = F.col("across_" + carried[0]).isNotNull()
        changed = changed.withColumns({c: F.when(known, new).otherwise(F.col(c)) for c, new in change().items()})
        rows = _stored(rows.filter(~half).unionByName(changed.select(rows.columns)).drop("piece"))
        size *= 2
    return rows


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for each node from its rows, which follow each other."""
    node, state = None, None
    for batch in batches:
        out = []
        for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if key == node:
                state.update(b"," + ids.encode())
            else:
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def opening_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, the empty one included.

    An opening is the first ``depth`` turns, by role and text. It is known by ``conv_id``, the smallest conversation that
    begins with it, and ``depth``; ``parent_conv_id`` is that of the opening one turn shorter. ``n_convs``: conversations that
    begin with it. ``n_children``: openings one turn longer. ``n_leaves``: longest openings from here on.
    ``saved_bytes``: text that is stored more than once from here on. ``ends_sha256``: of the ids of the conversations that
    end here, in rising order with commas between.

    ``conversations`` (``conv_col``) may name ones without turns. Null turns come first, and rows of one turn have a fixed order.
    Null roles and texts are empty. Rows without a conversation are left out. Without any conversation there are no rows."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, role, F.lit(1)).alias("two"))
    turns = _stored(turns)
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long")))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv", zero.alias("bytes"), zero.alias("one"), zero.alias("two"), zero.alias("at"))
    rows = _stored(roots.unionByName(_numbered(turns)))
    deepest = rows.agg(F.max("at")).first()[0] or 0

    def named() -> dict[str, Column]:
        both = [F.col(c) for c in ("across_one", "across_two", *NODE)]
        return {"one": F.xxhash64(*both), "two": F.xxhash64(*both[::-1])}

    rows = _join_halves(rows, deepest, True, named, NODE)
    nodes = rows.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.min("at").alias("at"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
    above = rows.select("conv", (F.col("at") + 1).alias("at"), F.col("one").alias("up_one"), F.col("two").alias("up_two"))
    nodes = _stored(nodes.join(above, ["conv", "at"], "left"))
    children = nodes.filter(F.col("at") > 0).groupBy(F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(F.count("*").alias("n_children"))
    nodes = _stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    # Each node counts once, with its smallest conversation; sums run along the conversations.
    own = nodes.select("conv", "at", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sums = rows.drop("bytes").join(own, ["conv", "at"], "left").fillna(0, ["leaves", "saved"])
    added = lambda: {c: F.col(c) + F.col("across_" + c) for c in ("leaves", "saved")}
    totals = _join_halves(_stored(sums), deepest, False, added, ["leaves", "saved"]).groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    ends = rows.groupBy("conv").agg(F.max(F.struct("at", *NODE)).alias("end")).select("conv", "end.one", "end.two")
    ends = ends.groupBy(*NODE, F.floor(F.col("conv") / BLOCK).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    ends = ends.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(_digests, "one long, two long, ends_sha256 string")

    parents = nodes.filter(F.col("n_children") > 0).select(F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["up_one", "up_two"], "left").join(totals, NODE).join(ends, NODE, "left")
    return nodes.select(F.col("conv").alias("conv_id"), F.col("at").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
