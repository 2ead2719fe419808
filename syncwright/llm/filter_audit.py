"""What each filter of a corpus does in every order in which the filters could run.

A document's failures are one of 32 masks, so counting documents by part of the corpus and mask is the only
pass over the texts. The rest is worked out for each part from its 32 cells: a Gray code visits all sets of
active filters by switching one filter at a time. Each cell counts its failures among the active ones, and
leaves or rejoins the survivors when that count leaves or reaches 0. The survivors of all 32 sets are kept,
and a step of an order is the difference of two sets.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import read

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
MEASURES = ("docs", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails the filters that need no other text: under 200 words, under half of the words
    distinct, over 2 % capitals, or one of the symbols ``#$%&*|``."""
    words = F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")
    count, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": count < 200,
        "B": 100 * distinct < 50 * count,
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.char_length(text),
        "D": F.regexp_like(text, F.lit(r"[#$%&*|]")),
    }


def survivors_of_all_sets(cells: np.ndarray) -> np.ndarray:
    """For each set of active filters (a bit each), the sums over the ``cells`` (one a failure mask) that fail none of them."""
    failures = np.zeros(len(cells), int)  # active filters that each cell fails
    running = cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0] = running
    for step in range(1, len(cells)):
        active = step ^ (step >> 1)
        switched = active ^ ((step - 1) ^ ((step - 1) >> 1))
        change = 1 if active & switched else -1
        for cell in range(len(cells)):
            if cell & switched:
                failures[cell] += change
                if change == 1 and failures[cell] == 1:
                    running = running - cells[cell]
                elif change == -1 and failures[cell] == 0:
                    running = running + cells[cell]
        states[active] = running
    return states


def audit_orders(cells: np.ndarray) -> list[tuple]:
    """(order, step, *COUNTS) for every order of the filters, from one row of MEASURES for each failure mask."""
    states = survivors_of_all_sets(cells)
    n = len(FILTERS)
    failing = [sum(int(cells[m, 0]) for m in range(len(cells)) if m >> f & 1) for f in range(n)]
    rows, shapley = [], [0] * n
    for order in permutations(range(n)):
        active = 0
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | 1 << f]
            active |= 1 << f
            removed, good, toxic = (before - after).tolist()
            shapley[f] += removed
            rows.append(("".join(FILTERS[x] for x in order), step, f, int(after[0]), removed, failing[f] - removed, int(cells[1 << f, 0]), good, toxic))
    return [(order, step, *counts, shapley[f]) for order, step, f, *counts in rows]


def _audit_part(cells: pd.DataFrame) -> pd.DataFrame:
    table = np.zeros((1 << len(FILTERS), len(MEASURES)), np.int64)
    table[cells["mask"]] = cells[list(MEASURES)]
    out = pd.DataFrame(audit_orders(table), columns=["filter_order", "step", *COUNTS])
    out.insert(0, "part", cells["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, filter_order, step, *COUNTS) for each value of ``part_col``, order of the filters and step in it.

    The filters are those of ``text_failures``, and E: a text that a document with a smaller id has too.
    ``kept``: documents left after the step. ``removed``: by it. ``redundant``: failing its filter, but removed earlier.
    ``unique_fails``: failing no other filter. ``good_lost``, ``toxic_lost``: removed documents that ``labels`` (``id_col``,
    quality, toxic) marks with a 1. ``shapley``: what the filter removes, summed over all orders.

    Null texts and parts count as empty. Rows without an id never fail E; of repeated rows with the smallest id, none does.
    Repeated labels count as a 1 where any of them is. An empty table gives no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    mask = sum((F.when(fails, 1 << FILTERS.index(f)).otherwise(0) for f, fails in text_failures(F.col("text")).items()), F.lit(0))
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    docs = docs.select("id", "part", mask.alias("mask"), F.xxhash64("text").alias("one"), F.xxhash64(F.reverse("text"), F.lit(1)).alias("two"))
    # The first id of each text is matched with the id itself, so that many copies meet in many tasks.
    firsts = docs.filter(F.col("id").isNotNull()).groupBy("one", "two").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(*[F.max((F.col(c) == 1).cast("int")).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    docs = docs.join(firsts, ["one", "two", "id"], "left").join(marks, "id", "left")
    copied = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    cells = docs.groupBy("part", (F.col("mask") + copied).alias("mask")).agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[1:]])
    return cells.groupBy("part").applyInPandas(_audit_part, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' effects in every order, for each source of the documents."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
