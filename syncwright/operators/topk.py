"""Newest-first top-k that stays cheap at any input size.

``orderBy(...).limit(n)`` alone makes every input partition send up to ``n`` rows to one merging
task, which on tens of thousands of partitions is far more than ``n``. A first aggregation counts
rows per clock hour (its size is bounded by the time span, not by the data), which gives the hour
where the newest ``n`` rows begin; the top-k then runs only over rows from that hour on, and that
filter reaches the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwright.functions.clock import hour_floor, wall_clock
from syncwright.operators.relational import q


def newest_cutoff(df: DataFrame, ts: str, n: int):
    """Start of the clock hour from which at least ``n`` rows with a non-null ``ts`` exist, or
    None when the whole input has fewer than ``n`` such rows."""
    hist = (df.filter(q(ts).isNotNull())
            .groupBy(hour_floor(q(ts)).alias("h"))
            .agg(F.count(F.lit(1)).alias("c"))
            .orderBy(F.desc("h"))
            .collect())
    seen = 0
    for row in hist:
        seen += row["c"]
        if seen >= n:
            return row["h"]
    return None


def most_recent(df: DataFrame, ts: str, n: int | None, tie_break: Sequence[str] = (),
                rank_col: str | None = None) -> DataFrame:
    """The ``n`` rows with the newest ``ts``; ties ordered by ``tie_break`` ascending with nulls
    first. ``n=None`` keeps every row. With ``rank_col``, adds 1, 2, ... in that order, which needs an ``n``."""
    if n is None and rank_col:
        raise ValueError("ranks are only for a limited number of rows")
    order = [F.desc(q(ts))] + [F.asc_nulls_first(q(t)) for t in tie_break]
    if n is None:
        out = df
    else:
        cutoff = newest_cutoff(df, ts, n)
        pre = df if cutoff is None else df.filter(q(ts) >= wall_clock(cutoff))
        out = pre.orderBy(*order).limit(n)
    if rank_col:
        # Ranks over the at most n kept rows.
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out
