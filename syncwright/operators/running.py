"""Running totals and as-of lookups over long histories, worked out in slices of time.

A window over the whole history of one table would put all of it into one task. Here each clock hour of a
group is a window by itself. One more window, over a row for each hour, says what the hours before carry on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.functions.clock import wall_hours
from syncwright.operators.relational import q

MERGES = {"sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
          "max": (F.max, lambda a, b: F.greatest(a, b))}


def running(df: DataFrame, by: Sequence[str], time: str, totals: Mapping[str, tuple[str, str]], then: Sequence[str] = (),
            before: bool = False) -> DataFrame:
    """``df`` with ``totals`` ({new column: (``sum`` or ``max``, column)}) over its row and all earlier ones with the same ``by``,
    or with ``before``, over the earlier ones alone. Rows are in order of ``time``, then of ``then``; null times are left out."""
    df = df.filter(q(time).isNotNull()).withColumn("__slice", wall_hours(q(time)))
    slices = df.groupBy(*by, "__slice").agg(*[MERGES[how][0](c).alias("__all_" + n) for n, (how, c) in totals.items()])
    earlier = Window.partitionBy(*by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*[q(b).alias("__by_" + b) for b in by], q("__slice").alias("__at"),
                            *[MERGES[how][0]("__all_" + n).over(earlier).alias("__carried_" + n) for n, (how, _) in totals.items()])
    inside = Window.partitionBy(*by, "__slice").orderBy(time, *then).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    own = df.withColumns({"__own_" + n: MERGES[how][0](c).over(inside) for n, (how, c) in totals.items()})
    match: list[Column] = [q("__slice") == q("__at"), *[q(b).eqNullSafe(q("__by_" + b)) for b in by]]
    joined = own.join(carried, reduce(lambda a, b: a & b, match))
    return joined.select(*[q(c) for c in df.columns if c != "__slice"],
                         *[MERGES[how][1](q("__carried_" + n), q("__own_" + n)).alias(n) for n, (how, _) in totals.items()])


def changes_as_of(marks: DataFrame, changes: DataFrame, by: str, time: str, change_time: str, id_col: str) -> DataFrame:
    """For each distinct (``by``, ``time``) of ``marks``: ``last_change``, the newest ``change_time`` of the ``changes`` with the
    same ``by`` at or before it; ``changed_id``, the greatest ``id_col`` at that time; and ``new_changes``, how many changes
    came after the mark before. Changes of one moment are counted before anything is sorted."""
    points = changes.groupBy(q(by).alias("by"), q(change_time).alias("at")).agg(F.count(F.lit(1)).alias("n"), F.max(id_col).alias("id"))
    points = points.select("by", "at", F.lit(0).alias("mark"), "n", F.struct("at", "id").alias("last"))
    asked = marks.select(q(by).alias("by"), q(time).alias("at")).distinct().filter(q("at").isNotNull())
    asked = asked.select("by", "at", F.lit(1).alias("mark"), F.lit(0).cast("long").alias("n"), F.lit(None).cast(points.schema["last"].dataType).alias("last"))
    seen = running(points.unionByName(asked), ["by"], "at", {"so_far": ("sum", "n"), "newest": ("max", "last")}, then=["mark"]).filter(q("mark") == 1)
    seen = running(seen.select("by", "at", "so_far", "newest"), ["by"], "at", {"until_then": ("max", "so_far")}, before=True)
    return seen.select(q("by").alias(by), q("at").alias(time), F.col("newest.at").alias("last_change"), F.col("newest.id").alias("changed_id"),
                       (q("so_far") - F.coalesce("until_then", F.lit(0))).alias("new_changes"))
