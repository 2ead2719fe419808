"""Rows-to-columns packing of ordered child values into a fixed number of slots.

Walking one parent's values in order, a non-null value takes the first empty slot among all but
the last; a null there changes nothing. Once those are full, the next value goes into the last
slot even when it is null and closes the row; any later value, null or not, opens another row for
the same parent. So ``[a,b,c,d,e]`` packs into ``(a,b,c,d)`` and ``(e,-,-,-)``, and ``[a,null,b]``
into ``(a,b,-,-)``.

All a value needs to know of earlier ones is how many slots of the current row are taken. So a
parent's values are walked in blocks of neighbouring ids, and no task ever holds all of a large
parent. Each block is first summed up by where it leads from every possible start; following these
sums block by block gives each one's true start, and rows that two blocks share are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.operators.relational import q

# Values of one parent with ids in the same block of 2**BLOCK_BITS ids are walked together.
BLOCK_BITS = 14


def _exits(values: str, slots: int) -> Column:
    """For 0 to ``slots`` slots taken before a block: how many are taken after it, and the rows it opens."""
    def step(ways: Column, value: Column) -> Column:
        return F.transform(ways, lambda way: F.struct(
            F.when(way["taken"] == slots - 1, slots).otherwise(way["taken"] % slots + value.isNotNull().cast("int")).alias("taken"),
            (way["opened"] + (way["taken"] == slots).cast("long")).alias("opened")))

    starts = [F.struct(F.lit(n).alias("taken"), F.lit(0).cast("long").alias("opened")) for n in range(slots + 1)]
    return F.aggregate(values, F.array(*starts), step)


def _entries(blocks: str) -> Column:
    """(block, taken, opened) before each of one parent's blocks, which come in order with their exits."""
    def step(walk: Column, block: Column) -> Column:
        way = block["exits"][walk["taken"]]
        entry = F.struct(block["block"].alias("block"), walk["taken"].alias("taken"), walk["opened"].alias("opened"))
        return F.struct(F.concat(walk["entries"], F.array(entry)).alias("entries"), way["taken"].alias("taken"),
                        (walk["opened"] + way["opened"]).alias("opened"))

    none = F.array().cast("array<struct<block:bigint,taken:int,opened:bigint>>")
    # Before the first value no row is open, which is the same as a full one.
    start = F.struct(none.alias("entries"), (F.size(F.col(blocks)[0]["exits"]) - 1).alias("taken"), F.lit(0).cast("long").alias("opened"))
    return F.aggregate(blocks, start, step, lambda walk: walk["entries"])


def _rows(values: str, taken: Column, slots: int, value_type: str) -> Column:
    """The row that is current before a block, with nulls for what it holds already, and all that the block opens."""
    def step(walk: Column, value: Column) -> Column:
        full = F.size(walk["row"]) == slots
        row = F.when(full, F.array().cast(f"array<{value_type}>")).otherwise(walk["row"])
        skipped = value.isNull() & (F.size(row) < slots - 1)
        return F.struct(F.when(full, F.concat(walk["done"], F.array(walk["row"]))).otherwise(walk["done"]).alias("done"),
                        F.when(skipped, row).otherwise(F.concat(row, F.array(value))).alias("row"))

    start = F.struct(F.array().cast(f"array<array<{value_type}>>").alias("done"),
                     F.array_repeat(F.lit(None).cast(value_type), taken).alias("row"))
    return F.aggregate(values, start, step, lambda walk: F.concat(walk["done"], F.array(walk["row"])))


def pivot_slots(df: DataFrame, key: str, order_by: str, value: str,
                slot_names: Sequence[str] = ("CauseA", "CauseB", "CauseC", "CauseD"),
                key_alias: str | None = None, row_col: str = "slot_row") -> DataFrame:
    """Pack each ``key``'s values, ordered by the integer ``order_by`` (nulls first), into
    ``slot_names``; one output row per packed row with ``row_col`` = 1, 2, ... in walking order.
    Rows with a null key are left out."""
    slots = len(slot_names)
    value_type = df.schema[value].dataType.simpleString()
    at = q(order_by).cast("long")
    line = F.struct(at.alias("at"), q(value).alias("value"))
    block = F.coalesce(F.shiftright(at, BLOCK_BITS), F.lit(-2**62))
    blocks = (df.filter(q(key).isNotNull()).groupBy(q(key).alias("key"), block.alias("block"))
              .agg(F.sort_array(F.collect_list(line))["value"].alias("values")))
    entries = (blocks.select("key", F.struct("block", _exits("values", slots).alias("exits")).alias("part"))
               .groupBy("key").agg(F.sort_array(F.collect_list("part")).alias("parts"))
               .filter(F.size("parts") > 1).select("key", F.inline(_entries("parts"))))
    rows = (blocks.join(entries, ["key", "block"], "left")
            .select("key", F.coalesce("opened", F.lit(0)).alias("opened"),
                    F.posexplode(_rows("values", F.coalesce("taken", F.lit(slots)), slots, value_type)).alias("nth", "row"))
            .withColumn("nth", (F.col("opened") + F.col("nth")).cast("int")).filter("nth > 0"))
    packed = rows.groupBy("key", "nth").agg(*[F.max(F.get("row", F.lit(i))).alias(f"slot{i}") for i in range(slots)])
    return packed.select(F.col("key").alias(key_alias or key), F.col("nth").alias(row_col),
                         *[F.col(f"slot{i}").alias(name) for i, name in enumerate(slot_names)])
