"""Set operations on whole rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b)


DIGESTS = 4096


def _row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two hashes of a row. Which columns are null counts too, as hashes pass over nulls."""
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = reduce(lambda a, b: a + b, [F.when(c.isNull(), 1 << i % 50).otherwise(0) for i, c in enumerate(cells)]).cast("long")
    return F.xxhash64(*cells, nulls), F.xxhash64(nulls, *cells[::-1])


def differing_groups(source: DataFrame, target: DataFrame, groups: int = DIGESTS) -> DataFrame:
    """Of the ``groups`` that the first row hash deals both sides into, those (``group``) whose rows differ in content or in
    number. Each side sums the hashes of its rows per group, in any order, so no more than a row per group is
    shuffled by each task."""
    sums = ("a", "b", "c", "d", "n")

    def digest(df: DataFrame, sign: int) -> DataFrame:
        one, two = _row_hashes(source.columns)
        hashed = df.select(one.alias("one"), two.alias("two"))
        halves = [half for h in ("one", "two") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]  # their sums fit 64 bits
        return hashed.select(F.pmod("one", F.lit(groups)).alias("group"), *[(x * sign).alias(name) for name, x in zip(sums, [*halves, F.lit(1)])])

    totals = digest(source, 1).unionByName(digest(target, -1)).groupBy("group").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.filter(" or ".join(f"{c} != 0" for c in sums)).select("group")


def symmetric_difference(source: DataFrame, target: DataFrame, side_col: str = "side") -> DataFrame:
    """Rows present on only one side, compared on every column with null equal to null, tagged
    ``source`` or ``target``. Every copy of an unmatched repeated row appears; a row matched by
    any copy on the other side does not.

    Both sides are first dealt into groups by a hash of the row, and only rows of groups that differ as
    a whole are compared, so equal tables shuffle nothing but digests. One grouping then counts each row's copies on
    either side (combined map-side; grouping treats nulls as equal); rows that one side lacks come back as often as
    the other has them."""
    cols = source.columns
    group = F.pmod(_row_hashes(cols)[0], F.lit(DIGESTS))
    differ = F.broadcast(differing_groups(source, target))  # at most DIGESTS rows
    side = lambda df, s, t: df.join(differ, group == F.col("group"), "left_semi").select(*[F.col(f"`{c}`") for c in cols], F.lit(s).alias("__s"), F.lit(t).alias("__t"))
    seen = side(source, 1, 0).unionByName(side(target, 0, 1)).groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.sum("__s").alias("__s"), F.sum("__t").alias("__t"))
    alone = seen.filter((F.col("__s") == 0) | (F.col("__t") == 0))
    side_name = F.when(F.col("__t") == 0, "source").otherwise("target")
    copies = F.explode(F.array_repeat(side_name, (F.col("__s") + F.col("__t")).cast("int")))
    return alone.select(*[F.col(f"`{c}`") for c in cols], copies.alias(side_col))
