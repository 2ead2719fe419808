"""Counts, watermarks and summaries. Every aggregate here has a map-side partial step, so a hot
key is combined inside each task before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.operators.relational import q, union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for every table, all counted in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return union_all(parts)


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "CNT") -> DataFrame:
    """Rows per key value; null keys form their own group."""
    return df.groupBy([q(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def last_copy(log: DataFrame, table_col: str = "table_name", rows_col: str = "copy_rows",
              time_col: str = "copy_datetime") -> DataFrame:
    """Per logged table, the newest copy time among entries that loaded rows: the watermark of
    change-based sync. Null when no entry loaded rows, which calls for a full refresh."""
    loaded = F.when(q(rows_col) > 0, q(time_col))
    return log.groupBy(q(table_col)).agg(F.max(loaded).alias("watermark"))


def copy_log_totals(log: DataFrame) -> DataFrame:
    """Per logged table: net rows moved, loads, deletes, entries and last copy time."""
    rows = q("copy_rows")
    return log.groupBy("table_name").agg(
        F.sum(rows).alias("net_rows"),
        F.coalesce(F.sum(F.when(rows > 0, rows)), F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce(F.sum(F.when(rows < 0, rows)), F.lit(0)).cast("bigint").alias("deletes"),
        F.count(F.lit(1)).alias("entries"),
        F.max("copy_datetime").alias("last_copy"))


def latest_by(df: DataFrame, group: Sequence[str], value: str, order: str) -> DataFrame:
    """Per group, ``value`` of the row with the greatest ``order``, ignoring null orders. Ties
    are broken deterministically by the greatest value."""
    best = F.max(F.struct(q(order).alias("o"), q(value).alias("v")))
    return (df.filter(q(order).isNotNull()).groupBy([q(g) for g in group])
            .agg(best.alias("__best")).select(*[q(g) for g in group], F.col("__best.v").alias(value)))


def new_case_summary(flagged: DataFrame, as_of, key: str = "CaseNum", flag: str = "New") -> DataFrame:
    """One row: how many rows are flagged new and how many distinct keys they hold (a null key
    counts as one value)."""
    is_new = q(flag) == 1
    return flagged.agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_rows"),
        (F.count_distinct(F.when(is_new, q(key)))
         + F.max(F.when(is_new & q(key).isNull(), 1).otherwise(0))).alias("new_cases"),
    ).select(F.lit(as_of).cast("date").alias("as_of"), F.col("new_rows").cast("bigint"),
             F.coalesce(F.col("new_cases"), F.lit(0)).cast("bigint").alias("new_cases"))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
