"""Projections, filters and joins over case tables.

All joins are plain equi-joins without hints: Spark broadcasts a side whose size in bytes, known
from its files or measured at run time, is small, and shuffles the others.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions.clock import within_lookback as _within_lookback
from syncwright.functions.text import contains_all, starts_with_any


def q(name: str) -> Column:
    """A column by exact name, quoted so names with spaces, brackets or keywords work."""
    return F.col(f"`{name}`")


def project(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select, rename and reorder: ``{output_name: column or input name}``."""
    return df.select([(q(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def filter_prefixes(df: DataFrame, col: str, prefixes: Iterable[str]) -> DataFrame:
    """Rows whose value starts with any prefix (exact case); null fails. Reaches the Parquet scan
    as a string-prefix filter."""
    return df.filter(starts_with_any(q(col), prefixes))


def filter_keywords(df: DataFrame, col: str, terms: Iterable[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose text holds every term, in any order."""
    return df.filter(contains_all(q(col), terms, ignore_case))


def exclude_deleted(df: DataFrame, flag: str = "Deleted") -> DataFrame:
    """Rows whose flag is false; a null flag is dropped too."""
    return df.filter(q(flag) == F.lit(False))


def within_lookback(df: DataFrame, ts: str, watermark: datetime, hours: int) -> DataFrame:
    """Rows fewer than ``hours`` clock hours before the watermark, or later."""
    return df.filter(_within_lookback(q(ts), watermark, hours))


def _rename_all(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([q(c).alias(prefix + c) for c in df.columns])


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null matches null. Key columns appear once, from the left side
    (for a full join, coalesced from both)."""
    on = list(on)
    r = _rename_all(right, "__r_")
    cond = reduce(lambda x, y: x & y, [q(k).eqNullSafe(q("__r_" + k)) for k in on])
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return left.join(r, cond, how)
    joined = left.join(r, cond, how)
    keys = [F.coalesce(q(k), q("__r_" + k)).alias(k) if how in ("full", "outer", "full_outer")
            else q(k) for k in on]
    rest_left = [q(c) for c in left.columns if c not in on]
    rest_right = [q("__r_" + c).alias(c) for c in right.columns if c not in on]
    return joined.select(keys + rest_left + rest_right)


def natural_join(a: DataFrame, b: DataFrame, how: str = "left") -> DataFrame:
    """Join on every shared column name, null matching null."""
    shared = [c for c in a.columns if c in b.columns]
    return null_safe_join(a, b, shared, how)


def _keys_of(b: DataFrame, on: Sequence[str]) -> DataFrame:
    # Existence is all a semi or anti join needs: distinct keys, combined map-side, so repeated
    # keys on this side never pile up in one task.
    return b.select([q(k) for k in on]).distinct()


def anti_join(a: DataFrame, b: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``a`` with no match in ``b``."""
    if null_safe:
        return null_safe_join(a, _keys_of(b, on), on, "left_anti")
    return a.join(_keys_of(b, on), list(on), "left_anti")


def semi_join(a: DataFrame, b: DataFrame, on: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Rows of ``a`` with a match in ``b``; never multiplies ``a``'s rows."""
    if null_safe:
        return null_safe_join(a, _keys_of(b, on), on, "left_semi")
    return a.join(_keys_of(b, on), list(on), "left_semi")


def restrict_to_ids(df: DataFrame, col: str, ids: DataFrame, id_col: str | None = None) -> DataFrame:
    """``WHERE col IN (ids)``: a semi join, so null never matches and no row is repeated."""
    id_col = id_col or ids.columns[0]
    return df.join(ids.select(q(id_col).alias("__id")).distinct(), q(col) == q("__id"), "left_semi")


def only_referenced(tables: Mapping[str, tuple[DataFrame, str]], base: DataFrame, few: int = 1_000_000) -> dict[str, DataFrame]:
    """Large tables cut down to the rows that a small ``base`` points at, for left joins onto them: ``{column of base: (table,
    its key)}``. Up to ``few`` rows of ``base``, its ids go to every task and filter each table where it is read, so its
    other rows are never shuffled. Beyond, the tables stay as they are."""
    if base.count() > few:
        return {fk: table for fk, (table, _) in tables.items()}
    return {fk: table.join(F.broadcast(base.select(q(fk).alias("__wanted")).distinct()), q(key) == q("__wanted"), "left_semi")
            for fk, (table, key) in tables.items()}


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows matching a composite, nullable key set (null matches null)."""
    return semi_join(df, keys, on, null_safe=True)


def lookup_join(df: DataFrame, lookup: DataFrame, fk: Column | str, alias: str, key: str = "Id",
                value: str = "Description") -> DataFrame:
    """Left join one lookup on ``fk = lookup.key`` and add its ``value`` as ``alias``.

    The lookup's key is its unique id, so decoding never multiplies rows."""
    fk_col = q(fk) if isinstance(fk, str) else fk
    tag = f"__lk_{alias}"
    lk = lookup.select(q(key).alias(tag + "_k"), q(value).alias(tag + "_v"))
    out = df.join(lk, fk_col == q(tag + "_k"), "left").drop(tag + "_k")
    return out.withColumnRenamed(tag + "_v", alias)


def decode_lookups(df: DataFrame, lookup: DataFrame, columns: Mapping[str, str], key: str = "Id",
                   value: str = "Description") -> DataFrame:
    """Decode several id columns through one lookup: ``{id_column: output_name}``. Unknown or
    null ids give null."""
    lk = lookup.select(q(key).alias("__k"), q(value).alias("__v"))
    out = df
    for id_col, alias in columns.items():
        side = lk.select(q("__k").alias(f"__k_{alias}"), q("__v").alias(alias))
        out = out.join(side, q(id_col) == q(f"__k_{alias}"), "left").drop(f"__k_{alias}")
    return out


def expand_bridge(df: DataFrame, fk: str, bridge: DataFrame, bridge_key: str, bridge_value: str,
                  lookup: DataFrame, alias: str, key: str = "Id", value: str = "Description") -> DataFrame:
    """M:N expansion: one row per bridge row of the entity (repeats kept), decoded through the
    lookup; an entity with no bridge row keeps one row with a null value."""
    b = bridge.select(q(bridge_key).alias("__bk"), q(bridge_value).alias("__bv"))
    out = df.join(b, q(fk) == q("__bk"), "left").drop("__bk")
    out = lookup_join(out, lookup, "__bv", alias, key, value)
    return out.drop("__bv")


def enrich(base: DataFrame, joins: Sequence[tuple]) -> DataFrame:
    """A chain of left joins. Each step is ``(dimension, left_keys, right_keys, {dim_column:
    output_name})``: the dimension joins on the pairs of keys (single or composite) and only the
    named columns are kept, renamed. Steps may join on columns an earlier step added."""
    out = base
    for n, (dim, left_keys, right_keys, take) in enumerate(joins):
        left_keys = [left_keys] if isinstance(left_keys, str) else list(left_keys)
        right_keys = [right_keys] if isinstance(right_keys, str) else list(right_keys)
        tag = f"__e{n}_"
        side = dim.select(*[q(k).alias(tag + k) for k in right_keys], *[q(c).alias(a) for c, a in take.items()])
        cond = reduce(lambda x, y: x & y, [q(a) == q(tag + b) for a, b in zip(left_keys, right_keys)])
        out = out.join(side, cond, "left").drop(*[tag + k for k in right_keys])
    return out


def join_where_known(df: DataFrame, dim: DataFrame, fk: str, key: str, take: Mapping[str, str], spread: str) -> DataFrame:
    """Left join on ``fk = key`` for an ``fk`` that is often null, adding ``{dim_column: output_name}``.

    Rows without an ``fk`` match nothing. They are dealt out by ``spread``, a column of many values, as
    the null key would send all of them to one task."""
    known = F.hash(q(fk)) % 1  # 0, though not to the optimizer, which would take a constant out of the key
    left = df.withColumn("__deal", F.when(q(fk).isNull(), F.hash(q(spread))).otherwise(known))
    right = dim.select(q(key).alias("__key"), (F.hash(q(key)) % 1).alias("__zero"), *[q(c).alias(a) for c, a in take.items()])
    return left.join(right, (q(fk) == q("__key")) & (q("__deal") == q("__zero")), "left").drop("__deal", "__key", "__zero")


def flag_new(current: DataFrame, previous: DataFrame | None, key: str, flag: str = "New") -> DataFrame:
    """Add ``flag`` = 1 when the row's key is absent from ``previous`` (null matches null), else
    null. ``previous`` is reduced to distinct keys first, so no row is multiplied; with no
    previous snapshot every row is new."""
    if previous is None:
        return current.withColumn(flag, F.lit(1).cast("int"))
    prev = previous.select(q(key).alias("__pk")).distinct().withColumn("__seen", F.lit(True))
    out = current.join(prev, q(key).eqNullSafe(q("__pk")), "left")
    return out.withColumn(flag, F.when(q("__seen").isNull(), F.lit(1)).cast("int")).drop("__pk", "__seen")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Concatenate by column name."""
    return reduce(lambda a, b: a.unionByName(b), list(dfs))
