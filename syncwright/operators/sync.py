"""Table sync and reconciliation as DataFrame operators.

Each operator returns the new target as a lazy DataFrame; nothing is collected to the driver
except one-row counts. Writing the result as a new version is left to the warehouse
(``syncwright.sources.warehouse``), which switches readers over only after the write succeeded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwright.functions.clock import lookback_start, wall_clock, wall_micros
from syncwright.functions.text import sanitize_text
from syncwright.operators.aggregates import key_counts
from syncwright.operators.relational import anti_join, null_safe_join, q, semi_join, union_all
from syncwright.operators.topk import most_recent

AUDIT_TIE_BREAK = ("TableName", "TableId", "CaseNumber")


def full_refresh(source: DataFrame) -> DataFrame:
    """The new target of a full refresh: the whole source with its text cleaned."""
    return sanitize_text(source)


def key_count_pairs(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key value of either side with its row counts ``source_count`` and ``target_count``
    (0 when absent); null keys are one value. Counts are combined map-side, so a hot key is one
    row before the join."""
    keys = list(keys)
    s = key_counts(source, keys, "source_count")
    t = key_counts(target, keys, "target_count")
    joined = null_safe_join(s, t, keys, "full")
    sc = F.coalesce(q("source_count"), F.lit(0)).cast("bigint")
    tc = F.coalesce(q("target_count"), F.lit(0)).cast("bigint")
    return joined.select(*[q(k) for k in keys], sc.alias("source_count"), tc.alias("target_count"))


def key_diff(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values whose row counts differ between source and target (null keys are one value),
    with ``source_count``, ``target_count`` (0 when absent) and the ``action`` each needs:
    ``delete`` (gone from the source), ``load`` (new) or ``reload``."""
    return (key_count_pairs(source, target, keys).filter(q("source_count") != q("target_count"))
            .withColumn("action", F.when(q("source_count") == 0, "delete")
                        .when(q("target_count") == 0, "load").otherwise("reload")))


@dataclass
class SyncPlan:
    """A sync's new target plus a one-row DataFrame ``(deleted, loaded)`` counting the target
    rows it removes and the source rows it loads. Both are lazy and read the old target, so the
    counts must be taken before the new version replaces it."""
    target: DataFrame
    counts_df: DataFrame
    shared: DataFrame | None = None  # the key comparison both depend on
    leaving: DataFrame | None = None  # target rows that go
    loaded: DataFrame | None = None  # source rows that come
    stay: Callable[[DataFrame], DataFrame] | None = None  # those of some target rows that stay

    @contextmanager
    def persisted(self):
        """Keep the shared key comparison on the executors while counts and contents are
        computed; released afterwards. Lost blocks are recomputed from lineage."""
        if self.shared is None:
            yield self
            return
        self.shared.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            self.shared.unpersist()

    def counts(self) -> tuple[int, int]:
        row = self.totals()
        return int(row["deleted"] or 0), int(row["loaded"] or 0)

    def totals(self) -> dict:
        """``deleted`` and ``loaded``, plus ``source_rows`` and ``target_rows`` (of the current
        target) when the plan computes them in the same pass."""
        if not hasattr(self, "_totals"):
            self._totals = self.counts_df.collect()[0].asDict()
        return self._totals


def delete_keys(target: DataFrame, keys: DataFrame, on: Sequence[str]) -> SyncPlan:
    """Remove every target row whose key (null matching null) is listed in ``keys``; the plan
    counts the rows removed."""
    kept = anti_join(target, keys, on)
    removed = semi_join(target, keys, on).agg(F.count(F.lit(1)).alias("deleted"))
    return SyncPlan(kept, removed.withColumn("loaded", F.lit(0).cast("bigint")))


def sync_by_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> SyncPlan:
    """Keyed sync: for each key value compare row counts; equal counts keep the target's rows,
    different counts replace them with the source's (possibly none). Null matches null."""
    keys = list(keys)
    pairs = key_count_pairs(source, target, keys)
    differ = q("source_count") != q("target_count")
    changed = pairs.filter(differ).select(*[q(k) for k in keys])
    loaded = semi_join(source, changed, keys)
    stay = lambda rows: anti_join(rows, changed, keys)

    def total(col, cond=None):
        v = q(col) if cond is None else F.when(cond, q(col))
        return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")
    counts = pairs.agg(total("target_count", differ).alias("deleted"), total("source_count", differ).alias("loaded"),
                       total("source_count").alias("source_rows"), total("target_count").alias("target_rows"))
    return SyncPlan(stay(target).unionByName(loaded), counts, pairs, semi_join(target, changed, keys), loaded, stay)


def sync_by_changes(source: DataFrame, target: DataFrame, id_col: str, ids: DataFrame) -> SyncPlan:
    """Change-based sync: target rows whose ``id_col`` is among ``ids`` are removed and the
    source's rows with those ids loaded. Rows with a null id are never touched."""
    id_frame = ids.select(q(ids.columns[0]).alias("__changed")).distinct()
    match = q(id_col) == q("__changed")
    stay = lambda rows: rows.join(id_frame, match, "left_anti")
    leaving = target.join(id_frame, match, "left_semi")
    loaded = source.join(id_frame, match, "left_semi")
    tagged = (leaving.select(F.lit(1).alias("__d"), F.lit(0).alias("__l"))
              .unionByName(loaded.select(F.lit(0).alias("__d"), F.lit(1).alias("__l"))))
    counts = tagged.agg(F.coalesce(F.sum("__d"), F.lit(0)).cast("bigint").alias("deleted"),
                        F.coalesce(F.sum("__l"), F.lit(0)).cast("bigint").alias("loaded"))
    return SyncPlan(stay(target).unionByName(loaded), counts, None, leaving, loaded, stay)


def audit_window(audit: DataFrame, watermark: datetime, hours: int, cap: int | None,
                 require_table: bool = False) -> DataFrame:
    """Audit rows inside the lookback among the ``cap`` newest (dte descending; ties by table
    name, id and case number, nulls first).

    Taking the newest ``cap`` rows and then keeping those in the lookback gives the same rows as
    keeping the lookback first and then taking the newest ``cap``, because every row in the
    lookback is newer than every row outside it. So the lookback runs first, as a range filter
    that reaches the Parquet scan."""
    rows = audit.filter(q("TableName").isNotNull()) if require_table else audit
    rows = rows.filter(q("dte") >= wall_clock(lookback_start(watermark, hours)))
    return most_recent(rows, "dte", cap, AUDIT_TIE_BREAK)


def changed_ids_from_audit(audit: DataFrame, watermark: datetime, hours: int, cap: int | None,
                           table: str | None = None) -> DataFrame:
    """Distinct ``(TableName, TableId)`` the feed marks as changed, under the cap; the cap applies
    before the optional per-table filter."""
    rows = audit_window(audit, watermark, hours, cap, require_table=True)
    if table is not None:
        rows = rows.filter(q("TableName") == F.lit(table))
    return rows.filter(q("TableId").isNotNull()).select("TableName", "TableId").distinct()


def changed_cases_from_audit(audit: DataFrame, watermark: datetime, hours: int, cap: int | None) -> DataFrame:
    """Distinct case numbers, as stored, audited in any table within the lookback, under the cap."""
    rows = audit_window(audit, watermark, hours, cap)
    return rows.filter(q("CaseNumber").isNotNull()).select("CaseNumber").distinct()


def changed_ids_from_parent(parent: DataFrame, id_col: str, modified: str, watermark: datetime,
                            hours: int) -> DataFrame:
    """Distinct ids of parent rows modified within the lookback; no cap."""
    start = wall_clock(lookback_start(watermark, hours))
    return (parent.filter(q(modified).isNotNull() & (q(modified) >= start))
            .select(q(id_col)).distinct())


def check_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table pair: source and target row counts and whether they are equal."""
    parts = []
    for name, (src, tgt) in pairs.items():
        for side, df in (("source_rows", src), ("target_rows", tgt)):
            parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
    counts = union_all(parts).groupBy("table_name").agg(
        *[F.sum(F.when(q("side") == side, q("n"))).cast("bigint").alias(side) for side in ("source_rows", "target_rows")])
    return counts.withColumn("counts_equal", q("source_rows") == q("target_rows"))


def out_of_sync(registry: DataFrame) -> DataFrame:
    """Registry rows whose recorded counts are both known and differ."""
    return (registry.filter(q("from_rows").isNotNull() & q("to_rows").isNotNull()
                            & (q("from_rows") != q("to_rows")))
            .select("from_schema", "from_table", "to_table", "from_rows", "to_rows")
            .orderBy("from_schema", "from_table"))


_HOUR_MICROS = 3_600_000_000


def refresh_mode(as_of: datetime, round_no: int, schemas_equal: Column | None = None,
                 rebuild_hours: int = 6, rebuild_days: int = 30) -> Column:
    """Refresh mode of a registry row; the first rule that holds wins:

    1. round three or later: ``keys``;
    2. schemas differ, age over ``rebuild_days`` (a null time counts as older), or an empty
       target: ``full``;
    3. ``replace_table`` and (age over ``rebuild_hours`` or counts differ): ``full``;
    4. ``replace_updated``: ``changes``; 5. ``replace_keys``: ``keys``; 6. otherwise ``skip``.

    Age is ``as_of`` minus ``last_update_datetime``; comparisons are strict."""
    age = wall_micros(wall_clock(as_of)) - wall_micros(q("last_update_datetime"))
    too_old = q("last_update_datetime").isNull() | (age > F.lit(rebuild_days * 24 * _HOUR_MICROS))
    stale = age > F.lit(rebuild_hours * _HOUR_MICROS)
    differ = (q("from_rows").isNull() | q("to_rows").isNull() | (q("from_rows") != q("to_rows")))
    schema_bad = (~schemas_equal) if schemas_equal is not None else F.lit(False)
    rule = F.when(F.lit(round_no >= 3), "keys")
    rule = rule.when(schema_bad | too_old | (F.coalesce(q("to_rows") == 0, F.lit(False))), "full")
    rule = rule.when(q("replace_table") & (F.coalesce(stale, F.lit(False)) | differ), "full")
    rule = rule.when(q("replace_updated"), "changes").when(q("replace_keys"), "keys")
    return rule.otherwise("skip")


def age_hours(as_of: datetime) -> Column:
    micros = wall_micros(wall_clock(as_of)) - wall_micros(q("last_update_datetime"))
    return (micros.cast("double") / F.lit(float(_HOUR_MICROS)))


def classify_refresh(registry: DataFrame, as_of: datetime, round_no: int = 1,
                     schemas_equal: Column | None = None) -> DataFrame:
    """One row per registry row: ``from_schema``, ``from_table``, ``mode`` and ``age_hours``."""
    return registry.select("from_schema", "from_table",
                           refresh_mode(as_of, round_no, schemas_equal).alias("mode"),
                           age_hours(as_of).alias("age_hours"))


def signed_entries(table: str, deleted: int, loaded: int, at: datetime) -> list[tuple]:
    """Log entries of one write: deletions negative (only when any), loads positive, zero included. The log
    names tables without their schema."""
    table = table.rsplit(".", 1)[-1]
    return ([(table, -int(deleted), at)] if deleted > 0 else []) + [(table, int(loaded), at)]


def copy_log_rows(spark, table: str, deleted: int, loaded: int, at: datetime) -> DataFrame:
    """``signed_entries`` as rows."""
    return spark.createDataFrame(signed_entries(table, deleted, loaded, at), "table_name string, copy_rows bigint, copy_datetime timestamp_ntz")


def update_registry(registry: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """New registry version: for tables in ``updates`` (``from_schema``, ``from_table`` and any of
    ``from_rows``, ``to_rows``, ``copy_start_datetime``) set those values; every row gets
    ``last_update_datetime = as_of``. Row count and keys are unchanged."""
    keys = ["from_schema", "from_table"]
    settable = [c for c in ("from_rows", "to_rows", "copy_start_datetime") if c in updates.columns]
    upd = updates.select(*keys, *[q(c).alias("__u_" + c) for c in settable], F.lit(True).alias("__u_hit"))
    joined = registry.join(upd, keys, "left")
    out = []
    for c in registry.columns:
        if c == "last_update_datetime":
            out.append(wall_clock(as_of).alias(c))
        elif c in settable:
            out.append(F.when(q("__u_hit"), q("__u_" + c)).otherwise(q(c)).alias(c))
        else:
            out.append(q(c))
    return joined.select(out)
