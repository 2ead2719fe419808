"""Replication: keep warehouse tables equal to their sources by full, keyed or change-based
refresh, logging every write and recording each round in the registry.

Every table write follows the same order: compute the new contents from the source and the
current version, write the parts that change (see ``sources.warehouse``), then commit the version together with its signed
copy-log entries (deletions negative, loads positive, zero included). A stop before the commit
leaves the old version readable and the watermark unadvanced, so a rerun redoes the table
without loading anything twice.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import config
from syncwright.functions.text import sanitize_text
from syncwright.operators.aggregates import last_copy
from syncwright.operators.relational import q
from syncwright.operators.schema import column_catalog, compare_schemas
from syncwright.operators.sync import (SyncPlan, changed_cases_from_audit, changed_ids_from_audit,
                                       changed_ids_from_parent, classify_refresh, full_refresh, signed_entries,
                                       sync_by_changes, sync_by_keys, update_registry)
from syncwright.plans.common import cause_lines, load, load_present
from syncwright.session import fresh_folder
from syncwright.sources.tables import SOURCE_TABLE_NAMES, declared_schema, read_table
from syncwright.sources.warehouse import StagedVersion, Warehouse, bucket_of

REGISTRY = "table_registry"


@dataclass
class TableOutcome:
    table: str
    mode: str
    deleted: int
    loaded: int
    target_rows: int
    source_rows: int | None = None
    note: str | None = None
    minutes: float | None = None


def stage_full_refresh(wh: Warehouse, table: str, source: DataFrame, keys: Sequence[str] | None = None) -> tuple[StagedVersion, int]:
    """Write a full refresh's new version (uncommitted), in buckets of ``keys`` (see ``sync_keys``) if it is large;
    returns it and the current version's row count, the rows the commit will log as deleted."""
    current = wh.read(table)
    previous_rows = current.count() if current is not None else 0
    # Cleaning keeps every row, so the new version has the source's row count.
    return wh.stage(table, full_refresh(source), rows=source.count(), keys=keys or sync_keys(source.columns, "Id")), previous_rows


def commit_full_refresh(wh: Warehouse, staged: StagedVersion, previous_rows: int, as_of: datetime) -> TableOutcome:
    wh.commit(staged, signed_entries(staged.table, previous_rows, staged.rows, as_of))
    return TableOutcome(staged.table, "full", previous_rows, staged.rows, staged.rows, staged.rows)


def full_refresh_table(wh: Warehouse, table: str, source: DataFrame, as_of: datetime, keys: Sequence[str] | None = None) -> TableOutcome:
    """Replace ``table`` with the whole cleaned source."""
    staged, previous_rows = stage_full_refresh(wh, table, source, keys)
    return commit_full_refresh(wh, staged, previous_rows, as_of)


def _stage(wh: Warehouse, table: str, plan: SyncPlan, rows: int | None) -> StagedVersion:
    """Write what ``plan`` changes: the buckets that lose or gain rows, or a table of one part as a whole."""
    state = wh.state(table)
    if state is None or state.buckets <= 1:
        return wh.stage(table, plan.target, rows=rows, keys=state.keys if state else ())
    moved = plan.leaving.select(*state.keys).union(plan.loaded.select(*state.keys))
    buckets = [r[0] for r in moved.select(bucket_of(state.keys, state.buckets)).distinct().collect()]
    return wh.stage_buckets(table, plan.stay(wh.read_buckets(table, buckets)).unionByName(plan.loaded), buckets)


def _apply(wh: Warehouse, table: str, plan: SyncPlan, mode: str, as_of: datetime,
           markers: tuple[str, ...] = ()) -> TableOutcome:
    # The counts and the new contents share the key comparison; keep it on the executors
    # (memory, spilling to disk) for both instead of computing it twice.
    with plan.persisted():
        totals = plan.totals()  # read against the current version, before it is replaced
        deleted, loaded = int(totals["deleted"]), int(totals["loaded"])
        known = totals.get("target_rows")
        rows = known - deleted + loaded if known is not None else None
        staged = None
        if deleted or loaded or not wh.exists(table):
            staged = _stage(wh, table, plan, rows)
            rows = staged.rows
    wh.commit(staged, signed_entries(table, deleted, loaded, as_of), markers=markers)
    return TableOutcome(table, mode, deleted, loaded, wh.read(table).count() if rows is None else rows, totals.get("source_rows"))


def key_sync_table(wh: Warehouse, table: str, source: DataFrame, keys: Sequence[str], as_of: datetime) -> TableOutcome:
    """Reload the key groups whose row counts differ and drop keys gone from the source. The
    source is cleaned before comparing, so keys holding a tab or line break compare equal to
    their warehouse copies."""
    clean = sanitize_text(source)
    target = wh.read(table, clean.schema)
    return _apply(wh, table, sync_by_keys(clean, target, keys), "keys", as_of)


def change_sync_table(wh: Warehouse, table: str, source: DataFrame, id_col: str, ids: DataFrame,
                      as_of: datetime, markers: tuple[str, ...] = ()) -> TableOutcome:
    """Replace the target rows whose ``id_col`` is among ``ids`` with the source's rows. Where the table is
    stored by ``id_col``, only the buckets of these ids are read."""
    clean = sanitize_text(source)
    ids = ids.distinct().persist(StorageLevel.MEMORY_AND_DISK)  # needed for buckets, counts and contents
    try:
        target = wh.read(table, clean.schema)
        buckets = wh.touched_buckets(table, ids, [id_col])
        if buckets is not None:
            target = wh.read_buckets(table, buckets)
        return _apply(wh, table, sync_by_changes(clean, target, id_col, ids), "changes", as_of, markers)
    finally:
        ids.unpersist()


def record_round(wh: Warehouse, outcomes: Sequence[TableOutcome], as_of: datetime,
                 registry_keys: Mapping[str, tuple[str, str]],
                 starts: Mapping[str, datetime | None] | None = None) -> None:
    """Write the registry's next version: both row counts of every table present, the start time of
    synced ones (others keep theirs, given in ``starts``), and ``last_update_datetime = as_of`` for
    every row."""
    spark = wh.spark
    rows = [(*registry_keys[o.table], o.source_rows, o.target_rows,
             (starts or {}).get(o.table) if o.mode == "skip" else as_of) for o in outcomes
            if o.table in registry_keys and o.mode in ("full", "keys", "changes", "skip")]
    updates = spark.createDataFrame(rows, "from_schema string, from_table string, from_rows bigint, "
                                          "to_rows bigint, copy_start_datetime timestamp_ntz")
    registry = update_registry(wh.read(REGISTRY), updates, as_of)
    wh.replace(REGISTRY, registry, count=False)


def _single_table_job(spark: SparkSession, source_dir: str, table: str, name: str, run, as_of: datetime,
                      warehouse: str | None) -> DataFrame:
    wh = Warehouse(spark, warehouse or fresh_folder(spark, "warehouse"))
    if not wh.exists(REGISTRY):
        wh.replace(REGISTRY, read_table(spark, source_dir, "table_registry"), count=False)
    source = read_table(spark, source_dir, table)
    outcome = run(wh, name, source)
    if outcome.source_rows is None:
        outcome.source_rows = source.count()
    record_round(wh, [outcome], as_of, {name: _registry_key(wh, name)})
    return wh.read(name)


def _registry_key(wh: Warehouse, name: str) -> tuple[str, str]:
    row = wh.read(REGISTRY).filter(q("from_table") == name).select("from_schema", "from_table").limit(1).collect()
    return (row[0]["from_schema"], row[0]["from_table"]) if row else ("dbo", name)


def full_refresh_tox_results_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                                 warehouse: str | None = None) -> DataFrame:
    """Fully refresh the warehouse copy of the lab results; returns the new target."""
    return _single_table_job(spark, source_dir, "tox_results", "ToxResults",
                             lambda wh, n, s: full_refresh_table(wh, n, s, as_of), as_of, warehouse)


def full_refresh_narratives_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    """Fully refresh the warehouse copy of the narratives; returns the new target."""
    return _single_table_job(spark, source_dir, "narratives", "Narratives",
                             lambda wh, n, s: full_refresh_table(wh, n, s, as_of), as_of, warehouse)


CLEAN_SQL = "replace(replace(replace(replace({c}, chr(13), ';'), chr(10), ';'), chr(9), ';'), chr(8217), ';')"


def cleaned_select_sql(table: str, columns: Sequence[tuple[str, str]]) -> str:
    """SQL giving a full refresh's result, for checking it: the table with every string column cleaned."""
    cols = ", ".join(CLEAN_SQL.format(c=f'"{n}"') + f' AS "{n}"' if t == "string" else f'"{n}"' for n, t in columns)
    return f"SELECT {cols} FROM {table}"


FULL_REFRESH_TOX_RESULTS_SQL = cleaned_select_sql("tox_results", [
    (f.name, f.dataType.simpleString()) for f in declared_schema("tox_results").fields])
FULL_REFRESH_NARRATIVES_SQL = cleaned_select_sql("narratives", [
    (f.name, f.dataType.simpleString()) for f in declared_schema("narratives").fields])


def changes_ids_for(audits: DataFrame, source: DataFrame, schema: str, table: str, id_column: str | None,
                    watermark: datetime, hours: int, cap: int | None,
                    death_records: DataFrame | None = None) -> tuple[str, DataFrame] | None:
    """Pick the change feed of a table: the audit feed by table name for the ``dbo`` schema,
    else the time its death record was modified when it has ``DeathRecord_ID`` (its own column or, for
    child tables, that of ``death_records``), else case numbers audited in any table when it has
    ``CaseNum``. None when no feed applies."""
    if schema == "dbo" and id_column and id_column in source.columns:
        ids = changed_ids_from_audit(audits, watermark, hours, cap, table).select("TableId")
        return id_column, ids
    parent = source if "ModifiedDateTime" in source.columns else death_records
    if "DeathRecord_ID" in source.columns and parent is not None:
        return "DeathRecord_ID", changed_ids_from_parent(parent, "DeathRecord_ID", "ModifiedDateTime", watermark, hours)
    if "CaseNum" in source.columns:
        return "CaseNum", changed_cases_from_audit(audits, watermark, hours, cap)
    return None


def sync_keys(columns: Sequence[str], id_column: str | None) -> list[str]:
    """Keys of a keyed sync: the declared id column, else the record id and case number where the table
    has them, else the whole row."""
    if id_column in columns:
        return [id_column]
    return [c for c in ("DeathRecord_ID", "CaseNum") if c in columns] or list(columns)


def _source_name() -> Column:
    """A registered source table with its schema."""
    return F.concat_ws(".", "from_schema", "from_table")


def _with_live_counts(spark: SparkSession, registry: DataFrame, sources: Mapping[str, DataFrame],
                      targets: Mapping[str, DataFrame | None], parallelism: int) -> DataFrame:
    """``registry`` with the row counts that both sides have now, for every table present."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = pool.map(lambda n: (n, sources[n].count(), targets[n].count() if targets[n] is not None else 0), sources)
        live = spark.createDataFrame(list(counts), "__n string, __from bigint, __to bigint")
    joined = registry.join(live, _source_name() == q("__n"), "left")
    return joined.withColumns({"from_rows": F.coalesce("__from", "from_rows"), "to_rows": F.coalesce("__to", "to_rows")}).select(registry.columns)


def sync_tables(spark: SparkSession, wh: Warehouse, sources: Mapping[str, DataFrame], audits: DataFrame,
                as_of: datetime, max_rounds: int = config.MAX_SYNC_ROUNDS, hours: int = config.LOOKBACK_HOURS,
                cap: int | None = None, parallelism: int = 4) -> DataFrame:
    """Bring every registered table in step with its source (``sources`` maps registry table
    names, with or without their schema, to DataFrames), in up to ``max_rounds`` rounds; round one visits
    every table, later rounds only those whose counts still differ. Per round, each table's mode comes from the
    row counts that source and target have at that moment and the registry's flags and ages (see
    ``refresh_mode``); tables sync concurrently, each as its own Spark jobs, into the registered target schema
    and table, and the registry is recorded once per round. ``cap`` limits the audit rows that change-based sync
    looks at; without one, no change in the lookback is missed. Returns one status row per table and round, with
    the minutes it took."""
    statuses = []
    pending = None
    for round_no in range(1, max_rounds + 1):
        registry = wh.read(REGISTRY)
        listed = registry.select(_source_name().alias("name"), "from_schema", "from_table", "to_schema", "to_table", "id_column", "copy_start_datetime")
        tables = {r["name"]: r.asDict() for r in listed.collect() if pending is None or r["name"] in pending}  # one row per registered table
        present = {n: sources.get(n, sources.get(r["from_table"])) for n, r in tables.items()}
        present = {n: s for n, s in present.items() if s is not None}
        targets = {n: wh.read(_target(tables[n])) for n in present}
        equal = compare_schemas(column_catalog(spark, {n: sanitize_text(s) for n, s in present.items()}),
                                column_catalog(spark, {n: t for n, t in targets.items() if t is not None}),
                                list(present)).withColumnRenamed("table_name", "__t")
        reg = _with_live_counts(spark, registry, present, targets, parallelism).join(equal, _source_name() == q("__t"), "left")
        plan = classify_refresh(reg, as_of, round_no, F.coalesce(q("schemas_equal"), F.lit(True)))
        modes = {r["name"]: r["mode"] for r in plan.select(_source_name().alias("name"), "mode").collect()}
        copy_marks = {r["table_name"]: r["watermark"] for r in last_copy(wh.copy_log()).collect()}

        def run(name):
            started = time.monotonic()
            out = sync_one(name, tables[name], modes[name])
            out.table, out.minutes = name, (time.monotonic() - started) / 60
            return out

        def sync_one(name, r, mode):
            source, target = present.get(name), _target(r)
            if source is None:
                return TableOutcome(name, "absent", 0, 0, 0, None, "no source data")
            if mode == "changes":
                mark = copy_marks.get(r["to_table"])
                feed = None if mark is None else changes_ids_for(
                    audits, source, r["from_schema"], r["from_table"], r["id_column"], mark, hours, cap, sources.get("DeathRecord"))
                if mark is None:
                    mode = "full"
                elif feed is None:
                    return TableOutcome(name, "error", 0, 0, 0, None, "no change feed applies")
            keys = sync_keys(source.columns, r["id_column"])
            if mode == "full":
                out = full_refresh_table(wh, target, source, as_of, keys)
            elif mode == "keys":
                out = key_sync_table(wh, target, source, keys, as_of)
            elif mode == "changes":
                id_col, ids = feed
                out = change_sync_table(wh, target, source, id_col, ids, as_of)
            else:
                t = wh.read(target)
                out = TableOutcome(name, "skip", 0, 0, t.count() if t is not None else 0)
            if out.source_rows is None:
                out.source_rows = source.count()
            return out

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            outcomes = list(pool.map(run, tables))
        keys = {n: (r["from_schema"], r["from_table"]) for n, r in tables.items()}
        record_round(wh, outcomes, as_of, keys, {n: r["copy_start_datetime"] for n, r in tables.items()})
        statuses += [{"round": round_no, **asdict(o), "table": tables[o.table]["from_table"]} for o in outcomes]
        pending = {o.table for o in outcomes if o.source_rows is not None and o.source_rows != o.target_rows}
        if not pending:
            break
    return spark.createDataFrame(
        [(s["round"], s["table"], s["mode"], s["deleted"], s["loaded"], s["source_rows"], s["target_rows"], s["note"], s["minutes"])
         for s in statuses],
        "round int, table_name string, mode string, rows_deleted bigint, rows_loaded bigint, "
        "source_rows bigint, target_rows bigint, note string, minutes double")


def _target(registered: Mapping[str, str]) -> str:
    return f"{registered['to_schema']}.{registered['to_table']}"


def sync_all_tables_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Sync every registered table whose source is present into a warehouse seeded with the given
    registry and copy-log history; returns the per-round status rows."""
    wh = Warehouse(spark, warehouse or fresh_folder(spark, "warehouse"))
    t = load(spark, source_dir, ["table_registry", "copy_log", "audits"])
    if not wh.exists(REGISTRY):
        wh.replace(REGISTRY, t["table_registry"], count=False)
        wh.import_copy_log(t["copy_log"])
    sources = {name: read_table(spark, source_dir, table) for name, table in SOURCE_TABLE_NAMES.items()}
    sources |= load_present(spark, source_dir, {"Addresses": "addresses", "People": "people", "DeathRecord": "death_record"})
    if "DeathRecord" in sources:  # the warehouse keeps cause lines as a table of their own
        sources["DeathRecordCauses"] = cause_lines(sources["DeathRecord"])
        sources["DeathRecord"] = sources["DeathRecord"].drop("Causes")
    return sync_tables(spark, wh, sources, t["audits"], as_of)
