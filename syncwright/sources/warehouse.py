"""A Parquet warehouse whose tables change by switching written parts.

Parquet has no in-place delete or merge. A table with a key is stored in hash buckets of it, so a change
writes the buckets that it touches anew, each to a fresh folder, and leaves the others where they are. One
commit, a small file added to the commit log, then switches them all. It names the new folders and carries
the copy-log entries of that write. Readers take, for each part of a table, the folder of its newest commit. So:

* a run that stops before its commit leaves the previous version readable and the copy log (and
  with it the table's watermark) unadvanced; a rerun simply redoes the table;
* the copy-log entries of a write appear exactly when its data does.

Layout under the warehouse root::

    data/<table>/<stamp>-<id>/   one folder per write, with a folder for each bucket where there are several
    commits/<seq>/               append-only commit log, one folder per commit

Tables may be named with their schema (``wh.Cases``). A name without one finds the table if only one schema
has it.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = ("seq BIGINT, kind STRING, table_name STRING, part STRING, folder STRING, part_rows BIGINT, layout STRING, "
                 "copy_rows BIGINT, copy_datetime TIMESTAMP_NTZ")
COPY_LOG_DDL = "table_name STRING, copy_rows BIGINT, copy_datetime TIMESTAMP_NTZ"
ROWS_PER_BUCKET = 2_000_000
MOST_BUCKETS = 10_000  # beyond, buckets grow; readers list one folder for each
BUCKET = "__bucket"

_seq_lock = threading.Lock()
_last_seq = [0]


def next_seq() -> int:
    """Strictly increasing commit sequence numbers (nanosecond clock) within this process."""
    with _seq_lock:
        _last_seq[0] = max(_last_seq[0] + 1, time.time_ns())
        return _last_seq[0]


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key, null included. Numbers of any width hash alike."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`").cast("string") for k in keys]), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Part:
    folder: str | None  # None: no rows
    rows: int | None
    seq: int


@dataclass(frozen=True)
class TableState:
    """A table as its newest commits have it: the parts by bucket or key value, or under None if it is one."""
    parts: dict[str | None, Part]
    seq: int
    schema: StructType | None = None
    keys: tuple[str, ...] = ()
    buckets: int = 1  # 0: named parts, which grow in number

    @property
    def rows(self) -> int | None:
        counts = [p.rows for p in self.parts.values()]
        return None if None in counts else sum(counts)


@dataclass(frozen=True)
class StagedVersion:
    """A written but not yet committed change of a table."""
    table: str
    folder: str
    rows: int | None  # of the whole table once this is committed
    base: int | None = None  # the commit that it was made from
    parts: dict[str, Part] = field(default_factory=dict)
    layout: str | None = None  # None: only ``parts`` change


class CompetingCommit(RuntimeError):
    """Another writer has changed the table since a write started from it."""


class Warehouse:
    """Versioned Parquet tables plus the copy log, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_bucket = rows_per_bucket
        self._read: dict[str, TableState | None] = {}  # each table as last read

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.commits_path}/*")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _find(self, commits: DataFrame, table: str) -> tuple[str, list]:
        """The stored name that ``table`` stands for, and the newest entry of each of its parts."""
        plain = table.rsplit(".", 1)[-1]
        mine = commits.filter(F.col("kind").isin("version", "part") & (F.element_at(F.split("table_name", r"\."), -1) == plain))
        newest = F.max(F.struct("seq", "folder", "part_rows", "layout")).alias("entry")
        rows = mine.groupBy("table_name", "part").agg(newest).select("table_name", "part", "entry.*")
        rows = rows.withColumn("changed", F.max("seq").over(Window.partitionBy("table_name")))
        rows = rows.filter("part is null or folder is not null").collect()  # one row for each part that has rows
        names = {r["table_name"] for r in rows}
        if table not in names and names:
            names = {n for n in names if table == plain or n == plain}
            if len(names) > 1:
                raise ValueError(f"{table} is in several schemas: {sorted(names)}")
            table = names.pop() if names else table
        return table, [r for r in rows if r["table_name"] == table]

    def state(self, table: str) -> TableState | None:
        """The table's current parts, or None if there is no such table."""
        return self._state(table)[1]

    def _state(self, table: str) -> tuple[str, TableState | None]:
        commits = self._commits()
        if commits is None:
            return table, None
        table, rows = self._find(commits, table)
        whole = next((r for r in rows if r["part"] is None), None)
        since = whole["seq"] if whole else 0
        parts = {r["part"]: Part(r["folder"], r["part_rows"], r["seq"]) for r in rows if r["part"] is not None and r["seq"] >= since}
        if whole is None:
            return table, TableState(parts, rows[0]["changed"]) if parts else None
        if whole["folder"] is None:
            return table, None
        layout = json.loads(whole["layout"])
        if layout["buckets"] == 1:
            parts = {None: Part(whole["folder"], whole["part_rows"], since)}
        return table, TableState(parts, whole["changed"], StructType.fromJson(layout["schema"]), tuple(layout["keys"]), layout["buckets"])

    def has_marker(self, marker: str) -> bool:
        """Whether a commit carried ``marker`` (e.g. a stream batch already applied)."""
        commits = self._commits()
        if commits is None:
            return False
        return commits.filter((F.col("kind") == "marker") & (F.col("table_name") == marker)).limit(1).count() > 0

    def exists(self, table: str) -> bool:
        return self.state(table) is not None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame | None:
        """The table's current version, or an empty table of ``schema`` (None without one)."""
        table, state = self._state(table)
        self._read[table] = state
        if state is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self._parts(state, state.parts)

    def read_buckets(self, table: str, buckets: Iterable[int]) -> DataFrame:
        """Some buckets of a table, as they were when it was last read."""
        state = self._read[self._state(table)[0]]
        return self._parts(state, map(str, buckets))

    def _parts(self, state: TableState, names: Iterable[str | None]) -> DataFrame:
        paths = [state.parts[n].folder for n in names if n in state.parts and state.parts[n].folder]
        return self.spark.read.schema(state.schema).parquet(*paths) if paths else self.spark.createDataFrame([], state.schema)

    def touched_buckets(self, table: str, rows: DataFrame, columns: Sequence[str]) -> list[int] | None:
        """The buckets that hold the keys in ``rows``, whose ``columns`` stand for the table's key; None if it has one
        part or another key."""
        state = self.state(table)
        if state is None or state.buckets <= 1 or state.keys != tuple(columns):
            return None
        return [r[0] for r in rows.select(bucket_of(rows.columns, state.buckets)).distinct().collect()]

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/data/{table}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"

    def _base(self, table: str, state: TableState | None) -> int | None:
        state = self._read.get(table, state)
        return state.seq if state else None

    def _write_buckets(self, df: DataFrame, folder: str, keys: Sequence[str], buckets: int) -> dict[str, Part]:
        """Write each bucket of ``df`` to a folder of its own. Spark splits large ones over several tasks and files."""
        df.withColumn(BUCKET, bucket_of(keys, buckets)).hint("rebalance", F.col(BUCKET)).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
        try:
            counts = self.spark.read.parquet(folder).groupBy(BUCKET).count().collect()
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            counts = []  # no rows, no files
        return {str(r[BUCKET]): Part(f"{folder}/{BUCKET}={r[BUCKET]}", r["count"], 0) for r in counts}

    def stage(self, table: str, df: DataFrame, rows: int | None = None, count: bool = True, keys: Sequence[str] = ()) -> StagedVersion:
        """Write ``df`` as a new, uncommitted version of ``table``. Its row count is ``rows`` when
        the caller knows it, else read back from the written files (Parquet footers) unless
        ``count`` is false. With ``keys`` and more rows than fit one bucket, it is stored in buckets."""
        table, state = self._state(table)
        folder = self._new_folder(table)
        if keys and rows is None:
            rows = df.count()
        buckets = min(MOST_BUCKETS, -(-rows // self.rows_per_bucket)) if keys and rows else 1
        parts = {}
        if buckets > 1:
            parts = self._write_buckets(df, folder, keys, buckets)
            rows = sum(p.rows for p in parts.values())
        else:
            df.write.mode("errorifexists").parquet(folder)
            if rows is None and count:
                rows = self.spark.read.parquet(folder).count()
        layout = json.dumps({"keys": list(keys), "buckets": buckets, "schema": df.schema.jsonValue()})
        return StagedVersion(table, folder, rows, self._base(table, state), parts, layout)

    def stage_buckets(self, table: str, df: DataFrame, buckets: Iterable[int]) -> StagedVersion:
        """Write ``df`` as the new contents of some ``buckets`` of a table, uncommitted. The others stay as they are."""
        table, state = self._state(table)
        folder = self._new_folder(table)
        parts = {str(b): Part(None, 0, 0) for b in buckets} | self._write_buckets(df.select(state.schema.names), folder, state.keys, state.buckets)
        rows = sum(p.rows for p in (state.parts | parts).values())
        return StagedVersion(table, folder, rows, self._base(table, state), parts)

    def create(self, table: str, schema: StructType) -> None:
        """Make an empty table of ``schema``, column metadata included, in place of any of that name. It can be written
        as a whole or grow by named parts."""
        layout = json.dumps({"keys": [], "buckets": 0, "schema": schema.jsonValue()})
        self._append([("version", table, None, self._new_folder(table), 0, layout, None, None)])
        self._read.pop(table, None)

    def stage_part(self, table: str, df: DataFrame, name: str) -> StagedVersion:
        """Write ``df`` as a named part of a table that ``create`` made, uncommitted. Its other parts stay as they are."""
        table, state = self._state(table)
        folder = self._new_folder(table)
        df.write.mode("errorifexists").parquet(folder)
        part = Part(folder, self.spark.read.parquet(folder).count(), 0)
        rows = None if state.rows is None else state.rows + part.rows
        return StagedVersion(table, folder, rows, self._base(table, state), {name: part})

    def commit(self, staged: StagedVersion | None, copy_entries: list[tuple] = (), markers: tuple[str, ...] = ()) -> None:
        """Atomically switch ``staged`` in and append its copy-log entries
        (``(table_name, copy_rows, copy_datetime)``) and any progress ``markers``, as one file of
        the commit log. Fails if the table has changed since ``staged`` was made from it."""
        rows = []
        if staged is not None:
            now = self.state(staged.table)
            if (now.seq if now else None) != staged.base:
                raise CompetingCommit(f"{staged.table} has a newer version than the one this write started from; run it again")
            if staged.layout:
                rows.append(("version", staged.table, None, staged.folder, staged.rows, staged.layout, None, None))
            rows += [("part", staged.table, name, p.folder, p.rows, None, None, None) for name, p in staged.parts.items()]
        rows += [("copy", t, None, None, None, None, int(n), at) for t, n, at in copy_entries]
        rows += [("marker", m, None, None, None, None, None, None) for m in markers]
        self._append(rows)
        if staged is not None:
            self._read.pop(staged.table, None)  # the next write starts from this one

    def _append(self, rows: list[tuple]) -> int:
        # Each commit is its own folder, so concurrent writers never share a temporary folder.
        seq = next_seq()
        frame = self.spark.createDataFrame([(seq, *r) for r in rows], COMMIT_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/{seq:020d}")
        return seq

    def switch_parts(self, table: str, parts: dict[str, tuple[str | None, int | None]]) -> None:
        """Make written folders, with their row counts, the current ones of named parts of ``table``, all at once. None drops a part."""
        self._append([("part", table, name, folder, rows, None, None, None) for name, (folder, rows) in parts.items()])

    def drop(self, table: str) -> None:
        """Retire a table: a commit with no folder makes readers see no table. Earlier versions'
        files stay where they are."""
        table, _ = self._state(table)
        self._append([("version", table, None, None, None, None, None, None)])
        self._read.pop(table, None)

    def replace(self, table: str, df: DataFrame, copy_entries: list[tuple] = (), count: bool = True, keys: Sequence[str] = ()) -> StagedVersion:
        """Write and commit a new version in one step."""
        staged = self.stage(table, df, count=count, keys=keys)
        self.commit(staged, copy_entries)
        return staged

    def import_copy_log(self, log: DataFrame) -> None:
        """Carry an existing copy log into this warehouse's log."""
        seq = next_seq()
        values = {"seq": F.lit(seq), "kind": F.lit("copy"), **{c: F.col(c) for c in ("table_name", "copy_rows", "copy_datetime")}}
        columns = [(values.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(COMMIT_SCHEMA)]
        log.select(columns).write.mode("errorifexists").parquet(f"{self.commits_path}/{seq:020d}")

    def copy_log(self) -> DataFrame:
        """All committed copy-log entries."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], COPY_LOG_DDL)
        return commits.filter(F.col("kind") == "copy").select("table_name", "copy_rows", "copy_datetime")
