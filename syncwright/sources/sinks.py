"""Publishing extracts and keeping dated snapshots."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from syncwright.functions.clock import date_from_name, format_time
from syncwright.sources.warehouse import Warehouse


def append_rows(df: DataFrame, target: str, fmt: str = "parquet", batch_size: int = 10_000,
                options: dict | None = None) -> None:
    """Append ``df`` to a table, matching columns by name. ``target`` is a path for file formats,
    or a table name for ``fmt="jdbc"`` (where ``batch_size`` rows go per insert round trip)."""
    if fmt == "jdbc":
        writer = df.write.mode("append").format("jdbc").option("dbtable", target).option("batchsize", batch_size)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    writer = df.write.mode("append").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)


def create_table(spark: SparkSession, target: str, spec: list[tuple[str, str]], fmt: str = "parquet") -> DataFrame:
    """Make an empty typed table at ``target`` from an ordered ``(column, Spark type)`` spec and
    return it. Fails if something already exists there."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in spec)
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target)


class KeyedRuns:
    """Complete sets of rows kept per key value (a snapshot date, a stream batch id, an extract
    name).

    Each write goes whole to a new folder ``data/<key>=<value>/run=<id>``; a commit in the same log as the
    warehouse's then makes it that key's current rows. So a key's rows are replaced as a
    whole, a stopped write leaves the previous rows in force, an empty result is still recorded,
    and nothing earlier is ever deleted."""

    def __init__(self, spark: SparkSession, root: str, key: str, key_type: str, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.key_type = key_type
        self.fmt = fmt
        self.options = options or {}
        self.log = Warehouse(spark, root)

    def _value(self, text: str):
        if self.key_type == "date":
            return date.fromisoformat(text)
        if self.key_type == "bigint":
            return int(text)
        return text

    def folder(self, value, run: str) -> str:
        text = value.isoformat() if isinstance(value, date) else str(value)
        return f"{self.root}/data/{self.key}={text}/run={run}"

    def _switch(self, entries: list[tuple]) -> None:
        self.log.switch_parts(self.key, {v.isoformat() if isinstance(v, date) else str(v): (self.folder(v, run), n) for v, run, n in entries})

    def _writer(self, df: DataFrame):
        w = df.write.mode("errorifexists").format(self.fmt)
        for k, v in self.options.items():
            w = w.option(k, v)
        return w

    def write(self, df: DataFrame, value) -> int:
        """Make ``df`` the rows of ``value``; returns how many were written, counted on the way."""
        run = _run_id()
        counted = Observation()
        self._writer(df.drop(self.key).observe(counted, F.count(F.lit(1)).alias("rows"))).save(self.folder(value, run))
        rows = counted.get["rows"]
        self._switch([(value, run, rows)])
        return rows

    def merge(self, values: list, into, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Make what ``combine`` returns for the rows of ``values`` the rows of ``into``, and drop ``values``, all at once."""
        run = _run_id()
        current = self.current()
        rows = self.spark.read.format(self.fmt).load([current[v] for v in values])
        self._writer(combine(rows)).save(self.folder(into, run))
        self.log.switch_parts(self.key, {str(v): (None, 0) for v in values if v != into} | {str(into): (self.folder(into, run), None)})

    def write_many(self, df: DataFrame, values: list) -> None:
        """Replace several keys at once from ``df`` (which has the key column): one job writes
        every key's new folder, then one index entry switches all of them together. A listed key
        without rows gets an empty set."""
        run = _run_id()
        data = f"{self.root}/data"
        df.withColumn("run", F.lit(run)).write.mode("append").partitionBy(self.key, "run").format(self.fmt).save(data)
        try:
            written = (self.spark.read.format(self.fmt).load(data).filter(F.col("run") == run)
                       .groupBy(F.col(self.key).cast(self.key_type).alias("v")).count().collect())
        except AnalysisException:
            written = []
        counts = {r["v"]: r["count"] for r in written}
        empty = df.drop(self.key).limit(0)
        for v in values:
            if v not in counts:
                self._writer(empty).save(self.folder(v, run))
        self._switch([(v, run, int(counts.get(v, 0))) for v in values])

    def current(self) -> dict:
        """The folder of every key's current rows."""
        state = self.log.state(self.key)
        return {} if state is None else {self._value(name): part.folder for name, part in state.parts.items()}

    def values(self) -> list:
        return sorted(self.current())

    def path(self, value) -> str:
        return self.current()[value]

    def read(self, value) -> DataFrame:
        return (self.spark.read.format(self.fmt).load(self.path(value))
                .withColumn(self.key, F.lit(value.isoformat() if isinstance(value, date) else value).cast(self.key_type)))

    def read_all(self) -> DataFrame | None:
        paths = list(self.current().values())
        if not paths:
            return None
        df = self.spark.read.format(self.fmt).option("basePath", f"{self.root}/data").load(paths)
        return df.withColumn(self.key, F.col(self.key).cast(self.key_type)).drop("run")


def _run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


# White space around a value is part of it; Spark trims it unless told not to.
CSV_OPTIONS = {"encoding": "UTF-8", "nullValue": "", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _as_text(name: str, kind: DataType) -> Column:
    column = F.col(f"`{name}`")
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return format_time(column, "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return column if isinstance(kind, StringType) else column.cast("string")


def with_header(df: DataFrame) -> DataFrame:
    """``df`` as text, in its order, after a row with its column names that is a partition by itself."""
    names = df.sparkSession.createDataFrame([tuple(df.columns)], [f"c{i}" for i in range(len(df.columns))]).coalesce(1).toDF(*df.columns)
    return names.union(df.select([_as_text(f.name, f.dataType).alias(f.name) for f in df.schema]))


def publish_extracts(spark: SparkSession, extracts: Mapping[str, DataFrame], dest: str,
                     parallelism: int = 1) -> DataFrame:
    """Publish each extract as UTF-8 comma-separated text under
    ``dest/extract=<name>/run=<id>``; a commit then makes it that extract's current
    edition, replacing the previous one as a whole (earlier files are left in place, never
    deleted). An edition has one file for each task that wrote it. The first holds the header and the others
    the rows, so joined by name they are one valid file in the extract's order. Nulls are empty fields;
    fields holding a comma, quote or line break are quoted.
    Returns ``(extract, rows_written)``, the header not counted; ``current_edition``
    gives each extract's folder."""
    store = KeyedRuns(spark, dest, "extract", "string", "csv", CSV_OPTIONS)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(lambda item: store.write(with_header(item[1]), item[0]) - 1, extracts.items()))
    return spark.createDataFrame(list(zip(extracts, counts)), "extract string, rows_written bigint")


def current_edition(spark: SparkSession, dest: str, name: str) -> str:
    """Folder of an extract's current published edition."""
    return KeyedRuns(spark, dest, "extract", "string", "csv", CSV_OPTIONS).path(name)


def newest_dated_file(spark: SparkSession, folder: str, before: date, start: int = 21) -> tuple[date, str] | None:
    """Date and path of the file in ``folder`` with the latest date before ``before``. The date is ``ddmmyyyy`` from character
    ``start`` of the name; files without a valid one are skipped. Only names are read. A folder of parts counts as one file."""
    folder = folder.rstrip("/")
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("_metadata.file_path")
    name = F.split(F.substring_index("file_path", folder + "/", -1), "/")[0]
    dated = paths.select(date_from_name(name, start).alias("day"), name.alias("name")).filter(F.col("day") < F.lit(before))
    newest = dated.agg(F.max(F.struct("day", "name")).alias("newest")).first()["newest"]
    return newest and (newest["day"], f"{folder}/{newest['name']}")


class SnapshotStore:
    """Dated snapshots of a report, one complete set of rows per date (see ``KeyedRuns``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.runs = KeyedRuns(spark, root, "snapshot_date", "date")

    def write(self, df: DataFrame, as_of: date) -> int:
        return self.runs.write(df, as_of)

    def write_many(self, df: DataFrame, dates: list[date]) -> None:
        self.runs.write_many(df, dates)

    def dates(self) -> list[date]:
        return self.runs.values()

    def latest_before(self, as_of: date) -> date | None:
        earlier = [d for d in self.dates() if d < as_of]
        return max(earlier) if earlier else None

    def read(self, snapshot_date: date) -> DataFrame:
        return self.runs.read(snapshot_date)

    def read_all(self) -> DataFrame | None:
        return self.runs.read_all()


def write_snapshot(spark: SparkSession, df: DataFrame, root: str, as_of: date) -> int:
    """Save ``df`` as the snapshot for ``as_of``, replacing that date's snapshot, even when empty."""
    return SnapshotStore(spark, root).write(df, as_of)


def latest_snapshot(spark: SparkSession, root: str, before: date) -> DataFrame | None:
    """The newest snapshot dated strictly before ``before``, or None when there is none."""
    store = SnapshotStore(spark, root)
    d = store.latest_before(before)
    return None if d is None else store.read(d)
