"""Histories kept in the warehouse, and what the copy log says about past runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from syncwright.functions.clock import elapsed, wall_micros
from syncwright.functions.text import sanitize_text
from syncwright.operators.relational import q
from syncwright.operators.running import changes_as_of, running
from syncwright.operators.sync import signed_entries
from syncwright.plans.common import load
from syncwright.sources.tables import read_table
from syncwright.sources.warehouse import Warehouse

RUN_GAP = timedelta(hours=6)


class UnlikeTable(ValueError):
    """Rows have other columns or types than the table they are meant for; nothing was written."""


def aligned(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` with the columns of ``schema`` in its order, matched by name. Refuses missing, extra and repeated columns and other types."""
    want = {f.name: f.dataType for f in schema}
    have = [(f.name, f.dataType) for f in rows.schema]
    if dict(have) != want or len(have) != len(want):
        raise UnlikeTable(f"columns {have} differ from the table's {list(want.items())}")
    return rows.select([q(n) for n in want])


def append_batch(wh: Warehouse, table: str, rows: DataFrame, batch: int, as_of: datetime) -> bool:
    """Add numbered ``rows``, text cleaned, to a growing ``table`` without touching what it has. False if the
    table already has that batch: sending it again, also after a stop, changes nothing. The log gets one entry for it."""
    state = wh.state(table)
    rows = sanitize_text(rows)
    if state is None:
        wh.create(table, StructType(rows.schema.fields).add("batch", IntegerType()))
        state = wh.state(table)
    rows = aligned(rows.withColumn("batch", F.lit(batch).cast("int")), state.schema)
    if str(batch) in state.parts:
        return False
    staged = wh.stage_part(table, rows, str(batch))
    wh.commit(staged, signed_entries(table, 0, staged.parts[str(batch)].rows, as_of))
    return True


def copy_lag_report(log: DataFrame, audits: DataFrame) -> DataFrame:
    """For every copy in ``log``, repeats included: the last change of its table that it could hold, which record
    that was, and how many changes had come since the table's copy before. Copies without a time have none."""
    seen = changes_as_of(log, audits.withColumnRenamed("TableName", "table_name"), "table_name", "copy_datetime", "dte", "TableId")
    seen = seen.withColumnsRenamed({"table_name": "__name", "copy_datetime": "__at"})
    joined = log.join(seen, (q("table_name") == q("__name")) & (q("copy_datetime") == q("__at")), "left")
    return joined.select("table_name", "copy_rows", "copy_datetime", "last_change", "changed_id", F.coalesce("new_changes", F.lit(0)).alias("new_changes"))


COPY_LAG_REPORT_SQL = """
WITH a AS (SELECT TableName, dte, max(TableId) AS id, count(*) AS n FROM audits GROUP BY ALL),
m AS (SELECT DISTINCT table_name, copy_datetime FROM copy_log WHERE copy_datetime IS NOT NULL),
p AS (SELECT *, lag(copy_datetime) OVER (PARTITION BY table_name ORDER BY copy_datetime) AS before FROM m),
r AS (SELECT table_name, copy_datetime, max(dte) AS last_change, arg_max(id, dte) AS changed_id,
             CAST(coalesce(sum(n) FILTER (before IS NULL OR dte > before), 0) AS BIGINT) AS new_changes
      FROM p JOIN a ON TableName = table_name AND dte <= copy_datetime GROUP BY ALL)
SELECT l.table_name, l.copy_rows, l.copy_datetime, r.last_change,
       (SELECT max(a.id) FROM a WHERE a.TableName = l.table_name AND a.dte = r.last_change) AS changed_id, coalesce(new_changes, 0) AS new_changes
FROM copy_log l LEFT JOIN r ON l.table_name = r.table_name AND l.copy_datetime = r.copy_datetime
"""


def copy_lag_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["copy_log", "audits"])
    return copy_lag_report(t["copy_log"], t["audits"])


def sync_run_history(log: DataFrame, gap: timedelta = RUN_GAP) -> DataFrame:
    """Past runs: log entries of all tables, each at most ``gap`` after the one before. Per run its first and last time, the
    minutes between them, and what it moved. Entries without a time belong to no run; late ones can join two runs."""
    times = running(log.select("copy_datetime").distinct(), [], "copy_datetime", {"before": ("max", "copy_datetime")}, before=True)
    apart = wall_micros("copy_datetime") - wall_micros("before") > gap // timedelta(microseconds=1)
    begins = times.withColumn("begin", F.when(q("before").isNull() | apart, q("copy_datetime")))
    runs = running(begins, [], "copy_datetime", {"run_start": ("max", "begin")}).select(q("copy_datetime").alias("__at"), "run_start")
    rows = q("copy_rows")
    found = log.join(runs, q("copy_datetime") == q("__at")).groupBy("run_start").agg(
        F.max("copy_datetime").alias("run_end"), F.count_distinct("table_name").alias("tables"), F.count(F.lit(1)).alias("entries"),
        F.sum(F.when(rows > 0, rows).otherwise(0)).alias("loaded"), F.sum(F.when(rows < 0, rows).otherwise(0)).alias("deleted"))
    return found.select("run_start", "run_end", elapsed("run_start", "run_end", "minutes").alias("minutes"), "tables", "entries", "loaded", "deleted")


SYNC_RUN_HISTORY_SQL = """
WITH t AS (SELECT *, lag(copy_datetime) OVER (ORDER BY copy_datetime) AS before FROM copy_log WHERE copy_datetime IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN before IS NULL OR copy_datetime - before > INTERVAL 6 HOUR THEN 1 ELSE 0 END)
                OVER (ORDER BY copy_datetime RANGE UNBOUNDED PRECEDING) AS run FROM t)
SELECT min(copy_datetime) AS run_start, max(copy_datetime) AS run_end,
       (epoch_us(max(copy_datetime)) - epoch_us(min(copy_datetime))) / 60000000.0::DOUBLE AS minutes,
       count(DISTINCT table_name) AS tables, count(*) AS entries, CAST(sum(greatest(copy_rows, 0)) AS BIGINT) AS loaded, CAST(sum(least(copy_rows, 0)) AS BIGINT) AS deleted
FROM r GROUP BY run
"""


def sync_run_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sync_run_history(read_table(spark, source_dir, "copy_log"))
