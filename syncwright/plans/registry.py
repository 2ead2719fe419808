"""Jobs over the sync registry and the copy log: what is out of step, which refresh each table
is due, and recording a round."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import config
from syncwright.functions.clock import wall_clock
from syncwright.operators.aggregates import copy_log_totals, last_copy
from syncwright.operators.relational import natural_join, q, union_all
from syncwright.operators.sets import difference
from syncwright.operators.sync import classify_refresh, out_of_sync, refresh_mode, update_registry
from syncwright.plans.common import load
from syncwright.session import fresh_folder
from syncwright.sources.tables import SOURCE_TABLE_NAMES, read_table
from syncwright.sources.warehouse import Warehouse


def out_of_sync_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered tables whose last recorded source and target counts disagree."""
    return out_of_sync(read_table(spark, source_dir, "table_registry"))


OUT_OF_SYNC_TABLES_SQL = """
SELECT from_schema, from_table, to_table, from_rows, to_rows FROM table_registry
WHERE from_rows IS NOT NULL AND to_rows IS NOT NULL AND from_rows <> to_rows ORDER BY from_schema, from_table
"""


def copy_log_net_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logged table: net rows, loads, deletes, entries and last copy time."""
    return copy_log_totals(read_table(spark, source_dir, "copy_log"))


COPY_LOG_NET_ROWS_SQL = """
SELECT table_name, sum(copy_rows) AS net_rows,
       coalesce(sum(copy_rows) FILTER (WHERE copy_rows > 0), 0) AS loads,
       coalesce(sum(copy_rows) FILTER (WHERE copy_rows < 0), 0) AS deletes,
       count(*) AS entries, max(copy_datetime) AS last_copy
FROM copy_log GROUP BY table_name
"""


def refresh_plan_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                     round_no: int = 1) -> DataFrame:
    """Each registered table's refresh mode for one sync round, with its age in hours."""
    return classify_refresh(read_table(spark, source_dir, "table_registry"), as_of, round_no)


_MODE_SQL = """CASE
  WHEN last_update_datetime IS NULL OR (TIMESTAMP '2022-01-01 00:00:00' - last_update_datetime) > INTERVAL 30 DAY
       OR to_rows = 0 THEN 'full'
  WHEN replace_table AND ((TIMESTAMP '2022-01-01 00:00:00' - last_update_datetime) > INTERVAL 6 HOUR
       OR from_rows IS NULL OR to_rows IS NULL OR from_rows <> to_rows) THEN 'full'
  WHEN replace_updated THEN 'changes'
  WHEN replace_keys THEN 'keys'
  ELSE 'skip' END"""

REFRESH_PLAN_SQL = f"""
SELECT from_schema, from_table, {_MODE_SQL} AS mode,
       epoch_us(TIMESTAMP '2022-01-01 00:00:00') / 3600000000.0 - epoch_us(last_update_datetime) / 3600000000.0 AS age_hours
FROM table_registry
"""


def sync_status_report(registry: DataFrame, copy_log: DataFrame, as_of: datetime = config.RUN_AS_OF) -> DataFrame:
    """Per registered table: refresh mode due in round one, copy watermark of its target name,
    and whether the recorded counts disagree."""
    marks = last_copy(copy_log).select(q("table_name").alias("__t"), "watermark")
    j = registry.join(marks, q("to_table") == q("__t"), "left")
    disagree = q("from_rows").isNotNull() & q("to_rows").isNotNull() & (q("from_rows") != q("to_rows"))
    return j.select("from_schema", "from_table", refresh_mode(as_of, 1).alias("mode"), "watermark",
                    disagree.alias("out_of_sync"))


def sync_status_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["table_registry", "copy_log"])
    return sync_status_report(t["table_registry"], t["copy_log"])


SYNC_STATUS_REPORT_SQL = f"""
WITH marks AS (SELECT table_name, max(CASE WHEN copy_rows > 0 THEN copy_datetime END) AS watermark
               FROM copy_log GROUP BY table_name)
SELECT r.from_schema, r.from_table, {_MODE_SQL} AS mode, m.watermark,
       (r.from_rows IS NOT NULL AND r.to_rows IS NOT NULL AND r.from_rows <> r.to_rows) AS out_of_sync
FROM table_registry r LEFT JOIN marks m ON m.table_name = r.to_table
"""


def registry_after_full_refresh(registry: DataFrame, source: DataFrame, from_table: str,
                                as_of: datetime) -> DataFrame:
    """The registry after a round in which only ``from_table`` was fully refreshed from
    ``source``: its counts become the source's row count and its start time ``as_of``; every
    row is marked seen at ``as_of``."""
    rows = source.count()
    updates = (registry.filter(q("from_table") == from_table)
               .select("from_schema", "from_table", F.lit(rows).cast("bigint").alias("from_rows"),
                       F.lit(rows).cast("bigint").alias("to_rows"),
                       wall_clock(as_of).alias("copy_start_datetime")))
    return update_registry(registry, updates, as_of)


def update_registry_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Record a round that fully refreshed the lab results: write the registry as a new version
    and return it."""
    t = load(spark, source_dir, ["table_registry", "tox_results"])
    wh = Warehouse(spark, warehouse or fresh_folder(spark, "registry"))
    wh.replace("table_registry", registry_after_full_refresh(t["table_registry"], t["tox_results"], "ToxResults", as_of),
               count=False)
    return wh.read("table_registry")


UPDATE_REGISTRY_SQL = """
SELECT from_schema, from_table,
       CASE WHEN from_table = 'ToxResults' THEN (SELECT count(*) FROM tox_results) ELSE from_rows END AS from_rows,
       to_schema, to_table,
       CASE WHEN from_table = 'ToxResults' THEN (SELECT count(*) FROM tox_results) ELSE to_rows END AS to_rows,
       replace_table, replace_keys, replace_updated, TIMESTAMP '2022-01-01 00:00:00' AS last_update_datetime,
       id_column,
       CASE WHEN from_table = 'ToxResults' THEN TIMESTAMP '2022-01-01 00:00:00' ELSE copy_start_datetime END AS copy_start_datetime
FROM table_registry
"""


def refresh_registry_counts(registry: DataFrame, sources: dict[str, DataFrame], as_of: datetime,
                            schema: str = "dbo") -> DataFrame:
    """Set ``from_rows`` of each ``schema`` table named in ``sources`` (registry name to
    DataFrame) from its live row count, all counted in one job; mark every row seen at
    ``as_of``."""
    counts = union_all([df.agg(F.count(F.lit(1)).alias("from_rows"))
                        .select(F.lit(schema).alias("from_schema"), F.lit(name).alias("from_table"), "from_rows")
                        for name, df in sources.items()])
    return update_registry(registry, counts, as_of)


def refresh_registry_counts_job(spark: SparkSession, source_dir: str, as_of: datetime = config.RUN_AS_OF,
                                warehouse: str | None = None) -> DataFrame:
    registry = read_table(spark, source_dir, "table_registry")
    sources = {name: read_table(spark, source_dir, table) for name, table in SOURCE_TABLE_NAMES.items()}
    wh = Warehouse(spark, warehouse or fresh_folder(spark, "registry"))
    wh.replace("table_registry", refresh_registry_counts(registry, sources, as_of), count=False)
    return wh.read("table_registry")


REFRESH_REGISTRY_COUNTS_SQL = "WITH live AS (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS t, count(*) AS n FROM {table}" for name, table in SOURCE_TABLE_NAMES.items()) + """)
SELECT r.from_schema, r.from_table,
       CASE WHEN r.from_schema = 'dbo' AND l.t IS NOT NULL THEN l.n ELSE r.from_rows END AS from_rows,
       r.to_schema, r.to_table, r.to_rows, r.replace_table, r.replace_keys, r.replace_updated,
       TIMESTAMP '2022-01-01 00:00:00' AS last_update_datetime, r.id_column, r.copy_start_datetime
FROM table_registry r LEFT JOIN live l ON l.t = r.from_table
"""


def copy_log_vs_registry(registry: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Per registered table: the recorded target count against the net rows its copy log says
    were moved (entries named like ``to_table``, exactly), and the gap between them. A gap means
    the log does not explain the warehouse count (rows moved outside the job, or a lost entry)."""
    net = copy_log.groupBy(q("table_name").alias("__t")).agg(F.sum("copy_rows").alias("logged_net_rows"),
                                                          F.count(F.lit(1)).alias("log_entries"))
    j = registry.join(net, q("to_table") == q("__t"), "left")
    logged = F.coalesce(q("logged_net_rows"), F.lit(0)).cast("bigint")
    return j.select("from_schema", "from_table", "to_table", "to_rows", logged.alias("logged_net_rows"),
                    F.coalesce(q("log_entries"), F.lit(0)).cast("bigint").alias("log_entries"),
                    (q("to_rows") - logged).alias("gap"))


def copy_log_vs_registry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["table_registry", "copy_log"])
    return copy_log_vs_registry(t["table_registry"], t["copy_log"])


COPY_LOG_VS_REGISTRY_SQL = """
WITH net AS (SELECT table_name, sum(copy_rows) AS n, count(*) AS e FROM copy_log GROUP BY table_name)
SELECT r.from_schema, r.from_table, r.to_table, r.to_rows, coalesce(net.n, 0) AS logged_net_rows,
       coalesce(net.e, 0) AS log_entries, r.to_rows - coalesce(net.n, 0) AS gap
FROM table_registry r LEFT JOIN net ON net.table_name = r.to_table
"""


def unregistered_copies(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Names in the copy log that no registered target table has, spelling and case included, with what was logged for them."""
    names = difference(log.select("table_name"), registry.select(q("to_table").alias("table_name")))
    return natural_join(names, copy_log_totals(log))


UNREGISTERED_COPIES_SQL = f"SELECT * FROM ({COPY_LOG_NET_ROWS_SQL}) WHERE table_name NOT IN (SELECT to_table FROM table_registry)"


def unregistered_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["copy_log", "table_registry"])
    return unregistered_copies(t["copy_log"], t["table_registry"])
