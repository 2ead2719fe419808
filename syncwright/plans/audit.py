"""Reports over the change feed (``audits``) and the copy log.

The feed is skewed: about a tenth of its rows are one case re-saved by a bot in bursts sharing a
timestamp. Every grouping here has a map-side partial step, so the hot case is combined inside
each task before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright import config
from syncwright.functions.clock import hour_boundaries, hour_floor, lookback_start, wall_clock
from syncwright.operators.aggregates import last_copy
from syncwright.operators.relational import q
from syncwright.operators.sync import (AUDIT_TIE_BREAK, changed_cases_from_audit, changed_ids_from_audit,
                                       changed_ids_from_parent)
from syncwright.operators.topk import most_recent
from syncwright.sources.tables import read_table

_NEWEST = ("SELECT * FROM audits{where} ORDER BY dte DESC, TableName NULLS FIRST, TableId NULLS FIRST, "
           "CaseNumber NULLS FIRST LIMIT 50000")


def changed_ids_job(spark: SparkSession, source_dir: str, watermark: datetime = config.AUDIT_WATERMARK,
                    hours: int = config.LOOKBACK_HOURS, cap: int | None = config.AUDIT_CAP) -> DataFrame:
    """Per source table, the row ids the feed marks changed within the lookback, under the cap."""
    return changed_ids_from_audit(read_table(spark, source_dir, "audits"), watermark, hours, cap)


CHANGED_IDS_FROM_AUDIT_SQL = (
    "SELECT DISTINCT TableName, TableId FROM (" + _NEWEST.format(where=" WHERE TableName IS NOT NULL")
    + ") WHERE dte >= TIMESTAMP '2021-12-31 01:00:00' AND TableId IS NOT NULL")


def changed_cases_job(spark: SparkSession, source_dir: str, watermark: datetime = config.AUDIT_WATERMARK,
                      hours: int = config.LOOKBACK_HOURS, cap: int | None = config.AUDIT_CAP) -> DataFrame:
    """Case numbers audited in any table within the lookback, under the cap."""
    return changed_cases_from_audit(read_table(spark, source_dir, "audits"), watermark, hours, cap)


CHANGED_CASES_FROM_AUDIT_SQL = (
    "SELECT DISTINCT CaseNumber FROM (" + _NEWEST.format(where="")
    + ") WHERE dte >= TIMESTAMP '2021-12-31 01:00:00' AND CaseNumber IS NOT NULL")


def changed_certificates_job(spark: SparkSession, source_dir: str,
                             watermark: datetime = config.PARENT_WATERMARK,
                             hours: int = config.LOOKBACK_HOURS) -> DataFrame:
    """Certificates whose own completion time falls within the lookback; no cap."""
    return changed_ids_from_parent(read_table(spark, source_dir, "death_certificates"), "Id",
                                   "DateCompleted", watermark, hours)


CHANGED_IDS_FROM_PARENT_SQL = """
SELECT DISTINCT Id FROM death_certificates
WHERE DateCompleted IS NOT NULL AND DateCompleted >= TIMESTAMP '2021-12-01 01:00:00'
"""


def newest_audit_rows(audits: DataFrame, cap: int = config.AUDIT_CAP) -> DataFrame:
    """The ``cap`` newest audit rows in the feed's fixed order, ranked 1, 2, ..."""
    return most_recent(audits, "dte", cap, AUDIT_TIE_BREAK, rank_col="rank")


def newest_audit_rows_job(spark: SparkSession, source_dir: str, cap: int = config.AUDIT_CAP) -> DataFrame:
    return newest_audit_rows(read_table(spark, source_dir, "audits"), cap)


NEWEST_AUDIT_ROWS_SQL = """
SELECT TableName, TableId, CaseNumber, dte,
       CAST(row_number() OVER (ORDER BY dte DESC, TableName NULLS FIRST, TableId NULLS FIRST,
                               CaseNumber NULLS FIRST) AS INTEGER) AS rank
FROM audits ORDER BY rank LIMIT 50000
"""


def audit_lookback_rows(audits: DataFrame, watermark: datetime = config.AUDIT_WATERMARK,
                        hours: int = config.LOOKBACK_HOURS) -> DataFrame:
    """Every audit row fewer than ``hours`` clock-hour boundaries before the watermark (later rows
    included, with negative gaps), with the boundary count ``hour_gap``."""
    start = wall_clock(lookback_start(watermark, hours))
    w = wall_clock(watermark)
    return (audits.filter(q("dte") >= start)
            .withColumn("hour_gap", hour_boundaries(q("dte"), w)))


def audit_lookback_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_lookback_rows(read_table(spark, source_dir, "audits"))


AUDIT_LOOKBACK_ROWS_SQL = """
SELECT TableName, TableId, CaseNumber, dte,
       date_diff('hour', date_trunc('hour', dte), TIMESTAMP '2021-12-31 12:00:00') AS hour_gap
FROM audits
WHERE date_diff('hour', date_trunc('hour', dte), TIMESTAMP '2021-12-31 12:00:00') < 12
"""


def audit_activity_by_hour(audits: DataFrame) -> DataFrame:
    """Per source table and clock hour: rows, distinct ids and distinct case numbers."""
    return (audits.groupBy("TableName", hour_floor("dte").alias("hour"))
            .agg(F.count(F.lit(1)).alias("audit_rows"),
                 F.count_distinct("TableId").alias("distinct_ids"),
                 F.count_distinct("CaseNumber").alias("distinct_cases")))


def audit_activity_by_hour_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_activity_by_hour(read_table(spark, source_dir, "audits"))


AUDIT_ACTIVITY_BY_HOUR_SQL = """
SELECT TableName, date_trunc('hour', dte) AS hour, count(*) AS audit_rows,
       count(DISTINCT TableId) AS distinct_ids, count(DISTINCT CaseNumber) AS distinct_cases
FROM audits GROUP BY ALL
"""


def case_change_timeline(audits: DataFrame) -> DataFrame:
    """Per case number as stored: changes, distinct tables touched, first and last change."""
    return (audits.filter(q("CaseNumber").isNotNull()).groupBy("CaseNumber")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("TableName").alias("tables_touched"),
                 F.min("dte").alias("first_change"), F.max("dte").alias("last_change")))


def case_change_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_change_timeline(read_table(spark, source_dir, "audits"))


CASE_CHANGE_TIMELINE_SQL = """
SELECT CaseNumber, count(*) AS changes, count(DISTINCT TableName) AS tables_touched,
       min(dte) AS first_change, max(dte) AS last_change
FROM audits WHERE CaseNumber IS NOT NULL GROUP BY CaseNumber
"""


def audit_hot_records(audits: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most often saved records, ties by table name then id, ranked."""
    counts = (audits.filter(q("TableId").isNotNull()).groupBy("TableName", "TableId")
              .agg(F.count(F.lit(1)).alias("audit_rows")))
    order = [F.desc("audit_rows"), F.asc_nulls_first("TableName"), F.asc("TableId")]
    best = counts.orderBy(*order).limit(top)
    # Ranks over the at most `top` kept rows.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def audit_hot_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_hot_records(read_table(spark, source_dir, "audits"))


AUDIT_HOT_RECORDS_SQL = """
SELECT TableName, TableId, audit_rows,
       CAST(row_number() OVER (ORDER BY audit_rows DESC, TableName NULLS FIRST, TableId) AS INTEGER) AS rank
FROM (SELECT TableName, TableId, count(*) AS audit_rows FROM audits WHERE TableId IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 20
"""


def audit_duplicate_rows(audits: DataFrame) -> DataFrame:
    """Audit rows recorded more than once (nulls equal), with the number of copies."""
    return (audits.groupBy("TableName", "TableId", "CaseNumber", "dte")
            .agg(F.count(F.lit(1)).alias("copies")).filter(q("copies") >= 2))


def audit_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_duplicate_rows(read_table(spark, source_dir, "audits"))


AUDIT_DUPLICATE_ROWS_SQL = """
SELECT TableName, TableId, CaseNumber, dte, count(*) AS copies FROM audits GROUP BY ALL HAVING count(*) >= 2
"""


def changed_rows_since_watermark(audits: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Per logged table with a watermark: distinct ids and rows the feed recorded strictly after
    it, uncapped; tables without such rows show zeros. The watermarks are broadcast, as there is one
    for each table of the database, so the hot table's rows never meet in one task."""
    marks = last_copy(copy_log).filter(q("watermark").isNotNull())
    m = F.broadcast(marks.select(q("table_name").alias("__t"), q("watermark").alias("__w")))
    hits = (audits.join(m, (q("TableName") == q("__t")) & (q("dte") > q("__w")), "inner")
            .groupBy(q("__t").alias("table_name"))
            .agg(F.count_distinct("TableId").alias("changed_ids"), F.count(F.lit(1)).alias("audit_rows")))
    return (marks.join(hits, "table_name", "left")
            .select("table_name", "watermark",
                    F.coalesce(q("changed_ids"), F.lit(0)).cast("bigint").alias("changed_ids"),
                    F.coalesce(q("audit_rows"), F.lit(0)).cast("bigint").alias("audit_rows")))


def changed_rows_since_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return changed_rows_since_watermark(read_table(spark, source_dir, "audits"),
                                        read_table(spark, source_dir, "copy_log"))


CHANGED_ROWS_SINCE_WATERMARK_SQL = """
WITH marks AS (SELECT table_name, max(CASE WHEN copy_rows > 0 THEN copy_datetime END) AS watermark
               FROM copy_log GROUP BY table_name)
SELECT m.table_name, m.watermark, count(DISTINCT a.TableId) AS changed_ids, count(a.dte) AS audit_rows
FROM marks m LEFT JOIN audits a ON a.TableName = m.table_name AND a.dte > m.watermark
WHERE m.watermark IS NOT NULL GROUP BY m.table_name, m.watermark
"""


def copy_watermarks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logged table, the time of its last copy that loaded rows."""
    return last_copy(read_table(spark, source_dir, "copy_log"))


COPY_WATERMARKS_SQL = """
SELECT table_name, max(CASE WHEN copy_rows > 0 THEN copy_datetime END) AS watermark FROM copy_log GROUP BY table_name
"""
