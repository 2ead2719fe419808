"""State death records: their links to medical examiner cases, and a warehouse copy of their cause lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import config
from syncwright.operators.aggregates import last_copy
from syncwright.operators.relational import join_where_known, q
from syncwright.operators.sync import changed_ids_from_parent
from syncwright.plans.common import cause_lines, load
from syncwright.plans.replication import TableOutcome, change_sync_table, full_refresh_table
from syncwright.sources.warehouse import Warehouse

CAUSES = "DeathRecordCauses"


def surname(col: str) -> Column:
    """A last name as it is compared: case, surrounding spaces and the kind of apostrophe don't matter."""
    return F.lower(F.trim(F.translate(q(col), "’", "'")))


def link_death_records(records: DataFrame, cases: DataFrame, decedents: DataFrame, names: DataFrame) -> DataFrame:
    """One row per death record: the case that belongs to it, and how many cases qualify.

    A case qualifies by its number. Only where none does, it qualifies by its person: equal dates of birth
    and death and equal last names. ``CaseId`` is null unless exactly one case qualifies. Both kinds of
    candidates are counted before they are joined, so a number or person that many cases share adds no rows."""
    counted = [F.count(F.lit(1)).alias("n"), F.min("Id").alias("id")]
    numbers = cases.filter(q("CaseNum").isNotNull()).groupBy(F.trim("CaseNum").alias("number")).agg(*counted)
    people = (cases.select("Id", "DecedentId", "IdentificationAttemptId")
              .join(decedents.select(q("Id").alias("__d"), "BirthDate", "DeathDate"), q("DecedentId") == q("__d"))
              .join(names.select(q("Id").alias("__n"), surname("LastName").alias("surname")), q("IdentificationAttemptId") == q("__n"))
              .groupBy(q("BirthDate").alias("born"), q("DeathDate").alias("died"), "surname").agg(*counted))
    found = records.select("DeathRecord_ID", F.trim("CaseNum").alias("number"), "BirthDate", "DeathDate",
                           surname("LastName").alias("last"))
    found = join_where_known(found, numbers, "number", "number", {"n": "by_number", "id": "numbered"}, "DeathRecord_ID")
    people = people.withColumnsRenamed({"n": "by_person", "id": "person"})
    found = found.join(people, (q("BirthDate") == q("born")) & (q("DeathDate") == q("died")) & (q("last") == q("surname")), "left")
    candidates = F.coalesce("by_number", "by_person", F.lit(0))
    return found.select(
        "DeathRecord_ID", F.when(candidates == 1, F.coalesce("numbered", "person")).alias("CaseId"),
        F.when(q("by_number").isNotNull(), "number").when(q("by_person").isNotNull(), "person").alias("matched_by"),
        candidates.cast("bigint").alias("candidates"))


LINK_DEATH_RECORDS_SQL = r"""
WITH r AS (SELECT *, lower(trim(replace(LastName, chr(8217), ''''))) AS surname FROM death_record),
numbered AS (SELECT r.DeathRecord_ID, c.Id FROM r JOIN cases c ON trim(c.CaseNum) = trim(r.CaseNum)),
person AS (
  SELECT r.DeathRecord_ID, c.Id FROM r
  JOIN decedents d ON d.BirthDate = r.BirthDate AND d.DeathDate = r.DeathDate
  JOIN cases c ON c.DecedentId = d.Id
  JOIN names_data n ON n.Id = c.IdentificationAttemptId AND lower(trim(replace(n.LastName, chr(8217), ''''))) = r.surname
  WHERE r.DeathRecord_ID NOT IN (SELECT DeathRecord_ID FROM numbered)),
candidates AS (SELECT *, 'number' AS matched_by FROM numbered UNION ALL SELECT *, 'person' FROM person)
SELECT r.DeathRecord_ID, CASE WHEN count(c.Id) = 1 THEN min(c.Id) END AS CaseId, min(c.matched_by) AS matched_by,
       count(c.Id) AS candidates
FROM r LEFT JOIN candidates c USING (DeathRecord_ID) GROUP BY r.DeathRecord_ID
"""


def link_death_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["death_record", "cases", "decedents", "names_data"])
    return link_death_records(t["death_record"], t["cases"], t["decedents"], t["names_data"])


def sync_cause_lines(wh: Warehouse, records: DataFrame, as_of: datetime, hours: int = config.LOOKBACK_HOURS) -> TableOutcome:
    """Replace the warehouse's cause lines of every record modified since the last copy.

    Cause lines carry no time of change, so that of their record counts. A table that the copy log never
    saw loaded is loaded whole."""
    lines = cause_lines(records)
    mark = last_copy(wh.copy_log().filter(q("table_name") == CAUSES)).collect()
    if not mark or mark[0]["watermark"] is None:
        return full_refresh_table(wh, CAUSES, lines, as_of)
    changed = changed_ids_from_parent(records, "DeathRecord_ID", "ModifiedDateTime", mark[0]["watermark"], hours)
    out = change_sync_table(wh, CAUSES, lines, "DeathRecord_ID", changed, as_of)
    if out.source_rows is None:
        out.source_rows = lines.count()
    return out
