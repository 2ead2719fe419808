"""Keyword surveillance: cases whose certificate hold note mentions every keyword, flagged when
new since the previous dated snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright import config
from syncwright.operators.aggregates import new_case_summary
from syncwright.operators.relational import expand_bridge, filter_keywords, flag_new, lookup_join, only_referenced, q
from syncwright.plans.common import load
from syncwright.session import shared_root
from syncwright.sources.sinks import SnapshotStore, newest_dated_file

REPORT_TABLES = ("cases", "death_certificates", "death_certificate_causes", "decedents", "names_data",
                 "decedents_items", "code_items", "narratives")
REPORT_COLUMNS = ("CaseNum", "LastName", "FirstName", "MiddleName", "AgeYears", "BirthDate", "DeathDate",
                  "Gender", "Race", "Ethnicity", "DeathCause", "Synopsis", "NarrativeDet")


def keyword_case_report(tables: Mapping[str, DataFrame], terms: Sequence[str] = config.SURVEILLANCE_TERMS) -> DataFrame:
    """Cases whose certificate's ``CauseHoldOther`` holds every term (any order, ignoring case):
    one row per case, cause line and race, with names, dates, decoded codes and narrative,
    ordered by CaseNum (nulls first). A case with k cause lines and r race rows gives
    max(k,1)*max(r,1) rows."""
    certs = filter_keywords(tables["death_certificates"].select("Id", "CauseHoldOther"), "CauseHoldOther", terms)
    cases = tables["cases"].join(certs.select(q("Id").alias("__dc")), q("DeathCertificateId") == q("__dc"), "inner")
    cases = cases.select(F.coalesce(q("CaseNum"), q("CCaseNum")).alias("CaseNum"), "DeathCertificateId",
                         "DecedentId", "IdentificationAttemptId", "NarrativeId")
    shared_root(cases.sparkSession)
    cases = cases.checkpoint()  # few rows, needed for the filters below and for the joins
    large = only_referenced({"DeathCertificateId": (tables["death_certificate_causes"], "DeathCertificateId"), "DecedentId": (tables["decedents"], "Id"),
                             "IdentificationAttemptId": (tables["names_data"], "Id"), "NarrativeId": (tables["narratives"], "Id")}, cases)
    races = only_referenced({"DecedentId": (tables["decedents_items"], "Id")}, cases)["DecedentId"]
    causes = large["DeathCertificateId"].select(q("DeathCertificateId").alias("__cdc"), "DeathCause")
    dec = large["DecedentId"].select(q("Id").alias("__d"), "AgeYears", "BirthDate", "DeathDate", "GenderId", "EthnicityId")
    names = large["IdentificationAttemptId"].select(q("Id").alias("__n"), "LastName", "FirstName", "MiddleName")
    nar = large["NarrativeId"].select(q("Id").alias("__nar"), "Synopsis", "NarrativeDet")
    j = (cases.join(causes, q("DeathCertificateId") == q("__cdc"), "left")
         .join(dec, q("DecedentId") == q("__d"), "left")
         .join(names, q("IdentificationAttemptId") == q("__n"), "left"))
    j = expand_bridge(j, "__d", races, "Id", "Id2", tables["code_items"], "Race")
    codes = tables["code_items"]
    j = lookup_join(j, codes, "EthnicityId", "Ethnicity")
    j = lookup_join(j, codes, "GenderId", "Gender")
    j = j.join(nar, q("NarrativeId") == q("__nar"), "left")
    return j.select(*REPORT_COLUMNS).orderBy(F.asc_nulls_first("CaseNum"))


KEYWORD_CASE_REPORT_SQL = """
SELECT coalesce(c.CaseNum, c.CCaseNum) AS CaseNum, n.LastName, n.FirstName, n.MiddleName, d.AgeYears,
       d.BirthDate, d.DeathDate, g.Description AS Gender, r.Description AS Race, e.Description AS Ethnicity,
       z.DeathCause, na.Synopsis, na.NarrativeDet
FROM cases c
JOIN death_certificates dc ON c.DeathCertificateId = dc.Id
LEFT JOIN death_certificate_causes z ON c.DeathCertificateId = z.DeathCertificateId
LEFT JOIN decedents d ON c.DecedentId = d.Id
LEFT JOIN names_data n ON c.IdentificationAttemptId = n.Id
LEFT JOIN decedents_items di ON d.Id = di.Id
LEFT JOIN code_items r ON di.Id2 = r.Id
LEFT JOIN code_items e ON d.EthnicityId = e.Id
LEFT JOIN code_items g ON d.GenderId = g.Id
LEFT JOIN narratives na ON c.NarrativeId = na.Id
WHERE contains(lower(dc.CauseHoldOther), 'cov') AND contains(lower(dc.CauseHoldOther), 'vac')
"""


def keyword_case_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyword_case_report(load(spark, source_dir, REPORT_TABLES))


def daily_surveillance(tables: Mapping[str, DataFrame], history_root: str, as_of: date,
                       terms: Sequence[str] = config.SURVEILLANCE_TERMS) -> tuple[DataFrame, DataFrame]:
    """Today's keyword report with ``New`` = 1 where its CaseNum is absent from the newest
    snapshot dated before ``as_of`` (all rows new when there is none), saved as the ``as_of``
    snapshot (replacing that date's, even when empty). Returns the saved rows and the summary."""
    spark = next(iter(tables.values())).sparkSession
    store = SnapshotStore(spark, history_root)
    report = keyword_case_report(tables, terms)
    before = store.latest_before(as_of)
    previous = store.read(before) if before is not None else None
    flagged = flag_new(report, previous, "CaseNum").select(*REPORT_COLUMNS, "New")
    store.write(flagged, as_of)
    saved = store.read(as_of).drop("snapshot_date")
    return saved, new_case_summary(saved, as_of)


def take_over_report_file(spark: SparkSession, folder: str, history_root: str, as_of: date, schema: StructType, fmt: str = "json",
                          options: Mapping[str, str] | None = None) -> DataFrame:
    """Store the newest report file dated before ``as_of`` as that date's snapshot, which the next run compares with,
    and return its rows with ``snapshot_date`` first. No other file is opened. Without such a file there are no rows."""
    found = newest_dated_file(spark, folder, as_of)
    columns = [F.col("snapshot_date"), *[q(c) for c in schema.names]]
    if found is None:
        return spark.createDataFrame([], schema).withColumn("snapshot_date", F.lit(None).cast("date")).select(columns)
    day, path = found
    store = SnapshotStore(spark, history_root)
    store.write(spark.read.format(fmt).options(**(options or {})).schema(schema).load(path), day)
    return store.read(day).select(columns)


def surveillance_backfill(spark: SparkSession, history_root: str) -> DataFrame:
    """Recompute ``New`` for every stored snapshot against the snapshot dated just before it (the
    earliest date has none, so all its rows are new), rewrite each date as a whole and return
    the rewritten rows with ``snapshot_date`` first."""
    store = SnapshotStore(spark, history_root)
    history = store.read_all()
    if history is None:
        raise ValueError(f"no snapshots under {history_root}")
    dates = store.dates()
    # One row per snapshot date with the date before it; bounded by the number of dates.
    pairs = spark.createDataFrame([(d, p) for p, d in zip([None] + dates[:-1], dates)],
                                  "snapshot_date date, previous_date date")
    rows = history.drop("New")
    seen = (rows.select(q("snapshot_date").alias("__p"), q("CaseNum").alias("__k")).distinct()
            .join(F.broadcast(pairs), q("__p") == q("previous_date"))
            .select(q("snapshot_date").alias("__d"), "__k", F.lit(True).alias("__seen")))
    flagged = (rows.join(seen, (q("snapshot_date") == q("__d")) & q("CaseNum").eqNullSafe(q("__k")), "left")
               .withColumn("New", F.when(q("__seen").isNull(), F.lit(1)).cast("int")))
    out = flagged.select("snapshot_date", *REPORT_COLUMNS, "New")
    store.write_many(out, dates)
    return store.read_all().select("snapshot_date", *REPORT_COLUMNS, "New")
