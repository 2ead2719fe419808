"""Denormalised case extracts for case years 2018-2021.

Five extracts share one prefix-filtered read of ``cases`` (the prefix test reaches the Parquet
scan): demographics, incident, certificate (with packed causes), death location and toxicology.
Where the case database does not supply addresses, case details or people, their columns are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright import config
from syncwright.functions.numbers import qualitative_value, to_number
from syncwright.operators.relational import (decode_lookups, enrich, exclude_deleted, filter_prefixes, join_where_known,
                                             lookup_join, q, restrict_to_ids)
from syncwright.operators.slots import pivot_slots
from syncwright.operators.sync import changed_cases_from_audit
from syncwright.plans.common import load, load_optional
from syncwright.session import fresh_folder
from syncwright.sources.sinks import publish_extracts as write_extracts
from syncwright.sources.tables import read_table

# Tables that a case database may lack.
OPTIONAL_TABLES = {
    "addresses": "Id BIGINT, Addr STRING, City STRING, County STRING, stte STRING, ZipCode STRING",
    "case_details": "Id BIGINT, IncidentPlace STRING, IncidentAddressId BIGINT, SameAddressAsDecedent BOOLEAN, "
                    "PathologistId BIGINT, PathologistAssistantId BIGINT, DeathPlace STRING, "
                    "DeathPlaceOrganization STRING, DeathAddressId BIGINT",
    "people": "NameDataId BIGINT, PersonCategory STRING",
}

CAUSE_SLOTS = ("CauseA", "CauseB", "CauseC", "CauseD")


def case_year_cases(cases: DataFrame, prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Cases whose CaseNum starts with one of the case-year prefixes (exact; null fails)."""
    return filter_prefixes(cases, "CaseNum", prefixes)


# ---------------------------------------------------------------- toxicology

def toxicology_extract(cases: DataFrame, tox_results: DataFrame, code_items: DataFrame,
                       prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """One row per undeleted lab result of a selected case, the result split into a number and a
    qualitative value, ordered by CaseNum then Analyte (nulls first)."""
    c = case_year_cases(cases, prefixes).select(q("Id").alias("__case"), "CaseNum")
    t = exclude_deleted(tox_results)
    j = c.join(t, q("__case") == q("CaseId"), "inner")
    j = lookup_join(j, code_items, "QuantResultRangeId", "__range")
    return j.select(
        "CaseNum",
        q("EnteredDate").alias("ToxResultsEnteredDate"),
        "Test", "Analyte",
        q("Result").alias("ScreenResult"),
        to_number("Result").alias("QuantResultsResult"),
        q("Specimen").alias("ScreenResultsSpecimen"),
        qualitative_value("Result", "QualitativeResult").alias("QualitativeResult"),
        F.coalesce(q("__range"), q("Range")).alias("QuantResultRange"),
        q("UnitsOfMeasure").alias("QuantResultUnit"),
    ).orderBy(F.asc_nulls_first("CaseNum"), F.asc_nulls_first("Analyte"))


TOXICOLOGY_EXTRACT_SQL = r"""
SELECT c.CaseNum, t.EnteredDate AS ToxResultsEnteredDate, t.Test, t.Analyte,
       t.Result AS ScreenResult,
       CASE WHEN regexp_matches(t.Result, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
            THEN CAST(trim(t.Result) AS DOUBLE) END AS QuantResultsResult,
       t.Specimen AS ScreenResultsSpecimen,
       coalesce(t.QualitativeResult,
                CASE WHEN NOT regexp_matches(t.Result, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
                     THEN t.Result END) AS QualitativeResult,
       coalesce(q.Description, t.Range) AS QuantResultRange,
       t.UnitsOfMeasure AS QuantResultUnit
FROM cases c
JOIN tox_results t ON c.Id = t.CaseId
LEFT JOIN code_items q ON t.QuantResultRangeId = q.Id
WHERE (starts_with(c.CaseNum, '18') OR starts_with(c.CaseNum, '19')
       OR starts_with(c.CaseNum, '20') OR starts_with(c.CaseNum, '21'))
  AND t.Deleted = false
ORDER BY c.CaseNum NULLS FIRST, t.Analyte NULLS FIRST
"""


def toxicology_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "tox_results", "code_items"])
    return toxicology_extract(t["cases"], t["tox_results"], t["code_items"])


def incremental_toxicology_extract(cases: DataFrame, tox_results: DataFrame, code_items: DataFrame,
                                   audits: DataFrame, watermark=config.AUDIT_WATERMARK,
                                   hours: int = config.LOOKBACK_HOURS, cap: int | None = None,
                                   prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Rows of the toxicology extract whose case number the audit feed shows changed since the
    last copy. With ``cap``, only that many of the newest audit rows count. The changed case numbers restrict ``cases`` before the joins."""
    changed = changed_cases_from_audit(audits, watermark, hours, cap)
    restricted = cases.join(changed, q("CaseNum") == q("CaseNumber"), "left_semi")
    return toxicology_extract(restricted, tox_results, code_items, prefixes)


INCREMENTAL_TOXICOLOGY_EXTRACT_SQL = r"""
WITH newest AS (
  SELECT * FROM audits ORDER BY dte DESC, TableName NULLS FIRST, TableId NULLS FIRST,
                                CaseNumber NULLS FIRST LIMIT 50000),
changed AS (SELECT DISTINCT CaseNumber FROM newest
            WHERE dte >= TIMESTAMP '2021-12-31 01:00:00' AND CaseNumber IS NOT NULL)
""" + "SELECT x.* FROM (" + TOXICOLOGY_EXTRACT_SQL + ") x WHERE x.CaseNum IN (SELECT CaseNumber FROM changed)"


def incremental_toxicology_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "tox_results", "code_items", "audits"])
    return incremental_toxicology_extract(t["cases"], t["tox_results"], t["code_items"], t["audits"], cap=config.AUDIT_CAP)


# ---------------------------------------------------------------- causes

def cause_slots(causes: DataFrame) -> DataFrame:
    """Each certificate's cause lines, in Id order, packed into CauseA-CauseD with overflow rows:
    ``(DCId, slot_row, CauseA, CauseB, CauseC, CauseD)``."""
    return pivot_slots(causes, "DeathCertificateId", "Id", "DeathCause", CAUSE_SLOTS, key_alias="DCId")


CAUSE_SLOTS_SQL = """
WITH RECURSIVE lines AS (
  SELECT DeathCertificateId AS dc, DeathCause AS v,
         row_number() OVER (PARTITION BY DeathCertificateId ORDER BY Id) AS rn
  FROM death_certificate_causes WHERE DeathCertificateId IS NOT NULL),
walk AS (
  SELECT dc, rn, 1 AS slot_row, v AS a, CAST(NULL AS VARCHAR) AS b, CAST(NULL AS VARCHAR) AS c,
         CAST(NULL AS VARCHAR) AS d, CASE WHEN v IS NULL THEN 0 ELSE 1 END AS state
  FROM lines WHERE rn = 1
  UNION ALL
  SELECT w.dc, l.rn,
         CASE WHEN w.state = 4 THEN w.slot_row + 1 ELSE w.slot_row END,
         CASE WHEN w.state = 4 THEN l.v WHEN w.state = 0 AND l.v IS NOT NULL THEN l.v ELSE w.a END,
         CASE WHEN w.state = 4 THEN NULL WHEN w.state = 1 AND l.v IS NOT NULL THEN l.v ELSE w.b END,
         CASE WHEN w.state = 4 THEN NULL WHEN w.state = 2 AND l.v IS NOT NULL THEN l.v ELSE w.c END,
         CASE WHEN w.state = 4 THEN NULL WHEN w.state = 3 THEN l.v ELSE w.d END,
         CASE WHEN w.state = 4 THEN (CASE WHEN l.v IS NULL THEN 0 ELSE 1 END)
              WHEN w.state = 3 THEN 4
              WHEN l.v IS NULL THEN w.state
              ELSE w.state + 1 END
  FROM walk w JOIN lines l ON l.dc = w.dc AND l.rn = w.rn + 1),
last_step AS (
  SELECT dc, slot_row, max(rn) AS rn FROM walk GROUP BY dc, slot_row)
SELECT w.dc AS DCId, CAST(w.slot_row AS INTEGER) AS slot_row, w.a AS CauseA, w.b AS CauseB,
       w.c AS CauseC, w.d AS CauseD
FROM walk w JOIN last_step s ON w.dc = s.dc AND w.slot_row = s.slot_row AND w.rn = s.rn
"""


def cause_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cause_slots(read_table(spark, source_dir, "death_certificate_causes"))


def case_cause_slots(cases: DataFrame, causes: DataFrame,
                     prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Packed causes attached to each selected case; a case with no certificate or no cause lines
    keeps one row of nulls, and overflow rows repeat the case. Slots are packed once per
    certificate, however many cases share it, from all of that certificate's lines."""
    c = case_year_cases(cases, prefixes).select(q("Id").alias("CaseId"), "CaseNum", "DeathCertificateId")
    lines = causes.join(c.select(q("DeathCertificateId").alias("__dc")),
                        q("DeathCertificateId") == q("__dc"), "left_semi")
    slots = cause_slots(lines)
    out = c.join(slots, q("DeathCertificateId") == q("DCId"), "left")
    return (out.select("CaseId", "CaseNum", "slot_row", *CAUSE_SLOTS)
            .orderBy(F.asc_nulls_first("CaseNum")))


CASE_CAUSE_SLOTS_SQL = ("WITH slots AS (" + CAUSE_SLOTS_SQL
                        + ") SELECT c.Id AS CaseId, c.CaseNum, s.slot_row, s.CauseA, s.CauseB, s.CauseC, s.CauseD "
                        "FROM cases c LEFT JOIN slots s ON c.DeathCertificateId = s.DCId "
                        "WHERE starts_with(c.CaseNum, '18') OR starts_with(c.CaseNum, '19') "
                        "OR starts_with(c.CaseNum, '20') OR starts_with(c.CaseNum, '21')")


def case_cause_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "death_certificate_causes"])
    return case_cause_slots(t["cases"], t["death_certificate_causes"])


# ---------------------------------------------------------------- code decoding

def decoded_case_codes(cases: DataFrame, code_items: DataFrame) -> DataFrame:
    """Each case's manner, sub-manner and case type decoded through the shared lookup."""
    out = decode_lookups(cases.select("Id", "CaseNum", "MannerOfDeathId", "SubMannerOfDeathId", "CaseTypeId"),
                         code_items, {"MannerOfDeathId": "Manner", "SubMannerOfDeathId": "SubManner",
                                      "CaseTypeId": "CaseType"})
    return out.select("Id", "CaseNum", "Manner", "SubManner", "CaseType")


DECODED_CASE_CODES_SQL = """
SELECT c.Id, c.CaseNum, m.Description AS Manner, s.Description AS SubManner, t.Description AS CaseType
FROM cases c
LEFT JOIN code_items m ON c.MannerOfDeathId = m.Id
LEFT JOIN code_items s ON c.SubMannerOfDeathId = s.Id
LEFT JOIN code_items t ON c.CaseTypeId = t.Id
"""


def decoded_case_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "code_items"])
    return decoded_case_codes(t["cases"], t["code_items"])


# ---------------------------------------------------------------- demographics, incident, certificate, location

def decedent_information(decedents: DataFrame, decedents_items: DataFrame, code_items: DataFrame) -> DataFrame:
    """Per decedent: decoded ethnicity and the decoded races, distinct, sorted and joined with
    '; '. The race set per decedent is bounded by the race code list, and it is combined
    map-side before the shuffle."""
    races = lookup_join(decedents_items.filter(q("Id2").isNotNull()), code_items, "Id2", "__race")
    races = (races.filter(q("__race").isNotNull()).groupBy(q("Id").alias("__did"))
             .agg(F.concat_ws("; ", F.sort_array(F.collect_set("__race"))).alias("Race")))
    eth = lookup_join(decedents.select("Id", "EthnicityId"), code_items, "EthnicityId", "Ethnicity")
    return eth.join(races, q("Id") == q("__did"), "left").select(q("Id").alias("DecedentId"), "Ethnicity", "Race")


def case_demographics_extract(tables: Mapping[str, DataFrame],
                              prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Per selected case: name, scene narrative, dates, age, gender, race, ethnicity and home
    address, ordered by CaseNum."""
    info = tables.get("decedent_information")
    if info is None:
        info = decedent_information(tables["decedents"], tables["decedents_items"], tables["code_items"])
    j = enrich(case_year_cases(tables["cases"], prefixes), [
        (tables["decedents"], "DecedentId", "Id", {c: c for c in ("DeathDate", "BirthDate", "AgeYears", "GenderId", "AddressId")}),
        (tables["names_data"], "IdentificationAttemptId", "Id", {"LastName": "NameLast", "FirstName": "NameFirst"}),
        (tables["narratives"], "NarrativeId", "Id", {"NarrSceneDescription": "CaseNarrative"}),
        (info, "DecedentId", "DecedentId", {"Race": "Race", "Ethnicity": "Ethnicity"}),
        (tables["addresses"], "AddressId", "Id",
         {"Addr": "Address", "City": "City", "County": "County", "stte": "State", "ZipCode": "ZipCode"}),
    ])
    j = decode_lookups(j, tables["code_items"], {"GenderId": "Gender"})
    return j.select("CaseNum", "NameLast", "NameFirst", "CaseNarrative", "DeathDate", "BirthDate", "AgeYears", "Gender",
                    "Race", "Ethnicity", "Address", "City", "County", "State", "ZipCode").orderBy(F.asc_nulls_first("CaseNum"))


def incident_extract(tables: Mapping[str, DataFrame],
                     prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Per selected case: housing status and the incident's place type and address. Where no address
    is recorded but the incident happened at the decedent's home, it is the home address."""
    j = enrich(case_year_cases(tables["cases"], prefixes), [
        (tables["decedents"], "DecedentId", "Id", {"HomelessId": "HomelessId", "AddressId": "HomeId"}),
        (tables["case_details"], "Id", "Id", {"IncidentPlace": "EventPlaceType", "IncidentAddressId": "IncidentAddressId",
                                              "SameAddressAsDecedent": "AtHome"}),
    ])
    j = j.withColumn("EventAddressId", F.coalesce("IncidentAddressId", F.when(q("AtHome"), q("HomeId"))))
    j = enrich(j, [(tables["addresses"], "EventAddressId", "Id",
                    {"Addr": "EventAddr", "City": "EventCity", "ZipCode": "EventZip", "County": "EventCounty"})])
    j = decode_lookups(j, tables["code_items"], {"HomelessId": "HousingStatus"})
    return j.select("CaseNum", "HousingStatus", "EventPlaceType", "EventAddr", "EventCity", "EventZip",
                    "EventCounty").orderBy(F.asc_nulls_first("CaseNum"))


def staff_categories(people: DataFrame) -> DataFrame:
    """Per member of staff: the distinct names of the posts held, sorted and joined with '; '."""
    return (people.filter(q("PersonCategory").isNotNull()).groupBy("NameDataId")
            .agg(F.concat_ws("; ", F.sort_array(F.collect_set("PersonCategory"))).alias("Category")))


def certificate_extract(tables: Mapping[str, DataFrame],
                        prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Per selected case: causes A-D (overflow rows repeat the case), other cause, pending
    reason, injury, heroin relation, manner, sub-manner, probable overdose, pathologists and the
    certificate signer with category."""
    c = case_year_cases(tables["cases"], prefixes)
    names = tables["names_data"]
    # Slots are packed once per certificate, from the lines of the selected cases' certificates.
    slots = cause_slots(restrict_to_ids(tables["death_certificate_causes"], "DeathCertificateId", c, "DeathCertificateId"))
    j = enrich(c, [
        (tables["death_certificates"], "DeathCertificateId", "Id",
         {"OtherCause": "CauseOther", "HowInjury": "InjuryDescription", "DrugRelated": "Probable OD",
          "SignedById": "SignedById", "CauseOfHoldId": "CauseOfHoldId", "CauseHeroinRelatedId": "CauseHeroinRelatedId"}),
        (tables["case_details"], "Id", "Id", {c: c for c in ("PathologistId", "PathologistAssistantId")}),
    ])
    # Most cases have no autopsy, and many certificates are not signed yet.
    j = join_where_known(j, names, "SignedById", "Id", {"CompleteName": "DeathCertSignedBy"}, "Id")
    j = join_where_known(j, staff_categories(tables["people"]), "SignedById", "NameDataId", {"Category": "DeathCertSignedByCat"}, "Id")
    j = join_where_known(j, names, "PathologistId", "Id", {"CompleteName": "AutopsyPathologist"}, "Id")
    j = join_where_known(j, names, "PathologistAssistantId", "Id", {"CompleteName": "AutopsyPathologistAsst"}, "Id")
    j = decode_lookups(j, tables["code_items"], {"CauseOfHoldId": "PendingReason",
                                                 "CauseHeroinRelatedId": "HeroinRelated",
                                                 "MannerOfDeathId": "Manner",
                                                 "SubMannerOfDeathId": "SubManner"})
    j = enrich(j, [(slots, "DeathCertificateId", "DCId", {s: s for s in CAUSE_SLOTS})])
    return j.select("CaseNum", *CAUSE_SLOTS, "CauseOther", "PendingReason", "InjuryDescription", "HeroinRelated", "Manner",
                    "SubManner", "Probable OD", "AutopsyPathologist", "AutopsyPathologistAsst", "DeathCertSignedBy",
                    "DeathCertSignedByCat").orderBy(F.asc_nulls_first("CaseNum"))


def death_location_extract(tables: Mapping[str, DataFrame],
                           prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> DataFrame:
    """Per selected case: place of death, hospital name and death address."""
    j = enrich(case_year_cases(tables["cases"], prefixes), [
        (tables["case_details"], "Id", "Id", {"DeathPlace": "DeathPlace", "DeathPlaceOrganization": "Hospital",
                                              "DeathAddressId": "DeathAddressId"}),
        (tables["addresses"], "DeathAddressId", "Id",
         {"Addr": "Address", "City": "City", "ZipCode": "Zip", "County": "County", "stte": "State"}),
    ])
    return j.select("CaseNum", "DeathPlace", "Hospital", "Address", "City", "Zip", "County",
                    "State").orderBy(F.asc_nulls_first("CaseNum"))


EXTRACT_TABLES = ("cases", "decedents", "decedents_items", "names_data", "narratives",
                  "death_certificates", "death_certificate_causes", "tox_results", "code_items")


def load_extract_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    tables = load(spark, source_dir, EXTRACT_TABLES)
    for name, ddl in OPTIONAL_TABLES.items():
        tables[name] = load_optional(spark, source_dir, name, ddl)
    return tables


def build_case_extracts(tables: Mapping[str, DataFrame],
                        prefixes: Sequence[str] = config.CASE_YEAR_PREFIXES) -> dict[str, DataFrame]:
    """The five extracts, keyed by their published names."""
    return {
        "cases": case_demographics_extract(tables, prefixes),
        "incident": incident_extract(tables, prefixes),
        "certificate": certificate_extract(tables, prefixes),
        "location": death_location_extract(tables, prefixes),
        "toxicology": toxicology_extract(tables["cases"], tables["tox_results"], tables["code_items"], prefixes),
    }


def case_demographics_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_demographics_extract(load_extract_tables(spark, source_dir))


def incident_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_extract(load_extract_tables(spark, source_dir))


def certificate_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return certificate_extract(load_extract_tables(spark, source_dir))


def death_location_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return death_location_extract(load_extract_tables(spark, source_dir))


def case_extracts_job(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Build and publish the five extracts; returns ``(extract, rows_written)``."""
    tables = load_extract_tables(spark, source_dir)
    # The five extracts are independent Spark jobs; submit them together.
    return write_extracts(spark, build_case_extracts(tables), dest or fresh_folder(spark, "case-extracts"),
                          parallelism=5)


def publish_extracts_job(spark: SparkSession, source_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the toxicology extract and the per-case cause slots as delimited files."""
    t = load(spark, source_dir, ["cases", "tox_results", "code_items", "death_certificate_causes"])
    extracts = {"toxicology": toxicology_extract(t["cases"], t["tox_results"], t["code_items"]),
                "certificate_causes": case_cause_slots(t["cases"], t["death_certificate_causes"])}
    return write_extracts(spark, extracts, dest or fresh_folder(spark, "published-extracts"))


PUBLISH_EXTRACTS_SQL = ("SELECT 'toxicology' AS extract, count(*) AS rows_written FROM (" + TOXICOLOGY_EXTRACT_SQL
                        + ") UNION ALL SELECT 'certificate_causes', count(*) FROM (" + CASE_CAUSE_SLOTS_SQL + ")")
