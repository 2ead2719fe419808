"""Overdose surveillance: drug-related deaths by month and county, and the substances found together in them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.numbers import split_result
from syncwright.operators.aggregates import count_where
from syncwright.operators.relational import decode_lookups, enrich, exclude_deleted, q
from syncwright.plans.common import load


def overdose_monthly_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Drug-related deaths per month of death and county of the incident, how many of them were
    heroin-related and how many have lab results.

    A death is a case number, so a reopened case counts once; a case without one is a death of its own.
    Deaths without a known month or county form groups too."""
    drug = tables["death_certificates"].filter(q("DrugRelated")).select(q("Id").alias("__dc"), "CauseHeroinRelatedId")
    tested = exclude_deleted(tables["tox_results"]).select("CaseId").distinct().withColumn("tested", F.lit(True))
    cases = tables["cases"].join(drug, q("DeathCertificateId") == q("__dc"))
    cases = enrich(decode_lookups(cases, tables["code_items"], {"CauseHeroinRelatedId": "heroin"}), [
        (tables["decedents"], "DecedentId", "Id", {"DeathDate": "DeathDate"}),
        (tables["case_details"], "Id", "Id", {"IncidentAddressId": "IncidentAddressId"}),
        (tables["addresses"], "IncidentAddressId", "Id", {"County": "County"}),
        (tested, "Id", "CaseId", {"tested": "tested"})])
    number = F.trim(F.coalesce("CaseNum", "CCaseNum"))
    deaths = cases.groupBy(
        F.trunc("DeathDate", "month").alias("death_month"), F.upper(F.trim("County")).alias("county"),
        number.alias("number"), F.when(number.isNull(), q("Id")).alias("unnumbered")
    ).agg(F.max(q("heroin") == "Yes").alias("heroin"), F.max("tested").alias("tested"))
    return deaths.groupBy("death_month", "county").agg(
        F.count(F.lit(1)).alias("deaths"), count_where(q("heroin")).alias("heroin_related"), count_where(q("tested")).alias("with_results"))


OVERDOSE_MONTHLY_REPORT_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', p.DeathDate) AS DATE) AS death_month, upper(trim(a.County)) AS county,
         coalesce('n' || trim(coalesce(c.CaseNum, c.CCaseNum)), 'i' || c.Id) AS death,
         h.Description = 'Yes' AS heroin, c.Id IN (SELECT CaseId FROM tox_results WHERE NOT Deleted AND CaseId IS NOT NULL) AS tested
  FROM cases c JOIN death_certificates dc ON dc.Id = c.DeathCertificateId AND dc.DrugRelated
  LEFT JOIN decedents p ON p.Id = c.DecedentId
  LEFT JOIN case_details x ON x.Id = c.Id
  LEFT JOIN addresses a ON a.Id = x.IncidentAddressId
  LEFT JOIN code_items h ON h.Id = dc.CauseHeroinRelatedId)
SELECT death_month, county, count(DISTINCT death) AS deaths, count(DISTINCT death) FILTER (heroin) AS heroin_related,
       count(DISTINCT death) FILTER (tested) AS with_results
FROM d GROUP BY death_month, county
"""


def overdose_monthly_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return overdose_monthly_report(load(spark, source_dir, ["cases", "case_details", "decedents", "death_certificates",
                                                            "addresses", "code_items", "tox_results"]))


def drug_combinations(cases: DataFrame, certificates: DataFrame, tox_results: DataFrame) -> DataFrame:
    """(substance_a, substance_b, deaths): in how many drug-related deaths both substances were found, in whichever results.

    A result is a finding if its text says positive, present or more than some value, or if it is a number above 0. A
    case number is one death, however many records it has. Deaths are first reduced to their different substances."""
    drug = certificates.filter(q("DrugRelated")).select(q("Id").alias("__dc"))
    number = F.trim(F.coalesce("CaseNum", "CCaseNum"))
    deaths = cases.join(drug, q("DeathCertificateId") == q("__dc")).select(
        q("Id").alias("__case"), number.alias("number"), F.when(number.isNull(), q("Id")).alias("unnumbered"))
    results = split_result(exclude_deleted(tox_results).filter(q("Analyte").isNotNull()))
    found = F.coalesce(F.lower("QualitativeResult").rlike("positive|present|>"), q("QuantResultsResult") > 0)
    substance = F.lower(F.regexp_replace("Analyte", r"^\s+|\s+$", ""))
    seen = results.filter(found).select("CaseId", substance.alias("substance")).distinct().join(deaths, q("CaseId") == q("__case"))
    sets = seen.groupBy("number", "unnumbered").agg(F.array_sort(F.collect_set("substance")).alias("s"))  # no more than there are substances
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")), lambda b: F.struct(a.alias("substance_a"), b.alias("substance_b")))))
    return sets.select(F.explode(pairs).alias("pair")).groupBy("pair.substance_a", "pair.substance_b").agg(F.count(F.lit(1)).alias("deaths"))


DRUG_COMBINATIONS_SQL = r"""
WITH f AS (
  SELECT DISTINCT coalesce('n' || trim(coalesce(c.CaseNum, c.CCaseNum)), 'i' || c.Id) AS death,
         lower(regexp_replace(t.Analyte, '^\s+|\s+$', '', 'g')) AS s
  FROM cases c JOIN death_certificates dc ON dc.Id = c.DeathCertificateId AND dc.DrugRelated
  JOIN (SELECT *, regexp_matches(Result, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS numeric FROM tox_results) t
    ON t.CaseId = c.Id AND NOT t.Deleted AND t.Analyte IS NOT NULL
  WHERE coalesce(regexp_matches(lower(coalesce(t.QualitativeResult, CASE WHEN NOT t.numeric THEN t.Result END)), 'positive|present|>'),
                 CASE WHEN t.numeric THEN CAST(trim(t.Result) AS DOUBLE) END > 0))
SELECT a.s AS substance_a, b.s AS substance_b, count(*) AS deaths FROM f a JOIN f b ON a.death = b.death AND a.s < b.s GROUP BY ALL
"""


def drug_combinations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "death_certificates", "tox_results"])
    return drug_combinations(t["cases"], t["death_certificates"], t["tox_results"])
