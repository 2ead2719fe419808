"""Validation reports over the case snowflake and lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.clock import completed_years
from syncwright.functions.numbers import NUMERIC_PATTERN, is_numeric
from syncwright.operators.aggregates import count_where
from syncwright.operators.relational import exclude_deleted, filter_keywords, q, union_all
from syncwright.plans.common import load
from syncwright import config
from syncwright.sources.tables import CASE_TABLES, read_query, read_table

# Links of the case snowflake: (child table, child column, parent table); the parent key is Id.
SNOWFLAKE_LINKS = (
    ("cases", "DecedentId", "decedents"),
    ("cases", "IdentificationAttemptId", "names_data"),
    ("cases", "NarrativeId", "narratives"),
    ("cases", "DeathCertificateId", "death_certificates"),
    ("cases", "MannerOfDeathId", "code_items"),
    ("death_certificate_causes", "DeathCertificateId", "death_certificates"),
    ("death_certificates", "SignedById", "names_data"),
    ("tox_results", "CaseId", "cases"),
    ("decedents_items", "Id", "decedents"),
    ("decedents_items", "Id2", "code_items"),
)


def orphan_references(tables: dict[str, DataFrame], links=SNOWFLAKE_LINKS) -> DataFrame:
    """Per link: child rows whose non-null value matches no parent Id, the distinct such values,
    and child rows with a null value.

    Each child table is scanned once, its link columns unpivoted into ``(link, value)`` and
    counted per value (combined map-side, so a hot value never lands whole in one task). All
    links then meet one union of the parents' distinct ids in a single join."""
    spark = next(iter(tables.values())).sparkSession
    link_rows = [(i, child, column, parent) for i, (child, column, parent) in enumerate(links)]
    link_df = spark.createDataFrame(link_rows, "link int, child_table string, child_column string, parent_table string")
    counted = []
    for child in dict.fromkeys(c for _, c, _, _ in link_rows):
        mine = [(i, col) for i, c, col, _ in link_rows if c == child]
        pairs = ", ".join(f"{i}, CAST(`{col}` AS BIGINT)" for i, col in mine)
        values = tables[child].select(F.expr(f"stack({len(mine)}, {pairs}) AS (link, v)"))
        counted.append(values.groupBy("link", "v").agg(F.count(F.lit(1)).alias("n")))
    counts = union_all(counted).join(F.broadcast(link_df.select("link", "parent_table")), "link")
    parent_ids = union_all([tables[p].select(F.lit(p).alias("parent_table"), q("Id").cast("bigint").alias("v"))
                            for p in dict.fromkeys(p for *_, p in link_rows)]).distinct()
    met = counts.join(parent_ids.withColumn("__found", F.lit(True)), ["parent_table", "v"], "left")
    lost = q("v").isNotNull() & q("__found").isNull()
    totals = met.groupBy("link").agg(F.sum(F.when(lost, q("n"))).alias("orphan_rows"), F.count_if(lost).alias("orphan_values"),
                                     F.sum(F.when(q("v").isNull(), q("n"))).alias("null_rows"))
    return (link_df.join(totals, "link", "left")
            .select("child_table", "child_column", "parent_table",
                    *[F.coalesce(q(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("orphan_rows", "orphan_values", "null_rows")]))


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = {t for link in SNOWFLAKE_LINKS for t in (link[0], link[2])}
    return orphan_references(load(spark, source_dir, sorted(names)))


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"count(*) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT Id FROM {p})) AS orphan_rows, "
    f"count(DISTINCT x.{col}) FILTER (WHERE x.{col} IS NOT NULL AND x.{col} NOT IN (SELECT Id FROM {p})) AS orphan_values, "
    f"count(*) FILTER (WHERE x.{col} IS NULL) AS null_rows FROM {c} x"
    for c, col, p in SNOWFLAKE_LINKS)


def duplicate_case_numbers(cases: DataFrame) -> DataFrame:
    """Non-null case numbers held by two or more case rows (exact comparison), with their ids."""
    counts = (cases.filter(q("CaseNum").isNotNull()).groupBy("CaseNum")
              .agg(F.count(F.lit(1)).alias("case_count")).filter(q("case_count") >= 2))
    ids = (cases.join(counts.select("CaseNum"), "CaseNum", "left_semi").groupBy("CaseNum")
           .agg(F.sort_array(F.collect_list("Id")).alias("case_ids")))
    return counts.join(ids, "CaseNum").select("CaseNum", "case_count", "case_ids")


def duplicate_case_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_case_numbers(read_table(spark, source_dir, "cases"))


DUPLICATE_CASE_NUMBERS_SQL = """
SELECT CaseNum, count(*) AS case_count, list(Id ORDER BY Id) AS case_ids
FROM cases WHERE CaseNum IS NOT NULL GROUP BY CaseNum HAVING count(*) >= 2
"""


def age_consistency_check(decedents: DataFrame) -> DataFrame:
    """Decedents whose recorded age differs from the completed years between birth and death."""
    d = decedents.filter(q("AgeYears").isNotNull() & q("BirthDate").isNotNull() & q("DeathDate").isNotNull())
    d = d.withColumn("computed_age", completed_years("BirthDate", "DeathDate"))
    return (d.filter(q("AgeYears") != q("computed_age"))
            .select("Id", "AgeYears", "computed_age", (q("AgeYears") - q("computed_age")).cast("int").alias("difference")))


def age_consistency_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_consistency_check(read_table(spark, source_dir, "decedents"))


AGE_CONSISTENCY_CHECK_SQL = """
WITH d AS (
  SELECT Id, AgeYears,
         CAST(year(DeathDate) - year(BirthDate)
              - CASE WHEN month(DeathDate) < month(BirthDate)
                       OR (month(DeathDate) = month(BirthDate) AND day(DeathDate) < day(BirthDate))
                     THEN 1 ELSE 0 END AS INTEGER) AS computed_age
  FROM decedents WHERE AgeYears IS NOT NULL AND BirthDate IS NOT NULL AND DeathDate IS NOT NULL)
SELECT Id, AgeYears, computed_age, CAST(AgeYears - computed_age AS INTEGER) AS difference
FROM d WHERE AgeYears <> computed_age
"""


def late_entered_cases(cases: DataFrame, decedents: DataFrame, max_days: int = 30) -> DataFrame:
    """Cases entered more than ``max_days`` days after the death they record."""
    d = decedents.select(q("Id").alias("__d"), "DeathDate")
    j = cases.join(d, q("DecedentId") == q("__d"), "inner").filter(
        q("DeathDate").isNotNull() & q("EnteredDate").isNotNull())
    j = j.withColumn("days_late", F.datediff("EnteredDate", "DeathDate").cast("int"))
    return j.filter(q("days_late") > max_days).select("Id", "CaseNum", "DeathDate", "EnteredDate", "days_late")


def late_entered_cases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "decedents"])
    return late_entered_cases(t["cases"], t["decedents"])


LATE_ENTERED_CASES_SQL = """
SELECT c.Id, c.CaseNum, d.DeathDate, c.EnteredDate, CAST(date_diff('day', d.DeathDate, c.EnteredDate) AS INTEGER) AS days_late
FROM cases c JOIN decedents d ON c.DecedentId = d.Id
WHERE d.DeathDate IS NOT NULL AND c.EnteredDate IS NOT NULL AND date_diff('day', d.DeathDate, c.EnteredDate) > 30
"""


def _has_match(df: DataFrame, col: str, ids: DataFrame, flag: str) -> DataFrame:
    keyed = ids.select(q(ids.columns[0]).alias(f"__{flag}")).distinct().withColumn(flag, F.lit(True))
    return df.join(keyed, q(col) == q(f"__{flag}"), "left").drop(f"__{flag}")


def case_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per case year (first two characters of a ``YY-`` case number, else null): case rows and
    how many of them have a decedent, certificate, cause lines, narrative and lab results."""
    c = tables["cases"].select("Id", "CaseNum", "DecedentId", "DeathCertificateId", "NarrativeId")
    c = c.withColumn("case_year", F.when(q("CaseNum").rlike("^[0-9]{2}-"), F.substring("CaseNum", 1, 2)))
    c = _has_match(c, "DecedentId", tables["decedents"].select("Id"), "d")
    c = _has_match(c, "DeathCertificateId", tables["death_certificates"].select("Id"), "dc")
    c = _has_match(c, "DeathCertificateId", tables["death_certificate_causes"].select("DeathCertificateId"), "cl")
    c = _has_match(c, "NarrativeId", tables["narratives"].select("Id"), "n")
    c = _has_match(c, "Id", tables["tox_results"].select("CaseId"), "t")
    return c.groupBy("case_year").agg(
        F.count(F.lit(1)).alias("cases"), count_where(q("d")).alias("with_decedent"),
        count_where(q("dc")).alias("with_certificate"), count_where(q("cl")).alias("with_causes"),
        count_where(q("n")).alias("with_narrative"), count_where(q("t")).alias("with_results"))


def case_completeness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_completeness(load(spark, source_dir, ["cases", "decedents", "death_certificates",
                                                      "death_certificate_causes", "narratives", "tox_results"]))


CASE_COMPLETENESS_SQL = """
SELECT CASE WHEN regexp_matches(CaseNum, '^[0-9]{2}-') THEN substr(CaseNum, 1, 2) END AS case_year,
       count(*) AS cases,
       count(*) FILTER (WHERE DecedentId IN (SELECT Id FROM decedents)) AS with_decedent,
       count(*) FILTER (WHERE DeathCertificateId IN (SELECT Id FROM death_certificates)) AS with_certificate,
       count(*) FILTER (WHERE DeathCertificateId IN (SELECT DeathCertificateId FROM death_certificate_causes)) AS with_causes,
       count(*) FILTER (WHERE NarrativeId IN (SELECT Id FROM narratives)) AS with_narrative,
       count(*) FILTER (WHERE Id IN (SELECT CaseId FROM tox_results)) AS with_results
FROM cases GROUP BY 1
"""


def analyte_case_counts(tox_results: DataFrame) -> DataFrame:
    """Per analyte (surrounding white space removed, lower case): undeleted results, distinct
    cases and numeric results."""
    t = exclude_deleted(tox_results).filter(q("Analyte").isNotNull())
    t = t.withColumn("analyte", F.lower(F.regexp_replace("Analyte", r"^\s+|\s+$", "")))
    return t.groupBy("analyte").agg(F.count(F.lit(1)).alias("results"),
                                    F.count_distinct("CaseId").alias("cases"),
                                    count_where(is_numeric("Result")).alias("numeric_results"))


def analyte_case_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyte_case_counts(read_table(spark, source_dir, "tox_results"))


ANALYTE_CASE_COUNTS_SQL = r"""
SELECT lower(regexp_replace(Analyte, '^\s+|\s+$', '', 'g')) AS analyte, count(*) AS results,
       count(DISTINCT CaseId) AS cases,
       count(*) FILTER (WHERE regexp_matches(Result, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')) AS numeric_results
FROM tox_results WHERE Deleted = false AND Analyte IS NOT NULL GROUP BY 1
"""


def narrative_keyword_search(cases: DataFrame, narratives: DataFrame,
                             terms=config.NARRATIVE_TERMS) -> DataFrame:
    """Cases whose detailed narrative holds every term (ignoring case), with its length."""
    hits = filter_keywords(narratives.select("Id", "NarrativeDet"), "NarrativeDet", terms)
    hits = hits.select(q("Id").alias("__n"), F.length("NarrativeDet").cast("int").alias("text_length"))
    return (cases.join(hits, q("NarrativeId") == q("__n"), "inner")
            .select(q("Id").alias("CaseId"), "CaseNum", "NarrativeId", "text_length"))


def narrative_keyword_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load(spark, source_dir, ["cases", "narratives"])
    return narrative_keyword_search(t["cases"], t["narratives"])


NARRATIVE_KEYWORD_SEARCH_SQL = """
SELECT c.Id AS CaseId, c.CaseNum, c.NarrativeId, CAST(length(n.NarrativeDet) AS INTEGER) AS text_length
FROM cases c JOIN narratives n ON c.NarrativeId = n.Id
WHERE contains(lower(n.NarrativeDet), 'vaccine') AND contains(lower(n.NarrativeDet), 'fever')
"""


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every case-database table, counted in one job."""
    from syncwright.operators.aggregates import row_counts
    return row_counts(load(spark, source_dir, CASE_TABLES))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CASE_TABLES)


def case_number_anomalies(cases: DataFrame) -> DataFrame:
    """Case rows whose ``CaseNum`` is not in the standard ``YY-digits`` form, with the reason:
    ``missing`` (null; ``CCaseNum`` shown), ``padded`` (leading or trailing white space),
    ``long_form`` (four-digit year, e.g. ``2019-...``) or ``other``. Such rows fall out of, or
    slip into, the case-year extracts' prefix selection."""
    c = q("CaseNum")
    reason = (F.when(c.isNull(), "missing")
              .when(c != F.regexp_replace(c, r"^\s+|\s+$", ""), "padded")
              .when(c.rlike(r"^[0-9]{2}-[0-9]+$"), None)
              .when(c.rlike(r"^(19|20)[0-9]{2}-"), "long_form")
              .otherwise("other"))
    return (cases.select("Id", "CaseNum", "CCaseNum", reason.alias("reason"))
            .filter(q("reason").isNotNull()))


def case_number_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_number_anomalies(read_table(spark, source_dir, "cases"))


CASE_NUMBER_ANOMALIES_SQL = r"""
SELECT Id, CaseNum, CCaseNum, reason FROM (
  SELECT Id, CaseNum, CCaseNum,
         CASE WHEN CaseNum IS NULL THEN 'missing'
              WHEN CaseNum <> regexp_replace(CaseNum, '^\s+|\s+$', '', 'g') THEN 'padded'
              WHEN regexp_matches(CaseNum, '^[0-9]{2}-[0-9]+$') THEN NULL
              WHEN regexp_matches(CaseNum, '^(19|20)[0-9]{2}-') THEN 'long_form'
              ELSE 'other' END AS reason
  FROM cases) WHERE reason IS NOT NULL
"""


# Surname used as a placeholder for unidentified persons.
PLACEHOLDER_SURNAME = "Doe"


def names_needing_cleanup(names: DataFrame) -> DataFrame:
    """Name rows whose parts need cleaning before they are printed in extracts, one flag per
    problem: surrounding white space, all capitals, a curly apostrophe (U+2019), the placeholder
    surname, or a missing first or last name."""
    parts = ["FirstName", "MiddleName", "LastName"]
    padded = F.lit(False)
    caps = F.lit(False)
    curly = F.lit(False)
    for p in parts:
        c = q(p)
        padded = padded | F.coalesce(c != F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(False))
        caps = caps | F.coalesce((c == F.upper(c)) & (c != F.lower(c)) & (F.length(F.regexp_replace(c, r"[^\p{L}]", "")) > 1), F.lit(False))
        curly = curly | F.coalesce(c.contains("’"), F.lit(False))
    placeholder = F.coalesce(F.trim(q("LastName")) == F.lit(PLACEHOLDER_SURNAME), F.lit(False))
    missing = q("FirstName").isNull() | q("LastName").isNull()
    out = names.select("Id", "Type", *parts, padded.alias("padded"), caps.alias("all_caps"),
                       curly.alias("curly_apostrophe"), placeholder.alias("placeholder"),
                       missing.alias("missing_part"))
    return out.filter(q("padded") | q("all_caps") | q("curly_apostrophe") | q("placeholder") | q("missing_part"))


def names_needing_cleanup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return names_needing_cleanup(read_table(spark, source_dir, "names_data"))


RESULT_FORMS = ("number", "comparator", "thousands", "currency", "not_a_number", "line_break", "word", "other")


def tox_result_forms(tox_results: DataFrame) -> DataFrame:
    """How lab results are written, per form: a plain number, a number behind a comparator
    (``<0.1``), with a thousands separator (``1,000``), with a currency sign, ``NaN`` or
    ``Infinity``, with a trailing line break, a word, or other; with row counts and an example.
    Shows what the numeric split turns into qualitative values."""
    r = q("Result")
    form = (F.when(r.rlike(NUMERIC_PATTERN), "number")
            .when(r.rlike(r"^\s*[<>]=?\s*[0-9.]+\s*$"), "comparator")
            .when(r.rlike(r"^\s*[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\s*$"), "thousands")
            .when(r.rlike(r"^\s*\$"), "currency")
            .when(F.lower(F.trim(r)).isin("nan", "infinity", "-infinity", "inf"), "not_a_number")
            .when(r.rlike(r"[\r\n]\z"), "line_break")
            .when(r.rlike(r"^\s*\p{L}[\p{L} ]*$"), "word")
            .otherwise("other"))
    return (tox_results.filter(r.isNotNull()).groupBy(form.alias("form"))
            .agg(F.count(F.lit(1)).alias("results"), F.min("Result").alias("example")))


def tox_result_forms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tox_result_forms(read_table(spark, source_dir, "tox_results"))


RETIRED_CODES_IN_USE = """
SELECT i.ListOfItems, i.Id, i.Description, count(*) AS cases
FROM (SELECT explode(array(CaseTypeId, MannerOfDeathId, SubMannerOfDeathId)) AS code FROM {cases}) c JOIN {codes} i ON i.Id = c.code
WHERE i.Deleted = :deleted GROUP BY ALL
"""

RETIRED_CODES_IN_USE_SQL = """
SELECT i.ListOfItems, i.Id, i.Description, count(*) AS cases
FROM (SELECT unnest([CaseTypeId, MannerOfDeathId, SubMannerOfDeathId]) AS code FROM cases) c JOIN code_items i ON i.Id = c.code
WHERE i.Deleted GROUP BY ALL
"""


def retired_codes_in_use_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deleted lookup codes that cases still carry as their type, manner or sub-manner of death, and how many do."""
    t = load(spark, source_dir, ["cases", "code_items"])
    return read_query(spark, RETIRED_CODES_IN_USE, {"deleted": True}, cases=t["cases"], codes=t["code_items"])
