"""Laws of the case extracts built by purpose."""

from collections import Counter

import pytest

from syncwright.plans import extracts

from sw_support import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os
    return extracts.load_extract_tables(spark, f"{os.environ['TEST_DATA_DIR']}/{request.param}")


def _selected(tables):
    return extracts.case_year_cases(tables["cases"])


def test_one_row_per_selected_case(tables):
    n = _selected(tables).count()
    for build in (extracts.case_demographics_extract, extracts.incident_extract, extracts.death_location_extract):
        out = build(tables)
        assert out.count() == n
        assert Counter(r[0] for r in rows_of(out.select("CaseNum"))) == Counter(
            r[0] for r in rows_of(_selected(tables).select("CaseNum")))


def test_certificate_causes_equal_the_per_case_slots(tables):
    cert = extracts.certificate_extract(tables).select("CaseNum", *extracts.CAUSE_SLOTS)
    slots = extracts.case_cause_slots(tables["cases"], tables["death_certificate_causes"]).select(
        "CaseNum", *extracts.CAUSE_SLOTS)
    assert Counter(rows_of(cert)) == Counter(rows_of(slots))


def test_extracts_are_ordered_by_case_number(tables):
    for build in (extracts.case_demographics_extract, extracts.certificate_extract):
        nums = [r[0] for r in rows_of(build(tables).select("CaseNum"))]
        assert nums == sorted(nums, key=lambda x: (x is not None, x or ""))


def test_every_column_of_the_joined_extracts(spark):
    """Whole rows over small made-up tables in which every value occurs once."""
    make = spark.createDataFrame
    tables = {
        "cases": make([(1, "19-1", 10, 20, 30, 40, 50, 51), (2, "20-2", None, None, None, None, None, None)],
                      "Id long, CaseNum string, DecedentId long, IdentificationAttemptId long, NarrativeId long, "
                      "DeathCertificateId long, MannerOfDeathId long, SubMannerOfDeathId long"),
        "decedents": make([(10, "born", "died", 77, 52, 53, 54, 60)],
                          "Id long, BirthDate string, DeathDate string, AgeYears int, GenderId long, EthnicityId long, "
                          "HomelessId long, AddressId long"),
        "decedents_items": make([(10, 55), (10, 56), (10, 55)], "Id long, Id2 long"),
        "names_data": make([(20, "First", "Last", "Decedent"), (21, "", "", "Signer"), (22, "", "", "Pathologist"), (23, "", "", "Assistant")],
                           "Id long, FirstName string, LastName string, CompleteName string"),
        "narratives": make([(30, "scene")], "Id long, NarrSceneDescription string"),
        "death_certificates": make([(40, "injury", "other", 21, 57, 58, True)],
                                   "Id long, HowInjury string, OtherCause string, SignedById long, CauseHeroinRelatedId long, "
                                   "CauseOfHoldId long, DrugRelated boolean"),
        "death_certificate_causes": make([(n, 40, f"cause {n}") for n in range(1, 6)], "Id long, DeathCertificateId long, DeathCause string"),
        "code_items": make([(50, "manner"), (51, "submanner"), (52, "gender"), (53, "ethnicity"), (54, "housing"), (55, "race b"),
                            (56, "race a"), (57, "heroin"), (58, "pending")], "Id long, Description string"),
        "addresses": make([(n, *(f"{part} {n}" for part in ("addr", "city", "county", "state", "zip"))) for n in (60, 61, 62)],
                          "Id long, Addr string, City string, County string, stte string, ZipCode string"),
        "case_details": make([(1, "street", 61, False, 22, 23, "ward", "hospital", 62)], extracts.OPTIONAL_TABLES["case_details"]),
        "people": make([(21, "Physician"), (21, "Coroner"), (22, None)], extracts.OPTIONAL_TABLES["people"]),
    }
    result = {name: rows_of(df) for name, df in extracts.build_case_extracts(
        tables | {"tox_results": make([], "Id long, CaseId long, EnteredDate date, Test string, Analyte string, Result string, "
                                          "Specimen string, QualitativeResult string, `Range` string, UnitsOfMeasure string, "
                                          "QuantResultRangeId long, Deleted boolean")}).items()}
    assert result["cases"] == [
        ("19-1", "Last", "First", "scene", "died", "born", 77, "gender", "race a; race b", "ethnicity",
         "addr 60", "city 60", "county 60", "state 60", "zip 60"), ("20-2", *[None] * 14)]
    assert result["incident"] == [("19-1", "housing", "street", "addr 61", "city 61", "zip 61", "county 61"), ("20-2", *[None] * 6)]
    assert result["location"] == [
        ("19-1", "ward", "hospital", "addr 62", "city 62", "zip 62", "county 62", "state 62"), ("20-2", *[None] * 7)]
    rest = ("other", "pending", "injury", "heroin", "manner", "submanner", True, "Pathologist", "Assistant", "Signer", "Coroner; Physician")
    assert sorted(result["certificate"], key=str) == sorted([
        ("19-1", "cause 1", "cause 2", "cause 3", "cause 4", *rest), ("19-1", "cause 5", None, None, None, *rest),
        ("20-2", *[None] * 15)], key=str)
    at_home = make([(1, "home", None, True, None, None, None, None, None)], extracts.OPTIONAL_TABLES["case_details"])
    assert rows_of(extracts.incident_extract(tables | {"case_details": at_home}))[0][3] == "addr 60"


def test_toxicology_delta_has_every_changed_case(spark, sf01):
    from datetime import timedelta

    from pyspark.sql import functions as F

    from syncwright import config

    t = extracts.load(spark, sf01, ["cases", "tox_results", "code_items", "audits"])
    case = extracts.toxicology_extract(t["cases"], t["tox_results"], t["code_items"]).filter("CaseNum is not null").first()["CaseNum"]
    last = F.col("id") == 0
    late = config.AUDIT_WATERMARK + timedelta(hours=1)
    values = {"TableName": F.lit("cases"), "TableId": F.col("id"), "CaseNumber": F.when(last, case).otherwise("none"),
              "dte": F.when(last, F.lit(str(config.AUDIT_WATERMARK))).otherwise(str(late))}
    audits = spark.range(60_000).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in t["audits"].schema if f.name in values])
    out = extracts.incremental_toxicology_extract(t["cases"], t["tox_results"], t["code_items"], audits)
    assert {r["CaseNum"] for r in out.collect()} == {case}
