from syncwright.plans.validation import case_number_anomalies, names_needing_cleanup, tox_result_forms

from sw_support import rows_of


def test_case_number_anomalies_reasons(spark):
    cases = spark.createDataFrame([(1, "19-0001", None), (2, None, "C-77"), (3, "19-0002 ", None),
                                   (4, "2019-0003", None), (5, "X19", None), (6, " 20-1", None)],
                                  "Id bigint, CaseNum string, CCaseNum string")
    got = {r["Id"]: r["reason"] for r in case_number_anomalies(cases).collect()}
    assert got == {2: "missing", 3: "padded", 4: "long_form", 5: "other", 6: "padded"}


def test_names_needing_cleanup_flags(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([
        (1, 1, "Ann", None, "Lee"), (2, 1, " Bo", None, "Park"), (3, 1, "CARL", None, "DIAZ"),
        (4, 1, "Dee", None, "O’Neil"), (5, 1, "John", None, "Doe"), (6, 1, None, None, "Fox"),
        (7, 2, "Éva", "J", "Kovács")], "Id bigint, Type int, FirstName string, MiddleName string, LastName string")
    got = {r["Id"]: (r["padded"], r["all_caps"], r["curly_apostrophe"], r["placeholder"], r["missing_part"])
           for r in names_needing_cleanup(names).collect()}
    assert got == {2: (True, False, False, False, False), 3: (False, True, False, False, False),
                   4: (False, False, True, False, False), 5: (False, False, False, True, False),
                   6: (False, False, False, False, True)}


def test_tox_result_forms(spark):
    tox = spark.createDataFrame([(" 3.5 ",), ("<0.1",), ("1,000",), ("$5",), ("NaN",), ("2\n",), ("Positive",),
                                 ("1d",), (None,), ("7",)], "Result string")
    got = {r["form"]: r["results"] for r in tox_result_forms(tox).collect()}
    assert got == {"number": 2, "comparator": 1, "thousands": 1, "currency": 1, "not_a_number": 1,
                   "line_break": 1, "word": 1, "other": 1}
    assert sum(got.values()) == len([r for r in rows_of(tox) if r[0] is not None])
