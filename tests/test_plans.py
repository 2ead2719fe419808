"""Plan checks: filters reach the scan, no Python UDF or cartesian product in the jobs."""

import pytest

from syncwright.plans import audit, extracts, surveillance, validation


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [extracts.toxicology_extract_job, extracts.case_cause_slots_job,
                                 audit.case_change_timeline_job, surveillance.keyword_case_report_job,
                                 validation.case_completeness_job, audit.changed_ids_job])
def test_no_python_udf_or_cartesian(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_prefix_filter_reaches_parquet(spark, sf01):
    text = plan_text(extracts.toxicology_extract_job(spark, sf01))
    assert "StringStartsWith(CaseNum,18)" in text


def test_rows_without_an_id_are_dealt_to_many_tasks(spark):
    from pyspark.sql import functions as F

    from syncwright.operators.relational import join_where_known
    rows = spark.range(2000).select("id", F.when(F.col("id") < 10, F.col("id")).alias("staff"))
    names = spark.range(20).select(F.col("id").alias("k"), F.concat(F.lit("n"), "id").alias("name"))
    out = join_where_known(rows, names.hint("shuffle_hash"), "staff", "k", {"name": "name"}, "id")
    assert out.count() == 2000 and out.filter("name = concat('n', staff)").count() == 10
    assert "hashpartitioning(staff" in plan_text(out) and "__deal" in plan_text(out).split("hashpartitioning(staff")[1][:20]


def test_lookback_filter_reaches_parquet(spark, sf01):
    text = plan_text(audit.changed_cases_job(spark, sf01))
    assert "GreaterThanOrEqual(dte,2021-12-31T01:00)" in text


def test_newest_rows_cutoff_reaches_parquet(spark, sf01):
    from syncwright.operators.topk import most_recent
    from syncwright.sources.tables import read_table
    audits = read_table(spark, sf01, "audits")
    text = plan_text(most_recent(audits, "dte", 100, ["TableName", "TableId", "CaseNumber"]))
    assert "PushedFilters: [IsNotNull(dte), GreaterThanOrEqual(dte," in text
    assert "TakeOrderedAndProject" in text
