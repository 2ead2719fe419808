"""Appended histories, copy lag, past runs, dated files and declared lengths. All rows are made up."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from syncwright.operators.schema import column_catalog, declared_catalog, new_columns
from syncwright.operators.sets import differing_groups, symmetric_difference
from syncwright.plans.catalog import declare_schemas
from syncwright.plans.history import UnlikeTable, append_batch, copy_lag_report, sync_run_history
from syncwright.plans.surveillance import keyword_case_report, take_over_report_file
from syncwright.sources.sinks import newest_dated_file
from syncwright.sources.tables import declared_schema, read_table
from syncwright.sources.warehouse import Warehouse

NOW = dt.datetime(2022, 1, 1)
LOG = declared_schema("copy_log")


def test_batches_arrive_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "a\tb"), (1, "a\tb"), (None, None)], "n bigint, v string")
    assert append_batch(wh, "H", rows, 1, NOW)
    wh.stage_part("H", rows.limit(0).withColumn("batch", F.lit(2)), "2")  # a stopped run: written, not committed
    assert append_batch(wh, "H", rows.select("v", "n"), 2, NOW) and not append_batch(wh, "H", rows, 1, NOW) and not append_batch(wh, "H", rows, 2, NOW)
    for wrong in (rows.withColumn("n", F.lit("1")), rows.drop("v"), rows.withColumn("w", F.lit(1))):
        with pytest.raises(UnlikeTable):
            append_batch(wh, "H", wrong, 3, NOW)
    want = Counter([(1, "a;b", b) for b in (1, 1, 2, 2)] + [(None, None, b) for b in (1, 2)])
    assert Counter(map(tuple, wh.read("H").select("n", "v", "batch").collect())) == want
    assert [tuple(r) for r in wh.copy_log().collect()] == [("H", 3, NOW)] * 2


def test_copy_lag_equals_a_plain_search(spark):
    rng = random.Random(1)
    when = lambda: NOW + dt.timedelta(minutes=rng.choice([0, 1, 59, 60, rng.randrange(9_000)]))
    audits = [(rng.choice(["A", "A", "A", "B", "b"]), rng.choice([None, 1, 2, 3]), None, when()) for _ in range(600)]
    log = [(rng.choice(["A", "B", "C", "b"]), rng.choice([-1, 0, 5]), rng.choice([None, when(), when(), when()])) for _ in range(80)]
    log += log[:9]
    want = []
    for table, n, at in log:
        seen = [a for a in audits if at and a[0] == table and a[3] <= at]
        before = max((x[2] for x in log if x[0] == table and x[2] and at and x[2] < at), default=dt.datetime.min)
        last = max((a[3] for a in seen), default=None)
        want.append((table, n, at, last, max((a[1] for a in seen if a[3] == last and a[1]), default=None), sum(a[3] > before for a in seen)))
    got = copy_lag_report(spark.createDataFrame(log, LOG), spark.createDataFrame(audits, declared_schema("audits")))
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_runs_are_parted_by_more_than_the_gap(spark):
    hours = lambda h, **more: NOW + dt.timedelta(hours=h, **more)
    log = [("A", 5, hours(0)), ("A", -2, hours(0)), ("a", 0, hours(6)), ("A", 5, hours(12, microseconds=1)), ("A", 1, None), ("B", 1, hours(500))]
    got = sorted(map(tuple, sync_run_history(spark.createDataFrame(log, LOG)).collect()))
    assert got == [(hours(0), hours(6), 360.0, 2, 3, 5, -2), (hours(12, microseconds=1),) * 2 + (0.0, 1, 1, 5, 0), (hours(500),) * 2 + (0.0, 1, 1, 1, 0)]
    late = spark.createDataFrame(log[::-1] + [("A", 1, hours(7)), ("A", 1, hours(7))], LOG)
    assert sorted(tuple(r)[3:5] for r in sync_run_history(late).collect()) == [(1, 1), (2, 6)]
    assert sync_run_history(late.limit(0)).count() == 0


def test_newest_dated_file(spark, scratch):
    df = spark.createDataFrame([(" a\r\n", ""), (None, '"'), (None, '"')], "v string, w string")
    for name in ("RecentKeywordReport_30122021.json", "RecentKeywordReport_01022020", "RecentKeywordReport_32122021", "RecentKeywordReport_01012022.json", "Notes"):
        (df if "3012" in name else df.limit(1)).write.json(f"{scratch}/in/{name}")
    assert newest_dated_file(spark, f"{scratch}/in/", dt.date(2022, 1, 1))[0] == dt.date(2021, 12, 30)
    day = dt.date(2021, 12, 30)
    got = take_over_report_file(spark, f"{scratch}/in", f"{scratch}/out", dt.date(2022, 1, 1), df.schema)
    assert Counter(map(tuple, got.collect())) == Counter([(day, " a\r\n", ""), (day, None, '"'), (day, None, '"')])
    none = take_over_report_file(spark, f"{scratch}/in", f"{scratch}/out", dt.date(2020, 1, 1), df.schema)
    assert none.count() == 0 and none.columns == ["snapshot_date", "v", "w"]


def test_declared_lengths_stay_with_the_table(spark, scratch):
    live = {"T": spark.createDataFrame([(1, "x" * 255, "\U0001f600" * 128, "y" * 4001, None, ["z"])], "Id bigint, a string, b string, c string, d string, e array<string>")}
    wh = Warehouse(spark, scratch)
    rows = {r["column_name"]: (r["column_type"], r["longest"]) for r in declare_schemas(wh, live).collect()}
    assert rows == {"Id": ("BIGINT", None), "a": ("NVARCHAR(255)", 255), "b": ("NVARCHAR(900)", 256), "c": ("NVARCHAR(MAX)", 4001), "d": ("NVARCHAR(255)", None), "e": ("ARRAY<STRING>", None)}
    made = Warehouse(spark, scratch).read("T")
    assert made.count() == 0 and made.columns == live["T"].columns
    drift = new_columns(column_catalog(spark, {"T": made}), declared_catalog(spark, {"t": [("id", "BIGINT", None), ("A", "STRING", 255)]}))
    assert {r["column_name"]: r["column_length"] for r in drift.collect()} == {"b": 900, "c": -1, "d": 255, "e": None}


def test_only_differing_groups_are_compared(spark):
    a = spark.range(10_000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).alias("v"))
    b = a.withColumn("v", F.when(F.col("id") == 5, 1).otherwise(F.col("v")))
    assert differing_groups(a, a.orderBy(F.desc("id"))).count() == 0
    assert 1 <= differing_groups(a, b).count() <= 2
    twice = a.union(a.filter("id = 5"))
    assert differing_groups(a, twice).count() == 1  # the number of copies counts
    assert sorted(map(tuple, symmetric_difference(a, b).collect()), key=str) == [(5, 1, "target"), (5, None, "source")]


def test_keyword_report_filters_large_tables_where_they_are_read(spark, sf01):
    tables = {t: read_table(spark, sf01, t) for t in ("cases", "death_certificates", "death_certificate_causes", "decedents", "names_data", "decedents_items", "code_items", "narratives")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = keyword_case_report(tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.split("== Initial Plan ==")[0].splitlines()
    for table in ("NarrativeDet", "LastName", "DeathCause", "AgeYears"):
        scan = next(i for i, x in enumerate(lines) if "FileScan" in x and table in x)
        above = [x for x in lines[:scan] if "Exchange" in x or "LeftSemi" in x]
        nearest = next(x for x in reversed(lines[:scan]) if "LeftSemi" in x or "Exchange hashpartitioning" in x)
        assert above and "LeftSemi" in nearest  # filtered before it is shuffled


def test_copies_under_unregistered_names(spark):
    from syncwright.plans.registry import unregistered_copies
    row = dict.fromkeys(declared_schema("table_registry").names)
    registry = spark.createDataFrame([row | {"to_table": "Cases"}], declared_schema("table_registry"))
    log = spark.createDataFrame([("Cases", 1, NOW), ("cases", 5, NOW), ("cases", -2, None), ("cases", -2, None)], LOG)
    assert [tuple(r) for r in unregistered_copies(log, registry).collect()] == [("cases", 1, 5, -4, 3, NOW)]
