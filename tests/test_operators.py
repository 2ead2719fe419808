from datetime import date, datetime

from pyspark.sql import functions as F
from syncwright.operators.aggregates import latest_by, row_counts
from syncwright.operators.relational import natural_join, project, restrict_to_ids, restrict_to_keys
from syncwright.operators.sync import copy_log_rows
from syncwright.sources.sinks import latest_snapshot, write_snapshot
from syncwright.sources.tables import read_query, read_tables

from sw_support import rows_of


def test_project_renames_reorders_and_quotes(spark):
    df = spark.createDataFrame([(1, "x", True)], "`Probable OD` int, `Order` string, keep boolean")
    out = project(df, {"Order": "Order", "od": "Probable OD", "flag": F.col("keep")})
    assert out.columns == ["Order", "od", "flag"] and rows_of(out) == [("x", 1, True)]


def test_natural_join_matches_nulls(spark):
    a = spark.createDataFrame([(1, None, "a"), (2, "x", "b")], "k int, j string, va string")
    b = spark.createDataFrame([(1, None, "c"), (2, "y", "d")], "k int, j string, vb string")
    assert sorted(rows_of(natural_join(a, b, "left")), key=str) == sorted([(1, None, "a", "c"), (2, "x", "b", None)], key=str)


def test_restrictions(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (2, "c")], "k int, v string")
    ids = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert sorted(rows_of(restrict_to_ids(df, "k", ids))) == [(1, "a"), (1, "b")]
    keys = spark.createDataFrame([(None, "n"), (2, "c")], "k int, v string")
    assert sorted(rows_of(restrict_to_keys(df, keys, ["k", "v"])), key=str) == sorted([(None, "n"), (2, "c")], key=str)


def test_latest_by_ignores_null_orders(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("a", None, "none"), ("b", None, "x")],
                               "g string, o int, v string")
    assert rows_of(latest_by(df, ["g"], "v", "o")) == [("a", "new")]


def test_copy_log_rows_signs(spark):
    at = datetime(2022, 1, 1)
    assert rows_of(copy_log_rows(spark, "T", 3, 0, at)) == [("T", -3, at), ("T", 0, at)]
    assert rows_of(copy_log_rows(spark, "T", 0, 5, at)) == [("T", 5, at)]


def test_read_query_with_parameters(spark, sf01):
    tables = read_tables(spark, sf01, ["code_items"])
    tables["code_items"].createOrReplaceTempView("code_items_view")
    out = read_query(spark, "SELECT count(*) AS n FROM code_items_view WHERE ListOfItems = :list", {"list": 101})
    want = tables["code_items"].filter(F.col("ListOfItems") == 101).count()
    assert rows_of(out) == [(want,)]
    assert rows_of(row_counts(tables)) == [("code_items", tables["code_items"].count())]


def test_snapshot_helpers(spark, scratch):
    df = spark.createDataFrame([("21-1",)], "CaseNum string")
    assert write_snapshot(spark, df, scratch, date(2021, 12, 30)) == 1
    assert latest_snapshot(spark, scratch, date(2021, 12, 30)) is None
    got = latest_snapshot(spark, scratch, date(2021, 12, 31))
    assert rows_of(got) == [("21-1", date(2021, 12, 30))]


def test_most_recent_matches_brute_force(spark):
    import random

    from syncwright.operators.topk import most_recent
    rng = random.Random(5)
    base = datetime(2021, 12, 31)
    rows = []
    for i in range(3000):
        ts = None if i % 97 == 0 else base.replace(hour=rng.randrange(24), minute=rng.choice([0, 30]))
        rows.append((rng.choice(["A", "B", None]), rng.choice([1, 2, None]), ts))
    df = spark.createDataFrame(rows, "t string, i bigint, dte timestamp_ntz")

    def order(r):
        t, i, ts = r
        newest = -(ts - base).total_seconds() if ts is not None else 0.0
        return (ts is None, newest, t is not None, t or "", i is not None, i or 0)
    ranked = sorted(rows, key=order)
    for n in (1, 37, 500, 2999, 5000):
        got = rows_of(most_recent(df, "dte", n, ["t", "i"], rank_col="rank"))
        assert [g[:3] for g in got] == ranked[:n]
        assert [g[3] for g in got] == list(range(1, min(n, len(rows)) + 1))
