from datetime import datetime, timedelta

from pyspark.sql import functions as F

from syncwright.operators.aggregates import copy_log_totals, last_copy, new_case_summary
from syncwright.operators.relational import flag_new
from syncwright.operators.sets import symmetric_difference
from syncwright.operators.sync import (check_row_counts, classify_refresh, key_diff, sync_by_changes, sync_by_keys,
                                       update_registry)

from sw_support import rows_of

REG_DDL = ("from_schema string, from_table string, from_rows bigint, to_schema string, to_table string, "
           "to_rows bigint, replace_table boolean, replace_keys boolean, replace_updated boolean, "
           "last_update_datetime timestamp_ntz, id_column string, copy_start_datetime timestamp_ntz")


def test_keyed_sync_counts_per_key_and_null_is_its_own_key(spark):
    src = spark.createDataFrame([(1, "s1"), (2, "s2a"), (2, "s2b"), (None, "sn")], "k bigint, v string")
    tgt = spark.createDataFrame([(1, "t1"), (2, "t2"), (3, "t3"), (0, "t0")], "k bigint, v string")
    plan = sync_by_keys(src, tgt, ["k"])
    assert sorted(rows_of(plan.target), key=str) == sorted([(1, "t1"), (2, "s2a"), (2, "s2b"), (None, "sn")], key=str)
    assert plan.counts() == (3, 3)
    again = sync_by_keys(src, plan.target, ["k"])
    assert again.counts() == (0, 0)


def test_keyed_sync_keeps_edited_rows_with_equal_counts(spark):
    src = spark.createDataFrame([(1, "new")], "k bigint, v string")
    tgt = spark.createDataFrame([(1, "old")], "k bigint, v string")
    assert rows_of(sync_by_keys(src, tgt, ["k"]).target) == [(1, "old")]


def test_key_diff_actions(spark):
    src = spark.createDataFrame([(1,), (2,), (2,), (4,)], "k bigint")
    tgt = spark.createDataFrame([(1,), (2,), (3,)], "k bigint")
    got = sorted(rows_of(key_diff(src, tgt, ["k"])))
    assert got == [(2, 2, 1, "reload"), (3, 0, 1, "delete"), (4, 1, 0, "load")]


def test_change_sync_replaces_and_removes(spark):
    src = spark.createDataFrame([(1, "new1"), (3, "s3")], "Id bigint, v string")
    tgt = spark.createDataFrame([(1, "old1"), (2, "old2"), (3, "t3"), (None, "nullid")], "Id bigint, v string")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "TableId bigint")
    plan = sync_by_changes(src, tgt, "Id", ids)
    assert sorted(rows_of(plan.target), key=str) == sorted([(1, "new1"), (3, "t3"), (None, "nullid")], key=str)
    assert plan.counts() == (2, 1)


def test_symmetric_difference_null_safe_and_repeats(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (5, "only")], "k bigint, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (9, "t")], "k bigint, v string")
    got = sorted(rows_of(symmetric_difference(a, b)), key=str)
    assert got == sorted([(5, "only", "source"), (9, "t", "target")], key=str)


def test_watermark_ignores_non_loading_entries(spark):
    log = spark.createDataFrame([("T", 5, datetime(2021, 1, 1, 9)), ("T", -2, datetime(2021, 1, 1, 10)),
                                 ("T", 0, datetime(2021, 1, 1, 11)), ("U", 0, datetime(2021, 1, 1, 11)),
                                 ("T", 7, None)], "table_name string, copy_rows bigint, copy_datetime timestamp_ntz")
    got = dict((r[0], r[1]) for r in last_copy(log).collect())
    assert got == {"T": datetime(2021, 1, 1, 9), "U": None}
    totals = {r["table_name"]: r for r in copy_log_totals(log).collect()}
    assert (totals["T"]["net_rows"], totals["T"]["loads"], totals["T"]["deletes"], totals["T"]["entries"]) == (10, 12, -2, 4)


def _registry(spark, rows):
    return spark.createDataFrame(rows, REG_DDL)


def test_refresh_mode_boundaries(spark):
    as_of = datetime(2022, 1, 1)
    six = as_of - timedelta(hours=6)
    rows = [("dbo", "A", 5, "dbo", "A", 5, True, False, False, six, "Id", None),
            ("dbo", "B", 5, "dbo", "B", 5, True, False, False, six - timedelta(seconds=1), "Id", None),
            ("dbo", "C", 5, "dbo", "C", 5, False, False, True, as_of - timedelta(days=30), "Id", None),
            ("dbo", "D", 5, "dbo", "D", 5, False, False, True, as_of - timedelta(days=30, seconds=1), "Id", None),
            ("dbo", "E", 5, "dbo", "E", 0, False, True, False, as_of, "Id", None),
            ("dbo", "F", None, "dbo", "F", 5, True, False, False, as_of, "Id", None),
            ("dbo", "G", 5, "dbo", "G", 5, False, True, False, None, "Id", None),
            ("dbo", "H", 5, "dbo", "H", 5, False, False, False, as_of, "Id", None)]
    got = {r["from_table"]: r["mode"] for r in classify_refresh(_registry(spark, rows), as_of).collect()}
    assert got == {"A": "skip", "B": "full", "C": "changes", "D": "full", "E": "full", "F": "full", "G": "full",
                   "H": "skip"}
    third = {r["mode"] for r in classify_refresh(_registry(spark, rows), as_of, 3).collect()}
    assert third == {"keys"}


def test_update_registry_touches_every_row(spark):
    as_of = datetime(2022, 1, 1)
    reg = _registry(spark, [("dbo", "A", 1, "dbo", "A", 2, True, False, False, None, "Id", None),
                            ("dbo", "B", None, "dbo", "B", None, False, True, False, None, None, None)])
    upd = spark.createDataFrame([("dbo", "A", 9, 9, as_of)], "from_schema string, from_table string, from_rows bigint, "
                                                             "to_rows bigint, copy_start_datetime timestamp_ntz")
    out = {r["from_table"]: r for r in update_registry(reg, upd, as_of).collect()}
    assert (out["A"]["from_rows"], out["A"]["to_rows"], out["A"]["copy_start_datetime"]) == (9, 9, as_of)
    assert (out["B"]["from_rows"], out["B"]["to_rows"], out["B"]["copy_start_datetime"]) == (None, None, None)
    assert {r["last_update_datetime"] for r in out.values()} == {as_of}


def test_check_row_counts(spark):
    a = spark.range(3)
    b = spark.range(4)
    got = {r["table_name"]: (r["source_rows"], r["target_rows"], r["counts_equal"])
           for r in check_row_counts({"X": (a, b), "Y": (a, a)}).collect()}
    assert got == {"X": (3, 4, False), "Y": (3, 3, True)}


def test_flag_new_does_not_multiply_rows_and_summary(spark):
    cur = spark.createDataFrame([("21-1",), ("21-1",), ("21-1",), ("21-2",), (None,)], "CaseNum string")
    prev = spark.createDataFrame([("21-2",), ("21-2",)], "CaseNum string")
    flagged = flag_new(cur, prev, "CaseNum")
    assert flagged.count() == 5
    s = new_case_summary(flagged, datetime(2022, 1, 1).date()).first()
    assert (s["new_rows"], s["new_cases"]) == (4, 2)
    assert flag_new(cur, None, "CaseNum").filter(F.col("New") == 1).count() == 5


def test_delete_keys_null_safe(spark):
    from syncwright.operators.sync import delete_keys
    tgt = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (2, "c")], "k bigint, v string")
    keys = spark.createDataFrame([(1,), (None,)], "k bigint")
    plan = delete_keys(tgt, keys, ["k"])
    assert rows_of(plan.target) == [(2, "c")]
    assert plan.counts() == (3, 0)


def test_enrich_chains_left_joins(spark):
    from syncwright.operators.relational import enrich
    base = spark.createDataFrame([(1, 10), (2, 99)], "Id bigint, DecedentId bigint")
    dec = spark.createDataFrame([(10, 5)], "Id bigint, GenderId bigint")
    items = spark.createDataFrame([(5, "Female")], "Id bigint, Description string")
    out = enrich(base, [(dec, "DecedentId", "Id", {"GenderId": "GenderId"}),
                        (items, "GenderId", "Id", {"Description": "Gender"})])
    assert sorted(rows_of(out.select("Id", "Gender")), key=str) == [(1, "Female"), (2, None)]


def test_database_column_catalog_labels_and_keys(spark):
    from syncwright.operators.schema import database_column_catalog
    cols = spark.createDataFrame([
        ("dbo", "Cases", "Id", "int", None, 10, 0, 1), ("dbo", "Cases", "CaseNum", "nvarchar", 255, None, None, 2),
        ("dbo", "Cases", "Notes", "nvarchar", -1, None, None, 3), ("dbo", "Cases", "Weight", "decimal", None, 10, 0, 4),
        ("dbo", "Items", "Id", "int", None, 10, 0, 1)],
        "TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, DATA_TYPE string, CHARACTER_MAXIMUM_LENGTH int, "
        "NUMERIC_PRECISION int, NUMERIC_SCALE int, ORDINAL_POSITION int")
    keys = spark.createDataFrame([("dbo", "Cases", "Id"), ("dbo", "Cases", "Id")],
                                 "TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string")
    got = sorted(rows_of(database_column_catalog(cols, keys)))
    assert got == [("dbo.Cases", "CaseNum", "NVARCHAR(255)", False, 2), ("dbo.Cases", "Id", "INT", True, 1),
                   ("dbo.Cases", "Notes", "NVARCHAR(MAX)", False, 3), ("dbo.Cases", "Weight", "DECIMAL(10,0)", False, 4),
                   ("dbo.Items", "Id", "INT", False, 1)]


def test_change_feed_choice(spark):
    from syncwright.plans.replication import changes_ids_for
    w = datetime(2021, 12, 31, 12, 30)
    audits = spark.createDataFrame([("Cases", 7, "21-7", datetime(2021, 12, 31, 12, 0)),
                                    ("ToxResults", 9, "21-7", datetime(2021, 12, 31, 12, 0)),
                                    ("Cases", 8, "21-8", datetime(2021, 12, 30, 0, 0))],
                                   "TableName string, TableId bigint, CaseNumber string, dte timestamp_ntz")
    by_id = spark.createDataFrame([(7, "x")], "Id bigint, v string")
    col, ids = changes_ids_for(audits, by_id, "dbo", "Cases", "Id", w, 12, 50_000)
    assert col == "Id" and rows_of(ids) == [(7,)]
    parent = spark.createDataFrame([(1, datetime(2021, 12, 31, 5)), (2, datetime(2021, 12, 30))],
                                   "DeathRecord_ID bigint, ModifiedDateTime timestamp_ntz")
    col, ids = changes_ids_for(audits, parent, "vital", "DeathRecord", "DeathRecord_ID", w, 12, 50_000)
    assert col == "DeathRecord_ID" and rows_of(ids) == [(1,)]
    child = spark.createDataFrame([(1, "x"), (2, "y")], "DeathRecord_ID bigint, CauseText string")
    col, ids = changes_ids_for(audits, child, "vital", "DeathRecordCauses", None, w, 12, None, death_records=parent)
    assert col == "DeathRecord_ID" and rows_of(ids) == [(1,)]
    by_case = spark.createDataFrame([("21-7", 1)], "CaseNum string, n int")
    col, ids = changes_ids_for(audits, by_case, "vital", "Other", None, w, 12, 50_000)
    assert col == "CaseNum" and rows_of(ids) == [("21-7",)]
    assert changes_ids_for(audits, spark.createDataFrame([(1,)], "x int"), "vital", "X", None, w, 12, 50_000) is None


def test_default_keys():
    from syncwright.plans.replication import sync_keys
    assert sync_keys(["Id", "CaseNum"], "Id") == ["Id"]
    assert sync_keys(["CaseNum", "v", "DeathRecord_ID"], None) == ["DeathRecord_ID", "CaseNum"]
    assert sync_keys(["Id", "Id2"], None) == ["Id", "Id2"]


def test_cause_lines_follow_their_changed_records(spark, scratch):
    from syncwright.plans.death_records import CAUSES, sync_cause_lines
    from syncwright.sources.warehouse import Warehouse
    ddl = "DeathRecord_ID bigint, ModifiedDateTime timestamp_ntz, Causes array<string>"
    old, new = datetime(2021, 6, 1), datetime(2021, 12, 2)
    wh = Warehouse(spark, scratch + "/wh")
    first = sync_cause_lines(wh, spark.createDataFrame([(1, old, ["a", None]), (2, old, ["b"]), (3, old, [])], ddl), datetime(2021, 12, 1))
    assert (first.mode, first.loaded) == ("full", 3)
    later = spark.createDataFrame([(1, new, ["a\tb"]), (2, old, ["unmarked edit"]), (3, new, ["c"])], ddl)
    second = sync_cause_lines(wh, later, datetime(2021, 12, 3))
    assert (second.deleted, second.loaded) == (2, 2)
    assert sorted(rows_of(wh.read(CAUSES))) == [(1, 1, "a;b"), (2, 1, "b"), (3, 1, "c")]


def test_schema_comparison_and_drift_goldens(spark):
    from pyspark.sql import functions as F

    from syncwright.operators.schema import column_catalog, compare_schemas, declared_catalog, new_columns
    a = spark.createDataFrame([(1, "x")], "Id bigint, Name string")
    pairs = {"same": (a, a.select("Name", "Id")), "retyped": (a, a.withColumn("Id", F.col("Id").cast("int"))),
             "missing": (a, None)}
    src = column_catalog(spark, {n: s for n, (s, _) in pairs.items()})
    tgt = column_catalog(spark, {n: t for n, (_, t) in pairs.items() if t is not None})
    got = {r["table_name"]: r["schemas_equal"] for r in compare_schemas(src, tgt, list(pairs)).collect()}
    assert got == {"same": True, "retyped": False, "missing": False}
    live = column_catalog(spark, {"people": spark.createDataFrame([(1, "x", "y")], "Id bigint, name string, Added string")})
    declared = declared_catalog(spark, {"people": [("id", "BIGINT", None), ("NAME", "STRING", 255),
                                                   ("Removed", "STRING", 10)]})
    assert rows_of(new_columns(live, declared)) == [("people", "Added", "STRING", None)]


def test_schema_difference_forces_full_refresh(spark):
    as_of = datetime(2022, 1, 1)
    reg = _registry(spark, [("dbo", "A", 5, "dbo", "A", 5, False, True, False, as_of, "Id", None)])
    same = classify_refresh(reg, as_of, 1, F.lit(True)).first()["mode"]
    differ = classify_refresh(reg, as_of, 1, F.lit(False)).first()["mode"]
    assert (same, differ) == ("keys", "full")
