from syncwright.streaming import feeds

from sw_support import duck_for, rows_of


def test_change_capture_restart_neither_loses_nor_double_counts(spark, sf01, scratch):
    first = rows_of(feeds.change_capture(spark, sf01, scratch))
    again = rows_of(feeds.change_capture(spark, sf01, scratch))
    assert sorted(first, key=str) == sorted(again, key=str)
    total = sum(r[2] for r in again)
    want = duck_for(sf01).sql("SELECT count(*) FROM audits WHERE TableId IS NOT NULL").fetchall()[0][0]
    assert total == want


def test_keyword_alerts_emit_once_across_restarts(spark, sf01, scratch):
    first = feeds.keyword_alerts(spark, sf01, scratch).count()
    again = feeds.keyword_alerts(spark, sf01, scratch)
    assert again.count() == first
    assert again.select("Id").distinct().count() == first


def test_hourly_counts_restart_is_idempotent(spark, sf01, scratch):
    a = rows_of(feeds.audit_hourly_counts(spark, sf01, scratch))
    b = rows_of(feeds.audit_hourly_counts(spark, sf01, scratch))
    assert sorted(a, key=str) == sorted(b, key=str)


def test_copy_watermarks_restart_is_idempotent(spark, sf01, scratch):
    a = rows_of(feeds.copy_watermarks(spark, sf01, scratch))
    b = rows_of(feeds.copy_watermarks(spark, sf01, scratch))
    assert sorted(a, key=str) == sorted(b, key=str)
    want = duck_for(sf01).sql("SELECT count(DISTINCT table_name) FROM copy_log WHERE copy_rows > 0 "
                              "AND copy_datetime IS NOT NULL").fetchall()[0][0]
    assert len(b) == want


def test_replicated_changes_restart_applies_nothing_twice(spark, sf01, scratch):
    from pyspark.sql import functions as F

    from syncwright.sources.tables import read_table
    from syncwright.sources.warehouse import Warehouse

    source = read_table(spark, sf01, "tox_results")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.commit(wh.stage("ToxResults", source.filter(F.col("Id") % 5 != 0)))
    first = rows_of(feeds.replicate_changes(spark, sf01, source, wh, "ToxResults", "ToxResults", f"{scratch}/state"))
    log_after_first = wh.copy_log().count()
    again = rows_of(feeds.replicate_changes(spark, sf01, source, Warehouse(spark, f"{scratch}/wh"), "ToxResults",
                                            "ToxResults", f"{scratch}/state"))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert Warehouse(spark, f"{scratch}/wh").copy_log().count() == log_after_first


def test_later_files_update_what_earlier_ones_gave(spark, scratch, monkeypatch):
    """Files that arrive between runs, some with null table names. All rows are made up."""
    import datetime as dt
    from collections import Counter

    from syncwright.sources.tables import declared_schema

    monkeypatch.setattr(feeds, "MOST_PARTIALS", 2)
    day = dt.datetime(2021, 12, 1)
    audits, log = [], []
    for n in range(5):
        new = [("A", 1, None, day), (None, 7, None, day), (None, 7, None, day + dt.timedelta(hours=n)), ("B", n, None, day + dt.timedelta(days=n))]
        marks = [("A", 5, day + dt.timedelta(days=n % 3)), (None, 5, day + dt.timedelta(days=n))]
        spark.createDataFrame(new, declared_schema("audits")).coalesce(1).write.mode("append").parquet(f"{scratch}/in/audits.parquet")
        spark.createDataFrame(marks, declared_schema("copy_log")).coalesce(1).write.mode("append").parquet(f"{scratch}/in/copy_log.parquet")
        audits, log = audits + new, log + marks
        changes = feeds.change_capture(spark, f"{scratch}/in", f"{scratch}/changes")
    assert {(r["TableName"], r["TableId"]): r["changes"] for r in changes.collect()} == Counter((a[0], a[1]) for a in audits)
    assert len(feeds.KeyedRuns(spark, f"{scratch}/changes/partials", "batch_id", "bigint").values()) <= 4
    for _ in range(2):
        hours = feeds.audit_hourly_counts(spark, f"{scratch}/in", f"{scratch}/hours")
        watermarks = feeds.copy_watermarks(spark, f"{scratch}/in", f"{scratch}/marks")
        assert {(r["TableName"], r["window_start"]): r["audit_rows"] for r in hours.collect()} == Counter((a[0], a[3]) for a in audits)
        assert sorted(map(tuple, watermarks.collect()), key=str) == sorted({t: (t, max(x[2] for x in log if x[0] == t)) for t in ("A", None)}.values(), key=str)
        assert hours.count() == len({(a[0], a[3]) for a in audits})
        more = [(None, 7, None, day)]
        spark.createDataFrame(more, declared_schema("audits")).coalesce(1).write.mode("append").parquet(f"{scratch}/in/audits.parquet")
        spark.createDataFrame([(None, 1, day + dt.timedelta(days=90))], declared_schema("copy_log")).coalesce(1).write.mode("append").parquet(f"{scratch}/in/copy_log.parquet")
        audits, log = audits + more, log + [(None, 1, day + dt.timedelta(days=90))]
