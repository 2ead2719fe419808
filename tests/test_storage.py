import csv
import glob
import io
from datetime import date, datetime

from pyspark.sql import functions as F

from syncwright.plans.replication import full_refresh_table, stage_full_refresh
from syncwright.sources.sinks import SnapshotStore, publish_extracts
from syncwright.sources.warehouse import Warehouse


def test_uncommitted_version_is_invisible(spark, scratch):
    wh = Warehouse(spark, scratch)
    first = spark.createDataFrame([(1, "a")], "Id bigint, v string")
    full_refresh_table(wh, "T", first, datetime(2022, 1, 1))
    stage_full_refresh(wh, "T", spark.createDataFrame([(2, "b"), (3, "c")], "Id bigint, v string"))
    assert [tuple(r) for r in wh.read("T").collect()] == [(1, "a")]
    assert sorted(tuple(r)[1] for r in wh.copy_log().collect()) == [1]


def test_full_refresh_logs_deletes_and_loads(spark, scratch):
    wh = Warehouse(spark, scratch)
    full_refresh_table(wh, "T", spark.createDataFrame([(1, "a\tb")], "Id bigint, v string"), datetime(2022, 1, 1))
    full_refresh_table(wh, "T", spark.createDataFrame([(1, "x"), (2, "y")], "Id bigint, v string"), datetime(2022, 1, 2))
    log = sorted((r["copy_datetime"], r["copy_rows"]) for r in wh.copy_log().collect())
    assert log == [(datetime(2022, 1, 1), 1), (datetime(2022, 1, 2), -1), (datetime(2022, 1, 2), 2)]
    assert sum(r[1] for r in log) == wh.read("T").count()


def test_snapshot_store_replaces_dates_and_records_empty(spark, scratch):
    store = SnapshotStore(spark, scratch)
    df = spark.createDataFrame([("21-1", 1)], "CaseNum string, New int")
    store.write(df, date(2021, 12, 30))
    store.write(df.limit(0), date(2021, 12, 31))
    assert store.dates() == [date(2021, 12, 30), date(2021, 12, 31)]
    assert store.latest_before(date(2022, 1, 1)) == date(2021, 12, 31)
    assert store.read(date(2021, 12, 31)).count() == 0
    store.write(spark.createDataFrame([("21-2", 1), ("21-3", None)], "CaseNum string, New int"), date(2021, 12, 30))
    assert sorted(r["CaseNum"] for r in store.read(date(2021, 12, 30)).collect()) == ["21-2", "21-3"]
    assert store.latest_before(date(2021, 12, 30)) is None


def test_publish_extracts_round_trip(spark, scratch):
    # Made-up rows with a comma, a quote, a line break and a null.
    df = spark.createDataFrame([("a,b", 'say "hi"', 1), ("line\nbreak", None, 2)], "x string, y string, n int")
    out = publish_extracts(spark, {"e": df}, scratch)
    publish_extracts(spark, {"e": df}, scratch)
    assert [tuple(r) for r in out.collect()] == [("e", 2)]
    from syncwright.sources.sinks import current_edition
    files = sorted(glob.glob(current_edition(spark, scratch, "e").replace("file:", "") + "/*.csv"))
    joined = "".join(open(f, encoding="utf-8", newline="").read() for f in files)
    assert list(csv.reader(io.StringIO(joined, newline=""))) == [["x", "y", "n"], ["a,b", 'say "hi"', "1"], ["line\nbreak", "", "2"]]


def test_an_extract_of_many_parts_keeps_its_order_and_has_one_header(spark, scratch):
    df = spark.range(0, 5_000, 1, 7).select(F.col("id"), F.col("id").alias("n"), F.lit(None).cast("string").alias("none"))
    assert publish_extracts(spark, {"e": df, "none": df.limit(0)}, scratch).collect() == [("e", 5_000), ("none", 0)]
    from syncwright.sources.sinks import current_edition
    files = sorted(glob.glob(current_edition(spark, scratch, "e").replace("file:", "") + "/*.csv"))
    lines = [x for f in files for x in open(f).read().splitlines()]
    assert len(files) > 2 and lines[0] == "id,n,none" and [x.split(",")[1] for x in lines[1:]] == [str(n) for n in range(5_000)]
    empty = glob.glob(current_edition(spark, scratch, "none").replace("file:", "") + "/*.csv")
    assert "".join(open(f).read() for f in empty) == "id,n,none\n"


def test_drop_retires_without_deleting(spark, scratch):
    wh = Warehouse(spark, scratch)
    v = wh.replace("T", spark.createDataFrame([(1,)], "Id bigint"))
    wh.drop("T")
    assert wh.read("T") is None and Warehouse(spark, scratch).read("T") is None
    assert spark.read.parquet(v.folder).count() == 1


def test_create_table_and_append_rows(spark, scratch):
    from syncwright.sources.sinks import append_rows, create_table
    t = create_table(spark, f"{scratch}/t", [("Id", "bigint"), ("name", "string")])
    assert t.count() == 0 and t.columns == ["Id", "name"]
    append_rows(spark.createDataFrame([("x", 1)], "name string, Id bigint"), f"{scratch}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("Id", "name").collect()] == [(1, "x")]


def test_load_stops_on_a_schema_mismatch_before_writing(spark, sf01, scratch):
    import pytest
    from pyspark.sql import functions as F

    from syncwright.plans.catalog import SchemaMismatch, load_case_tables
    from syncwright.sources.tables import CASE_TABLES, read_table

    source = f"{scratch}/source"
    for t in CASE_TABLES:
        df = read_table(spark, sf01, t)
        if t == "narratives":
            df = df.withColumn("NarrEnteredDate", F.col("NarrEnteredDate").cast("string"))
        df.write.parquet(f"{source}/{t}.parquet")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    with pytest.raises(SchemaMismatch, match="narratives"):
        load_case_tables(spark, source, warehouse.root)
    assert all(warehouse.read(t) is None for t in CASE_TABLES)


def test_load_case_tables_rerun_replaces(spark, sf01, scratch):
    from syncwright.plans.catalog import load_case_tables
    first = {r["table_name"]: r["rows_written"] for r in load_case_tables(spark, sf01, scratch).collect()}
    again = {r["table_name"]: r["rows_written"] for r in load_case_tables(spark, sf01, scratch).collect()}
    assert first == again
    assert Warehouse(spark, scratch).read("cases").count() == first["cases"]


def test_sync_all_tables_rerun_keeps_targets_equal_to_sources(spark, sf01, scratch):
    from collections import Counter

    from syncwright.functions.text import sanitize_text
    from syncwright.plans.replication import sync_all_tables_job
    from syncwright.sources.tables import SOURCE_TABLE_NAMES, read_table

    first = sync_all_tables_job(spark, sf01, datetime(2022, 1, 1), warehouse=scratch)
    assert {r["mode"] for r in first.collect() if r["note"] is None} == {"full"}
    second = sync_all_tables_job(spark, sf01, datetime(2022, 1, 1, 1), warehouse=scratch)
    modes = {r["table_name"]: r["mode"] for r in second.collect()}
    assert "full" not in {m for t, m in modes.items() if t in SOURCE_TABLE_NAMES}
    wh = Warehouse(spark, scratch)
    for name in ("ToxResults", "Decedents_Items", "Cases"):
        source = sanitize_text(read_table(spark, sf01, SOURCE_TABLE_NAMES[name]))
        assert Counter(map(tuple, wh.read(name).collect())) == Counter(map(tuple, source.collect()))
    log_sum = {r["table_name"]: 0 for r in wh.copy_log().collect()}
    for r in wh.copy_log().filter("copy_datetime >= '2022-01-01'").collect():
        log_sum[r["table_name"]] += r["copy_rows"]
    assert log_sum["ToxResults"] == wh.read("ToxResults").count()


def test_sync_tables_reports_a_table_without_a_change_feed(spark, scratch):
    from syncwright.plans.replication import REGISTRY, sync_tables
    as_of = datetime(2022, 1, 1)
    wh = Warehouse(spark, scratch)
    reg = spark.createDataFrame(
        [("vital", "Plain", 2, "dbo", "Plain", 2, False, False, True, as_of, None, None)],
        "from_schema string, from_table string, from_rows bigint, to_schema string, to_table string, to_rows bigint, "
        "replace_table boolean, replace_keys boolean, replace_updated boolean, last_update_datetime timestamp_ntz, "
        "id_column string, copy_start_datetime timestamp_ntz")
    wh.replace(REGISTRY, reg, count=False)
    source = spark.createDataFrame([(1, "a"), (2, "b")], "code bigint, label string")
    wh.replace("Plain", source, [("Plain", 2, datetime(2021, 12, 31, 12))])
    audits = spark.createDataFrame([], "TableName string, TableId bigint, CaseNumber string, dte timestamp_ntz")
    status = sync_tables(spark, wh, {"Plain": source}, audits, as_of).collect()
    assert [(r["table_name"], r["mode"], r["note"]) for r in status] == [("Plain", "error", "no change feed applies")]
    assert sorted(map(tuple, wh.read("Plain").collect())) == [(1, "a"), (2, "b")]
