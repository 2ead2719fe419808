"""Tables stored in buckets: a change writes only the buckets that it touches. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from syncwright.plans.replication import REGISTRY, change_sync_table, full_refresh_table, key_sync_table, sync_tables
from syncwright.sources.tables import declared_schema
from syncwright.sources.warehouse import CompetingCommit, Warehouse

NOW = dt.datetime(2022, 1, 1)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def changed_parts(before, after):
    return [n for n in before.parts.keys() | after.parts.keys() if before.parts.get(n) != after.parts.get(n)]


@pytest.fixture
def stored(spark, scratch):
    wh = Warehouse(spark, scratch, rows_per_bucket=100)
    rows = spark.range(2_000).select(F.col("id").alias("Id"), F.lit("old").alias("Result")).union(spark.createDataFrame([(None, "no id")], "Id bigint, Result string"))
    full_refresh_table(wh, "ToxResults", rows, NOW)
    assert wh.state("ToxResults").buckets == 21 and wh.state("ToxResults").rows == 2_001 and same(wh.read("ToxResults"), rows)
    return wh, rows


def test_one_changed_key_writes_one_bucket(spark, stored):
    wh, rows = stored
    new = rows.withColumn("Result", F.when(F.col("Id") == 7, "new").otherwise(F.col("Result")))
    before = wh.state("ToxResults")
    out = change_sync_table(wh, "ToxResults", new, "Id", spark.createDataFrame([(7,)], "TableId bigint"), NOW)
    assert (out.deleted, out.loaded, out.target_rows) == (1, 1, 2_001)
    assert len(changed_parts(before, wh.state("ToxResults"))) == 1 and same(wh.read("ToxResults"), new)

    before = wh.state("ToxResults")
    grown = new.union(spark.createDataFrame([(5_000, "added")], new.schema))
    out = key_sync_table(wh, "ToxResults", grown, ["Id"], NOW)
    assert (out.deleted, out.loaded, out.target_rows) == (0, 1, 2_002)
    assert len(changed_parts(before, wh.state("ToxResults"))) == 1 and same(wh.read("ToxResults"), grown)

    before = wh.state("ToxResults")
    key_sync_table(wh, "ToxResults", grown, ["Id"], NOW)
    assert wh.state("ToxResults") == before  # nothing to write


def test_changes_by_another_column_and_an_emptied_table(spark, stored):
    wh, rows = stored
    new = rows.filter("Id is null or Id != 3").withColumn("Result", F.when(F.col("Id").isNull(), "no id").otherwise("new"))
    out = change_sync_table(wh, "ToxResults", new, "Result", spark.createDataFrame([("old",), ("new",)], "v string"), NOW)
    assert (out.deleted, out.loaded, out.target_rows) == (2_000, 1_999, 2_000) and same(wh.read("ToxResults"), new)
    key_sync_table(wh, "ToxResults", new.limit(0), ["Id"], NOW)
    assert wh.read("ToxResults").count() == 0 and wh.read("ToxResults").columns == ["Id", "Result"]
    key_sync_table(wh, "ToxResults", new, ["Id"], NOW)
    assert same(wh.read("ToxResults"), new)


def test_a_stopped_write_and_a_stale_one(spark, stored):
    wh, rows = stored
    other = Warehouse(spark, wh.root)
    wh.read("ToxResults")
    staged = wh.stage_buckets("ToxResults", wh.read_buckets("ToxResults", [4]).limit(1), [4])
    assert same(other.read("ToxResults"), rows)  # not committed
    change_sync_table(other, "ToxResults", rows.filter("Id is null or Id != 9"), "Id", spark.createDataFrame([(9,)], "TableId bigint"), NOW)
    with pytest.raises(CompetingCommit):
        wh.commit(staged)
    assert wh.read("ToxResults").count() == 2_000


def test_equal_names_in_two_schemas(spark, scratch):
    wh = Warehouse(spark, scratch)
    one, two = (spark.createDataFrame([(i, v)], "Id bigint, v string") for i, v in ((1, "a"), (2, "b")))
    row = dict.fromkeys(declared_schema(REGISTRY).names) | {"replace_table": True, "replace_keys": False, "replace_updated": False, "id_column": "Id", "to_table": "People"}
    wh.replace(REGISTRY, spark.createDataFrame([row | {"from_schema": s, "from_table": "People", "to_schema": s} for s in ("dbo", "vital")], declared_schema(REGISTRY)))
    audits = spark.createDataFrame([], declared_schema("audits"))
    status = sync_tables(spark, wh, {"dbo.People": one, "vital.People": two}, audits, NOW).collect()
    assert [r["rows_loaded"] for r in status] == [1, 1] and all(r["minutes"] > 0 for r in status)
    assert same(wh.read("dbo.People"), one) and same(wh.read("vital.People"), two)
    with pytest.raises(ValueError, match="several schemas"):
        wh.read("People")
