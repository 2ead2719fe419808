"""Nothing is lost or altered on the way: full change feeds, live row counts, published text, competing writers."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from syncwright.plans.replication import REGISTRY, full_refresh_table, sync_tables
from syncwright.sources.sinks import current_edition, publish_extracts
from syncwright.sources.tables import declared_schema
from syncwright.sources.warehouse import CompetingCommit, Warehouse

NOW = dt.datetime(2022, 1, 1)
EARLIER = dt.datetime(2021, 12, 31, 12)


def registry(spark, table, **own):
    row = dict.fromkeys(declared_schema("table_registry").names)
    row |= {"from_schema": "dbo", "from_table": table, "to_schema": "dbo", "to_table": table, "id_column": "Id", "last_update_datetime": EARLIER,
            "replace_table": False, "replace_keys": False, "replace_updated": False} | own
    return spark.createDataFrame([row], declared_schema("table_registry"))


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_more_changes_than_any_cap_all_arrive(spark, scratch):
    n = 60_000
    old = spark.range(n).select(F.col("id").alias("Id"), F.lit("old").alias("Result"))
    new = old.withColumn("Result", F.lit("new")).union(spark.createDataFrame([(n, "new")], old.schema))
    wh = Warehouse(spark, scratch)
    full_refresh_table(wh, "ToxResults", old, EARLIER)
    wh.replace(REGISTRY, registry(spark, "ToxResults", from_rows=n, to_rows=n, replace_updated=True))
    audits = new.select(F.lit("ToxResults").alias("TableName"), F.col("Id").alias("TableId"), F.lit("19-1").alias("CaseNumber"), F.lit(EARLIER).cast("timestamp_ntz").alias("dte"))
    sync_tables(spark, wh, {"ToxResults": new}, audits, NOW)
    assert same(wh.read("ToxResults"), new)


def test_grown_table_is_rebuilt_although_the_registry_shows_equal_counts(spark, scratch):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "Id bigint, Result string")
    new = spark.createDataFrame([(1, "edited"), (2, "edited"), (3, "c"), (4, "d")], old.schema)
    wh = Warehouse(spark, scratch)
    full_refresh_table(wh, "ToxResults", old, EARLIER)
    wh.replace(REGISTRY, registry(spark, "ToxResults", from_rows=2, to_rows=2, replace_table=True))
    audits = spark.createDataFrame([], "TableName string, TableId bigint, CaseNumber string, dte timestamp_ntz")
    sync_tables(spark, wh, {"ToxResults": new}, audits, NOW)
    assert same(wh.read("ToxResults"), new)
    row = wh.read(REGISTRY).first()
    assert (row["from_rows"], row["to_rows"]) == (4, 4)


def test_published_text_is_unaltered(spark, scratch):
    rows = [(1, " 3.5 "), (2, "19-001 "), (3, "2\n"), (4, 'a "b", c'), (5, None), (6, "\ttab"), (7, " ")]
    df = spark.createDataFrame(rows, "Id int, Result string")
    publish_extracts(spark, {"made_up": df}, scratch)
    parts = sorted(glob.glob(current_edition(spark, scratch, "made_up").replace("file:", "") + "/*.csv"))
    with open(f"{scratch}/joined.csv", "wb") as joined:
        joined.write(b"".join(open(p, "rb").read() for p in parts))
    back = spark.read.csv(f"{scratch}/joined.csv", header=True, multiLine=True, escape='"', schema=df.schema,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert sorted(map(tuple, back.collect())) == rows


def test_a_write_from_an_old_version_is_refused(spark, scratch):
    one, other = Warehouse(spark, scratch), Warehouse(spark, scratch)
    one.replace("T", spark.range(3))
    staged = one.stage("T", one.read("T").union(spark.range(1)))
    other.read("T")
    other.replace("T", spark.range(9))
    with pytest.raises(CompetingCommit):
        one.commit(staged)
    assert one.read("T").count() == 9
