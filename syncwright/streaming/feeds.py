"""Structured Streaming jobs over the change feed, the copy log and certificates.

Each job reads its table as a file stream, keeps its progress in a checkpoint folder on the
shared root (so a restarted query neither loses nor repeats rows) and writes results that a
batch read returns. ``run_until_caught_up`` drains what is available and stops, which is how a
scheduled run uses them; the same queries run continuously with a processing-time trigger.

* Per-record change counts keep one state row per audited record, so they are not held in a
  state store: each micro-batch writes its own partial counts under its batch id (a replayed
  batch writes a new run that replaces the old one) and the result combines the partials. Now and then
  those of all earlier batches are merged into one.
* Hourly counts and copy watermarks have a bounded key space (tables x hours, tables) and use
  Spark's stateful aggregation in update mode; each batch's updated keys replace their rows in a
  versioned result table. Nothing is dropped for lateness: there is no watermark, because rows
  may arrive years late and must still count.
* Keyword alerts deduplicate on the certificate id in the state store (only matches are kept)
  and append to a file sink, which is exactly-once across restarts.
* Change replication applies each batch's changed ids to the warehouse copy as a new version;
  the batch id is committed with the version, so a replayed batch is skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from syncwright import config
from syncwright.functions.text import contains_all
from syncwright.operators.relational import anti_join, q
from syncwright.plans.replication import change_sync_table
from syncwright.session import fresh_folder
from syncwright.sources.sinks import KeyedRuns
from syncwright.sources.tables import declared_schema
from syncwright.sources.warehouse import Warehouse


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table's files as a stream. The path is written as a one-name glob (``{name}``) so it
    works both for a table stored as one file and for a folder of part files."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{table}.parquet}}")


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_by_key(wh: Warehouse, table: str, batch: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` by the batch's rows, as a new version.
    A replayed batch id is skipped."""
    marker = f"{table}#batch={batch_id}"
    if wh.has_marker(marker):
        return
    current = wh.read(table, batch.schema)
    batch.persist()  # used twice; the aggregation behind it must not run again
    try:
        kept = anti_join(current, batch, keys)  # a null key is a key
        wh.commit(wh.stage(table, kept.unionByName(batch)), markers=(marker,))
    finally:
        batch.unpersist()


# ------------------------------------------------------------------ per-record change counts

MERGED = -1  # the partial counts of batches long past
MOST_PARTIALS = 16


def _combined(partials: DataFrame) -> DataFrame:
    return partials.groupBy("TableName", "TableId").agg(
        F.sum("changes").cast("bigint").alias("changes"), F.min("first_change").alias("first_change"), F.max("last_change").alias("last_change"))


def change_capture(spark: SparkSession, source_dir: str, state_root: str) -> DataFrame:
    """Per audited record (TableName, TableId): changes, first and last change, from the audit
    feed as a stream. Returns the result after catching up."""
    partials = KeyedRuns(spark, f"{state_root}/partials", "batch_id", "bigint")
    audits = read_stream(spark, source_dir, "audits").filter(q("TableId").isNotNull())

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a new run for the same batch id, which replaces the old one.
        partials.write(batch.groupBy("TableName", "TableId")
                       .agg(F.count(F.lit(1)).alias("changes"), F.min("dte").alias("first_change"),
                            F.max("dte").alias("last_change")), batch_id)
        past = [b for b in partials.values() if b < batch_id]  # only the newest batch can be replayed
        if len(past) >= MOST_PARTIALS:
            partials.merge(past, MERGED, _combined)

    query = (audits.writeStream.foreachBatch(write_partial)
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return change_capture_result(spark, partials)


def change_capture_result(spark: SparkSession, partials: KeyedRuns) -> DataFrame:
    rows = partials.read_all()
    if rows is None:
        return spark.createDataFrame([], "TableName STRING, TableId BIGINT, changes BIGINT, "
                                         "first_change TIMESTAMP_NTZ, last_change TIMESTAMP_NTZ")
    return _combined(rows)


def change_capture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return change_capture(spark, source_dir, fresh_folder(spark, "stream-change-capture"))


STREAM_CHANGE_CAPTURE_SQL = """
SELECT TableName, TableId, count(*) AS changes, min(dte) AS first_change, max(dte) AS last_change
FROM audits WHERE TableId IS NOT NULL GROUP BY ALL
"""


# ------------------------------------------------------------------ hourly counts

def audit_hourly_counts(spark: SparkSession, source_dir: str, state_root: str) -> DataFrame:
    """Per source table and clock-hour tumbling window: audit rows, from the feed as a stream."""
    wh = Warehouse(spark, f"{state_root}/result")
    counts = (read_stream(spark, source_dir, "audits")
              .groupBy("TableName", F.window("dte", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("audit_rows"))
              .select("TableName", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "audit_rows"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda b, i: upsert_by_key(wh, "hourly_counts", b, ["TableName", "window_start"], i))
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return wh.read("hourly_counts", "TableName STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, audit_rows BIGINT")


def audit_hourly_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_hourly_counts(spark, source_dir, fresh_folder(spark, "stream-hourly-counts"))


STREAM_AUDIT_HOURLY_COUNTS_SQL = """
SELECT TableName, date_trunc('hour', dte) AS window_start, date_trunc('hour', dte) + INTERVAL 1 HOUR AS window_end,
       count(*) AS audit_rows
FROM audits GROUP BY ALL
"""


# ------------------------------------------------------------------ keyword alerts

def keyword_alerts(spark: SparkSession, source_dir: str, state_root: str,
                   terms=config.SURVEILLANCE_TERMS) -> DataFrame:
    """One alert per certificate whose hold note holds every keyword, as certificates stream in."""
    alerts = (read_stream(spark, source_dir, "death_certificates")
              .filter(contains_all(q("CauseHoldOther"), terms))
              .select("Id", "CauseHoldOther", "DateCompleted")
              .dropDuplicates(["Id"]))
    sink = f"{state_root}/alerts"
    query = (alerts.writeStream.format("parquet").outputMode("append").option("path", sink)
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.schema("Id BIGINT, CauseHoldOther STRING, DateCompleted TIMESTAMP_NTZ").parquet(sink)


def keyword_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return keyword_alerts(spark, source_dir, fresh_folder(spark, "stream-keyword-alerts"))


STREAM_KEYWORD_ALERTS_SQL = """
SELECT DISTINCT Id, CauseHoldOther, DateCompleted FROM death_certificates
WHERE contains(lower(CauseHoldOther), 'cov') AND contains(lower(CauseHoldOther), 'vac')
"""


# ------------------------------------------------------------------ copy watermarks

def copy_watermarks(spark: SparkSession, source_dir: str, state_root: str) -> DataFrame:
    """Each table's copy watermark (newest time of a copy that loaded rows), as copy-log entries
    stream in; zero or negative entries and late, older entries never lower it."""
    wh = Warehouse(spark, f"{state_root}/result")
    marks = (read_stream(spark, source_dir, "copy_log")
             .filter((q("copy_rows") > 0) & q("copy_datetime").isNotNull())
             .groupBy("table_name").agg(F.max("copy_datetime").alias("watermark")))
    query = (marks.writeStream.outputMode("update")
             .foreachBatch(lambda b, i: upsert_by_key(wh, "copy_watermarks", b, ["table_name"], i))
             .option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return wh.read("copy_watermarks", "table_name STRING, watermark TIMESTAMP_NTZ")


def copy_watermarks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return copy_watermarks(spark, source_dir, fresh_folder(spark, "stream-copy-watermarks"))


STREAM_COPY_WATERMARKS_SQL = """
SELECT table_name, max(copy_datetime) AS watermark FROM copy_log
WHERE copy_rows > 0 AND copy_datetime IS NOT NULL GROUP BY table_name
"""


# ------------------------------------------------------------------ change replication

def replicate_changes(spark: SparkSession, source_dir: str, source: DataFrame, wh: Warehouse, table: str,
                      feed_table: str, state_root: str, as_of: datetime = config.RUN_AS_OF) -> DataFrame:
    """Apply the audit feed as a stream to the warehouse copy of ``table``: every id the feed
    marks (TableName = ``feed_table``, no cap or lookback) is replaced by the source's rows. Each
    micro-batch is one new version with its copy-log entries; a replayed batch is skipped."""
    feed = (read_stream(spark, source_dir, "audits")
            .filter((q("TableName") == feed_table) & q("TableId").isNotNull()).select("TableId"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = f"{table}#feed-batch={batch_id}"
        if wh.has_marker(marker):
            return
        change_sync_table(wh, table, source, "Id", batch.distinct(), as_of, markers=(marker,))

    query = (feed.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_root}/checkpoint")
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return wh.read(table)
