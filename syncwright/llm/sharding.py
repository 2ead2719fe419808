"""Shards of nearly equal size in which equal texts stay together.

The largest groups go first, each to the shard with the least so far, which a heap finds. Groups of at
least a small share of all bytes are few, and each is placed by itself. The many smaller ones are first
joined into a fixed number of bundles by hash, and the bundles are placed like groups. So the number of
things to place never grows with the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from syncwright.llm.common import durable, read, shuffle_width

BUNDLES = 4096


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of each key: by falling size, to the shard with the least so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot) for each row; ``size`` is the text's bytes and one more.

    Slots count from 0 in each shard without gaps. Null texts count as empty, and all empty texts stay
    together like other equal ones. Repeated and null ids are rows like any other. An empty table gives
    no rows."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = durable(docs.select(F.col(id_col).alias("doc"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")))
    bundle = F.pmod("same", F.lit(BUNDLES))
    groups = durable(rows.groupBy("same").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.filter(F.col("size") * BUNDLES >= total)  # at most BUNDLES of them
    small = groups.filter(F.col("size") * BUNDLES < total).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size"))
    sizes = {("group", r["same"]): r["size"] for r in large.collect()} | {("bundle", r["bundle"]): r["size"] for r in small.collect()}
    placed = longest_first(sizes, shards)
    alone = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "group"], "same long, own int")
    joint = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if kind == "bundle"], "bundle long, joint int")
    rows = rows.withColumn("bundle", bundle).join(F.broadcast(alone), "same", "left").join(F.broadcast(joint), "bundle", "left")
    rows = rows.select("doc", "size", "text_crc32", F.coalesce("own", "joint").alias("shard"), F.pmod(F.xxhash64("doc", "same"), F.lit(4 * shuffle_width(spark))).alias("cell"))
    # Slots: a count for each cell of each shard says where the cell begins.
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    inside = Window.partitionBy("shard", "cell").orderBy("doc", "text_crc32", "size")
    return rows.withColumn("n", F.row_number().over(inside) - 1).join(begins, ["shard", "cell"]).select(
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", (F.col("begin") + F.col("n")).alias("slot"))


def balanced_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return balanced_shards(read(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
