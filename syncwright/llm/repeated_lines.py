"""Removal of repeated lines, by runs of three: single lines such as headings may recur, passages may not.

Every three consecutive lines are hashed. Where a hash occurs more than once, the first occurrence stays,
in order of document id and place, and the lines of all later ones go. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.common import free_name, read

WINDOW = 3


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the later occurrences of any three consecutive lines, and ``removed_lines``, the runs
    (first, count) of lines that went.

    Lines end with a line break and are compared exactly; three of white space only are no repeat. Texts of
    fewer than three lines, null texts and rows without an id stay as they are. Rows with equal ids and texts are one
    document. A column named ``removed_lines`` is replaced."""
    docs = docs.drop("removed_lines")
    version, runs = free_name(docs, "version"), free_name(docs, "runs")
    docs = docs.withColumn(version, F.xxhash64(text_col))
    lines = F.split(F.col(text_col), "\n")
    windows = (docs.filter(F.col(id_col).isNotNull() & F.contains(F.col(text_col), F.lit("\n")))
               .select(F.col(id_col).alias("doc"), F.col(version).alias("version"), lines.alias("lines")).filter(F.size("lines") >= WINDOW)
               .select("doc", "version", F.posexplode(F.expr(f"""transform(sequence(0, size(lines) - {WINDOW}), i -> if(
                    trim(BOTH ' \\t\\r' FROM concat(lines[i], lines[i + 1], lines[i + 2])) = '', null,
                    struct(xxhash64(lines[i], lines[i + 1], lines[i + 2]) as one, xxhash64(lines[i + 2], lines[i + 1], lines[i]) as two)))""")).alias("at", "hash"))
               .filter("hash is not null").select("doc", "version", "at", "hash.*"))
    place = F.struct("doc", "version", "at")
    firsts = windows.groupBy("one", "two").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last").drop("last")
    later = windows.join(firsts, ["one", "two"]).filter(place != F.col("first")).select("doc", "version", "at").distinct()
    # Neighbouring and overlapping windows make one run.
    own = Window.partitionBy("doc", "version").orderBy("at")
    later = later.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(own) > WINDOW, F.lit(True)).cast("int"))
    later = later.withColumn("run", F.sum("new").over(own))
    spans = later.groupBy("doc", "version", "run").agg(F.min("at").alias("first"), (F.max("at") - F.min("at") + WINDOW).alias("count"))
    spans = spans.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("first", "count"))).alias(runs))
    spans = spans.withColumnsRenamed({"doc": free_name(docs, "run_doc"), "version": free_name(docs, "run_version")})
    key, other = spans.columns[:2]
    out = docs.join(spans, (docs[id_col] == spans[key]) & (docs[version] == spans[other]), "left")
    # What is left: the lines between each two runs.
    ends = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["first"] + r["count"]))
    starts = F.concat(F.transform(runs, lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice(lines, a + 1, b - a)))
    text = F.when(F.col(runs).isNull(), F.col(text_col)).otherwise(F.concat_ws("\n", kept))
    none = F.array().cast("array<struct<first:int,count:int>>")
    return out.withColumns({text_col: text, "removed_lines": F.coalesce(F.col(runs), none)}).select(*[c for c in docs.columns if c != version], "removed_lines")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the number of its repeated lines and the text without them."""
    removed = F.aggregate("removed_lines", F.lit(0), lambda n, r: n + r["count"])
    return without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", removed.alias("n_removed_lines"), "removed_lines", "text")
