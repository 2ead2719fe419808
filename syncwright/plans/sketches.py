"""Approximate answers in bounded memory: distinct counts (HyperLogLog++), quantiles
(Greenwald-Khanna sketches) and heavy hitters (a frequent-items pass, then exact counts of its
bounded candidate set)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.numbers import is_numeric, to_number
from syncwright.operators.relational import exclude_deleted, q
from syncwright.sources.tables import read_table


def approx_changed_id_counts(audits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per audited table: exact row count and the estimated distinct non-null ids."""
    return audits.groupBy("TableName").agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.approx_count_distinct("TableId", rsd).cast("double").alias("est_ids"))


def approx_changed_id_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_changed_id_counts(read_table(spark, source_dir, "audits"))


def approx_result_quantiles(tox_results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per analyte as stored: number of numeric undeleted results and approximate p50, p90 and
    p99 (each an actual value within 1/accuracy of its rank)."""
    vals = (exclude_deleted(tox_results).filter(q("Analyte").isNotNull() & is_numeric("Result"))
            .select("Analyte", to_number("Result").alias("v")))
    pct = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("Analyte").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
            .select("Analyte", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def approx_result_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_result_quantiles(read_table(spark, source_dir, "tox_results"))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Values holding at least ``share`` of the non-null rows, with their row counts.

    A single frequent-items pass (support ``share * slack``; memory bounded by 1/support per task)
    yields a candidate superset of at most about 1/support values. Their exact counts then come
    from one filtered aggregation, and only candidates reaching ``share`` are kept."""
    rows = df.filter(q(col).isNotNull()).select(col)
    candidates = rows.stat.freqItems([col], support=share * slack).collect()[0][0]
    total = rows.count()
    if not candidates or total == 0:
        return df.sparkSession.createDataFrame([], f"{col} string, est_rows double")
    counted = (rows.filter(q(col).isin(list(candidates))).groupBy(col)
               .agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    return counted.filter(q("est_rows") >= F.lit(share * total))


def approx_heavy_case_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(read_table(spark, source_dir, "audits"), "CaseNumber")
