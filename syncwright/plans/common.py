"""Shared helpers of the jobs: loading the tables a job reads, optional tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.sources.tables import empty_table, read_table


def load(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def load_present(spark: SparkSession, source_dir: str, names: Mapping[str, str]) -> dict[str, DataFrame]:
    """The tables among ``{name: dataset}`` that the folder has."""
    found = {}
    for name, dataset in names.items():
        try:
            found[name] = read_table(spark, source_dir, dataset)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def load_optional(spark: SparkSession, source_dir: str, name: str, ddl: str) -> DataFrame:
    """A table the case database may not supply; absent, it is an empty table of ``ddl`` so left
    joins onto it give nulls."""
    found = load_present(spark, source_dir, {name: name})
    return found[name] if found else empty_table(spark, ddl)


def cause_lines(records: DataFrame) -> DataFrame:
    """The cause lines of death records as rows, null lines included, numbered from 1."""
    return records.select("DeathRecord_ID", F.posexplode("Causes").alias("at", "CauseText")).select(
        "DeathRecord_ID", (F.col("at") + 1).cast("int").alias("LineNumber"), "CauseText")
