"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.session import shared_root


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added, so that no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the folder that all executors share, and read from there from now on."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(df: DataFrame, text: str) -> int:
    """Bytes of all texts, in one pass that reads this column only."""
    return df.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


class Remembered(dict):
    """Answers of ``work`` by key. Beyond ``limit`` keys the older half is forgotten, and worked out anew if asked for."""

    def __init__(self, work, limit: int = 250_000, longest: int = 64):
        super().__init__()
        self.work, self.limit, self.longest, self.older = work, limit, longest, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.work(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
