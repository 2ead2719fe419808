"""Schema comparison over column-catalog DataFrames, so one query covers every table of a
warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from syncwright.functions.labels import spark_type_label, type_label
from syncwright.operators.relational import q, union_all

CATALOG_DDL = "table_name STRING, column_name STRING, column_type STRING, is_key BOOLEAN, ordinal INT, column_length INT"
# Column metadata: the declared length of a text column, -1 for any length.
TEXT_LENGTH = "text_length"
TEXT_SIZES = (255, 900, 4000)


def column_catalog(spark: SparkSession, tables: Mapping[str, DataFrame],
                   keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per column of each table: ``table_name``, ``column_name`` (as stored),
    ``column_type`` (upper-case Spark type name), ``is_key``, 1-based ``ordinal`` and ``column_length``, the declared
    length of a text column that has one (-1: any). Built from the tables' schemas alone; no data is read."""
    keys = keys or {}
    rows = [(name, f.name, spark_type_label(f.dataType), f.name in set(keys.get(name, ())), i + 1, f.metadata.get(TEXT_LENGTH))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, CATALOG_DDL)


def database_column_catalog(columns: DataFrame, key_usage: DataFrame) -> DataFrame:
    """Catalog of a database from its information-schema views: ``columns`` shaped like
    ``INFORMATION_SCHEMA.COLUMNS`` (TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME, DATA_TYPE,
    CHARACTER_MAXIMUM_LENGTH, NUMERIC_PRECISION, NUMERIC_SCALE, ORDINAL_POSITION) and
    ``key_usage`` like ``KEY_COLUMN_USAGE`` (TABLE_SCHEMA, TABLE_NAME, COLUMN_NAME). Type labels
    read ``NVARCHAR(255)``, ``NVARCHAR(MAX)`` or ``DECIMAL(p,s)``; a column is a key when it
    takes part in any key constraint."""
    keys = (key_usage.select(F.col("TABLE_SCHEMA").alias("__s"), F.col("TABLE_NAME").alias("__t"),
                             F.col("COLUMN_NAME").alias("__c")).distinct().withColumn("__key", F.lit(True)))
    cond = ((F.col("TABLE_SCHEMA") == F.col("__s")) & (F.col("TABLE_NAME") == F.col("__t"))
            & (F.col("COLUMN_NAME") == F.col("__c")))
    j = columns.join(keys, cond, "left")
    return j.select(
        F.concat_ws(".", "TABLE_SCHEMA", "TABLE_NAME").alias("table_name"), F.col("COLUMN_NAME").alias("column_name"),
        type_label("DATA_TYPE", "CHARACTER_MAXIMUM_LENGTH", "NUMERIC_PRECISION", "NUMERIC_SCALE").alias("column_type"),
        F.coalesce(F.col("__key"), F.lit(False)).alias("is_key"), F.col("ORDINAL_POSITION").cast("int").alias("ordinal"))


def declared_catalog(spark: SparkSession, declared: Mapping[str, str | Sequence[tuple]]) -> DataFrame:
    """Catalog of declared schemas: ``{table: [(column, type, length), ...]}``."""
    rows = [(t, c, ty.upper(), ln, i + 1) for t, cols in declared.items() for i, (c, ty, ln) in enumerate(cols)]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, column_type STRING, "
                                       "column_length INT, ordinal INT")


def compare_schemas(source_catalog: DataFrame, target_catalog: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Per table: ``schemas_equal`` when both sides hold the same set of (column name, type);
    order, nullability and keys are ignored, names compare exactly, a missing target is
    unequal."""
    s = source_catalog.select("table_name", "column_name", "column_type").distinct().withColumn("__s", F.lit(1))
    t = target_catalog.select("table_name", "column_name", "column_type").distinct().withColumn("__t", F.lit(1))
    both = s.join(t, ["table_name", "column_name", "column_type"], "full")
    per_table = both.groupBy("table_name").agg(
        F.count(F.when(q("__s").isNull() | q("__t").isNull(), 1)).alias("__diff"),
        F.count(q("__t")).alias("__tcols"))
    names = source_catalog.sparkSession.createDataFrame([(n,) for n in tables], "table_name string")
    return (names.join(per_table, "table_name", "left")
            .select("table_name", ((F.coalesce(q("__diff"), F.lit(1)) == 0)
                                   & (F.coalesce(q("__tcols"), F.lit(0)) > 0)).alias("schemas_equal")))


def new_columns(live_catalog: DataFrame, declared: DataFrame) -> DataFrame:
    """Live columns of declared tables that the declaration lacks, names compared ignoring case:
    ``(table_name, column_name, column_type, column_length)``. Removed or retyped columns and
    undeclared tables give no rows."""
    decl = declared.select(F.lower("table_name").alias("__t"), F.lower("column_name").alias("__c"))
    declared_tables = decl.select(q("__t").alias("__dt")).distinct()
    live = live_catalog.withColumn("__lt", F.lower("table_name")).withColumn("__lc", F.lower("column_name"))
    live = live.join(declared_tables, q("__lt") == q("__dt"), "left_semi")
    missing = live.join(decl, (q("__lt") == q("__t")) & (q("__lc") == q("__c")), "left_anti")
    return missing.select("table_name", "column_name", "column_type", "column_length")


def longest_texts(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, int | None]]:
    """For each table, the length of the longest text in each text column, in 16-bit units as NVARCHAR counts them; None where all
    are null. All tables are measured in one Spark job."""
    texts = {n: [f.name for f in df.schema if isinstance(f.dataType, StringType)] for n, df in tables.items()}
    units = lambda c: F.max(F.octet_length(F.encode(q(c), "UTF-16BE")) / 2).cast("long")
    parts = [df.agg(F.array(*[units(c) for c in texts[n]]).cast("array<bigint>").alias("longest")).select(F.lit(n).alias("n"), "longest") for n, df in tables.items()]
    return {r["n"]: dict(zip(texts[r["n"]], r["longest"])) for r in union_all(parts).collect()}


def declared_length(longest: int | None) -> int:
    """The first declared text length that holds ``longest``; -1 where only any length does."""
    return next((size for size in TEXT_SIZES if (longest or 0) <= size), -1)
