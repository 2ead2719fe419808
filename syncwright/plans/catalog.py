"""Schema jobs: the column catalog, schema comparison, the drift report and the validated load
of the raw case-database files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from syncwright.functions.labels import spark_type_label
from syncwright.operators.aggregates import row_counts
from syncwright.operators.schema import (TEXT_LENGTH, column_catalog, compare_schemas, declared_length, longest_texts,
                                         new_columns)
from syncwright.plans.common import load
from syncwright.session import fresh_folder
from syncwright.sources.tables import CASE_TABLES, FURTHER_TABLES, KEYED_TABLES, declared_schema
from syncwright.sources.warehouse import Warehouse

TABLE_KEYS = {t: ["Id"] for t in KEYED_TABLES}


def column_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the twelve case-database tables as read, with type label, key flag and
    position."""
    return column_catalog(spark, load(spark, source_dir, CASE_TABLES), TABLE_KEYS).drop("column_length")


COLUMN_CATALOG_SQL = """
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT'
                      WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' ELSE data_type END AS column_type,
       (column_name = 'Id' AND table_name IN ('cases', 'decedents', 'names_data', 'narratives',
        'death_certificates', 'death_certificate_causes', 'tox_results', 'code_items')) AS is_key,
       CAST(ordinal_position AS INTEGER) AS ordinal
FROM information_schema.columns
WHERE table_name IN ('cases', 'decedents', 'decedents_items', 'names_data', 'narratives', 'death_certificates',
                     'death_certificate_causes', 'tox_results', 'code_items', 'audits', 'table_registry', 'copy_log')
"""


def compare_table_schemas(spark: SparkSession, pairs: dict[str, tuple[DataFrame, DataFrame | None]]) -> DataFrame:
    """Per (source, target) pair keyed by table name: whether both hold the same (name, type)
    set; a missing target (None) is unequal."""
    sources = column_catalog(spark, {n: s for n, (s, _) in pairs.items()})
    targets = column_catalog(spark, {n: t for n, (_, t) in pairs.items() if t is not None})
    return compare_schemas(sources, targets, list(pairs))


def schema_drift(spark: SparkSession, live: dict[str, DataFrame], declared: DataFrame) -> DataFrame:
    """Live columns of declared tables that the declarations lack (names ignoring case)."""
    return new_columns(column_catalog(spark, live), declared)


class SchemaMismatch(Exception):
    """A file's columns or types differ from its declaration; nothing was written."""


def check_declared(df: DataFrame, name: str, declared: StructType) -> None:
    live = [(f.name, spark_type_label(f.dataType)) for f in df.schema.fields]
    want = [(f.name, spark_type_label(f.dataType)) for f in declared.fields]
    if live != want:
        raise SchemaMismatch(f"table {name}: columns {live} differ from the declaration {want}")


def load_case_tables(spark: SparkSession, source_dir: str, warehouse_root: str) -> DataFrame:
    """Check every raw table against its declared schema, then write each one unchanged as a
    replacing warehouse version. A mismatch stops the run before anything is written. Returns
    ``(table_name, rows_read, rows_written, schema_ok)``."""
    tables = load(spark, source_dir, CASE_TABLES)
    for name, df in tables.items():
        check_declared(df, name, declared_schema(name))
    wh = Warehouse(spark, warehouse_root)
    counts = {r["table_name"]: r["row_count"] for r in row_counts(tables).collect()}
    results = []
    for name, df in tables.items():
        staged = wh.replace(name, df)
        results.append((name, counts[name], staged.rows, True))
    return spark.createDataFrame(results, "table_name string, rows_read bigint, rows_written bigint, schema_ok boolean")


def load_case_tables_job(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return load_case_tables(spark, source_dir, warehouse_root or fresh_folder(spark, "warehouse"))


LOAD_CASE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, true AS schema_ok FROM {t}"
    for t in CASE_TABLES)


def declare_schemas(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Declare a schema for each live table and create its empty warehouse table, in place of one of that name.

    Text columns get the smallest of a few lengths that holds their longest text. The lengths stay with the created
    tables as column metadata, where the catalog and the drift report find them. Returns one row per column:
    ``table_name``, ``column_name``, ``ordinal``, ``column_type`` and ``longest``, the longest text found."""
    measured = longest_texts(tables)
    rows = []
    for name, df in tables.items():
        fields = []
        for i, f in enumerate(df.schema, 1):
            longest = measured[name].get(f.name)
            label, metadata = spark_type_label(f.dataType), {}
            if isinstance(f.dataType, StringType):
                length = declared_length(longest)
                label, metadata = f"NVARCHAR({'MAX' if length == -1 else length})", {TEXT_LENGTH: length}
            fields.append(StructField(f.name, f.dataType, True, metadata))
            rows.append((name.lower(), f.name, i, label, longest))
        wh.create(name, StructType(fields))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, column_type string, longest bigint")


def declare_schemas_job(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse_root or fresh_folder(spark, "warehouse"))
    return declare_schemas(wh, load(spark, source_dir, CASE_TABLES + FURTHER_TABLES))
