"""The case database's tables: declared schemas, names, and readers.

Each table is one Parquet dataset named ``<table>.parquet`` under a source folder. Column names
keep the operational database's spelling; some are SQL keywords (``Order``, ``Type``,
``Interval``), so every reference to them is quoted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Declared columns and types of the twelve case-database tables, in file order.
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "cases": [("Id", "bigint"), ("CaseNum", "string"), ("CCaseNum", "string"), ("CaseTypeId", "bigint"),
              ("EnteredDate", "date"), ("EnteredTime", "int"), ("LastUpdatedDate", "date"),
              ("MannerOfDeathId", "bigint"), ("SubMannerOfDeathId", "bigint"), ("DeathCertificateId", "bigint"),
              ("DecedentId", "bigint"), ("IdentificationAttemptId", "bigint"), ("NarrativeId", "bigint"),
              ("Reopened", "boolean"), ("DrugsSuspected", "string")],
    "decedents": [("Id", "bigint"), ("BirthDate", "date"), ("DeathDate", "date"), ("AgeYears", "int"),
                  ("GenderId", "bigint"), ("EthnicityId", "bigint"), ("HomelessId", "bigint"),
                  ("AddressId", "bigint"), ("PlaceOfBirth", "string")],
    "decedents_items": [("Id", "bigint"), ("Id2", "bigint")],
    "names_data": [("Id", "bigint"), ("Type", "int"), ("FirstName", "string"), ("MiddleName", "string"),
                   ("LastName", "string"), ("Suffix", "string"), ("CompleteName", "string")],
    "narratives": [("Id", "bigint"), ("NarrEnteredDate", "date"), ("Synopsis", "string"),
                   ("NarrativeDet", "string"), ("NarrSceneDescription", "string")],
    "death_certificates": [("Id", "bigint"), ("HowInjury", "string"), ("DateCompleted", "timestamp_ntz"),
                           ("PreliminaryCauseOfDeath", "string"), ("OtherCause", "string"), ("SignedById", "bigint"),
                           ("CauseHeroinRelatedId", "bigint"), ("CauseOfHoldId", "bigint"),
                           ("CauseHoldOther", "string"), ("DrugRelated", "boolean"), ("CauseCleared", "boolean")],
    "death_certificate_causes": [("Id", "bigint"), ("DeathCertificateId", "bigint"), ("DeathCause", "string"),
                                 ("Interval", "string")],
    "tox_results": [("Id", "bigint"), ("EnteredDate", "date"), ("EnteredTime", "int"), ("Test", "string"),
                    ("Analyte", "string"), ("UnitsOfMeasure", "string"), ("Result", "string"),
                    ("Specimen", "string"), ("Deleted", "boolean"), ("Range", "string"), ("CaseId", "bigint"),
                    ("QualitativeResult", "string"), ("QuantResultRangeId", "bigint")],
    "code_items": [("Id", "bigint"), ("Description", "string"), ("Code", "string"), ("ListOfItems", "int"),
                   ("Order", "int"), ("Deleted", "boolean"), ("Active", "boolean")],
    "audits": [("TableName", "string"), ("TableId", "bigint"), ("CaseNumber", "string"),
               ("dte", "timestamp_ntz")],
    "table_registry": [("from_schema", "string"), ("from_table", "string"), ("from_rows", "bigint"),
                       ("to_schema", "string"), ("to_table", "string"), ("to_rows", "bigint"),
                       ("replace_table", "boolean"), ("replace_keys", "boolean"), ("replace_updated", "boolean"),
                       ("last_update_datetime", "timestamp_ntz"), ("id_column", "string"),
                       ("copy_start_datetime", "timestamp_ntz")],
    "copy_log": [("table_name", "string"), ("copy_rows", "bigint"), ("copy_datetime", "timestamp_ntz")],
}

_TYPES = {"bigint": LongType, "int": IntegerType, "string": StringType, "date": DateType,
          "boolean": BooleanType, "timestamp_ntz": TimestampNTZType, "double": DoubleType}


def ddl_schema(columns: list[tuple[str, str]]) -> StructType:
    """A StructType of nullable columns from ``(name, type name)`` pairs; needs no session."""
    return StructType([StructField(n, _TYPES[t]()) for n, t in columns])


DECLARED_SCHEMAS = {name: ", ".join(f"`{c}` {t.upper()}" for c, t in cols) for name, cols in DECLARED_COLUMNS.items()}

CASE_TABLES = tuple(DECLARED_SCHEMAS)

# Tables of the case database without a declared schema.
FURTHER_TABLES = ("addresses", "case_details", "people", "death_record")

# Tables that carry a unique integer key column `Id`.
KEYED_TABLES = ("cases", "decedents", "names_data", "narratives", "death_certificates",
                "death_certificate_causes", "tox_results", "code_items")

# Source-database table names as they appear in the registry, copy log and audit feed, and the
# dataset each one is stored as.
SOURCE_TABLE_NAMES: dict[str, str] = {
    "Cases": "cases",
    "Decedents": "decedents",
    "Decedents_Items": "decedents_items",
    "NamesData": "names_data",
    "Narratives": "narratives",
    "DeathCertificates": "death_certificates",
    "DeathCertificateCauses": "death_certificate_causes",
    "ToxResults": "tox_results",
    "Items": "code_items",
    "Audits": "audits",
}


def declared_schema(name: str) -> StructType:
    return ddl_schema(DECLARED_COLUMNS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; filters and column selections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """A typed empty table, standing in for a table a report joins but the source lacks."""
    return spark.createDataFrame([], StructType.fromDDL(ddl))


def read_query(spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Rows of a parameterised Spark SQL query (named ``:param`` markers). ``tables`` are named in it as ``{name}``."""
    return spark.sql(sql, args=params or None, **tables)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table of the operational database over JDBC, split into ``num_partitions`` range
    reads on ``partition_column`` so many executors read it at once."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_information_schema(spark: SparkSession, url: str, properties: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """The database's ``INFORMATION_SCHEMA.COLUMNS`` and ``KEY_COLUMN_USAGE`` views over JDBC,
    for building its column catalog."""
    return (read_jdbc(spark, url, "INFORMATION_SCHEMA.COLUMNS", properties),
            read_jdbc(spark, url, "INFORMATION_SCHEMA.KEY_COLUMN_USAGE", properties))
