"""Type labels for column catalogs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def spark_type_label(data_type: DataType) -> str:
    """Upper-case Spark SQL type name, e.g. BIGINT, STRING, TIMESTAMP_NTZ, DECIMAL(10,2)."""
    return data_type.simpleString().upper()


def type_label(type_name: Column | str, length: Column | str, precision: Column | str,
               scale: Column | str) -> Column:
    """Catalog label of a database type: ``NVARCHAR(255)``, ``NVARCHAR(MAX)`` for length -1,
    ``DECIMAL(p,s)`` for scaled numerics (precision always kept), else the upper-case name."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    t, ln, p, s = c(type_name), c(length), c(precision), c(scale)
    upper = F.upper(t)
    return (F.when(ln == -1, F.concat(upper, F.lit("(MAX)")))
            .when(ln.isNotNull(), F.concat(upper, F.lit("("), ln.cast("string"), F.lit(")")))
            .when(upper.isin("DECIMAL", "NUMERIC") & p.isNotNull(),
                  F.concat(upper, F.lit("("), p.cast("string"), F.lit(","), F.coalesce(s, F.lit(0)).cast("string"), F.lit(")")))
            .otherwise(upper))
