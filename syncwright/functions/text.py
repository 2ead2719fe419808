"""Text cleaning and keyword predicates, as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that break the warehouse's delimited loads: carriage return, line feed, tab and the
# right single quotation mark (U+2019). Each becomes one ';', so CRLF becomes ';;'.
BREAKING_CHARACTERS = "\r\n\t’"
REPLACEMENT = ";" * len(BREAKING_CHARACTERS)


def sanitize(col: Column | str) -> Column:
    """Replace each CR, LF, TAB and U+2019 with ';' one for one; other characters are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, BREAKING_CHARACTERS, REPLACEMENT)


def sanitize_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Clean every string column (or the given ones), keeping column order and names."""
    chosen = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select([sanitize(F.col(f"`{f.name}`")).alias(f.name) if f.name in chosen
                      else F.col(f"`{f.name}`") for f in df.schema.fields])


def contains_all(col: Column | str, terms: Iterable[str], ignore_case: bool = True) -> Column:
    """True when the text holds every term as a substring, in any order; null text gives null,
    which a filter drops. Without ``ignore_case`` each term reaches the Parquet scan as a
    string-contains filter."""
    c = F.col(col) if isinstance(col, str) else col
    subject = F.lower(c) if ignore_case else c
    cond = None
    for term in terms:
        t = term.lower() if ignore_case else term
        piece = subject.contains(F.lit(t))
        cond = piece if cond is None else (cond & piece)
    return c.isNotNull() if cond is None else cond


def starts_with_any(col: Column | str, prefixes: Iterable[str]) -> Column:
    """Exact, case-sensitive prefix test; null gives null, which a filter drops. Left bare so it
    reaches the Parquet scan as string-prefix filters."""
    c = F.col(col) if isinstance(col, str) else col
    cond = None
    for p in prefixes:
        piece = c.startswith(p)
        cond = piece if cond is None else (cond | piece)
    return cond if cond is not None else F.lit(False)
