"""Helpers shared by the tests: DuckDB views over a table folder and order-insensitive row
comparison."""

import duckdb

CASE_TABLES = ["cases", "decedents", "decedents_items", "names_data", "narratives", "death_certificates",
               "death_certificate_causes", "tox_results", "code_items", "audits", "table_registry", "copy_log",
               "addresses", "case_details", "people", "death_record"]


def duck_for(folder: str):
    con = duckdb.connect()
    for t in CASE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_matches_sql(df, con, sql):
    got = sorted(rows_of(df), key=_key)
    want = sorted([tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()], key=_key)
    assert len(got) == len(want)
    assert got == want
