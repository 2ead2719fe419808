import math
from pyspark.sql import functions as F

from syncwright.plans import sketches
from syncwright.sources.tables import read_table


def test_distinct_estimates_within_bound(spark, sf01):
    audits = read_table(spark, sf01, "audits")
    exact = {r[0]: r[1] for r in audits.groupBy("TableName").agg(F.count_distinct("TableId")).collect()}
    for r in sketches.approx_changed_id_counts(audits).collect():
        e = exact[r["TableName"]]
        assert (r["est_ids"] == 0) if e == 0 else abs(r["est_ids"] - e) <= 0.05 * e


def test_quantiles_within_rank_bound(spark, sf01):
    tox = read_table(spark, sf01, "tox_results")
    got = {r["Analyte"]: r for r in sketches.approx_result_quantiles(tox).collect()}
    pat = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
    vals = (tox.filter((F.col("Deleted") == False) & F.col("Analyte").isNotNull() & F.col("Result").rlike(pat))
            .select("Analyte", F.trim("Result").cast("double").alias("v")).collect())
    by = {}
    for a, v in vals:
        by.setdefault(a, []).append(v)
    assert set(by) == set(got)
    for a, vs in by.items():
        vs.sort()
        n = len(vs)
        assert got[a]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[a][col]]
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_heavy_hitters_exact_threshold(spark, sf01):
    audits = read_table(spark, sf01, "audits")
    got = {r["CaseNumber"]: r["est_rows"] for r in sketches.heavy_hitters(audits, "CaseNumber").collect()}
    rows = audits.filter(F.col("CaseNumber").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("CaseNumber").count().filter(F.col("count") >= 0.009 * n).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.01 * c
    assert all(exact.get(k, 0) >= 0.009 * n for k in got)
