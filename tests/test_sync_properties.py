"""Properties of the sync operators on random small tables with null keys and repeated rows,
checked against plain-Python models."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from syncwright.operators.sets import symmetric_difference
from syncwright.operators.sync import key_diff, sync_by_changes, sync_by_keys

from sw_support import rows_of

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", None]))
TABLE = st.lists(ROW, max_size=12)
DDL = "k bigint, v string"


def _df(spark, rows):
    return spark.createDataFrame(rows, DDL)


def model_keyed(source, target):
    s, t = Counter(k for k, _ in source), Counter(k for k, _ in target)
    differ = {k for k in set(s) | set(t) if s[k] != t[k]}
    result = [r for r in target if r[0] not in differ] + [r for r in source if r[0] in differ]
    return result, sum(t[k] for k in differ), sum(s[k] for k in differ)


@settings(max_examples=12, deadline=None)
@given(TABLE, TABLE)
def test_keyed_sync_matches_model_and_is_idempotent(spark, source, target):
    plan = sync_by_keys(_df(spark, source), _df(spark, target), ["k"])
    got = rows_of(plan.target)
    want, deleted, loaded = model_keyed(source, target)
    assert Counter(got) == Counter(want)
    assert plan.counts() == (deleted, loaded)
    assert Counter(k for k, _ in got) == Counter(k for k, _ in source)
    assert sync_by_keys(_df(spark, source), _df(spark, got), ["k"]).counts() == (0, 0)
    diff = {r[0]: (r[1], r[2]) for r in rows_of(key_diff(_df(spark, source), _df(spark, target), ["k"]))}
    s, t = Counter(k for k, _ in source), Counter(k for k, _ in target)
    assert diff == {k: (s[k], t[k]) for k in set(s) | set(t) if s[k] != t[k]}


@settings(max_examples=12, deadline=None)
@given(TABLE, TABLE, st.lists(st.integers(0, 4), max_size=5))
def test_change_sync_matches_model(spark, source, target, ids):
    id_df = spark.createDataFrame([(i,) for i in ids], "TableId bigint")
    plan = sync_by_changes(_df(spark, source), _df(spark, target), "k", id_df)
    marked = set(ids)
    want = [r for r in target if r[0] not in marked] + [r for r in source if r[0] in marked]
    assert Counter(rows_of(plan.target)) == Counter(want)
    assert plan.counts() == (sum(1 for r in target if r[0] in marked), sum(1 for r in source if r[0] in marked))


@settings(max_examples=10, deadline=None)
@given(TABLE, TABLE)
def test_complete_change_feed_reproduces_the_source(spark, source, target):
    every_id = sorted({k for k, _ in source + target if k is not None})
    id_df = spark.createDataFrame([(i,) for i in every_id], "TableId bigint")
    got = rows_of(sync_by_changes(_df(spark, source), _df(spark, target), "k", id_df).target)
    assert Counter(got) == Counter([r for r in target if r[0] is None] + [r for r in source if r[0] is not None])


@settings(max_examples=10, deadline=None)
@given(TABLE, TABLE)
def test_symmetric_difference_brute_force(spark, source, target):
    got = Counter(rows_of(symmetric_difference(_df(spark, source), _df(spark, target))))
    want = Counter([(*r, "source") for r in source if r not in target]
                   + [(*r, "target") for r in target if r not in source])
    assert got == want
