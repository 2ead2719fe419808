from hypothesis import given, settings
from hypothesis import strategies as st

from syncwright.operators.slots import pivot_slots

SLOTS = ("CauseA", "CauseB", "CauseC", "CauseD")


def model_pack(values):
    """Straightforward walk of the packing rules, for comparison."""
    rows, cur, state = [], None, "closed"
    for v in values:
        if state == "closed":
            cur = [v, None, None, None]
            state = 0 if v is None else 1
        elif state == 3:
            cur[3] = v
            rows.append(tuple(cur))
            state = "closed"
        elif v is not None:
            cur[state] = v
            state += 1
    if state != "closed":
        rows.append(tuple(cur))
    return rows


def pack(spark, groups, spread=1):
    """Packed rows by key; ``spread`` is the distance of neighbouring ids."""
    data = [(key, i * spread, v) for key, vals in groups.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(data, "k bigint, i bigint, v string")
    out = pivot_slots(df, "k", "i", "v", SLOTS).orderBy("k", "slot_row").collect()
    res = {}
    for r in out:
        res.setdefault(r["k"], []).append(tuple(r[s] for s in SLOTS))
    return res


def test_golden_cases(spark):
    groups = {1: ["a", "b", "c", "d", "e"], 2: ["a", None, "b"], 3: ["a", "b", "c", None, "d"], 4: [None],
              5: ["a", "b", "c", "d", None], 6: ["", None, "x"]}
    got = pack(spark, groups)
    assert got == pack(spark, groups, spread=10_000) == pack(spark, groups, spread=100_000)
    assert got[1] == [("a", "b", "c", "d"), ("e", None, None, None)]
    assert got[2] == [("a", "b", None, None)]
    assert got[3] == [("a", "b", "c", None), ("d", None, None, None)]
    assert got[4] == [(None, None, None, None)]
    assert got[5] == [("a", "b", "c", "d"), (None, None, None, None)]
    assert got[6] == [("", "x", None, None)]


def test_null_keys_are_left_out(spark):
    df = spark.createDataFrame([(None, 1, "a"), (7, 2, "b")], "k bigint, i bigint, v string")
    assert [r["k"] for r in pivot_slots(df, "k", "i", "v", SLOTS).collect()] == [7]


def test_null_ids_come_first_and_keys_keep_their_type(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, None, "a"), (1, 10**6, "c")], "k int, i int, v string")
    out = pivot_slots(df, "k", "i", "v", SLOTS)
    assert out.schema["k"].dataType.simpleString() == "int"
    assert [tuple(r) for r in out.collect()] == [(1, 1, "a", "b", "c", None)]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(0, 50), st.lists(st.one_of(st.none(), st.sampled_from("abcxyz")), min_size=1,
                                                    max_size=14), min_size=1, max_size=8))
def test_matches_model_and_keeps_values_in_order(spark, groups):
    got = pack(spark, groups)
    assert got == pack(spark, groups, spread=10_000)  # a block for every one or two values
    for k, vals in groups.items():
        assert got[k] == model_pack(vals)
        flat = [v for row in got[k] for v in row if v is not None]
        assert flat == [v for v in vals if v is not None]


def test_hot_parent_split_over_blocks(spark):
    import random
    rng = random.Random(3)
    values = [None if rng.random() < 0.3 else rng.choice("abc") for _ in range(30_000)]
    # One parent whose ids spread over several id blocks, plus small parents interleaved.
    rows = [(1, i * 7, v) for i, v in enumerate(values)] + [(2 + i % 5, 10 ** 9 + i, "z" if i % 3 else None)
                                                            for i in range(40)]
    df = spark.createDataFrame(rows, "k bigint, i bigint, v string")
    out = pivot_slots(df, "k", "i", "v", SLOTS).orderBy("k", "slot_row").collect()
    got = {}
    for r in out:
        got.setdefault(r["k"], []).append(tuple(r[s] for s in SLOTS))
    assert [r["slot_row"] for r in out if r["k"] == 1] == list(range(1, len(got[1]) + 1))
    assert got[1] == model_pack(values)
    for k in range(2, 7):
        vals = [v for kk, _, v in sorted(rows[30_000:], key=lambda t: t[1]) if kk == k]
        assert got[k] == model_pack(vals)


def test_cause_lines_match_the_walk(spark, sf01):
    from syncwright.sources.tables import read_table
    causes = read_table(spark, sf01, "death_certificate_causes").select("DeathCertificateId", "Id", "DeathCause")
    lines = {}
    for key, _, cause in sorted((tuple(r) for r in causes.filter("DeathCertificateId is not null").collect()), key=lambda r: r[:2]):
        lines.setdefault(key, []).append(cause)
    want = sorted(((key, n, *row) for key, own in lines.items() for n, row in enumerate(model_pack(own), 1)), key=lambda r: r[:2])
    got = pivot_slots(causes, "DeathCertificateId", "Id", "DeathCause").collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == want
