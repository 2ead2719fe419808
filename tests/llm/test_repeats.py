"""Repeated lines, near copies, near vectors, products and toxicity against plain versions. All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncwright.llm import near_copies, toxicity
from syncwright.llm.components import connected_components, find_roots
from syncwright.llm.near_copies import near_copy_groups, one_of_each
from syncwright.llm.near_vectors import near_vector_groups
from syncwright.llm.repeated_lines import without_repeated_lines
from syncwright.llm.top_products import top_products


def test_lines_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice("abcdef") if rng.random() < 0.5 else f"line {rng.random()}" for _ in range(rng.randint(1, 30)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n\n\n\n"), (206, "a\r\n\r\n\r\n \t\r\n\r\nb\r\n\r\n\r\n \t\r\n\r\nc"), (203, "a\na\na\na\na"), (204, rows[3][1]), (None, rows[3][1]), (205, "\n".join(["x"] * 5000))]
    first, want = {}, {}
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines = (t or "").split("\n")
        gone = set()
        for p in range(len(lines) - 2):
            w = tuple(lines[p:p + 3])
            if "".join(w).strip(" \t\r") and first.setdefault(w, (i, p)) != (i, p):
                gone |= {p, p + 1, p + 2}
        want[i] = t if t is None else "\n".join(x for p, x in enumerate(lines) if p not in gone)
    want[None] = rows[3][1]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit(1)).withColumn("runs", F.lit(2))
    out = without_repeated_lines(df)
    assert out.columns == [*df.columns, "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == want
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(200)] + [(rng.randrange(300, 900), rng.randrange(300, 900)) for _ in range(300)] + [(1000, 1000 + i) for i in range(1, 400)]
    links = [x for x in links if x[0] != x[1]]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(16)).collect()}
    assert got == find_roots(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_no_task_compares_and_joins_near_copies_at_once(spark, monkeypatch, capsys):
    """Each of the two steps takes a Python worker, and the workers of all tasks share an executor's memory."""
    def joined(links):
        links.explain()
        return connected_components(links)

    monkeypatch.setattr(near_copies, "connected_components", joined)
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e  f"), (3, "a b c d e f g"), (4, "g h i j k l")], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_copy_groups(docs, percent=60).collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == len(near_copies.TURNS) and "MapInPandas" not in plans


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 9)):
            own = [word() if rng.random() < 0.02 else w for w in base]
            rows.append((len(rows), " ".join(own)))
    rows += [(500, None), (501, " \t\n"), (502, "one two"), (503, "ONE  two"), (504, "one"), (None, rows[0][1]), (505, rows[0][1]), (505, rows[0][1])]

    def shingles(t, n=5):
        w = (t or "").lower().split()
        return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    sets = {i: shingles(t) for i, t in rows if i is not None}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    roots = find_roots(near)
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit(1)).withColumn("node", F.lit(1))
    got = near_copy_groups(df).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["doc_id"]
        assert (r["component_id"], r["kept"]) == ((None, True) if i is None else (roots.get(i, i), roots.get(i, i) == i))
        assert i is None or r["n_shingles"] == len(sets[i])
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.filter("doc_id is not null").collect()) == sorted(i for i in sets if roots.get(i, i) == i)
    assert near_copy_groups(df.limit(0)).count() == 0


def test_shared_parts_are_counted_exactly_in_slices(monkeypatch):
    from syncwright.llm import near_copies

    monkeypatch.setattr(near_copies, "COLUMNS", 7)
    rng = np.random.default_rng(5)
    for spread in (12, 40, 10**6):
        sets = [np.unique(rng.integers(0, spread, rng.integers(1, 30)).astype(np.uint64)) for _ in range(40)]
        plain = [[100 * len(set(a) & set(b)) >= 50 * len(set(a) | set(b)) for b in sets] for a in sets]
        linked = near_copies._linked(sets, 50)
        assert linked.tolist() == plain
        roots = find_roots(zip(*(x.tolist() for x in np.nonzero(linked))))
        assert near_copies._least_reached(linked).tolist() == [roots[n] for n in range(40)]


def test_two_versions_with_many_copies_each_are_one_group(spark):
    """The closest partners of each document are all of its own version."""
    rng = random.Random(22)
    base = [f"w{rng.random()}" for _ in range(2000)]
    rows = []
    for version in (base, base[:200] + [f"w{rng.random()}" for _ in range(190)] + base[390:]):
        for _ in range(14):
            own = list(version)
            own[rng.randrange(200)] = f"w{rng.random()}"
            rows.append((len(rows), " ".join(own)))
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_edits_of_one_original_meet_across_tasks(spark, monkeypatch):
    """Each edit is near to the original only, and the region is far larger than what one task compares."""
    from syncwright.llm import near_copies

    monkeypatch.setattr(near_copies, "CROWDED", 32)
    rng = random.Random(21)
    base = [f"w{rng.random()}" for _ in range(400)]
    rows = [(1000, " ".join(base))]
    for i in range(600):
        own = list(base)
        for at in rng.sample(range(0, 400, 8), 8):
            own[at] = f"w{rng.random()}"
        rows.append((i, " ".join(own)))
    got = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).collect()
    assert {r["component_id"] for r in got} == {0}


def vectors():
    rng = np.random.default_rng(9)
    base = rng.standard_normal((60, 16))
    rows = [(n, (base[n % 60] + rng.standard_normal(16) * rng.choice([0, 0.03, 0.2])).tolist(), n % 60 % 3) for n in range(700)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 5]
    return rows + [(1000 + n, v, 1) for n, v in enumerate(odd)] + [(1100, rows[0][1], None), (1101, (np.array(rows[0][1]) * 1e200).tolist(), 0)]


def usable(v):
    return v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    from syncwright.llm import near_vectors

    monkeypatch.setattr(near_vectors, "LEAF", 100)
    rows = vectors()
    good = [(i, np.array(v) / np.abs(v).max(), k) for i, v, k in rows if usable(v) and any(v) and k is not None]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in good])
    near = (unit @ unit.T >= 0.98) & np.equal.outer([k for *_, k in good], [k for *_, k in good])
    np.fill_diagonal(near, False)
    ids = [i for i, *_ in good]
    links, roots = dict(zip(ids, near.sum(axis=1).tolist())), find_roots((ids[a], ids[b]) for a, b in zip(*np.nonzero(near)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("leaf", F.lit(1))
    got = near_vector_groups(df).collect()
    assert len(got) == len(rows)
    right = sum((r["n_links"], r["component_id"]) == (links.get(r["vec_id"], 0), roots.get(r["vec_id"], r["vec_id"])) for r in got)
    assert right >= 0.99 * len(rows)
    assert near_vector_groups(df.limit(0)).count() == 0


def test_dense_group_of_vectors_is_dealt_in_parts(spark, monkeypatch):
    from syncwright.llm import near_vectors

    rng = np.random.default_rng(24)
    dense = rng.standard_normal(16) + 0.03 * rng.standard_normal((600, 16))
    x = np.concatenate([dense, rng.standard_normal((1200, 16))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    tree = near_vectors.Tree(unit, 6, 0.5 * np.sqrt(2 * 0.02 / 16), 0)
    assert len(tree.leaves(unit[:600])[0]) < 4 * 600
    monkeypatch.setattr(near_vectors, "LEAF", 200)
    monkeypatch.setattr(near_vectors, "PART", 150)
    near = unit @ unit.T >= 0.98
    got = near_vector_groups(spark.createDataFrame([(n, v.tolist(), 1) for n, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).collect()
    assert sum(r["n_links"] == near[r["vec_id"]].sum() - 1 for r in got) >= 0.99 * len(x)
    assert {r["component_id"] for r in got if r["vec_id"] < 600} == {0}


def test_products_equal_all_pairs(spark):
    rows = vectors()
    good = [(i, np.floor(np.array(v) * 256).astype(object)) for i, v, _ in rows if usable(v) and i != 1101]
    want = []
    for q, v in good:
        if q % 50 == 0:
            best = sorted((-int(v @ x), i) for i, x in good if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    df = spark.createDataFrame([r for r in rows if r[0] != 1101], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, top_products(df, 50, 5).collect())) == sorted(want)
    assert top_products(df.limit(0), 50, 5).count() == 0
    assert top_products(df.filter("vec_id in (50, 51)"), 50, 5).count() == 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents of invented words; toxic ones hold one of a few words."""
    rng = random.Random(11)
    common = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [rng.choice(common) for _ in range(rng.randint(5, 120))]
        toxic = i % 5 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["zonk", "zurp", "zint"])
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxicity_on_unseen_documents(spark, labelled):
    docs = spark.createDataFrame([r[:2] for r in labelled] + [(2000, None), (2001, ""), (2002, "!!!"), (None, "zonk")], "doc_id long, text string").withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, x) for i, _, x in labelled if i % 3] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    unseen = [(i, x) for i, _, x in labelled if not i % 3]
    assert sum((i not in ids) == x for i, x in unseen) >= 0.97 * len(unseen)
    assert {2000, 2001, 2002} <= ids
    nothing = toxicity.train(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score_texts(docs, nothing).collect()} == {0.5}


def test_toxic_word_that_always_follows_the_same_word(spark, labelled):
    """The expression is made up. Its first word is an ordinary one elsewhere."""
    rng = random.Random(23)
    rows = []
    for i, text, _ in labelled:
        text = [w for w in text.split() if not w.startswith("z")] + ["plain"]
        rng.shuffle(text)
        if i % 5 == 0:
            text[text.index("plain")] = "plain quonk"
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, x) for i, _, x in rows if i % 3], "doc_id long, toxic int"))
    assert "quonk" in model.ids
    unseen = [(model.score(t) >= 0.7) == x for i, t, x in rows if not i % 3]
    assert sum(unseen) >= 0.97 * len(unseen)


def test_pipeline_runs_every_stage(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma", "delta", "rho"]) for _ in range(60)), "en", "made up", 1) for i in range(40)]
    rows += [(50, rows[0][1] + " omega", "en", "made up", 1), (51, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in out.collect()} == {*range(40), 51}


def test_products_with_repeated_ids_and_two_lengths(spark, monkeypatch):
    from syncwright.llm import top_products as module

    monkeypatch.setattr(module, "ROWS", 64)
    monkeypatch.setattr(module, "QUERIES", 2)
    monkeypatch.setattr(module, "TOGETHER", 1)
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(4 if i % 3 else 6).round(1).tolist()) for i in range(300)]
    rows += [rows[50]] * 3 + [rows[7]] * 4 + [(600, [2.0e6, -2.0e6, 0.0, 1.0]), (601, [-2.0e6, 2.0e6, 1.0, 1.0]), (602, [1.0e300] * 4)]
    kept = [(i, np.floor(np.array(v) * 256).astype(object)) for i, v in rows if i != 602]
    want = []
    for q, v in dict(kept).items():
        if q % 50 == 0:
            best = sorted((-int(v @ x), i) for i, x in kept if i != q and len(x) == len(v))[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 50, 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
