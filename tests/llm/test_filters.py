"""Quality rules and the audit of filters against plain versions. All rows are made up."""

import math
import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from syncwright.llm.filter_audit import audit_filters
from syncwright.llm.quality_rules import judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t\r\x0b\x0c ", "ein Wort mehr", "a b c a b c", "a a a a", "x\n\nx\nx \n y", "\U0001f600 # $ \U0001f600", "A" * 70_000, "so on and so on \n" * 9_000]


def made_up_texts(seed, n):
    rng = random.Random(seed)
    common = "the of and to in is it on".split()
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8)))
    texts = []
    for _ in range(n):
        words = [word() for _ in range(rng.choice([5, 60, 150, 300]))]
        kind = rng.random()
        if kind < 0.1:
            words = [w.upper() + "!!" for w in words]
        elif kind < 0.2:
            words = [w + rng.choice("#*$%&|<>") for w in words]
        elif kind < 0.4:
            words = words[:20] * (len(words) // 20) + words
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words))
    return texts + texts[: n // 10]


def plain_counts(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_equal_plain_ones(spark):
    texts = made_up_texts(3, 200) + ODD
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[0]), (0, texts[0])], "doc_id long, text string")
    docs = docs.withColumns({"lang": F.when(F.col("doc_id") % 9 != 0, "en"), "words": F.lit(1), "n_words": F.lit("x"), "common": F.lit(2)})
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        want = plain_counts(texts[r["doc_id"] or 0])
        assert tuple(r[1:6]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_distances(spark):
    """Ordinary texts stay; shouted ones, and ones with a symbol at each word, go. The distance equals the definition."""
    rng = random.Random(5)
    common = "the of and to in is it on".split()
    plain = [" ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(200)) for _ in range(95)]
    odd = [plain[0].upper(), " ".join(w + "#" for w in plain[1].split()), "".join(plain[2].split()[k] + "| " for k in range(200))]
    rows = judge_quality(spark.createDataFrame(list(enumerate(plain + odd)), "doc_id int, text string"), lang_col=None).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == {95, 96, 97}

    def classes(t):
        marks, symbols, capitals, blank = (len(re.findall(c, t)) for c in ("[.,;:!?]", r"[#*$%&|<>]", "[A-Z]", r"\s"))
        return [capitals, marks, symbols, blank, len(t) - capitals - marks - symbols - blank]

    total = [sum(x) for x in zip(*map(classes, plain + odd))]
    q = [x / sum(total) for x in total]
    for r in rows:
        n = classes((plain + odd)[r["doc_id"]])
        p = [x / sum(n) for x in n]
        half = lambda a, b: a * math.log2(2 * a / (a + b)) if a else 0
        assert math.isclose(r["class_distance"], math.sqrt(sum(half(a, b) + half(b, a) for a, b in zip(p, q)) / 2), abs_tol=1e-6)


def test_filter_audit_equals_running_every_order(spark):
    texts = made_up_texts(7, 250) + ODD + [None]
    rng = random.Random(8)
    rows = [(i, t, rng.choice(["a", "a", "a", "b", None])) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], "b"), (900, texts[2], "alone")]
    labels = [(i, rng.choice([0, 1, None]), int(rng.random() < 0.2)) for i in range(0, 260, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"mask": F.lit(1), "part": F.lit(1), "first": F.lit(0)})
    got = {tuple(r) for r in audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}

    marked = {i: (q == 1, t == 1) for i, q, t in labels}
    least = {}
    for i, t, _ in rows:
        if i is not None:
            least[t or ""] = min(i, least.get(t or "", i))
    parts = {}
    for i, t, part in rows:
        t, words = t or "", WORDS.findall(t or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and least[t] < i}
        parts.setdefault(part or "", []).append(({f for f in fails if fails[f]}, *marked.get(i, (False, False))))
    want = set()
    for part, members in parts.items():
        found, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                shapley[f] += len(gone)
                found.append((f, part, "".join(order), step, len(left), len(gone), sum(f in m[0] for m in members) - len(gone),
                              sum(m[0] == {f} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone)))
        want |= {(*row, shapley[f]) for f, *row in found}
    assert got == want and len(got) == 600 * len(parts)
    assert audit_filters(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0
