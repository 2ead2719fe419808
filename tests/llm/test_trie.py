"""The tree of shared openings against a plain one. All conversations are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from syncwright.llm.conversation_trie import opening_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in members) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return out


def test_trie_equals_a_plain_one(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hi", "é\n", "", "how are you"]))
    conversations = {c: [turn() for _ in range(rng.choice([1, 2, 3, 6, 7, 13]))] for c in range(-20, 130)}
    conversations |= {c: conversations[5] for c in range(9_000, 9_400)} | {10**12: conversations[5][:1], 20_000: []}
    conversations |= {c: [("user", str(c))] for c in range(20_100, 20_160)}
    rows = [(c, t or None, role, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t is None else 3000 * t, role, text) for c, t, role, text in rows] + [(None, 1, "user", "nobody's")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"at": F.lit(1), "one": F.lit(1), "bytes": F.lit("x")})
    ids = spark.createDataFrame([(20_000,), (5,), (None,)], "conv_id long")
    out = opening_trie(turns, ids)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)
    assert opening_trie(turns.limit(0)).count() == 0
    assert [r["n_convs"] for r in opening_trie(turns.limit(0), ids).collect()] == [2]


def test_a_long_conversation(spark):
    turns = spark.range(5_000).select(F.col("id") % 2, F.col("id").alias("t"), F.lit("user"), F.lit("made up")).toDF("conv_id", "turn", "role", "text")
    rows = {r["depth"]: r for r in opening_trie(turns).collect()}
    assert len(rows) == 2_501 and all(r["n_leaves"] == 1 and r["n_convs"] == 2 for r in rows.values())
    assert rows[0]["saved_bytes"] == 2_500 * 7 and rows[2_500]["saved_bytes"] == 7
