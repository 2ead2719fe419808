"""Removal of passages that earlier documents hold, against a direct search. All texts are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from syncwright.llm.passages import Block, repeated_passages, without_repeats


def direct(rows, size):
    """(id, text) -> (removed, kept bytes), by looking up every string."""
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - size + 1):
            if i is not None:
                s = b[p:p + size]
                first[s] = min(first.get(s, i), i)
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - size + 1):
            if i is not None and first[b[p:p + size]] < i:
                gone[p:p + size] = b"\1" * size
        out.append((i, sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def made_up(seed, n=120):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ü") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(8, 60))) for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(0, 6))]
        rows.append((i * 7 % n, " ".join(parts)))
    base = " ".join(word() for _ in range(300))
    for k in range(20):
        at = rng.randrange(len(base))
        rows.append((n + k, base[:at] + word() + base[at + 3:]))
    return rows + [(n + 30, None), (n + 31, ""), (None, base), (n + 32, "a" * 500), (n + 33, "a" * 49), (n + 34, "a" * 60), (5, passages[0]), (5, passages[0])]


def check(spark, rows, size):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("own"))
    got = repeated_passages(df, min_bytes=size)
    assert got.columns == ["doc_id", "text", "block", "removed_spans", "kept_bytes"]
    found = [(r["doc_id"], sum(s["length"] for s in r["removed_spans"]), bytes(r["kept_bytes"])) for r in got.collect()]
    assert sorted(found, key=str) == direct(rows, size)


def test_bytes_removed_equal_direct_search(spark):
    check(spark, made_up(1), 50)
    check(spark, made_up(2), 33)


def test_empty_table_and_single_document(spark):
    check(spark, [], 50)
    check(spark, [(1, "x" * 200)], 50)


def test_half_characters_go_with_the_passage(spark):
    rows = [(1, "é" * 40), (2, "a" + "é" * 25 + "\x00z")]
    out = {r["doc_id"]: r["text"] for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: "é" * 40, 2: "a\x00z"}


def test_part_of_a_character_goes_and_replacement_characters_of_the_text_stay(spark):
    """The second text repeats the first from the middle of its third character on."""
    rows = [(1, "é" * 40), (2, "\ufffd\x01ĩ" + "é" * 30 + "\x01b\ufffd"), (3, "c\ufffd")]
    out = {r["doc_id"]: r["text"] for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: "é" * 40, 2: "\ufffd\x01\x01b\ufffd", 3: "c\ufffd"}


def test_memory_stays_in_proportion_when_every_string_is_open():
    """Strings are open where their anchor has other contexts in other blocks."""
    texts = [random.Random(i).randbytes(10_000).hex() for i in range(200)]
    table = pa.table({"doc_id": list(range(200)), "text": texts})
    tracemalloc.start()
    try:
        block = Block(table, "doc_id", "text", 50)
        gone = block.removed(np.full(len(block.anchors()[0]), 2, np.uint8), np.zeros(4_000_000, np.uint8))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(gone) == 4_000_000 and not gone.any()
    assert peak < 35 * len(gone)
