"""Token counts, encoding, packing and shards against the libraries and against their own rules. All texts are made up."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from syncwright.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from syncwright.llm.packing import best_fit, pack_documents
from syncwright.llm.piece_counts import count_pieces
from syncwright.llm.sharding import balanced_shards, longest_first

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = ["", " ", "  ", "a  b", "\n\n a\n", "a \n b", "x\x00y", "▁▁ a▁b", "<s> </s> <0x0A>", "a<|endoftext|> b <|endoftext|>", "\x1c a\x85b",
       "日本語 テスト😀👩‍👩‍👧", "a" * 300, "don't we'll I'VE", "1234 56.78 ١٢ ²½ ².", "long " * 5000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab cdé\n\t'1 .,😀ß▁  lltehs") for _ in range(rng.randint(1, 80))) for _ in range(1500)] + [None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pieces", F.lit("own")).withColumn("size", F.lit(1))


def test_counts_equal_the_library(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r["doc_id"]: r["n_tokens"] for r in count_pieces(docs, PIECES).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_ids_and_decoded_texts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTES)
    rows = decode_ids(encode_texts(docs, BYTES), BYTES).collect()
    assert all(r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids for r in rows)
    assert all(r["decoded"] == (r["text"] or "") for r in rows)


def test_pairs_are_compatible_exactly_if_the_border_stays():
    from tokenizers import Tokenizer

    model, library, rng = ByteBpe(BYTES), Tokenizer.from_file(BYTES), random.Random(5)
    words = [i for i in range(50256) if (s := library.decode([i])).isascii() and s.isalpha()]
    for _ in range(3000):
        a, b = rng.choice(words), rng.choice(words)
        ids = library.encode(library.decode([a]) + library.decode([b]), add_special_tokens=False).ids
        assert model.compatible(a, b) == (ids == [a, b])


def test_packing_keeps_every_token_in_its_place(spark, docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTES)
    for table in (docs, docs.limit(0), docs.limit(1)):
        rows = pack_documents(table, BYTES, size=64).collect()
        bins, pieces = defaultdict(list), defaultdict(list)
        for r in rows:
            bins[r["sequence_id"]].append((r["offset"], r["length"]))
            pieces[r["doc_id"]].append(r)
        for b in bins.values():
            at = 0
            for offset, length in sorted(b):
                assert offset == at
                at += length
            assert at <= 64
        assert len(pieces) == table.count()
        for i, own in pieces.items():
            ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
            own.sort(key=lambda r: r["piece"])
            assert [r["piece"] for r in own] == list(range(-(-len(ids) // 64))) and all(r["length"] == 64 for r in own[1:])
            assert sum(r["length"] for r in own) == len(ids)
            assert all(r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()) for r in own)
        if rows:
            assert len(bins) <= 1.02 * sum(r["length"] for r in rows) / 64 + 1


def test_packing_in_many_groups_stays_tight(spark, docs, monkeypatch):
    from syncwright.llm import packing

    monkeypatch.setattr(packing, "GROUP_ITEMS", 100)
    rows = pack_documents(docs, BYTES, size=64).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
    assert len({r["sequence_id"] for r in rows}) <= 1.03 * sum(r["length"] for r in rows) / 64 + 1


def test_best_fit_takes_the_fullest_place():
    assert best_fit([5, 4, 3, 6], 10) == [[3, 1], [0, 2]]


def test_shards(spark, docs):
    copies = docs.union(docs.filter("doc_id = 20").withColumn("doc_id", F.explode(F.sequence(F.lit(5000), F.lit(5400)))).select(docs.columns))
    rows = balanced_shards(copies, 4).collect()
    assert len(rows) == copies.count()
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    text = {r["doc_id"]: r["text"] or "" for r in copies.collect()}
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 1 and r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode())
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text[r["doc_id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert balanced_shards(docs.limit(0), 4).count() == 0
    assert longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
