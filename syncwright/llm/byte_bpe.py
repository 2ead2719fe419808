"""Byte-level byte-pair encoding by backtracking, and decoding through an offset table.

A sequence of tokens is what the merges give exactly if each two neighbours are *compatible*: merging
their joint bytes leaves the border between them. The encoder takes the longest token that an
Aho-Corasick automaton finds at each place, checks it against the token before, tries shorter ones, and
steps back when none fits. Answers about pairs are kept in a table.
"""

from __future__ import annotations

import functools
import json
import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import Remembered, read
from syncwright.llm.wordwise import Wordwise

#: The split into words that byte-level vocabularies of this family are built on.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PAIRS = 250_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def gather(blob: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The entries ``ids`` of a table of byte strings, one after another."""
    start, length = offsets[ids], offsets[ids + 1] - offsets[ids]
    ends = np.cumsum(length)
    return blob[np.repeat(start - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class Pairs(dict):
    """Whether two tokens may be neighbours, by ``first << 20 | second``. Beyond ``PAIRS`` of them the older half is
    forgotten, and worked out anew if it comes up."""

    def __init__(self, compatible):
        super().__init__()
        self.compatible, self.older = compatible, {}

    def __missing__(self, pair: int) -> bool:
        known = self.older.get(pair)
        if known is None:
            known = self.compatible(pair >> 20, pair & 0xFFFFF)
        if len(self) >= PAIRS // 2:
            self.older = dict(self)
            self.clear()
        self[pair] = known
        return known


class ByteBpe:
    """A vocabulary. Ids are kept as bytes of 32-bit integers, and each word is worked out once."""

    def __init__(self, vocabulary_file: str):
        import ahocorasick
        import regex

        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        spell = {t: bytes(letters[c] for c in t) for t in vocab}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        table = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for t, i in vocab.items():
            table[i] = spell[t]
        for t, i in special.items():
            table[i] = t.encode()
        self.offsets = np.cumsum([0, *map(len, table)])
        self.blob = np.frombuffer(b"".join(table), np.uint8)
        self.size = list(map(len, table))
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.formed, self.halves = [-1] * len(table), [(0, 0)] * len(table)
        for n, (a, b) in enumerate(spec["model"]["merges"]):
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.pair_rank.setdefault((a, b), n)
            if self.formed[whole] < 0:
                self.formed[whole], self.halves[whole] = n, (a, b)
        self.automaton = ahocorasick.Automaton()
        usable = {spell[t]: i for t, i in vocab.items() if len(spell[t]) == 1 or self.formed[i] >= 0}
        for t, i in usable.items():
            self.automaton.add_word(t.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [-1] * len(table)  # of the tokens that a token begins with, the longest
        for t, i in usable.items():
            self.shorter[i] = next((usable[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in usable), -1)
        self.pairs = Pairs(self.compatible)
        self.words = regex.compile(WORDS).findall
        self.part = Remembered(lambda w: array("i", self.encode_word(w)).tobytes())
        self.texts = Wordwise(self.apart, special)

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the bytes of both leaves the border between them."""
        # Undo the latest merge on either side of the border. Had the two parts there been merged before
        # the merge that was undone, the border would be gone. Equal merges go from left to right.
        until = float("inf")
        while True:
            if self.pair_rank.get((a, b), until) < until:
                return False
            left, right = self.formed[a], self.formed[b]
            if left < 0 and right < 0:
                return True
            if left > right:
                until, a = left, self.halves[a][1]
            else:
                until, b = right + 0.5, self.halves[b][0]

    def encode_word(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1")
        longest = [-1] * len(word)  # the longest token from each place on; those found later are longer
        for end, t in self.automaton.iter(word):
            longest[end + 1 - self.size[t]] = t
        size, shorter, pairs = self.size, self.shorter, self.pairs
        out: list[int] = []
        closed: set[int] = set()
        at, last, t = 0, -1, longest[0]
        while True:
            while t >= 0 and (at + size[t] in closed or last >= 0 and not pairs[last << 20 | t]):
                t = shorter[t]
            if t < 0:  # no token fits here, so no border is here
                closed.add(at)
                t = out.pop()
                at -= size[t]
                last, t = out[-1] if out else -1, shorter[t]
                continue
            out.append(t)
            at += size[t]
            if at == len(word):
                return out
            last, t = t, longest[at]

    def apart(self, text: str) -> bytes:
        if text[:1] == " " and text.isascii() and text[1:].isalpha():  # one word of the split
            return self.part[text]
        return b"".join(map(self.part.__getitem__, self.words(text)))

    def encode(self, text: str | None) -> np.ndarray:
        return self.texts.ids(text)

    def decode(self, ids: np.ndarray | None) -> str:
        ids = np.asarray([] if ids is None else ids, np.int64)
        raw = b"".join(gather(self.blob, self.offsets, ids[k:k + 65536]).tobytes() for k in range(0, len(ids), 65536))
        return raw.decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(file: str) -> ByteBpe:
    return ByteBpe(file)


def encoded(texts: pa.Array, file: str) -> pa.Array:
    ids = [vocabulary(file).encode(t.as_py()) for t in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.array([], np.int32), *ids]))


def decoded(ids: pa.Array, file: str) -> pa.Array:
    return pa.array([vocabulary(file).decode(i.values.to_numpy() if i.is_valid else None) for i in ids], pa.string())


def encode_texts(docs: DataFrame, vocabulary_file: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text; null and empty texts have none.

    Strings of special tokens inside a text become those tokens. ``vocabulary_file`` must be readable
    under the same path on every executor. ``out_col`` replaces a column of that name."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoded(texts, vocabulary_file)

    return docs.withColumn(out_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, vocabulary_file: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of token ids stands for, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoded(ids, vocabulary_file)

    return docs.withColumn(out_col, decode(F.col(ids_col).cast("array<int>")))


def round_trip(docs: DataFrame, vocabulary_file: str, text_col: str = "text", out_col: str = "round_trip") -> DataFrame:
    """``docs`` with ``out_col``, the ``token_ids`` of each text and the text ``decoded`` from them.

    Same as ``encode_texts`` and ``decode_ids`` one after the other, but one Python process a task does
    both, with one vocabulary in memory."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = encoded(texts, vocabulary_file)
        return pa.StructArray.from_arrays([ids, decoded(ids, vocabulary_file)], ["token_ids", "decoded"])

    return docs.withColumn(out_col, both(F.col(text_col)))


def round_trip_job(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text decoded from them."""
    file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = round_trip(read(spark, folder, "documents").select("doc_id", "text"), file).select("doc_id", "round_trip.*")
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
