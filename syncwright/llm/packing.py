"""Packing of tokenised documents into training sequences with little room left over.

Each document is cut into pieces of the sequence length; only its first piece may be shorter. Whole
pieces are sequences as they are. The short ones are packed best-fit in groups, longest first. Nearly
full sequences are final. Of the others, a group passes on the one that is at most half full (there is
never a second: both would have been joined) and as many of the roomiest as there are groups, since no
more than that can meet a half-full one later. These are packed again as items, in fewer groups each
round, until one group is left.
"""

from __future__ import annotations

import functools
import json
import math
import os
import zlib
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.byte_bpe import WORDS, byte_letters
from syncwright.llm.common import durable, read

GROUP_ITEMS = 20_000
FAN_IN = 8
_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
_BIN = "fill int, items array<struct<row:bigint,piece:int,offset:bigint>>"


@functools.lru_cache(maxsize=2)
def encoder(file: str) -> Callable[[str], np.ndarray]:
    """Ids of a text under a vocabulary file of the tokenizers library.

    Byte-level vocabularies whose ids follow their merges run on tiktoken, which gives the same ids in a
    third of the time."""
    with open(file, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, merges, split = spec["model"]["vocab"], spec["model"].get("merges", []), spec["pre_tokenizer"] or {}
    ranks = [vocab["".join(m)] for m in merges]
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or ranks != sorted(ranks):
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(file)
        model.no_truncation()
        model.no_padding()
        return lambda text: np.array(model.encode(text, add_special_tokens=False).ids, np.uint32)
    import tiktoken

    letters = byte_letters()
    model = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks={bytes(letters[c] for c in t): i for t, i in vocab.items()},
                              special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]})
    return lambda text: model.encode_to_numpy(text, allowed_special="all")


def cut(ids: np.ndarray, size: int) -> list[dict]:
    """Pieces of ``size`` ids, the first shorter if need be, with a checksum of their 32-bit form."""
    raw = ids.astype("<u4")
    edges = [0, *range(len(raw) % size or size, len(raw) + 1, size)]
    return [{"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(raw[a:b].tobytes())} for n, (a, b) in enumerate(zip(edges, edges[1:]))]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, text_col: str, size: int, end_id: int, out_col: str) -> DataFrame:
    """``docs`` with an array of the pieces of each text, which ends with ``end_id``; null counts as empty."""

    @F.pandas_udf(_PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer_file)
        return texts.map(lambda t: cut(np.append(encode(t), end_id), size))

    return docs.withColumn(out_col, pieces(F.coalesce(F.col(text_col), F.lit(""))))


def best_fit(fills: list[int], size: int) -> list[list[int]]:
    """Items by place, longest first, each into the fullest sequence that still has room for it."""
    room: dict[int, list[int]] = defaultdict(list)
    spaces, bins = 0, []  # bit s is set if some sequence has exactly s places left
    for i in sorted(range(len(fills)), key=lambda i: -fills[i]):
        fit = spaces >> fills[i]
        if fit:
            space = fills[i] + (fit & -fit).bit_length() - 1
            b = room[space].pop()
            if not room[space]:
                spaces ^= 1 << space
        else:
            space, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        if left := space - fills[i]:
            room[left].append(b)
            spaces |= 1 << left
    return bins


def _packer(size: int, passed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda items: _pack(items, size, passed)


def _pack(items: pd.DataFrame, size: int, passed: int) -> pd.DataFrame:
    """One group: its sequences, and which of them go on to the next round: ``passed`` at most."""
    items = items.assign(first=[x[0]["row"] for x in items["items"]], piece=[x[0]["piece"] for x in items["items"]]).sort_values(["fill", "first", "piece"], ascending=[False, True, True])
    fills, parts, out = items["fill"].tolist(), items["items"].tolist(), []
    for members in best_fit(fills, size):
        at, inside = 0, []
        for i in members:
            inside += [{"row": x["row"], "piece": x["piece"], "offset": x["offset"] + at} for x in parts[i]]
            at += fills[i]
        out.append((at, inside))
    out.sort(key=lambda b: b[0])
    open_ = [n < passed and f < size for n, (f, _) in enumerate(out)]
    return pd.DataFrame({"fill": [f for f, _ in out], "items": [x for _, x in out], "open": open_})


def pack_sequences(pieces: DataFrame, size: int) -> DataFrame:
    """Sequences of at most ``size`` tokens, as (fill, items), from rows of (row, piece, length).

    ``row`` and ``piece`` together must be unique. No piece may be longer than ``size``."""
    item = F.array(F.struct("row", "piece", F.lit(0).cast("long").alias("offset")))
    bins = pieces.select(F.col("length").cast("int").alias("fill"), item.alias("items"))
    done = bins.filter(F.col("fill") == size)
    rest = bins.filter(F.col("fill") < size)
    groups = math.ceil(rest.count() / GROUP_ITEMS)
    while groups:
        first = F.col("items")[0]
        part = F.pmod(F.xxhash64(first["row"], first["piece"]), F.lit(groups))
        packed = durable(rest.groupBy(part).applyInPandas(_packer(size, 1 + groups if groups > 1 else 0), _BIN + ", open boolean"))
        done = done.union(packed.filter(~F.col("open")).drop("open"))
        rest = packed.filter("open").drop("open")
        groups = math.ceil(groups / FAN_IN) if groups > 1 else 0
    return done


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    Null texts count as empty and consist of ``end_id`` alone. Rows with equal or null ids are packed each
    for itself. An empty table gives no rows. ``tokenizer_file`` must be readable on every executor."""
    cut_docs = tokenized_pieces(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), tokenizer_file, "text", size, end_id, "pieces")
    cut_docs = durable(cut_docs.select("doc", "pieces")).withColumn("row", F.monotonically_increasing_id())
    pieces = cut_docs.select("doc", "row", F.inline("pieces"))
    sequences = pack_sequences(pieces, size).withColumn("sequence_id", F.monotonically_increasing_id())
    places = sequences.select("sequence_id", F.inline("items"))
    return pieces.join(places, ["row", "piece"]).select(F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, folder, "documents"), file)
