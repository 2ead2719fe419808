"""Removal of passages that an earlier document already holds, down to the byte.

A byte goes when some string of ``min_bytes`` bytes covers it that also starts in a document with a
smaller id. All strings are judged on the texts as given, not on what is left of them.

A suffix array holds one entry per byte of text, many times the input. Here no suffixes are sorted:
anchors chosen by content and hashes of strings take their place.

1. Every string of ``min_bytes`` bytes is represented by the smallest hash among the ``GRAM``-byte
   strings inside it. Neighbouring strings mostly share it, so a text has one such *anchor* per 18
   bytes or so, and equal strings have equal anchors wherever they stand.
2. The anchors are sorted in shards by hash. Those found in one block of documents only are dropped.
3. For the strings under a shared anchor, 64-bit hashes are sorted in shards the same way, each with
   its smallest document; every later document learns which of its strings are repeats.

Documents are dealt into blocks by id. A block settles repeats among its own documents first and
passes each string on once, so a passage that a third of all documents share never meets in one task.
Everything is one Spark plan: texts are shuffled once and that shuffle is read again for each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from syncwright.llm.common import free_name, read, shuffle_width, text_bytes

GRAM = 16
BLOCK_BYTES = 8 << 20
RANGES = 16
_CHUNK = 1 << 16
_MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _words(data: np.ndarray, at: int, n: int) -> np.ndarray:
    """The 8 bytes from each of ``n`` positions from ``at`` on, as integers."""
    return np.ndarray((n,), np.dtype("<u8"), data.data, at, (1,)).copy()


def _finish(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(29)
    h *= _MIX[3]
    h ^= h >> np.uint64(32)
    return h


def anchor_runs(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring strings of ``size`` bytes with the same anchor, as (first start, count, anchor).

    ``starts`` holds where each document of ``data`` begins, and the length of ``data`` last; no string
    and no run crosses from one document into the next."""
    total = len(data) - size + 1
    empty = np.empty(0, np.int64)
    if total <= 0:
        return empty, empty, np.empty(0, np.uint64)
    span = size - GRAM + 1
    firsts, anchors = [], []
    for at in range(0, total, _CHUNK):
        n = min(_CHUNK, total - at)
        grams = n + span - 1
        low = _words(data, at, grams) * _MIX[0]
        low ^= low >> np.uint64(31)
        low += _words(data, at + 8, grams) * _MIX[1]
        low = _finish(low)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:n], low[span - width:span - width + n])
        new = np.empty(n, bool)
        new[0] = True
        np.not_equal(low[1:], low[:-1], out=new[1:])
        begins = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + n)]
        new[begins - at] = True
        last = begins[1:] - size + 1  # the first start too late for its document
        new[last[(last >= at) & (last < at + n)] - at] = True
        pos = np.flatnonzero(new)
        firsts.append(pos + at)
        anchors.append(low[pos])
    first, anchor = np.concatenate(firsts), np.concatenate(anchors)
    cuts = starts[1:] - size + 1
    cuts = cuts[(cuts > 0) & (cuts < total)]
    if len(cuts):  # also those whose document began in an earlier chunk
        more = np.setdiff1d(cuts, first)
        at = np.searchsorted(first, more)
        anchor = np.insert(anchor, at, anchor[at - 1])
        first = np.insert(first, at, more)
    count = np.diff(np.append(first, total))
    doc = np.searchsorted(starts, first, side="right") - 1
    whole = first + count - 1 + size <= starts[doc + 1]
    return first[whole], count[whole], _finish(anchor[whole])  # smallest values are not spread evenly


def _hashed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of the bytes from each of ``starts`` on; every length is at least 8."""
    out = np.empty(len(starts), np.uint64)
    every = np.ndarray((max(0, len(data) - 7),), np.dtype("<u8"), data.data, 0, (1,))  # no copy, which would take 8 times the text
    lengths = np.broadcast_to(np.asarray(lengths), starts.shape)
    for at in range(0, len(starts), _CHUNK):
        s, n = starts[at:at + _CHUNK], lengths[at:at + _CHUNK]
        h = n.astype(np.uint64) * _MIX[0]
        for o in range(0, 80, 8):
            h ^= every[s + np.minimum(o, n - 8)]  # shorter ones take their last 8 bytes again
            h *= _MIX[2]
            h ^= h >> np.uint64(32)
        long = np.flatnonzero(n > 80)
        for o in range(80, int(n.max()), 8):
            long = long[n[long] > o]
            x = (h[long] ^ every[s[long] + np.minimum(o, n[long] - 8)]) * _MIX[2]
            h[long] = x ^ (x >> np.uint64(32))
        out[at:at + _CHUNK] = _finish(h)
    return out


class Block:
    """The documents of one block in order of id, and what is known of their strings so far."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, size: int):
        self.table = table.sort_by([(id_col, "ascending")])
        ids = self.table[id_col].combine_chunks()
        text = self.table[text_col].cast(pa.large_binary()).fill_null(b"")
        text = text.chunk(0) if text.num_chunks == 1 else text.combine_chunks()
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        body = text.buffers()[2]
        self.starts = offsets - offsets[0]
        self.data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
        self.size = size
        known = np.asarray(ids.is_valid())
        value = np.asarray(ids.fill_null(0))
        self.rank = np.cumsum(np.append([0], value[1:] != value[:-1])) if len(value) else np.empty(0, np.int64)
        first, count, anchor = anchor_runs(self.data, self.starts, size)
        doc = np.searchsorted(self.starts, first, side="right") - 1
        keep = known[doc]  # a document without an id is neither earlier nor later than another
        self.first, self.count, self.anchor, self.doc = first[keep], count[keep], anchor[keep], doc[keep]
        self.context = _hashed(self.data, self.first, self.count + size - 1)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, context) of each distinct run in order; each run's place there; whether a document
        before its own has it; whether the anchor has several contexts and documents in this block."""
        order = np.lexsort((self.doc, self.context, self.anchor))
        a, c, r = self.anchor[order], self.context[order], self.rank[self.doc[order]]
        new_a = np.append([True], a[1:] != a[:-1])[:len(a)]
        new = new_a | np.append([True], c[1:] != c[:-1])[:len(a)]
        place = np.cumsum(new) - 1
        at = np.empty(len(a), np.int64)
        at[order] = place
        later = np.empty(len(a), bool)
        later[order] = r > r[np.flatnonzero(new)][place] if len(a) else False
        several = np.empty(len(a), bool)
        if len(a):
            group, heads = np.cumsum(new_a) - 1, np.flatnonzero(new_a)
            mixed = (np.add.reduceat(new, heads) > 1) & (np.minimum.reduceat(r, heads) != np.maximum.reduceat(r, heads))
            several[order] = mixed[group]
        return a[new], c[new], at, later, several

    def undecided(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are already known as repeats, and the starts of the strings still open, in order."""
        _, _, at, later, several = self.anchors()
        code = codes[at]
        known = later | (code & 1 > 0)
        open_ = ~known & (several | (code & 2 > 0))
        first, count = self.first[open_], self.count[open_]
        kind = np.int32 if len(self.data) < 2**31 else np.int64
        start = np.repeat((first - np.cumsum(count) + count).astype(kind), count)
        start += np.arange(len(start), dtype=kind)
        return known, start

    def strings(self, start: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The distinct hashes of the strings from ``start`` on, in order; the starts that have them; each
        one's place there; whether an earlier document here has it. They come in ``RANGES`` ranges of hashes,
        so that what sorting takes besides stays small when most strings are open."""
        h = _hashed(self.data, start, self.size)
        part = np.floor_divide(h, np.uint64(2**64 // RANGES), out=np.empty(len(h), np.uint8), casting="unsafe")
        for n in range(RANGES):
            mine = np.flatnonzero(part == n)
            own, hs = start[mine], h[mine]
            order = np.argsort(hs, kind="stable")  # documents stand in order of rank, so the earliest stays first
            hs, r = hs[order], self.rank[np.searchsorted(self.starts, own, side="right") - 1][order]
            new = np.append([True], hs[1:] != hs[:-1])[:len(hs)]
            place = np.cumsum(new) - 1
            where, again = np.empty(len(hs), np.int64), np.empty(len(hs), bool)
            where[order] = place
            again[order] = r > r[np.flatnonzero(new)][place] if len(hs) else False
            yield hs[new], own, where, again

    def removed(self, codes: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """For each byte: whether it goes."""
        known, start = self.undecided(codes)
        # Starts differ from one another, and so do ends: a byte is enough for each place.
        change = np.zeros(len(self.data) + 1, np.int8)
        seen = 0
        for hashes, own, where, again in self.strings(start):
            own = own[again | (flags[seen + where] > 0)]
            change[own] += 1
            change[own + self.size] -= 1
            seen += len(hashes)
        change[self.first[known]] += 1
        change[self.first[known] + self.count[known] + self.size - 1] -= 1
        gone, covers = np.empty(len(self.data), bool), 0
        for at in range(0, len(gone), _CHUNK):
            sums = np.cumsum(change[at:min(at + _CHUNK, len(gone))], dtype=np.int64) + covers
            gone[at:at + _CHUNK], covers = sums > 0, sums[-1]
        return gone


def _planes(values: np.ndarray, width: int) -> bytes:
    """The high ``width`` bytes of sorted integers, all highest ones first, which compresses well."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(raw: bytes, width: int) -> np.ndarray:
    cells = np.frombuffer(raw, np.uint8).reshape(width, -1)
    out = np.zeros((cells.shape[1], 8), np.uint8)
    out[:, :width] = cells.T
    return out.reshape(-1).view(">u8").astype(np.uint64)


_DEALT = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("one", pa.binary()), ("two", pa.binary())])
_DEALT_DDL = "shard int, block int, one binary, two binary"
_LEARNT = pa.schema([("block", pa.int32()), ("kind", pa.int32()), ("shard", pa.int32()), ("code", pa.binary())])
_LEARNT_DDL = "block int, kind int, shard int, code binary"


def _deal(block: int, shards: int, keys: np.ndarray, more: np.ndarray | None = None) -> pa.Table:
    """Sorted keys cut into shards by their highest bits, one row for each shard."""
    edges = np.searchsorted(keys >> np.uint64(32), (np.arange(shards + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(shards))
    rows = [(s, block, _planes(keys[a:b], 8 if more is None else 6), b"" if more is None else _planes(more[a:b], 6))
            for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * 4, _DEALT)], schema=_DEALT)


def _match(width: int, kind: int, table: pa.Table) -> pa.Table:
    """One shard: for each key of each block, bit 0 if an earlier block has it too, and bit 1 if the
    same anchor stands in several contexts and blocks."""
    table = table.sort_by([("block", "ascending")])
    ones = [_from_planes(x, width) for x in table["one"].to_pylist()]
    sizes = [len(x) for x in ones]
    key = np.concatenate(ones)
    two = np.concatenate([_from_planes(x, 6) for x in table["two"].to_pylist()]) if width < 8 else np.zeros(len(key), np.uint64)
    block = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((block, two, key)) if width < 8 else np.argsort(key, kind="stable")
    k, t, b = key[order], two[order], block[order]
    new_k = np.append([True], k[1:] != k[:-1])
    new = new_k | np.append([True], t[1:] != t[:-1])
    code = np.empty(len(k), np.uint8)
    heads = np.flatnonzero(new_k)
    mixed = (np.add.reduceat(new, heads) > 1) & (np.minimum.reduceat(b, heads) != np.maximum.reduceat(b, heads))
    code[order] = ~new + 2 * mixed[np.cumsum(new_k) - 1].astype(np.uint8)
    parts = np.split(code, np.cumsum(sizes)[:-1])
    return pa.table([table["block"], pa.array([kind] * len(sizes), pa.int32()), table["shard"], pa.array([x.tobytes() for x in parts], pa.binary())], schema=_LEARNT)


def _codes(learnt: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((s, c) for k, s, c in zip(*(learnt[x].to_pylist() for x in ("kind", "shard", "code"))) if k == kind)
    return np.frombuffer(b"".join(c for _, c in rows), np.uint8)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """``docs`` with two more columns: ``removed_spans``, the (start, length) of each maximal run of bytes
    that an earlier document also holds, and ``kept_bytes``, the rest of the text.

    Null and empty texts have no spans and an empty rest. Documents with equal ids are not earlier than
    one another, and one without an id keeps its text and takes nothing from others. Columns that already
    have one of the two names are replaced."""
    if min_bytes < 2 * GRAM:
        raise ValueError(f"min_bytes must be at least {2 * GRAM}")
    spark = docs.sparkSession
    docs = docs.drop("removed_spans", "kept_bytes")
    block_col = free_name(docs, "block")
    blocks = max(shuffle_width(spark), -(-text_bytes(docs, text_col) // BLOCK_BYTES))
    cuts = docs.agg(F.percentile_approx(F.col(id_col), [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0] if blocks > 1 else None
    edges = sorted({float(x) for x in cuts or []})
    docs = _in_order(docs, id_col, block_col, edges)
    dealt = docs.groupBy(block_col)

    def number(table: pa.Table) -> int:
        return table[block_col][0].as_py()

    def anchors(table: pa.Table) -> pa.Table:
        a, c, *_ = Block(table, id_col, text_col, min_bytes).anchors()
        return _deal(number(table), blocks, a, c)

    def strings(table: pa.Table, learnt: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _DEALT.empty_table()
        block = Block(table, id_col, text_col, min_bytes)
        _, start = block.undecided(_codes(learnt, 0))
        return _deal(number(table), blocks, np.concatenate([hashes for hashes, *_ in block.strings(start)]))

    def cut(table: pa.Table, learnt: pa.Table) -> pa.Table:
        block = Block(table, id_col, text_col, min_bytes)
        gone = block.removed(_codes(learnt, 0), _codes(learnt, 1))
        spans, kept = [], []
        for a, b in zip(block.starts[:-1], block.starts[1:]):
            own = gone[a:b]
            edge = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
            spans.append([{"start": int(x), "length": int(y - x)} for x, y in zip(edge[::2], edge[1::2])])
            kept.append(block.data[a:b][~own].tobytes() if len(edge) else block.data[a:b].tobytes())
        out = block.table.drop_columns([block_col])
        out = out.append_column("removed_spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))))
        return out.append_column("kept_bytes", pa.array(kept, pa.binary()))

    def match(width: int, kind: int):
        return lambda table: _match(width, kind, table)

    places = dealt.applyInArrow(anchors, _DEALT_DDL).groupBy("shard").applyInArrow(match(6, 0), _LEARNT_DDL)
    open_ = dealt.cogroup(places.groupBy("block")).applyInArrow(strings, _DEALT_DDL)
    learnt = places.union(open_.groupBy("shard").applyInArrow(match(8, 1), _LEARNT_DDL))
    added = StructType.fromDDL("removed_spans array<struct<start:bigint,length:bigint>>, kept_bytes binary")
    schema = StructType([f for f in docs.schema.fields if f.name != block_col] + added.fields)
    return dealt.cogroup(learnt.groupBy("block")).applyInArrow(cut, schema)


def _in_order(docs: DataFrame, id_col: str, block_col: str, edges: list[float]) -> DataFrame:
    """``docs`` with the number of the id range that each falls in; those without an id are in the first."""
    if not edges:
        return docs.withColumn(block_col, F.lit(0))
    near = free_name(docs, "id_value")
    docs = docs.withColumn(near, F.coalesce(F.col(id_col).cast("double"), F.lit(edges[0] - 1)))
    docs = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol=near, outputCol=block_col).transform(docs)
    return docs.withColumn(block_col, F.col(block_col).cast("int")).drop(near)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from their texts; a character of which only a part is left goes too."""
    out = repeated_passages(docs, id_col, text_col, min_bytes)
    kept = F.col("kept_bytes").cast("string")
    whole = F.try_validate_utf8(kept)
    # Parts of characters become U+FFFD and go. Those that the text itself has are written as \x01b meanwhile.
    swap = lambda text, old, new: F.replace(text, F.lit(old), F.lit(new))
    mended = F.make_valid_utf8(swap(swap(kept, "\x01", "\x01a"), "\ufffd", "\x01b"))
    mended = swap(swap(swap(mended, "\ufffd", ""), "\x01b", "\ufffd"), "\x01a", "\x01")
    text = F.when(F.size("removed_spans") == 0, F.col(text_col)).otherwise(F.coalesce(whole, mended))
    return out.withColumn(text_col, text).select(docs.columns)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 50 bytes or more take from each document, and a digest of what is left."""
    spans = F.col("removed_spans")
    return repeated_passages(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
