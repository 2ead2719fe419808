"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document's set of word shingles has a signature of ``SIZE`` minimal hashes. Each of ``TREES`` orders
sorts all signatures by other values of theirs. Documents with a common prefix of ``DEPTH`` values are one
region. Most documents are alone in every region and need no more work. The texts of the others go to their
regions, where the full shingle sets of all are compared at once, and only a forest of links comes out, never
more links than documents. The first orders unite most copies; later ones visit only regions that still hold
documents of different groups.

A crowded region is searched deeper: its documents stand in order of all their values, and each is compared
with its neighbours there and with the region's centres, the signatures nearest to the most frequent values,
which is where the original of many edited copies lies. Neighbours and centres are those of the whole region,
however many tasks share it. A link there is missed only if no order brings its ends that close, nor others that join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.llm.common import durable, free_name, read, shuffle_width
from syncwright.llm.components import connected_components
from syncwright.llm.shingles import alike, mix, shingle_set

SIZE, TREES, DEPTH = 64, 12, 3
TURNS = (range(3), range(3, TREES))
CROWDED, CENTRES, COLUMNS = 1024, 16, 4096
_FACTORS = np.random.default_rng(7).integers(0, 2**63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    out = np.full(SIZE, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(out, (shingles[at:at + 1024] * _FACTORS[:, None]).min(axis=1), out=out)
    return (out >> np.uint64(32)).astype(">u4")


def _sign(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"].astype("Int64"), "version": batch["version"], "n_shingles": [len(s) for s in sets],
                                "same": [_digest(s) for s in sets], "signature": [signature(s).tobytes() if len(s) else None for s in sets]})
    return sign


def _digest(shingles: np.ndarray) -> bytes | None:
    """16 bytes that equal sets share."""
    if not len(shingles):
        return None
    turned = shingles * _FACTORS[0]
    return np.array([shingles.sum(), np.bitwise_xor.reduce(turned ^ (turned >> np.uint64(29)))], np.uint64).tobytes()


def _regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The region of each signature in each order, as a hash."""
    for batch in batches:
        s = np.frombuffer(b"".join(batch["signature"]), ">u4").reshape(-1, SIZE).astype(np.uint64)
        for t in range(TREES):
            region = np.full(len(s), t, np.uint64)
            for value in s[:, DEPTH * t:DEPTH * (t + 1)].T:
                region = mix(region ^ value) + _FACTORS[t]
            yield pd.DataFrame({"region": region.view(np.int64), "tree": t, "node": batch["node"]})


def _from_prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signatures cut to a byte a value, from the first value of their order on."""
    for batch in batches:
        s = np.frombuffer(b"".join(batch["signature"]), ">u4").reshape(-1, SIZE).astype(np.uint8)
        yield batch[["region", "tree", "node"]].assign(short=[np.roll(x, -DEPTH * t).tobytes() for x, t in zip(s, batch["tree"])])


def _values(short: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(short), np.uint8).reshape(-1, SIZE)


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each value stands at each place of the signatures of a region."""
    for batch in batches:
        for region, own in batch.groupby("region"):
            n = np.bincount((_values(own["short"]) + 256 * np.arange(SIZE)).ravel())
            at = np.flatnonzero(n)
            yield pd.DataFrame({"region": region, "at": at // 256, "value": at % 256, "n": n[at]})


def _nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The signatures of each region that have most of its usual values."""
    for batch in batches:
        batch["near"] = (_values(batch["short"]) == np.array(batch["usual"].tolist()).reshape(-1, SIZE)).sum(axis=1)
        yield batch.sort_values(["near", "node"], ascending=[False, True]).groupby("region").head(CENTRES)[["region", "node", "near"]]


def _blocks(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """(block, tree, node): the documents to compare with one another.

    A region is one block. A crowded one is many, each with half of the documents of the next and with all centres."""
    block = lambda *key: F.xxhash64("region", *key).alias("block")
    few = places.filter(F.col("n") <= CROWDED).select(block(), "tree", "node")
    many = places.filter(F.col("n") > CROWDED)
    if many.isEmpty():
        return few
    many = many.join(nodes.select("node", "signature"), "node").mapInPandas(_from_prefix, "region long, tree int, node long, short binary")
    order = ["region", "short", "node"]
    many = durable(many.repartitionByRange(shuffle_width(places.sparkSession), *order).sortWithinPartitions(*order))
    many = many.withColumn("row", F.monotonically_increasing_id())  # the partition, and 33 bits for the row in it
    part = F.shiftright("row", 33).cast("int")
    sizes = dict(many.groupBy(part).count().collect())
    before = np.cumsum([0, *(sizes.get(n, 0) for n in range(max(sizes)))]).tolist()
    half = F.floor((F.element_at(F.array(*map(F.lit, before)), part + 1) + F.col("row").bitwiseAND(2**33 - 1)) / (CROWDED // 2))
    windows = many.select("region", "tree", "node", F.explode(F.array(half - 1, half)).alias("window"))

    usual = many.select("region", "short").mapInPandas(_tally, "region long, at int, value int, n long").groupBy("region", "at", "value").agg(F.sum("n").alias("n"))
    usual = usual.groupBy("region", "at").agg(F.max_by("value", F.struct("n", "value")).alias("value"))
    usual = usual.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("usual"))
    near = many.join(usual, "region").select("region", "node", "short", "usual").mapInPandas(_nearest, "region long, node long, near int")
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("near"), "node"))
    centres = near.withColumn("rank", rank).filter(F.col("rank") <= CENTRES).select("region", "node")
    centres = windows.select("region", "tree", "window").distinct().join(centres, "region")
    return few.union(windows.select(block("window"), "tree", "node")).union(centres.select(block("window"), "tree", "node")).distinct()


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of these sets share ``percent`` of their union with which. Products of 0/1 matrices count what they share."""
    size = np.array([len(s) for s in sets])
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(shingle)
    shingle, owner = shingle[order], owner[order]
    first = np.append([True], shingle[1:] != shingle[:-1])
    several = ~(first & np.append(first[1:], [True]))  # others have one owner
    owner, column = owner[several], np.cumsum(first[several]) - 1
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), int(column[b - 1]) + 1 - start), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    np.fill_diagonal(common, size)
    return 100 * common >= percent * (size[:, None] + size - common)


def _least_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the smallest row within reach."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root, len(root)).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block, from batches in order of their blocks."""
    held = []
    for batch in batches:
        for block, own in batch.groupby("block"):
            if held and held[0]["block"].iat[0] != block:
                yield pd.concat(held)
                held = []
            held.append(own)
    if held:
        yield pd.concat(held)


def _forest(words: int, percent: int):
    """Links (a, b) that join all documents of a block that are within reach of one another, one less than documents."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for own in _whole_blocks(batches):
            node, sets = own["node"].to_numpy(np.int64), [shingle_set(t, words) for t in own["text"]]
            if len(sets) == 2:
                if alike(*sets, percent):
                    found.append(node[None])
            elif len(sets) > 2:
                root = _least_reached(_linked(sets, percent))
                found.append(np.stack([node, node[root]], axis=1)[root != np.arange(len(root))])
        if found:
            yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return search


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(``id_col``, version, n_shingles, component_id, kept) for each document.

    Two documents are linked if their sets of ``words``-word shingles share ``percent`` of their union;
    ``component_id`` is the smallest id within reach of links, and the document with that id is kept.
    Texts without words, null ones too, are linked with nothing. A row without an id is linked with nothing
    and kept, with a null component. ``version`` is a hash of the text that tells rows with one id apart."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("version"), F.col(text_col).alias("text"))
    signed = durable(texts.mapInPandas(_sign(words), "doc long, version long, n_shingles long, same binary, signature binary"))
    pick = F.min(F.struct("doc", "version", "signature")).alias("pick")
    nodes = durable(signed.filter("same is not null and doc is not null").groupBy("same").agg(pick).select("same", "pick.*"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id())
    places = durable(nodes.select("node", "signature").mapInPandas(_regions, "region long, tree int, node long"))
    shared = places.groupBy("region").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = durable(_blocks(durable(places.join(shared, "region")), nodes))
    owners = nodes.select("doc", "version", "node").join(blocks.select("node").distinct(), "node")
    held = durable(texts.join(owners, ["doc", "version"]).dropDuplicates(["node"]).select("node", "text"))

    reached = None
    for trees in TURNS:
        apart = blocks.filter(F.col("tree").isin(*trees)).select("block", "node")
        if reached is not None:
            group = F.coalesce("component", "node")
            mixed = apart.join(reached, "node", "left").groupBy("block").agg(F.min(group).alias("least"), F.max(group).alias("most"))
            apart = apart.join(mixed.filter("least < most"), "block", "left_semi")
        dealt = apart.join(held, "node").repartition(shuffle_width(spark), "block").sortWithinPartitions("block")
        links = durable(dealt.mapInPandas(_forest(words, percent), "a long, b long"))  # else each task has a second Python worker, which joins them
        if reached is not None:
            links = links.union(reached.select("node", "component"))
        reached = connected_components(links)
    heads = nodes.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_id = heads.groupBy("component").agg(F.min("doc").alias("component_id"))
    heads = heads.join(least_id, "component").select("same", "component_id")
    linkable = F.when(F.col("doc").isNotNull(), F.col("same"))
    out = signed.drop("signature").withColumn("same", linkable).join(heads, "same", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc"))
    return out.select(F.col("doc").alias(id_col), "version", "n_shingles", "component_id", F.coalesce(F.col("doc") == F.col("component_id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id. Rows with equal ids are one document."""
    gone = near_copy_groups(docs, id_col, text_col, words, percent).filter("not kept").select(F.col(id_col).alias("gone"), "version").distinct()
    version = free_name(docs, "version_")
    docs = docs.withColumn(version, F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    return docs.join(gone, (docs[id_col] == gone["gone"]) & (docs[version] == gone["version"]), "left_anti").drop(version)


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copy_groups(read(spark, folder, "documents"), words=4).drop("version")
