"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary documents.

Words and word pairs are counted by the different words before them, so that many copies of one text weigh
no more than one. A pair's probability falls back on that of its second word, and every word has the same
few counts more in both models: an expression that is rare everywhere says nothing. A text's evidence is
the difference of the two log-likelihoods for each word, over the whole text and over its most suspicious
``STRETCH`` words, since a long text may be toxic in one place only. A logistic curve fitted on documents
that the models have not seen turns the two into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import durable, free_name, read

#: Labelled documents of each class that the models learn from, at most; taken by a hash of their ids.
SAMPLE = 5_000
STRETCH = 3
#: Counts that every word has in both models besides its own.
SHARED = 5.0
CLASSES = ("toxic", "ordinary")
_WORDS = re.compile(r"[^\W\d_]+").findall


def words(text: str | None) -> list[str]:
    return _WORDS((text or "").lower())


class ToxicityModel:
    """Word pairs and single words with their probabilities in both classes."""

    def __init__(self, vocabulary: pd.DataFrame, pairs: pd.DataFrame, totals: dict[str, float]):
        """``vocabulary`` has the counts of each ``word``, ``pairs`` those of each (before, word), both by class.
        ``totals`` has by class the sums over all words, and how many words have a count of one and of two."""
        self.ids = {w: n for n, w in enumerate(vocabulary["word"].tolist())}
        before, word = (pairs[x].map(self.ids) for x in ("before", "word"))
        inside = (before.notna() & word.notna()).to_numpy()
        before, word = before[inside].to_numpy(np.int64), word[inside].to_numpy(np.int64)
        mean = max(1.0, sum(totals[c] for c in CLASSES) / len(CLASSES))
        single, context, full = [], [], []
        for c in CLASSES:
            size = max(1.0, totals[c])
            discount = totals[f"ones_{c}"] / max(1, totals[f"ones_{c}"] + 2 * totals[f"twos_{c}"])
            own = np.maximum(vocabulary[c].to_numpy(np.float64) - discount, 0) + SHARED * size / mean
            n = pairs[c].to_numpy(np.float64)[inside]
            single.append(own / size)
            context.append(size / (size + np.bincount(before, n, len(self.ids))))
            full.append((np.maximum(n - discount, 0) + own[word]) / size)
        ratio = lambda x: np.log(x[0] / x[1]).astype(np.float32)
        self.single, self.context = ratio(single), ratio(context)
        key = before * len(self.ids) + word
        order = np.argsort(key)
        self.keys, self.pair = key[order], ratio(full)[order]
        self.curve = np.zeros(3)

    def evidence(self, text: str | None) -> tuple[float, float]:
        """Mean difference of log-likelihoods for each word: of the whole text, and of its worst stretch."""
        ids = np.fromiter((self.ids.get(w, -1) for w in words(text)), np.int64)
        if not len(ids):
            return 0.0, 0.0
        if not len(self.ids):
            return 0.0, 0.0
        gain = np.where(ids >= 0, self.single[ids], 0)
        if len(ids) > 1 and len(self.keys):
            known = (ids[1:] >= 0) & (ids[:-1] >= 0)
            key = np.where(known, ids[:-1] * len(self.ids) + ids[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            gain[1:] = np.where(self.keys[at] == key, self.pair[at], gain[1:]) + np.where(known, self.context[ids[:-1]], 0)
        sums = np.cumsum(np.append(0.0, gain))
        n = min(STRETCH, len(gain))
        return float(sums[-1] / len(gain)), float((sums[n:] - sums[:-n]).max() / n)

    def score(self, text: str | None) -> float:
        x = self.curve @ [1.0, *self.evidence(text)]
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    def fit(self, seen: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Logistic regression of ``toxic`` on both kinds of evidence, by Newton's method."""
        x = np.column_stack([np.ones(len(seen)), seen])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            slope = x.T @ (weight * (toxic - p)) - 1e-3 * self.curve
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
            step = np.linalg.solve(bend, slope)
            self.curve = self.curve + np.clip(step, -5, 5)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            own = words(text)
            counts[bool(toxic)].update(zip(["", "", *own], ["", *own], own))
        seen = list(counts[True].keys() | counts[False].keys())
        yield pd.DataFrame({"earlier": [x[0] for x in seen], "before": [x[1] for x in seen], "word": [x[2] for x in seen],
                            "toxic": [x in counts[True] for x in seen], "ordinary": [x in counts[False] for x in seen]})


def _tables(triples: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, dict[str, float]]:
    """What the model is made of. Pairs with a single count stay in the totals alone, and so do words with one that are in no other pair."""
    by_class = lambda make: [make(c).alias(c) for c in CLASSES]
    triples = triples.groupBy("earlier", "before", "word").agg(*by_class(F.bool_or))
    pairs = durable(triples.groupBy("before", "word").agg(*by_class(F.count_if)))
    vocabulary = durable(pairs.groupBy("word").agg(*by_class(lambda c: F.count_if(F.col(c) > 0))))
    totals = vocabulary.agg(*by_class(F.sum), *[F.count_if(F.col(c) == n).alias(f"{name}_{c}") for n, name in ((1, "ones"), (2, "twos")) for c in CLASSES])
    often = "toxic + ordinary > 1"
    pairs = pairs.filter(often)
    paired = pairs.select(F.explode(F.array("before", "word")).alias("word")).distinct()
    kept = vocabulary.filter(often).union(vocabulary.filter(f"not ({often})").join(paired, "word", "left_semi"))
    return kept.toPandas(), pairs.toPandas(), {k: v or 0 for k, v in totals.first().asDict().items()}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> ToxicityModel:
    """Learns from at most ``sample`` documents of each class in ``labels`` (``id_col``, toxic 0 or 1).

    Rows without an id or a label are left out; a document with several labels is toxic if one says so.
    A quarter of the sample is for the logistic curve. Without labelled texts of both classes every score is 0.5."""
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("doc"), "toxic").dropna().groupBy("doc").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.xxhash64("doc", F.lit("sample"))
    picked = known.filter("toxic").orderBy(place).limit(sample).union(known.filter("not toxic").orderBy(place).limit(sample))
    picked = durable(picked.withColumn("fits_curve", F.pmod(F.xxhash64("doc"), F.lit(4)) == 0))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(F.broadcast(picked), "doc").repartition("doc")
    texts = durable(texts.select("text", "toxic", "fits_curve"))
    triples = texts.filter("not fits_curve").select("text", "toxic").mapInPandas(_count, "earlier string, before string, word string, toxic boolean, ordinary boolean")
    model = ToxicityModel(*_tables(triples))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.evidence)

    seen = texts.filter("fits_curve").select("toxic", evidence(F.coalesce("text", F.lit(""))).alias("seen")).toPandas()
    toxic = seen["toxic"].to_numpy(bool)
    if toxic.any() and not toxic.all():
        weight = np.where(toxic, sizes[True] / toxic.sum(), sizes[False] / (~toxic).sum())
        model.fit(np.array(seen["seen"].tolist()), toxic, weight / weight.mean())
    return model


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text from 0 to 1; null counts as empty. ``out_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return docs.withColumn(out_col, score(F.coalesce(F.col(text_col), F.lit(""))))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.7) -> DataFrame:
    """The documents that score below ``limit``, with their columns as they are."""
    score = free_name(docs, "score")
    return score_texts(docs, model, text_col, score).filter(F.col(score) < limit).drop(score)


def held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. A third of all documents, by a hash of the id, is never learnt from."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels").filter(~held_out("doc_id")))
    return score_texts(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
