"""Token counts of texts under a SentencePiece byte-pair model, without producing the tokens.

Pairs of neighbouring symbols wait in a heap by rank. The best pair is popped and merged in a linked
list until none is left. The count is the number of symbols at the start less the merges, and one more
for each further byte of a character that the vocabulary lacks, as such characters fall apart into bytes.
"""

from __future__ import annotations

import functools
import heapq
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import Remembered, read

SPACE = "▁"
_LETTERS = "A-Za-zÀ-ɏ"


class PieceCounter:
    """Counts tokens. Equal words have equal counts, so each is worked out once."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=lambda i: -model.get_score(i))
        self.rank = {model.id_to_piece(i): n for n, i in enumerate(plain)}
        runs = lambda pattern: any(re.search(pattern, p) for p in self.rank)
        if runs(f"[^{SPACE}]{SPACE}|.\n|\n."):
            raise ValueError("this vocabulary has pieces that run across words")
        mixed = runs(f"[{_LETTERS}][^{_LETTERS}]|[^{_LETTERS}{SPACE}][{_LETTERS}]")
        self.parts = re.compile(r" *[^ \n]+| +|\n" if mixed else rf" *[{_LETTERS}]+| *[^{_LETTERS} \n]+| +|\n").findall
        self.part = Remembered(lambda w: self.merged(w.replace(" ", SPACE)))
        self.word = Remembered(lambda w: self.apart(w if w[:1] == "\n" else " " + w))

    def apart(self, text: str) -> int:
        return sum(map(self.part.__getitem__, self.parts(text)))

    def count(self, text: str | None) -> int:
        """Tokens of a text; one space goes before it, as the model has it."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " ":
            return self.apart(" " + text)
        return sum(map(self.word.__getitem__, text.replace("\n", " \n").split(" ")))

    def merged(self, word: str) -> int:
        rank, symbols = self.rank, list(word)
        last = len(symbols) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        heap = [(rank[p], i, p) for i in range(last) if (p := symbols[i] + symbols[i + 1]) in rank]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j > last or not symbols[i] or symbols[i] + symbols[j] != pair or not symbols[j]:
                continue  # one of the two has gone into another pair
            symbols[i], symbols[j] = pair, ""
            merges += 1
            after[i] = k = after[j]
            if k <= last:
                before[k] = i
                if (p := pair + symbols[k]) in rank:
                    heapq.heappush(heap, (rank[p], i, p))
            if (h := before[i]) >= 0 and (p := symbols[h] + pair) in rank:
                heapq.heappush(heap, (rank[p], h, p))
        return len(word) - merges + sum(len(s.encode()) - 1 for s in symbols if len(s) == 1 and s > "\x7f" and s not in rank)


@functools.lru_cache(maxsize=2)
def counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def count_pieces(docs: DataFrame, model_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have none.

    ``model_file`` must be readable under the same path on every executor. ``out_col`` replaces a column
    of that name."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(counter(model_file).count, na_action=None)

    return docs.withColumn(out_col, count(F.coalesce(F.col(text_col), F.lit(""))))


def token_counts_job(spark: SparkSession, folder: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of ``limit`` tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_pieces(read(spark, folder, "documents").select("doc_id", "text"), model_file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
