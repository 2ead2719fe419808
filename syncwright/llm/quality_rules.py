"""Rules that keep readable documents: plain counts first, then how far a text is from its language.

A document is compared with all documents in its language by two histograms: the classes of its characters,
and the language's most common words. The Jensen-Shannon distance of each, from 0 to 1, has a limit. A
histogram of few words says little, so each is judged from a least number of words on. All of it is SQL
functions; words and runs of words are compared by 64-bit hashes inside one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.common import durable, read

COMMON = 40
TRACKED = 10_000  # words that each task's sketch follows for a language
LEAST_SHARE = 0.001  # of all documents, for a language to be judged: at most 1,000 are
CLASS_LIMIT, CLASS_WORDS = 0.25, 50
WORD_LIMIT, WORD_WORDS = 0.34, 100
BLANKS = "\t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda s, n: s + n)


def _words(text: str) -> Column:
    spaced = F.col(text)
    for blank in BLANKS:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _left_of(text: str, others: str) -> Column:
    """How many characters stay when those that match ``others`` go."""
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def _neighbours(hashes: str) -> Column:
    """A hash of each two neighbours."""
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _covered(runs: str) -> Column:
    """Words inside runs of three that occur more than once. Only runs that share six bits with a repeated one are sorted by place."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    twice = _let(F.sort_array(runs), lambda s: F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a == b, bit(a)).otherwise(F.lit(0).cast("long"))))
    bits = F.aggregate(twice, F.lit(0).cast("long"), lambda s, b: s.bitwiseOR(F.coalesce(b, F.lit(0))))
    likely = _let(bits, lambda m: F.filter(F.transform(runs, lambda h, i: F.when(m.bitwiseAND(bit(h)) != 0, F.struct(h.alias("run"), i.alias("at")))), lambda r: r.isNotNull()))
    same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
    places = _let(F.sort_array(likely), lambda s: F.sort_array(F.transform(F.filter(s, lambda r, i: same(r, F.get(s, i - 1)) | same(r, F.get(s, i + 1))), lambda r: r["at"])))
    steps = _let(places, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda s, n: s + n)  # overlapping runs share words


def _measured(docs: DataFrame, common: DataFrame) -> DataFrame:
    """The counts of each text of ``docs`` (id, lang, text, words, hashes), and its histograms: characters by
    class, and words by the ``common`` ones of its language with all others last."""
    has_word = lambda line: F.regexp_like(line, F.lit(r"[^ \x09-\x0D]"))
    docs = docs.join(F.broadcast(common), "lang", "left").withColumn("pairs", _neighbours("hashes"))
    docs = docs.withColumn("runs", F.filter(_neighbours("pairs"), lambda r: r.isNotNull()))
    docs = docs.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _left_of("text", r"[^#*$%&|<>]+").alias("n_symbols"),
        _let(F.filter(F.split("text", "\n"), has_word), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("runs")) == F.size("runs"), 0).otherwise(_covered("runs")).cast("long").alias("n_repeat_words"),
        F.char_length("text").alias("chars"), _left_of("text", r"\P{Lu}+").alias("capitals"), _left_of("text", r"[^.,;:!?]+").alias("marks"),
        F.array(*[F.size("hashes") - F.size(F.array_remove("hashes", F.get("common", F.lit(i)))) for i in range(COMMON)]).alias("found"))
    classes = [F.col("capitals"), F.col("marks"), F.col("n_symbols"), F.col("chars") - F.col("word_chars"),
               F.col("word_chars") - F.col("capitals") - F.col("marks") - F.col("n_symbols")]
    found = F.transform("found", lambda n: F.coalesce(n, F.lit(0)).cast("double"))
    return docs.select("id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       F.array(*[c.cast("double") for c in classes]).alias("classes"),
                       _let(found, lambda f: F.concat(f, F.array(F.col("n_words") - _total(f)))).alias("found"))


def _shares(histogram: str, bins: int) -> Column:
    sums = F.array(*[F.sum(F.get(histogram, F.lit(i))) for i in range(bins)])
    return _let(sums, lambda s: _let(_total(s), lambda t: F.transform(s, lambda n: F.when(t > 0, n / t).otherwise(0.0))))


def _distance(counts: str, shares: str) -> Column:
    """The Jensen-Shannon distance of a histogram and known shares."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = _let(_total(F.col(counts)), lambda t: F.zip_with(counts, shares, lambda n, q: half(n / t, q) + half(q, n / t)))
    return F.sqrt(F.greatest(F.lit(0.0), _total(parts) / 2))


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common): hashes of the words that occur in most documents of a language, for each language with at
    least 0.1 % of all ``docs`` (lang, hashes). Sketches find them in bounded memory."""
    sizes = docs.groupBy("lang").count()
    large = sizes.crossJoin(sizes.agg(F.sum("count").alias("all"))).filter(F.col("count") >= LEAST_SHARE * F.col("all"))
    words = docs.join(F.broadcast(large.select("lang")), "lang").select("lang", F.explode(F.array_distinct("hashes")).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON}, {TRACKED})").alias("top"))
    return top.select("lang", F.col("top.item").alias("common"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """(``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, class_distance,
    word_distance) for each row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated runs of three. Others are kept if
    both distances are within their limits; a distance is null where there are too few words or the language
    has too few documents, and then rules nothing out. Null texts have no words. Null languages count as one, and so
    do all documents without a ``lang_col``. Repeated rows are judged like any other."""
    lang = F.lit("") if lang_col is None else F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), lang.alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("words", _words("text")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    measured = durable(_measured(docs, common_words(docs)))
    references = measured.filter(F.col("n_words") > 0).groupBy("lang").agg(F.count("*").alias("docs"), _shares("classes", 5).alias("class_shares"), _shares("found", COMMON + 1).alias("word_shares"))
    references = references.crossJoin(measured.agg(F.count("*").alias("all"))).filter(F.col("docs") >= LEAST_SHARE * F.col("all"))
    judged = measured.join(F.broadcast(references.drop("docs", "all")), "lang", "left")  # at most 1,000 rows
    n = F.col("n_words")
    judged = judged.withColumns({
        "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
        "class_distance": F.when(n >= CLASS_WORDS, _distance("classes", "class_shares")),
        "word_distance": F.when(n >= WORD_WORDS, _distance("found", "word_shares")),
    })
    near = F.coalesce(F.col("class_distance") <= CLASS_LIMIT, F.lit(True)) & F.coalesce(F.col("word_distance") <= WORD_LIMIT, F.lit(True))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it is worth keeping."""
    return judge_quality(read(spark, folder, "documents"))
