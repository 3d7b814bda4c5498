"""Quality rules: counts of a text's faults, and its distance from normal text.

Beside fixed rules on length and repetition, each text's histograms of
character classes and of the language's commonest words are compared with
those of all documents in that language, by Jensen-Shannon distance. Short
texts have unsteady histograms, so each comparison needs a minimum length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

COMMON_WORDS = 16  # of each language
CLASSES = ("lower", "upper", "digit", "symbol", "other")
LEAST_CHARS_TO_COMPARE = 100
LEAST_WORDS_TO_COMPARE = 50
MOST_CLASS_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.45


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, also where a lambda function
    in it needs the value for each element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW_WORDS`` words that occur at
    least twice in the array."""
    windows, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW_WORDS:  # a power of two: two halves make a whole
        windows = _with(windows, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - width), F.slice(h, 1 + width, F.size(h) - width), lambda a, b: F.xxhash64(a, b)))
        width *= 2

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(by_hash, lambda s: _with(F.sort_array(F.transform(F.filter(
            s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])),
            # Each window adds the words up to the next one's begin.
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW_WORDS)))), F.lit(0), lambda a, b: a + b)))

    return F.when(F.size(words) > WINDOW_WORDS, _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
                                  .otherwise(0))).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _divergence(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance (0 to 1) of two histograms with sum 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def common_words(words: DataFrame) -> DataFrame:
    """``(lang, common)``: each language's commonest words, from
    ``(lang, words)``. Counted over all texts; ties go by the word."""
    counts = words.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its counts, its distances, and the verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``; ``base_failed`` if the text has under
    ``LEAST_WORDS`` words or more than ``MOST_REPEATED_PERCENT`` percent of
    them repeat; ``class_distance`` and ``word_distance``, null for texts too
    short to compare; ``kept`` if none of these speaks against the text. A null
    text has no words and fails. Documents without a language are compared with
    each other. Other columns are ignored; repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), text.alias("text"),
                       F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    # A small stored table, whose size the planner knows: it joins without moving texts.
    common = stage_table(common_words(rows.select("lang", "words")), "common-words")
    common = common.withColumnRenamed("lang", "its_lang")
    rows = rows.join(common, F.col("lang").eqNullSafe(F.col("its_lang")), "left")
    count = {name: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
             for name, pattern in (("n_symbols", SYMBOLS), ("letters", r"\p{L}+"), ("upper", r"\p{Lu}+"), ("digit", "[0-9]+"))}
    common_here = F.filter("words", lambda w: F.array_contains("common", w))
    measured = rows.select(
        "id", "lang", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""))).alias("spaces"),
        F.length("text").alias("chars"), *[c.alias(name) for name, c in count.items()],
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        _with(common_here, lambda found: F.transform(
            F.col("common"), lambda c: F.size(F.filter(found, lambda w: w == c)))).alias("common_counts"))
    chars = F.col("chars") - F.col("spaces")
    classes = [F.col("letters") - F.col("upper"), F.col("upper"), F.col("digit"), F.col("n_symbols")]
    classes = F.array(*classes, chars - F.col("letters") - F.col("digit") - F.col("n_symbols"))
    counts = F.concat(F.coalesce("common_counts", F.array()), F.array(F.col("n_words").cast("int") - F.aggregate(
        F.coalesce("common_counts", F.array().cast("array<int>")), F.lit(0), lambda a, b: a + b)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    # Rows are small now: as many files as their size asks for, not one for each task that read texts.
    measured = stage_table(measured.hint("rebalance").select(
        "id", "lang", "n_words", chars.cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(chars > 0, F.transform(classes, lambda n: n / chars)).alias("classes"),
        F.when(F.col("n_words") > 0, F.transform(counts, lambda n: n / F.col("n_words"))).alias("commons")), "measured")
    normal = measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("its_lang")).agg(
        F.array(*[F.avg(F.get("classes", F.lit(k))) for k in range(len(CLASSES))]).alias("usual_classes"),
        F.filter(F.array(*[F.avg(F.get("commons", F.lit(k))) for k in range(COMMON_WORDS + 1)]),
                 lambda x: x.isNotNull()).alias("usual_commons"))
    compared = measured.join(normal, F.col("lang").eqNullSafe(F.col("its_lang")), "left").withColumns({
        "class_distance": F.when(F.col("word_chars") >= LEAST_CHARS_TO_COMPARE, _divergence(F.col("classes"), F.col("usual_classes"))),
        "word_distance": F.when(F.col("n_words") >= LEAST_WORDS_TO_COMPARE, _divergence(F.col("commons"), F.col("usual_commons")))})
    strange = F.coalesce(F.col("class_distance") > MOST_CLASS_DISTANCE, F.lit(False)) | F.coalesce(
        F.col("word_distance") > MOST_WORD_DISTANCE, F.lit(False))
    return compared.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~strange).alias("kept"), "class_distance", "word_distance")
