"""Mixing sources to target weights without sorting documents.

Each source gets a budget of words. All its documents are taken as often as
the budget covers the whole source; the rest of the budget goes to the
documents with the lowest hashes. Their limit comes from histograms: words
are summed by source and hash bucket, the bucket in which the budget runs out
is found, and only that bucket is divided again, until it holds one document.
A document's hash depends on its id alone, so a rerun takes the same ones, and
a larger budget takes them and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.session import stage_table

WEIGHTS = (3, 1, 2)
TOTAL_PERCENT = 150
MOST_COPIES = 2
HASH_BITS, STEP_BITS = 60, 12

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def id_hash(column: Column) -> Column:
    """``HASH_BITS`` bits, as a number from 0."""
    return F.shiftrightunsigned(F.xxhash64(column, F.lit("mix")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and
    share ``TOTAL_PERCENT`` of all words. No target exceeds ``MOST_COPIES``
    times its source; what is above is shared out again by weight. So targets
    are the lesser of that cap and weight times one common level. The level
    follows from the sources in the order of their caps per weight: it is the
    first that doesn't reach the next source's cap. The windows see one row
    per source, however large the sources are.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "cap", MOST_COPIES * F.col("source_size").cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * TOTAL_PERCENT / 100
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (total - capped) / open_weight)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _limits(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, source_size, target, copies, below)``: how often each
    document is taken, and the hash below which it is taken once more."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies.cast("int")).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("prefix"))
    state = stage_table(state, "budgets")
    for bits in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        rest = HASH_BITS - bits
        bucket = F.shiftright("hash", rest)
        inside = sized.join(state.select(F.col("source").alias("s"), "prefix"),
                            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright(bucket, STEP_BITS) == F.col("prefix")))
        sums = inside.groupBy("s", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
        # At most 2**STEP_BITS buckets of a source meet in its window.
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        reached = sums.withColumn("upto", upto).join(
            state.select("source", "left"), F.col("s").eqNullSafe(F.col("source"))).where("upto > left")
        edge = reached.groupBy("s").agg(F.min_by(F.struct("bucket", F.col("upto") - F.col("words"), "n", "words"), "bucket")
                                        .alias("edge"))
        edge = edge.select("s", F.col("edge.bucket").alias("bucket"), F.col("edge.col2").alias("spent"),
                           F.col("edge.n").alias("n"), F.col("edge.words").alias("words"))
        # Without an edge the budget covers all that is left: the limit lies behind the last bucket.
        state = state.drop("n", "words").join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("left") - F.coalesce("spent", F.lit(0))).alias("left"),
            F.coalesce("bucket", F.shiftleft(F.col("prefix") + 1, STEP_BITS)).alias("prefix"), "n", "words")
        state = stage_table(state, f"budgets-{bits}")
        if not state.where("n > 1").limit(1).count():
            break
    # The document on the limit is taken if that comes nearer to the budget.
    last = F.when(2 * F.col("left") >= F.col("words"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "copies",
                        F.shiftleft(F.col("prefix") + last, rest).alias("below"))


def _mixed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> tuple[DataFrame, DataFrame]:
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), id_hash(F.col(id_col)).alias("hash"))
    sized = stage_table(rows, "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return sized, _limits(sized, targets)


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id_col, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts the text's words (null: 0), ``target`` the words its source
    should give, ``taken`` the words the mix takes from this row, repeats
    counted. Rows with the same id are taken alike. Documents without words
    add nothing. Null is a source of its own. Other columns are ignored. An
    empty table gives an empty result.
    """
    sized, limits = _mixed(docs, id_col, text_col, source_col)
    taken = F.col("size") * (F.col("copies") + (F.col("hash") < F.col("below")).cast("int"))
    return sized.join(limits.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed rows of ``docs``, each as often as :func:`mix_plan` takes it,
    with its columns as they are. Texts are not shuffled."""
    limits = _mixed(docs, id_col, text_col, source_col)[1].select(
        F.col("source").alias("__source"), F.col("copies").alias("__copies"), F.col("below").alias("__below"))
    times = F.col("__copies") + (id_hash(docs[id_col]) < F.col("__below")).cast("int")
    return (docs.join(limits, docs[source_col].eqNullSafe(F.col("__source")))
            .withColumn("__again", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(*[docs[c] for c in docs.columns]))
