"""Mixing sources to target weights.

Tokens are summed per source, each source gets a target from its weight, and
the ratio of target to size is its repetition rate. Every document is then
emitted floor(rate) times, plus once more with a probability equal to the
fraction, drawn from a hash of the document and a seed: no sampling state, no
sort, and the same mix on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored, unused
from tradelake.llm.words import count_words
from tradelake.operators.reports import global_row_number


def word_count(text: str = "text") -> Column:
    """Words between white space in a text; 0 for null."""
    return F.arrow_udf(count_words, "long")(F.col(text))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: source, source_size, target.

    sizes: source, size. Sources in code-point order, null last, take the
    weights in turn and share the total size by weight. A target stops at
    ``max_repeats`` times its source's size; the excess goes to the others by
    weight until none is above. Sources without any size get 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(totals, [F.asc_nulls_last("source")], "_rank")
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_rank") - 1) % len(weights) + 1)
    sources = stored(
        ranked.select("source", "source_size", turn.alias("_weight"), (F.col("source_size") * max_repeats).alias("_most")),
        "source-mix",
    )
    # Each pass fills the sources that their share exceeds and spreads the
    # rest over the others; a share never shrinks, so this ends.
    share = 0.0
    while True:
        full = F.col("_most") <= F.lit(share) * F.col("_weight")
        row = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if not row[2]:
            break
        now = ((row[0] or 0) - (row[1] or 0)) / row[2]
        if now <= share:
            break
        share = now
    target = F.least(F.col("_most").cast("double"), F.lit(share) * F.col("_weight"))
    return sources.select("source", "source_size", target.alias("target"))


def copies_taken(rate: Column, keys: list[Column], seed: int = 0) -> Column:
    """floor(rate), plus one with a probability of the rest, from a hash of
    ``keys``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target (its source's)
    and copies, the times the mix takes it.

    Null and empty texts have size 0 and are taken at their source's rate,
    without adding a word. Null is a source of its own. Repeated rows count
    each time and share one draw.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        copies_taken(rate, [F.col("doc_id"), F.col("size")], seed).alias("copies"),
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as
    :func:`mix_plan` takes it, all columns kept."""
    targets = source_targets(docs.select("source", word_count().alias("size")), weights, max_repeats)
    of_source, rate, size, copy = (unused(docs, name) for name in ("_source", "_rate", "_size", "_copy"))
    targets = targets.select(
        F.col("source").alias(of_source),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias(rate),
    )
    copies = copies_taken(F.col(rate), [F.col("doc_id"), F.col(size)], seed)
    return (
        docs.withColumn(size, word_count())
        .join(targets, F.col("source").eqNullSafe(F.col(of_source)), "left")
        .withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select(*docs.columns)
    )
