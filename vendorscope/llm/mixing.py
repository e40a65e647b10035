"""Mixing sources to target weights by weighted random sampling without replacement.

Every source gets a budget of words.  Whole epochs of the source come first;
the rest of the budget goes to documents in the order of an exponential random
key divided by the document's quality weight, so better documents tend to come
first.  All of it is DataFrame work: the sum along the keys is taken over
slices of the key range first and row by row only inside the slice where the
budget runs out, so a source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.llm.common import store

#: Words are split at ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: The key range is cut into slices of these widths, one after the other.
SLICES = (2.0**-10, 2.0**-20)


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def symbol_free(text: Column, symbols: str = "#$%&*|!@{}<>=_~^") -> Column:
    """Quality weight from 0.1 to 1: falls with the share of symbols that prose rarely holds."""
    share = 1 - F.try_divide(F.length(F.translate(text, symbols, "")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * share), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_epochs: int = 2) -> DataFrame:
    """Adds ``target`` to a table of one row per ``source`` with its ``source_size``.

    The sources, ordered by name with null last, take ``weights`` in turn and
    split ``share`` of all sizes by them.  No target exceeds ``most_epochs``
    times its source's size; the excess goes to the others by weight.  That is
    one level of words per unit of weight for all sources below their limit,
    found by filling the sources up in the order in which they reach it.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", "turn")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turns = (sizes.withColumn("turn", F.row_number().over(by_name))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.col("turn") - 1) % len(weights) + 1).cast("int")))
             .withColumn("most", F.lit(float(most_epochs)) * F.col("source_size"))
             .withColumn("full_at", F.col("most") / F.col("weight"))
             .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything)))
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = turns.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("full_at"), F.col("level"))
    level_of_all = F.min_by(fits, F.when(fits.isNotNull(), F.struct("full_at", "turn"))).over(everything)
    return filled.withColumn("level", level_of_all).select(
        "source", "source_size",
        F.coalesce(F.least("most", F.col("weight") * F.col("level")), F.col("most")).alias("target"))


def _slice_where_it_ends(rows: DataFrame, budgets: DataFrame, width: float) -> DataFrame:
    """For each source the slice of keys in which its ``budget`` runs out, and what is left at its start."""
    sums = rows.groupBy("source", F.floor(F.col("key") / width).alias("slice")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    return (sums.withColumn("upto", F.sum("size").over(upto))
            .join(budgets, sums["source"].eqNullSafe(budgets["of"]))
            .where((F.col("upto") - F.col("size") < F.col("budget")) & (F.col("upto") >= F.col("budget")))
            .select("of", "slice", (F.col("budget") - F.col("upto") + F.col("size")).alias("budget")))


def sampled(docs: DataFrame, key: str, text: str, source: str, quality: Column | None = None) -> DataFrame:
    """The columns that ``mix`` decides by, as struct ``m`` beside the columns of ``docs``.

    The random key depends on the document alone, so reruns agree.
    """
    seed = F.xxhash64(F.lit("mix"), F.col(key), F.xxhash64(F.col(text)))
    uniform = (F.shiftrightunsigned(seed, 11) + 0.5) * F.lit(2.0**-53)
    weight = symbol_free(F.col(text)) if quality is None else quality
    return docs.withColumn("m", F.struct(
        F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        (-F.log(uniform) / weight).alias("key"), seed.alias("tie")))


def plan(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2) -> DataFrame:
    """Per source: its ``target``, the ``epochs`` it is taken whole, and the last key taken once more.

    ``rows`` has ``source``, ``size``, ``key`` and ``tie`` of every document.
    The document at which the budget runs out is taken if at least half of it
    fits.  One row per source, which the caller may join to its documents.
    """
    targets = store(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share,
                                   most_epochs), "targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs)
    rest = targets.select(F.col("source").alias("of"),
                          (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"))
    inside = rows
    for width in SLICES:
        ends = store(_slice_where_it_ends(inside, rest, width), "slices")
        rest = ends.select("of", "budget")
        inside = (inside.join(ends, inside["source"].eqNullSafe(ends["of"])
                              & (F.floor(inside["key"] / width) == ends["slice"]))
                  .select("source", "size", "key", "tie", ends["slice"]))
    order = Window.partitionBy("source").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    start = F.min(F.col("slice") * SLICES[-1])
    last = (inside.withColumn("upto", F.sum("size").over(order))
            .join(rest, inside["source"].eqNullSafe(rest["of"]))
            .withColumn("taken", F.col("upto") - F.col("size") / 2 <= F.col("budget"))
            .groupBy("of").agg(F.coalesce(F.max(F.when(F.col("taken"), F.struct("key", "tie"))),
                                          F.struct(start.alias("key"), F.lit(-(2**63)).alias("tie"))).alias("last")))
    return store(targets.join(last, targets["source"].eqNullSafe(last["of"]), "left")
                 .select(F.col("source").alias("of"), "source_size", "target", "epochs", "last"), "mixture")


def mix(docs: DataFrame, key: str, text: str, source: str, quality: Column | None = None,
        **shares) -> DataFrame:
    """Adds struct ``mix`` to ``docs``: ``size``, ``source_size``, ``target`` and ``copies`` of each document.

    A document's copies are 0, or up to ``most_epochs``; sources differ by at
    most half a document from their target.  Null is a source of its own; null
    and empty texts have size 0.  A column of ``docs`` that is itself called
    ``mix`` or ``m`` is replaced.
    """
    rows = sampled(docs, key, text, source, quality)
    mixture = plan(store(rows.select("m.*"), "sizes"), **shares)
    once_more = F.coalesce(F.struct("m.key", "m.tie") <= F.col("p.last"), F.lit(False)).cast("int")
    mixture = mixture.select(F.struct("*").alias("p"))
    return rows.join(mixture, F.col("m.source").eqNullSafe(F.col("p.of"))).withColumn("mix", F.struct(
        F.col("m.size").alias("size"), F.col("p.source_size").alias("source_size"),
        F.col("p.target").alias("target"), (F.col("p.epochs") + once_more).cast("int").alias("copies"))).drop("m", "p")
