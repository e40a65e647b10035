"""Exact and approximate quantiles that stay distributed.

``F.percentile`` is exact but merges every distinct value of a group into one
aggregation buffer, so a large group ends up in one task's memory.
``exact_quantiles`` gives the same numbers for a few groups of any size:

1. A sketch of each group gives two values close to every quantile, one on
   either side.  Only the sketches are shuffled, one per task and group.
2. These values cut the group into ranges, whose sizes are counted.  So the
   range that holds a wanted rank is known for certain, however good the
   sketch was.
3. Only values in such a range, less than a hundredth of all, are sorted, each
   distinct one once, and the value at the wanted rank is read off.

The quantile at probability p uses the linear rule: over the n sorted values
v[0..n-1], h = p(n - 1) and the result is v[floor h] + (h - floor h) *
(v[floor h + 1] - v[floor h]).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"


def _values(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The group columns and the values that are not NULL, as ``_v``."""
    rows = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where("_v IS NOT NULL")
    return (rows, list(group_cols)) if group_cols else (rows.withColumn(_ALL, F.lit(0)), [_ALL])


def _ranked(counted: DataFrame, within: list[str], by: str) -> DataFrame:
    """Adds the ranks ``_begin`` (from 0) to ``_end`` (exclusive) that the ``_c`` rows of each line take in order of ``by``."""
    so_far = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("_end", F.sum("_c").over(so_far)).withColumn("_begin", F.col("_end") - F.col("_c"))


def _wanted_ranks(sizes: DataFrame, g: list[str], probs: Sequence[float]) -> DataFrame:
    """Two lines per group and probability: the rank below the quantile and the one above, and how far it lies between."""
    h = F.col("p") * (F.col("_n") - 1)
    return (sizes.groupBy(*g).agg(F.sum("_c").alias("_n"))
            .select(*g, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
            .select(*g, "p", (h - F.floor(h)).alias("_part"), F.floor(h).alias("_low"), "_n")
            .select(*g, "p", "_part", F.posexplode(F.array("_low", F.least(F.col("_low") + 1, F.col("_n") - 1))).alias("_above", "_rank")))


def _holds_rank() -> Column:
    return (F.col("_begin") <= F.col("_rank")) & (F.col("_rank") < F.col("_end"))


def _read_off(hits: DataFrame, g: list[str], group_cols: Sequence[str]) -> DataFrame:
    """The quantiles, from the values at the wanted ranks."""
    low, high = (F.max(F.when(F.col("_above") == side, F.col("_v"))) for side in (0, 1))
    found = hits.groupBy(*g, "p", "_part").agg(low.alias("_low"), high.alias("_high"))
    return found.select(*group_cols, "p", F.when(F.col("_part") == 0, F.col("_low")).otherwise(
        F.col("_low") + F.col("_part") * (F.col("_high") - F.col("_low"))).alias("value"))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    accuracy: int = 1000) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` for each of a few groups, which may be of any size.

    Returns one row per (group, p) for every group holding at least one
    non-NULL value: the group columns, ``p`` and ``value`` (double).  ``df`` is
    read three times, so it should be stored.  ``accuracy`` changes only how
    much is sorted, never the result.
    """
    rows, g = _values(df, value_col, group_cols)
    near = sorted({min(1.0, max(0.0, p + side * 2 / accuracy)) for p in probs for side in (-1, 1)})
    sketched = rows.groupBy(*g).agg(F.percentile_approx("_v", near, accuracy).alias("_cuts"))
    cuts = F.broadcast(sketched.select(*g, *[F.col("_cuts")[i].alias(f"_cut{i}") for i in range(len(near))]))
    below = reduce(Column.__add__, [(F.col(f"_cut{i}") < F.col("_v")).cast("int") for i in range(len(near))])
    placed = rows.join(cuts, g).select(*g, "_v", below.alias("_range"))
    sizes = placed.groupBy(*g, "_range").agg(F.count(F.lit(1)).alias("_c"))
    wanted = (_ranked(sizes, g, "_range").join(F.broadcast(_wanted_ranks(sizes, g, probs)), g).where(_holds_rank())
              .select(*g, "_range", "p", "_part", "_above", (F.col("_rank") - F.col("_begin")).alias("_rank")))
    ranges = F.broadcast(wanted.select(*g, "_range").distinct())
    counted = placed.join(ranges, [*g, "_range"]).groupBy(*g, "_range", "_v").agg(F.count(F.lit(1)).alias("_c"))
    hits = _ranked(counted, [*g, "_range"], "_v").join(F.broadcast(wanted), [*g, "_range"]).where(_holds_rank())
    return _read_off(hits, g, group_cols)


def quantiles_of_few_values(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str]) -> DataFrame:
    """``exact_quantiles`` for any number of groups whose values are few different ones, such as whole days.

    One pass: the values are counted first, so a task gets one line for each
    different value of a group.
    """
    rows, g = _values(df, value_col, group_cols)
    counted = rows.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return _read_off(_ranked(counted, g, "_v").join(_wanted_ranks(counted, g, probs), g).where(_holds_rank()), g, group_cols)


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (``percentile_approx``).

    Each result is an actual value of the column whose rank is within
    n / ``accuracy`` of the target; the sketch has bounded size per group, so
    it suits inputs too large for the exact method.  One row per (group, p).
    """
    v = F.col(value_col).cast("double")
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    sketch = df.groupBy(*group_cols).agg(
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_q"))
    return sketch.select(*group_cols, F.inline(F.arrays_zip(prob_arr.alias("p"), F.col("_q").alias("value"))))


def widen(quantiles: DataFrame, named: dict[str, float], group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group with a column per named probability (``{"q1": 0.25, ...}``).

    A conditional aggregate over at most ``len(named)`` rows per group.
    """
    aggs: list[Column] = [
        F.max(F.when(F.abs(F.col("p") - F.lit(p)) < 1e-12, F.col("value"))).alias(name)
        for name, p in named.items()]
    if group_cols:
        return quantiles.groupBy(*group_cols).agg(*aggs)
    return quantiles.agg(*aggs)
