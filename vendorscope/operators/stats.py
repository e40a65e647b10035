"""Distributed statistics built from mergeable aggregates.

Everything here is one or two aggregation passes whose partial results
combine on the map side; nothing gathers a column into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.operators.quantiles import exact_quantiles, widen

#: What a task says of each pair of columns.
_PAIR_FIELDS = pa.schema([("x", pa.int32()), ("y", pa.int32()), *[(f, pa.float64()) for f in (
    "n", "first_x", "mean_x", "first_y", "mean_y", "sxx", "syy", "sxy")]])


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                name: str = "col_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into (keys..., col_name, value double) so one job profiles them all."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                      for c in cols])
    return df.select(*keys, F.inline(cells))


def t_distribution_two_sided_p(t: Column, dof: Column) -> Column:
    """P(|T| > |t|) for Student's t with ``dof`` degrees of freedom.

    Equals the regularized incomplete beta I_x(dof/2, 1/2) at x = dof /
    (dof + t^2), evaluated on the executors by the Commons Math library that
    ships with Spark, so the plan stays lazy and free of Python.
    """
    x = dof / (dof + t * t)
    beta = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"),
                           F.lit("regularizedBeta"), x.cast("double"),
                           (dof / 2.0).cast("double"), F.lit(0.5))
    return beta.cast("double")


def welch_t_test(df: DataFrame, value: str, cohort: str, first: str, second: str,
                 alpha: float = 0.05, suffixes: tuple[str, str] | None = None) -> DataFrame:
    """Two-sided Welch (unequal variance) t-test of ``value`` between two cohorts.

    One row: n, mean and sample variance per cohort, then t (first minus
    second), the Welch-Satterthwaite degrees of freedom, the p-value and
    ``reject`` (p < alpha).  t, dof, p and reject are NULL when a cohort has
    fewer than two values or both variances are 0.
    """
    s1, s2 = suffixes or (first, second)
    v = F.col(value).cast("double")

    def of(c: str) -> Column:
        return F.when(F.col(cohort) == F.lit(c), v)

    moments = df.agg(
        F.count(of(first)).alias(f"n_{s1}"), F.avg(of(first)).alias(f"mean_{s1}"),
        F.var_samp(of(first)).alias(f"var_{s1}"),
        F.count(of(second)).alias(f"n_{s2}"), F.avg(of(second)).alias(f"mean_{s2}"),
        F.var_samp(of(second)).alias(f"var_{s2}"))
    n1, n2 = F.col(f"n_{s1}"), F.col(f"n_{s2}")
    a = F.col(f"var_{s1}") / n1
    b = F.col(f"var_{s2}") / n2
    ok = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col(f"mean_{s1}") - F.col(f"mean_{s2}")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    with_t = moments.withColumns({"t": t, "dof": dof})
    p = F.when(F.col("t").isNotNull(),
               t_distribution_two_sided_p(F.col("t"), F.col("dof")))
    return with_t.withColumn("p", p).withColumn(
        "reject", F.when(F.col("p").isNotNull(), F.col("p") < alpha))


def box_stats(long_df: DataFrame, group_cols: Sequence[str], value: str = "value",
              whisker: float = 1.5, bounded_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Box-plot figures per group: (q1, median, q3, whisker_lo, whisker_hi, n_outliers, n).

    Fences lie ``whisker`` x IQR beyond the quartiles; whiskers are the most
    extreme values within the fences and outliers lie strictly outside.  The
    fences (one row per group) are joined back to the values to compute the
    whiskers in a second pass.  Returns (figures, fences).
    """
    g = list(group_cols)
    q = exact_quantiles(long_df, value, [0.25, 0.5, 0.75], g)
    quart = widen(q, {"q1": 0.25, "median": 0.5, "q3": 0.75}, g)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"_lo": F.col("q1") - whisker * iqr,
                                "_hi": F.col("q3") + whisker * iqr})
    fence_side = F.broadcast(fences) if bounded_groups else fences
    v = F.col(value)
    joined = long_df.where(v.isNotNull()).join(fence_side.select(*g, "_lo", "_hi"), g)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    figures = joined.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"))
    out = fences.join(figures, g).select(*g, "n", "q1", "median", "q3", "whisker_lo",
                                         "whisker_hi", "n_outliers")
    return out, fences.select(*g, "_lo", "_hi")


def histogram(long_df: DataFrame, group_cols: Sequence[str], bins: int = 30,
              value: str = "value") -> DataFrame:
    """Equal-width histogram per group over [min, max]: (group..., bin, lo, hi, n).

    NULLs are dropped first.  Bin b (1..bins) covers [lo, hi); the last bin
    also holds the maximum.  A constant group spans value - 0.5 .. value +
    0.5.  Empty bins are kept with n = 0; groups without values have no rows.
    The per-group range table is bounded by the number of groups, so it is
    broadcast to the binning pass; counting combines map-side.
    """
    g = list(group_cols)
    v = F.col(value)
    present = long_df.where(v.isNotNull())
    rng = present.groupBy(*g).agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    rng = rng.withColumns({
        "_first": F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")),
        "_last": F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")),
    }).withColumn("_step", (F.col("_last") - F.col("_first")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_last")).otherwise(F.col("_first") + i * F.col("_step"))

    raw = F.floor((v - F.col("_first")) / F.col("_step")).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    binned = present.join(F.broadcast(rng), g).withColumn("_i", raw)
    # Correct the float rounding of the division against the exact edges.
    binned = binned.withColumn("_i", F.when(v < edge(F.col("_i")), F.col("_i") - 1)
                               .when((v >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1),
                                     F.col("_i") + 1)
                               .otherwise(F.col("_i")))
    counts = binned.groupBy(*g, "_i").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*g, "_first", "_last", "_step",
                      F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    grid = grid.withColumns({"lo": edge(F.col("_i")), "hi": edge(F.col("_i") + 1)})
    return (grid.join(counts, [*g, "_i"], "left")
            .select(*g, (F.col("_i") + 1).alias("bin"), "lo", "hi",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def _kde_setup(long_df: DataFrame, g: list[str], value: str, points: int, bins_for_scale: int):
    v = F.col(value)
    present = long_df.where(v.isNotNull())
    moments = present.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(v).alias("_sd"),
        F.min(v).alias("_min"), F.max(v).alias("_max"))
    moments = (moments.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
               .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), -0.2))
               .withColumn("_dx", (F.col("_max") - F.col("_min")) / (points - 1))
               .withColumn("_scale", F.col("_n") * (F.col("_max") - F.col("_min")) / bins_for_scale))
    return present, moments


def _kde_sum(weighted: DataFrame, moments: DataFrame, g: list[str], points: int,
             at: str, weight: str) -> DataFrame:
    """Sum Gaussian kernels centred at ``at`` with weights over the evaluation grid.

    Each centre is paired with the grid indices by ``explode(sequence(...))``
    and the kernel is plain column arithmetic, so the whole step stays in
    generated code; the sum per grid point combines map-side.
    """
    on_grid = weighted.select(*g, at, weight, "_min", "_dx", "_h",
                              F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    z = (F.col("_min") + F.col("i") * F.col("_dx") - F.col(at)) / F.col("_h")
    sums = on_grid.groupBy(*g, "i").agg(F.sum(F.col(weight) * F.exp(-0.5 * z * z)).alias("_sum"))
    return _kde_figures(sums, moments, g, points)


def _kde_figures(sums: DataFrame, moments: DataFrame, g: list[str], points: int) -> DataFrame:
    """Grid places, densities and scaled densities from the kernels' sums."""
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    out = sums.join(F.broadcast(moments), g)
    density = F.col("_sum") * norm / (F.col("_n") * F.col("_h"))
    x = F.when(F.col("i") == points - 1, F.col("_max")).otherwise(F.col("_min") + F.col("i") * F.col("_dx"))
    return out.select(*g, F.col("i").cast("int").alias("i"), x.alias("x"),
                      density.alias("density"), (density * F.col("_scale")).alias("scaled"))


def kernel_sums(x: np.ndarray, weight: np.ndarray, low: float, step: float, width: float, points: int) -> np.ndarray:
    """Gaussian kernels of bandwidth ``width`` around ``x``, added up at ``points`` places from ``low`` on.

    A kernel is 0 in double precision beyond 39 bandwidths, so only the
    places around each value are visited.
    """
    out, x = np.zeros(points), x - low
    nearest = np.rint(x / step).astype(np.int64)
    reach = min(points, int(39 * width / step) + 1)
    for k in range(-reach, reach + 1):
        at = nearest + k
        inside = (at >= 0) & (at < points)
        z = (at[inside] * step - x[inside]) / width
        out += np.bincount(at[inside], weight[inside] * np.exp(-0.5 * z * z), points)
    return out


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200, bins_for_scale: int = 30) -> DataFrame:
    """Exact Gaussian kernel density of each of ``cols`` on an even grid: (col_name, i, x, density, scaled).

    Bandwidth h = sample standard deviation x n^(-1/5) (Scott's rule); the
    grid has ``points`` points from min to max; ``scaled`` = density x n x
    (max - min) / ``bins_for_scale`` overlays a histogram.  Columns with fewer
    than two values or zero deviation have no rows.

    ``df`` is read twice.  Every task adds its values' kernels up on the grid,
    and only the sums are shuffled: ``points`` lines per column and task.
    """
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    _, moments = _kde_setup(long_values(wide, cols), ["col_name"], "value", points, bins_for_scale)
    shapes = {r.col_name: r for r in moments.collect()}  # one row per column

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {c: np.zeros(points) for c in shapes}
        for batch in batches:
            for c, shape in shapes.items():
                x = batch.column(c).drop_null().to_numpy()
                x, n = np.unique(x, return_counts=True)
                sums[c] += kernel_sums(x, n, shape["_min"], shape["_dx"], shape["_h"], points)
        for c, own in sums.items():
            yield pa.RecordBatch.from_pydict({"col_name": [c] * points, "i": pa.array(range(points), pa.int32()), "part": own})

    sums = wide.mapInArrow(add, "col_name string, i int, part double").groupBy("col_name", "i").agg(F.sum("part").alias("_sum"))
    return _kde_figures(sums, moments, ["col_name"], points)


def binned_density_curve(long_df: DataFrame, group_cols: Sequence[str], points: int = 200,
                         bins_for_scale: int = 30, nodes_per_bandwidth: int = 10,
                         value: str = "value") -> DataFrame:
    """Approximate ``density_curve`` from linearly binned values.

    Each value splits its weight between the two nearest nodes of a fine grid
    with spacing h / ``nodes_per_bandwidth``; kernels are then summed over the
    nodes instead of the values.  The error is second order in the node
    spacing (well under 1% of the curve's peak at the default), and the work
    depends on the value range over the bandwidth rather than on the row
    count.  Grid points x, bandwidth and n are exact.
    """
    g = list(group_cols)
    present, moments = _kde_setup(long_df, g, value, points, bins_for_scale)
    spaced = present.join(F.broadcast(moments), g).withColumn(
        "_w", F.col("_h") / nodes_per_bandwidth)
    pos = (F.col(value) - F.col("_min")) / F.col("_w")
    spaced = spaced.withColumns({"_k": F.floor(pos).cast("bigint"), "_t": pos - F.floor(pos)})
    parts = spaced.select(*g, "_w", F.explode(F.array(
        F.struct(F.col("_k").alias("k"), (1 - F.col("_t")).alias("wt")),
        F.struct((F.col("_k") + 1).alias("k"), F.col("_t").alias("wt")))).alias("_p"))
    nodes = parts.groupBy(*g, F.col("_p.k").alias("_node")).agg(
        F.sum("_p.wt").alias("_wt"), F.first("_w").alias("_w"))
    nodes = nodes.join(F.broadcast(moments), g).withColumn(
        "_at", F.col("_min") + F.col("_node") * F.col("_w"))
    return _kde_sum(nodes, moments, g, points, "_at", "_wt")


def _columns_of(batch: pa.RecordBatch) -> np.ndarray:
    """The batch as a matrix with NaN for missing values."""
    return np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64, copy=False) for c in batch.columns])


def pair_moments(batches: Iterator[np.ndarray], pairs: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each pair of columns: rows with both values, both means, and the sums of squares and products about them.

    Values are taken relative to the first one of their column, so large
    values that differ little lose no digits; a mean is given as that value
    and what is to be added to it.
    """
    first, sums = None, 0
    for x in batches:
        known = ~np.isnan(x)
        at = np.where(known.any(axis=0), x[known.argmax(axis=0), np.arange(x.shape[1])], np.nan)
        first = at if first is None else np.where(np.isnan(first), at, first)
        x, known = np.where(known, x - np.nan_to_num(first), 0.0), known.astype(np.float64)
        sums = sums + np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
    if first is None:
        return []
    i, j = pairs
    n, by_x, by_y = sums[0][i, j], sums[1][i, j], sums[1][j, i]
    some = np.maximum(n, 1)
    first = np.nan_to_num(first)
    return [i, j, n, first[i], by_x / some, first[j], by_y / some, sums[2][i, j] - by_x * by_x / some,
            sums[2][j, i] - by_y * by_y / some, sums[3][i, j] - by_x * by_y / some]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` over the rows where neither is missing.

    Every task turns its rows into one matrix of co-moments, and only these
    matrices are shuffled and merged: one line per pair and task.  r is NULL
    when fewer than two complete rows exist or either column is constant over
    them.  NaN counts as missing.
    """
    cols = list(cols)
    pairs = np.triu_indices(len(cols))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pair_moments((_columns_of(b) for b in batches if len(b)), pairs)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(found, _PAIR_FIELDS, strict=True)], schema=_PAIR_FIELDS)

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(
        moments, "x int, y int, n double, first_x double, mean_x double, first_y double, mean_y double, sxx double, syy double, sxy double").where("n > 0")
    # Merging adds what the tasks' means differ by, again relative to one of them.
    pair = Window.partitionBy("x", "y")
    for first, m in (("first_x", "mean_x"), ("first_y", "mean_y")):
        apart = F.col(first) - F.min(first).over(pair) + F.col(m)
        parts = parts.withColumn(m, apart).withColumn(m, F.col(m) - F.sum(F.col("n") * F.col(m)).over(pair) / F.sum("n").over(pair))
    merged = parts.groupBy("x", "y").agg(F.sum("n").alias("n"), *[
        F.sum(F.col(s) + F.col("n") * F.col(a) * F.col(b)).alias(s) for s, a, b in (
            ("sxx", "mean_x", "mean_x"), ("syy", "mean_y", "mean_y"), ("sxy", "mean_x", "mean_y"))])
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(
        F.lit(1.0), F.col("sxy") / F.sqrt("sxx") / F.sqrt("syy"))))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), r)
    grid = df.sparkSession.createDataFrame([(int(i), int(j)) for i, j in zip(*pairs, strict=True)], "x int, y int")
    name = F.array(*[F.lit(c) for c in cols])
    both = F.array(F.struct(name[F.col("x")].alias("col_x"), name[F.col("y")].alias("col_y"), "r"),
                   F.struct(name[F.col("y")].alias("col_x"), name[F.col("x")].alias("col_y"), "r"))
    return (F.broadcast(grid).join(merged.select("x", "y", r.alias("r")), ["x", "y"], "left")
            .select(F.inline(F.slice(both, F.lit(1), F.when(F.col("x") == F.col("y"), 1).otherwise(2)))))
