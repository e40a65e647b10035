"""Segmenting products by sales: promotion candidates, sales cohorts, margin test.

Thresholds are exact quantiles computed by a distributed job and attached to
the rows as scalar subqueries: Spark runs the threshold job once and ships a
single value to every task, with no join against the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.operators.materialize import materialize
from vendorscope.operators.quantiles import exact_quantiles
from vendorscope.operators.stats import welch_t_test

SEVEN_KEYS = ["VendorNumber", "VendorName", "Brand", "Description",
              "PurchasePrice", "Volume", "ActualPrice"]


def quantile_values(df: DataFrame, col: str, probs: list[float]) -> list:
    """Exact quantiles of ``col`` over ``df`` at ``probs``, as scalar-subquery Columns.

    All probabilities come from one quantile job; each Column picks its value
    out of the same small result.
    """
    q = exact_quantiles(df, col, probs)
    return [q.where(F.abs(F.col("p") - F.lit(float(p))) < 1e-12).select("value").scalar()
            for p in probs]


def promotion_candidates(brands: DataFrame, low_sales: float = 0.15,
                         high_margin: float = 0.85) -> DataFrame:
    """Descriptions with low sales but high margins, ascending by sales.

    ``brands`` has one row per Description (see ``brand_performance``).  The
    bounds are its own quantiles: sales at or below the ``low_sales``
    quantile and margin at or above the ``high_margin`` quantile.
    """
    brands = materialize(brands)
    (low,) = quantile_values(brands, "TotalSalesDollars", [low_sales])
    (high,) = quantile_values(brands, "ProfitMargin", [high_margin])
    picked = brands.where((F.col("TotalSalesDollars").cast("double") <= low)
                          & (F.col("ProfitMargin") >= high))
    return picked.select("Description", "TotalSalesDollars", "ProfitMargin").orderBy(
        "TotalSalesDollars", "Description")


def sales_cohorts(clean: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Top sellers (sales at or above the ``high`` quantile) and low sellers (at or below ``low``).

    Both bounds are inclusive, so a row belongs to both cohorts when the
    quantiles are equal; rows with NULL ProfitMargin are dropped.
    """
    sales = F.col("TotalSalesDollars").cast("double")
    clean = materialize(clean)
    top_cut, low_cut = quantile_values(clean, "TotalSalesDollars", [high, low])
    cols = [*SEVEN_KEYS, "TotalSalesDollars", "ProfitMargin"]
    rows = clean.where(F.col("ProfitMargin").isNotNull())
    parts = [rows.where(sales >= top_cut).select(F.lit("top").alias("cohort"), *cols),
             rows.where(sales <= low_cut).select(F.lit("low").alias("cohort"), *cols)]
    return reduce(DataFrame.unionByName, parts)


def margin_t_test(cohorts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of ProfitMargin, top cohort minus low cohort."""
    return welch_t_test(cohorts, "ProfitMargin", "cohort", "top", "low", alpha).select(
        "n_top", "mean_top", "var_top", "n_low", "mean_low", "var_low",
        "t", "dof", "p", "reject")


FEATURES = ("z_sales", "z_margin", "z_turnover")


def _distance(centre: Sequence[float]) -> Column:
    """Euclidean distance of a row's features to ``centre``."""
    return F.sqrt(reduce(Column.__add__, [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(FEATURES, centre, strict=True)]))


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    """Distance to the nearest centre and its number, the first of equally near ones."""
    return F.least(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("segment")) for i, c in enumerate([*centres, centres[0]])])


def _farthest(points: DataFrame, centres: list[tuple[float, ...]]) -> tuple[float, ...]:
    """The features of the row farthest from its nearest centre."""
    return tuple(points.select(F.max(F.struct(_nearest(centres)["distance"], *FEATURES)).alias("p")).select(
        *[f"p.{f}" for f in FEATURES]).first())


def vendor_segments(scorecard: DataFrame, segments: int = 4, settled: float = 1e-4) -> DataFrame:
    """Vendors that perform alike by sales, margin and turnover: k-means over standardised features.

    Vendors without sales or turnover are left out.  The start is fixed: the
    vendor farthest from the average, then each time the one farthest from
    all centres so far.  Rounds go on until no centre moves by more than
    ``settled``, so a vendor's own centre is the nearest to within twice that.
    A segment that loses all members starts anew at the farthest vendor.
    Segments are numbered by falling mean sales.  Every round is one
    aggregation of which only the centres reach the driver.
    """
    raw = (scorecard.where("TotalSalesDollars > 0 AND StockTurnover IS NOT NULL").select(
        "VendorNumber", F.log(F.col("TotalSalesDollars").cast("double")).alias("z_sales"),
        F.col("ProfitMargin").alias("z_margin"), F.col("StockTurnover").alias("z_turnover")))
    raw = materialize(raw)
    shape = raw.agg(*[g(f).alias(f"{n}_{f}") for f in FEATURES for n, g in (("mean", F.avg), ("sd", F.stddev_pop))])
    points = materialize(raw.join(F.broadcast(shape)).select("VendorNumber", *[  # one row of means and deviations
        F.when(F.col(f"sd_{f}") > 0, (F.col(f) - F.col(f"mean_{f}")) / F.col(f"sd_{f}")).otherwise(0.0).alias(f) for f in FEATURES]))
    segments = min(segments, points.select(*FEATURES).distinct().limit(segments).count())
    if not segments:
        return points.select("VendorNumber", F.lit(1).alias("segment"), *FEATURES, F.lit(0.0).alias("distance"))
    centres = [_farthest(points, [(0.0,) * len(FEATURES)])]
    while len(centres) < segments:
        centres.append(_farthest(points, centres))
    moved = settled + 1
    while moved > settled:
        means = {r.segment: tuple(r[f] for f in FEATURES) for r in points.groupBy(
            _nearest(centres)["segment"].alias("segment")).agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}
        after = [means[i] if i in means else _farthest(points, list(means.values())) for i in range(segments)]
        moved = max(math.dist(a, b) for a, b in zip(centres, after, strict=True))
        before, centres = centres, after
    # Members are those of the last round, whose means the centres are.
    order = sorted(range(segments), key=lambda i: (-centres[i][0], centres[i]))
    number = F.array(*[F.lit(order.index(i) + 1) for i in range(segments)])
    own = F.element_at(F.array(*[_distance(c) for c in centres]), F.col("at") + 1)
    return points.withColumn("at", _nearest(before)["segment"]).select(
        "VendorNumber", F.element_at(number, F.col("at") + 1).alias("segment"), *FEATURES, own.alias("distance"))


# Reference SQL (DuckDB dialect), over the stored table ``clean``.
PROMOTION_CANDIDATES_SQL = ("""
WITH brands AS (SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars,
                    AVG(ProfitMargin) AS ProfitMargin FROM clean GROUP BY Description),
cuts AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.15) AS low,
                quantile_cont(ProfitMargin, 0.85) AS high FROM brands)
SELECT Description, TotalSalesDollars, ProfitMargin FROM brands, cuts
WHERE CAST(TotalSalesDollars AS DOUBLE) <= low AND ProfitMargin >= high
ORDER BY TotalSalesDollars, Description""")

_COHORTS_SELECT = """
SELECT * FROM (
  SELECT 'top' AS cohort, VendorNumber, VendorName, Brand, Description, PurchasePrice, Volume,
         ActualPrice, TotalSalesDollars, ProfitMargin
  FROM clean WHERE CAST(TotalSalesDollars AS DOUBLE) >=
        (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.75) FROM clean)
  UNION ALL
  SELECT 'low' AS cohort, VendorNumber, VendorName, Brand, Description, PurchasePrice, Volume,
         ActualPrice, TotalSalesDollars, ProfitMargin
  FROM clean WHERE CAST(TotalSalesDollars AS DOUBLE) <=
        (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) FROM clean))
WHERE ProfitMargin IS NOT NULL"""

SALES_COHORTS_SQL = (_COHORTS_SELECT)
