"""Rankings and shares over the clean KPI rows: who sells, who is bought from.

All rankings group first (partial aggregation on the map side), then take a
bounded top-k; grand totals are attached as scalar subqueries, which Spark
computes once and ships to the tasks as a single value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.functions.amounts import abbreviate_amount, round_half_even
from vendorscope.operators.topk import top_k


def brand_performance(clean: DataFrame) -> DataFrame:
    """Per Description (exact text): summed sales and the plain mean of ProfitMargin."""
    return clean.groupBy("Description").agg(
        F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
        F.avg("ProfitMargin").alias("ProfitMargin"))


def vendor_performance(clean: DataFrame) -> DataFrame:
    """Per VendorName (exact text): summed purchases, gross profit and sales."""
    return clean.groupBy("VendorName").agg(
        F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        F.sum("GrossProfit").alias("GrossProfit"),
        F.sum("TotalSalesDollars").alias("TotalSalesDollars"))


def _top_by_sales(clean: DataFrame, key: str, k: int) -> DataFrame:
    totals = clean.groupBy(key).agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"))
    return top_k(totals, "TotalSalesDollars", [key], k).withColumn(
        "sales_label", abbreviate_amount("TotalSalesDollars"))


def top_vendors_by_sales(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendor names with the largest summed sales, with a short amount label."""
    return _top_by_sales(clean, "VendorName", k)


def top_brands_by_sales(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product descriptions with the largest summed sales, with a short amount label."""
    return _top_by_sales(clean, "Description", k)


def top_categories(clean: DataFrame, cols: tuple[str, ...] = ("VendorName", "Description"),
                   k: int = 10) -> DataFrame:
    """Most frequent values of each text column: (col_name, value, n), ``k`` per column."""
    parts = []
    for c in cols:
        counts = clean.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(top_k(counts, "n", ["value"], k)
                     .select(F.lit(c).alias("col_name"), "value", "n"))
    return reduce(DataFrame.unionByName, parts)


def purchase_contribution(performance: DataFrame) -> DataFrame:
    """Each vendor's fraction of all purchase dollars (0..1, unrounded).

    The grand total is a scalar subquery over the same rows; the fraction is
    NULL when the total is 0.
    """
    total = performance.select(F.sum("TotalPurchaseDollars").cast("double")).scalar()
    share = F.try_divide(F.col("TotalPurchaseDollars").cast("double"), F.nullif(total, F.lit(0.0)))
    return performance.withColumn("PurchaseContribution", share)


def top_vendors_by_purchases(contribution: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest purchase share, rounded and labelled for a report.

    Ranked on the unrounded share (ties by name); the ``_num`` columns hold
    the totals rounded to cents as doubles, the text columns their short
    labels, and PurchaseContribution the share rounded to two decimals.
    """
    top = top_k(contribution, "PurchaseContribution", ["VendorName"], k)
    nums = {f"{c}_num": round_half_even(c, 2)
            for c in ("TotalPurchaseDollars", "GrossProfit", "TotalSalesDollars")}
    rounded = top.withColumns(nums).withColumn(
        "PurchaseContribution", round_half_even("PurchaseContribution", 2))
    return rounded.select(
        "VendorName",
        abbreviate_amount("TotalPurchaseDollars_num").alias("TotalPurchaseDollars"),
        abbreviate_amount("GrossProfit_num").alias("GrossProfit"),
        abbreviate_amount("TotalSalesDollars_num").alias("TotalSalesDollars"),
        "PurchaseContribution", "TotalPurchaseDollars_num", "GrossProfit_num",
        "TotalSalesDollars_num")


def top_vendor_shares(top_vendors: DataFrame) -> DataFrame:
    """For the report's top vendors: percent of their joint sales, purchases and profit.

    The input holds at most ``k`` rows (a top-k result), so the window over
    all of them is bounded by ``k``; shares are rounded to one decimal, halves
    to even, and NULL when a column sums to 0.
    """
    everyone = Window.partitionBy()

    def pct(c: str):
        total = F.sum(c).over(everyone)
        return round_half_even(F.try_divide(F.col(c) * 100.0, F.nullif(total, F.lit(0.0))), 1)

    return top_vendors.select(
        "VendorName",
        pct("TotalSalesDollars_num").alias("sales_share_pct"),
        pct("TotalPurchaseDollars_num").alias("purchase_share_pct"),
        pct("GrossProfit_num").alias("profit_share_pct"))


def vendor_pareto_classes(spend: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """ABC classes by cumulative share of purchase dollars.

    ``spend`` has one row per VendorNumber with its ``spend``.  Vendors are
    ranked by spend descending (ties by number).  The running total needs a
    global order, which Spark can only give one task at a time, so the work is
    split: rows are range-partitioned by rank order into slices, each slice
    computes its own running sum and row number, and a bounded table of slice
    totals (one row per slice) turns those into global offsets.
    """
    ranked = _global_running_sum(spend, "spend",
                                 [F.col("spend").desc_nulls_last(), F.col("VendorNumber").asc()],
                                 with_total=True)
    total = F.col("total").cast("double")
    cum_share = F.try_divide(F.col("running").cast("double"), F.nullif(total, F.lit(0.0)))
    before = F.try_divide((F.col("running") - F.coalesce(F.col("spend"), F.lit(0))).cast("double"),
                          F.nullif(total, F.lit(0.0)))
    klass = (F.when(F.col("rank") == 1, "A")
             .when(before < a_share, "A")
             .when(before < b_share, "B")
             .otherwise("C"))
    return ranked.select("VendorNumber", "spend", F.col("rank").cast("int"),
                         cum_share.alias("cum_share"), klass.alias("class"))


def _global_running_sum(df: DataFrame, value: str, order: list, slices: int | None = None,
                        with_total: bool = False) -> DataFrame:
    """Add ``rank`` (1-based row number) and ``running`` (inclusive running sum) in ``order``.

    Range partitioning splits the ordered rows into contiguous slices; the
    per-slice counts and sums (one row per slice, a bounded table) give each
    slice its offset.  Each task only sorts its own slice.  With
    ``with_total`` the grand total, summed from the same slice table, is
    added as ``total``, so no separate pass over the input is needed.
    """
    n_slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n_slices, *order).withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    local = sliced.withColumns({
        "_rn": F.row_number().over(in_slice),
        "_run": F.sum(value).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)),
    })
    per_slice = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sum(value).alias("_s"))
    upto = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_n").over(upto), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(upto), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(Window.partitionBy()).alias("_s_all"))
    out = (local.join(F.broadcast(offsets), "_slice")
           .withColumns({"rank": F.col("_rn") + F.col("_n_before"),
                         "running": F.coalesce("_run", F.lit(0)) + F.col("_s_before")}))
    if with_total:
        out = out.withColumnRenamed("_s_all", "total")
    return out.drop("_slice", "_rn", "_run", "_n_before", "_s_before", "_s_all")


# Reference SQL (DuckDB dialect), each over the stored table ``clean``.
# Amount labels: two decimals of the amount in millions or thousands, halves
# to even, else the plain amount with one trailing zero dropped.
AMOUNT_LABEL_SQL = """CASE
  WHEN {x} >= 1000000 THEN printf('%.2f', round_even(CAST({x} AS DECIMAL(38,2)) / 1000000, 2)) || 'M'
  WHEN {x} >= 1000 THEN printf('%.2f', round_even(CAST({x} AS DECIMAL(38,2)) / 1000, 2)) || 'K'
  ELSE regexp_replace(printf('%.2f', CAST({x} AS DECIMAL(38,2))), '(\\.[0-9])0$', '\\1') END"""


def _label(x: str) -> str:
    return AMOUNT_LABEL_SQL.format(x=x)


TOP_VENDORS_BY_SALES_SQL = (f"""
SELECT VendorName, TotalSalesDollars, {_label('TotalSalesDollars')} AS sales_label FROM (
  SELECT VendorName, SUM(TotalSalesDollars) AS TotalSalesDollars FROM clean GROUP BY VendorName)
ORDER BY TotalSalesDollars DESC, VendorName LIMIT 10""")

TOP_BRANDS_BY_SALES_SQL = (f"""
SELECT Description, TotalSalesDollars, {_label('TotalSalesDollars')} AS sales_label FROM (
  SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars FROM clean GROUP BY Description)
ORDER BY TotalSalesDollars DESC, Description LIMIT 10""")

TOP_CATEGORIES_SQL = ("""
SELECT * FROM (SELECT 'VendorName' AS col_name, VendorName AS value, COUNT(*) AS n FROM clean
               GROUP BY VendorName ORDER BY n DESC, value LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'Description' AS col_name, Description AS value, COUNT(*) AS n FROM clean
               GROUP BY Description ORDER BY n DESC, value LIMIT 10)""")

BRAND_PERFORMANCE_SQL = ("""
SELECT Description, SUM(TotalSalesDollars) AS TotalSalesDollars, AVG(ProfitMargin) AS ProfitMargin
FROM clean GROUP BY Description""")

VENDOR_PERFORMANCE_SQL = ("""
SELECT VendorName, SUM(TotalPurchaseDollars) AS TotalPurchaseDollars,
       SUM(GrossProfit) AS GrossProfit, SUM(TotalSalesDollars) AS TotalSalesDollars
FROM clean GROUP BY VendorName""")

_CONTRIBUTION_SELECT = """
SELECT VendorName, TotalPurchaseDollars, GrossProfit, TotalSalesDollars,
       CAST(TotalPurchaseDollars AS DOUBLE)
         / NULLIF(SUM(CAST(TotalPurchaseDollars AS DOUBLE)) OVER (), 0) AS PurchaseContribution
FROM (SELECT VendorName, SUM(TotalPurchaseDollars) AS TotalPurchaseDollars,
             SUM(GrossProfit) AS GrossProfit, SUM(TotalSalesDollars) AS TotalSalesDollars
      FROM clean GROUP BY VendorName)"""

PURCHASE_CONTRIBUTION_SQL = (_CONTRIBUTION_SELECT)

_TOP_PURCHASERS_SELECT = f"""
SELECT VendorName,
       {_label('TotalPurchaseDollars_num')} AS TotalPurchaseDollars,
       {_label('GrossProfit_num')} AS GrossProfit,
       {_label('TotalSalesDollars_num')} AS TotalSalesDollars,
       PurchaseContribution, TotalPurchaseDollars_num, GrossProfit_num, TotalSalesDollars_num
FROM (SELECT VendorName,
             round_even(CAST(TotalPurchaseDollars AS DOUBLE) * 100, 0) / 100 AS TotalPurchaseDollars_num,
             round_even(CAST(GrossProfit AS DOUBLE) * 100, 0) / 100 AS GrossProfit_num,
             round_even(CAST(TotalSalesDollars AS DOUBLE) * 100, 0) / 100 AS TotalSalesDollars_num,
             round_even(share * 100, 0) / 100 AS PurchaseContribution
      FROM (SELECT *, PurchaseContribution AS share FROM ({_CONTRIBUTION_SELECT})
            ORDER BY share DESC, VendorName LIMIT 10))"""
TOP_VENDORS_BY_PURCHASES_SQL = (_TOP_PURCHASERS_SELECT)

TOP_VENDOR_SHARES_SQL = (f"""
SELECT VendorName,
       round_even(TotalSalesDollars_num * 100 / NULLIF(SUM(TotalSalesDollars_num) OVER (), 0), 1)
         AS sales_share_pct,
       round_even(TotalPurchaseDollars_num * 100 / NULLIF(SUM(TotalPurchaseDollars_num) OVER (), 0), 1)
         AS purchase_share_pct,
       round_even(GrossProfit_num * 100 / NULLIF(SUM(GrossProfit_num) OVER (), 0), 1)
         AS profit_share_pct
FROM ({_TOP_PURCHASERS_SELECT})""")

VENDOR_PARETO_CLASSES_SQL = """
WITH spend AS (
  SELECT VendorNumber, SUM(Dollars) AS spend FROM (SELECT DISTINCT * FROM purchases)
  WHERE PurchasePrice > 0 GROUP BY VendorNumber),
ranked AS (
  SELECT VendorNumber, spend,
         CAST(ROW_NUMBER() OVER (ORDER BY spend DESC NULLS LAST, VendorNumber) AS INTEGER) AS rank,
         SUM(spend) OVER (ORDER BY spend DESC NULLS LAST, VendorNumber
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         SUM(spend) OVER () AS total
  FROM spend)
SELECT VendorNumber, spend, rank,
       CAST(COALESCE(running, 0) AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cum_share,
       CASE WHEN rank = 1 THEN 'A'
            WHEN CAST(running - COALESCE(spend, 0) AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.8 THEN 'A'
            WHEN CAST(running - COALESCE(spend, 0) AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.95 THEN 'B'
            ELSE 'C' END AS class
FROM ranked
"""
