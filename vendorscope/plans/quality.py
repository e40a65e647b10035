"""Data-quality reports: what the summary silently drops or multiplies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines
from vendorscope.plans.summary import priced_purchases


def summary_pairs(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """The distinct (VendorNumber, Brand) pairs that reach the summary.

    A pair reaches it exactly when some purchase line of the pair has a
    positive unit cost and its brand is on the price list, so the full
    summary need not be built to know its keys.
    """
    listed = prices.select("Brand")
    return (priced_purchases(purchases.select("VendorNumber", "Brand", "PurchasePrice"))
            .join(listed, "Brand", "left_semi")
            .select("VendorNumber", "Brand").distinct())


def unmatched_sales(sales: DataFrame, purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales per (VendorNo, Brand) with no summary row of the same vendor and brand."""
    lines = drop_repeated_lines(
        sales.select("SalesLineId", "VendorNo", "Brand", "SalesQuantity", "SalesDollars"),
        "SalesLineId").where(F.col("VendorNo").isNotNull() & F.col("Brand").isNotNull())
    groups = lines.groupBy("VendorNo", "Brand").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        F.sum("SalesDollars").alias("TotalSalesDollars"))
    pairs = summary_pairs(purchases, prices).withColumnRenamed("VendorNumber", "VendorNo")
    return groups.join(pairs, ["VendorNo", "Brand"], "left_anti")


def unpriced_purchases(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Purchase lines of brands missing from the price list, per (VendorNumber, Brand)."""
    lines = drop_repeated_lines(
        purchases.select("PurchaseLineId", "VendorNumber", "Brand", "Quantity", "Dollars"),
        "PurchaseLineId")
    unlisted = lines.join(prices.select("Brand"), "Brand", "left_anti")
    return unlisted.groupBy("VendorNumber", "Brand").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("Quantity").alias("Quantity"),
        F.sum("Dollars").alias("Dollars"))


def price_list_conflicts(prices: DataFrame) -> DataFrame:
    """Brands listed two or more times, with their vendors and price spread."""
    return (prices.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("VendorNumber").alias("n_vendors"),
        F.count_distinct("Price").alias("n_prices"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"))
        .where(F.col("n_rows") >= 2))


# Reference SQL (DuckDB dialect).
UNMATCHED_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM retail_sales),
pairs AS (
  SELECT DISTINCT p.VendorNumber, p.Brand FROM purchases p
  WHERE p.PurchasePrice > 0 AND p.Brand IN (SELECT Brand FROM purchase_prices))
SELECT VendorNo, Brand, COUNT(*) AS n_lines, CAST(SUM(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       SUM(SalesDollars) AS TotalSalesDollars
FROM s WHERE VendorNo IS NOT NULL AND Brand IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.VendorNumber = s.VendorNo AND pairs.Brand = s.Brand)
GROUP BY VendorNo, Brand"""

UNPRICED_PURCHASES_SQL = """
SELECT VendorNumber, Brand, COUNT(*) AS n_lines, CAST(SUM(Quantity) AS BIGINT) AS Quantity,
       SUM(Dollars) AS Dollars
FROM (SELECT DISTINCT * FROM purchases) p
WHERE NOT EXISTS (SELECT 1 FROM purchase_prices pp WHERE pp.Brand = p.Brand)
GROUP BY VendorNumber, Brand"""

PRICE_LIST_CONFLICTS_SQL = """
SELECT Brand, COUNT(*) AS n_rows, COUNT(DISTINCT VendorNumber) AS n_vendors,
       COUNT(DISTINCT Price) AS n_prices, MIN(Price) AS min_price, MAX(Price) AS max_price
FROM purchase_prices GROUP BY Brand HAVING COUNT(*) >= 2"""
