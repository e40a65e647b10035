"""What each single sale earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.operators.asof import latest_by_day
from vendorscope.operators.dedup import drop_repeated_lines


def sale_margins(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every sales line with the unit cost of its product's latest delivery up to that day, and the profit made.

    A delivery counts if its units and unit cost are positive, whichever vendor
    or store it concerns.  Without one, cost and profit are NULL.  Later
    deliveries never change the figures of a sale.
    """
    lines = drop_repeated_lines(sales.select(
        "SalesLineId", "Store", "Brand", "VendorNo", "SalesDate", "SalesQuantity", "SalesDollars"), "SalesLineId")
    deliveries = purchases.where("ReceivingDate IS NOT NULL AND Quantity > 0 AND PurchasePrice > 0").groupBy(
        "Brand", F.to_date("ReceivingDate").alias("day")).agg(
        F.max(F.struct("ReceivingDate", "PurchaseLineId", "PurchasePrice")).alias("latest"))
    rows = latest_by_day(lines.withColumn("day", F.to_date("SalesDate")), deliveries, ["Brand"], "day", "latest")
    cost = (F.col("latest.PurchasePrice") * F.col("SalesQuantity").cast("decimal(20,0)")).cast("decimal(25,2)")
    rows = rows.withColumn("cost", cost).withColumn("GrossProfit", (F.col("SalesDollars") - F.col("cost")).cast("decimal(26,2)"))
    margin = F.when(F.col("SalesDollars") == 0, F.lit(0.0)).otherwise(
        100 * F.try_divide(F.col("GrossProfit").cast("double"), F.col("SalesDollars").cast("double")))
    return rows.select(*lines.columns, F.col("latest.ReceivingDate").alias("delivered_at"),
                       F.col("latest.PurchasePrice").alias("unit_cost"), "cost", "GrossProfit",
                       F.when(F.col("GrossProfit").isNotNull(), margin).alias("ProfitMargin"))


# Reference SQL (DuckDB dialect).
SALE_MARGINS_SQL = """
WITH s AS (SELECT DISTINCT SalesLineId, Store, Brand, VendorNo, SalesDate, SalesQuantity, SalesDollars FROM retail_sales),
d AS (SELECT Brand, ReceivingDate, PurchasePrice, CAST(ReceivingDate AS DATE) AS day FROM purchases
      WHERE ReceivingDate IS NOT NULL AND Quantity > 0 AND PurchasePrice > 0
      QUALIFY row_number() OVER (PARTITION BY Brand, day ORDER BY ReceivingDate DESC, PurchaseLineId DESC) = 1),
j AS (SELECT s.*, d.ReceivingDate AS delivered_at, d.PurchasePrice AS unit_cost, d.PurchasePrice * s.SalesQuantity AS cost
      FROM s ASOF LEFT JOIN d ON s.Brand = d.Brand AND CAST(s.SalesDate AS DATE) >= d.day)
SELECT *, SalesDollars - cost AS GrossProfit,
       CASE WHEN SalesDollars - cost IS NULL THEN NULL WHEN SalesDollars = 0 THEN 0
            ELSE 100 * CAST(SalesDollars - cost AS DOUBLE) / CAST(SalesDollars AS DOUBLE) END AS ProfitMargin FROM j"""
