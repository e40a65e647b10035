"""Drill-downs into one vendor across the raw tables.

A vendor filter is a plain predicate, so Spark pushes it into the Parquet
scan; tables written sorted by vendor (see ``sources.store``) let the scan
skip every row group that cannot hold the vendor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vendor_slice(df: DataFrame, vendor: int, key: str = "VendorNumber") -> DataFrame:
    """Every row of ``df`` whose ``key`` equals ``vendor``, columns unchanged.

    The key is ``VendorNo`` in retail_sales.  NULL keys never match.
    """
    return df.where(F.col(key) == F.lit(vendor))


def vendor_purchases_by_brand(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchased units and dollars per (Brand, PurchasePrice).

    Every line counts, repeats included; rows with NULL Brand or
    PurchasePrice are left out and zero prices form their own group.
    """
    rows = vendor_slice(purchases, vendor).where(
        F.col("Brand").isNotNull() & F.col("PurchasePrice").isNotNull())
    return rows.groupBy("Brand", "PurchasePrice").agg(
        F.sum("Quantity").alias("Quantity"), F.sum("Dollars").alias("Dollars"))


def vendor_po_count(invoices: DataFrame, vendor: int) -> DataFrame:
    """One row: the vendor, its distinct purchase orders and its invoice rows (0 and 0 if none)."""
    rows = vendor_slice(invoices, vendor)
    return rows.agg(F.count_distinct("PONumber").alias("n_orders"),
                    F.count(F.lit(1)).alias("n_invoices")).select(
        F.lit(vendor).cast("bigint").alias("VendorNumber"), "n_orders", "n_invoices")


def vendor_sales_by_brand(sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's sales dollars, summed unit prices and units per Brand, every line counted."""
    rows = vendor_slice(sales, vendor, "VendorNo").where(F.col("Brand").isNotNull())
    return rows.groupBy("Brand").agg(
        F.sum("SalesDollars").alias("SalesDollars"),
        F.sum("SalesPrice").alias("SalesPrice"),
        F.sum("SalesQuantity").alias("SalesQuantity"))


# Reference SQL (DuckDB dialect) for the drill-downs, at vendor {vendor}.
VENDOR_PURCHASE_SLICE_SQL = "SELECT * FROM purchases WHERE VendorNumber = {vendor}"
VENDOR_SALES_SLICE_SQL = "SELECT * FROM retail_sales WHERE VendorNo = {vendor}"
VENDOR_INVOICE_SLICE_SQL = "SELECT * FROM vendor_invoice WHERE VendorNumber = {vendor}"
VENDOR_PRICE_SLICE_SQL = "SELECT * FROM purchase_prices WHERE VendorNumber = {vendor}"
VENDOR_PURCHASES_BY_BRAND_SQL = """
SELECT Brand, PurchasePrice, CAST(SUM(Quantity) AS BIGINT) AS Quantity, SUM(Dollars) AS Dollars
FROM purchases WHERE VendorNumber = {vendor} AND Brand IS NOT NULL AND PurchasePrice IS NOT NULL
GROUP BY Brand, PurchasePrice"""
VENDOR_PO_COUNT_SQL = """
SELECT CAST({vendor} AS BIGINT) AS VendorNumber, COUNT(DISTINCT PONumber) AS n_orders,
       COUNT(*) AS n_invoices
FROM vendor_invoice WHERE VendorNumber = {vendor}"""
VENDOR_SALES_BY_BRAND_SQL = """
SELECT Brand, SUM(SalesDollars) AS SalesDollars, SUM(SalesPrice) AS SalesPrice,
       CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity
FROM retail_sales WHERE VendorNo = {vendor} AND Brand IS NOT NULL GROUP BY Brand"""
