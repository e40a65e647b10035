"""The summary, the KPIs and queries on them over small tables whose answers were worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from vendorscope.operators.quantiles import exact_quantiles

from vendorscope.plans import  ranking, refresh
from vendorscope.sources import store

# Invented vendors and goods.
PURCHASES = [  # line, vendor, name, brand, description, unit cost, units, dollars
    (1, 1, "Acme", 10, "Tea", "10", 6, "60"), (2, 1, "Acme", 10, "Tea", "10", 4, "40"),
    (2, 1, "Acme", 10, "Tea", "10", 4, "40"), (3, 1, "Acme", 10, "Tea", "0", 3, "0"),
    (4, 1, "Acme", 11, "Cocoa", "20", 5, "100"), (5, 2, "Bolt", 20, "Soda", "4", 10, "40"),
    (6, 2, "Bolt", 20, "Soda", "5", 2, "10"), (7, 2, "Bolt", 21, "Juice", "9", 10, "90"),
    (8, 2, "Bolt", 99, "Milk", "7", 1, "7"), (9, 3, "Crux", 30, None, "2", 5, "10")]
PRICES = [(1, 10, "15", "750"), (1, 11, "30", "1000"), (2, 20, "8", "375"), (2, 21, "12", "162.5"), (3, 30, "5", "50"),
          (4, 30, "5", "50 ")]
SALES = [(1, 1, 10, 5, "75", "15", "0.50"), (2, 1, 10, 3, "45", "15", "0.30"), (2, 1, 10, 3, "45", "15", "0.30"),
         (3, 2, 20, 10, "80", "8", "1.00"), (4, 2, 21, 5, "60", "12", "0.50"), (5, 3, 30, 12, "60", "5", "0.12"),
         (6, 9, 90, 1, "1", "1", "0.01")]
INVOICES = [(1, 100, "3"), (1, 100, "2"), (2, 200, "4")]


def money(rows, *at):
    return [tuple(D(v) if i in at and v is not None else v for i, v in enumerate(r)) for r in rows]


@pytest.fixture(scope="module")
def frames(spark):
    return [spark.createDataFrame(rows, schema) for rows, schema in (
        (money(PURCHASES, 5, 7), "PurchaseLineId long, VendorNumber long, VendorName string, Brand long, "
         "Description string, PurchasePrice decimal(10,2), Quantity long, Dollars decimal(15,2)"),
        (money(PRICES, 2), "VendorNumber long, Brand long, Price decimal(10,2), Volume string"),
        (money(SALES, 4, 5, 6), "SalesLineId long, VendorNo long, Brand long, SalesQuantity long, "
         "SalesDollars decimal(15,2), SalesPrice decimal(10,2), ExciseTax decimal(15,2)"),
        (money(INVOICES, 2), "VendorNumber long, PONumber long, Freight decimal(15,2)"))]


def test_share_of_vendors_without_known_spend(spark):
    spend = spark.createDataFrame([(1, D(60)), (2, D(40)), *[(i, None) for i in range(3, 30)]], "VendorNumber long, spend decimal(15,2)")
    got = {r.VendorNumber: r.cum_share for r in ranking.vendor_pareto_classes(spend).collect()}
    assert got == {1: 0.6} | {i: 1.0 for i in range(2, 30)}


def test_quantile_of_one_hot_value(spark):
    rows = spark.range(50_000).select((F.when(F.col("id") % 3 > 0, 1.0).otherwise(F.col("id") * 1.0)).alias("v"))
    assert {r.p: r.value for r in exact_quantiles(rows, "v", [0.25, 0.5, 1.0]).collect()} == {0.25: 1.0, 0.5: 1.0, 1.0: 49998.0}


def test_one_row_per_vendor_and_brand(spark, frames, scratch):
    rows = refresh.product_rows(*frames)
    too_large = rows.limit(1).withColumns({"Brand": F.lit(77).cast("long"), "TotalSalesDollars": F.lit("1e14").cast("decimal(25,2)")})
    got = refresh.publish_products(spark, scratch, rows.unionByName(too_large))
    assert got.schema == refresh.PRODUCT_SCHEMA
    assert {(r.VendorNumber, r.Brand): (r.TotalPurchaseQuantity, r.TotalSalesDollars, r.GrossProfit, r.ProfitMargin,
                                        r.StockTurnover, r.SalestoPurchaseRatio) for r in got.collect()} == {
        (1, 10): (10, 120, 20, D("16.67"), D("0.8"), D("1.2")), (1, 11): (5, 0, 0, 0, 0, 0),
        (2, 20): (12, 80, 30, D("37.5"), D("0.83"), D("1.6")), (2, 21): (10, 60, -30, -50, D("0.5"), D("0.67")),
        (3, 30): (5, 60, 50, D("83.33"), D("2.4"), 6)}
    assert [(r.Brand, r.faults) for r in store.read_current(spark, scratch, "misfits").collect()] == [(77, ["TotalSalesDollars"])]
    with pytest.raises(ValueError, match="occurs 2 times"):
        refresh.publish_products(spark, scratch, rows.unionByName(rows))
