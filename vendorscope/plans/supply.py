"""Stock and supply: what stores hold, what to reorder, what sold goods cost, and how fully vendors deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines
from vendorscope.plans.operations import days_between


def _sum(col: Column | str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def store_stock_ledger(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Units received and sold per store, product and day, with the running balance.

    Opening stock counts as 0, so a negative balance marks a store that sells
    faster than its recorded supply.  Lines are summed per day before the
    running sum, which therefore holds at most one row per day and product.
    """
    zero = F.lit(0).cast("bigint")
    arrived = drop_repeated_lines(purchases.where("ReceivingDate IS NOT NULL").select(
        "PurchaseLineId", "Store", "Brand", "ReceivingDate", "Quantity"), "PurchaseLineId").select(
        "Store", "Brand", F.to_date("ReceivingDate").alias("day"), F.col("Quantity").alias("received"), zero.alias("sold"))
    left = drop_repeated_lines(sales.select(
        "SalesLineId", "Store", "Brand", "SalesDate", "SalesQuantity"), "SalesLineId").select(
        "Store", "Brand", F.to_date("SalesDate").alias("day"), zero.alias("received"), F.col("SalesQuantity").alias("sold"))
    days = arrived.unionByName(left).groupBy("Store", "Brand", "day").agg(
        _sum("received").alias("received"), _sum("sold").alias("sold"))
    upto = Window.partitionBy("Store", "Brand").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum(F.col("received") - F.col("sold")).over(upto))


def replenishment_plan(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product: expected demand during its longest delivery time, against stock and open orders.

    Demand a day is the product's net sales over the days that the whole sales
    table spans.  Products that need nothing stay, with a shortfall of 0.
    """
    span = sales.select((F.datediff(F.max("SalesDate"), F.min("SalesDate")) + 1).alias("days")).scalar()
    sold = drop_repeated_lines(sales.select("SalesLineId", "Brand", "SalesQuantity"), "SalesLineId").groupBy(
        "Brand").agg(_sum("SalesQuantity").alias("sold"))
    came = F.col("ReceivingDate").isNotNull()
    bought = drop_repeated_lines(purchases.select(
        "PurchaseLineId", "Brand", "PODate", "ReceivingDate", "Quantity"), "PurchaseLineId").groupBy("Brand").agg(
        F.max(days_between("PODate", "ReceivingDate")).alias("lead_days"),
        _sum(F.when(came, F.col("Quantity"))).alias("received"), _sum(F.when(~came, F.col("Quantity"))).alias("on_order"))
    rows = bought.where("lead_days IS NOT NULL").join(sold, "Brand").select(
        "Brand", (F.greatest("sold", F.lit(0)) / span).alias("daily_demand"), "lead_days",
        (F.col("received") - F.col("sold")).alias("stock"), "on_order")
    rows = rows.withColumn("reorder_point", F.col("daily_demand") * F.col("lead_days"))
    return rows.withColumn("shortfall", F.greatest(
        F.col("reorder_point") - F.col("stock") - F.col("on_order"), F.lit(0.0)))


def fifo_inventory_valuation(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Per product: cost of the units sold and value of those left, the oldest deliveries used up first.

    Deliveries are summed per day first.  Days before the one on which the
    sold units run out count whole; only that day's lines are put in order one
    by one, so a product with very many deliveries never lands in one task.
    """
    lines = drop_repeated_lines(purchases.select(
        "PurchaseLineId", "Brand", "ReceivingDate", "Quantity", "PurchasePrice"), "PurchaseLineId")
    delivered = (F.col("ReceivingDate").isNotNull() & F.col("PurchasePrice").isNotNull()
                 & F.coalesce(F.col("Quantity") > 0, F.lit(False)))
    lines = lines.select("Brand", "ReceivingDate", "PurchaseLineId", "PurchasePrice",
                         F.when(delivered, F.to_date("ReceivingDate")).alias("day"),
                         F.when(delivered, F.col("Quantity")).otherwise(0).alias("units"))

    def cost(units: Column) -> Column:
        return units.cast("decimal(20,0)") * F.coalesce("PurchasePrice", F.lit(0).cast("decimal(10,2)"))

    sold = drop_repeated_lines(sales.select("SalesLineId", "Brand", "SalesQuantity", "SalesDollars"), "SalesLineId").groupBy(
        "Brand").agg(F.greatest(_sum("SalesQuantity"), F.lit(0)).alias("sold"), _sum("SalesDollars").alias("sales_dollars"))
    days = lines.groupBy("Brand", "day").agg(F.sum("units").alias("units"), F.sum(cost(F.col("units"))).alias("cost"))
    before = F.coalesce(F.sum("units").over(
        Window.partitionBy("Brand").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = (days.join(sold, "Brand", "full_outer")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("units", "cost", "sold", "sales_dollars")})
            .withColumn("open", F.col("sold") - before))  # units sold that earlier days don't cover
    ends = (F.col("open") > 0) & (F.col("open") < F.col("units"))
    earlier = F.coalesce(F.sum("units").over(Window.partitionBy("Brand").orderBy("ReceivingDate", "PurchaseLineId")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_day = (lines.where("units > 0").join(days.where(ends).select("Brand", "day", "open"), ["Brand", "day"])
                .withColumn("used", F.greatest(F.lit(0), F.least("units", F.col("open") - earlier)))
                .groupBy("Brand").agg(F.sum(cost(F.col("used"))).alias("last_cost")))
    totals = days.groupBy("Brand").agg(
        F.sum("units").alias("units_bought"), F.max("sold").alias("units_sold"), F.sum("cost").alias("all_cost"),
        _sum(F.when(F.col("open") >= F.col("units"), F.col("cost"))).alias("whole_days"),
        F.max("sales_dollars").cast("decimal(25,2)").alias("sales_dollars"))
    used = (F.col("whole_days") + F.coalesce("last_cost", F.lit(0))).cast("decimal(25,2)")
    left = F.col("units_bought") - F.col("units_sold")
    return totals.join(last_day, "Brand", "left").withColumn("cost_of_sales", used).select(
        "Brand", "units_bought", "units_sold", "cost_of_sales", F.greatest(left, F.lit(0)).alias("stock_units"),
        (F.col("all_cost") - F.col("cost_of_sales")).cast("decimal(25,2)").alias("stock_value"),
        F.greatest(-left, F.lit(0)).alias("uncovered_units"), "sales_dollars",
        F.when(left >= 0, F.col("sales_dollars") - F.col("cost_of_sales")).cast("decimal(26,2)").alias("gross_profit"))


def vendor_fill_rate(orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per vendor: units received over units ordered, in total and as the mean over its orders.

    An order is a vendor and order number; one with an unknown quantity, or
    with nothing ordered on balance, is only counted as unmeasured.
    """
    keys = ["VendorNumber", "PONumber"]
    ordered = drop_repeated_lines(orders.select("OrderLineId", *keys, "OrderedQuantity"), "OrderLineId").groupBy(*keys).agg(
        _sum("OrderedQuantity").alias("ordered"), F.bool_or(F.col("OrderedQuantity").isNull()).alias("unsure"))
    received = drop_repeated_lines(purchases.where("ReceivingDate IS NOT NULL").select(
        "PurchaseLineId", *keys, "Quantity"), "PurchaseLineId").groupBy(*keys).agg(
        _sum("Quantity").alias("received"), F.bool_or(F.col("Quantity").isNull()).alias("unsure_too"))
    measured = (F.col("ordered") > 0) & ~F.col("unsure") & ~F.coalesce("unsure_too", F.lit(False))
    rows = ordered.join(received, keys, "left").select(
        "VendorNumber", measured.alias("ok"), F.when(measured, F.col("ordered")).alias("ordered"),
        F.when(measured, F.coalesce("received", F.lit(0))).alias("received"))
    return rows.groupBy("VendorNumber").agg(
        F.count_if("ok").alias("n_orders"), F.count_if(~F.col("ok")).alias("n_unmeasured"),
        _sum("ordered").alias("units_ordered"), _sum("received").alias("units_received"),
        (F.sum("received") / F.sum("ordered")).alias("fill_rate"),
        F.avg(F.col("received") / F.col("ordered")).alias("mean_order_fill"))


# Reference SQL (DuckDB dialect) over views named like the raw tables.
STORE_STOCK_LEDGER_SQL = """
WITH moves AS (
  SELECT Store, Brand, CAST(ReceivingDate AS DATE) AS day, Quantity AS r, 0 AS s
  FROM (SELECT DISTINCT * FROM purchases) WHERE ReceivingDate IS NOT NULL
  UNION ALL
  SELECT Store, Brand, CAST(SalesDate AS DATE), 0, SalesQuantity FROM (SELECT DISTINCT * FROM retail_sales)),
days AS (SELECT Store, Brand, day, COALESCE(SUM(r), 0) AS received, COALESCE(SUM(s), 0) AS sold FROM moves GROUP BY ALL)
SELECT *, SUM(received - sold) OVER (PARTITION BY Store, Brand ORDER BY day) AS balance FROM days
"""

REPLENISHMENT_PLAN_SQL = """
WITH s AS (SELECT Brand, COALESCE(SUM(SalesQuantity), 0) AS sold FROM (SELECT DISTINCT * FROM retail_sales) GROUP BY Brand),
p AS (
  SELECT Brand, MAX(epoch_us(ReceivingDate) - epoch_us(PODate)) / 86400e6 AS lead_days,
         COALESCE(SUM(Quantity) FILTER (ReceivingDate IS NOT NULL), 0) AS got,
         COALESCE(SUM(Quantity) FILTER (ReceivingDate IS NULL), 0) AS on_order
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY Brand HAVING lead_days IS NOT NULL),
d AS (
  SELECT Brand, greatest(sold, 0) / (SELECT date_diff('day', MIN(SalesDate), MAX(SalesDate)) + 1 FROM retail_sales)
           AS daily_demand, lead_days, got - sold AS stock, on_order
  FROM p JOIN s USING (Brand))
SELECT *, daily_demand * lead_days AS reorder_point,
       greatest(0.0, daily_demand * lead_days - stock - on_order) AS shortfall FROM d
"""

VENDOR_FILL_RATE_SQL = """
WITH o AS (
  SELECT VendorNumber, PONumber, SUM(OrderedQuantity) AS ordered, COUNT(*) - COUNT(OrderedQuantity) AS gaps
  FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY ALL),
r AS (
  SELECT VendorNumber, PONumber, SUM(Quantity) AS received, COUNT(*) - COUNT(Quantity) AS more_gaps
  FROM (SELECT DISTINCT * FROM purchases) WHERE ReceivingDate IS NOT NULL GROUP BY ALL),
m AS (
  SELECT VendorNumber, ordered, COALESCE(received, 0) AS received,
         COALESCE(ordered > 0 AND gaps + COALESCE(more_gaps, 0) = 0, FALSE) AS ok
  FROM o LEFT JOIN r USING (VendorNumber, PONumber))
SELECT VendorNumber, COUNT(*) FILTER (ok) AS n_orders, COUNT(*) FILTER (NOT ok) AS n_unmeasured,
       COALESCE(SUM(ordered) FILTER (ok), 0) AS units_ordered, COALESCE(SUM(received) FILTER (ok), 0) AS units_received,
       SUM(received) FILTER (ok) / SUM(ordered) FILTER (ok) AS fill_rate,
       AVG(received / ordered) FILTER (ok) AS mean_order_fill
FROM m GROUP BY VendorNumber
"""
