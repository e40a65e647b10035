"""Stock questions: bulk pricing, slow movers, unsold capital, oversold and never-sold stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.functions.amounts import abbreviate_amount
from vendorscope.functions.kpi import unit_purchase_price, unsold_inventory_value
from vendorscope.operators.materialize import materialize
from vendorscope.operators.quantiles import exact_quantiles
from vendorscope.operators.stats import box_stats
from vendorscope.operators.topk import top_k
from vendorscope.plans.segments import SEVEN_KEYS

ORDER_SIZES = ("Small", "Medium", "Large")


def order_size_buckets(clean: DataFrame, labels: tuple[str, str, str] = ORDER_SIZES) -> DataFrame:
    """Label rows by tercile of TotalPurchaseQuantity, with their unit purchase price.

    Edges are the exact 1/3 and 2/3 quantiles over all rows.  A row is the
    first label when its quantity is at most the first edge, else the second
    when at most the second edge, else the third: equal quantities always
    share a label and coinciding edges give the lowest label.
    """
    clean = materialize(clean)
    q = exact_quantiles(clean, "TotalPurchaseQuantity", [1 / 3, 2 / 3])
    e1 = q.where(F.col("p") < 0.5).select("value").scalar()
    e2 = q.where(F.col("p") > 0.5).select("value").scalar()
    qty = F.col("TotalPurchaseQuantity")
    label = (F.when(qty <= e1, labels[0]).when(qty <= e2, labels[1])
             .when(qty.isNotNull(), labels[2]))
    return clean.select(*SEVEN_KEYS, "TotalPurchaseQuantity",
                        unit_purchase_price("TotalPurchaseDollars", qty).alias("UnitPurchasePrice"),
                        label.alias("OrderSize"))


def unit_price_by_order_size(buckets: DataFrame,
                             labels: tuple[str, ...] = ORDER_SIZES) -> DataFrame:
    """Plain mean unit purchase price per label; every label appears, NULL when empty.

    One conditional aggregate computes all labels, then ``stack`` turns its
    single row into one row per label.
    """
    price = F.col("UnitPurchasePrice")
    means = buckets.agg(*[F.avg(F.when(F.col("OrderSize") == lab, price)).alias(f"m{i}")
                          for i, lab in enumerate(labels)])
    args = ", ".join(f"'{lab}', m{i}" for i, lab in enumerate(labels))
    return means.selectExpr(f"stack({len(labels)}, {args}) AS (OrderSize, UnitPurchasePrice)")


def unit_price_box_by_order_size(buckets: DataFrame) -> DataFrame:
    """Box-plot figures of unit purchase price per order-size label present."""
    rows = materialize(buckets.where(F.col("UnitPurchasePrice").isNotNull()).select(
        "OrderSize", F.col("UnitPurchasePrice").alias("value")))
    figures, _ = box_stats(rows, ["OrderSize"])
    return figures.select("OrderSize", "n", "q1", "median", "q3", "whisker_lo",
                          "whisker_hi", "n_outliers")


def with_unsold_value(rows: DataFrame) -> DataFrame:
    return rows.withColumn("UnsoldInventoryValue", unsold_inventory_value(
        "TotalPurchaseQuantity", "TotalSalesQuantity", "PurchasePrice"))


def total_unsold_capital(clean: DataFrame) -> DataFrame:
    """One row: capital in unsold stock over all rows (0 if none) and its short label."""
    total = with_unsold_value(clean).agg(F.coalesce(
        F.sum("UnsoldInventoryValue"), F.lit(0)).cast("decimal(38,2)").alias("total_unsold_value"))
    return total.withColumn("total_label", abbreviate_amount("total_unsold_value"))


def unsold_capital_by_vendor(clean: DataFrame) -> DataFrame:
    """Capital in unsold stock per VendorName (exact text), neither ranked nor limited."""
    return with_unsold_value(clean).groupBy("VendorName").agg(
        F.sum("UnsoldInventoryValue").cast("decimal(38,2)").alias("UnsoldInventoryValue"))


def slow_moving_vendors(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendor names whose products with turnover under 1 turn over least on average."""
    slow = clean.where(F.col("StockTurnover") < 1).groupBy("VendorName").agg(
        F.avg("StockTurnover").alias("StockTurnover"))
    return top_k(slow, "StockTurnover", ["VendorName"], k, descending=False)


def oversold_products(kpis: DataFrame) -> DataFrame:
    """KPI rows that sold more units than were bought, with the excess."""
    sold, bought = F.col("TotalSalesQuantity"), F.col("TotalPurchaseQuantity")
    return kpis.where(sold > bought).select(*SEVEN_KEYS, "TotalPurchaseQuantity",
                                            "TotalSalesQuantity", (sold - bought).alias("excess"))


def never_sold_products(summary: DataFrame) -> DataFrame:
    """Summary rows with no sales match or zero units sold, and the capital they tie up."""
    sold = F.col("TotalSalesQuantity")
    rows = summary.where(sold.isNull() | (sold == 0))
    tied = (F.col("TotalPurchaseQuantity").cast("decimal(20,0)") * F.col("PurchasePrice"))
    return rows.select(*SEVEN_KEYS, "TotalPurchaseQuantity", "TotalPurchaseDollars",
                       tied.cast("decimal(31,2)").alias("tied_up"),
                       sold.isNotNull().alias("sold_match"))


# Reference SQL (DuckDB dialect), over the stored table ``clean``.
_UNSOLD = "CAST(TotalPurchaseQuantity - TotalSalesQuantity AS DECIMAL(20,0)) * PurchasePrice"

_BUCKETS_SELECT = """
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, Volume, ActualPrice,
       TotalPurchaseQuantity,
       CAST(TotalPurchaseDollars AS DOUBLE) / NULLIF(CAST(TotalPurchaseQuantity AS DOUBLE), 0)
         AS UnitPurchasePrice,
       CASE WHEN TotalPurchaseQuantity <= e.e1 THEN 'Small'
            WHEN TotalPurchaseQuantity <= e.e2 THEN 'Medium'
            WHEN TotalPurchaseQuantity IS NOT NULL THEN 'Large' END AS OrderSize
FROM clean,
     (SELECT quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 1.0 / 3) AS e1,
             quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 2.0 / 3) AS e2 FROM clean) e"""


ORDER_SIZE_BUCKETS_SQL = (_BUCKETS_SELECT)

UNIT_PRICE_BY_ORDER_SIZE_SQL = (f"""
SELECT l.OrderSize, AVG(b.UnitPurchasePrice) AS UnitPurchasePrice
FROM (VALUES ('Small'), ('Medium'), ('Large')) l(OrderSize)
LEFT JOIN ({_BUCKETS_SELECT}) b ON b.OrderSize = l.OrderSize
GROUP BY l.OrderSize""")

UNIT_PRICE_BOX_BY_ORDER_SIZE_SQL = (f"""
WITH b AS (SELECT OrderSize, UnitPurchasePrice AS v FROM ({_BUCKETS_SELECT}) WHERE UnitPurchasePrice IS NOT NULL),
q AS (SELECT OrderSize, COUNT(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM b GROUP BY OrderSize)
SELECT q.OrderSize, n, q1, median, q3,
       MIN(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_lo,
       MAX(CASE WHEN v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_hi,
       COUNT(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS n_outliers
FROM q JOIN b ON q.OrderSize = b.OrderSize
GROUP BY q.OrderSize, n, q1, median, q3""").replace("clean)\n, b AS", "clean), b AS")

def _total_unsold_sql() -> str:
    from vendorscope.plans.ranking import AMOUNT_LABEL_SQL
    label = AMOUNT_LABEL_SQL.format(x="total_unsold_value")
    return (f"""
SELECT total_unsold_value, {label} AS total_label
FROM (SELECT COALESCE(SUM({_UNSOLD}), 0) AS total_unsold_value FROM clean)""")


TOTAL_UNSOLD_CAPITAL_SQL = _total_unsold_sql()

UNSOLD_CAPITAL_BY_VENDOR_SQL = (f"""
SELECT VendorName, SUM({_UNSOLD}) AS UnsoldInventoryValue FROM clean GROUP BY VendorName""")

SLOW_MOVING_VENDORS_SQL = ("""
SELECT VendorName, AVG(StockTurnover) AS StockTurnover FROM clean WHERE StockTurnover < 1
GROUP BY VendorName ORDER BY StockTurnover, VendorName LIMIT 10""")

OVERSOLD_PRODUCTS_SQL = ("""
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, Volume, ActualPrice,
       TotalPurchaseQuantity, TotalSalesQuantity, TotalSalesQuantity - TotalPurchaseQuantity AS excess
FROM kpis WHERE TotalSalesQuantity > TotalPurchaseQuantity""")

NEVER_SOLD_PRODUCTS_SQL = ("""
SELECT VendorNumber, VendorName, Brand, Description, PurchasePrice, Volume, ActualPrice,
       TotalPurchaseQuantity, TotalPurchaseDollars,
       CAST(TotalPurchaseQuantity AS DECIMAL(20,0)) * PurchasePrice AS tied_up,
       TotalSalesQuantity IS NOT NULL AS sold_match
FROM summary WHERE TotalSalesQuantity IS NULL OR TotalSalesQuantity = 0""")
