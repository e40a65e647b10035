"""What the shelves held: stock at every day's end from counts, deliveries and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines

ITEM = ["Store", "Brand"]


#: Lines that one task handles, about.
LINES_A_TASK = 500_000


def stock_days(counts: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Units ``counted``, ``received`` and ``sold`` per store, product and day, dealt out by store and product.

    Of several counts on a day the latest line stands, ``counted`` is null on
    days without one, and unknown quantities moved count 0.  The rows are dealt
    out to more tasks the more lines there are, so that the sorts behind need
    the same memory at any size.
    """
    none = F.lit(None).cast("bigint")
    counted = counts.where("CountedQuantity IS NOT NULL").select(
        "CountLineId", *ITEM, F.to_date("CountDate").alias("day"), F.col("CountedQuantity").alias("counted"), F.lit(0).alias("received"), F.lit(0).alias("sold"))
    arrived = purchases.where("ReceivingDate IS NOT NULL").select(
        "PurchaseLineId", *ITEM, F.to_date("ReceivingDate").alias("day"), none.alias("counted"), F.coalesce("Quantity", F.lit(0)).alias("received"), F.lit(0).alias("sold"))
    left = sales.select(
        "SalesLineId", *ITEM, F.to_date("SalesDate").alias("day"), none.alias("counted"), F.lit(0).alias("received"), F.coalesce("SalesQuantity", F.lit(0)).alias("sold"))
    tasks = sum(t.count() for t in (counts, purchases, sales)) // LINES_A_TASK + 1
    lines = counted.union(arrived).union(left).withColumnRenamed("CountLineId", "line").repartition(tasks, *ITEM, "day")
    # A line of one table never equals one of another, unless it moved nothing.
    return drop_repeated_lines(lines, "line").groupBy(*ITEM, "day").agg(
        F.max_by("counted", F.when(F.col("counted").isNotNull(), F.col("line"))).alias("counted"),
        F.sum("received").alias("received"), F.sum("sold").alias("sold")).repartition(tasks, *ITEM)


def stock_changes(counts: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """The ``stock`` at the end of each day on which a counted product was counted, delivered or sold.

    A count shows what was there before that day's trade, and what came before
    it no longer matters.
    """
    days = stock_days(counts, purchases, sales)
    so_far = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    since_count = Window.partitionBy(*ITEM, "n_counts").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    moved = F.col("received") - F.col("sold")
    return (days.withColumn("n_counts", F.count("counted").over(so_far)).where("n_counts > 0")
            .withColumn("stock", F.first("counted").over(since_count) + F.sum(moved).over(since_count)))


def stock_out_periods(counts: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """The longest runs of days on which a store had nothing left of a product.

    Stock stays as it is between two days with a count, delivery or sale, so
    only such days are looked at; the last one reaches to the latest sales day
    of the whole table, where a run is ``ongoing``.
    """
    last = sales.select(F.to_date(F.max("SalesDate"))).scalar()
    item = Window.partitionBy(*ITEM).orderBy("day")
    days = (stock_changes(counts, purchases, sales).where(F.col("day") <= last)
            .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(item), 1), last))
            .withColumn("refills", F.count_if(F.col("stock") > 0).over(item.rowsBetween(Window.unboundedPreceding, 0))))
    return days.where("stock <= 0").groupBy(*ITEM, "refills").agg(F.min("day").alias("first_day"), F.max("until").alias("last_day")).select(
        *ITEM, "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("n_days"),
        (F.col("last_day") == last).alias("ongoing"))


def stock_count_reconciliation(counts: DataFrame, purchases: DataFrame, sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Each count against the one before plus deliveries minus sales, with the difference at the lowest listed unit cost."""
    days = stock_days(counts, purchases, sales)
    before = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    spans = days.withColumn("span", F.count("counted").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.where("span > 0").groupBy(*ITEM, "span").agg(
        F.min("day").alias("previous_date"), F.min_by("counted", "day").alias("previous"),
        F.sum("received").alias("received"), F.sum("sold").alias("sold"))
    next_count = Window.partitionBy(*ITEM).orderBy("span")
    expected = F.col("previous") + F.col("received") - F.col("sold")
    rows = spans.withColumns({"count_date": F.lead("previous_date").over(next_count), "counted": F.lead("previous").over(next_count),
                              "expected": expected}).where("count_date IS NOT NULL")
    cost = prices.groupBy("Brand").agg(F.min("PurchasePrice").alias("unit_cost"))
    return (rows.withColumn("difference", F.col("counted") - F.col("expected")).join(cost, "Brand", "left")
            .select(*ITEM, "count_date", "previous_date", "received", "sold", "expected", "counted", "difference", "unit_cost",
                    (F.col("difference").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(31,2)").alias("value")))


# Reference SQL (DuckDB dialect).
_COUNTS_AND_MOVES = """
c AS (SELECT Store, Brand, CAST(CountDate AS DATE) AS day, arg_max(CountedQuantity, CountLineId) AS counted
      FROM stock_counts WHERE CountedQuantity IS NOT NULL GROUP BY ALL),
m AS (SELECT Store, Brand, CAST(ReceivingDate AS DATE) AS day, COALESCE(Quantity, 0) AS came, 0 AS went
      FROM (SELECT DISTINCT * FROM purchases) WHERE ReceivingDate IS NOT NULL
      UNION ALL SELECT Store, Brand, CAST(SalesDate AS DATE), 0, COALESCE(SalesQuantity, 0) FROM (SELECT DISTINCT * FROM retail_sales))"""

STOCK_OUT_PERIODS_SQL = f"""
WITH {_COUNTS_AND_MOVES},
sums AS (SELECT Store, Brand, day, SUM(came - went) AS moved FROM m GROUP BY ALL),
latest AS (SELECT CAST(MAX(SalesDate) AS DATE) AS day FROM retail_sales),
days AS (SELECT Store, Brand, CAST(unnest(generate_series(first, latest.day, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT Store, Brand, MIN(day) AS first FROM c GROUP BY ALL), latest),
filled AS (SELECT days.*, c.counted, COALESCE(sums.moved, 0) AS moved, COUNT(c.counted) OVER (
               PARTITION BY days.Store, days.Brand ORDER BY days.day) AS span
           FROM days LEFT JOIN c USING (Store, Brand, day) LEFT JOIN sums USING (Store, Brand, day)),
stock AS (SELECT *, MAX(counted) OVER (PARTITION BY Store, Brand, span)
                    + SUM(moved) OVER (PARTITION BY Store, Brand, span ORDER BY day) AS units FROM filled),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY Store, Brand ORDER BY day) AS INTEGER) AS run FROM stock WHERE units <= 0)
SELECT Store, Brand, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS n_days,
       MAX(day) = (SELECT day FROM latest) AS ongoing FROM runs GROUP BY Store, Brand, run"""

STOCK_COUNT_RECONCILIATION_SQL = f"""
WITH {_COUNTS_AND_MOVES},
pairs AS (SELECT *, lag(day) OVER w AS previous_date, lag(counted) OVER w AS previous FROM c WINDOW w AS (PARTITION BY Store, Brand ORDER BY day)),
sums AS (SELECT p.Store, p.Brand, p.day AS count_date, previous_date, COALESCE(SUM(came), 0) AS received, COALESCE(SUM(went), 0) AS sold,
                any_value(previous) AS previous, any_value(counted) AS counted
         FROM pairs p LEFT JOIN m ON m.Store = p.Store AND m.Brand = p.Brand AND m.day >= previous_date AND m.day < p.day
         WHERE previous_date IS NOT NULL GROUP BY ALL),
cost AS (SELECT Brand, MIN(PurchasePrice) AS unit_cost FROM purchase_prices GROUP BY Brand)
SELECT Store, Brand, count_date, previous_date, received, sold, previous + received - sold AS expected, counted,
       counted - (previous + received - sold) AS difference, unit_cost, (counted - (previous + received - sold)) * unit_cost AS value
FROM sums LEFT JOIN cost USING (Brand)"""
