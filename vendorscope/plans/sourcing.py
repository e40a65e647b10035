"""Buying terms: who the vendors are, what they charge against the price list and each other, and what they are owed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines


def clean_text(text: Column | str) -> Column:
    """Upper case, no blanks around and single blanks inside; null where nothing is left."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(text, r"\s+", " "))), F.lit(""))


def vendor_master(*names: DataFrame) -> DataFrame:
    """One record per vendor number from tables of (VendorNumber, VendorName) rows.

    ``name`` is the clean name that most rows carry, ``n_sharing`` how many
    other numbers go by it: they may be one company.  Rows are counted per
    spelling first, so a vendor with very many rows costs one per spelling.
    """
    rows = names[0]
    for more in names[1:]:
        rows = rows.union(more)
    rows = rows.toDF("VendorNumber", "raw").groupBy("VendorNumber", "raw").agg(F.count(F.lit(1)).alias("n"))
    by_name = rows.groupBy("VendorNumber", clean_text("raw").alias("name")).agg(
        F.sum("n").alias("n"), F.count("raw").alias("spellings"))
    named = F.col("name").isNotNull()
    vendors = by_name.groupBy("VendorNumber").agg(
        F.min(F.when(named, F.struct(-F.col("n"), F.col("name")))).alias("usual"), F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(named, F.col("spellings"))), F.lit(0)).alias("n_spellings"), F.count("name").alias("n_names"))
    vendors = vendors.withColumn("name", F.col("usual.name"))
    shared = vendors.where(named).groupBy("name").agg((F.count(F.lit(1)) - 1).alias("n_sharing"))
    return vendors.join(shared, "name", "left").select(
        "VendorNumber", "name", "n_rows", "n_spellings", "n_names", F.coalesce("n_sharing", F.lit(0)).alias("n_sharing"))


def purchase_price_variance(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Paid against standard cost per vendor and month; positive where buyers overpaid.

    The standard cost is the lowest one listed for the brand.  Lines are summed
    per brand before the price list is joined.
    """
    lines = drop_repeated_lines(purchases.where("PurchasePrice > 0 AND Quantity IS NOT NULL").select(
        "PurchaseLineId", "VendorNumber", "PODate", "Brand", "PurchasePrice", "Quantity"), "PurchaseLineId")
    units = F.col("Quantity").cast("decimal(20,0)")
    per_brand = lines.groupBy("VendorNumber", F.to_date(F.trunc("PODate", "month")).alias("month"), "Brand").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("units"), F.sum(units * F.col("PurchasePrice")).alias("paid"))
    standard = prices.groupBy("Brand").agg(F.min("PurchasePrice").alias("cost"))
    listed = F.col("cost").isNotNull()

    def total(amount: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(listed, amount)), F.lit(0)).cast(kind)

    rows = per_brand.join(standard, "Brand", "left").groupBy("VendorNumber", "month").agg(
        F.coalesce(F.sum(F.when(~listed, F.col("n"))), F.lit(0)).alias("n_unlisted"),
        total(F.col("units"), "bigint").alias("units"), total(F.col("paid"), "decimal(25,2)").alias("paid"),
        total(F.col("units").cast("decimal(20,0)") * F.col("cost"), "decimal(25,2)").alias("standard"))
    rows = rows.withColumn("variance", (F.col("paid") - F.col("standard")).cast("decimal(26,2)"))
    return rows.withColumn("variance_pct", F.try_divide(
        F.col("variance").cast("double") * 100, F.nullif(F.col("standard").cast("double"), F.lit(0.0))))


def sourcing_alternatives(purchases: DataFrame, prices: DataFrame) -> DataFrame:
    """Bought products that another vendor lists cheaper, and what buying there would have saved.

    Products are the same where description and size agree but for case and
    blanks.  Only the two cheapest vendors of a product are kept for the join:
    one of them is always another than the vendor bought from.
    """
    known = drop_repeated_lines(purchases.where(
        "PurchasePrice > 0 AND Quantity IS NOT NULL AND Dollars IS NOT NULL").select(
        "PurchaseLineId", "VendorNumber", "Brand", "Quantity", "Dollars"), "PurchaseLineId")
    bought = known.groupBy("VendorNumber", "Brand").agg(
        F.sum("Quantity").alias("units"), F.sum("Dollars").cast("decimal(25,2)").alias("dollars")).where("units > 0")
    listed = prices.select("VendorNumber", "Brand", "PurchasePrice", clean_text("Description").alias("what"),
                           clean_text("Size").alias("size")).where("what IS NOT NULL AND size IS NOT NULL")
    offers = listed.where("PurchasePrice > 0").groupBy("what", "size", "VendorNumber").agg(
        F.min(F.struct(F.col("PurchasePrice").alias("price"), F.col("VendorNumber").alias("vendor"),
                       F.col("Brand").alias("brand"))).alias("offer"))
    place = F.row_number().over(Window.partitionBy("what", "size").orderBy("offer"))
    offers = offers.withColumn("place", place).where("place <= 2").select("what", "size", "offer")
    found = (bought.join(listed.select("Brand", "what", "size").distinct(), "Brand").join(offers, ["what", "size"])
             .where("offer.vendor <> VendorNumber").groupBy("VendorNumber", "Brand", "units", "dollars")
             .agg(F.min("offer").alias("offer")))
    saving = F.col("dollars") - F.col("units").cast("decimal(20,0)") * F.col("offer.price")
    return found.select("VendorNumber", "Brand", "units", "dollars", F.col("offer.vendor").alias("alt_vendor"),
                        F.col("offer.brand").alias("alt_brand"), F.col("offer.price").alias("alt_price"),
                        saving.cast("decimal(26,2)").alias("saving")).where("saving > 0")


def payables_aging(invoices: DataFrame) -> DataFrame:
    """What each vendor was owed at every month end, by the age of its open invoices.

    Invoices equal in every column count once.  They are summed per vendor,
    invoice day and payment day before being spread over the month ends.
    """
    invoiced, paid = F.to_date("InvoiceDate"), F.to_date("PayDate")
    last = invoices.select(F.max(invoiced)).scalar()
    days = invoices.distinct().groupBy("VendorNumber", invoiced.alias("invoiced"), paid.alias("paid")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Dollars") + F.coalesce("Freight", F.lit(0))).alias("owed"))
    months = F.sequence(F.trunc("invoiced", "month"), F.trunc(F.least("paid", last), "month"), F.expr("INTERVAL 1 MONTH"))
    is_open = days.where("paid IS NULL OR paid > invoiced").withColumn("month_end", F.explode(months)).withColumn(
        "month_end", F.last_day("month_end")).where("paid IS NULL OR paid > month_end")
    age = F.datediff("month_end", "invoiced")

    def owed(within: Column | None = None) -> Column:
        amount = F.col("owed") if within is None else F.when(within, F.col("owed"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(25,2)")

    return is_open.groupBy("VendorNumber", "month_end").agg(
        F.sum("n").alias("n_open"), owed(age <= 30).alias("days_0_30"), owed(age.between(31, 60)).alias("days_31_60"),
        owed(age.between(61, 90)).alias("days_61_90"), owed(age > 90).alias("days_over_90"), owed().alias("total_owed"))


# Reference SQL (DuckDB dialect) over views named like the raw tables.
VENDOR_MASTER_SQL = r"""
WITH raw AS (
  SELECT VendorNumber AS v, VendorName AS r FROM purchases UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices
  UNION ALL SELECT VendorNo, VendorName FROM retail_sales UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoice),
clean AS (SELECT v, r, nullif(upper(trim(regexp_replace(r, '\s+', ' ', 'g'))), '') AS c FROM raw),
usual AS (
  SELECT v, c FROM clean WHERE c IS NOT NULL GROUP BY v, c
  QUALIFY row_number() OVER (PARTITION BY v ORDER BY COUNT(*) DESC, c) = 1)
SELECT k.v AS VendorNumber, any_value(u.c) AS name, COUNT(*) AS n_rows,
       COUNT(DISTINCT k.r) FILTER (k.c IS NOT NULL) AS n_spellings, COUNT(DISTINCT k.c) AS n_names,
       greatest(0, (SELECT COUNT(*) FROM usual o WHERE o.c = any_value(u.c)) - 1) AS n_sharing
FROM clean k LEFT JOIN usual u ON k.v = u.v GROUP BY k.v
"""

PURCHASE_PRICE_VARIANCE_SQL = """
WITH cost AS (SELECT Brand, MIN(PurchasePrice) AS c FROM purchase_prices GROUP BY Brand),
line AS (
  SELECT p.VendorNumber, CAST(date_trunc('month', p.PODate) AS DATE) AS month, p.Quantity AS q, p.PurchasePrice AS paid, c
  FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN cost USING (Brand) WHERE p.PurchasePrice > 0 AND p.Quantity IS NOT NULL),
total AS (
  SELECT VendorNumber, month, COUNT(*) FILTER (c IS NULL) AS n_unlisted, COALESCE(SUM(q) FILTER (c IS NOT NULL), 0) AS units,
         COALESCE(SUM(q * paid) FILTER (c IS NOT NULL), 0) AS paid, COALESCE(SUM(q * c), 0) AS standard
  FROM line GROUP BY ALL)
SELECT *, paid - standard AS variance, 100.0 * CAST(paid - standard AS DOUBLE) / nullif(CAST(standard AS DOUBLE), 0)
         AS variance_pct FROM total
"""

SOURCING_ALTERNATIVES_SQL = r"""
WITH offer AS (
  SELECT *, upper(trim(regexp_replace(Description, '\s+', ' ', 'g'))) AS d, upper(trim(regexp_replace(Size, '\s+', ' ', 'g'))) AS s
  FROM purchase_prices),
bought AS (
  SELECT VendorNumber, Brand, SUM(Quantity) AS units, SUM(Dollars) AS dollars FROM (SELECT DISTINCT * FROM purchases)
  WHERE PurchasePrice > 0 AND Quantity IS NOT NULL AND Dollars IS NOT NULL GROUP BY ALL HAVING units > 0)
SELECT b.*, a.VendorNumber AS alt_vendor, a.Brand AS alt_brand, a.PurchasePrice AS alt_price,
       b.dollars - b.units * a.PurchasePrice AS saving
FROM bought b JOIN offer o ON o.Brand = b.Brand
JOIN offer a ON a.d = o.d AND a.s = o.s AND a.d <> '' AND a.s <> '' AND a.VendorNumber <> b.VendorNumber AND a.PurchasePrice > 0
QUALIFY row_number() OVER (PARTITION BY b.VendorNumber, b.Brand ORDER BY a.PurchasePrice, a.VendorNumber, a.Brand) = 1
  AND saving > 0
"""

PAYABLES_AGING_SQL = """
WITH i AS (SELECT DISTINCT * FROM vendor_invoice),
m AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS month_end FROM (
  SELECT unnest(generate_series(MIN(InvoiceDate), MAX(InvoiceDate) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM i)
  WHERE d < (SELECT date_trunc('day', MAX(InvoiceDate)) + INTERVAL 1 DAY FROM i)),
o AS (
  SELECT VendorNumber, month_end, Dollars + COALESCE(Freight, 0) AS owed, month_end - CAST(InvoiceDate AS DATE) AS age
  FROM i JOIN m ON CAST(InvoiceDate AS DATE) <= month_end AND (PayDate IS NULL OR CAST(PayDate AS DATE) > month_end))
SELECT VendorNumber, month_end, COUNT(*) AS n_open, COALESCE(SUM(owed) FILTER (age <= 30), 0) AS days_0_30,
       COALESCE(SUM(owed) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       COALESCE(SUM(owed) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       COALESCE(SUM(owed) FILTER (age > 90), 0) AS days_over_90, SUM(owed) AS total_owed
FROM o GROUP BY ALL
"""
