"""Keeping the stored vendor summary current from batches of new lines.

Instead of rebuilding the summary from all raw lines, each batch of purchase
or sales lines is reduced to partial sums (per vendor, product and unit cost
for purchases; per vendor and brand for sales), stored under its number.
Lines that an earlier batch had are left out first, so a line that is
delivered again, a replayed batch or a restart changes nothing.  The summary
is derived from the partial sums, which are far smaller than the lines, joined
to the price list and freight as they stand, and published in place of the former one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.plans.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_KEYS,
    attach_freight,
    attach_list_price,
    attach_sales,
    freight_summary,
    priced_purchases,
)
from vendorscope.sources import store
from vendorscope.sources.schemas import LINE_IDS, columns
from vendorscope.streaming.batches import read_batches, run_batches, unseen_lines, write_batch
from vendorscope.streaming.ingest import TIME_COLUMNS, read_stream

PURCHASE_KEYS = ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice"]
PURCHASE_SUMS = columns(
    VendorNumber="bigint", VendorName="string", Brand="bigint", Description="string",
    PurchasePrice="decimal(10,2)", q="bigint", d="decimal(25,2)")
SALES_SUMS = columns(
    VendorNo="bigint", Brand="bigint", sq="bigint", sd="decimal(25,2)", sp="decimal(25,2)",
    et="decimal(25,2)")

#: The columns that the sums of a batch are made from.
SUMMED = {"purchases": [*PURCHASE_KEYS, "Quantity", "Dollars"],
          "retail_sales": ["VendorNo", "Brand", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax"]}


def purchase_partials(lines: DataFrame) -> DataFrame:
    """Per-batch sums of priced purchase lines per (vendor, name, brand, description, unit cost)."""
    return priced_purchases(lines).groupBy(*PURCHASE_KEYS).agg(
        F.sum("Quantity").alias("q"), F.sum("Dollars").cast("decimal(25,2)").alias("d"))


def sales_partials(lines: DataFrame) -> DataFrame:
    """Per-batch sums of sales lines per (VendorNo, Brand)."""
    return lines.groupBy("VendorNo", "Brand").agg(
        F.sum("SalesQuantity").alias("sq"), *[F.sum(c).cast("decimal(25,2)").alias(a) for c, a in (
            ("SalesDollars", "sd"), ("SalesPrice", "sp"), ("ExciseTax", "et"))])


def merge_lines(spark: SparkSession, root: str, kind: str, source: str, base_path: str | None = None,
                files_per_batch: int | None = None) -> None:
    """Merge all new files of ``kind`` ('purchases' or 'retail_sales') lines, one micro-batch after the other."""
    key, sums = LINE_IDS[kind], {"purchases": purchase_partials, "retail_sales": sales_partials}[kind]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Only what is summed goes through the search for repeated lines.
        new = unseen_lines(batch.select(key, TIME_COLUMNS[kind], *SUMMED[kind]), batch_id, f"{root}/{kind}_seen", key, TIME_COLUMNS[kind]).persist()
        write_batch(sums(new), f"{root}/{kind}_partials", batch_id)
        write_batch(new.select(key, "month"), f"{root}/{kind}_seen", batch_id, "month")
        new.unpersist()

    run_batches(read_stream(spark, kind, source, base_path, files_per_batch), f"{root}/checkpoint_{kind}", merge)


def summary_from_partials(spark: SparkSession, root: str, prices: DataFrame,
                          invoices: DataFrame) -> DataFrame:
    """The 14-column vendor summary from all merged partial sums."""
    p = read_batches(spark, f"{root}/purchases_partials", PURCHASE_SUMS)
    per_key = p.groupBy(*PURCHASE_KEYS).agg(F.sum("q").alias("q"), F.sum("d").alias("d"))
    rows = attach_list_price(per_key, prices).groupBy(*SUMMARY_KEYS).agg(
        F.sum("q").cast("bigint").alias("TotalPurchaseQuantity"),
        F.sum("d").cast("decimal(25,2)").alias("TotalPurchaseDollars"))
    sales = read_batches(spark, f"{root}/retail_sales_partials", SALES_SUMS).groupBy("VendorNo", "Brand").agg(
        F.sum("sq").cast("bigint").alias("TotalSalesQuantity"),
        F.sum("sd").cast("decimal(25,2)").alias("TotalSalesDollars"),
        F.sum("sp").cast("decimal(20,2)").alias("TotalSalesPrice"),
        F.sum("et").cast("decimal(25,2)").alias("TotalExciseTax"))
    rows = attach_sales(rows, sales)
    return attach_freight(rows, freight_summary(invoices)).select(*SUMMARY_COLUMNS)


def publish_summary(spark: SparkSession, root: str, prices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Write the summary derived from the partial sums in place of the former one."""
    summary_root = f"{root.rstrip('/')}/published"
    slot = store.free_slot(spark, summary_root)
    store.write_table(summary_from_partials(spark, root, prices, invoices), slot, "summary", ["VendorNumber"])
    store.switch(spark, slot)
    return store.read_current(spark, summary_root, "summary")
