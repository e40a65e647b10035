"""Scheduled refresh: raw tables -> stored summary, KPI and clean tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorscope.operators.dedup import drop_repeated_lines
from vendorscope.operators.materialize import materialize
from vendorscope.plans.kpis import profitable_rows, summary_key_check, vendor_kpis
from vendorscope.plans.summary import (attach_freight, attach_sales, freight_summary, priced_purchases, sales_summary,
                                       vendor_sales_summary)
from vendorscope.sources import store
from vendorscope.sources.schemas import columns
from vendorscope.sources.tables import read_raw_tables

REFRESHED = ("summary", "kpis", "clean")
#: The stored tables' columns and types, which every run must meet.
SUMMARY_SCHEMA = columns(
    VendorNumber="bigint", VendorName="string", Brand="bigint", Description="string",
    PurchasePrice="decimal(10,2)", ActualPrice="decimal(10,2)", Volume="string",
    TotalPurchaseQuantity="bigint", TotalPurchaseDollars="decimal(25,2)", TotalSalesQuantity="bigint",
    TotalSalesDollars="decimal(25,2)", TotalSalesPrice="decimal(20,2)", TotalExciseTax="decimal(25,2)",
    FreightCost="decimal(25,2)")
KPI_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DoubleType() if f.name == "Volume" else f.dataType) for f in SUMMARY_SCHEMA]
    + columns(
    GrossProfit="decimal(26,2)", ProfitMargin="double", StockTurnover="double",
    SalestoPurchaseRatio="double").fields)
#: The table with one row per vendor and brand.
PRODUCT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DecimalType(15, 2) if f.name.startswith(("Total", "Freight")) and f.dataType != T.LongType()
                   else f.dataType) for f in KPI_SCHEMA.fields[:14]]
    + [T.StructField(name, T.DecimalType(15, 2)) for name in ("GrossProfit", "ProfitMargin", "StockTurnover")]
    + [T.StructField("SalestoPurchaseRatio", T.DecimalType(8, 2))])
SCHEMAS = {"summary": SUMMARY_SCHEMA, "kpis": KPI_SCHEMA, "clean": KPI_SCHEMA}


def declared(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the declared types of table ``name``; a missing, extra or incompatible column is an error."""
    want = SCHEMAS[name]
    if df.columns != want.fieldNames():
        raise ValueError(f"{name}: columns {df.columns}, not {want.fieldNames()}")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in want])


def publish(spark: SparkSession, store_root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Store ``tables`` as the current version, all at once, and return the first of them as stored."""
    slot = store.free_slot(spark, store_root)
    for name, df in tables.items():
        store.write_table(declared(df, name) if name in SCHEMAS else df, slot, name)
    store.switch(spark, slot)
    return store.read_current(spark, store_root, next(iter(tables)))


def publish_kpis(spark: SparkSession, store_root: str, kpis: DataFrame) -> DataFrame:
    """Store the KPI table and, from the stored rows, the (VendorNumber, Brand) pairs that repeat."""
    slot = store.free_slot(spark, store_root)
    stored = spark.read.parquet(store.write_table(declared(kpis, "kpis"), slot, "kpis"))
    store.write_table(summary_key_check(stored), slot, "repeated_pairs")
    store.switch(spark, slot)
    return store.read_current(spark, store_root, "kpis")


def product_rows(purchases: DataFrame, prices: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """The KPI columns with one row per (VendorNumber, Brand), so that each product's sales count once.

    Spellings, unit costs and price-list entries of a product are merged; the
    ones shown are the smallest.  Ratios are rounded to two decimals, computed
    from whole cents so that halves stay exact.
    """
    lines = drop_repeated_lines(priced_purchases(purchases.select(
        "PurchaseLineId", "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice", "Quantity", "Dollars")),
        "PurchaseLineId")
    bought = lines.groupBy("VendorNumber", "Brand").agg(
        *[F.min(c).alias(c) for c in ("VendorName", "Description", "PurchasePrice")],
        F.sum("Quantity").alias("TotalPurchaseQuantity"), F.sum("Dollars").alias("TotalPurchaseDollars"))
    listed = prices.groupBy("Brand").agg(F.min(F.struct(F.col("Price").isNull(), "Price", "Volume")).alias("p"))
    rows = bought.join(listed, "Brand").withColumns({"ActualPrice": F.col("p.Price"), "Volume": F.col("p.Volume")})
    rows = vendor_kpis(attach_freight(attach_sales(rows, sales_summary(sales)), freight_summary(invoices)))

    def ratio(part: str, whole: str, scale: int = 1) -> Column:
        cents = F.nullif((F.col(whole) * 100).cast("double"), F.lit(0.0))
        return F.round(F.coalesce(F.try_divide((F.col(part) * 100 * scale).cast("double"), cents), F.lit(0.0)), 2)

    return rows.withColumns({
        "ProfitMargin": ratio("GrossProfit", "TotalSalesDollars", 100),
        "StockTurnover": ratio("TotalSalesQuantity", "TotalPurchaseQuantity"),
        "SalestoPurchaseRatio": ratio("TotalSalesDollars", "TotalPurchaseDollars")})


def publish_products(spark: SparkSession, store_root: str, rows: DataFrame) -> DataFrame:
    """Store ``product_rows`` under ``PRODUCT_SCHEMA`` and return them as stored.

    Rows with a value too large for its column go to table ``misfits``, as they
    are, with the names of those columns in ``faults``.  A repeated key stops
    the run before anything is published.
    """
    rows = materialize(rows)
    faults = F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), F.lit(f.name)) for f in PRODUCT_SCHEMA]))
    checked = rows.withColumn("faults", faults)
    slot = store.free_slot(spark, store_root)
    fitting = checked.where(F.size("faults") == 0).select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_SCHEMA])
    stored = spark.read.parquet(store.write_table(fitting, slot, "products"))
    store.write_table(checked.where(F.size("faults") > 0), slot, "misfits")
    repeated = summary_key_check(stored).first()
    if repeated:
        raise ValueError(f"products: vendor {repeated.VendorNumber}, brand {repeated.Brand} occurs {repeated.n_rows} times")
    store.switch(spark, slot)
    return store.read_current(spark, store_root, "products")


def refresh_kpis(spark: SparkSession, tables_dir: str, store_root: str) -> DataFrame:
    """Rebuild and publish the summary, KPI and clean tables; return their row counts.

    Each stage reads the table the previous stage wrote, which cuts the
    lineage: a lost executor during the KPI stage recomputes from the stored
    summary, not from the raw lines.  The three tables replace the former ones
    together, so a rerun or a run after a stop leaves readers with one
    complete, consistent set.
    """
    slot = store.free_slot(spark, store_root)
    t = read_raw_tables(spark, tables_dir)
    summary_path = store.write_table(
        declared(vendor_sales_summary(t.purchases, t.purchase_prices, t.retail_sales, t.vendor_invoice), "summary"),
        slot, "summary", ["VendorNumber"])
    kpi_path = store.write_table(declared(vendor_kpis(spark.read.parquet(summary_path)), "kpis"), slot, "kpis", ["VendorNumber"])
    store.write_table(profitable_rows(spark.read.parquet(kpi_path)), slot, "clean", ["VendorNumber"])
    store.switch(spark, slot)
    return stored_counts(spark, store_root)


def stored_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """(table_name, n_rows) of the currently published summary, KPI and clean tables."""
    parts = [store.read_current(spark, store_root, name)
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name in REFRESHED]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect): row counts of the three stored tables.
KPIS_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM {name}" for name in REFRESHED)
