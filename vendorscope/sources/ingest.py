"""Loading raw tables: schema check, repeated lines dropped, bad rows quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.operators.dedup import drop_repeated_lines
from vendorscope.sources import store
from vendorscope.sources.schemas import LINE_IDS
from vendorscope.sources.tables import RAW_TABLES, read_table

# Columns that must be present for a row of each table to be usable.
REQUIRED_VALUES: dict[str, tuple[str, ...]] = {
    "purchases": ("PurchasePrice", "Quantity", "Dollars"),
    "retail_sales": ("SalesQuantity", "SalesDollars", "SalesPrice"),
    "purchase_prices": ("Price",),
    "vendor_invoice": ("Freight",),
}

# Column each table is clustered on when written, so vendor filters skip row groups.
VENDOR_KEY = {"purchases": "VendorNumber", "retail_sales": "VendorNo",
              "purchase_prices": "VendorNumber", "vendor_invoice": "VendorNumber"}

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def quarantine_reason(name: str) -> Column:
    """Why a row of table ``name`` is unusable ('null X, null Y'), or NULL when it is fine."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED_VALUES[name]]
    reason = F.concat_ws(", ", *missing)
    return F.when(reason != "", reason)


def split_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated line ids (tables that have them), then flag rows with ``load_reason`` and ``load_status``."""
    if name in LINE_IDS:
        df = drop_repeated_lines(df, LINE_IDS[name])
    df = df.withColumn("load_reason", quarantine_reason(name))
    return df.withColumn("load_status", F.when(F.col("load_reason").isNull(), ACCEPTED).otherwise(QUARANTINED))


def load_raw_tables(spark: SparkSession, tables_dir: str, store_root: str) -> DataFrame:
    """Check, clean and store the four raw tables; return one row of counts per table.

    For each table: the schema is checked against the declared one (a
    mismatch fails the job before any data is read), repeated line ids are
    dropped, and the rest is written once, unchanged, clustered by vendor and
    split into accepted rows and those that miss a required value, which keep
    the reason.  The four tables replace those of the last run together; a
    stopped run replaces nothing.
    """
    slot, counts = store.free_slot(spark, store_root), []
    for name in RAW_TABLES:
        raw = read_table(spark, tables_dir, name)
        flagged = split_rows(raw, name)
        path = store.write_table(flagged, slot, name, [VENDOR_KEY[name]], split_by=["load_status"])
        rows_read = raw.select(F.count(F.lit(1))).scalar()
        bad = F.count_if(F.col("load_status") == QUARANTINED)
        kept = F.count(F.lit(1))
        counts.append(spark.read.schema(flagged.schema).parquet(path).agg(
            F.lit(name).alias("table_name"), rows_read.alias("rows_read"), (rows_read - kept).alias("rows_repeated"),
            bad.alias("rows_quarantined"), (kept - bad).alias("rows_written")))
    store.switch(spark, slot)
    return reduce(DataFrame.unionByName, counts)


def loaded_table(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The accepted rows of raw table ``name`` as last loaded."""
    rows = store.read_current(spark, store_root, name)
    return rows.where(F.col("load_status") == ACCEPTED).drop("load_status", "load_reason")


def quarantined_rows(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The rows of raw table ``name`` that were set aside, with the ``reason``."""
    rows = store.read_current(spark, store_root, name)
    return rows.where(F.col("load_status") == QUARANTINED).drop("load_status").withColumnRenamed("load_reason", "reason")


# Reference SQL (DuckDB dialect): the counts a load over the raw tables reports.
def _load_counts_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        bad = " OR ".join(f"{c} IS NULL" for c in REQUIRED_VALUES[name])
        kept = f"(SELECT DISTINCT * FROM {name})" if name in LINE_IDS else name
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM {kept}) AS rows_repeated, "
            f"(SELECT COUNT(*) FROM {kept} WHERE {bad}) AS rows_quarantined, "
            f"(SELECT COUNT(*) FROM {kept} WHERE NOT ({bad})) AS rows_written")
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_TABLES_SQL = _load_counts_sql()
