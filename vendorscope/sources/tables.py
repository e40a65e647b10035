"""Reading the raw tables with a schema check, and table-level summaries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.sources.schemas import RAW_SCHEMAS, schema_problems

RAW_TABLES = ("purchases", "purchase_prices", "retail_sales", "vendor_invoice")


class SchemaMismatch(ValueError):
    """A table's columns or types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet below folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def single_file_state(spark: SparkSession, base: str, name: str) -> tuple[int, int] | None:
    """Size and time of change of table ``name`` if it is one file; None for a folder of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.getFileStatus(path) if fs.exists(path) else None
    return (found.getLen(), found.getModificationTime()) if found and found.isFile() else None


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a declared column of table ``name`` or types it differently."""
    problems = schema_problems(RAW_SCHEMAS[name], df.schema)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table from Parquet.

    Only the file footers are consulted to check the schema; the scan itself
    stays lazy, so later projections and filters are pushed into it.
    """
    df = spark.read.parquet(table_path(base, name))
    return check_schema(df, name) if check and name in RAW_SCHEMAS else df


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of the summary."""

    purchases: DataFrame
    purchase_prices: DataFrame
    retail_sales: DataFrame
    vendor_invoice: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_tables(spark: SparkSession, base: str, check: bool = True) -> RawTables:
    """Read purchases, purchase_prices, retail_sales and vendor_invoice from ``base``."""
    return RawTables(*(read_table(spark, base, name, check) for name in RAW_TABLES))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``n_rows``, every row counted.

    Each count is a global aggregate with map-side partial counts, so only
    one number per task crosses the shuffle.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.col("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows when every column is sorted ascending, nulls first.

    Spark plans ``orderBy(...).limit(n)`` as a top-k (TakeOrderedAndProject):
    each task keeps its own best ``n`` rows, so no full sort is needed.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def table_shape(df: DataFrame, n_cols: int | None = None) -> DataFrame:
    """One row: ``n_rows`` counted over ``df`` and ``n_cols``, its column count."""
    cols = len(df.columns) if n_cols is None else n_cols
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(cols).cast("int").alias("n_cols"))


# Reference SQL (DuckDB dialect) over views named like the raw tables.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM {name}" for name in RAW_TABLES)

TABLE_PREVIEW_SQL = """
SELECT * FROM vendor_invoice
ORDER BY PONumber NULLS FIRST, VendorNumber NULLS FIRST, VendorName NULLS FIRST,
         InvoiceDate NULLS FIRST, PODate NULLS FIRST, PayDate NULLS FIRST, Quantity NULLS FIRST,
         Dollars NULLS FIRST, Freight NULLS FIRST, Approval NULLS FIRST
LIMIT 5"""
