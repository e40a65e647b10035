"""KPI table, the clean (profitable) subset, and the summary key check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorscope.functions.kpi import (
    gross_profit,
    profit_margin,
    sales_to_purchase_ratio,
    stock_turnover,
)
from vendorscope.functions.text import parse_volume

KPI_COLUMNS = ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
               "ActualPrice", "Volume", "TotalPurchaseQuantity", "TotalPurchaseDollars",
               "TotalSalesQuantity", "TotalSalesDollars", "TotalSalesPrice",
               "TotalExciseTax", "FreightCost", "GrossProfit", "ProfitMargin",
               "StockTurnover", "SalestoPurchaseRatio"]

# The numeric KPI columns, identifiers included: every column but the two texts.
NUMERIC_KPI_COLUMNS = [c for c in KPI_COLUMNS if c not in ("VendorName", "Description")]

# The seven columns that identify a summary row.
ROW_KEYS = ["VendorNumber", "VendorName", "Brand", "Description",
            "PurchasePrice", "Volume", "ActualPrice"]


def cast_volume(df: DataFrame, strict: bool = False) -> DataFrame:
    """Volume text to a double (blanks around the number allowed).

    Text that is not a number becomes NULL; with ``strict=True`` such text
    fails the job instead, through ``raise_error`` evaluated on the executors.
    """
    parsed = parse_volume("Volume")
    if strict:
        bad = F.col("Volume").isNotNull() & parsed.isNull()
        parsed = F.when(bad, F.raise_error(F.concat(
            F.lit("Volume is not a number: '"), F.col("Volume"), F.lit("'")))).otherwise(parsed)
    return df.withColumn("Volume", parsed.cast("double"))


def fill_missing(df: DataFrame) -> DataFrame:
    """Every NULL becomes 0, and NULL text becomes the text '0'."""
    fills = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit("0"))
        elif isinstance(field.dataType, T.NumericType):
            fills[field.name] = F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType))
    return df.withColumns(fills)


def vendor_kpis(summary: DataFrame) -> DataFrame:
    """The 18-column KPI table: one row per summary row, no shuffle.

    Volume becomes a number (non-numeric text counts as missing), every
    missing value becomes 0 ('0' for text), then

    * GrossProfit = sales - purchases, 0 when either is 0;
    * ProfitMargin = GrossProfit / sales x 100;
    * StockTurnover = units sold / units bought;
    * SalestoPurchaseRatio = sales / purchases;

    each ratio 0 when its divisor is 0.  Money stays exact; ratios are doubles
    and never NaN or infinite.  Freight and excise do not enter profit.
    """
    filled = fill_missing(cast_volume(summary))
    s, p = F.col("TotalSalesDollars"), F.col("TotalPurchaseDollars")
    with_profit = filled.withColumn("GrossProfit", gross_profit(s, p))
    return with_profit.withColumns({
        "ProfitMargin": profit_margin("GrossProfit", s),
        "StockTurnover": stock_turnover("TotalSalesQuantity", "TotalPurchaseQuantity"),
        "SalestoPurchaseRatio": sales_to_purchase_ratio(s, p),
    }).select(*KPI_COLUMNS)


def profitable_rows(kpis: DataFrame) -> DataFrame:
    """KPI rows with positive profit, positive margin and units sold: the clean table."""
    return kpis.where((F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0)
                      & (F.col("TotalSalesQuantity") > 0))


def summary_key_check(kpis: DataFrame) -> DataFrame:
    """(VendorNumber, Brand) pairs held by two or more KPI rows, with ``n_rows``.

    The KPI table is declared unique on that pair, but several unit costs,
    descriptions or name spellings of one product, or a brand listed twice,
    break it.  The check reports and never fails.
    """
    return (kpis.groupBy("VendorNumber", "Brand")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


# Reference SQL (DuckDB dialect) over the stored KPI table.
SUMMARY_KEY_CHECK_SQL = ("SELECT VendorNumber, Brand, COUNT(*) AS n_rows FROM kpis "
                         "GROUP BY VendorNumber, Brand HAVING COUNT(*) > 1")
