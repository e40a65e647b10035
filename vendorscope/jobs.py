"""Ready-to-run jobs: each reads the raw tables below a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``purchases.parquet``, ``purchase_prices.parquet``, ``retail_sales.parquet``
and ``vendor_invoice.parquet``.  Results are lazy; nothing is collected.
Jobs that store tables or run streams write below the session's shared work
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.plans import kpis as kpi_plans
from vendorscope.plans import margins, planning, ranking, sourcing, stockouts, supply
from vendorscope.plans import summary as summary_plans
from vendorscope.sources.tables import read_raw_tables, read_table

# Vendor used by the drill-down jobs when none is given: the vendor holding
# the largest share of lines in the sample tables.
DEFAULT_VENDOR = 7305


def summary_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_raw_tables(spark, tables_dir)
    return summary_plans.vendor_sales_summary(t.purchases, t.purchase_prices,
                                              t.retail_sales, t.vendor_invoice)


def kpi_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_plans.vendor_kpis(summary_rows(spark, tables_dir))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_plans.profitable_rows(kpi_rows(spark, tables_dir))


# -- summary and KPI tables -------------------------------------------------

def vendor_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vendor-by-product summary (14 columns), store it as the current one and return it."""
    from vendorscope.plans import refresh
    return refresh.publish(spark, table_root(spark, "vendor_sales_summary", tables_dir),
                           {"summary": summary_rows(spark, tables_dir)})


def vendor_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the KPI table (18 columns), store it as the current one and return it.

    The (VendorNumber, Brand) pairs that repeat are stored beside it, as table ``repeated_pairs``.
    """
    from vendorscope.plans import refresh
    return refresh.publish_kpis(spark, table_root(spark, "vendor_kpis", tables_dir), kpi_rows(spark, tables_dir))


def declared_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table with one row per vendor and brand, store it under its declared types and return it."""
    from vendorscope.plans import refresh
    t = read_raw_tables(spark, tables_dir)
    return refresh.publish_products(spark, table_root(spark, "declared_summary_table", tables_dir), refresh.product_rows(
        t.purchases, t.purchase_prices, t.retail_sales, t.vendor_invoice))


def profitable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean KPI rows: positive profit, margin and units sold."""
    return clean_rows(spark, tables_dir)


def summary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(VendorNumber, Brand) pairs held by more than one KPI row."""
    return kpi_plans.summary_key_check(kpi_rows(spark, tables_dir))


def freight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total freight billed per vendor."""
    return summary_plans.freight_summary(read_table(spark, tables_dir, "vendor_invoice"))


def priced_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with a positive unit cost, all columns unchanged."""
    return summary_plans.priced_purchases(read_table(spark, tables_dir, "purchases"))


# -- rankings ----------------------------------------------------------------

def top_vendors_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vendor names with the largest sales over clean rows."""
    return ranking.top_vendors_by_sales(clean_rows(spark, tables_dir))


def top_brands_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten product descriptions with the largest sales over clean rows."""
    return ranking.top_brands_by_sales(clean_rows(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent vendor names and descriptions among clean rows."""
    return ranking.top_categories(clean_rows(spark, tables_dir))


def brand_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per description: total sales and mean margin over clean rows."""
    return ranking.brand_performance(clean_rows(spark, tables_dir))


def vendor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor name: total purchases, gross profit and sales over clean rows."""
    return ranking.vendor_performance(clean_rows(spark, tables_dir))


def purchase_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor name's fraction of all clean purchase dollars."""
    return ranking.purchase_contribution(ranking.vendor_performance(clean_rows(spark, tables_dir)))


def top_vendors_by_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest purchasers, rounded and labelled for a report."""
    return ranking.top_vendors_by_purchases(purchase_contribution(spark, tables_dir))


def top_vendor_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the ten largest purchasers, each one's percent of their joint totals."""
    return ranking.top_vendor_shares(top_vendors_by_purchases(spark, tables_dir))


def vendor_pareto_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC classes of vendors by cumulative share of purchase dollars."""
    from vendorscope.operators.dedup import drop_repeated_lines
    lines = read_table(spark, tables_dir, "purchases").select(
        "PurchaseLineId", "VendorNumber", "PurchasePrice", "Dollars")
    lines = summary_plans.priced_purchases(drop_repeated_lines(lines, "PurchaseLineId"))
    spend = lines.groupBy("VendorNumber").agg(F.sum("Dollars").alias("spend"))
    return ranking.vendor_pareto_classes(spend)


# -- helpers for jobs that keep state between runs ---------------------------

def table_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The place of the tables that ``job`` stores for the folder ``tables_dir``.

    It stays the same when the raw tables change, so every run replaces the
    result of the last one.
    """
    import hashlib

    from vendorscope.session import ensure_checkpoint_dir
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark)}/vendorscope/{job}/{tag}"


def stream_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Where the stream ``job`` over ``tables_dir`` keeps its checkpoint and results.

    Rerunning it over the same tables goes on from there.  Tables that are
    single files are also told apart by size and time: a replaced file is new
    input, not more of the old one.
    """
    import hashlib

    from vendorscope.sources.tables import RAW_TABLES, single_file_state
    state = [single_file_state(spark, tables_dir, name) for name in RAW_TABLES]
    return f"{table_root(spark, job, tables_dir)}/{hashlib.sha1(repr(state).encode()).hexdigest()[:12]}"


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """(path, basePath) for streaming table ``name``: a folder of files, or one file."""
    from vendorscope.sources.tables import single_file_state, table_path
    path = table_path(tables_dir, name)
    if single_file_state(spark, tables_dir, name):
        # A file stream source watches folders; a glob naming the one file
        # with its folder as base path streams exactly that file.
        return path[:-1] + "[" + path[-1] + "]", tables_dir
    return path, None


# -- raw tables ----------------------------------------------------------------

def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw table with its number of rows."""
    from vendorscope.sources.tables import table_row_counts as counts
    return counts(read_raw_tables(spark, tables_dir).as_dict())


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five vendor_invoice rows with all columns sorted ascending, nulls first."""
    from vendorscope.sources.tables import table_preview as preview
    return preview(read_table(spark, tables_dir, "vendor_invoice"), 5)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the clean KPI table and its 18 columns."""
    from vendorscope.sources.tables import table_shape as shape
    clean = clean_rows(spark, tables_dir)
    return shape(clean, len(clean.columns))


def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check, de-duplicate, quarantine and store the four raw tables; counts per table."""
    from vendorscope.sources.ingest import load_raw_tables as load
    return load(spark, tables_dir, table_root(spark, "raw_tables", tables_dir))


def kpis_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the summary, KPI and clean tables; their row counts."""
    from vendorscope.plans.refresh import refresh_kpis
    return refresh_kpis(spark, tables_dir, table_root(spark, "kpis_refresh", tables_dir))


# -- drill-downs -----------------------------------------------------------------

def vendor_purchase_slice(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """Every purchases row of one vendor."""
    from vendorscope.plans.drilldown import vendor_slice
    return vendor_slice(read_table(spark, tables_dir, "purchases"), vendor)


def vendor_sales_slice(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """Every retail_sales row of one vendor."""
    from vendorscope.plans.drilldown import vendor_slice
    return vendor_slice(read_table(spark, tables_dir, "retail_sales"), vendor, "VendorNo")


def vendor_invoice_slice(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """Every vendor_invoice row of one vendor."""
    from vendorscope.plans.drilldown import vendor_slice
    return vendor_slice(read_table(spark, tables_dir, "vendor_invoice"), vendor)


def vendor_price_slice(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """Every purchase_prices row of one vendor."""
    from vendorscope.plans.drilldown import vendor_slice
    return vendor_slice(read_table(spark, tables_dir, "purchase_prices"), vendor)


def vendor_purchases_by_brand(spark: SparkSession, tables_dir: str,
                              vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """One vendor's purchased units and dollars per brand and unit price."""
    from vendorscope.plans.drilldown import vendor_purchases_by_brand as by_brand
    return by_brand(read_table(spark, tables_dir, "purchases"), vendor)


def vendor_po_count(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """One vendor's distinct invoiced purchase orders and invoice rows."""
    from vendorscope.plans.drilldown import vendor_po_count as po_count
    return po_count(read_table(spark, tables_dir, "vendor_invoice"), vendor)


def vendor_sales_by_brand(spark: SparkSession, tables_dir: str, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """One vendor's sales dollars, summed unit prices and units per brand."""
    from vendorscope.plans.drilldown import vendor_sales_by_brand as by_brand
    return by_brand(read_table(spark, tables_dir, "retail_sales"), vendor)


def purchase_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and brand: priced purchases after the list join, with one price row."""
    from vendorscope.plans.summary import purchase_overview as overview
    t = read_raw_tables(spark, tables_dir)
    return overview(t.purchases, t.purchase_prices)


# -- inventory -------------------------------------------------------------------

def order_size_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows labelled Small, Medium or Large by tercile of purchased quantity."""
    from vendorscope.plans import inventory
    return inventory.order_size_buckets(clean_rows(spark, tables_dir))


def unit_price_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit purchase price per order-size label."""
    from vendorscope.plans import inventory
    return inventory.unit_price_by_order_size(order_size_buckets(spark, tables_dir))


def unit_price_box_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of unit purchase price per order-size label."""
    from vendorscope.plans import inventory
    return inventory.unit_price_box_by_order_size(order_size_buckets(spark, tables_dir))


def total_unsold_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital locked in unsold stock over all clean rows."""
    from vendorscope.plans import inventory
    return inventory.total_unsold_capital(clean_rows(spark, tables_dir))


def unsold_capital_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital locked in unsold stock per vendor name."""
    from vendorscope.plans import inventory
    return inventory.unsold_capital_by_vendor(clean_rows(spark, tables_dir))


def slow_moving_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten vendor names whose slow-selling products turn over least on average."""
    from vendorscope.plans import inventory
    return inventory.slow_moving_vendors(clean_rows(spark, tables_dir))


def oversold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows that sold more units than were bought."""
    from vendorscope.plans import inventory
    return inventory.oversold_products(kpi_rows(spark, tables_dir))


def never_sold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought products with no sales, and the capital they tie up."""
    from vendorscope.plans import inventory
    return inventory.never_sold_products(summary_rows(spark, tables_dir))


# -- segments ----------------------------------------------------------------------

def promotion_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions with low sales but high margins."""
    from vendorscope.plans import segments
    return segments.promotion_candidates(ranking.brand_performance(clean_rows(spark, tables_dir)))


def sales_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and low sellers by sales quartile, with their margins."""
    from vendorscope.plans import segments
    return segments.sales_cohorts(clean_rows(spark, tables_dir))


def margin_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of margin between top and low sellers."""
    from vendorscope.plans import segments
    return segments.margin_t_test(sales_cohorts(spark, tables_dir))


def vendor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors grouped by sales, margin and turnover."""
    from vendorscope.plans import segments
    return segments.vendor_segments(vendor_scorecard(spark, tables_dir))


# -- profiles ----------------------------------------------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, types and missing counts of the summary columns."""
    from vendorscope.plans import profiling
    return profiling.column_profile(summary_rows(spark, tables_dir))


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric KPI columns, identifiers included."""
    from vendorscope.plans import profiling
    return profiling.numeric_columns(kpi_rows(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vendor names and descriptions of the KPI table."""
    from vendorscope.plans import profiling
    return profiling.distinct_values(kpi_rows(spark, tables_dir))


def min_gross_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst plain gross profit over the summary, unsold stock as a loss."""
    from vendorscope.plans import profiling
    return profiling.min_gross_profit(summary_rows(spark, tables_dir))


def volume_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct Volume text of the price list with the millilitres it spells."""
    from vendorscope.plans import profiling
    return profiling.volume_cast(read_table(spark, tables_dir, "purchase_prices"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric KPI column."""
    from vendorscope.plans import profiling
    return profiling.describe_numeric(kpi_rows(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """describe_numeric with sketch-based quartiles."""
    from vendorscope.plans import profiling
    return profiling.approx_describe_numeric(kpi_rows(spark, tables_dir))


def quantile_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sales and margin quantiles over clean rows."""
    from vendorscope.plans import profiling
    return profiling.quantile_thresholds(clean_rows(spark, tables_dir))


def approx_quantile_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based sales and margin quantiles over clean rows."""
    from vendorscope.plans import profiling
    return profiling.approx_quantile_thresholds(clean_rows(spark, tables_dir))


def _kpis_and_clean(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The numeric KPI columns, stored once, and the clean rows filtered from them.

    Both profiles read the one stored table, so the four-table summary runs
    a single time per job; the per-column unpivot is a narrow step redone on
    each pass rather than a sixteen-times-longer table written out.
    """
    from vendorscope.operators.materialize import materialize
    from vendorscope.plans.kpis import NUMERIC_KPI_COLUMNS
    from vendorscope.plans.kpis import profitable_rows as clean_of
    kpis = materialize(kpi_rows(spark, tables_dir).select(*NUMERIC_KPI_COLUMNS))
    return {"kpis": kpis, "clean": clean_of(kpis)}


def kpi_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histograms of every numeric KPI column, before and after the clean filter."""
    from vendorscope.plans import profiling
    return profiling.kpi_histograms(_kpis_and_clean(spark, tables_dir))


def kpi_density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact density curves of every numeric KPI column, before and after the clean filter."""
    from vendorscope.plans import profiling
    return profiling.kpi_density_curves(_kpis_and_clean(spark, tables_dir))


def approx_density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density curves from pre-binned values, before and after the clean filter."""
    from vendorscope.plans import profiling
    return profiling.approx_density_curves(_kpis_and_clean(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of every numeric KPI column."""
    from vendorscope.plans import profiling
    return profiling.box_stats(kpi_rows(spark, tables_dir))


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI rows and values outside the box-plot fences."""
    from vendorscope.plans import profiling
    return profiling.outlier_rows(kpi_rows(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric KPI columns over clean rows."""
    from vendorscope.plans import profiling
    return profiling.correlation_matrix(clean_rows(spark, tables_dir))


# -- data quality ------------------------------------------------------------------

def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that never reach the summary."""
    from vendorscope.plans import quality
    t = read_raw_tables(spark, tables_dir)
    return quality.unmatched_sales(t.retail_sales, t.purchases, t.purchase_prices)


def unpriced_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases of brands missing from the price list."""
    from vendorscope.plans import quality
    t = read_raw_tables(spark, tables_dir)
    return quality.unpriced_purchases(t.purchases, t.purchase_prices)


def price_list_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands listed more than once in the price list."""
    from vendorscope.plans import quality
    return quality.price_list_conflicts(read_table(spark, tables_dir, "purchase_prices"))


# -- operations --------------------------------------------------------------------

def invoice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-order lines against invoices, with a match status."""
    from vendorscope.plans import operations
    t = read_raw_tables(spark, tables_dir)
    return operations.invoice_reconciliation(t.purchases, t.vendor_invoice)


def vendor_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from order to delivery per vendor."""
    from vendorscope.plans import operations
    return operations.vendor_lead_times(read_table(spark, tables_dir, "purchases"))


def vendor_payment_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from invoice to payment per vendor."""
    from vendorscope.plans import operations
    return operations.vendor_payment_days(read_table(spark, tables_dir, "vendor_invoice"))


def monthly_vendor_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per vendor and calendar month."""
    from vendorscope.plans import operations
    return operations.monthly_vendor_sales(read_table(spark, tables_dir, "retail_sales"))


def vendor_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of each vendor's monthly sales."""
    from vendorscope.plans import operations
    return operations.vendor_sales_trend(monthly_vendor_sales(spark, tables_dir))


def vendor_freight_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freight as a percent of goods billed, per vendor and invoice month."""
    from vendorscope.plans import operations
    return operations.vendor_freight_share(read_table(spark, tables_dir, "vendor_invoice"))


def monthly_stock_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold over units received, per vendor and calendar month."""
    from vendorscope.plans import operations
    t = read_raw_tables(spark, tables_dir)
    return operations.monthly_stock_turnover(t.purchases, t.retail_sales)


def brand_price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand: log-log slope of monthly units sold on the month's average price."""
    from vendorscope.plans import operations
    return operations.brand_price_elasticity(read_table(spark, tables_dir, "retail_sales"))


def vendor_landed_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: profit after freight and excise tax."""
    from vendorscope.plans import operations
    t = read_raw_tables(spark, tables_dir)
    return operations.vendor_landed_margin(t.purchases, t.retail_sales, t.vendor_invoice)


def vendor_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor number: products, money totals, freight, margin and turnover."""
    from vendorscope.plans import operations
    return operations.vendor_scorecard(kpi_rows(spark, tables_dir))


def approx_po_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct purchase orders per vendor."""
    from vendorscope.plans import operations
    return operations.approx_po_counts(read_table(spark, tables_dir, "purchases"))


# -- supply and sourcing ---------------------------------------------------------------

def store_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units received, sold and left per store, product and day."""
    return supply.store_stock_ledger(read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "retail_sales"))


def replenishment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to reorder now, per product."""
    return supply.replenishment_plan(read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "retail_sales"))


def fifo_inventory_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of goods sold and value of stock per product, first in, first out."""
    return supply.fifo_inventory_valuation(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "retail_sales"))


def vendor_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of what was ordered each vendor delivers."""
    return supply.vendor_fill_rate(read_table(spark, tables_dir, "purchase_orders"), read_table(spark, tables_dir, "purchases"))


def stock_out_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each store had run out of each product."""
    return stockouts.stock_out_periods(*(read_table(spark, tables_dir, t) for t in ("stock_counts", "purchases", "retail_sales")))


def stock_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock count against the one before plus deliveries minus sales."""
    return stockouts.stock_count_reconciliation(
        *(read_table(spark, tables_dir, t) for t in ("stock_counts", "purchases", "retail_sales", "purchase_prices")))


def sale_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sale earned at the unit cost of the latest delivery before it."""
    return margins.sale_margins(read_table(spark, tables_dir, "retail_sales"), read_table(spark, tables_dir, "purchases"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each product will sell next month, with the error of recent forecasts."""
    return planning.demand_forecast(read_table(spark, tables_dir, "retail_sales"))


def products_ordered_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that at least ten purchase orders contain."""
    return planning.products_ordered_together(read_table(spark, tables_dir, "purchases"))


def fewest_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Few vendors that together can supply every product bought."""
    return planning.fewest_vendors(*(read_table(spark, tables_dir, t) for t in ("purchases", "purchase_prices", "vendor_offers")))


def purchase_price_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid against listed unit cost per vendor and month."""
    return sourcing.purchase_price_variance(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "purchase_prices"))


def sourcing_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought products that another vendor lists cheaper."""
    return sourcing.sourcing_alternatives(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "purchase_prices"))


def vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean record per vendor number, from its names in all four tables."""
    t = read_raw_tables(spark, tables_dir)
    return sourcing.vendor_master(
        *[df.select("VendorNumber", "VendorName") for df in (t.purchases, t.purchase_prices, t.vendor_invoice)],
        t.retail_sales.select("VendorNo", "VendorName"))


def payables_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each vendor was owed at every month end, by age."""
    return sourcing.payables_aging(read_table(spark, tables_dir, "vendor_invoice"))


# -- streams -------------------------------------------------------------------------

def stream_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream retail_sales in, dropping repeats and quarantining bad lines; accepted lines."""
    from vendorscope.streaming.ingest import run_ingest
    path, base = stream_source(spark, tables_dir, "retail_sales")
    return run_ingest(spark, "retail_sales", path, stream_root(spark, "stream_sales_ingest", tables_dir), base)


def stream_purchase_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream purchases in, dropping repeats and quarantining bad lines; accepted lines."""
    from vendorscope.streaming.ingest import run_ingest
    path, base = stream_source(spark, tables_dir, "purchases")
    return run_ingest(spark, "purchases", path,
                      stream_root(spark, "stream_purchase_ingest", tables_dir), base)


def stream_daily_vendor_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-time sales per vendor from the sales stream."""
    from vendorscope.streaming.totals import run_daily_vendor_sales
    path, base = stream_source(spark, tables_dir, "retail_sales")
    return run_daily_vendor_sales(spark, path, stream_root(spark, "stream_daily_vendor_sales", tables_dir), base)


def stream_freight_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running freight total and invoice count per vendor from the invoice stream."""
    from vendorscope.streaming.totals import run_freight_totals
    path, base = stream_source(spark, tables_dir, "vendor_invoice")
    return run_freight_totals(spark, path, stream_root(spark, "stream_freight_totals", tables_dir), base)


def stream_invoice_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with what was delivered and what was billed for it, matched live from both streams."""
    from vendorscope.streaming.matching import run_invoice_matching
    lines, invoices = (stream_source(spark, tables_dir, name) for name in ("purchases", "vendor_invoice"))
    return run_invoice_matching(spark, lines, invoices, stream_root(spark, "stream_invoice_matching", tables_dir))


def incremental_summary_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor summary kept current by merging streamed purchase and sales batches."""
    from vendorscope.streaming import merge
    root = stream_root(spark, "incremental_summary_merge", tables_dir)
    for name in ("purchases", "retail_sales"):
        merge.merge_lines(spark, root, name, *stream_source(spark, tables_dir, name))
    t = read_raw_tables(spark, tables_dir)
    return merge.publish_summary(spark, root, t.purchase_prices, t.vendor_invoice)
