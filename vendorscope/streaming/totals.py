"""Running totals from streams: freight per vendor, daily sales per vendor.

Each micro-batch is reduced to sums, which are stored under its number; the
totals are the sums of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.sources.schemas import columns
from vendorscope.streaming.batches import read_batches, run_batches, unseen_lines, write_batch
from vendorscope.streaming.ingest import read_stream

ON_TIME_DAYS = 8
_FREIGHT = columns(
    VendorNumber="bigint", FreightCost="decimal(25,2)", n_invoices="bigint")
_DAILY = columns(
    VendorNo="bigint", sale_day="date", n_lines="bigint", SalesQuantity="bigint",
    SalesDollars="decimal(25,2)", n_late="bigint")


def run_freight_totals(spark: SparkSession, source: str, work_dir: str, base_path: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Add new invoices to the freight totals per vendor; return the current totals.

    Every invoice row counts, repeats included.
    """
    out = f"{work_dir}/freight"

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("VendorNumber").agg(
            F.sum("Freight").cast("decimal(25,2)").alias("FreightCost"), F.count(F.lit(1)).alias("n_invoices")), out, batch_id)

    run_batches(read_stream(spark, "vendor_invoice", source, base_path, files_per_batch), f"{work_dir}/checkpoint", add)
    return read_batches(spark, out, _FREIGHT).groupBy("VendorNumber").agg(
        F.sum("FreightCost").cast("decimal(25,2)").alias("FreightCost"), F.sum("n_invoices").alias("n_invoices"))


def daily_sums(lines: DataFrame, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per vendor and sale day: sums over on-time lines, and the number of late ones.

    A line is late when it reached the warehouse after SalesDate + ``on_time_days`` days.
    """
    deadline = F.col("SalesDate") + F.make_dt_interval(F.lit(on_time_days))
    on_time = ~F.coalesce(F.col("LoadedAt") > deadline, F.lit(True))
    return lines.groupBy("VendorNo", F.to_date("SalesDate").alias("sale_day")).agg(
        F.count_if(on_time).alias("n_lines"), F.sum(F.when(on_time, F.col("SalesQuantity"))).alias("SalesQuantity"),
        F.sum(F.when(on_time, F.col("SalesDollars"))).cast("decimal(25,2)").alias("SalesDollars"),
        F.count_if(~on_time).alias("n_late"))


def daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per vendor and sale ``day``: the totals so far and ``n_late``, the late lines left out of them."""
    return read_batches(spark, f"{work_dir}/sums", _DAILY).groupBy("VendorNo", F.col("sale_day").alias("day")).agg(
        F.sum("n_lines").alias("n_lines"), F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("SalesDollars").cast("decimal(25,2)").alias("SalesDollars"), F.sum("n_late").alias("n_late"))


def run_daily_vendor_sales(spark: SparkSession, source: str, work_dir: str, base_path: str | None = None,
                           files_per_batch: int | None = None, on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Add new sales lines to the daily totals per vendor; return those of days with an on-time line.

    A day closes once a line arrives that was loaded ``on_time_days`` days
    after it began: from then on its lines are late.  The batch with that line
    writes the day's totals to the table ``closed``, once.  A line that is
    delivered again counts once, and files may arrive in any order.
    """
    clock = columns(
    loaded="timestamp_ntz")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = unseen_lines(batch, batch_id, f"{work_dir}/seen", "SalesLineId", "LoadedAt").persist()
        write_batch(daily_sums(new, on_time_days), f"{work_dir}/sums", batch_id)
        write_batch(new.select("SalesLineId", "month"), f"{work_dir}/seen", batch_id, "month")
        write_batch(new.agg(F.max("LoadedAt").cast("timestamp_ntz").alias("loaded")), f"{work_dir}/clock", batch_id)
        new.unpersist()
        latest = read_batches(spark, f"{work_dir}/clock", clock).where(F.col("batch_id") <= batch_id).agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("loaded"))).alias("before"), F.max("loaded").alias("now"))
        closes = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(on_time_days))
        closed = daily_totals(spark, work_dir).crossJoin(F.broadcast(latest)).where(  # one row of two times
            (closes < F.col("now")) & F.coalesce(closes >= F.col("before"), F.lit(True)))
        write_batch(closed.drop("before", "now"), f"{work_dir}/closed", batch_id)

    run_batches(read_stream(spark, "retail_sales", source, base_path, files_per_batch), f"{work_dir}/checkpoint", add)
    return daily_totals(spark, work_dir).where("n_lines > 0").drop("n_late")


# Reference SQL (DuckDB dialect): the totals once the whole stream has been read.
STREAM_FREIGHT_TOTALS_SQL = """
SELECT VendorNumber, SUM(Freight) AS FreightCost, COUNT(*) AS n_invoices
FROM vendor_invoice GROUP BY VendorNumber"""

STREAM_DAILY_VENDOR_SALES_SQL = """
SELECT VendorNo, CAST(SalesDate AS DATE) AS day, COUNT(*) AS n_lines,
       CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity, SUM(SalesDollars) AS SalesDollars
FROM (SELECT DISTINCT * FROM retail_sales)
WHERE LoadedAt <= SalesDate + INTERVAL 8 DAY
GROUP BY VendorNo, day"""
