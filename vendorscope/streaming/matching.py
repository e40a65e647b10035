"""Live matching of purchase orders with the vendors' invoices.

Purchase lines arrive in the order of their order dates, invoices in that of
their invoice dates.  An order stays open until both streams are 30 days past
it: from then on neither a line nor an invoice in time can change it, so its
row is written once and forgotten.  Memory therefore holds about a month of
orders, however long the stream runs, and a stream that runs ahead only waits
for the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorscope.sources.schemas import RAW_SCHEMAS
from vendorscope.streaming.ingest import read_stream

ORDER = ["VendorNumber", "PONumber", "PODate"]
#: An invoice dated more than this many days after its order is late.
IN_TIME_DAYS = 30
#: An invoice in time may name an order of up to ``IN_TIME_DAYS`` before the newest one.  A day more
#: covers rows exactly as old and the shift of an hour where the session's time zone has summer time.
_WAIT = f"{IN_TIME_DAYS + 1} days"


def is_late() -> F.Column:
    """Whether an invoice came too late to count; one without a date did not."""
    return F.coalesce(F.col("InvoiceDate") > F.col("PODate") + F.make_dt_interval(F.lit(IN_TIME_DAYS)), F.lit(False))


def _timed(rows: DataFrame, column: str, wait: str) -> DataFrame:
    """``rows`` with a ``clock`` for streams, which lets go of what is older than ``wait``; tables ignore it.

    The raw dates have no time zone, which watermarks need, so they stay beside it unchanged.
    """
    return rows.withColumn("clock", F.col(column).cast("timestamp")).withWatermark("clock", wait)


def match_orders(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per order with a purchase line or an invoice in time: what was delivered, what was billed, and ``status``.

    Works on tables and on streams; a stream gives an order's row once it is
    closed.  Repeated lines and invoices count once.  Lines and invoices meet in one aggregation,
    which adds up before it shuffles, so an order with very many lines is no
    burden to a single task.
    """
    lines = _timed(lines.select(*ORDER, "PurchaseLineId", "Quantity", "Dollars"), "PODate", _WAIT).dropDuplicates(
        ["PurchaseLineId", "clock"])
    invoices = _timed(invoices.where(~is_late()), "PODate", _WAIT).dropDuplicates()
    billed = F.col("billed")
    rows = lines.select(*ORDER, "clock", "Quantity", "Dollars", F.lit(False).alias("billed")).unionByName(
        invoices.select(*ORDER, "clock", "Quantity", "Dollars", F.lit(True).alias("billed")))
    sums = rows.groupBy(*ORDER, "clock").agg(
        F.count_if(~billed).alias("n_lines"),
        F.sum(F.when(~billed, F.col("Quantity"))).alias("line_quantity"),
        F.sum(F.when(~billed, F.col("Dollars"))).cast("decimal(25,2)").alias("line_dollars"),
        F.count_if(billed).alias("n_invoices"),
        F.sum(F.when(billed, F.col("Quantity"))).alias("invoice_quantity"),
        F.sum(F.when(billed, F.col("Dollars"))).cast("decimal(25,2)").alias("invoice_dollars"))
    agree = (F.col("line_quantity") == F.col("invoice_quantity")) & (F.col("line_dollars") == F.col("invoice_dollars"))
    status = (F.when(F.col("n_invoices") == 0, "no_invoice").when(F.col("n_lines") == 0, "no_lines")
              .when(agree, "matched").otherwise("mismatch"))
    return sums.withColumn("status", status).drop("n_lines", "clock")


def _append(stream: DataFrame, work_dir: str, table: str) -> None:
    """Add what is available now to ``table``, each row exactly once, going on where an earlier run stopped."""
    (stream.writeStream.format("parquet").outputMode("append").option("path", f"{work_dir}/{table}")
     .option("checkpointLocation", f"{work_dir}/checkpoint_{table}").trigger(availableNow=True).start().awaitTermination())


def closed_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rows of all orders that nothing can change any more."""
    raw = RAW_SCHEMAS["purchases"]
    empty = spark.createDataFrame([], T.StructType([raw[c] for c in [*ORDER, "PurchaseLineId", "Quantity", "Dollars"]]))
    schema = match_orders(empty, spark.createDataFrame([], RAW_SCHEMAS["vendor_invoice"])).schema
    return spark.read.schema(schema).parquet(f"{work_dir}/orders")


def late_invoices(spark: SparkSession, work_dir: str) -> DataFrame:
    """Invoices that came too late to count, each once."""
    return spark.read.schema(RAW_SCHEMAS["vendor_invoice"]).parquet(f"{work_dir}/late_invoices")


def run_invoice_matching(spark: SparkSession, lines: tuple[str, str | None], invoices: tuple[str, str | None],
                         work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Match everything available now and return the state of every order.

    ``lines`` and ``invoices`` are each a folder or glob of files and its base
    path.  Orders that are closed come from the table the stream wrote; those of
    the last month are still open and are matched from the newest raw rows,
    which the date filter selects inside the Parquet scan.  Orders without a
    date never close and are always read that way.  Invoices are taken to be
    dated no earlier than their order.
    """
    def stream(name: str, source: tuple[str, str | None]) -> DataFrame:
        return read_stream(spark, name, *source, files_per_batch).where("PODate IS NOT NULL")

    billed = stream("vendor_invoice", invoices)
    _append(match_orders(stream("purchases", lines), billed), work_dir, "orders")
    _append(_timed(billed.where(is_late()), "InvoiceDate", "1 day").dropDuplicates().drop("clock"), work_dir, "late_invoices")

    closed = closed_orders(spark, work_dir)
    long_ago = F.lit("0001-01-01").cast(closed.schema["PODate"].dataType)
    last = closed.agg(F.coalesce(F.max("PODate"), long_ago)).scalar()
    still_open = [spark.read.schema(RAW_SCHEMAS[name]).parquet(source[0]).where(F.col("PODate").isNull() | (F.col("PODate") > last))
                  for name, source in (("purchases", lines), ("vendor_invoice", invoices))]
    return closed.unionByName(match_orders(*still_open))


# Reference SQL (DuckDB dialect): every order once both tables have streamed.
STREAM_INVOICE_MATCHING_SQL = """
WITH delivered AS (
  SELECT VendorNumber, PONumber, PODate, COUNT(*) AS n, SUM(Quantity) AS q, SUM(Dollars) AS d
  FROM (SELECT DISTINCT * FROM purchases) GROUP BY ALL),
billed AS (
  SELECT VendorNumber, PONumber, PODate, COUNT(*) AS n, SUM(Quantity) AS q, SUM(Dollars) AS d
  FROM (SELECT DISTINCT * FROM vendor_invoice)
  WHERE InvoiceDate IS NULL OR PODate IS NULL OR InvoiceDate <= PODate + INTERVAL 720 HOUR GROUP BY ALL)
SELECT COALESCE(l.VendorNumber, i.VendorNumber) AS VendorNumber, COALESCE(l.PONumber, i.PONumber) AS PONumber,
       COALESCE(l.PODate, i.PODate) AS PODate, CAST(l.q AS BIGINT) AS line_quantity, l.d AS line_dollars,
       COALESCE(i.n, 0) AS n_invoices, CAST(i.q AS BIGINT) AS invoice_quantity, i.d AS invoice_dollars,
       CASE WHEN i.n IS NULL THEN 'no_invoice' WHEN l.n IS NULL THEN 'no_lines'
            WHEN l.q = i.q AND l.d = i.d THEN 'matched' ELSE 'mismatch' END AS status
FROM delivered l FULL JOIN billed i ON l.VendorNumber IS NOT DISTINCT FROM i.VendorNumber
  AND l.PONumber IS NOT DISTINCT FROM i.PONumber AND l.PODate IS NOT DISTINCT FROM i.PODate"""
