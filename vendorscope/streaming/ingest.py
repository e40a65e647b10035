"""Continuous ingest of purchase and sales lines with de-duplication and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorscope.sources.ingest import quarantine_reason
from vendorscope.sources.schemas import LINE_IDS, RAW_SCHEMAS
from vendorscope.streaming.batches import read_batches, run_batches, unseen_lines, write_batch

#: The column whose month a line is filed under.
TIME_COLUMNS = {"purchases": "PODate", "retail_sales": "LoadedAt"}
_STATUS = [T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())]


def read_stream(spark: SparkSession, name: str, source: str, base_path: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of raw table ``name`` from ``source`` (a folder or a glob).

    The declared schema is imposed, so files are never inferred one by one.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stored_lines(spark: SparkSession, name: str, out_dir: str, status: str) -> DataFrame:
    """Lines the ingest stream wrote with ``status`` 'accepted' or 'quarantined', with their ``reason``."""
    rows = read_batches(spark, out_dir, T.StructType([*RAW_SCHEMAS[name].fields, *_STATUS]))
    return rows.where(F.col("status") == status).select(*RAW_SCHEMAS[name].fieldNames(), "reason")


def run_ingest(spark: SparkSession, name: str, source: str, work_dir: str, base_path: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """Ingest everything available now (resuming from the checkpoint) and return the accepted lines.

    Files may arrive in any order: a line is dropped only if its id was
    accepted or quarantined before, however old it is.
    """
    out, reason = f"{work_dir}/lines", quarantine_reason(name)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        new = unseen_lines(batch, batch_id, out, LINE_IDS[name], TIME_COLUMNS[name])
        status = F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
        write_batch(new.withColumns({"reason": reason, "status": status}), out, batch_id, "status", "month")

    run_batches(read_stream(spark, name, source, base_path, files_per_batch), f"{work_dir}/checkpoint", ingest)
    return stored_lines(spark, name, out, "accepted").drop("reason")


# Reference SQL (DuckDB dialect): the accepted lines once the whole table has streamed.
STREAM_SALES_INGEST_SQL = """
SELECT DISTINCT * FROM retail_sales
WHERE SalesQuantity IS NOT NULL AND SalesDollars IS NOT NULL AND SalesPrice IS NOT NULL"""

STREAM_PURCHASE_INGEST_SQL = """
SELECT DISTINCT * FROM purchases
WHERE PurchasePrice IS NOT NULL AND Quantity IS NOT NULL AND Dollars IS NOT NULL"""
