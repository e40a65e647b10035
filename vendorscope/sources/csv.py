"""Loading purchase lines delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vendorscope.sources import store
from vendorscope.sources.schemas import PURCHASES


#: Stands for a missing value, which would otherwise be the same as empty text.
_NO_TEXT = "\x01"


def read_csv(spark: SparkSession, path: str, schema: T.StructType = PURCHASES,
             line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a header row using the declared schema (no inference).

    Empty fields are NULL, and quoted empty fields are empty text; quoted
    fields may hold commas and doubled quotes; timestamps are ISO text.
    Leading and trailing spaces in text are kept.  A value that does not fit
    its column fails the read (FAILFAST) instead of silently becoming NULL.
    Files are split over tasks unless ``line_breaks`` says that quoted fields
    may hold line breaks; then each file is one task.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", line_breaks)
            .option("nullValue", _NO_TEXT)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path))


def ingest_csv(spark: SparkSession, path: str, store_root: str, name: str = "purchases",
               schema: T.StructType = PURCHASES, line_breaks: bool = False) -> DataFrame:
    """Load CSV files into a typed Parquet table published under ``store_root``; return it."""
    slot = store.free_slot(spark, store_root)
    store.write_table(read_csv(spark, path, schema, line_breaks), slot, name)
    store.switch(spark, slot)
    return store.read_current(spark, store_root, name)
