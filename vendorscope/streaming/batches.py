"""What a stream has written, kept by micro-batch.

A ``foreachBatch`` job writes each micro-batch under its number.  Spark replays
a batch with the same number and the same rows after a stop, so writing it
again replaces the earlier attempt and nothing counts twice.  Lines that were
delivered before are found by comparing a batch only with stored lines of the
same months, so the cost of a batch does not grow with the stream's age, and no
state is held in memory between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Store ``df`` as micro-batch ``batch_id`` below ``path``, instead of an earlier attempt at the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("batch_id", *partitions).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored micro-batches, with their ``batch_id``; ``schema`` names the other columns."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def unseen_lines(batch: DataFrame, batch_id: int, seen_path: str, key: str, time_column: str) -> DataFrame:
    """The lines of a micro-batch whose ``key`` no earlier batch had, each once, with their ``month``.

    Copies of a line repeat the whole row, so they share its month; a line
    without a date is compared with the other undated ones.
    """
    lines = batch.dropDuplicates([key]).withColumn(
        "month", F.coalesce(F.date_format(time_column, "yyyy-MM"), F.lit("none")))
    if batch_id == 0:
        return lines
    months = [r.month for r in lines.select("month").distinct().collect()]
    schema = T.StructType([batch.schema[key], T.StructField("month", T.StringType())])
    seen = read_batches(batch.sparkSession, seen_path, schema).where(
        (F.col("batch_id") < batch_id) & F.col("month").isin(months))
    return lines.join(seen.select(key), key, "left_anti")


def run_batches(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Pass everything available now to ``handle`` batch by batch, going on where an earlier run stopped."""
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
     .trigger(availableNow=True).start().awaitTermination())
