"""Stored tables with one fixed place each, replaced as a whole by every run.

A place has two slots, ``a`` and ``b``, and a small file ``current`` that names
the one readers use.  A run writes all its tables into the other slot, over
whatever an earlier or stopped run left there, and then switches ``current``
by an atomic rename.  So readers see either all tables of the last complete
run or all of the new one, a stopped run changes nothing for them, and the
storage used never exceeds two copies.

One run at a time may write to a place.  A reader may go on with what it
opened while the next run writes, but not through a second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SLOTS = ("a", "b")
CURRENT = "current"


def _path(spark: SparkSession, path: str):
    """The file system that holds ``path`` and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def current_slot(spark: SparkSession, root: str) -> str | None:
    """The slot below ``root`` that holds the last complete run's tables; None before the first."""
    fs, marker = _path(spark, f"{root.rstrip('/')}/{CURRENT}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        return f"{root.rstrip('/')}/{chr(stream.read())}"
    finally:
        stream.close()


def free_slot(spark: SparkSession, root: str) -> str:
    """The slot below ``root`` that the next run writes to."""
    used = current_slot(spark, root)
    return f"{root.rstrip('/')}/{SLOTS[1] if used and used.endswith(SLOTS[0]) else SLOTS[0]}"


def write_table(df: DataFrame, slot: str, name: str, sort_within: list[str] | None = None,
                split_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` of the free slot, over what a former run left there; return its folder."""
    out = df.sortWithinPartitions(*(split_by or []), *sort_within) if sort_within else df
    out.write.mode("overwrite").partitionBy(*(split_by or [])).parquet(f"{slot}/{name}")
    return f"{slot}/{name}"


def switch(spark: SparkSession, slot: str) -> None:
    """Make ``slot`` the one that readers use."""
    root, letter = slot.rsplit("/", 1)
    fs, new = _path(spark, f"{root}/next")
    stream = fs.create(new, True)
    stream.write(ord(letter))
    stream.close()
    java = spark.sparkContext._gateway
    option = getattr(java.jvm.org.apache.hadoop.fs, "Options$Rename")
    options = java.new_array(option, 1)
    options[0] = option.OVERWRITE
    files = java.jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(new, _path(spark, f"{root}/{CURRENT}")[1], options)


def read_current(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` of the last complete run; ``schema`` is needed only for a table that may have no files."""
    slot = current_slot(spark, root)
    if slot is None:
        raise FileNotFoundError(f"no complete run below {root}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(f"{slot}/{name}")
