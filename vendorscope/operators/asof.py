"""Joining rows to what was last known on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_day(rows: DataFrame, history: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """``rows`` with ``value`` of the latest line of ``history`` with the same ``keys`` and a ``day`` not after theirs.

    ``history`` has at most one line per keys and day.  Only the different
    days of each key are put in order, so a key with very many rows costs no
    task more than one line a day; the rows then join on keys and day, which
    spreads them.  Rows without an earlier line, or without a day, keep NULL.
    """
    days = rows.where(F.col(day).isNotNull()).select(*keys, day).distinct()
    so_far = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    known = (days.join(history.select(*keys, day, value), [*keys, day], "full_outer")
             .withColumn(value, F.last(value, ignorenulls=True).over(so_far)))
    return rows.join(known, [*keys, day], "left")
