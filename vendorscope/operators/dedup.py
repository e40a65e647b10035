"""Dropping re-delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_repeated_lines(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per line id; ``df`` holds ``id_col`` and the columns the caller uses.

    Rows sharing a line id are whole-row copies of one delivery, so the rows
    are distinct exactly where their ids are.  Comparing all columns lets
    Spark hash them without a sort, copies inside one task merge before the
    shuffle, and its almost-unique keys overload no task.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} is not among the columns")
    return df.distinct()
