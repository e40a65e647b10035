"""Top-k with a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, metric: str, keys: list[str], k: int = 10,
          descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``metric``, ties broken on ``keys`` ascending.

    Planned as TakeOrderedAndProject: every task keeps its own best ``k``
    rows and only those reach the final merge, so no global sort happens.
    """
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return df.orderBy(m, *[F.col(c).asc_nulls_first() for c in keys]).limit(k)
