"""Materializing an intermediate result that several passes read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from vendorscope.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and continue from there.

    Used where a plan reads the same input in several passes (a threshold
    job, then the rows it cuts): the upstream work runs once, later passes
    read only the columns they need, and a lost executor recomputes from the
    files instead of from the raw lines.
    """
    path = f"{shared_dir(df.sparkSession)}/vendorscope/work/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
