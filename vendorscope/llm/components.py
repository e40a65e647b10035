"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import delete_stored, store


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, over the links ``a[i]``-``b[i]``."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        for side in (x, y):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    child = root != np.arange(len(nodes))
    return nodes[child], nodes[root[child]]


def _stars_by_task(links: DataFrame) -> DataFrame:
    """Replace the links that each task holds by stars with the same components."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = local_stars(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return links.mapInArrow(shrink, "a long, b long")


def _state(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` in the links of long columns ``a`` and ``b``.

    Nodes that are their own root are not returned; links with a null count
    as absent.  Each round joins every node to the smallest neighbour it
    knows of, first upwards then downwards, until nothing changes.  The state
    is only the set of links, stored in the shared folder after each round,
    and no round gathers a node's neighbours in one place.
    """
    known = store(_stars_by_task(links.select("a", "b").where("a <> b")).distinct(), "links")
    seen = _state(known)
    while True:
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = (up.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct())
        now = store(down, "links")
        state = _state(now)
        delete_stored(known)
        known = now
        if state == seen:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
