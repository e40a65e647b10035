"""Exact top-k search by inner product over a bit-sliced index.

Vectors are turned into whole numbers.  The index holds them by attribute and
bit: one bitmap for each, with a bit per row.  A query's scores of all rows
are sums of such bitmaps, made by bitwise addition, and are themselves held as
bitmaps, one for each bit of the score.  The best rows then follow from the
most significant bitmap downward; rows tied at the end are taken by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.llm.common import store

RESULT = "query_id long, vec_id long, score long"


def _add(slices: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum numbers given as bitmaps of each weight: lists by power of two in, one bitmap each out.

    Three bitmaps of one weight become one of that weight and one of the next
    (a full adder), until a single one is left.
    """
    total, power = [], 0
    while any(k >= power for k in slices):
        here = slices.pop(power, [])
        above = slices.setdefault(power + 1, []) if len(here) > 1 else None
        while len(here) > 2:
            a, b, c = here.pop(), here.pop(), here.pop()
            odd = a ^ b
            above.append((a & b) | (odd & c))
            here.insert(0, odd ^ c)
        if len(here) == 2:
            a, b = here
            above.append(a & b)
            here = [a ^ b]
        total.append(here[0] if here else None)
        power += 1
    return total


class BitSlicedIndex:
    """Rows in ascending order of id; ``values`` are whole numbers, one line a row."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.rows = ids, len(ids)
        self.low = values.min(axis=0, initial=0)
        raised = (values - self.low).astype(np.uint64)  # never negative
        self.words = -(-self.rows // 64)
        self.valid = self._pack(np.ones((self.rows, 1), dtype=bool))[0]
        self.bits = [[] for _ in range(values.shape[1])]
        for k in range(int(raised.max(initial=0)).bit_length()):
            for d, bitmap in enumerate(self._pack((raised >> np.uint64(k)) & np.uint64(1))):
                self.bits[d].append(bitmap)
        self.top = raised.max(axis=0, initial=0)

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        """A bitmap of 64-bit words for each column of ``flags``."""
        packed = np.packbits(flags.astype(bool).T, axis=1, bitorder="little")
        out = np.zeros((len(packed), self.words * 8), dtype=np.uint8)
        out[:, : packed.shape[1]] = packed
        return out.view(np.uint64)

    def search(self, query: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, best first and ties by id.

        Negative weights are turned round: -w * x equals w * (top - x) less a
        constant, and top - x is the complement of x's bits less a constant.
        """
        slices: dict[int, list[np.ndarray]] = {}
        constant = int(query @ self.low)
        for d in np.flatnonzero(query):
            weight, planes = int(query[d]), self.bits[d]
            planes = planes[: int(self.top[d]).bit_length()]
            if weight < 0:
                constant += weight * ((1 << len(planes)) - 1)
            for b in range(abs(weight).bit_length()):
                if abs(weight) >> b & 1:
                    for p, bitmap in enumerate(planes):
                        slices.setdefault(b + p, []).append(bitmap if weight > 0 else ~bitmap)
        score = _add(slices)
        open_rows, taken, need = self.valid.copy(), np.zeros_like(self.valid), k
        if leave_out is not None:
            lo, hi = np.searchsorted(self.ids, [leave_out, leave_out + 1])
            for at in range(lo, hi):
                open_rows[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        for bitmap in reversed(score):
            if bitmap is None:
                continue
            high = open_rows & bitmap
            n = int(np.bitwise_count(high).sum())
            if n >= need:  # the best are all among these
                open_rows = high
            else:  # all of these are among the best
                taken |= high
                need -= n
                open_rows &= ~bitmap
        chosen = np.append(self._positions(taken), self._positions(open_rows)[:need])
        scores = np.full(len(chosen), constant, dtype=np.int64)
        for power, bitmap in enumerate(score):
            if bitmap is not None:
                scores += ((bitmap[chosen // 64] >> (chosen % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << power
        order = np.lexsort((self.ids[chosen], -scores))
        return self.ids[chosen][order], scores[order]

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        """Row numbers of the set bits, ascending."""
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        return words[row] * 64 + bit


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as longs; null if the vector or a component is null or not finite."""
    whole = F.transform(vector.cast("array<double>"), lambda x: F.when(
        x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * scale)))
    return F.when(F.size(vector) > 0, F.when(~F.exists(whole, lambda x: x.isNull()), whole))


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, scale: int = 64,
          index_rows: int = 65_536, query_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, and fewer only where there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and a row is no candidate for its own id.  Rows with a
    null key or vector, or a component that is null or not finite, take no
    part, and rows that repeat an id and vector count once.  Vectors must have
    one length.  The rows are cut into blocks of about ``index_rows``, the
    queries into blocks of about ``query_rows``; each task holds one of each.
    Only where that makes fewer tasks than the cluster has cores are the queries
    cut further, so the rows are copied once per ``query_rows`` queries or core.
    """
    rows = store(vectors.select(F.col(key).cast("long").alias("id"), quantised(F.col(vector), scale).alias("v"),
                                is_query.alias("q"))
                 .where("id IS NOT NULL AND v IS NOT NULL").dropDuplicates(["id", "v"]), "vectors")
    n, queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks = max(1, -(-n // index_rows))
    turns = max(1, -(-queries // query_rows), min(queries, -(-vectors.sparkSession.sparkContext.defaultParallelism // blocks)))

    def block(parts: int, name: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    index = rows.select(block(blocks, "row").alias("block"), every(turns).alias("turn"), "id", "v")
    asked = rows.where("q").select(every(blocks).alias("block"), block(turns, "query").alias("turn"), "id", "v")

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(own) and len(wanted):
            own = own.sort_by("id")
            values = own["v"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
            found = BitSlicedIndex(own["id"].to_numpy(), values)
            asked = wanted["v"].combine_chunks().flatten().to_numpy().reshape(len(wanted), -1)
            for q, v in zip(wanted["id"].to_numpy(), asked, strict=True):
                ids, scores = found.search(v, k, int(q))
                out.append((np.full(len(ids), q), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = index.groupBy("block", "turn").cogroup(asked.groupBy("block", "turn")).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
