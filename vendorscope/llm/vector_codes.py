"""Compressing vectors to a few code bytes with codebooks learned over the whole table.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  The nearest entry is found by slicing
and intersecting: a codebook keeps its entries sorted along every dimension,
with a bitmask of all entries up to each place.  The distance to one entry
gives a radius; in every dimension two masks tell which entries lie within it,
and only entries in all of these slices are compared exactly.

Everything is done in whole numbers, so neither the order of the rows nor the
number of tasks changes a codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import store
from vendorscope.llm.vector_search import quantised

#: Components are held within this distance of 0, so that sums of squares fit a long.
LARGEST = 1 << 26
SUMS = "part int, entry int, place int, n long, total long"
CODES = "vec_id long, code string, error long, label {label}"


class Codebook:
    """The entries of one part, at most 64."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError(f"{len(entries)} entries do not fit a 64-bit mask")
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        none = np.zeros((1, entries.shape[1]), dtype=np.uint64)
        self.upto = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=0)])

    def distance(self, rows: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        """Squared distance of each row to its ``entry``."""
        apart = rows - self.entries[entry]
        return (apart * apart).sum(axis=1)

    def candidates(self, rows: np.ndarray) -> np.ndarray:
        """A mask for each row of the entries that may be nearest; the nearest one is always among them."""
        near = np.full(len(rows), np.iinfo(np.int64).max)
        for d in range(min(3, rows.shape[1])):  # the nearest of the entries next to the row in a few dimensions
            place = np.minimum(np.searchsorted(self.sorted[:, d], rows[:, d]), len(self.entries) - 1)
            near = np.minimum(near, self.distance(rows, self.order[place, d]))
        radius = np.sqrt(near).astype(np.int64) + 1
        mask = np.full(len(rows), ~np.uint64(0))
        for d in range(rows.shape[1]):
            low = np.searchsorted(self.sorted[:, d], rows[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], rows[:, d] + radius, side="right")
            mask &= self.upto[high, d] ^ self.upto[low, d]
        return mask

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each row, the first of equally near ones, and its squared distance."""
        mask = self.candidates(rows)
        best, at = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), dtype=np.int64)
        for entry in range(len(self.entries)):
            own = np.flatnonzero(mask >> np.uint64(entry) & np.uint64(1))
            distance = self.distance(rows[own], entry)
            nearer = distance < best[own]
            best[own[nearer]], at[own[nearer]] = distance[nearer], entry
        return at, best


def _components(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _per_batch(handle: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that skips batches without rows and passes the vectors as one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield handle(batch, _components(batch.column("v")))

    return run


def learn(rows: DataFrame, parts: int, entries: int, rounds: int) -> list[Codebook]:
    """Codebooks for the whole-number vectors ``v`` of ``rows``.

    Each starts as that part of the vectors with the smallest ``id``.  A round
    assigns every part to its nearest entry and moves the entry to the mean of
    its parts, rounded down; an entry without parts stays.  Only sums per
    entry reach the driver.
    """
    first = np.array([r.v for r in rows.orderBy("id", "v").limit(entries).select("v").collect()], dtype=np.int64)
    if not len(first):
        return []
    cuts = np.array_split(np.arange(first.shape[1]), parts)
    books = [Codebook(first[:, own]) for own in cuts]
    for _ in range(rounds):

        def add(batch: pa.RecordBatch, vectors: np.ndarray, books: list[Codebook] = books) -> pa.RecordBatch:
            out: list[np.ndarray] = []
            for part, (book, own) in enumerate(zip(books, cuts, strict=True)):
                x = vectors[:, own]
                at, _ = book.nearest(x)
                order = np.argsort(at, kind="stable")
                used, begins, n = np.unique(at[order], return_index=True, return_counts=True)
                total = np.add.reduceat(x[order], begins, axis=0)
                width = len(own)
                out.append(np.stack([np.full(total.size, part), np.repeat(used, width), np.tile(np.arange(width), len(used)),
                                     np.repeat(n, width), total.ravel()]))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                np.concatenate(out, axis=1), (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                names=["part", "entry", "place", "n", "total"])

        moved = [book.entries.copy() for book in books]
        sums = rows.select("v").mapInArrow(_per_batch(add), SUMS).groupBy("part", "entry", "place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        for r in sums.collect():  # at most one number for each component of the codebooks
            moved[r.part][r.entry, r.place] = r.total // r.n
        books = [Codebook(m) for m in moved]
    return books


def checksum(books: list[Codebook]) -> str:
    """SHA-256 of all components, by part, entry and place, as decimal numbers with commas between them."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, key: str, vector: str, label: str, parts: int = 8, entries: int = 16, rounds: int = 6,
             scale: int = 4096) -> DataFrame:
    """The code of every vector and how far it lies from what the code stands for.

    Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (the
    squared distance in whole numbers of 1/``scale``), ``label_error`` (the
    errors of all rows with the same label, null being one) and
    ``codebooks_sha256``.  Rows whose vector is null, empty, or holds a null or
    non-finite component are left out, as are those of another length than
    the vector with the smallest id.  Repeated rows count as often as they
    occur.  Components beyond ``LARGEST`` / ``scale`` count as that.
    """
    held: Column = F.transform(quantised(F.col(vector), scale), lambda x: F.least(F.greatest(x, F.lit(-LARGEST)), F.lit(LARGEST)))
    rows = store(vectors.select(F.col(key).cast("long").alias("id"), held.alias("v"), F.col(label).alias("label"))
                 .where("v IS NOT NULL"), "vectors")
    length = rows.select(F.min_by(F.size("v"), F.struct("id", "v"))).first()[0]
    rows = rows.where(F.size("v") == F.lit(length))
    books = learn(rows, parts, entries, rounds)
    cuts = np.array_split(np.arange(length or 0), parts)

    def encode(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.RecordBatch:
        found = [book.nearest(vectors[:, own]) for book, own in zip(books, cuts, strict=True)]
        digits = np.stack([at for at, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]),
             pa.array(sum(d for _, d in found)), batch.column("label")], names=["vec_id", "code", "error", "label"])

    kind = rows.schema["label"].dataType.simpleString()
    coded = store(rows.mapInArrow(_per_batch(encode), CODES.format(label=kind)), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(checksum(books)).alias("codebooks_sha256")))
