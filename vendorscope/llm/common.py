"""Helpers the text operators share: stored intermediate tables, hashing and the held-out split."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.session import shared_dir

HELD_OUT_REMAINDER = 2


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name in the work folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Later passes read the files, so a lost executor never recomputes what came
    before, and the planner knows the real size of the table: it broadcasts
    the table in a join only when that size is below its limit.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in what is written meanwhile.

    Whole texts are large rows: batches of the usual size would take far more
    memory than the work on them needs.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def delete_stored(df: DataFrame) -> None:
    """Remove the files behind a table that ``store`` returned earlier in this run."""
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for file in df.inputFiles():
        path = hadoop.Path(file)
        path.getFileSystem(conf).delete(path, False)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def bounded_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if it has fewer), picked by a hash of ``key``.

    The same rows come out on every run.
    """
    total = df.count()
    if total <= most:
        return df
    buckets = 1 << 20
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(buckets)) < int(buckets * most / total))


class TokenHashes(dict):
    """Remembers the 64-bit hash of each token it was asked for, up to a bounded number."""

    limit = 300_000

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[token] = xxhash.xxh64_intdigest(token.encode("utf-8", "surrogatepass"))
        return value

    def of(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.uint64, count=len(tokens))


#: Odd 64-bit multipliers (from the golden ratio and two other irrational numbers) that mix hashes.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring hashes, in order."""
    out = hashes[: max(0, len(hashes) - n + 1)].copy()
    for k in range(1, n):
        out *= MIX[0]
        out ^= out >> np.uint64(29)
        out += hashes[k : len(hashes) - n + 1 + k]
    out *= MIX[1]
    out ^= out >> np.uint64(32)
    return out
