"""Quality scores from a logistic regression over hashed word n-grams.

The model is learned with follow-the-regularised-leader updates, which keep
rare features at exactly zero, so a text is scored as a short sparse dot
product.  Training takes a bounded sample of labelled texts, split over a few
tasks whose weights are averaged; scoring reads every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import TokenHashes, bounded_sample, ngram_hashes

#: Words, and runs of symbols, each as one token.
TOKEN = re.compile(r"\w+|[^\w\s]+")
FEATURE_BITS = 18
#: Stands for a token that repeats one of the two before it.
REPEAT = np.uint64(0x5EED)


def features(text: str | None, hashes: TokenHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: its one- and two-word n-grams, scaled to length one.

    Feature 0 is the constant term, so a null or empty text has that one alone.
    A token that repeats one of the two before it counts as the same token
    whatever the word, so stuttering text looks alike in every language.
    """
    h = hashes.of(TOKEN.findall(text or ""))
    again = np.zeros(len(h), dtype=bool)
    again[1:] = h[1:] == h[:-1]
    again[2:] |= h[2:] == h[:-2]
    h[again] = REPEAT
    grams = np.concatenate([ngram_hashes(h, 1), ngram_hashes(h, 2)])
    index, counts = np.unique(grams >> np.uint64(64 - FEATURE_BITS), return_counts=True)
    values = np.sqrt(counts.astype(np.float64))
    values /= max(1e-9, float(np.sqrt(values @ values)))
    return np.append(index.astype(np.int64), 0), np.append(values, 1.0)


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float, beta: float,
          l1: float, l2: float) -> np.ndarray:
    """Weights after ``epochs`` passes of per-coordinate FTRL-proximal updates over ``rows``."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z_i, n_i):
        return np.where(np.abs(z_i) <= l1, 0.0,
                        -(z_i - np.sign(z_i) * l1) / ((beta + np.sqrt(n_i)) / alpha + l2))

    for _ in range(epochs):
        for index, values, label in rows:
            z_i, n_i = z[index], n[index]
            w = weights(z_i, n_i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            sigma = (np.sqrt(n_i + gradient**2) - np.sqrt(n_i)) / alpha
            z[index] = z_i + gradient - sigma * w
            n[index] = n_i + gradient**2
    return weights(z, n)


def train(labelled: DataFrame, text: str, label: str, key: str, max_rows: int = 20_000,
          rows_per_task: int = 5_000, epochs: int = 8, alpha: float = 0.5, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.5) -> np.ndarray:
    """Learn weights from ``labelled``; rows without a label of 0 or 1 are left out.

    ``max_rows`` bounds the sample (by a hash of ``key``), ``rows_per_task``
    how many texts one task learns from.  With no usable row all weights are
    zero and every text scores one half.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"),
                           F.col(label).cast("int").alias("y")).where("y IN (0, 1)")
    rows = bounded_sample(rows, F.col("k"), max_rows)
    groups = max(1, -(-rows.count() // rows_per_task))

    def fit(group: pa.Table) -> pa.Table:
        hashes = TokenHashes()
        seen = [(str(k), *features(t.as_py(), hashes), y.as_py())
                for k, t, y in zip(group["k"], group["t"], group["y"], strict=True)]
        seen.sort(key=lambda row: (row[0], row[3]))
        order = np.random.default_rng(7).permutation(len(seen))
        w = _ftrl([seen[i][1:] for i in order], epochs, alpha, beta, l1, l2)
        return pa.table({"w": [w.astype("<f4").tobytes()], "rows": pa.array([len(seen)], pa.int64())})

    # groups are named by value, so there are as many models however many partitions a shuffle has
    group = F.pmod(F.xxhash64("k"), F.lit(groups))
    parts = rows.withColumn("group", group).groupBy("group").applyInArrow(fit, "w binary, rows long").collect()
    if not parts:
        return np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    return np.average([np.frombuffer(p.w, "<f4") for p in parts], axis=0,
                      weights=[p.rows for p in parts]).astype(np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability, from 0 to 1, that a text is of label 1; null and empty texts get the base rate."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = TokenHashes()

        def one(t: str | None) -> float:
            index, values = features(t, hashes)
            return 1 / (1 + np.exp(-float(np.clip(weights[index] @ values, -35, 35))))

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return scored(text)
