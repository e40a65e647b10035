"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit looks at
the character n-grams inside a text's words and says how strongly they speak
for a 1.  Decoding picks the codeword with the least loss over all bits, so a
few wrong bits do no harm; where the best two codewords are close, the text is
flagged as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import bounded_sample

UNDETERMINED = "und"
#: Runs of letters: word characters other than digits and the underscore.
LETTERS = re.compile(r"[^\W\d_]+")
BUCKET_BITS = 16
#: N-grams of one to so many characters.
ORDERS = 3


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """``n`` codewords as rows of 0 and 1.

    Up to seven languages get the exhaustive code: every way to split them in
    two is one bit.  More get random bits, eight for each doubling of the number, the
    best of several draws by the least distance between two words.
    """
    if n <= 7:
        splits = range(1, 1 << max(0, n - 1))
        return np.array([[(s >> k) & 1 for s in splits] for k in range(n)], dtype=np.int8).reshape(n, len(splits))
    rng = np.random.default_rng(seed)
    draws = [rng.integers(0, 2, (n, 8 * int(np.ceil(np.log2(n)))), dtype=np.int8) for _ in range(50)]
    return max(draws, key=lambda code: min(int((a != b).sum()) for a, b in combinations(code, 2)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # n-gram buckets x bits: log-odds that the bit is 1


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each bucket of character n-grams occurs in a text's words, one blank around each."""
    letters = f" {' '.join(LETTERS.findall((text or '').lower()))} "
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    if len(letters) > 2:
        h = np.zeros(len(points), dtype=np.uint64)
        for n in range(ORDERS):
            h = (h[: len(points) - n] + points[n:]) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
    return counts


def train(docs: DataFrame, text: str, lang: str, key: str, max_rows: int = 20_000) -> LanguageModel:
    """Learn the bit classifiers from the n-gram counts of ``docs`` with a known language.

    ``max_rows`` bounds the sample, which a hash of ``key`` picks.  Rows with a
    null text or language teach nothing.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l"))
    rows = bounded_sample(rows.where("t IS NOT NULL AND l IS NOT NULL"), F.col("k"), max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for t, l in zip(batch.column(0), batch.column(1), strict=True):
                counts[l.as_py()] = counts.get(l.as_py(), 0) + ngram_counts(t.as_py())
        for l, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"l": [l] * len(at), "bucket": at, "n": own[at]})

    found = (rows.select("t", "l").mapInArrow(count, "l string, bucket long, n long")
             .groupBy("l", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["l"].unique())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[np.searchsorted(languages, found["l"]), found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    share = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)  # each language counts alike
    code = codewords(len(languages))
    ones, zeros = code.T @ share, (1 - code.T) @ share
    bits = np.log(ones / code.sum(axis=0)[:, None]) - np.log(zeros / (1 - code).sum(axis=0)[:, None])
    return LanguageModel([str(l) for l in languages], code, np.ascontiguousarray(bits.T))


def predict(text: Column, model: LanguageModel, ambiguous_below: float = 0.6) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    A text that is null or has no letter gets ``und``, score 0 and is not
    ambiguous.  The loss of a codeword is the logistic loss of every bit's
    margin, weighted by how far the bit is from undecided; the score compares
    the losses, and below ``ambiguous_below`` the text is flagged.
    """
    signs = (2 * model.code - 1).astype(np.float64)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(t: str | None) -> tuple[str, float, bool]:
            counts = ngram_counts(t)
            total = counts.sum()
            if not total or not model.languages or not any(map(str.isalpha, t)):
                return UNDETERMINED, 0.0, False
            margins = 8 * (counts @ model.weights) / total
            weight = np.abs(margins) / max(1e-9, np.abs(margins).sum())
            loss = (np.logaddexp(0, -signs * margins) * weight).sum(axis=1) * len(margins)
            near = np.exp(loss.min() - loss)
            share = float(1 / near.sum())
            return model.languages[int(loss.argmin())], share, share < ambiguous_below

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predicted(text)
