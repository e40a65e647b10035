"""Finding benchmark passages inside texts, also when they were slightly edited.

If a passage of m characters occurs in a text with at most k edits, at least
m + 1 - q - k*q of its q-grams occur there too, on diagonals (position in the
text minus position in the passage) that lie at most k apart.  So the q-grams
that a text shares with a passage are counted in overlapping bands of
diagonals, bands below that number are dropped, and the others are verified by
an edit-distance alignment that stays inside the band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import store

NOT_A_WORD = re.compile(r"[\W_]+")
MATCH_SCHEMA = "doc_id long, item_id long, start long, edits int"
_SLOTS = 20  # bits of the table that says which q-grams can occur at all


def normalise(text: str | None) -> str:
    """Lower-case words with one blank between them; punctuation and line breaks don't count."""
    return NOT_A_WORD.sub(" ", (text or "").lower()).strip()


def qgrams(text: str, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` characters from each position on."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    n = len(points) - q + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(q):  # a polynomial in an odd number, taken modulo 2^64
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += points[k : k + n] + np.uint64(1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return h


def banded_edits(piece: str, text: str, diagonal: int, width: int, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``piece`` into some part of ``text``, and where that part ends.

    Only alignments on diagonals from ``diagonal`` to ``diagonal + width`` are
    tried.  None if all take more than ``most`` edits.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    shifts = np.arange(width + 1)
    row = np.where((diagonal + shifts >= 0) & (diagonal + shifts <= len(chars)), 0, most + 1)
    for i, c in enumerate(piece):
        at = diagonal + i + shifts  # the character of text that piece[i] meets on each diagonal
        inside = (at >= 0) & (at < len(chars))
        differs = np.ones(width + 1, dtype=np.int64)
        differs[inside] = chars[at[inside]] != ord(c)
        best = np.where(inside, row + differs, most + 1)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)  # piece[i] has no counterpart
        best = np.minimum.accumulate(best - shifts) + shifts  # characters of text without one
        row = best
        if row.min() > most:
            return None
    k = int(row.argmin())
    return (int(row[k]), diagonal + len(piece) + k) if row[k] <= most else None


class PassageIndex:
    """The q-grams of a bounded block of passages, with where they stand.

    Passages shorter than a q-gram are kept apart and looked for word by word.
    """

    def __init__(self, items: list[tuple[int, str]], q: int, error: float, piece: int):
        self.q = q
        self.short: dict[str, list[int]] = {}
        for item, text in items:
            if 0 < len(text) < q:
                self.short.setdefault(text, []).append(item)
        self.short_words = sorted({t.count(" ") + 1 for t in self.short})
        items = [i for i in items if len(i[1]) >= q]
        self.pieces = [(item, text[at : at + piece]) for item, text in items
                       for at in range(0, max(1, len(text) - piece // 2), piece // 2) if text]
        lengths = np.array([len(p) for _, p in self.pieces], dtype=np.int64)
        # the edit budget, but never so large that no shared q-gram is needed
        self.budget = np.maximum(0, np.minimum((error * lengths).astype(np.int64), (lengths - q) // q))
        self.needed = np.maximum(1, lengths + 1 - q - self.budget * q)
        grams = [qgrams(p, q) for _, p in self.pieces]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, dtype=np.int64)])
        grams = np.concatenate(grams or [np.zeros(0, dtype=np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.first = np.unique(grams[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(grams)))
        self.owner, self.place = owner[order], place[order]
        self.known = np.zeros(1 << _SLOTS, dtype=bool)
        self.known[(self.grams >> np.uint64(64 - _SLOTS)).astype(np.int64)] = True
        self.shift = int(np.ceil(np.log2(2 * (self.budget.max(initial=0) + 1))))  # a band has 2**shift diagonals

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item found in ``text`` (normalised): the fewest edits and where the match begins."""
        return self._search_short(text) | self._search_long(text)

    def _search_short(self, text: str) -> dict[int, tuple[int, int]]:
        """The short passages that occur in ``text`` as whole words, unchanged."""
        found: dict[int, tuple[int, int]] = {}
        words = text.split(" ") if self.short else []
        begins = [0, *accumulate(len(w) + 1 for w in words)]
        for n in self.short_words:
            for i in range(len(words) - n + 1):
                for item in self.short.get(text[begins[i] : begins[i + n] - 1], ()):
                    found.setdefault(item, (0, begins[i]))
        return found

    def _search_long(self, text: str) -> dict[int, tuple[int, int]]:
        grams = qgrams(text, self.q)
        at = np.flatnonzero(self.known[(grams >> np.uint64(64 - _SLOTS)).astype(np.int64)])
        slot = np.searchsorted(self.grams, grams[at])
        slot[slot == len(self.grams)] = 0
        hit = self.grams[slot] == grams[at] if len(self.grams) else np.zeros(0, dtype=bool)
        at, slot = at[hit], slot[hit]
        if not len(at):
            return {}
        n = self.count[slot]
        entry = np.repeat(self.first[slot] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        piece = self.owner[entry]
        longest = 1 << 32
        diagonal = np.repeat(at, n) - self.place[entry] + longest // 2
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for half in (0, (1 << self.shift) // 2):  # two layers of bands, shifted by half a band
            band, shared = np.unique(piece * longest + ((diagonal + half) >> self.shift), return_counts=True)
            for b in band[shared >= self.needed[band // longest]].tolist():
                k, low = b // longest, ((b % longest) << self.shift) - half - longest // 2
                item, passage = self.pieces[k]
                edits = self._verify(text, passage, low, int(self.budget[k])) if (k, low) not in tried else None
                tried.add((k, low))
                if edits and edits < found.get(item, (1 << 30, 0)):
                    found[item] = edits
        return found

    def _verify(self, text: str, passage: str, low: int, budget: int) -> tuple[int, int] | None:
        width = (1 << self.shift) - 1
        exact = text.find(passage, max(0, low), max(0, low + width + len(passage)))
        if exact >= 0:
            return 0, exact
        edits = banded_edits(passage, text, low, width, budget)
        return (edits[0], max(0, edits[1] - len(passage))) if edits else None


def find_passages(docs: DataFrame, key: str, text: str, passages: DataFrame, item_key: str, item_text: str,
                  q: int = 10, error: float = 0.05, piece: int = 400, block_chars: int = 1_000_000) -> DataFrame:
    """Pairs of a text and a passage that occurs in it: ``doc_id``, ``item_id``, ``start`` and ``edits``.

    Both sides are compared as lower-case words.  A passage counts as found if
    it occurs with at most ``error`` edits a character; of one longer than
    ``piece`` characters, half-overlapping pieces of that length are looked
    for, so an excerpt is found too.  ``start`` counts characters of the text
    as compared.  Passages shorter than ``q`` characters count only where they
    stand unchanged, as whole words.  Passages are indexed in blocks of about ``block_chars``
    characters, each held against all texts, so no more than a block is ever
    sent to the tasks at once.  Null and empty texts and passages match
    nothing; repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long"), F.col(text))
    items = passages.select(F.col(item_key).cast("long").alias("i"), F.col(item_text).alias("t")).where(
        "t IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = -(-total // block_chars)
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).collect()
        index = PassageIndex(sorted((r.i if r.i is not None else -1, normalise(r.t)) for r in own), q, error, piece)

        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(k.as_py(), item, at, edits) for k, t in zip(*batch.columns, strict=True)
                        for item, (edits, at) in index.search(normalise(t.as_py())).items()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.int32()))], names=["doc_id", "item_id", "start", "edits"])

        found = found.unionByName(store(texts.mapInArrow(search, MATCH_SCHEMA), "passages"))
    return found
