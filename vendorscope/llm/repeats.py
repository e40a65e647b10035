"""Long passages that several texts share, by a sparse suffix array.

Only suffixes that begin at content-selected positions are kept: where the
hash of a few words is the smallest within a window.  Texts that share a long
enough passage select the same positions in it.  The suffixes of all texts are
sorted together, neighbours are compared, and each match is extended to the
left and right word by word.  Where so many suffixes begin alike that
neighbours are not enough, all passages of the least length around them are
compared by their hashes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorscope.llm.common import MIX, TokenHashes, ngram_hashes, store

#: Words whose joint hash selects a position and begins the suffix.
GRAM = 12
#: How a word behind or before those is written: 32 bits of its hash, so that different ones pass for
#: equal once in four billion times.
WORD = ">u4"
#: A run of suffixes that begin alike is compared in parts of about so many, which bounds a task's memory.
PART = 20_000
#: The ranges that suffixes are dealt to come from about so many texts for each of them.
TEXTS_PER_RANGE = 20
SUFFIX = "suffix binary, left binary, doc_id long, nearest int, furthest int, places array<int>, range int"
ORDER = ["suffix", "left", "doc_id"]
FOUND = "doc_id long, start int, stop int, other_id long, window long"


def selected(grams: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions whose hash is the smallest of some ``window`` neighbouring ones, the first of equal ones.

    With each come the least and the most positions before it at which such a window begins.
    Hash and position are compared as one number; minima over 2, 4, 8 ...
    neighbours are built from one another.
    """
    low, width = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: len(low) - window + width], low[window - width :])
    low = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(low, prepend=-1))
    at = low[first]
    return at, at - np.append(first[1:], len(low)) + 1, at - first


def suffixes(text: str | None, words: TokenHashes, least: int) -> tuple[list, list, list, list, list]:
    """The kept suffixes of a text: words to the right, words to the left, the least and the most words by which
    a window that selects them begins before them, and where they stand.

    A suffix is written as the hash of its first ``GRAM`` words and four bytes
    for each further one, up to where the last window that selects it ends;
    the words to the left reach back to where the first such window begins.
    Zero bytes, which the shuffle compresses, stand for all others: the windows
    there select other suffixes.  A text that holds the same suffix between the
    same words several times gives it once, with all places.
    """
    h = words.of((text or "").split())
    window = least - GRAM + 1
    if len(h) < least:
        return [], [], [], [], []
    grams = ngram_hashes(h, GRAM)
    at, nearest, furthest = selected(grams, window)
    side = least - GRAM
    short = np.zeros(len(h) + 2 * side, dtype=WORD)
    short[side : side + len(h)] = np.maximum(h >> np.uint64(32), 1)
    around, away = np.lib.stride_tricks.sliding_window_view(short, side), np.arange(side)
    right = np.where(away < side - nearest[:, None], around[at + side + GRAM], 0).astype(WORD).tobytes()
    left = np.where(away < furthest[:, None], around[at][:, ::-1], 0).astype(WORD).tobytes()
    keys, size = grams[at].astype(">u8").tobytes(), side * np.dtype(WORD).itemsize
    own: dict[tuple[bytes, bytes, int, int], list[int]] = {}
    for i, (place, near, far) in enumerate(zip(at.tolist(), nearest.tolist(), furthest.tolist(), strict=True)):
        own.setdefault((keys[8 * i : 8 * i + 8] + right[size * i : size * (i + 1)], left[size * i : size * (i + 1)], near, far),
                       []).append(place)
    return *([k[part] for k in own] for part in range(4)), list(own.values())


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two lines of words share."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def _first_words(rows: pa.Table) -> np.ndarray:
    """The hash of the words that begin each suffix."""
    return np.frombuffer(b"".join(s[:8] for s in rows["suffix"].to_pylist()), ">u8")


def _around(rows: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words to the right and to the left of each suffix's first ones, and its text."""
    side = least - GRAM
    suffix = np.frombuffer(b"".join(rows["suffix"].to_pylist()), np.uint8).reshape(len(rows), -1)
    right = np.ascontiguousarray(suffix[:, 8:]).view(WORD)
    left = np.frombuffer(b"".join(rows["left"].to_pylist()), WORD).reshape(len(rows), side)
    return right, left, rows["doc_id"].fill_null(-1).to_numpy()


def _placed(rows: pa.Table, owner: np.ndarray, before: np.ndarray, after: np.ndarray, other: np.ndarray,
            window: np.ndarray | None = None) -> pa.RecordBatch:
    """Passages from ``before`` words before to ``after`` words behind every place of the suffixes ``owner``."""
    places = rows["places"].combine_chunks()
    held = places.value_lengths().to_numpy()
    times, firsts = held[owner], (np.cumsum(held) - held)[owner]
    upto = np.cumsum(times)
    at = places.flatten().to_numpy()[np.repeat(firsts - upto + times, times) + np.arange(times.sum())].astype(np.int64)
    spans = np.stack([np.repeat(rows["doc_id"].fill_null(-1).to_numpy()[owner], times), at - np.repeat(before, times),
                      at + np.repeat(after, times), np.repeat(other, times)])
    if window is None:
        spans = np.unique(spans, axis=1)
    last = pa.nulls(spans.shape[1], pa.int64()) if window is None else pa.array(np.repeat(window, times))
    return pa.RecordBatch.from_arrays([*(pa.array(x, kind) for x, kind in zip(
        spans, (pa.int64(), pa.int32(), pa.int32(), pa.int64()), strict=True)), last],
        names=["doc_id", "start", "stop", "other_id", "window"])


def compare(rows: pa.Table, least: int, reach: int) -> pa.RecordBatch:
    """Passages of at least ``least`` words that suffixes share with one of the ``reach`` next ones of other texts.

    ``rows`` are in suffix order.
    """
    key, (right, left, docs) = _first_words(rows), _around(rows, least)
    owner, before, after, other = [], [], [], []
    for step in range(1, min(reach, len(rows) - 1) + 1):
        i = np.arange(len(rows) - step)
        i = i[(key[i] == key[i + step]) & (docs[i] != docs[i + step])]
        to_left, to_right = _shared(left[i], left[i + step]), GRAM + _shared(right[i], right[i + step])
        long = to_left + to_right >= least
        for one, two in ((i[long], i[long] + step), (i[long] + step, i[long])):
            owner.append(one)
            other.append(docs[two])
            before.append(to_left[long])
            after.append(to_right[long])
    return _placed(rows, *(np.concatenate(x or [np.zeros(0, np.int64)]) for x in (owner, before, after, other)))


def _chained(words: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2 ... words of each line."""
    out = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    for k in range(words.shape[1]):
        value = (out[:, k] + words[:, k]) * MIX[0]
        out[:, k + 1] = value ^ (value >> np.uint64(29))
    return out


def compare_windows(rows: pa.Table, least: int, apart: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Passages around the suffixes whose windows of ``least`` words also stand in another text, however many there are.

    Every window of a text selects one suffix, so equal windows meet here if
    all suffixes that begin alike do.  Those marked ``apart`` may have others
    elsewhere: for them, the windows of a single text follow with their hash,
    and of each shared window one of the two smallest texts each.
    """
    right, left, docs = _around(rows, least)
    nearest, furthest = rows["nearest"].to_numpy().astype(np.int64), rows["furthest"].to_numpy().astype(np.int64)
    order = np.argsort(docs, kind="stable")
    times = (furthest - nearest + 1)[order]
    row = np.repeat(order, times)
    before = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    window = (_chained(left)[row, before] * MIX[1] ^ _chained(right)[row, least - GRAM - before]) * MIX[2] + _first_words(rows)[row]
    order = np.argsort(window, kind="stable")
    row, before, window = row[order], before[order], window[order]
    doc = docs[row]
    new = np.append(True, window[1:] != window[:-1])
    texts = np.flatnonzero(new | np.append(True, doc[1:] != doc[:-1]))  # where a text's entries for a window begin
    begins = np.flatnonzero(new[texts])
    several = np.diff(begins, append=len(texts)) > 1
    one, two = texts[begins], texts[np.minimum(begins + 1, len(texts) - 1)]
    number = np.cumsum(new) - 1
    shared = several[number]
    other = np.where(doc == doc[one][number], doc[two][number], doc[one][number])

    near, far, least_id = np.full(len(rows), least), np.full(len(rows), -1), np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(near, row[shared], before[shared])
    np.maximum.at(far, row[shared], before[shared])
    np.minimum.at(least_id, row[shared], other[shared])
    owner = np.flatnonzero(far >= 0)
    yield _placed(rows, owner, far[owner], least - near[owner], least_id[owner])

    sent = ~shared
    sent[one] = sent[two[several]] = True
    sent &= apart[row]
    row, before = row[sent], before[sent]
    yield _placed(rows, row, before, least - before, doc[sent], window[sent].view(np.int64))


def passages(rows: pa.Table, least: int, reach: int, begun: bool, goes_on: bool) -> Iterator[pa.RecordBatch]:
    """What suffixes in order share: few that begin alike are compared one by one, many by their windows.

    ``begun`` and ``goes_on`` tell that the first and the last run of suffixes that begin alike may have more elsewhere.
    """
    run = np.cumsum(np.diff(_first_words(rows), prepend=np.uint64(0)) != 0)
    run -= run[0]
    apart = (run == 0) & begun | (run == run[-1]) & goes_on
    size = np.bincount(run)[run]
    many = apart | (size > reach + 1)
    few = ~many & (size > 1)
    if few.any():
        yield compare(rows.filter(pa.array(few)), least, reach)
    if many.any():
        yield from compare_windows(rows.filter(pa.array(many)), least, apart[many])


def _place(suffix: bytes, left: bytes, doc_id: int | None) -> tuple[bytes, bytes, float]:
    """What orders suffixes as Spark does, null ids first."""
    return suffix, left, float("-inf") if doc_id is None else doc_id


def even_ranges(sample: DataFrame, parts: int) -> list[tuple[bytes, bytes, float]]:
    """Where all but the first of ``parts`` ranges begin that hold about equally many suffixes of ``sample``.

    Only these places reach the driver.  They decide how even the ranges are, never what is found.
    """
    ranges = (sample.select(*ORDER).repartitionByRange(parts, *ORDER).withColumn("part", F.spark_partition_id())
              .groupBy("part").agg(F.min(F.struct(*ORDER)).alias("low")))
    return sorted(_place(bytes(r.low.suffix), bytes(r.low.left), r.low.doc_id) for r in ranges.collect())[1:]


def repeated_passages(docs: DataFrame, key: str, text: str, least: int = 50, reach: int = 8) -> DataFrame:
    """Passages of at least ``least`` words that also stand in another text.

    One row per passage: ``doc_id``, ``start_word`` and ``end_word`` (counted
    from 0, end exclusive, words split at blanks), ``n_words``, and
    ``other_id``, the smallest id met that shares a part of it.  Overlapping
    matches are joined.  Every such passage is found, however many texts share
    a part of it; where more than ``reach`` other suffixes begin alike, by the
    hashes of its windows.  Rows that repeat an id count as one text; null and
    short texts have no passage.

    Suffixes are dealt to tasks by sorted ranges that also split equal ones,
    so a passage in very many texts is spread.  A few texts show where the
    ranges begin, so that the suffixes of all are selected only once.  Windows that may have copies in
    another range meet once more at the end, at most a few of each per range.
    """

    begins_at: list[tuple[bytes, bytes, float]] = []

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TokenHashes()
        for batch in batches:
            for lo in range(0, len(batch), 200):
                rows: tuple[list, ...] = ([], [], [], [], [], [])
                for k, t in zip(*batch.slice(lo, 200).columns, strict=True):
                    for to, new in zip(rows, (*(found := suffixes(t.as_py(), words, least)), [k.as_py()] * len(found[0])),
                                       strict=True):
                        to.extend(new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[0], pa.binary()), pa.array(rows[1], pa.binary()), pa.array(rows[5], pa.int64()),
                     pa.array(rows[2], pa.int32()), pa.array(rows[3], pa.int32()), pa.array(rows[4], pa.list_(pa.int32())),
                     pa.array([bisect_right(begins_at, _place(*row)) for row in zip(rows[0], rows[1], rows[5], strict=True)],
                              pa.int32())],
                    names=["suffix", "left", "doc_id", "nearest", "furthest", "places", "range"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begun = None, True
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not len(rows):
                continue
            key = _first_words(rows)
            ended = int(np.flatnonzero(key != key[-1]).max(initial=-1)) + 1
            goes_on = len(rows) - ended > PART
            done = len(rows) if goes_on else ended
            if done:
                yield from passages(rows.slice(0, done), least, reach, begun, goes_on)
                begun = goes_on
            held = rows.slice(done)
        if held is not None and len(held):
            yield from passages(held, least, reach, begun, True)

    texts = docs.select(F.col(key).cast("long"), F.col(text))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, TEXTS_PER_RANGE * parts / max(1, texts.count()))
    begins_at = even_ranges(texts.sample(share, seed=1).mapInArrow(select, SUFFIX), parts)
    found = store(texts.mapInArrow(select, SUFFIX).repartitionById(len(begins_at) + 1, "range").drop("range")
                  .sortWithinPartitions(*ORDER).mapInArrow(match, FOUND), "repeats")
    same = Window.partitionBy("window")
    across = (found.where("window IS NOT NULL").withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same)})
              .where("low < high").withColumn("other_id", F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))))
    spans = found.where("window IS NULL").drop("window").unionByName(across.select("doc_id", "start", "stop", "other_id"))
    so_far = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    spans = spans.groupBy("doc_id", "start", "stop").agg(F.min("other_id").alias("other_id"))
    begins = F.coalesce(F.col("start") > F.max("stop").over(so_far), F.lit(True)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(upto))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"),
                                              F.min("other_id").alias("other_id"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id"))
