"""Near-duplicate texts by SimHash fingerprints that meet in the middle.

Two fingerprints that differ in at most four bits have a value between them
that lies within two bits of both.  So each fingerprint stands for all values
within two bits of it, equal values are brought together, and their owners are
linked.  To keep the shuffle small, a fingerprint travels once per distinct
leading part of its values; the rest of each value is spelled out where it
arrives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import store
from vendorscope.llm.components import connected_components, local_stars

SEED = 42
#: Values that one step spells out at once; larger groups are split by further bits.
MOST_VALUES = 2_000_000


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if over half of their hashes have it.

    Words are split at ASCII blanks and ASCII letters lower-cased.  A text with
    fewer words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The 64-bit fingerprint of each text as a long (see ``fingerprint_of``)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


@cache
def _masks(width: int, most: int) -> list[np.ndarray]:
    """For each number of set bits from 0 to ``most``: all values of ``width`` bits with that number."""
    return [np.array([sum(1 << b for b in bits) for bits in combinations(range(width), n)] or [], dtype=np.uint64)
            for n in range(most + 1)]


def _spread(prints: np.ndarray, left: np.ndarray, done: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values that ``width`` bits after the first ``done`` take if at most ``left[i]`` of them flip.

    Returns for each such value its fingerprint's position, the value, and how
    many flips are left for the bits behind it.
    """
    part = (prints >> np.uint64(64 - done - width)) & np.uint64((1 << width) - 1)
    owners, values, rest = [], [], []
    for flips, masks in enumerate(_masks(width, int(left.max(initial=0)))):
        able = np.flatnonzero(left >= flips)
        owners.append(np.repeat(able, len(masks)))
        values.append((part[able][:, None] ^ masks[None, :]).ravel())
        rest.append(np.repeat(left[able] - flips, len(masks)))
    return np.concatenate(owners), np.concatenate(values), np.concatenate(rest)


def _same_value(prints: np.ndarray, owner: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the owners of equal values, each to the next."""
    order = np.argsort(value)
    owner, value = owner[order], value[order]
    same = value[1:] == value[:-1]
    return prints[owner[1:][same]], prints[owner[:-1][same]]


def meet(part: np.ndarray, left: np.ndarray, prints: np.ndarray, done: int,
         most_values: int = MOST_VALUES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints that reach a common value.

    ``part`` (sorted) holds the first ``done`` bits of the values that a
    fingerprint still reaches with ``left`` flips in the other bits.  Equal
    parts are handled together, as many at once as ``most_values`` allows; a
    part with more values than that is split by its next bits.
    """
    free = 64 - done
    starts = np.flatnonzero(np.diff(part)) + 1
    starts = np.append(0, starts)[: len(part)]
    rows = np.diff(np.append(starts, len(part)))
    reach = np.cumsum([len(m) for m in _masks(free, int(left.max(initial=0)))])[left]
    values = np.where(rows > 1, np.add.reduceat(reach, starts) if len(part) else reach, 0)
    large = (values > most_values) & (free > 0)
    turn = np.where(large | (rows < 2), -1, np.cumsum(np.where(large, 0, values)) // most_values)
    turn = np.repeat(turn, rows)
    for k in np.unique(turn[turn >= 0]):
        at = np.flatnonzero(turn == k)
        owner, value, _ = _spread(prints[at], left[at], done, free)
        yield _same_value(prints[at], owner, (part[at][owner] << np.uint64(free)) | value if done else value)
    for lo, n in zip(starts[large], rows[large], strict=True):
        own, width = prints[lo : lo + n], min(8, free)
        owner, value, rest = _spread(own, left[lo : lo + n], done, width)
        order = np.argsort(value, kind="stable")
        deeper = (part[lo] << np.uint64(width)) | value[order]
        yield from meet(deeper, rest[order], own[owner[order]], done + width, most_values)


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints (column ``print``) within twice ``radius`` bits."""
    n = prints.count()
    bits = int(np.clip(np.ceil(np.log2(max(2, n))) - 2, 8, 30))  # groups stay about as large as n grows

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            owner, value, rest = _spread(own, np.full(len(own), radius), 0, bits)
            yield pa.RecordBatch.from_pydict(
                {"part": value.astype(np.int32), "left": rest.astype(np.int8), "print": own[owner].view(np.int64)})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
            part, left, own = (table.column(i).to_numpy() for i in range(3))
            for a, b in meet(part.astype(np.uint64), left, own.view(np.uint64), bits):
                differing = np.bitwise_count(a ^ b)
                near = (differing > 0) & (differing <= 2 * radius)
                a, b = local_stars(a[near].view(np.int64), b[near].view(np.int64))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

        held = None
        for batch in batches:  # sorted by part: the last part of a batch may go on in the next
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            part = held.column(0).to_numpy()
            ended = int(np.searchsorted(part, part[-1])) if len(part) else 0
            if ended:
                yield from linked(held.slice(0, ended))
                held = held.slice(ended)
        if held is not None and len(held):
            yield from linked(held)

    sent = prints.select("print").mapInArrow(send, "part int, left byte, print long")
    return (sent.repartition("part").sortWithinPartitions("part")
            .mapInArrow(gather, "a long, b long").where("a IS NOT NULL"))


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: its key, ``row_hash``, ``fingerprint``, ``component_id`` and ``group``.

    Texts whose fingerprints differ in at most ``max_bits`` bits (an even
    number) are linked; ``component_id`` is the smallest key reachable over
    links, the row's own included.  Null and empty texts have fingerprint zero
    and are linked like any other.  A null key stays null and never names a
    component unless no other key is in it; ``group`` tells components apart
    even then.  ``row_hash`` is ``row_hash(key, text)``.
    """
    if max_bits % 2 or max_bits < 0 or max_bits > 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    rows = store(docs.select(F.col(key).alias("doc_id"), row_hash(F.col(key), F.col(text)).alias("row_hash"),
                             fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    prints = store(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(_links(prints, max_bits // 2))
    grouped = store(prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")), "groups")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    names = grouped.join(smallest, "root").select("print", "component_id", F.col("root").alias("group"))
    return rows.join(names, "print").select(
        "doc_id", "row_hash", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "group")


def row_hash(key: Column, text: Column) -> Column:
    """128 bits that tell rows with another key or text apart, also where either is null."""
    return F.struct(F.xxhash64(key, text).alias("a"), F.xxhash64(F.lit("row"), text, key).alias("b"))


def one_of_each(docs: DataFrame, key: str, text: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest key stays.

    Null keys come last; between equal keys a hash of the text decides, and of
    rows that repeat both, one stays.
    """
    found = near_duplicates(docs, key, text, shingle, max_bits)
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash")).alias("first"))
    kept = first.select("first.row_hash.a", "first.row_hash.b")
    rows = docs.select(F.struct("*").alias("row"), row_hash(F.col(key), F.col(text)).alias("h"))
    rows = rows.select("row", "h.a", "h.b").join(kept, ["a", "b"], "left_semi")
    return rows.dropDuplicates(["a", "b"]).select("row.*")
