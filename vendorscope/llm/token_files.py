"""Token ids in compact binary files: canonical Huffman codes in independent blocks.

Every id gets a code of at most ``MOST_BITS`` bits, shorter the more often it
occurs in the whole corpus.  Only the code lengths are stored; the codes
follow from them.  Each document is a block of its own: its codes one after
the other, and the bit offset of every ``STEP``-th id, from which a reader can
start.  The reader decodes from all those offsets at once with one table.

The files are Parquet tables, so Spark writes and reads them in any store:
``blocks`` (in ascending order of document id) and ``lengths``.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendorscope.llm.common import delete_stored, small_batches, store

MOST_BITS = 18
STEP = 64
#: Places where byte-level tokenizers always cut a text, so that frequent parts need encoding only once: behind a
#: run of Latin letters, before the blank behind a visible character, and between a single line end and a letter.
_LATIN = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}"
CUTS = ((rf"([{_LATIN}])([\x01-@\[-`{{-\x7F])", "\\1\0\\2"), (r"([\pL\pM\pN\pP\pS]) ", "\\1\0 "),
        (rf"([\x00!-~])\n([{_LATIN}])", "\\1\n\0\\2"))


#: Parts without white space inside, but for a blank in front.
ONE_LINE = r"^ ?[!-~\x{A1}-\x{167F}]+$"


class PartIds:
    """Remembers the ids of the parts that texts are cut into.

    Beyond ``limit`` parts, only those of the latest texts are kept.
    """

    limit = 250_000

    def __init__(self, tokenizer: Tokenizer, kind: str):
        self.tokenizer, self.kind = tokenizer, np.dtype(kind)
        self.line_end = tokenizer.encode("\n", add_special_tokens=False).ids
        special = [] if tokenizer.encode_special_tokens else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        #: Texts with one of these are encoded as a whole.
        self.whole = "|".join(["\\x00", *map(re.escape, special)])
        self.parts = pa.array([], pa.string())
        self.ids, self.lengths = np.zeros(0, self.kind), np.zeros(0, np.int64)

    def places(self, parts: pa.StringArray) -> np.ndarray:
        """Where each of the distinct ``parts`` stands in the memory; unknown ones are encoded and added."""
        if len(self.parts) > self.limit:
            at = pc.index_in(self.parts, value_set=parts).is_valid()
            kept = at.to_numpy(zero_copy_only=False)
            self.ids, self.lengths = self.ids[np.repeat(kept, self.lengths)], self.lengths[kept]
            self.parts = self.parts.filter(at)
        at = pc.index_in(parts, value_set=self.parts)
        new = parts.filter(at.is_null())
        lines = pc.match_substring_regex(new, ONE_LINE) if len(self.line_end) == 1 else pa.array(np.zeros(len(new), bool))
        out = at.fill_null(0).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(at.is_null())
        for own, encoded, where in ((new.filter(lines), self._lines, lines), (new.filter(pc.invert(lines)), self._texts, pc.invert(lines))):
            if len(own):
                ids, lengths = encoded(own.to_pylist())
                out[unknown[where.to_numpy(zero_copy_only=False)]] = len(self.parts) + np.arange(len(own))
                self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
                self.parts = pa.concat_arrays([self.parts, own])
        return out

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.kind, int(lengths.sum())), lengths

    def _lines(self, parts: list[str], together: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts without line ends, encoded as the lines of longer texts, which is faster."""
        ids, _ = self._texts(["\n".join(parts[i : i + together]) + "\n" for i in range(0, len(parts), together)])
        ends = ids == self.line_end[0]
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text: every distinct part is looked up once, then set in wherever it stands."""
        if not texts:
            return []
        column = pa.array(texts, pa.string())
        whole = np.flatnonzero(pc.match_substring_regex(column, self.whole))
        for pattern, replacement in CUTS:
            column = pc.replace_substring_regex(column, pattern, replacement)
        lists = pc.split_pattern(column, "\0")
        parts = lists.flatten().dictionary_encode()
        at = self.places(parts.dictionary)[parts.indices.to_numpy()]
        n = self.lengths[at]
        upto = np.cumsum(n)
        begins = (np.cumsum(self.lengths) - self.lengths)[at] - upto + n
        joined = self.ids[np.repeat(begins, n) + np.arange(upto[-1])].tobytes()
        cuts = (np.append(0, upto[np.cumsum(lists.value_lengths().to_numpy()) - 1]) * self.kind.itemsize).tolist()
        out = [joined[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for i in whole:
            out[i] = self._texts([texts[i]])[0].tobytes()
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, kind: str) -> tuple[Tokenizer, PartIds | None]:
    """Kept between the tasks of a worker process, which then knows the frequent words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tool = Tokenizer.from_str(tokenizer)
    return tool, PartIds(tool, kind) if splits_at_blanks(tool) else None


def splits_at_blanks(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer works on words with the blank before them, and changes no text first."""
    rules = json.loads(tokenizer.to_str())
    before = rules.get("pre_tokenizer") or {}
    return (rules.get("normalizer") is None and before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space") and before.get("use_regex", True))


def encode(text: Column, tokenizer: str, end_id: int, kind: str = "<u4", batch_chars: int = 2_000_000) -> Column:
    """The ids of each whole text as little-endian integers of NumPy type ``kind``, then ``end_id``.

    ``tokenizer`` is the serialised tokenizer.  Null counts as empty.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tool, words = _encoder(tokenizer, kind)
        end = np.array([end_id], dtype=kind).tobytes()
        for texts in batches:
            texts, out = ["" if t is None else t for t in texts], []
            turn = np.cumsum([len(t) for t in texts]) // batch_chars
            for k in np.unique(turn):
                part = [texts[i] for i in np.flatnonzero(turn == k)]
                out += words.encode(part) if words is not None else [
                    np.array(e.ids, dtype=kind).tobytes() for e in tool.encode_batch_fast(part, add_special_tokens=False)]
            yield pd.Series([o + end for o in out], dtype=object)

    return encoded(text)


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Bits of each id's code, none over ``most`` and as few in all as that allows; 0 for ids that don't occur.

    Package-merge: ``most`` times, neighbouring pairs of the cheapest entries
    are joined and sorted in among the ids; an id's length is the number of
    levels on which it is among the entries that are needed.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most:
        raise ValueError(f"{len(used)} ids need codes of more than {most} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, entries, is_leaf = [], leaves, np.ones(len(leaves), dtype=bool)
    for _ in range(most):
        levels.append(is_leaf)
        pairs = entries[: len(entries) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        order = np.argsort(merged, kind="stable")
        entries, is_leaf = merged[order], order < len(leaves)
    need = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        taken = int(is_leaf[:need].sum())
        lengths[used[:taken]] += 1
        need = 2 * (need - taken)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: in order of length, then id, each one more than the last."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widest = int(lengths.max(initial=0))
    step = np.uint64(1) << (widest - lengths[order]).astype(np.uint64)
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(step) - step) >> (widest - lengths[order]).astype(np.uint64)
    return codes


def write_blocks(blocks: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """For each block of ids: their codes in a row, and the bit offset of every ``STEP``-th of them."""
    n = np.array([len(b) for b in blocks], dtype=np.int64)
    ids = np.concatenate(blocks)
    bits = lengths[ids].astype(np.int64)
    upto = np.append(0, np.cumsum(bits))
    firsts = np.cumsum(n) - n
    begins = upto[firsts]
    size = -(-(upto[firsts + n] - begins) // 8)  # a block begins at a whole byte
    byte = np.append(0, np.cumsum(size))
    inside = upto[:-1] - np.repeat(begins, n)
    starts = inside + np.repeat(8 * byte[:-1], n)
    # each code is put into the 64-bit window that begins at its first byte
    shifted = codes[ids] << (64 - bits - starts % 8).astype(np.uint64)
    out = np.zeros(byte[-1] + 8, dtype=np.uint8)
    first = np.flatnonzero(np.diff(starts // 8, prepend=-1))
    for k in range((MOST_BITS + 14) // 8):  # a code touches so many bytes at most
        part = ((shifted >> np.uint64(56 - 8 * k)) & np.uint64(255)).astype(np.uint8)
        if len(first):
            out[starts[first] // 8 + k] |= np.bitwise_or.reduceat(part, first)
    data, steps = out.tobytes(), -(-n // STEP)
    offsets = inside[(np.arange(len(ids)) - np.repeat(firsts, n)) % STEP == 0].astype("<u4").tobytes()
    to = 4 * np.append(0, np.cumsum(steps))
    return ([data[a:b] for a, b in zip(byte[:-1], byte[1:], strict=True)],
            [offsets[a:b] for a, b in zip(to[:-1], to[1:], strict=True)])


class Decoder:
    """Turns blocks back into ids with one table that maps the next ``MOST_BITS`` bits to an id and its length."""

    def __init__(self, lengths: np.ndarray):
        self.width = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        times = 1 << (self.width - lengths[order].astype(np.int64))
        self.ids = np.repeat(order, times).astype("<u4")
        self.ids = np.append(self.ids, np.zeros((1 << self.width) - len(self.ids), dtype="<u4"))
        self.bits = lengths[self.ids].astype(np.int64)

    def read(self, blocks: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
        """The ids of each block, given as number of ids, codes and offsets."""
        begins = np.cumsum([0] + [len(codes) for _, codes, _ in blocks])
        data = np.frombuffer(b"".join(codes for _, codes, _ in blocks) + bytes(8), dtype=np.uint8)
        at = np.concatenate([np.frombuffer(o, "<u4").astype(np.int64) + 8 * b
                             for (_, _, o), b in zip(blocks, begins, strict=False)] or [np.zeros(0, np.int64)])
        out = np.zeros((len(at), STEP), dtype="<u4")
        for k in range(STEP):  # one id from every offset; those past a block's end are cut off below
            byte = np.minimum(at >> 3, len(data) - 4)
            window = (data[byte].astype(np.int64) << 24 | data[byte + 1].astype(np.int64) << 16
                      | data[byte + 2].astype(np.int64) << 8 | data[byte + 3])
            slot = (window >> (32 - self.width - (at & 7))) & ((1 << self.width) - 1)
            out[:, k] = self.ids[slot]
            at += self.bits[slot]
        rows = np.cumsum([0] + [len(o) // 4 for _, _, o in blocks])
        return [out[rows[i] : rows[i + 1]].ravel()[:n] for i, (n, _, _) in enumerate(blocks)]


def write(docs: DataFrame, key: str, text: str, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write the files below the new folder ``path``.

    Documents stand in ascending order of ``key``, null first; repeated keys
    in the order of their ids' hash.  Null and empty texts hold ``end_id`` alone.
    """
    spark = docs.sparkSession
    ids_in_all = max(end_id + 1, Tokenizer.from_str(tokenizer).get_vocab_size())
    kind = "<u2" if ids_in_all <= 1 << 16 else "<u4"
    with small_batches(spark):
        ids = store(docs.select(F.col(key).cast("long").alias("doc_id"),
                                encode(F.col(text), tokenizer, end_id, kind).alias("ids")), "ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                own = np.bincount(np.frombuffer(b"".join(batch.column(0).slice(lo, 500).to_pylist()), kind))
                if len(own) > len(total):
                    total, own = own, total
                total[: len(own)] += own
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": at, "n": total[at]})

    counted = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"].to_numpy(dtype=np.int64)] = counted["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                own = [np.frombuffer(x.as_py(), kind) for x in part.column("ids")]
                packed, offsets = write_blocks(own, lengths, codes)
                n = np.array([len(x) for x in own], dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "before": before + np.cumsum(n) - n, "n_ids": n,
                    "codes": packed, "offsets": offsets})
                before += int(n.sum())

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    with small_batches(spark):
        (ids.repartitionByRange(*order).sortWithinPartitions(*order)
         .mapInArrow(pack, "doc_id long, before long, n_ids long, codes binary, offsets binary")
         .withColumn("file", F.spark_partition_id())
         .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/lengths")
    delete_stored(ids)


def read_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents below ``path``, decoded: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the number of ids in all documents before this one.  ``ids``
    are little-endian unsigned 32-bit integers, and ``ids_crc32`` is their
    checksum; without ``with_ids`` that column is null.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/lengths").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                part = batch.slice(lo, 500)
                ids = [x.tobytes() for x in decoder.read(list(zip(
                    *(part.column(c).to_pylist() for c in ("n_ids", "codes", "offsets")), strict=True)))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("file"), part.column("before"), part.column("n_ids"),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                     pa.array(ids if with_ids else [None] * len(ids), pa.binary())],
                    names=["doc_id", "file", "before", "n_tokens", "ids_crc32", "ids"])

    upto = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
    files = store(blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        "file", (F.sum("n").over(upto) - F.col("n")).alias("files_before")), "file-starts")
    return (blocks.mapInArrow(unpack, "doc_id long, file int, before long, n_tokens long, ids_crc32 long, ids binary")
            .join(files, "file")
            .select("doc_id", (F.col("files_before") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"))
