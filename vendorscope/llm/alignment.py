"""Which tokens of two tokenizers stand for the same text, and how common each such pair is.

Both tokenizers cut a text into ranges of bytes.  Two tokens are linked where
their ranges overlap.  Documents are taken in blocks, and every pair of linked
ids gets a posting per block: a compressed bitmap of the documents that hold
it, and further bitmaps, one for each binary digit, of how often beyond once.
Counting a posting's bits says how many documents hold the pair; the sum over
all blocks goes back along the postings to the documents as a score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendorscope.llm.common import store
from vendorscope.llm.token_files import PartIds

#: A block holds at most so many documents: their places take 15 bits of a bitmap's words.
BLOCK_DOCS = 1 << 15
ROWS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pair long, n_docs long, posting binary")
FIELDS = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[t])
                    for n, t in (f.split() for f in ROWS.split(", "))])
SCORES = "block long, place int, n_best long, count_sum long"


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def token_bytes_a(tool: Tokenizer) -> list[bytes]:
    """What each id of a byte-level tokenizer stands for."""
    alphabet = byte_level_alphabet()
    special = tool.get_added_tokens_decoder()
    return [b"" if i in special else bytes(alphabet[c] for c in tool.id_to_token(i) or "") for i in range(tool.get_vocab_size())]


def token_bytes_b(tool: SentencePieceProcessor) -> list[bytes]:
    """What each id of a sentencepiece model stands for."""
    return [bytes([int(tool.id_to_piece(i)[3:5], 16)]) if tool.is_byte(i) else b"" if tool.is_control(i) or tool.is_unknown(i)
            else tool.id_to_piece(i).replace("▁", " ").encode() for i in range(tool.get_piece_size())]


class Aligner:
    """Both tokenizers with their tokens' bytes, and the text forms of their ids."""

    def __init__(self, a: str, b: bytes):
        tool = Tokenizer.from_str(a)
        tool.encode_special_tokens = True  # their names in a text are ordinary text
        self.a, self.b = PartIds(tool, "<u4"), SentencePieceProcessor(model_proto=b)
        self.bytes_a, self.bytes_b = token_bytes_a(tool), token_bytes_b(self.b)
        self.sizes = [np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b)]
        n_a, n_b = len(self.bytes_a), len(self.bytes_b)
        #: An id with what follows it: for A a comma or the bar before B's ids, for B a comma, a semicolon or the end.
        self.text = [b"%d%s" % (i, end) for n, ends in ((n_a, (b",", b"|")), (n_b, (b",", b";", b""))) for end in ends for i in range(n)]
        self.starts = np.cumsum([0, n_a, n_a, n_b, n_b])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text behind a blank; none where the text is empty or a tokenizer changes its bytes."""
        given = [f" {t}" if t else "" for t in texts]
        ids_a = [np.frombuffer(x, "<u4") for x in self.a.encode(given)]
        ids_b = [np.array(x, dtype=np.uint32) for x in self.b.encode([t or "" for t in texts], num_threads=1)]
        for i, t in enumerate(given):
            want = t.encode()
            if any(b"".join(map(names.__getitem__, ids[i].tolist())) != want for names, ids in (
                    (self.bytes_a, ids_a), (self.bytes_b, ids_b))):
                ids_a[i] = ids_b[i] = np.zeros(0, dtype=np.uint32)
        return ids_a, ids_b

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """For each text the numbers of A and B tokens, groups and links, and the groups' checksum; then all links.

        Links come as the number of their text and their pair of ids.  The texts are
        handled as one long row of bytes, where both tokenizers end a token
        at the end of each text.
        """
        ids_a, ids_b = self.encode(texts)
        n_a, n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (ids_a, ids_b))
        a, b = (np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int64) for ids in (ids_a, ids_b))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        marks = np.zeros(int(end_a[-1]) + 1 if len(a) else 0, dtype=np.uint8)
        marks[end_a] |= 1
        marks[end_b] |= 2
        marks = marks[np.flatnonzero(marks)]  # between two of these lies one link
        of_a, of_b = np.cumsum(marks & 1) - (marks & 1), np.cumsum(marks >> 1) - (marks >> 1)
        text = np.repeat(np.arange(len(texts)), n_a)[of_a]
        shared = marks == 3
        n_groups, n_links = np.bincount(text[shared], minlength=len(texts)), np.bincount(text, minlength=len(texts))
        last_a, last_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        last_a[of_a[shared]] = last_b[of_b[shared]] = True
        return ([n_a, n_b, n_groups, n_links], self._checksums(a, b, last_a, last_b, n_a, n_b), text,
                a[of_a] * len(self.bytes_b) + b[of_b])

    def _checksums(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray,
                   n_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b  # groups that have ended
        until_b = np.append(0, np.flatnonzero(last_b) + 1)  # B tokens of the first 0, 1, 2 ... groups
        until_a = np.append(0, np.flatnonzero(last_a) + 1)
        codes = np.zeros(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + until_b[before_a]] = a + self.starts[0 + last_a.astype(np.int64)]
        ends = np.cumsum(n_b)[n_b > 0] - 1
        kind = last_b.astype(np.int64)
        kind[ends] = 2
        codes[np.arange(len(b)) + until_a[before_b + 1] if len(b) else []] = b + self.starts[2 + kind]
        upto = np.append(0, np.cumsum(n_a + n_b)).tolist()
        return ["" if lo == hi else hashlib.sha256(b"".join(map(self.text.__getitem__, codes[lo:hi].tolist()))).hexdigest()
                for lo, hi in zip(upto[:-1], upto[1:], strict=True)]


@lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    """Kept between the tasks of a worker process."""
    return Aligner(a, b)


def postings(place: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The links of a block as one posting per pair: the pairs, how many documents hold each, and the bitmaps.

    A bitmap keeps only words of 16 documents with a bit set, each behind the
    place of the word (11 bits) and the number of the bitmap (5 bits).  Bitmap 0
    says which documents hold the pair; the others give the binary digits of
    how often a document does so beyond once.
    """
    links, times = np.unique(pair * BLOCK_DOCS + place, return_counts=True)
    pair, word = links // BLOCK_DOCS, links % BLOCK_DOCS >> 4
    found, bits = [pair << 16 | word], [np.uint32(1) << (links & 15).astype(np.uint32)]
    more, digit = np.flatnonzero(times > 1), 0
    while len(more):
        own = more[(times[more] - 1) >> digit & 1 > 0]
        digit += 1
        found.append((pair[own] << 16) | (digit << 11) | word[own])
        bits.append(bits[0][own])
        more = more[(times[more] - 1) >> digit > 0]
    key, bit = np.concatenate(found), np.concatenate(bits)
    order = np.argsort(key, kind="stable")
    key, bit = key[order], bit[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    words = np.bitwise_or.reduceat(bit, first) if len(first) else bit
    key = key[first]
    begins = np.flatnonzero(np.diff(key >> 16, prepend=-1))
    held = np.where(key >> 11 & 31, 0, np.bitwise_count(words))
    data = ((key & 0xFFFF).astype("<u4") << np.uint32(16)) | words.astype("<u4")
    offsets = np.append(begins, len(key)).astype(np.int32) * 4
    return (key[begins] >> 16, np.add.reduceat(held, begins).astype(np.int64) if len(begins) else held.astype(np.int64),
            pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))


def scores(posting: pa.ChunkedArray, count: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each document of a block that has links: its place, its links whose pair is ``best``, and the sum of their counts."""
    values = posting.to_pylist()
    words = np.frombuffer(b"".join(values), "<u4")
    owner = np.repeat(np.arange(len(values)), [len(v) // 4 for v in values])
    digit = (words >> np.uint32(27)).astype(np.int64)
    times = np.where(digit > 0, 1 << np.maximum(digit - 1, 0), 1)
    n_best, total, links = (np.zeros(BLOCK_DOCS, dtype=np.int64) for _ in range(3))
    for bit in range(16):
        own = np.flatnonzero(words >> np.uint32(bit) & np.uint32(1))
        place = (words[own] >> np.uint32(16) & np.uint32(0x7FF)).astype(np.int64) * 16 + bit
        for out, value in ((links, times[own]), (n_best, times[own] * best[owner[own]]), (total, times[own] * count[owner[own]])):
            out += np.bincount(place, value, BLOCK_DOCS).astype(np.int64)
    place = np.flatnonzero(links)
    return place, n_best[place], total[place]


def align_tokens(docs: DataFrame, key: str, text: str, a: str, b: bytes, block_chars: int = 8_000_000,
                 batch_chars: int = 500_000) -> DataFrame:
    """Align the tokens of every whole text under the tokenizers ``a`` (serialised, byte-level) and ``b`` (sentencepiece).

    Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``
    (stretches between bytes where both end a token), ``n_links`` (overlapping
    tokens), ``n_best`` (links whose pair of ids is in the most documents of
    all pairs with that id of ``a``, ties included), ``count_sum`` (over the
    links, the number of documents that hold the pair) and ``groups_sha256``.
    Both tokenizers see the text behind a blank.  Null and empty texts, and
    those of which a tokenizer changes bytes, have zeros and an empty
    checksum.  Rows that repeat count as documents of their own.

    A block of documents has about ``block_chars`` characters, so the postings
    of one block fit a task however large the table is.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(a, b), TaskContext.get().partitionId() << 32
        places, pairs, docs_held, chars = [], [], 0, 0

        def of(columns: dict[str, pa.Array | np.ndarray], n: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                               for f in FIELDS], schema=FIELDS)

        def end_block() -> Iterator[pa.RecordBatch]:
            pair, n_docs, posting = postings(np.concatenate(places), np.concatenate(pairs))
            if len(pair):
                yield of({"block": np.full(len(pair), block), "pair": pair, "n_docs": n_docs, "posting": posting}, len(pair))

        for batch in batches:
            texts = batch.column(1).to_pylist()
            turn = np.cumsum([len(t or "") for t in texts]) // batch_chars
            for k in np.unique(turn):
                own = np.flatnonzero(turn == k)
                for at in range(0, len(own), BLOCK_DOCS):
                    part = own[at : at + BLOCK_DOCS]
                    if docs_held and (chars >= block_chars or docs_held + len(part) > BLOCK_DOCS):
                        yield from end_block()
                        places, pairs, docs_held, chars, block = [], [], 0, 0, block + 1
                    counts, checksums, place, pair = aligner.align([texts[i] for i in part])
                    places.append(place + docs_held)
                    pairs.append(pair)
                    yield of({"block": np.full(len(part), block), "place": np.arange(docs_held, docs_held + len(part)),
                              "doc_id": batch.column(0).take(pa.array(part)), "groups_sha256": checksums,
                              **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts, strict=True))}, len(part))
                    docs_held += len(part)
                    chars += sum(len(texts[i] or "") for i in part)
        if docs_held:
            yield from end_block()

    def credit(rows: pa.Table) -> pa.Table:
        place, n_best, total = scores(rows["posting"], rows["n"].to_numpy(), rows["best"].to_numpy())
        return pa.table({"block": np.full(len(place), rows["block"][0].as_py()), "place": pa.array(place, pa.int32()),
                         "n_best": n_best, "count_sum": total})

    rows = store(docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(index, ROWS), "alignment")
    held = rows.where("pair IS NOT NULL")
    of_a = Window.partitionBy(F.floor(F.col("pair") / SentencePieceProcessor(model_proto=b).get_piece_size()))
    counts = (held.groupBy("pair").agg(F.sum("n_docs").alias("n"))
              .withColumn("best", (F.col("n") == F.max("n").over(of_a)).cast("long")))  # an id of A has at most B's ids beside it
    found = held.select("block", "pair", "posting").join(counts, "pair").groupBy("block").applyInArrow(credit, SCORES)
    return (rows.where("pair IS NULL").join(found, ["block", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
