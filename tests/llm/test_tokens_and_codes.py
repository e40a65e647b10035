"""Token counts, tokenizer alignment and vector codes against plain loops over the same rows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vendorscope.llm import alignment, jobs, token_counts, vector_codes

# Made up for the tests.
TEXTS = [None, "", " ", "  two  blanks ", "plain words, and more plain words", "plain words", "line\nbreak\n\n and\ttab", "über Größe 日本語 🙂",
         "a▁b", "nul\0 byte", "<|endoftext|> </s> <s>", "it's they'll", "x" * 3000, "to be or not to be " * 400, "plain words"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i if i else None, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("batch_chars", [50, 10_000_000])
def test_token_counts_equal_encoded_lengths(docs, pieces, batch_chars):
    found = docs.coalesce(1).select(token_counts.count_tokens(F.col("text"), jobs.tokenizer_bytes(), batch_chars).alias("n")).collect()
    assert [r.n for r in found] == [len(pieces.encode(t or "")) for t in TEXTS]


def test_single_tokens_are_proven(pieces):
    whole = token_counts.whole_tokens(pieces)
    assert len(whole) > 10_000 and all(len(pieces.encode(w)) == 1 for w in list(whole)[:500])
    assert "<s>" not in whole


def links(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Numbers of tokens and groups, all links and the checksum, found by walking both token lists side by side."""
    alphabet = alignment.byte_level_alphabet()
    ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
    names = [[bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids[0]],
             [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
    if not text or any(b"".join(n) != f" {text}".encode() for n in names):
        return 0, 0, 0, [], ""
    found, groups, own, at, left = [], [], ([ids[0][0]], [ids[1][0]]), [0, 0], [len(names[0][0]), len(names[1][0])]
    while True:
        found.append((ids[0][at[0]], ids[1][at[1]]))
        step = min(left)
        left = [n - step for n in left]
        if left == [0, 0]:
            groups.append("|".join(",".join(map(str, x)) for x in own))
            own = ([], [])
        for side in (0, 1):
            if not left[side]:
                at[side] += 1
                if at[side] == len(ids[side]):
                    return len(ids[0]), len(ids[1]), len(groups), found, hashlib.sha256(";".join(groups).encode()).hexdigest()
                left[side] = len(names[side][at[side]])
                own[side].append(ids[side][at[side]])


@pytest.mark.parametrize("block_chars", [100, 10_000_000])
def test_alignment_equals_a_walk_along_the_tokens(docs, pieces, block_chars):
    a = Tokenizer.from_str(jobs.tokenizer_text())
    a.encode_special_tokens = True
    want = [links(t, a, pieces) for t in TEXTS]
    count = Counter(pair for w in want for pair in set(w[3]))
    best = {x: max(n for (y, _), n in count.items() if y == x) for x, _ in count}
    rows = [(i if i else None, *w[:3], len(w[3]), sum(count[p] == best[p[0]] for p in w[3]), sum(count[p] for p in w[3]), w[4])
            for i, w in enumerate(want)]
    got = alignment.align_tokens(docs, "doc_id", "text", jobs.tokenizer_text(), jobs.tokenizer_bytes(), block_chars, 60)
    assert Counter(map(tuple, got.collect())) == Counter(rows)
    assert sum(not w[3] for w in want) == 3  # null, empty, and the text whose character the model reads as a blank


def test_alignment_of_no_documents(docs):
    assert not alignment.align_tokens(docs.limit(0), "doc_id", "text", jobs.tokenizer_text(), jobs.tokenizer_bytes()).collect()


def test_postings_keep_how_often_a_document_holds_a_pair():
    place, pair = np.array([3, 3, 3, 3, 3, 40, 700, 700, 3]), np.array([5, 5, 5, 5, 5, 5, 5, 5, 9])
    pairs, docs, posting = alignment.postings(place, pair)
    assert (pairs.tolist(), docs.tolist()) == ([5, 9], [3, 1])
    at, best, total = alignment.scores(posting, np.array([10, 7]), np.array([1, 0]))
    assert (at.tolist(), best.tolist(), total.tolist()) == ([3, 40, 700], [5, 1, 2], [57, 10, 20])


def plain_codes(vectors: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    x = np.floor(scale * np.array([v for _, v, _ in vectors], dtype=np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(-1)
        at = apart.argmin(2)
        for p, k in np.ndindex(books.shape[:2]) if turn < rounds else ():
            own = x[at[:, p] == k, p]
            books[p, k] = own.sum(0) // len(own) if len(own) else books[p, k]
    return at, apart.min(2).sum(1), hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).round(1 if i % 3 else 3).tolist(), None if i % 5 == 0 else i % 3) for i in range(300)]
    vectors[40] = (40, vectors[3][1], 1)  # a repeated vector
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (904, [], 1),
           (905, [1.0] * 4, 1)]
    rows = spark.createDataFrame(vectors[::-1] + odd, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("other"))
    got = {r.vec_id: r for r in vector_codes.compress(rows, "vec_id", "embedding", "label", parts=4, entries=7, rounds=3, scale=100).collect()}
    exact = [(i, np.array(v, dtype=np.float32), label) for i, v, label in vectors]
    at, error, checksum = plain_codes(exact, 4, 7, 3, 100)
    by_label = Counter()
    for (_, _, label), e in zip(vectors, error):
        by_label[label] += int(e)
    assert {k: tuple(r)[1:] for k, r in got.items()} == {
        i: ("".join(f"{c:02x}" for c in at[i]), int(error[i]), by_label[label], checksum) for i, _, label in vectors}


def test_vector_codes_of_few_and_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None)], "vec_id long, embedding array<double>, label int")
    assert [(r.code, r.error) for r in vector_codes.compress(rows, "vec_id", "embedding", "label", parts=2).collect()] == [("0000", 0)] * 2
    assert not vector_codes.compress(rows.limit(0), "vec_id", "embedding", "label").collect()


def test_candidates_hold_the_nearest_entry_and_few_others():
    rng = np.random.default_rng(5)
    book = vector_codes.Codebook(rng.integers(-1000, 1000, (64, 3)))
    rows = rng.integers(-1000, 1000, (500, 3))
    apart = ((rows[:, None] - book.entries[None]) ** 2).sum(-1)
    mask = book.candidates(rows)
    assert all(int(m) >> k & 1 for m, k in zip(mask.tolist(), apart.argmin(1).tolist()))
    assert np.bitwise_count(mask).mean() < 32
    assert (book.nearest(rows)[0] == apart.argmin(1)).all()
