"""Source mixing, token files, page text and vector search on small built rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vendorscope.llm import mixing, pages, token_files, vector_search
from vendorscope.llm.jobs import tokenizer_text


def level(sizes: dict, weights=(5, 2, 1), share=1.5, most=2) -> dict:
    """Targets by sharing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, open_ = {}, set(names)
    while True:
        left = share * sum(sizes.values()) - sum(full.values())
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return full | target
        full |= {s: most * sizes[s] for s in over}
        open_ -= over


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "b", "c", "ö", None] + ["hot"] * 5)) for i in range(1500)]
    rows += [(None, None, "a"), (7, "", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    once, again = ([(r.doc_id, r.source, *r.mix) for r in mixing.mix(docs.repartition(n), "doc_id", "text", "source").collect()]
                   for n in (3, 5))
    assert sorted(map(str, once)) == sorted(map(str, again)) and len(once) == len(rows)
    sizes = {s: sum(len((t or "").split()) for _, t, o in rows if o == s) for s in {r[2] for r in rows}}
    want = level(sizes)
    for s in sizes:
        own = [r for r in once if r[1] == s]
        assert {r[3] for r in own} == {sizes[s]} and own[0][4] == pytest.approx(want[s])
        assert abs(sum(r[2] * r[5] for r in own) - want[s]) <= 15.5 and max(r[5] for r in own) <= 2


def test_token_files_give_the_ids_back(spark, scratch):
    rng = random.Random(1)
    parts = [" ", "  ", "\n", " ", "a", "The", "'s", "don't", ".", ",", "é", " ", "12", "<|endoftext|>", "!!", "　"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", "long text " * 20_000]
    rows = [(rng.choice([i, 5, None]), t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    token_files.write(docs, "doc_id", "text", f"{scratch}/files", tokenizer_text(), end_id=2)
    got = token_files.read_ids(spark, f"{scratch}/files").orderBy("start").collect()
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array(tool.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes() for _, t in rows]
    key = lambda x: (x[0] is not None, x[0] or 0, x[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(
        ((k, i) for (k, _), i in zip(rows, ids, strict=True)), key=key)
    assert [r.doc_id or -1 for r in got] == sorted((r.doc_id or -1 for r in got))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in got)
    token_files.write(docs.limit(0), "doc_id", "text", f"{scratch}/none", tokenizer_text(), end_id=2)
    assert token_files.read_ids(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0] + [2**k for k in range(40)] + [0, 3])
    lengths = token_files.code_lengths(counts, 8)
    used = lengths[lengths > 0].astype(float)
    assert lengths.max() == 8 and (2.0**-used).sum() == 1 and (lengths > 0).tolist() == (counts > 0).tolist()
    assert token_files.code_lengths(np.array([1, 1, 2, 4]), 8).tolist() == [3, 3, 2, 1]


def test_short_paragraphs_stay_and_everything_around_goes():
    text = "The cat is on the mat and it was in the house of a man who had the key to it."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice"><p>{text}</p></div><article><h1>A &amp; B</h1><p><b>{text}<br><p>Yes.</p>
      <aside>{text}</aside><script>var a = "</p>";</script></article><div id=comments><p>{text}</p></div><footer>{text}</footer>"""
    assert pages.main_text(page) == f"A & B {text} Yes."
    assert [pages.main_text(p) for p in (None, "", "<", "<nav><a>x</a></nav>")] == ["", "", "", ""]


def test_vector_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 9)).tolist()
    vectors[50:90] = [vectors[40]] * 40  # ties
    rows = list(enumerate(vectors)) + [(500, None), (520, [float("nan")] * 9), (540, [None] * 9), (560, []), (None, vectors[0])]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "vec_id long, e array<double>").withColumn("id", F.lit("clash"))
    got = vector_search.top_k(frame, "vec_id", "e", F.col("vec_id") % 20 == 0, k=20, index_rows=150, query_rows=7).collect()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:20]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert vector_search.top_k(frame.limit(0), "vec_id", "e", F.lit(True)).count() == 0
