"""The corpus stages, one after the other, over a small folder of tables."""

import random

import corpus_pipeline
from vendorscope.llm import mixing
from vendorscope.llm.common import read


def test_stages_keep_what_they_should(spark, scratch):
    rng = random.Random(9)
    # Made-up words of two made-up languages.
    words = {"xx": ["kano", "temi", "suro", "hapi", "mone", "raku"], "yy": ["grbld", "strvk", "plnch", "vrtsk", "zdrmn", "krchl"]}
    text = lambda lang, n=60: " ".join("".join(rng.choices(words[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang := rng.choice(["xx", "yy"])), lang, rng.choice(["a", "b", None])) for i in range(120)]
    copied, leaked = text("xx"), text("yy", 30)
    rows += [(200, copied, "xx", "a"), (201, copied, "xx", "b"), (202, copied + " ", None, "a"), (300, f"{text('yy')} {leaked} {text('yy')}", "yy", "a"),
             (400, "12345 67", "xx", "a"), (401, None, "xx", "a"), (402, "", "yy", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = read(spark, scratch, "documents")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        before = {r.doc_id for r in kept.collect()}
        kept = stage(spark, kept, scratch).checkpoint()
        assert kept.columns == docs.columns
        gone.append(before - {r.doc_id for r in kept.collect()})
    assert gone == [{400, 401, 402}, {201, 202}, {300}]

    mixed = corpus_pipeline.mix_sources(spark, kept, scratch)
    size = lambda df: {r.source: r.n for r in df.groupBy("source").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert mixed.columns == docs.columns and all(n <= 2 * size(kept)[s] for s, n in size(mixed).items())
    total = lambda df: df.select(mixing.word_count(df["text"]).alias("n")).groupBy().sum("n").first()[0]
    assert abs(total(mixed) / total(kept) - 1.5) < 0.05

    files = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    assert {r.doc_id for r in files} <= {r.doc_id for r in kept.collect()}
    assert [r.start for r in files] == [sum(r.n_tokens for r in files[:i]) for i in range(len(files))]
