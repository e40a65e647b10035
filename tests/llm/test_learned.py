"""Quality, language and personal-data models on small invented texts."""

import random
import re

import numpy as np
import pytest

from vendorscope.llm import language, personal_data, quality
from vendorscope.llm.common import held_out
from pyspark.sql import functions as F

WORDS = {"aa": "der die und nicht haus baum gehen".split(), "bb": "the of and house tree going with".split(),
         "cc": "que de los casa una por para".split()}


def prose(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(lang, 4 + i % 30, i), lang) for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !? 34", "cc"), (903, prose("aa", 5000, 1), None), (None, "the house", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, t string, l string").withColumn("score", F.lit("clash"))
    model = language.train(docs.where(~held_out(F.col("doc_id"))), "t", "l", "doc_id")
    got = {r.doc_id: r for r in docs.select("*", language.predict(F.col("t"), model).alias("p")).collect()}
    assert all(got[i].p.lang == lang for i, _, lang in rows)
    assert [got[i].p.lang for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r.p.score <= 1 for r in got.values()) and got[900].p.score == 0


def test_no_text_to_learn_from_leaves_all_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, t string, l string")
    model = language.train(docs, "t", "l", "doc_id")
    assert docs.select(language.predict(F.col("t"), model).alias("p")).first().p.lang == "und"


@pytest.mark.parametrize("n", [1, 2, 4, 7, 20])
def test_codewords_differ(n):
    assert len({tuple(c) for c in language.codewords(n)}) == n


def test_quality_separates_shouting_and_stutter_from_prose(spark):
    def text(i):
        words = prose("bb", 40, i)
        return words if i % 3 else words.upper().replace(" ", "!! ") if i % 2 else words.split()[0] + " go" * 60

    docs = spark.createDataFrame([(i, text(i), int(i % 3 > 0)) for i in range(300)], "doc_id long, t string, y int")
    weights = quality.train(docs.where("doc_id < 200"), "t", "y", "doc_id")
    new = docs.where("doc_id >= 200").select("y", quality.score(F.col("t"), weights).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.y == 1) for r in new)
    odd = spark.createDataFrame([(None,), ("",), ("x " * 50_000,)], "t string")
    assert all(0 <= r.s <= 1 for r in odd.select(quality.score(F.col("t"), weights).alias("s")).collect())
    none = quality.train(docs.limit(0), "t", "y", "doc_id")
    assert docs.select(quality.score(F.col("t"), none).alias("s")).first().s == 0.5


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns as plain regular expressions, with the checks of each kind."""
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1]))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and doubled % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_patterns_match_plain_expressions():
    parts = ["a", "@", ".", "-", "+", "1", "0", "25", " ", "(", ")", "_", "x@y.z", "4111111111111111", "\n", "1.2.3.4", "é"]
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_field_finds_a_second_mention_written_otherwise(spark):
    # invented numbers
    texts = [f"call +1555{i:07d} or 1555{i:07d} now" for i in range(40)] + ["order 15550000001 came", None, "", "no digits"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, t string")
    strong = personal_data.train(docs, "t", "doc_id")
    strong = personal_data.Field(strong.shapes, strong.other, strong.near, 12 * np.eye(5))
    got = docs.select("doc_id", personal_data.find(F.col("t"), strong).alias("p")).orderBy("doc_id").collect()
    assert got[0].p.spans == "phone:5:17,phone:21:32" and got[0].p.n_phone == 1 and got[0].p.n_added == 1
    assert [r.p.spans for r in got[40:]] == ["", "", "", ""]


def test_learned_field_finds_a_second_mention_without_its_plus(spark):
    # invented numbers
    texts = [f"call +1555{i:07d} or 1555{i:07d} now" for i in range(40)]
    texts += [f"ring +1 555 {i:03d} 4567 today, again: 1 555 {i:03d} 4567 today" for i in range(100, 140)]
    texts += [f"order 1666{i:07d} of {1990 + i % 30} came, order 1666{i:07d} went in 3 or 4 boxes of 20 30 {i % 9}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, t string")
    field = personal_data.train(docs, "t", "doc_id")
    got = docs.select("doc_id", personal_data.find(F.col("t"), field).alias("p")).orderBy("doc_id").collect()
    assert {r.p.spans for r in got[:40]} == {"phone:5:17,phone:21:32"}
    assert {r.p.spans for r in got[40:80]} == {"phone:5:20,phone:35:49"}
    assert {r.p.spans for r in got[80:]} == {""}
