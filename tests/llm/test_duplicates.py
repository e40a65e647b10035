"""Near copies, components, repeated passages and benchmark passages against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from vendorscope.llm import components, decontaminate, repeats, simhash


def grouped(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 300), (300, 100), (500, 501), (5, 5)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    want = {n: r for n, r in grouped(links, {n for l in links for n in l}).items() if n != r}
    assert {r.node: r.root for r in got} == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_meeting_values_link_what_all_pairs_do():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.array([sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for _ in centres], dtype=np.uint64)
             for k in range(1, 7)]
    prints = np.unique(np.concatenate([centres, *[centres ^ f for f in flips]]))
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if np.bitwise_count(prints[i] ^ prints[j]) <= 4]
    want = grouped(pairs, range(len(prints)))
    for bits, most in ((8, 10**6), (14, 5000), (8, 2000)):  # the last two split large groups further
        owner, value, left = simhash._spread(prints, np.full(len(prints), 2), 0, bits)
        order = np.argsort(value, kind="stable")
        found = list(simhash.meet(value[order], left[order], prints[owner[order]], bits, most))
        a, b = (np.searchsorted(prints, np.concatenate(x)).tolist() for x in zip(*found, strict=True))
        assert grouped(list(zip(a, b, strict=True)), range(len(prints))) == want


def test_one_of_each_group_stays(spark):
    text = " ".join(random.Random(2).choices("abcdefghij", k=3000))
    rows = [(5, text), (3, text), (3, text), (9, text + " z"), (4, "other words here"), (None, text), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", F.lit("clash")).withColumn("a", F.lit(1))
    kept = simhash.one_of_each(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


def repeated_words(docs: list[list[str]], least: int) -> set[tuple[int, int]]:
    """Text and place of every word within ``least`` words that also stand in another text."""
    owners = {}
    for i, d in enumerate(docs):
        for k in range(len(d) - least + 1):
            owners.setdefault(tuple(d[k : k + least]), set()).add(i)
    return {(i, at) for i, d in enumerate(docs) for k in range(len(d) - least + 1)
            if len(owners[tuple(d[k : k + least])]) > 1 for at in range(k, k + least)}


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(4)
    unique = lambda n: [f"w{rng.random()}" for _ in range(n)]
    shared = [unique(n) for n in (50, 51, 70, 400)]
    docs = [unique(30) + shared[i % 4] + unique(20) for i in range(24)] + [unique(300), shared[3], ["a"] * 80, unique(49), []]
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(None, None)]
    least = 51
    want = repeated_words(docs, least)
    for parts in (1, 9):
        frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = repeats.repeated_passages(frame, "doc_id", "text", least).collect()
        assert {(r.doc_id, at) for r in got for at in range(r.start_word, r.end_word)} == want


def test_passages_end_where_similarly_hashed_words_differ(spark):
    known = {}
    for i in range(5000):  # two words whose hashes begin with the same 16 bits
        word = f"x{i}"
        other = known.setdefault(xxhash.xxh64_intdigest(word.encode()) >> 48, word)
        if other != word:
            break
    rng = random.Random(3)
    unique = lambda n: [f"w{rng.random()}" for _ in range(n)]
    docs = []
    for n in (50, 51, 52, 90):
        shared = unique(n)
        docs += [unique(60) + [w] + shared + [v] + unique(60) for w, v in ((word, other), (other, word))]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = repeats.repeated_passages(frame, "doc_id", "text", 51).collect()
    assert {(r.doc_id, r.start_word, r.n_words, r.other_id) for r in got} == {
        (i, 61, n, i ^ 1) for i, n in enumerate((50, 50, 51, 51, 52, 52, 90, 90)) if n > 50}


def test_passages_that_run_into_a_frequent_line(spark):
    rng = random.Random(8)
    unique = lambda n: [f"w{rng.random()}" for _ in range(n)]
    line = unique(30)
    docs = [unique(30) + line + unique(60) for _ in range(300)]
    for _ in range(20):  # before the line, behind it, and both with the line twice
        before, after = unique(25), unique(25)
        docs += [unique(9) + before + line + unique(50) for _ in range(2)] + [unique(50) + line + after + unique(9) for _ in range(2)]
        docs += [unique(60) + line + unique(7) + before + line + unique(45)]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = repeats.repeated_passages(frame, "doc_id", "text", 51).collect()
    assert {(r.doc_id, at) for r in got for at in range(r.start_word, r.end_word)} == repeated_words(docs, 51)
    assert all(r.other_id != r.doc_id for r in got)


def edits(piece: str, text: str) -> int:
    """Fewest edits between ``piece`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(piece, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_passages_within_the_edit_budget(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, words(25)) for i in range(6)] + [(6, None), (7, ""), (8, "short")]
    docs = []
    for i in range(60):
        passage = list(items[i % 6][1])
        for _ in range(i // 6):
            at = rng.randrange(len(passage))
            passage[at : at + 1] = rng.choice(["", "x", passage[at] + "y"])
        docs.append((i, f"{words(12).upper()}\n{''.join(passage)}!  {words(9)}"))
    docs += [(100, words(200)), (101, None), (102, "")]
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text",
                                      spark.createDataFrame(items, "item_id long, text string"), "item_id", "text",
                                      block_chars=500).collect()
    want = {}
    for d, t in docs:
        for i, p in items[:6]:
            n = edits(decontaminate.normalise(p), decontaminate.normalise(t))
            if n <= int(0.05 * len(decontaminate.normalise(p))):
                want[d, i] = n
    assert {(r.doc_id, r.item_id): r.edits for r in got} == want


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who am I?"), (2, "yes"), (3, "?!"), (4, "yes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So... who am I, then? Yes!"), (2, "yesterday who am it"), (3, "Yes")], "doc_id long, text string")
    got = decontaminate.find_passages(docs, "doc_id", "text", items, "item_id", "text").collect()
    assert {(r.doc_id, r.item_id, r.start, r.edits) for r in got} == {
        (1, 1, 3, 0), (1, 2, 17, 0), (1, 4, 17, 0), (3, 2, 0, 0), (3, 4, 0, 0)}
