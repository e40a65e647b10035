"""Vendor segments, product sets, vendor choice and stock-outs against plain loops and hand-worked rows."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vendorscope import jobs
from vendorscope.plans import planning, segments, stockouts


def assert_segment_laws(scorecard, got, most=4):
    kept = {r.VendorNumber: (math.log(r.TotalSalesDollars), r.ProfitMargin, r.StockTurnover) for r in scorecard
            if r.TotalSalesDollars and r.TotalSalesDollars > 0 and r.StockTurnover is not None}
    assert sorted(r.VendorNumber for r in got) == sorted(kept)
    for i, z in enumerate(segments.FEATURES):
        values = [v[i] for v in kept.values()]
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        for r in got:
            assert r[z] == pytest.approx((kept[r.VendorNumber][i] - mean) / sd if sd else 0, abs=1e-9)
    members = defaultdict(list)
    for r in got:
        members[r.segment].append([r[z] for z in segments.FEATURES])
    assert sorted(members) == list(range(1, min(most, len(set(kept.values()))) + 1))
    centres = {s: [sum(c) / len(m) for c in zip(*m)] for s, m in members.items()}
    assert [s for s, _ in sorted(centres.items(), key=lambda c: -c[1][0])] == sorted(members)
    for r in got:
        apart = {s: math.dist(c, [r[z] for z in segments.FEATURES]) for s, c in centres.items()}
        assert r.distance == pytest.approx(apart[r.segment], abs=1e-9) and r.distance <= min(apart.values()) + 0.001


@pytest.mark.parametrize("n,different", [(0, 1), (1, 1), (40, 3), (300, 300)])
def test_segments_keep_their_laws(spark, n, different):
    rng = random.Random(n)
    kinds = [(rng.uniform(1, 1e6), rng.gauss(20, 9), rng.uniform(0, 3)) for _ in range(different)]
    rows = [(i, *kinds[i % different]) for i in range(n)] + [(900, 0.0, 5.0, 1.0), (901, 7.0, 5.0, None), (902, None, 5.0, 1.0)]
    card = spark.createDataFrame(rows, "VendorNumber long, TotalSalesDollars double, ProfitMargin double, StockTurnover double")
    one, two = (segments.vendor_segments(card.repartition(k)).orderBy("VendorNumber").collect() for k in (1, 3))
    assert_segment_laws(card.collect(), one) if n else None
    assert len(one) == n and [(r.VendorNumber, r.segment) for r in one] == [(r.VendorNumber, r.segment) for r in two]


def test_segments_of_the_sample_vendors(spark, small_dir):
    assert_segment_laws(jobs.vendor_scorecard(spark, small_dir).collect(), jobs.vendor_segments(spark, small_dir).collect())


def test_product_sets_equal_counted_subsets(spark):
    rng = random.Random(4)
    orders = {(rng.randint(1, 3), i): rng.sample(range(8), rng.randint(1, 6)) for i in range(80)}
    lines = [(v, po, b) for (v, po), brands in orders.items() for b in [*brands, brands[0]]]
    got = {tuple(r.brands): r for r in planning.products_ordered_together(
        spark.createDataFrame(lines, "VendorNumber long, PONumber long, Brand long"), 10).collect()}
    count = Counter(s for brands in orders.values() for k in range(1, 7) for s in itertools.combinations(sorted(brands), k))
    want = {s: n for s, n in count.items() if len(s) > 1 and n >= 10}
    assert {s: r.n_orders for s, r in got.items()} == want and any(len(s) > 2 for s in want)
    for s, r in got.items():
        assert r.share == pytest.approx(want[s] / 80) and r.lift == pytest.approx(want[s] / 80 / math.prod(count[b,] / 80 for b in s))


def greedy(needed, can):
    """Vendors chosen one after the other, without any shortcut."""
    out, open_ = [], set(needed)
    while open_:
        vendor = min(can, key=lambda v: (-len(can[v] & open_), v))
        out.append((len(out) + 1, vendor, len(can[vendor] & open_)))
        open_ -= can[vendor]
    return out


@pytest.mark.parametrize("seed,at_once", [(1, 2), (2, 3), (3, 16)])
def test_chosen_vendors_equal_a_plain_greedy_run(spark, seed, at_once):
    rng = random.Random(seed)
    bought = [(rng.randint(1, 25), b) for b in range(120)] * 2
    offered = [(rng.randint(1, 30), rng.randint(0, 150)) for _ in range(200)]
    can = defaultdict(set)
    for v, b in bought + offered:
        can[v].add(b)
    frames = [spark.createDataFrame(rows, "VendorNumber long, Brand long") for rows in (bought, offered)]
    got = planning.fewest_vendors(*frames, at_once=at_once).orderBy("step").collect()
    assert [(r.step, r.VendorNumber, r.n_new) for r in got] == greedy(range(120), can)
    assert got[-1].share_covered == 1.0 and got[-1].n_covered == 120
    assert not planning.fewest_vendors(frames[0].limit(0), frames[1]).collect()


def test_many_vendors_are_settled_in_few_passes(spark):
    """Each of 300 vendors is the only one for a product of its own, and any two neighbours share one."""
    rows = [(v, b) for v in range(300) for b in (v, 1000 + v, 1000 + (v + 1) % 300)]
    can = defaultdict(set)
    for v, b in rows:
        can[v].add(b)
    spark.sparkContext.setJobGroup("few-passes", "choosing vendors")
    try:
        got = planning.fewest_vendors(spark.createDataFrame(rows, "VendorNumber long, Brand long")).orderBy("step").collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [(r.step, r.VendorNumber, r.n_new) for r in got] == greedy({b for _, b in rows}, can)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-passes")) < 25


def test_stock_out_periods_of_a_small_ledger(spark):
    """Store 1: 5 units on day 1, all sold by day 3, 4 more come on day 6 and go the same day, a count finds 2 on day 9."""
    def rows(values, schema):
        return spark.createDataFrame(values, schema)

    counts = rows([(1, 1, 7, "2024-01-01", 5), (2, 1, 7, "2024-01-09", 9), (3, 1, 7, "2024-01-09", 2), (4, 1, 7, "2024-01-05", None),
                   (5, 2, 7, "2024-01-04", 0)], "CountLineId long, Store long, Brand long, CountDate string, CountedQuantity long")
    bought = rows([(1, 1, 7, "2024-01-06 08:30:00", 4), (1, 1, 7, "2024-01-06 08:30:00", 4), (2, 1, 7, None, 50), (3, 3, 7, "2024-01-02", 1)],
                  "PurchaseLineId long, Store long, Brand long, ReceivingDate string, Quantity long")
    sold = rows([(1, 1, 7, "2024-01-02", 3), (2, 1, 7, "2024-01-03", 2), (3, 1, 7, "2024-01-06", 4), (4, 1, 7, "2024-01-10", 3),
                 (5, 1, 7, "2024-01-11", -2), (6, 9, 9, "2024-01-12", None)],
                "SalesLineId long, Store long, Brand long, SalesDate string, SalesQuantity long")
    got = {(r.Store, str(r.first_day), str(r.last_day), r.n_days, r.ongoing) for r in stockouts.stock_out_periods(counts, bought, sold).collect()}
    assert got == {(1, "2024-01-03", "2024-01-08", 6, False), (1, "2024-01-10", "2024-01-10", 1, False), (2, "2024-01-04", "2024-01-12", 9, True)}
    checked = stockouts.stock_count_reconciliation(counts, bought, sold, rows([(7, 2.5), (7, 3.0)], "Brand long, PurchasePrice double").withColumn(
        "PurchasePrice", F.col("PurchasePrice").cast("decimal(10,2)"))).collect()
    assert [(r.Store, str(r.count_date), r.received, r.sold, r.expected, r.counted, r.difference, float(r.value)) for r in checked] == [
        (1, "2024-01-09", 4, 9, 0, 2, 2, 5.0)]


@pytest.mark.parametrize("job", ["stock_count_reconciliation", "stock_out_periods"])
def test_stock_is_dealt_out_to_more_tasks_the_more_lines_there_are(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(stockouts, "LINES_A_TASK", 100, raising=False)
    lines = sum(jobs.read_table(spark, small_dir, t).count() for t in ("stock_counts", "purchases", "retail_sales"))
    plan = getattr(jobs, job)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(Store#\d+L?, Brand#\d+L?, (?:day#\d+, )?(\d+)\)", plan)]
    assert dealt and min(dealt) >= lines // 100
