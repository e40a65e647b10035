"""The sliced global running sum against a sort done in Python."""

import random

from pyspark.sql import functions as F

from vendorscope.plans.ranking import _global_running_sum


def test_running_sum_matches_python_sort(spark):
    # Made-up spend per vendor: a third of the vendors share one amount, some
    # amounts are NULL, so ties and NULLs cross slice boundaries.
    rng = random.Random(3)
    rows = [(i, 100) if i % 3 == 0 else (i, None) if i % 17 == 0 else (i, rng.randint(0, 500))
            for i in range(1, 601)]
    df = spark.createDataFrame(rows, "VendorNumber bigint, spend bigint")
    order = [F.col("spend").desc_nulls_last(), F.col("VendorNumber").asc()]
    got = {r["VendorNumber"]: (r["rank"], r["running"], r["total"])
           for r in _global_running_sum(df, "spend", order, slices=5, with_total=True).collect()}
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = sum(s for _, s in rows if s is not None)
    running = 0
    for rank, (vendor, spend) in enumerate(ranked, start=1):
        running += spend or 0
        want_running = running if any(s is not None for _, s in ranked[:rank]) else None
        assert got[vendor] == (rank, want_running, total), vendor
