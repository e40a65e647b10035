"""Approximate jobs stay within their stated error of the exact answer."""

import bisect
from collections import defaultdict

from vendorscope import jobs
from vendorscope.plans.profiling import THRESHOLD_COLUMNS


def test_approx_quantile_ranks_within_sketch_error(spark, mid_dir):
    clean = jobs.clean_rows(spark, mid_dir).select(*THRESHOLD_COLUMNS).collect()
    values = {c: sorted(float(r[c]) for r in clean if r[c] is not None) for c in THRESHOLD_COLUMNS}
    for r in jobs.approx_quantile_thresholds(spark, mid_dir).collect():
        vs = values[r["col_name"]]
        n = len(vs)
        at_most = bisect.bisect_right(vs, r["value"]) / n
        below = bisect.bisect_left(vs, r["value"]) / n
        # percentile_approx at accuracy 10000 keeps rank error under n / 10000.
        assert below - 1e-4 - 1 / n <= r["p"] <= at_most + 1e-4 + 1 / n, (r["col_name"], r["p"])


def test_approx_po_counts_within_relative_error(spark, mid_dir):
    purchases = spark.read.parquet(f"{mid_dir}/purchases.parquet").select(
        "VendorNumber", "PONumber").distinct().collect()
    exact = defaultdict(int)
    for r in purchases:
        if r["PONumber"] is not None:
            exact[r["VendorNumber"]] += 1
    got = {r["VendorNumber"]: r["n_orders"] for r in jobs.approx_po_counts(spark, mid_dir).collect()}
    assert set(got) == {r["VendorNumber"] for r in purchases}
    for vendor, n in got.items():
        # Sketch built for 2% standard error; allow five standard errors.
        assert abs(n - exact[vendor]) <= max(2, 0.10 * exact[vendor]), vendor


def test_binned_density_close_to_exact(spark, mid_dir):
    key = ("source", "col_name", "i")
    exact = {tuple(r[k] for k in key): r for r in jobs.kpi_density_curves(spark, mid_dir).collect()}
    approx = {tuple(r[k] for k in key): r for r in jobs.approx_density_curves(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    peaks = defaultdict(float)
    for (source, col, _), r in exact.items():
        peaks[(source, col)] = max(peaks[(source, col)], r["density"])
    for k, r in exact.items():
        assert approx[k]["x"] == r["x"], k
        assert abs(approx[k]["density"] - r["density"]) <= 0.01 * peaks[k[:2]], k
