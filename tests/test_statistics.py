"""Statistics over built rows against NumPy and hand-worked figures."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorscope import jobs
from vendorscope.operators import stats
from vendorscope.operators.quantiles import approx_quantiles
from vendorscope.plans import profiling, segments


@pytest.fixture(scope="module")
def values():
    """Columns with far-off means, ties, gaps, a constant and nothing at all."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=2000)
    columns = {"a": x, "b": 1e9 + x * 3 + rng.normal(size=2000), "c": rng.integers(0, 5, 2000) * 1.0, "d": np.exp(2 * x),
               "same": np.full(2000, 0.1), "none": np.full(2000, np.nan)}
    for name in ("b", "c"):
        columns[name] = np.where(rng.random(2000) < 0.2, np.nan, columns[name])
    return columns


@pytest.fixture(scope="module")
def table(spark, values):
    rows = [tuple(None if math.isnan(v) else float(v) for v in row) for row in zip(*values.values())]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in values)).repartition(5)


def test_correlations_equal_numpy(table, values):
    got = {(r.col_x, r.col_y): r.r for r in stats.correlation_matrix(table, list(values)).collect()}
    assert len(got) == len(values) ** 2
    for (x, y), r in got.items():
        both = ~np.isnan(values[x]) & ~np.isnan(values[y])
        if {"same", "none"} & {x, y}:
            assert r is None
        else:
            assert r == got[y, x] == pytest.approx(np.corrcoef(values[x][both], values[y][both])[0, 1], rel=1e-9, abs=1e-12)


def test_correlation_leaves_out_rows_pair_by_pair(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (None, 9.0), (4.0, 4.0), (7.0, None)], "x double, y double")
    assert [r.r for r in stats.correlation_matrix(rows, ["x", "y"]).where("col_x != col_y").collect()] == pytest.approx([0.5, 0.5])
    assert [r.r for r in stats.correlation_matrix(rows.limit(0), ["x", "y"]).collect()] == [None] * 4


def test_density_equals_numpy(table, values):
    got = {}
    for r in stats.density_curve(table, list(values), points=50).collect():
        got.setdefault(r.col_name, {})[r.i] = r
    assert set(got) == {"a", "b", "c", "d"}
    for name, curve in got.items():
        v = values[name][~np.isnan(values[name])]
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min(), v.max(), 50)
        density = np.exp(-0.5 * ((np.linspace(0, v.max() - v.min(), 50)[:, None] - (v - v.min())) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert [curve[i].x for i in range(50)] == pytest.approx(x, rel=1e-12)
        digits = 1e-6 if name == "b" else 1e-9  # the deviation of values near 1e9 is itself known to fewer digits
        assert [curve[i].density for i in range(50)] == pytest.approx(density, rel=digits, abs=1e-300)
        assert curve[7].scaled == pytest.approx(density[7] * len(v) * (v.max() - v.min()) / 30)


def test_t_test_of_two_small_cohorts(spark):
    """Means 3 and 8, variances 2.5 and 10: t = -5 / sqrt(2.5), and p from the t distribution's table."""
    rows = spark.createDataFrame([("top", float(v)) for v in (1, 2, 3, 4, 5)] + [("low", float(v)) for v in (4, 6, 8, 10, 12)]
                                 + [("other", 99.0), ("top", None)], "cohort string, ProfitMargin double")
    r = segments.margin_t_test(rows).first()
    assert (r.n_top, r.mean_top, r.var_top, r.n_low, r.mean_low, r.var_low) == (5, 3.0, 2.5, 5, 8.0, 10.0)
    assert r.t == pytest.approx(-3.1622776602) and r.dof == pytest.approx(5.8823529412)
    assert 0.019 < r.p < 0.021 and r.reject
    swapped = segments.margin_t_test(rows.replace({"top": "low", "low": "top"}, subset="cohort")).first()
    assert (swapped.t, swapped.dof, swapped.p) == pytest.approx((-r.t, r.dof, r.p))
    assert segments.margin_t_test(rows.where("ProfitMargin = 1 OR cohort = 'low'")).first().p is None


def test_approximate_description_is_exact_but_for_the_quartiles(spark, small_dir):
    kpis = jobs.kpi_rows(spark, small_dir)
    exact, near = ({r.col_name: r.asDict() for r in f(kpis).collect()} for f in (
        profiling.describe_numeric, profiling.approx_describe_numeric))
    assert set(exact) == set(near) and len(exact) == 16
    spread = {c: sorted(float(r[0]) for r in kpis.select(c).collect() if r[0] is not None) for c in exact}
    for c, row in near.items():
        for figure in ("n", "mean", "std", "min", "max"):
            assert row[figure] == pytest.approx(exact[c][figure], rel=1e-12)
        for p, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            below, upto = (np.searchsorted(spread[c], row[p], side=s) / len(spread[c]) for s in ("left", "right"))
            assert below - 0.002 <= share <= upto + 0.002


def test_sketches_are_close_at_every_rank(spark):
    got = {r.p: r.value for r in approx_quantiles(spark.range(100_000), "id", [0.1, 0.5, 0.99]).collect()}
    assert all(abs(v / 100_000 - p) < 2e-4 for p, v in got.items())


def test_strict_volumes_stop_at_text(spark):
    prices = spark.createDataFrame([("750",), (" 162.5 ",), (None,)], "Volume string")
    assert {r.volume_ml for r in profiling.volume_cast(prices, strict=True).collect()} == {750.0, 162.5}
    with pytest.raises(Exception, match="Volume is not a number: 'Unknown'"):
        profiling.volume_cast(prices.union(prices.select(F.lit("Unknown"))), strict=True).collect()
