"""Exact quantiles against numpy, with a hot value and coarse ranges."""

import math
import random

import numpy as np

from vendorscope.operators.quantiles import exact_quantiles, quantiles_of_few_values

PROBS = [0.0, 0.15, 0.25, 0.5, 0.75, 0.85, 1.0]


def _rows():
    # Small made-up groups: a hot value holding a third of group "a", NULLs,
    # negatives, ties, a one-value group and a group with only NULLs.
    rng = random.Random(7)
    rows = [("a", 5.0)] * 300
    rows += [("a", float(rng.randint(-50, 50))) for _ in range(600)]
    rows += [("a", None)] * 20
    rows += [("b", rng.uniform(0, 1)) for _ in range(257)]
    rows += [("b", 0.5)] * 3
    rows += [("c", 42.0)]
    rows += [("d", None)] * 4
    return rows


def _expected(rows):
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    return {(g, p): float(np.quantile(np.array(vs), p)) for g, vs in by_group.items() for p in PROBS}


def test_grouped_quantiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["value"]
           for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy=20).collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-12, abs_tol=1e-12), key


def test_ungrouped_quantiles_match_numpy(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["p"]: r["value"]
           for r in exact_quantiles(df, "v", PROBS, accuracy=10).collect()}
    values = np.array([v for _, v in rows if v is not None])
    for p in PROBS:
        assert math.isclose(got[p], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12), p


def test_counted_values_give_the_same_quantiles(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["value"] for r in quantiles_of_few_values(df, "v", PROBS, ["g"]).collect()}
    want = _expected(rows)
    assert set(got) == set(want) and all(math.isclose(got[k], want[k], rel_tol=1e-12, abs_tol=1e-12) for k in want)


def test_groups_are_not_gathered_by_their_name(spark):
    """Behind the sketches, rows travel by group and value or range, so a column's values are spread over all tasks."""
    df = spark.createDataFrame(_rows(), "g string, v double").checkpoint()
    quantiles = exact_quantiles(df, "v", [0.5], ["g"])
    quantiles.collect()
    plan = quantiles._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
