"""Exact quantiles against a brute-force computation, approximate ones against rank bounds."""

from __future__ import annotations

import numpy as np

from tallyline.operators.quantiles import approx_quantiles, exact_quantiles, value_bin


def _frame(spark):
    rng = np.random.default_rng(7)
    rows = []
    # A hot group holding most rows, small groups, a group of one and repeated values.
    rows += [("hot", float(v)) for v in rng.integers(0, 400, 5000)]
    rows += [("small", float(v)) for v in [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 500]]
    rows += [("one", 3.5)]
    rows += [("same", 7.0)] * 9
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", None), ("nulls", 4.0)]
    rows += [("neg", float(v)) for v in rng.normal(0, 1000, 300)]
    return spark.createDataFrame(rows, "g string, v double"), rows


def test_exact_quantiles_match_numpy(spark):
    df, rows = _frame(spark)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p25": 0.25, "p75": 0.75}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        assert abs(got[g].p25 - np.quantile(vals, 0.25)) < 1e-9
        assert abs(got[g].p75 - np.quantile(vals, 0.75)) < 1e-9
    assert (got["small"].p25, got["small"].p75) == (12.75, 18.25)


def test_approx_quantiles_within_rank_bound(spark):
    df, rows = _frame(spark)
    got = {r.g: r for r in approx_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g, r in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            # Tie-aware rank check: q*n lies between the counts below and at-or-below v.
            tol = max(0.01 * len(vals), 1)
            below = (vals < r[name]).sum()
            upto = (vals <= r[name]).sum()
            assert below - tol <= q * len(vals) <= upto + tol


def test_bins_rise_with_the_values(spark):
    inf = float("inf")
    values = [-inf, -1e308, -500.0, -1.0, -1e-9, -0.0, 0.0, 1e-9, 0.5, 1.0, 99.0, 100.0, 1e6, 1e308, inf]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    bins = [r[0] for r in frame.orderBy("i").select(value_bin(frame.v)).collect()]
    assert bins == sorted(bins) and bins[5] == bins[6] and len(set(bins)) >= 10


def test_exact_quantiles_within_one_bin_and_at_the_ends(spark):
    close = [1000.0 + i / 1000 for i in range(101)]
    frame = spark.createDataFrame(
        [("close", v) for v in close] + [("far", v) for v in (-1e300, -2.0, 0.0, 3.0, 1e300)], "g string, v double"
    )
    got = {r.g: r for r in exact_quantiles(frame, ["g"], "v", {"low": 0.0, "mid": 0.5, "q": 0.25, "top": 1.0}).collect()}
    assert (got["close"].low, got["close"].mid, got["close"].q, got["close"].top) == (1000.0, 1000.05, 1000.025, 1000.1)
    assert (got["far"].low, got["far"].q, got["far"].mid, got["far"].top) == (-1e300, -2.0, 0.0, 1e300)
