"""Exact percentiles against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd

from paysentry.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.05, 0.5, 0.9, 0.95, 0.99, 1.0]


def test_matches_numpy_on_awkward_values(spark):
    rng = np.random.default_rng(11)
    groups = {
        1: rng.normal(size=997),
        2: np.array([5.0]),
        3: np.array([-0.0, 0.0, 0.0, -1e-300, 1e-300, 3.0, 3.0, 3.0]),
        4: np.concatenate([rng.lognormal(9, 1, 300), [1e300, -1e300, 4_999_999.99, 500.0]]),
        5: np.repeat(0.4375, 50),
        6: np.array([2.0 ** k for k in range(-60, 60)] + [-(2.0 ** k) for k in range(-60, 60)]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [(1, None), (2, float("nan"))]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["g", "v"])).repartition(5)
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", PROBS, names).collect()}
    assert len(got) == len(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        want = np.percentile(vals, [p * 100 for p in PROBS], method="linear")
        for name, w in zip(names, want):
            assert np.isclose(got[g][name], w, rtol=1e-12, atol=0), (g, name, got[g][name], w)


def test_without_groups(spark):
    vals = np.arange(1, 1001, dtype=float)[::-1]
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    r = exact_percentiles(df, [], "v", [0.95], ["t"]).first()
    assert r["n"] == 1000 and r["t"] == np.percentile(vals, 95)


def test_groups_of_all_sizes(spark):
    """Small groups, and some around and far beyond the size from which the sketch is no longer exact."""
    rng = np.random.default_rng(3)
    sizes = [*range(1, 60), 4_999, 10_001, 30_000, 400_000]
    pdf = pd.concat([pd.DataFrame({"g": None if n == 7 else float(n), "v": rng.normal(size=n).round(5 if n % 2 else 1)}) for n in sizes])
    df = spark.createDataFrame(pdf.astype({"g": object}), "g double, v double").repartition(9)
    names = [f"p{i}" for i in range(len(PROBS))]
    got = {r["g"] or 7.0: r for r in exact_percentiles(df, ["g"], "v", PROBS, names).collect()}
    for g, rows in pdf.assign(g=pdf["g"].fillna(7.0)).groupby("g"):
        assert got[g]["n"] == len(rows)
        assert np.allclose([got[g][name] for name in names], np.percentile(rows["v"], [p * 100 for p in PROBS]), rtol=1e-12, atol=0)
