"""Exact quantiles against NumPy, however few values a task may order."""

import random

import numpy as np
import pytest

from tendero.operators import quantiles


@pytest.mark.parametrize("ordered", [10_000, 3])
def test_quantiles_equal_numpy(spark, monkeypatch, ordered):
    monkeypatch.setattr(quantiles, "ORDERED", ordered)
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    rng = random.Random(1)
    groups = {"even": [rng.uniform(-5, 5) for _ in range(500)],
              "skewed": [10.0 ** rng.uniform(-9, 12) for _ in range(500)],
              "ties": [7.0] * 400 + [float(i) for i in range(90)], "one": [3.5],
              "huge": [-1.7e308, -1.0, 0.0, 2.0, 1.7e308]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    rows += [("none", None), ("even", None), ("even", float("nan"))]
    probs = {"low": 0.1, "q1": 0.25, "median": 0.5, "top": 0.99}
    got = {r["g"]: r for r in quantiles.exact_quantiles(
        spark.createDataFrame(rows, "g string, x double"), ["g"], "x", probs).collect()}
    assert set(got) == {*groups, "none"} and got["none"]["median"] is None
    for group, values in groups.items():
        if group != "huge":
            np.testing.assert_allclose([got[group][p] for p in probs],
                                       np.quantile(values, list(probs.values())), rtol=1e-12)
    assert got["huge"]["median"] == 0.0
