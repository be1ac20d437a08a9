"""Regularised least squares against numpy's solution, directly and step by step."""

import numpy as np
import pytest

from innledger.operators import regression
from innledger.operators.regression import ridge_effects
from innledger.storage import stored


@pytest.mark.parametrize("direct", [100, 0], ids=["direct", "step by step"])
def test_effects_match_the_exact_solution(spark, direct):
    r = np.random.default_rng(4)
    x = r.random((80, 7)) * (r.random((80, 7)) < 0.5)
    x[:, 6] = x[:, 5]  # two variables that always go together share their effect
    y = 3 + x @ [1, -2, 0.5, 0, 4, 1, 1] + r.normal(0, 0.1, 80)
    full = np.hstack([x, np.ones((80, 1))])
    expected = np.linalg.solve(full.T @ full + np.diag([1.0] * 7 + [0]), full.T @ y)[:7]
    values = spark.createDataFrame([(int(i), f"v{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x))], "row int, variable string, x double")
    targets = spark.createDataFrame(list(enumerate(y.tolist())), "row int, y double")
    got = {v: e for v, e in ridge_effects(values, targets, direct).collect()}
    assert got == pytest.approx({f"v{j}": e for j, e in enumerate(expected)}, abs=2e-4)
    assert ridge_effects(values.limit(0), targets, direct).count() == 0


def test_steps_write_no_tables(spark, monkeypatch):
    written = []
    monkeypatch.setattr(regression, "stored", lambda df, name: written.append(name) or stored(df, name))
    r = np.random.default_rng(5)
    x = r.random((60, 30)) * (r.random((60, 30)) < 0.3)
    values = spark.createDataFrame([(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))], "row int, variable int, x double")
    targets = spark.createDataFrame(list(enumerate(r.normal(0, 5, 60).tolist())), "row int, y double")
    assert ridge_effects(values, targets, direct=0).count() == 30
    assert len(written) == len(set(written))  # each table once, however many steps it takes
