"""Shared-pass logistic fits against MLlib and against the optimality condition."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from riskline.operators.logistic import Fit, choose_penalty, fit_all, score_all, standardiser


def sample(spark, n=240):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(n, 3)) * [1, 20, 0.1] + [0, 100, 5]
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(x[:, 0] + (x[:, 1] - 100) / 15)))).astype(int)
    rows = [("a", i, int(i % 4) - 1, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    rows += [("one class", n + i, i % 2, 1, [float(i), 0.0, 0.0]) for i in range(6)]
    return x, y, spark.createDataFrame(
        rows, "problem STRING, record_id BIGINT, fold INT, target INT, features ARRAY<DOUBLE>").repartition(3)


def test_gradient_is_zero_and_test_rows_are_unseen(spark):
    x, y, rows = sample(spark)
    fits = [Fit("a", k, c) for k in (-1, 0, 2) for c in (0.01, 1.0, 100.0)]
    scorers = fit_all(rows, fits + [Fit("one class", 0, 1.0)])
    assert set(scorers) == set(fits)
    fold = np.arange(len(y)) % 4 - 1
    for f, s in scorers.items():
        use = (fold >= 0) & (fold != f.held_out)
        np.testing.assert_allclose(s.mean, x[use].mean(axis=0))
        np.testing.assert_allclose(s.scale, x[use].std(axis=0))
        z = standardiser(s.mean, s.scale)(x[use])
        p = 1 / (1 + np.exp(-z @ s.weights))
        np.testing.assert_allclose(f.c * z.T @ (p - y[use]) + np.append(s.weights[:-1], 0), 0, atol=1e-7)


def test_agrees_with_mllib(spark):
    x, y, rows = sample(spark)
    s = fit_all(rows, [Fit("a", -1, 1.0)])[Fit("a", -1, 1.0)]
    use = np.arange(len(y)) % 4 != 0
    z = (x[use] - s.mean) / s.scale
    df = spark.createDataFrame([(float(t), [float(v) for v in r]) for t, r in zip(y[use], z)],
                               "label DOUBLE, x ARRAY<DOUBLE>").select("label", array_to_vector("x").alias("features"))
    m = LogisticRegression(regParam=1 / int(use.sum()), standardization=False, tol=1e-10, maxIter=200).fit(df)
    np.testing.assert_allclose(s.weights, [*m.coefficients.toArray(), m.intercept], atol=1e-4)


def test_scores_use_the_fit_that_left_the_row_out(spark):
    _, y, rows = sample(spark)
    scorers = fit_all(rows, [Fit("a", k, 1.0) for k in (-1, 0, 1, 2)])
    got = score_all(rows, scorers).collect()
    assert sorted(r.record_id for r in got) == list(range(len(y)))
    assert all(r.held_out == r.record_id % 4 - 1 for r in got)
    assert score_all(rows, scorers, test_rows=True).count() == 4 * 60


def test_smallest_penalty_within_tolerance():
    assert choose_penalty({100.0: 0.9, 0.1: 0.9 - 5e-7, 0.01: 0.8}) == 0.1
    assert choose_penalty({}) == 1.0
