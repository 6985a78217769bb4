"""Invariants of jobs whose results are not a single SQL statement."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import novelty as nv
from riskline.plans import logbook, models, preprocess, streams
from riskline.plans.common import cleaned, specs


def test_preprocess_state_ignores_test_rows(spark, root):
    """Fitted state comes from train rows only: changing test rows changes nothing."""
    from riskline.operators import preprocessing as pp

    sp, state, rows = preprocess.fitted(spark, root, "heart")
    train = rows.where(F.col("split") == "train")
    odd_test = rows.where(F.col("split") == "test").withColumn("chol", F.lit(9999))
    state2 = pp.fit_state(train.unionByName(odd_test).where(F.col("split") == "train"), sp)
    assert state.to_json() == state2.to_json()


def test_median_interpolates(spark):
    from riskline.operators import preprocessing as pp
    from riskline.specs import TaskSpec

    spec = TaskSpec("t", "T", "y", "y = 1", "P", "N", ("x",), (), (), ())
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x DOUBLE")
    st = pp.fit_state(df, spec)
    assert st.get("x").fill == 2.5


def test_ledoit_wolf_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 4)) @ np.array([[1, 0.5, 0, 0], [0, 1, 0.2, 0], [0, 0, 1, 0], [0, 0, 0, 3.0]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    det = nv.fit_ledoit_wolf(df, ["a", "b", "c", "d"])
    z = x - x.mean(axis=0)
    s = z.T @ z / len(x)
    m = np.trace(s) / 4
    delta = np.sum((s - m * np.eye(4)) ** 2) / 4
    beta = (np.mean(np.sum(z * z, axis=1) ** 2) - np.sum(s ** 2)) / (len(x) * 4)
    shrink = min(beta, delta) / delta
    cov = (1 - shrink) * s + shrink * m * np.eye(4)
    assert abs(det.shrinkage - shrink) < 1e-10
    assert np.allclose(np.array(det.precision), np.linalg.inv(cov))
    # The training mean is at distance 0; a far point is flagged and scores 1.
    nv.with_threshold(det, df.withColumn("g", F.lit(1)), ["g"])
    pts = spark.createDataFrame([tuple(map(float, x.mean(axis=0))), tuple(map(float, x.mean(axis=0) + 25 * x.std(axis=0)))],
                                "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    d = [r[0] for r in pts.select(det.distance()).collect()]
    assert d[0] < 1e-9 and d[1] > det.threshold


@pytest.fixture(scope="module")
def small_root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_bundle_round_trip_and_single_row_equals_batch(spark, small_root):
    b, residuals, _ = models.train_bundle(spark, small_root, "heart")
    assert 0.01 <= b.threshold <= 0.99 and 0 <= b.halfwidth <= 1 and b.detector.threshold > 0
    path = tempfile.mkdtemp(prefix="bundle-", dir="/tmp")
    b.save(path, residuals)
    back = models.Bundle.load(spark, path, specs(spark, small_root)["heart"])
    raw = cleaned(spark, small_root, "heart").drop("target")
    one = raw.limit(1)
    rid = one.collect()[0].record_id
    batch = {r.record_id: r for r in b.score(raw).collect()}
    alone = back.score(raw.where(F.col("record_id") == rid)).collect()[0]
    assert abs(batch[rid].probability - alone.probability) < 1e-12
    for r in batch.values():
        assert r.probability_low <= r.probability <= r.probability_high


def test_uncalibrated_bundle_defaults(spark, small_root):
    b, _, _ = models.train_bundle(spark, small_root, "diabetes", calibrate=False)
    r = b.score(cleaned(spark, small_root, "diabetes")).collect()
    assert b.threshold == 0.5 and all(x.probability_low == x.probability == x.probability_high for x in r)
    assert all(x.out_of_distribution is None for x in r)


def test_scoring_names_every_missing_field(spark, small_root):
    b, _, _ = models.train_bundle(spark, small_root, "heart", calibrate=False)
    only_age = spark.createDataFrame([(1, 50)], "record_id BIGINT, age INT")
    with pytest.raises(ValueError) as e:
        b.score(only_age)
    for f in ("sex", "cp", "thal"):
        assert f in str(e.value)


def test_stream_monitor_equals_batch(spark, small_root):
    s = {(r.disease_key, r.risk_level): r.rows for r in streams.stream_monitor(spark, small_root).collect()}
    b = {(r.disease_key, r.risk_level): r.rows for r in logbook.risk_distribution(spark, small_root).collect()}
    assert s == b
