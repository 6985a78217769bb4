"""Task bundles are fitted in a few passes over the rows, and agree with the plain fit of MLlib."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskline.operators.logistic import TEST_FOLD, Fit, fit_or_constant, score_all
from riskline.plans import models


def test_a_bundle_takes_few_jobs_and_agrees_with_mllib(spark, data_dir):
    group = "bundle of one task"
    spark.sparkContext.setJobGroup(group, group)
    bundle, residuals, wide = models._train_bundle(spark, f"{data_dir}/sf0.001", "heart", True, 1.0)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    spark.sparkContext.setJobGroup("others", "others")
    assert jobs < 120  # six separate fits of up to 100 steps took several hundred
    train = wide.where(F.col("split") == "train")
    assert residuals.count() == train.count()
    z = F.array(*[F.coalesce((F.col(f) - m) / s, F.lit(0.0)) for f, (m, s) in bundle.std.items()])
    plain = LogisticRegression(labelCol="target", regParam=1 / train.count(), standardization=False, tol=1e-10, maxIter=300).fit(
        train.select("target", array_to_vector(z).alias("features")))
    np.testing.assert_allclose([*bundle.model.coefficients, bundle.model.intercept], [*plain.coefficients.toArray(), plain.intercept], atol=1e-3)


def test_one_class_gets_probability_one(spark):
    rows = spark.createDataFrame([("a", i, 1, i % 2, [float(i)]) for i in range(6)],
                                 "problem STRING, record_id BIGINT, target INT, fold INT, features ARRAY<DOUBLE>")
    scorers = fit_or_constant(rows, "a", 1.0)
    assert set(scorers) == {Fit("a", k, 1.0) for k in (TEST_FOLD, 0, 1)}
    assert [r.probability for r in score_all(rows, scorers).collect()] == [1.0] * 6
