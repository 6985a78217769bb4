from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from riskline.operators import metrics as mt
from riskline.operators.resample import replicated_metrics
from riskline.plans.evaluation import paired_auc_diff


def test_replicates_follow_from_shared_weights(spark):
    """Scores made up for the test; one model has many ties."""
    rng = np.random.default_rng(5)
    scores = [(m, i, int(rng.random() < 0.4), float(np.round(rng.random(), 1 + 2 * k))) for k, m in enumerate("ab") for i in range(700)]
    rows = spark.createDataFrame(scores, "model STRING, record_id BIGINT, target INT, probability DOUBLE").withColumn("half", F.lit(0.5))
    fine = replicated_metrics(rows, ["model"], ["record_id"], ["half"], 40, buckets=64).toPandas()
    whole = replicated_metrics(rows, ["model"], ["record_id"], ["half"], 40, buckets=1).toPandas()
    by = ["model", "replicate"]
    fine, whole = fine.sort_values(by), whole.sort_values(by)
    assert len(fine) == 80 and np.allclose(fine.drop(columns="model"), whole.drop(columns="model"))
    point = {r.model: r.auc for r in mt.auc(rows, ["model"]).collect()}
    means = fine.groupby("model")["auc"].mean()
    assert all(abs(means[m] - point[m]) < 0.02 for m in point)


def test_resampling_repeats_no_rows(spark):
    """The work lies in arrays: no table holds a row for each record and replicate."""
    rows = spark.range(200).select(F.lit("m").alias("model"), F.col("id").alias("record_id"), (F.col("id") % 2).cast("int").alias("target"),
                                   (F.col("id") / 200).alias("probability"))
    found = replicated_metrics(rows, ["model"], ["record_id"], replicates=2000)
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert found.count() == 2000


def test_ties_over_many_rows_count_half(spark):
    rows = spark.range(1000).select(F.lit("m").alias("model"), F.col("id").alias("record_id"), (F.col("id") % 2).cast("int").alias("target"),
                                    F.lit(0.3).alias("probability"))
    assert {r.auc for r in replicated_metrics(rows, ["model"], ["record_id"], replicates=20).collect()} == {0.5}


def test_models_with_equal_scores_do_not_differ(spark, tmp_path):
    """Scores made up for the test: both models see the same resamples, so every difference is exactly 0."""
    rows = spark.range(300).select(
        F.lit("holdout").alias("study"), F.lit("heart").alias("task"), F.explode(F.array(F.lit("pretrained_net"), F.lit("forest"))).alias("model"),
        F.lit(0).alias("repeat"), F.lit(None).cast("int").alias("fold"), F.lit("test").alias("role"), F.col("id").alias("record_id"),
        (F.col("id") % 3 == 0).cast("int").alias("target"), (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("probability"))
    rows.write.parquet(f"{tmp_path}/model_scores.parquet")
    found = paired_auc_diff(spark, str(tmp_path), 200)
    assert [tuple(r) for r in found.collect()] == [("heart", "forest", 0.0, 0.0, 0.0, False)]
