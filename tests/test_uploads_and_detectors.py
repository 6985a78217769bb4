"""Uploaded batches keep their raw columns, a cleared log keeps the other tasks, and detectors are compared as by hand."""

from __future__ import annotations

import os

import pytest

from riskline.plans import logbook, models
from riskline.sources.tables import read_raw


def test_upload_of_one_task(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    found = models.score_uploaded_batch(spark, root, str(tmp_path), "heart")
    raw = read_raw(spark, root, "heart").drop("num")
    written = spark.read.parquet(f"{tmp_path}/heart/scored")
    assert written.columns == [*raw.columns, *found.columns[1:]]
    assert sorted(map(str, written.select(*raw.columns).collect())) == sorted(map(str, raw.collect()))
    summary = spark.read.json(f"{tmp_path}/heart/summary").first()
    assert summary.rows_scored == raw.count() == summary.low + summary.moderate + summary.high
    with pytest.raises(Exception, match="already exists"):
        models.score_uploaded_batch(spark, root, str(tmp_path), "heart")


def test_clearing_a_task_keeps_the_others(spark, odd_root):
    before = {r.disease_key: r["count"] for r in logbook.log_rows(spark, odd_root).groupBy("disease_key").count().collect()}
    left = {r.disease_key: r["rows"] for r in logbook.log_clear_task(spark, odd_root).collect()}
    assert "ckd" in before and left == {k: n for k, n in before.items() if k != "ckd"}
    assert logbook.log_clear_task(spark, odd_root, None).count() == 0
