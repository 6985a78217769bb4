"""Raw file import, the retried log append and the written evaluation tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from riskline.plans import evaluation, logbook
from riskline.sources.raw_files import column_figures, import_files


def test_columns_are_matched_by_name(spark, tmp_path):
    # Made-up records: another column order, an unused column, quoted commas, quotes and line breaks, edge spaces, empty cells.
    (tmp_path / "a.csv").write_text('age,gender,tb,db,alkphos,sgpt,sgot,tp,alb,ag_ratio,selector\n'
                                    '65," Ma,le ",0.7,0.1,187,16,18,6.8,3.3,,1\n65," Ma,le ",0.7,0.1,187,16,18,6.8,3.3,,1\n')
    (tmp_path / "b.csv").write_text('selector,note,gender,age,tb,db,alkphos,sgpt,sgot,tp,alb,ag_ratio\n'
                                    '2,x,"a ""b""\n\tc",40.0,1,1,1,1,1,1,1,0.5\n1,,"",41,1,1,1,1,1,1,1,0.5\n')
    found = import_files(spark, {"liver": [f"{tmp_path}/b.csv", f"{tmp_path}/a.csv"]}, f"{tmp_path}/out")["liver"]
    rows = sorted((r.age, r.gender, r.ag_ratio, r.selector) for r in found.collect() if r.gender is not None)
    assert rows == [(40, 'a "b"\n\tc', 0.5, 2), (65, " Ma,le ", None, 1), (65, " Ma,le ", None, 1)]
    assert found.select("row_id").distinct().count() == 4 and dict(found.dtypes)["age"] == "int"
    figures = {r.column: (r.rows, r.missing, r.distinct, r.total) for r in column_figures(found, "liver").collect()}
    assert figures["age"] == (4, 0, 3, 211.0) and figures["gender"] == (4, 1, 2, None) and figures["ag_ratio"] == (4, 2, 1, 1.0)


def test_a_missing_column_stops_the_import(spark, tmp_path):
    (tmp_path / "a.csv").write_text("age,gender\n1,x\n")
    with pytest.raises(ValueError, match="a.csv lacks tb, db"):
        import_files(spark, {"liver": [f"{tmp_path}/a.csv"]}, f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")


def test_a_batch_is_appended_once(spark, odd_root, tmp_path):
    path = f"{tmp_path}/log"
    before = logbook.ingest_prediction_log(spark, odd_root, path)
    old, last = sorted(before.collect(), key=lambda r: r.id), before.agg(F.max("id")).first()[0]
    files = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith("parquet")}
    log = logbook.log_scored_batch(spark, odd_root, path)
    new = sorted((r for r in log.collect() if r.id > last), key=lambda r: r.id)
    assert [r.id for r in new] == list(range(last + 1, last + 1 + len(new))) and len(new) > 50
    assert sorted((r for r in log.collect() if r.id <= last), key=lambda r: r.id) == old
    assert all(os.path.getmtime(f) == t for f, t in files.items())
    keys = [r.disease_key for r in new]
    assert keys == sorted(keys)
    assert all("record_id" not in json.loads(r.input_json) and None not in (r.predicted_label, r.novelty_score, r.decision_threshold) for r in new)
    # A retry after a failure between the two writes: the last mark is missing, and so is one task's folder of new rows.
    os.rename(f"{path}/_batches/holdout/added", f"{tmp_path}/added")
    os.rename(f"{path}/disease_key=liver/day=2026-07-02", f"{tmp_path}/lost")
    for _ in range(2):
        again = logbook.log_scored_batch(spark, odd_root, path).collect()
        assert sorted((r for r in again if r.id > last), key=lambda r: r.id) == new


def test_evaluation_writes_a_document_per_task(spark, odd_root, tmp_path):
    found = evaluation.evaluate_all_tasks(spark, odd_root, str(tmp_path))
    documents = spark.read.json(f"{tmp_path}/metrics")
    assert documents.count() == found.select("task").distinct().count() == 4
    flat = documents.select("task", F.inline("models")).select(*found.columns)
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, found.collect()))


def test_study_tables_and_roll_up(spark, odd_root, tmp_path):
    study = evaluation.analyze_study(spark, odd_root, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/tests").count() == spark.read.parquet(f"{tmp_path}/summary").count() == study.count()
    rows = [("a", "pretrained_net", 0.0, None), ("a", "x", 0.1, 0.04), ("a", "y", -0.2, None), ("b", "pretrained_net", 0.0, None), ("b", "x", 0.0, None),
            ("c", "pretrained_net", 0.0, None)]
    made = spark.createDataFrame(rows, "task STRING, model STRING, mean_diff DOUBLE, p_value DOUBLE")
    band = spark.createDataFrame([("a", "x", 1, 0.0, 0.9), ("b", "x", 1, 0.1, 1.0)], "task STRING, model STRING, record_id INT, low DOUBLE, high DOUBLE")
    sets = spark.createDataFrame([("a", "x", 1, True, False), ("b", "x", 1, True, True)], "task STRING, model STRING, record_id INT, in0 BOOLEAN, in1 BOOLEAN")
    found = {r.task: tuple(r)[1:] for r in evaluation.roll_up(made, band, sets).collect()}
    assert found == {"a": (-0.2, 0.1, 0.04, 1, True), "b": (0.0, 0.0, None, 0, False)}
