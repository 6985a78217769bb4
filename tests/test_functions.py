"""Small hand-computed cases for expressions and helpers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskline.functions.exprs import num_text, risk_level, strip_ws
from riskline.functions.stats import student_t_two_sided
from riskline.operators import metrics as m
from riskline.operators.preprocessing import derived_columns


def test_risk_level_cuts(spark):
    df = spark.createDataFrame([(0.32,), (0.33,), (0.65,), (0.66,), (None,)], "p DOUBLE")
    got = [r[0] for r in df.select(risk_level("p")).collect()]
    assert got == ["Low", "Moderate", "Moderate", "High", None]


def test_strip_removes_tabs_and_keeps_case(spark):
    df = spark.createDataFrame([("\tno",), ("yes ",), ("ckd\t",), (" Abnormal\n",), (None,)], "s STRING")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["no", "yes", "ckd", "Abnormal", None]


def test_num_text_shortest_form(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (0.5,), (120.0,), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(num_text("x")).collect()] == ["1", "1.01", "0.5", "120", None]


@pytest.mark.parametrize("t,df,p", [(2.0, 5, 0.10191), (1.0, 1, 0.5), (2.776, 4, 0.05), (0.5, 10, 0.62789),
                                    (3.0, 14, 0.00955)])
def test_student_t_series(spark, t, df, p):
    got = spark.range(1).select(student_t_two_sided(F.lit(t), F.lit(df))).collect()[0][0]
    assert abs(got - p) < 5e-4


def test_derived_features_hand_values(spark):
    heart = spark.createDataFrame([(40.0, 150.0, 120.0, 200.0)], "age DOUBLE, thalach DOUBLE, trestbps DOUBLE, chol DOUBLE")
    d = derived_columns("heart", F.col)
    r = heart.select(*[v.alias(k) for k, v in d.items()]).collect()[0]
    assert (r.rate_pressure_product, r.heart_rate_reserve, r.chol_age_ratio) == (180.0, 30.0, 5.0)
    diab = spark.createDataFrame([(100.0, 25.0, 50.0)], "glucose DOUBLE, bmi DOUBLE, insulin DOUBLE")
    r = diab.select(*[v.alias(k) for k, v in derived_columns("diabetes", F.col).items()]).collect()[0]
    assert r.glucose_bmi_interaction == 25.0 and abs(r.insulin_glucose_ratio - 50 / 100.001) < 1e-12
    ckd = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1.0, 0.0, 1.0)], "htn DOUBLE, dm DOUBLE, cad DOUBLE")
    assert [r[0] for r in ckd.select(derived_columns("ckd", F.col)["comorbidity_count"]).collect()] == [0, 3, 2]
    liver = spark.createDataFrame([(80.0, 20.0, 5.0, 10.0)], "sgot DOUBLE, sgpt DOUBLE, db DOUBLE, tb DOUBLE")
    r = liver.select(*[v.alias(k) for k, v in derived_columns("liver", F.col).items()]).collect()[0]
    assert abs(r.ast_alt_ratio - 4) < 1e-3 and abs(r.bilirubin_ratio - 0.5) < 1e-3


def _brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 1), (0.05, 0), (0.4, 1), (0.99, 0), (0.0, 1)]
    df = spark.createDataFrame([("a", p, y) for p, y in rows], "g STRING, probability DOUBLE, target INT")
    got = m.auc(df, ["g"]).collect()[0]["auc"]
    assert abs(got - _brute_auc(rows)) < 1e-12


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("a", 0.2, 1), ("a", 0.7, 1)], "g STRING, probability DOUBLE, target INT")
    assert m.auc(df, ["g"]).collect()[0]["auc"] is None


def test_youden_all_positive_falls_back_to_half(spark):
    df = spark.createDataFrame([("a", 0.2, 1), ("a", 0.7, 1)], "g STRING, probability DOUBLE, target INT")
    r = m.youden(df, ["g"]).collect()[0]
    assert r.threshold == 0.5 and r.j is None


def test_youden_picks_highest_cut_on_ties(spark):
    # J is maximal (1.0) at every cut between the classes; the highest such cut is 0.8.
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.2, 0), ("a", 0.8, 1), ("a", 0.9, 1)],
                               "g STRING, probability DOUBLE, target INT")
    r = m.youden(df, ["g"]).collect()[0]
    assert r.threshold == 0.8 and r.j == 1.0


def test_kth_smallest_and_quantile_match_numpy(spark):
    import numpy as np

    vals = [0.3, 0.1, 0.1, 0.7, 0.5, 0.9, 0.2, 0.2, 0.2, 0.65, 0.0, 1.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g STRING, v DOUBLE")
    k = m.kth_smallest(df, ["g"], "v", lambda n: F.ceil((n + 1) * F.lit(0.9))).collect()[0]
    want_k = min(max(math.ceil((len(vals) + 1) * 0.9), 1), len(vals))
    assert k["k"] == want_k and k["value"] == sorted(vals)[want_k - 1]
    q = m.linear_quantile(df, ["g"], "v", 0.975).collect()[0]["quantile"]
    assert abs(q - float(np.quantile(vals, 0.975))) < 1e-12
