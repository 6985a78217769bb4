"""Model jobs: logistic fits with a C grid, out-of-fold scores, the calibrated task bundle
(threshold, conformal half-width, novelty detector), batch scoring and the bundle round trip."""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import risk_level
from ..operators import logistic as lg
from ..operators import metrics as mt
from ..operators import models as md
from ..operators import novelty as nv
from ..operators import preprocessing as pp
from ..operators import tuning
from ..operators.cleaning import normalise, union_all
from ..operators.splitting import stratified_kfold
from ..session import materialize, scratch_path, stored
from ..sources.tables import TASKS, read_raw
from ..specs import TaskSpec
from .common import per_task_concurrent, specs
from .preprocess import fitted, split_rows

log = logging.getLogger(__name__)

ALPHA = 0.10
INNER_FOLDS = 5
DEFAULT_C = 1.0


def logistic_rows(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows of all tasks as the shared-pass fits take them: inner folds for train rows, -1 for test rows."""
    def one(t):
        spec, state, rows = fitted(spark, root, t)
        train = rows.where(F.col("split") == "train").select("record_id", "target", F.lit(t).alias("task"))
        folds = stratified_kfold(train, ["task"], INNER_FOLDS).select("record_id", "fold")
        wide = pp.transform(rows, spec, state, keep=("record_id", "target"))
        return wide.join(folds, "record_id", "left").select(
            F.lit(t).alias("problem"), "record_id", "target", F.coalesce("fold", F.lit(lg.TEST_FOLD)).alias("fold"),
            F.array(*[F.col(f).cast("double") for f in spec.features]).alias("features"))

    return stored(union_all(per_task_concurrent(one)), "logistic-rows")


def oof_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every train record scored by a logistic model (C = 1) fitted on the other folds."""
    rows = logistic_rows(spark, root).where(F.col("fold") != lg.TEST_FOLD)
    folds = rows.select("problem", "fold").distinct().collect()
    scorers = lg.fit_all(rows, [lg.Fit(r.problem, r.fold, DEFAULT_C) for r in folds])
    return lg.score_all(rows, scorers).select(F.col("problem").alias("task"), "record_id",
                                              F.col("held_out").alias("fold"), "target", "probability")


def grid_search(spark: SparkSession, root: str, model_names=("logreg", *tuning.GRIDS)) -> DataFrame:
    """Mean inner 5-fold AUC of each candidate per task and model, and the chosen one."""
    rows, found = logistic_rows(spark, root), []
    if "logreg" in model_names:
        for t, means in lg.penalty_scores(rows, md.LOGISTIC_C).items():
            chosen = lg.choose_penalty(means, DEFAULT_C, tol=0.0)
            found += [(t, "logreg", md.params_text({"C": c}), means.get(c), c == chosen) for c in md.LOGISTIC_C]
    if others := [n for n in model_names if n != "logreg"]:
        found += tuning.choose(rows, others)
    return spark.createDataFrame(found, "task STRING, model STRING, params STRING, mean_auc DOUBLE, chosen BOOLEAN")


def _fit_chosen(spark: SparkSession, root: str, name: str) -> DataFrame:
    rows = logistic_rows(spark, root)
    models = tuning.fit_chosen(rows, tuning.choose(rows, [name]))
    return tuning.score_tests(rows, models).select(F.col("problem").alias("task"), "record_id", "target", "probability")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Standardised L2 logistic regression per task, C chosen by inner CV AUC; test-row probabilities."""
    rows = logistic_rows(spark, root)
    means = lg.penalty_scores(rows, md.LOGISTIC_C)
    final = lg.fit_all(rows, [lg.Fit(t, lg.TEST_FOLD, lg.choose_penalty(m, DEFAULT_C, tol=0.0)) for t, m in means.items()])
    return lg.score_all(rows.where(F.col("fold") == lg.TEST_FOLD), final).select(
        F.col("problem").alias("task"), "record_id", "target", "probability")


def fit_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees per task; rate, depth and rounds chosen by inner CV AUC; test-row probabilities."""
    return _fit_chosen(spark, root, "boosting")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """200-tree random forest per task, depth and leaf size chosen by inner CV AUC; test-row probabilities."""
    return _fit_chosen(spark, root, "forest")


def fit_svm(spark: SparkSession, root: str) -> DataFrame:
    """Support vector classifier with an approximated radial kernel per task, C chosen by inner CV AUC; the probabilities
    of test rows rise with the decision value."""
    return _fit_chosen(spark, root, "svm")


# ------------------------------------------------------------------ bundle


class Bundle:
    """A fitted task model with everything scoring needs: preprocessing state, standardisation,
    the classifier, decision threshold, conformal half-width and novelty detector."""

    def __init__(self, spec: TaskSpec, state: pp.PreprocState, std: dict, model: md.LogisticModel, threshold: float,
                 halfwidth: float | None, alpha: float, detector: nv.Detector | None, calibrated: bool = True):
        self.spec, self.state, self.std, self.model = spec, state, std, model
        self.threshold, self.halfwidth, self.alpha, self.detector = threshold, halfwidth, alpha, detector
        self.calibrated = calibrated

    def save(self, path: str, residuals: DataFrame | None = None) -> None:
        manifest = {"task": self.spec.key, "state": json.loads(self.state.to_json()),
                    "std": {k: list(v) for k, v in self.std.items()}, "model": self.model.to_dict(), "threshold": self.threshold,
                    "halfwidth": self.halfwidth, "alpha": self.alpha, "calibrated": self.calibrated,
                    "detector": self.detector.to_dict() if self.detector else None}
        spark = residuals.sparkSession if residuals is not None else None
        if residuals is not None:
            residuals.write.parquet(f"{path}/residuals")
        text = json.dumps(manifest)
        if spark is not None:
            spark.createDataFrame([(text,)], "manifest STRING").coalesce(1).write.json(
                f"{path}/manifest")
        else:
            os.makedirs(path, exist_ok=True)
            with open(f"{path}/manifest.json", "w") as fh:
                fh.write(text)

    @staticmethod
    def load(spark: SparkSession, path: str, spec: TaskSpec) -> "Bundle":
        try:
            text = spark.read.json(f"{path}/manifest").collect()[0]["manifest"]
        except Exception:
            with open(f"{path}/manifest.json") as fh:
                text = fh.read()
        m = json.loads(text)
        state = pp.PreprocState.from_json(json.dumps(m["state"]))
        det = nv.Detector.from_dict(m["detector"]) if m["detector"] else None
        if "model" in m:
            model = md.LogisticModel(**m["model"])
        else:  # bundles of earlier versions hold MLlib's model in a folder of its own
            saved = LogisticRegressionModel.load(f"{path}/model")
            model = md.LogisticModel(saved.coefficients.toArray().tolist(), saved.intercept)
        return Bundle(spec, state, {k: tuple(v) for k, v in m["std"].items()}, model, m["threshold"],
                      m["halfwidth"], m["alpha"], det, m["calibrated"])

    def score(self, raw: DataFrame, keep=("record_id",)) -> DataFrame:
        """Score raw records: strings stripped and zero sentinels nulled, then the fitted state, the
        model, label, risk level, band and novelty flag. One narrow stage: no shuffle."""
        missing = [f for f in self.spec.raw_fields if f not in raw.columns]
        if missing:
            raise ValueError(f"missing required raw fields for {self.spec.key}: {', '.join(missing)}")
        clean = normalise(raw, self.spec)
        feats = self.spec.features
        proc = pp.transform(clean, self.spec, self.state, keep=tuple(keep))
        if self.detector is not None:
            proc = proc.withColumn("_distance", self.detector.distance())
        s = self.model.probability(proc, feats, self.std)
        p = F.col("probability")
        h = F.lit(self.halfwidth) if self.halfwidth is not None else None
        low = F.greatest(F.lit(0.0), p - h) if h is not None else p
        high = F.least(F.lit(1.0), p + h) if h is not None else p
        ood = (F.col("_distance") > F.lit(self.detector.threshold)) if self.detector is not None else F.lit(None).cast("boolean")
        return s.select(
            *keep, "probability",
            F.when(p >= F.lit(self.threshold), F.lit(self.spec.positive_label))
            .otherwise(F.lit(self.spec.negative_label)).alias("predicted_label"),
            risk_level(p).alias("risk_level"), low.alias("probability_low"), high.alias("probability_high"),
            ood.alias("out_of_distribution"),
            (F.col("_distance") if self.detector is not None else F.lit(None).cast("double")).alias("distance"))


_BUNDLES: dict = {}


def train_bundle(spark: SparkSession, root: str, task: str, calibrate: bool = True, c: float = DEFAULT_C):
    """(bundle, residuals, processed train and test rows). Fit the classifier on train rows and, when calibrating, derive the Youden threshold and the
    conformal half-width from 5-fold out-of-fold scores and the Ledoit-Wolf detector.

    Within one session a bundle is fitted once per (folder, task, calibrate, C) and reused."""
    key = (id(spark), root, task, calibrate, c)
    if key not in _BUNDLES:
        _BUNDLES[key] = _train_bundle(spark, root, task, calibrate, c)
    return _BUNDLES[key]


def _train_bundle(spark: SparkSession, root: str, task: str, calibrate: bool, c: float):
    spec, rows = specs(spark, root)[task], materialize(split_rows(spark, root, task))  # in order, as prototypes depend on it
    state = pp.fit_state(rows.where(F.col("split") == "train"), spec)
    wide = materialize(pp.transform(rows, spec, state, keep=("record_id", "split", "target")))
    train = wide.where(F.col("split") == "train")
    known = train.select(F.lit(task).alias("problem"), "record_id", "target", F.array(*[F.col(f).cast("double") for f in spec.features]).alias("features"))
    table = stored(stratified_kfold(known, ["problem"], INNER_FOLDS), "bundle-rows")
    # One set of passes fits the final model and, when calibrating, those that each leave a fold out.
    scorers = lg.fit_or_constant(table, task, c, leave_out=calibrate)
    final = scorers[lg.Fit(task, lg.TEST_FOLD, c)]
    std = {f: (float(m), float(s)) for f, m, s in zip(spec.features, final.mean, final.scale)}
    model = md.LogisticModel(final.weights[:-1].tolist(), float(final.weights[-1]))
    if not calibrate:
        return Bundle(spec, state, std, model, 0.5, None, ALPHA, None, calibrated=False), None, wide
    oof = stored(lg.score_all(table, scorers).withColumn("g", F.lit(task)), "out-of-fold")
    thr = mt.youden(oof, ["g"]).collect()[0]["threshold"]
    res = oof.withColumn("residual", F.abs(F.col("target") - F.col("probability")))
    h = mt.kth_smallest(res, ["g"], "residual", mt.conformal_k(ALPHA)).collect()[0]["value"]
    wtrain = train.withColumn("task", F.lit(task))
    det = nv.with_threshold(nv.fit_ledoit_wolf(wtrain, spec.features), wtrain, ["task"])
    return Bundle(spec, state, std, model, thr, h, ALPHA, det), res.select("record_id", "residual"), wide


def train_task_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The training stage: a calibrated bundle per task saved under out_dir, with its summary row."""
    out_dir = out_dir or scratch_path(spark, "bundles")

    def one(t):
        b, residuals, wide = train_bundle(spark, root, t)
        b.save(f"{out_dir}/{t}", residuals)
        test = b.model.probability(wide.where(F.col("split") == "test"), b.spec.features, b.std).withColumn("g", F.lit(t))
        test_auc = mt.auc(test, ["g"]).collect()[0]["auc"]
        n_train, n_test = wide.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")).first()
        log.info("bundle %s saved to %s/%s", t, out_dir, t)
        return (t, n_train, n_test, len(b.spec.features), b.threshold, b.halfwidth, b.detector.threshold, test_auc)

    rows = per_task_concurrent(one)
    return spark.createDataFrame(rows, "task STRING, n_train BIGINT, n_test BIGINT, n_features INT, "
                                       "decision_threshold DOUBLE, halfwidth DOUBLE, novelty_threshold DOUBLE, "
                                       "test_auc DOUBLE")


def batch_summary(scored: DataFrame) -> DataFrame:
    """Rows scored, rows flagged and rows per risk level."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows_scored"), F.count_if(F.col("out_of_distribution")).alias("rows_flagged"),
        F.count_if(F.col("risk_level") == "Low").alias("low"),
        F.count_if(F.col("risk_level") == "Moderate").alias("moderate"),
        F.count_if(F.col("risk_level") == "High").alias("high"))


def score_uploaded_batch(spark: SparkSession, root: str, out_dir: str | None = None, task: str | None = None) -> DataFrame:
    """A task's raw table used as an upload (target ignored), scored with a freshly trained bundle; without ``task``,
    each task's. The scored table, which keeps the raw columns, and its summary are written under out_dir."""
    out_dir = out_dir or scratch_path(spark, "scored")
    out = []
    for t in [task] if task else TASKS:
        b, _, _ = train_bundle(spark, root, t)
        upload = read_raw(spark, root, t).drop(specs(spark, root)[t].target_column)
        scored = b.score(upload.withColumn("raw", F.struct(*upload.columns)), keep=("raw",))
        found = [c for c in scored.columns if c not in ("raw", "distance")]
        scored.select("raw.*", *found).write.parquet(f"{out_dir}/{t}/scored")
        table = spark.read.parquet(f"{out_dir}/{t}/scored")
        summary = batch_summary(table)
        summary.write.json(f"{out_dir}/{t}/summary")
        log.info("scored %s: %s", t, summary.first().asDict())
        out.append(table.select("record_id", *found))
    return union_all(out)


def bundle_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save each task's bundle, load it back and compare scores of its held-out rows: per task the
    row count and the largest absolute difference in probability (0 when the round trip is exact)."""
    out_dir = out_dir or scratch_path(spark, "roundtrip")
    rows = []
    for t in TASKS:
        b, residuals, _ = train_bundle(spark, root, t)
        b.save(f"{out_dir}/{t}", residuals)
        back = Bundle.load(spark, f"{out_dir}/{t}", specs(spark, root)[t])
        raw = read_raw(spark, root, t)
        before = b.score(raw).select("record_id", F.col("probability").alias("p0"),
                                     F.col("out_of_distribution").alias("o0"))
        after = back.score(raw).select("record_id", F.col("probability").alias("p1"),
                                       F.col("out_of_distribution").alias("o1"))
        j = before.join(after, "record_id").agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("p0") - F.col("p1"))).alias("max_abs_diff"),
            F.bool_and(F.col("o0").eqNullSafe(F.col("o1"))).alias("flags_equal")).collect()[0]
        rows.append((t, j["rows"], j["max_abs_diff"], j["flags_equal"], b.threshold == back.threshold))
    return spark.createDataFrame(rows, "task STRING, rows BIGINT, max_abs_diff DOUBLE, flags_equal BOOLEAN, "
                                       "threshold_equal BOOLEAN")
