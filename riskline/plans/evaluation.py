"""Evaluation jobs over stored model scores: confusion counts, threshold metrics, curves,
AUC, decision thresholds, conformal bands, bootstrap intervals and study summaries.

The stored scores are read once per job with exact repeated rows removed. Every statistic
is a grouped aggregate keyed by (task, model[, repeat, fold]); nothing is looped on the
driver and nothing row-level is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import div0, risk_level
from ..operators import metrics as m
from ..operators.ordered import unit_bucket
from ..operators.resample import replicated_metrics
from ..functions.stats import student_t_two_sided
from ..session import materialize, scratch_path, stored
from .common import holdout, model_scores, task_labels

TM = ["task", "model"]
ALPHA = 0.10


def _test(spark, root):
    return holdout(spark, root, "test")


def _oof(spark, root):
    return holdout(spark, root, "oof")


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp of hold-out test scores per task and model, positive iff p >= threshold."""
    return m.confusion(_test(spark, root), TM, threshold).select(
        *TM, *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1, specificity and balanced accuracy at threshold 0.5."""
    r = m.rates()
    return confusion_matrix(spark, root, 0.5).select(
        *TM, *[r[k].alias(k) for k in ("accuracy", "precision", "recall", "f1", "specificity", "balanced_accuracy")])


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per class precision, recall, F1 and support under p > 0.5, with macro and weighted means."""
    c = m.confusion(_test(spark, root), TM, 0.5, strict=True)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1, f1 = div0(tp, tp + fp), div0(tp, tp + fn), div0(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = div0(tn, tn + fn), div0(tn, tn + fp), div0(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("bigint").alias("support"))

    def wavg(a, b):
        return F.when(n > 0, (a * s0 + b * s1) / n).otherwise(F.lit(0.0))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return c.select(*TM, F.inline(rows))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per distinct score from an infinite first cut, collinear points dropped."""
    return m.roc_points(_test(spark, root), TM)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of hold-out test scores, ties counting half."""
    return m.auc(_test(spark, root), TM).select(
        *TM, F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"), "auc")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points per distinct score with the prevalence baseline."""
    return m.pr_points(_test(spark, root), TM)


def _cv(spark, root):
    return model_scores(spark, root).where((F.col("study") == "cv") & (F.col("role") == "test"))


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (task, model, repeat, fold): sizes, AUC, accuracy and F1 (p > 0.5) of stored CV scores."""
    keys = ["task", "model", "repeat", "fold"]
    cv = _cv(spark, root)
    conf = m.confusion(cv, keys, 0.5, strict=True)
    r = m.rates()
    a = m.auc(cv, keys)
    w = Window.partitionBy("task", "model", "repeat")
    n_test = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return conf.join(a, keys).select(
        *keys, (F.sum(n_test).over(w) - n_test).cast("bigint").alias("n_train"), n_test.cast("bigint").alias("n_test"),
        "auc", r["accuracy"].alias("accuracy"), r["f1"].alias("f1"))


def youden_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Threshold maximising TPR - FPR over out-of-fold scores (highest cut on ties)."""
    return m.youden(_oof(spark, root), TM)


def f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 cut among 0.05, 0.06, ..., 0.95 over out-of-fold scores; lowest cut on ties."""
    return f1_cut(_oof(spark, root), TM)


def f1_cut(df: DataFrame, keys: list[str], lo: int = 5, hi: int = 95) -> DataFrame:
    """Cuts t_j = (lo + j) / 100. Each row is positive for the cuts at or below its score, so it
    is counted once at the index of its highest cut and suffix sums over the fixed cut grid give
    tp and fp at every cut (at most 91 rows per group after the first aggregate)."""
    p = F.col("probability")
    j0 = (F.floor(p * 100) - lo).cast("int")

    def cut(j):
        return (F.lit(lo) + j) / F.lit(100.0)

    j1 = F.when(p >= cut(j0 + 1), j0 + 1).when(p < cut(j0), j0 - 1).otherwise(j0)
    top = F.least(F.greatest(j1, F.lit(-1)), F.lit(hi - lo))
    counts = df.groupBy(*keys, top.alias("j")).agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") != 1).alias("neg"))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"))
    grid = totals.select(*keys, "P", F.explode(F.sequence(F.lit(0), F.lit(hi - lo))).alias("j"))
    g = grid.join(counts, [*keys, "j"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*keys).orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(*keys, "j", "P", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp"))
    f1 = div0(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + (F.col("P") - F.col("tp")))
    best = g.groupBy(*keys).agg(F.max(F.struct(f1.alias("f1"), (-F.col("j")).alias("nj"))).alias("b"))
    return best.select(*keys, F.round((F.lit(lo) - F.col("b.nj")) / 100.0, 2).alias("threshold"),
                       F.col("b.f1").alias("f1"))


def prevalence_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Cut at the out-of-fold positive rate, beside the fixed 0.5 control."""
    return _oof(spark, root).groupBy(*TM).agg(F.avg("target").alias("threshold")).withColumn("control", F.lit(0.5))


def decision_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class and label at the Youden cut, confidence and risk level per hold-out row."""
    thr = youden_threshold(spark, root).select(*TM, "threshold")
    lab = task_labels(spark, root)
    t = _test(spark, root).join(thr, TM).join(F.broadcast(lab), "task")
    pred = (F.col("probability") >= F.col("threshold")).cast("int")
    return t.select(
        *TM, "record_id", pred.alias("predicted"),
        F.when(pred == 1, F.col("positive_label")).otherwise(F.col("negative_label")).alias("predicted_label"),
        F.greatest(F.col("probability"), 1 - F.col("probability")).alias("confidence"),
        risk_level("probability").alias("risk_level"))


def risk_level_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives, positive rate and mean probability per task, model and risk level."""
    t = _test(spark, root)
    return t.groupBy(*TM, risk_level("probability").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 1).alias("positives"),
        F.avg("probability").alias("mean_probability"),
    ).select(*TM, "risk_level", "rows", "positives", (F.col("positives") / F.col("rows")).alias("positive_rate"),
             "mean_probability")


def holdout_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test AUC, out-of-fold AUC and Youden cut per task and model, ranked by test AUC."""
    test_auc = m.auc(_test(spark, root), TM).select(*TM, F.col("auc").alias("test_auc"))
    oof_auc = m.auc(_oof(spark, root), TM).select(*TM, F.col("auc").alias("oof_auc"))
    thr = youden_threshold(spark, root).select(*TM, "threshold")
    j = test_auc.join(oof_auc, TM, "full").join(thr, TM, "full")
    w = Window.partitionBy("task").orderBy(F.col("test_auc").desc_nulls_last())
    return j.select(*TM, "test_auc", "oof_auc", "threshold", F.rank().over(w).alias("rank"))


def evaluate_all_tasks(spark: SparkSession, root: str, out_dir: str | None = None, tasks: list[str] | None = None) -> DataFrame:
    """Hold-out metrics per task and model under the default rule (p > 0.5) and the learned cut.

    Writes one JSON document per task, with its models, under ``metrics``, and the table ``comparison`` of all tasks,
    which is returned as read back."""
    found = _holdout_metrics(spark, root)
    out_dir = out_dir or scratch_path(spark, "evaluation")
    (found if tasks is None else found.where(F.col("task").isin(tasks))).write.parquet(f"{out_dir}/comparison")
    table = spark.read.schema(found.schema).parquet(f"{out_dir}/comparison")
    models = F.array_sort(F.collect_list(F.struct(*[c for c in found.columns if c != "task"])))
    table.groupBy("task").agg(models.alias("models")).write.partitionBy("task").json(
        f"{out_dir}/metrics", ignoreNullFields=False)
    return table


def _holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _test(spark, root)
    thr = youden_threshold(spark, root).select(*TM, "threshold")
    tt = t.join(thr, TM)
    d = m.confusion(tt, TM, 0.5, strict=True)
    lr = m.confusion(tt, TM, F.col("threshold")).select(*TM, *[F.col(c).alias(c + "_l") for c in ("tn", "fp", "fn", "tp")])
    a = m.auc(t, TM).select(*TM, "auc")
    rd, rl = m.rates(), m.rates("tn_l", "fp_l", "fn_l", "tp_l")
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return d.join(lr, TM).join(a, TM).join(thr, TM).select(
        *TM, n.cast("bigint").alias("n_test"), "auc", "threshold",
        *[rd[k].alias(f"{k}_default") for k in ("accuracy", "precision", "recall", "f1")],
        *[rl[k].alias(f"{k}_learned") for k in ("accuracy", "precision", "recall", "f1")])


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Mean CV AUC per task and model, competition rank, gap to the best and the best flag."""
    s = cv_summary(spark, root).where(F.col("auc").isNotNull()).groupBy(*TM).agg(F.avg("auc").alias("mean_auc"))
    w = Window.partitionBy("task").orderBy(F.col("mean_auc").desc())
    wt = Window.partitionBy("task")
    r = F.rank().over(w)
    return s.select(*TM, "mean_auc", r.alias("rank"), (F.max("mean_auc").over(wt) - F.col("mean_auc")).alias("gap"),
                    (r == 1).alias("best"))


def conformal_halfwidth(spark: SparkSession, root: str, alpha: float = ALPHA) -> DataFrame:
    """k-th smallest out-of-fold residual |y - p| per task and model, k = ceil((n+1)(1-alpha))."""
    o = _oof(spark, root).withColumn("residual", F.abs(F.col("target") - F.col("probability")))
    return m.kth_smallest(o, TM, "residual", m.conformal_k(alpha)).select(
        *TM, F.col("n").cast("bigint").alias("n"), "k", F.col("value").alias("h"))


def probability_band(spark: SparkSession, root: str) -> DataFrame:
    """[max(0, p - h), min(1, p + h)] around each hold-out probability and whether it holds the label."""
    h = conformal_halfwidth(spark, root).select(*TM, "h")
    t = _test(spark, root).join(h, TM, "left")
    p = F.col("probability")
    lo = F.when(F.col("h").isNull(), p).otherwise(F.greatest(F.lit(0.0), p - F.col("h")))
    hi = F.when(F.col("h").isNull(), p).otherwise(F.least(F.lit(1.0), p + F.col("h")))
    return t.select(*TM, "record_id", "probability", lo.alias("low"), hi.alias("high"), "target").select(
        *TM, "record_id", "probability", "low", "high",
        ((F.col("low") <= F.col("target")) & (F.col("target") <= F.col("high"))).alias("covered"))


def label_sets(spark: SparkSession, root: str, alpha: float = ALPHA) -> DataFrame:
    """Split-conformal label sets from out-of-fold nonconformity 1 - p_true."""
    o = _oof(spark, root).withColumn(
        "score", F.when(F.col("target") == 1, 1 - F.col("probability")).otherwise(F.col("probability")))
    q = m.kth_smallest(o, TM, "score", m.conformal_k(alpha)).select(*TM, F.col("value").alias("q"))
    t = _test(spark, root).join(q, TM, "left")
    return t.select(*TM, "record_id", (F.col("probability") <= F.col("q")).alias("in0"),
                    ((1 - F.col("probability")) <= F.col("q")).alias("in1"))


def conformal_set_stats(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, mean size and singleton / both / empty rates of the label sets."""
    s = label_sets(spark, root).join(_test(spark, root).select(*TM, "record_id", "target"), [*TM, "record_id"])
    size = F.col("in0").cast("int") + F.col("in1").cast("int")
    hit = F.when(F.col("target") == 1, F.col("in1")).otherwise(F.col("in0")).cast("int")
    return s.groupBy(*TM).agg(
        F.count(F.lit(1)).alias("n"), F.avg(hit).alias("coverage"), F.avg(size).alias("mean_size"),
        F.avg((size == 1).cast("int")).alias("singleton"), F.avg((size == 2).cast("int")).alias("both"),
        F.avg((size == 0).cast("int")).alias("empty"))


def wilson(k, n, z: float = 1.96):
    """Wilson score interval (low, high) for k successes of n; NULL for n = 0."""
    k, n = F.col(k) if isinstance(k, str) else k, F.col(n) if isinstance(n, str) else n
    phat = k / n
    denom = 1 + z * z / n
    centre = (phat + z * z / (2 * n)) / denom
    half = z * F.sqrt(phat * (1 - phat) / n + z * z / (4 * n * n)) / denom
    return F.when(n > 0, centre - half), F.when(n > 0, centre + half)


def band_coverage_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Band coverage of hold-out labels with a 95% Wilson interval, bands holding 0.5, mean width."""
    b = probability_band(spark, root).groupBy(*TM).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("covered").alias("covered"),
        F.count_if((F.col("low") <= 0.5) & (F.col("high") >= 0.5)).alias("contains_half"),
        F.avg(F.col("high") - F.col("low")).alias("mean_width"))
    lo, hi = wilson("covered", "n")
    return b.select(*TM, "n", "covered", (F.col("covered") / F.col("n")).alias("coverage"), lo.alias("wilson_low"),
                    hi.alias("wilson_high"), "contains_half", "mean_width")


PRETRAINED_MODEL = "pretrained_net"


def corrected_ttest(fold_auc: DataFrame, keys: list[str], against: str = PRETRAINED_MODEL) -> DataFrame:
    """Corrected resampled t-test of per-fold AUC differences (pretrained model minus each model).

    fold_auc: (keys..., model, fold_key, auc, n_train, n_test). Returns keys, model, k, mean_auc, sd_auc,
    mean_diff, t, p_value.
    """
    a = fold_auc.where(F.col("auc").isNotNull())
    ref = a.where(F.col("model") == against).select(*keys, "fold_key", F.col("auc").alias("ref_auc"))
    paired = a.join(ref, [*keys, "fold_key"])
    own = fold_auc.groupBy(*keys, "model").agg(F.avg("auc").alias("mean_auc"), F.stddev_samp("auc").alias("sd_auc"))
    diff = paired.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).cast("int").alias("k"), F.avg(F.col("ref_auc") - F.col("auc")).alias("mean_diff"),
        F.var_samp(F.col("ref_auc") - F.col("auc")).alias("var"), F.avg("n_test").alias("nte"),
        F.avg("n_train").alias("ntr"))
    j = own.join(diff, [*keys, "model"], "left")
    ok = (F.col("model") != against) & (F.col("k") >= 2) & (F.col("var") > 0)
    t = F.when(ok, F.col("mean_diff") / F.sqrt((1 / F.col("k") + F.col("nte") / F.col("ntr")) * F.col("var")))
    j = j.withColumn("t", t)
    return j.select(*keys, "model", F.coalesce(F.col("k"), F.lit(0)).alias("k"), "mean_auc", "sd_auc", "mean_diff",
                    "t", F.when(F.col("t").isNotNull(), student_t_two_sided(F.col("t"), F.col("k") - 1)).alias("p_value"))


SUMMARY_COLUMNS, TEST_COLUMNS = ["k", "mean_auc", "sd_auc"], ["k", "mean_diff", "t", "p_value"]


def analyze_study(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean and SD of per-fold CV AUC and a corrected paired t-test against the pretrained model, one row per task and
    model. The two are written as the tables ``summary`` and ``tests``, and joined as read back."""
    s = cv_summary(spark, root).withColumn("fold_key", F.struct("repeat", "fold"))
    found = stored(corrected_ttest(s, ["task"]), "study")
    out_dir = out_dir or scratch_path(spark, "study-tables")
    for name, columns in (("summary", SUMMARY_COLUMNS), ("tests", TEST_COLUMNS)):
        found.select("task", "model", *columns).write.parquet(f"{out_dir}/{name}")
    summary, tests = (spark.read.parquet(f"{out_dir}/{name}") for name in ("summary", "tests"))
    return summary.join(tests.drop("k"), ["task", "model"]).select("task", "model", *SUMMARY_COLUMNS, *TEST_COLUMNS[1:])


def study_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per task with a model beside the pretrained one: range of AUC differences, smallest p-value (null if there is
    none), count of p < 0.05 and whether the conformal label sets equal the labels inside the probability band for every
    row."""
    return roll_up(analyze_study(spark, root), probability_band(spark, root), label_sets(spark, root))


def roll_up(study: DataFrame, band: DataFrame, sets: DataFrame) -> DataFrame:
    a = study.where(F.col("model") != PRETRAINED_MODEL).groupBy("task").agg(
        F.min("mean_diff").alias("min_diff"), F.max("mean_diff").alias("max_diff"), F.min("p_value").alias("min_p"),
        F.count_if(F.col("p_value") < 0.05).alias("n_significant"))
    same = band.join(sets, [*TM, "record_id"]).groupBy("task").agg(F.bool_and(
        ((F.col("low") <= 0) == F.col("in0")) & ((F.col("high") >= 1) == F.col("in1"))).alias("band_equals_sets"))
    return a.join(same, "task", "left").select("task", "min_diff", "max_diff", "min_p", "n_significant",
                                              "band_equals_sets")


REPLICATES = 2000


def _f1(tp, fp, fn):
    return div0(2 * F.col(tp), 2 * F.col(tp) + F.col(fp) + F.col(fn))


def _boot_metrics(spark, root, replicates: int) -> DataFrame:
    """Per (task, model, replicate): weighted AUC, F1 at 0.5 and F1 at the Youden cut. All models of a task see the same
    resamples; those with one class are skipped."""
    thr = youden_threshold(spark, root).select(*TM, F.col("threshold").alias("youden"))
    rows = _test(spark, root).join(thr, TM).withColumn("half", F.lit(0.5))
    found = replicated_metrics(rows, TM, ["task", "record_id"], ["half", "youden"], replicates)
    return found.where(F.col("auc").isNotNull()).select(
        *TM, "replicate", "auc", *[_f1(f"tp_{c}", f"fp_{c}", f"fn_{c}").alias(f"f1_{c}") for c in ("half", "youden")])


def bootstrap_ci(spark: SparkSession, root: str, replicates: int = REPLICATES) -> DataFrame:
    """95% bootstrap intervals of hold-out AUC, F1 at 0.5 and F1 at the Youden cut."""
    b = _boot_metrics(spark, root, replicates)
    long = b.select(*TM, F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).alias("v"))
                                               for k in ("auc", "f1_half", "f1_youden")])))
    ci = long.groupBy(*TM, "metric").agg(F.percentile("v", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    t = _test(spark, root)
    thr = youden_threshold(spark, root).select(*TM, "threshold")
    pa = m.auc(t, TM).select(*TM, "auc")
    c1 = m.confusion(t, TM, 0.5)
    c2 = m.confusion(t.join(thr, TM), TM, F.col("threshold")).select(
        *TM, *[F.col(c).alias(c + "_y") for c in ("tn", "fp", "fn", "tp")])
    f1 = _f1
    point = pa.join(c1, TM).join(c2, TM).select(*TM, F.inline(F.array(
        F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("point")),
        F.struct(F.lit("f1_half").alias("metric"), f1("tp", "fp", "fn").alias("point")),
        F.struct(F.lit("f1_youden").alias("metric"), f1("tp_y", "fp_y", "fn_y").alias("point")))))
    return point.join(ci, [*TM, "metric"], "left").select(
        *TM, "metric", "point", F.col("q")[0].alias("low"), F.col("q")[1].alias("high"))


def paired_auc_diff(spark: SparkSession, root: str, replicates: int = REPLICATES) -> DataFrame:
    """Paired bootstrap of AUC(pretrained model) - AUC(model) on shared resamples."""
    a = replicated_metrics(_test(spark, root), TM, ["task", "record_id"], replicates=replicates).where(F.col("auc").isNotNull())
    a = stored(a, "replicates")
    ref = a.where(F.col("model") == PRETRAINED_MODEL).select("task", "replicate", F.col("auc").alias("ref"))
    d = a.where(F.col("model") != PRETRAINED_MODEL).join(ref, ["task", "replicate"]).withColumn(
        "diff", F.col("ref") - F.col("auc"))
    g = d.groupBy(*TM).agg(F.avg("diff").alias("mean_diff"),
                           F.percentile("diff", F.array(F.lit(0.025), F.lit(0.975))).alias("q"))
    return g.select(*TM, "mean_diff", F.col("q")[0].alias("low"), F.col("q")[1].alias("high")).withColumn(
        "excludes_zero", (F.col("low") > 0) | (F.col("high") < 0))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HT = "(SELECT DISTINCT * FROM model_scores WHERE study = 'holdout' AND role = 'test')"
_HO = "(SELECT DISTINCT * FROM model_scores WHERE study = 'holdout' AND role = 'oof')"
_CV = "(SELECT DISTINCT * FROM model_scores WHERE study = 'cv' AND role = 'test')"


def _conf_sql(src: str, keys: str, pred: str) -> str:
    return f"""SELECT {keys},
      count(*) FILTER (WHERE target <> 1 AND NOT ({pred})) AS tn, count(*) FILTER (WHERE target <> 1 AND ({pred})) AS fp,
      count(*) FILTER (WHERE target = 1 AND NOT ({pred})) AS fn, count(*) FILTER (WHERE target = 1 AND ({pred})) AS tp
    FROM {src} GROUP BY {keys}"""


def _auc_sql(src: str, keys: str) -> str:
    return f"""SELECT {keys}, sum(target) AS n_pos, sum(1 - target) AS n_neg,
      CASE WHEN sum(target) > 0 AND sum(1 - target) > 0 THEN
        (sum(CASE WHEN target = 1 THEN r END) - sum(target) * (sum(target) + 1) / 2.0) / (sum(target) * sum(1 - target))
      END AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                  + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2.0 AS r FROM {src})
    GROUP BY {keys}"""


def _youden_sql(src: str) -> str:
    return f"""WITH c AS (SELECT task, model, probability, sum(target) AS pos, sum(1 - target) AS neg FROM {src} GROUP BY ALL),
    cc AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY task, model) AS P,
                  sum(neg) OVER (PARTITION BY task, model) AS N
           FROM c WINDOW w AS (PARTITION BY task, model ORDER BY probability DESC))
    SELECT task, model,
      least(greatest(CASE WHEN min(P) = 0 OR min(N) = 0 OR max(tp * N - fp * P) <= 0 THEN 0.5
                          ELSE arg_max(probability, (tp * N - fp * P) * 10 + probability) END, 0.01), 0.99) AS threshold,
      CASE WHEN min(P) > 0 AND min(N) > 0 THEN max(tp * N - fp * P) / (min(P) * min(N)) END AS j
    FROM cc GROUP BY task, model"""


CONFUSION_MATRIX_SQL = _conf_sql(_HT, "task, model", "probability >= 0.5")

THRESHOLD_METRICS_SQL = f"""SELECT task, model, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
  CASE WHEN tn + fp > 0 THEN ((CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) + tn / (tn + fp)) / 2 END
    AS balanced_accuracy
FROM ({CONFUSION_MATRIX_SQL})"""

CLASSIFICATION_REPORT_SQL = f"""WITH c AS ({_conf_sql(_HT, "task, model", "probability > 0.5")}),
per AS (
  SELECT task, model, '1' AS label, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, tp + fn AS support FROM c
  UNION ALL
  SELECT task, model, '0', CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END,
         CASE WHEN 2 * tn + fp + fn = 0 THEN 0 ELSE 2 * tn / (2 * tn + fp + fn) END, tn + fp FROM c)
SELECT * FROM per
UNION ALL SELECT task, model, 'macro', avg(precision), avg(recall), avg(f1), sum(support) FROM per GROUP BY task, model
UNION ALL SELECT task, model, 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM per GROUP BY task, model"""

ROC_AUC_SQL = _auc_sql(_HT, "task, model")

ROC_CURVE_SQL = f"""WITH c AS (SELECT task, model, probability, sum(target) AS pos, sum(1 - target) AS neg FROM {_HT} GROUP BY ALL),
pts AS (
  SELECT task, model, probability AS thr, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER w AS seq FROM c WINDOW w AS (PARTITION BY task, model ORDER BY probability DESC)
  UNION ALL SELECT DISTINCT task, model, 'Infinity'::DOUBLE, 0, 0, 0 FROM c),
tot AS (SELECT task, model, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY ALL),
nb AS (SELECT *, lag(fp) OVER w AS pfp, lag(tp) OVER w AS ptp, lead(fp) OVER w AS nfp, lead(tp) OVER w AS ntp
       FROM pts WINDOW w AS (PARTITION BY task, model ORDER BY seq)),
kept AS (SELECT * FROM nb WHERE pfp IS NULL OR nfp IS NULL OR (fp - pfp) * (ntp - tp) <> (tp - ptp) * (nfp - fp))
SELECT k.task, k.model, CAST(row_number() OVER (PARTITION BY k.task, k.model ORDER BY seq) - 1 AS INTEGER) AS position,
       thr AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM kept k JOIN tot USING (task, model)"""

PR_CURVE_SQL = f"""WITH c AS (SELECT task, model, probability, sum(target) AS pos, sum(1 - target) AS neg FROM {_HT} GROUP BY ALL),
cc AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY task, model) AS P,
              sum(pos + neg) OVER (PARTITION BY task, model) AS n
       FROM c WINDOW w AS (PARTITION BY task, model ORDER BY probability DESC))
SELECT task, model, probability AS threshold, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall, P / n AS baseline FROM cc
UNION ALL SELECT DISTINCT task, model, NULL, 1.0, 0.0, P / n FROM cc"""

YOUDEN_THRESHOLD_SQL = _youden_sql(_HO)

F1_THRESHOLD_SQL = f"""WITH cuts AS (SELECT CAST(round(0.05 + 0.01 * i, 2) AS DOUBLE) AS t, i FROM range(0, 91) r(i)),
g AS (SELECT task, model, t, i, count(*) FILTER (WHERE target = 1 AND probability >= t) AS tp,
             count(*) FILTER (WHERE target <> 1 AND probability >= t) AS fp,
             count(*) FILTER (WHERE target = 1 AND probability < t) AS fn
      FROM {_HO} CROSS JOIN cuts GROUP BY task, model, t, i),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM g)
SELECT task, model, arg_min(t, (-f1, i)) AS threshold, max(f1) AS f1 FROM f GROUP BY task, model"""

PREVALENCE_THRESHOLD_SQL = f"SELECT task, model, avg(target) AS threshold, 0.5 AS control FROM {_HO} GROUP BY ALL"

DECISION_LABELS_SQL = f"""SELECT t.task, t.model, t.record_id, CAST(t.probability >= y.threshold AS INTEGER) AS predicted,
  CASE WHEN t.probability >= y.threshold THEN s.positive_label ELSE s.negative_label END AS predicted_label,
  greatest(t.probability, 1 - t.probability) AS confidence,
  CASE WHEN t.probability < 0.33 THEN 'Low' WHEN t.probability < 0.66 THEN 'Moderate' ELSE 'High' END AS risk_level
FROM {_HT} t JOIN ({YOUDEN_THRESHOLD_SQL}) y USING (task, model) JOIN task_specs s ON s.disease_key = t.task"""

RISK_LEVEL_CALIBRATION_SQL = f"""SELECT task, model,
  CASE WHEN probability < 0.33 THEN 'Low' WHEN probability < 0.66 THEN 'Moderate' ELSE 'High' END AS risk_level,
  count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
  count(*) FILTER (WHERE target = 1) / count(*) AS positive_rate, avg(probability) AS mean_probability
FROM {_HT} GROUP BY ALL"""

CV_SUMMARY_SQL = f"""WITH a AS ({_auc_sql(_CV, "task, model, repeat, fold")}),
c AS ({_conf_sql(_CV, "task, model, repeat, fold", "probability > 0.5")})
SELECT task, model, repeat, fold,
  sum(tn + fp + fn + tp) OVER (PARTITION BY task, model, repeat) - (tn + fp + fn + tp) AS n_train,
  tn + fp + fn + tp AS n_test, auc, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c JOIN a USING (task, model, repeat, fold)"""

HOLDOUT_COMPARISON_SQL = f"""SELECT task, model, t.auc AS test_auc, o.auc AS oof_auc, y.threshold,
  CAST(rank() OVER (PARTITION BY task ORDER BY t.auc DESC NULLS LAST) AS INTEGER) AS rank
FROM ({_auc_sql(_HT, "task, model")}) t FULL JOIN ({_auc_sql(_HO, "task, model")}) o USING (task, model)
FULL JOIN ({YOUDEN_THRESHOLD_SQL}) y USING (task, model)"""

EVALUATE_ALL_TASKS_SQL = f"""WITH y AS ({YOUDEN_THRESHOLD_SQL}),
t AS (SELECT * FROM {_HT} JOIN y USING (task, model)),
d AS ({_conf_sql("t", "task, model", "probability > 0.5")}),
l AS ({_conf_sql("t", "task, model", "probability >= threshold")}),
a AS ({_auc_sql(_HT, "task, model")})
SELECT task, model, d.tn + d.fp + d.fn + d.tp AS n_test, a.auc, y.threshold,
  (d.tp + d.tn) / (d.tn + d.fp + d.fn + d.tp) AS accuracy_default,
  CASE WHEN d.tp + d.fp = 0 THEN 0 ELSE d.tp / (d.tp + d.fp) END AS precision_default,
  CASE WHEN d.tp + d.fn = 0 THEN 0 ELSE d.tp / (d.tp + d.fn) END AS recall_default,
  CASE WHEN 2 * d.tp + d.fp + d.fn = 0 THEN 0 ELSE 2 * d.tp / (2 * d.tp + d.fp + d.fn) END AS f1_default,
  (l.tp + l.tn) / (l.tn + l.fp + l.fn + l.tp) AS accuracy_learned,
  CASE WHEN l.tp + l.fp = 0 THEN 0 ELSE l.tp / (l.tp + l.fp) END AS precision_learned,
  CASE WHEN l.tp + l.fn = 0 THEN 0 ELSE l.tp / (l.tp + l.fn) END AS recall_learned,
  CASE WHEN 2 * l.tp + l.fp + l.fn = 0 THEN 0 ELSE 2 * l.tp / (2 * l.tp + l.fp + l.fn) END AS f1_learned
FROM d JOIN l USING (task, model) JOIN a USING (task, model) JOIN y USING (task, model)"""

LEADERBOARD_SQL = f"""WITH s AS (SELECT task, model, avg(auc) AS mean_auc FROM ({CV_SUMMARY_SQL}) WHERE auc IS NOT NULL GROUP BY ALL)
SELECT task, model, mean_auc, CAST(rank() OVER (PARTITION BY task ORDER BY mean_auc DESC) AS INTEGER) AS rank,
  max(mean_auc) OVER (PARTITION BY task) - mean_auc AS gap,
  rank() OVER (PARTITION BY task ORDER BY mean_auc DESC) = 1 AS best FROM s"""

CONFORMAL_HALFWIDTH_SQL = f"""WITH r AS (SELECT task, model, abs(target - probability) AS res,
  row_number() OVER (PARTITION BY task, model ORDER BY abs(target - probability)) AS rn,
  count(*) OVER (PARTITION BY task, model) AS n FROM {_HO}),
k AS (SELECT DISTINCT task, model, n, CAST(least(greatest(ceil((n + 1) * 0.9), 1), n) AS BIGINT) AS k FROM r)
SELECT k.task, k.model, k.n, k.k, r.res AS h FROM k JOIN r ON r.task = k.task AND r.model = k.model AND r.rn = k.k"""

PROBABILITY_BAND_SQL = f"""SELECT task, model, record_id, probability,
  CASE WHEN h IS NULL THEN probability ELSE greatest(0, probability - h) END AS low,
  CASE WHEN h IS NULL THEN probability ELSE least(1, probability + h) END AS high,
  (CASE WHEN h IS NULL THEN probability ELSE greatest(0, probability - h) END) <= target
  AND target <= (CASE WHEN h IS NULL THEN probability ELSE least(1, probability + h) END) AS covered
FROM {_HT} LEFT JOIN ({CONFORMAL_HALFWIDTH_SQL}) USING (task, model)"""

LABEL_SETS_SQL = f"""WITH s AS (SELECT task, model, CASE WHEN target = 1 THEN 1 - probability ELSE probability END AS sc,
  row_number() OVER (PARTITION BY task, model ORDER BY CASE WHEN target = 1 THEN 1 - probability ELSE probability END) AS rn,
  count(*) OVER (PARTITION BY task, model) AS n FROM {_HO}),
q AS (SELECT task, model, sc AS q FROM s WHERE rn = least(greatest(ceil((n + 1) * 0.9), 1), n))
SELECT task, model, record_id, probability <= q AS in0, 1 - probability <= q AS in1
FROM {_HT} LEFT JOIN q USING (task, model)"""

CONFORMAL_SET_STATS_SQL = f"""WITH s AS (SELECT l.*, t.target, CAST(in0 AS INTEGER) + CAST(in1 AS INTEGER) AS size
  FROM ({LABEL_SETS_SQL}) l JOIN {_HT} t USING (task, model, record_id))
SELECT task, model, count(*) AS n, avg(CASE WHEN target = 1 THEN CAST(in1 AS INTEGER) ELSE CAST(in0 AS INTEGER) END) AS coverage,
  avg(size) AS mean_size, avg(CAST(size = 1 AS INTEGER)) AS singleton, avg(CAST(size = 2 AS INTEGER)) AS both,
  avg(CAST(size = 0 AS INTEGER)) AS empty FROM s GROUP BY ALL"""

BAND_COVERAGE_HOLDOUT_SQL = f"""WITH b AS (SELECT task, model, count(*) AS n, count(*) FILTER (WHERE covered) AS covered,
  count(*) FILTER (WHERE low <= 0.5 AND high >= 0.5) AS contains_half, avg(high - low) AS mean_width
  FROM ({PROBABILITY_BAND_SQL}) GROUP BY ALL)
SELECT task, model, n, covered, covered / n AS coverage,
  CASE WHEN n > 0 THEN ((covered / n + 1.96 * 1.96 / (2 * n)) - 1.96 * sqrt((covered / n) * (1 - covered / n) / n
       + 1.96 * 1.96 / (4 * n * n))) / (1 + 1.96 * 1.96 / n) END AS wilson_low,
  CASE WHEN n > 0 THEN ((covered / n + 1.96 * 1.96 / (2 * n)) + 1.96 * sqrt((covered / n) * (1 - covered / n) / n
       + 1.96 * 1.96 / (4 * n * n))) / (1 + 1.96 * 1.96 / n) END AS wilson_high,
  contains_half, mean_width FROM b"""
