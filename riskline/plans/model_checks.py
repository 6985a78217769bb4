"""Checks to make before a model is acted on: net benefit per threshold, reliability of its
probabilities, and performance by sex and age group.

All three reduce the stored scores to small grouped counts first; no row is compared with every
threshold and no group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.exprs import strip_ws
from ..operators import metrics as m
from ..operators.cleaning import union_all
from ..sources.tables import TASKS, read_raw, read_table
from .common import holdout, model_scores
from .evaluation import _HT, _auc_sql, YOUDEN_THRESHOLD_SQL, youden_threshold
from .splits import SHIFT_SPLIT_SQL, median_age

TM = ["task", "model"]
SEX_FIELDS = {"heart": "sex", "liver": "gender"}


def highest_cut(p: Column, steps: int) -> Column:
    """The largest k with k / steps <= p, edges compared as the decimals they are written as."""
    k = F.floor(p * steps).cast("int")
    return F.when(p >= (k + 1) / F.lit(float(steps)), k + 1).when(p < k / F.lit(float(steps)), k - 1).otherwise(k)


def decision_curve(spark: SparkSession, root: str) -> DataFrame:
    """Net benefit of acting on each model at the thresholds 0.01 to 0.99, beside treating everyone.

    A row counts once, at the highest threshold it reaches; running sums over the 99 thresholds then
    give the true and false positives at each."""
    keys = [*TM, "role"]
    rows = model_scores(spark, root).where((F.col("study") == "holdout") & F.col("role").isin("oof", "test"))
    top = F.least(F.greatest(highest_cut(F.col("probability"), 100), F.lit(0)), F.lit(99))
    counts = rows.groupBy(*keys, F.coalesce(top, F.lit(0)).alias("cut")).agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
    grid = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("n").alias("total")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(99))).alias("cut"))
    above = Window.partitionBy(*keys).orderBy(F.col("cut").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = grid.join(counts, [*keys, "cut"], "left").fillna(0, ["pos", "n"]).select(
        *keys, "cut", "P", "total", F.sum("pos").over(above).alias("tp"),
        (F.sum("n").over(above) - F.sum("pos").over(above)).alias("fp")).where(F.col("cut") > 0)
    odds = F.col("cut") / (100 - F.col("cut"))
    treat_all = (F.col("P") - (F.col("total") - F.col("P")) * odds) / F.col("total")
    net = (F.col("tp") - F.col("fp") * odds) / F.col("total")
    return g.select(*keys, (F.col("cut") / 100.0).alias("threshold"), net.alias("net_benefit"),
                    treat_all.alias("treat_all"), (net > F.greatest(treat_all, F.lit(0.0)) + 1e-9).alias("useful"))


def reliability_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed rates in ten probability bins, with the Brier score and the
    expected calibration error of the model on each of its rows."""
    p = F.col("probability")
    rows = holdout(spark, root, "test").where(p.isNotNull())
    bins = rows.groupBy(*TM, F.least(highest_cut(p, 10), F.lit(9)).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg("target").alias("positive_rate"), F.sum((p - F.col("target")) ** 2).alias("_sq"))
    w = Window.partitionBy(*TM)
    n = F.sum("rows").over(w)
    gap = F.abs(F.col("positive_rate") - F.col("mean_probability"))
    return bins.select(*TM, "bin", "rows", "mean_probability", "positive_rate", (F.sum("_sq").over(w) / n).alias("brier"),
                       (F.sum(F.col("rows") * gap).over(w) / n).alias("ece"))


def record_groups(spark: SparkSession, root: str) -> DataFrame:
    """(task, record_id, groups): each record's sex and age group; missing or undeclared values are 'unknown'."""
    labels = read_table(spark, root, "field_specs").select(
        F.col("disease_key").alias("task"), F.col("name"), F.explode("categories").alias("c")).select(
        "task", "name", F.lower(strip_ws("c.code")).alias("code"), "c.label").dropDuplicates(["task", "name", "code"])
    out = []
    for t in TASKS:
        sex = F.lower(strip_ws(F.col(SEX_FIELDS[t]).cast("string"))) if t in SEX_FIELDS else F.lit(None).cast("string")
        raw = read_raw(spark, root, t).groupBy("record_id").agg(F.min("age").cast("double").alias("age"),
                                                                F.min(sex).alias("code"))
        known = labels.where((F.col("task") == t) & (F.col("name") == SEX_FIELDS.get(t))).select("code", "label")
        age = F.when(F.col("age") <= F.col("median"), "low").when(F.col("age") > F.col("median"), "high")
        by_age = F.struct(F.lit("age").alias("grouping"), F.coalesce(age, F.lit("unknown")).alias("subgroup"))
        by_sex = F.struct(F.lit("sex").alias("grouping"), F.coalesce("label", F.lit("unknown")).alias("subgroup"))
        median = median_age(spark, root, t).withColumn("task", F.lit(t))
        joined = raw.withColumn("task", F.lit(t)).join(median, "task").join(known, "code", "left")
        out.append(joined.select("task", "record_id",
                                 F.array(*([by_age, by_sex] if t in SEX_FIELDS else [by_age])).alias("groups")))
    return union_all(out)


def subgroup_performance(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC, recall, specificity and precision by sex and by age group, at each model's learned
    threshold; ``recall_gap`` is how far a subgroup's recall lies below the best known subgroup's."""
    keys = [*TM, "grouping", "subgroup"]
    scored = holdout(spark, root, "test").join(youden_threshold(spark, root).select(*TM, "threshold"), TM, "left")
    rows = scored.join(record_groups(spark, root), ["task", "record_id"]).select("*", F.inline("groups"))
    conf = m.confusion(rows, keys, F.coalesce("threshold", F.lit(0.5)))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rates = conf.join(m.auc(rows, keys).select(*keys, "auc"), keys).select(
        *keys, (tn + fp + fn + tp).cast("long").alias("rows"), (tp + fn).cast("long").alias("positives"), "auc",
        F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(tn, tn + fp).alias("specificity"),
        F.try_divide(tp, tp + fp).alias("precision"))
    best = F.max(F.when(F.col("subgroup") != "unknown", F.col("recall"))).over(Window.partitionBy(*TM, "grouping"))
    return rates.withColumn("recall_gap", best - F.col("recall"))


DECISION_CURVE_SQL = """WITH s AS (SELECT DISTINCT * FROM model_scores WHERE study = 'holdout' AND role IN ('oof', 'test')),
g AS (SELECT task, model, role, i, i / 100.0::DOUBLE AS t, count(*) AS n, sum(target) AS P,
        count(*) FILTER (WHERE target = 1 AND probability >= i / 100.0::DOUBLE) AS tp,
        count(*) FILTER (WHERE target <> 1 AND probability >= i / 100.0::DOUBLE) AS fp
      FROM s CROSS JOIN range(1, 100) r(i) GROUP BY ALL),
b AS (SELECT *, tp / n - fp / n * t / (1 - t) AS net, P / n - (n - P) / n * t / (1 - t) AS everyone FROM g)
SELECT task, model, role, t, net, everyone, net > greatest(everyone, 0) + 1e-9 FROM b"""

RELIABILITY_REPORT_SQL = f"""WITH s AS (
  SELECT *, (SELECT max(i) FROM range(0, 10) r(i) WHERE i / 10.0::DOUBLE <= probability) AS bin FROM {_HT}),
b AS (SELECT task, model, bin, count(*) AS n, avg(probability) AS p, avg(target) AS y FROM s GROUP BY ALL),
q AS (SELECT task, model, avg((probability - target) ** 2) AS brier FROM s GROUP BY ALL),
e AS (SELECT task, model, sum(n * abs(y - p)) / sum(n) AS ece FROM b GROUP BY ALL)
SELECT task, model, bin, n, p, y, brier, ece FROM b JOIN q USING (task, model) JOIN e USING (task, model)"""

SUBGROUP_PERFORMANCE_SQL = f"""WITH med AS (SELECT task, min(median) AS median FROM ({SHIFT_SPLIT_SQL}) GROUP BY task),
people AS (
  SELECT 'heart' AS task, record_id, min(age)::DOUBLE AS age,
         min(CASE sex WHEN 0 THEN 'Female' WHEN 1 THEN 'Male' END) AS sex FROM heart_records GROUP BY record_id
  UNION ALL SELECT 'liver', record_id, min(age), min(CASE lower(trim(gender, ' ' || chr(9))) WHEN 'female' THEN 'Female'
         WHEN 'male' THEN 'Male' END) FROM liver_records GROUP BY record_id
  UNION ALL SELECT 'diabetes', record_id, min(age), NULL FROM diabetes_records GROUP BY record_id
  UNION ALL SELECT 'ckd', record_id, min(age), NULL FROM kidney_records GROUP BY record_id),
grp AS (
  SELECT task, record_id, 'sex' AS grouping_name, coalesce(sex, 'unknown') AS subgroup FROM people
  WHERE task IN ('heart', 'liver')
  UNION ALL SELECT task, record_id, 'age',
    CASE WHEN age <= median THEN 'low' WHEN age > median THEN 'high' ELSE 'unknown' END FROM people JOIN med USING (task)),
t AS (SELECT h.*, threshold, grouping_name, subgroup FROM {_HT} h JOIN ({YOUDEN_THRESHOLD_SQL}) y USING (task, model)
      JOIN grp USING (task, record_id)),
a AS ({_auc_sql("t", "task, model, grouping_name, subgroup")}),
c AS (SELECT task, model, grouping_name, subgroup, count(*) AS n, sum(target) AS pos,
        count(*) FILTER (WHERE target = 1 AND probability >= threshold) AS tp,
        count(*) FILTER (WHERE target <> 1 AND probability >= threshold) AS fp FROM t GROUP BY ALL),
r AS (SELECT *, tp / nullif(pos, 0) AS recall FROM c)
SELECT task, model, grouping_name, subgroup, n, pos, auc, recall, (n - pos - fp) / nullif(n - pos, 0),
  tp / nullif(tp + fp, 0),
  max(recall) FILTER (WHERE subgroup <> 'unknown') OVER (PARTITION BY task, model, grouping_name) - recall
FROM r JOIN a USING (task, model, grouping_name, subgroup)"""
