"""Preprocessing jobs: fitted state, processed train/test tables, derived features,
standardisation parameters and the mean-fill variant."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import preprocessing as pp
from ..operators.cleaning import cleaning_report, union_all
from ..session import materialize, scratch_path, stored
from ..sources.tables import TASKS, read_raw
from ..specs import TaskSpec
from .common import cleaned, given_split, specs

log = logging.getLogger(__name__)


def split_rows(spark: SparkSession, root: str, task: str) -> DataFrame:
    """Cleaned rows of a task with the given hold-out split ('train' / 'test')."""
    s = given_split(spark, root).where(F.col("task") == task).drop("task")
    return cleaned(spark, root, task).join(s, "record_id")


def fitted(spark: SparkSession, root: str, task: str, impute="median", clip=True) -> tuple[TaskSpec, pp.PreprocState, DataFrame]:
    """(spec, state fitted on train rows, cleaned rows with split)."""
    sp = specs(spark, root)[task]
    rows = stored(split_rows(spark, root, task), "split-rows")  # read by both passes of the fit and by its users
    state = pp.fit_state(rows.where(F.col("split") == "train"), sp, impute, clip)
    return sp, state, rows


def processed(spark: SparkSession, root: str, task: str, impute="median", clip=True, derive=True) -> DataFrame:
    """Wide processed rows (record_id, split, target, features...) with state fitted on train rows."""
    sp, state, rows = fitted(spark, root, task, impute, clip)
    return materialize(pp.transform(rows, sp, state, keep=("record_id", "split", "target"), derive=derive))


def to_long(wide: DataFrame, task: str, features: list[str]) -> DataFrame:
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    return wide.select(F.lit(task).alias("task"), "record_id", "split", "target",
                       F.explode(F.array(*structs)).alias("c")).select(
        "task", "record_id", "split", "c.feature", "c.value", "target")


def preprocess_state(spark: SparkSession, root: str) -> DataFrame:
    """Per task and feature: fill, IQR fences of the filled column and sorted categories (all cleaned rows)."""
    sp = specs(spark, root)
    rows = []
    for t in TASKS:
        rows += pp.state_rows(pp.fit_state(cleaned(spark, root, t), sp[t]))
    return spark.createDataFrame(rows, pp.STATE_SCHEMA)


def preprocess_stage(spark: SparkSession, root: str, out_dir: str, tasks=None) -> dict:
    """Clean, split, fit on train rows, and write processed train/test tables and the state table
    per task under out_dir. Returns {task: state}."""
    sp = specs(spark, root)
    states = {}
    for t in tasks or TASKS:
        raw = read_raw(spark, root, t)
        spec, state, rows = fitted(spark, root, t)
        wide = pp.transform(rows, spec, state, keep=("record_id", "split", "target"))
        wide.write.partitionBy("split").parquet(f"{out_dir}/{t}/processed")
        spark.createDataFrame(pp.state_rows(state), pp.STATE_SCHEMA).write.parquet(
            f"{out_dir}/{t}/state")
        counts = rows.groupBy("split").count().collect()
        done = {r["item"]: r["count"] for r in cleaning_report(raw, spec).where(F.col("column") == "").collect()}
        log.info("%s: rows read %d, duplicates dropped %d, kept %d, splits %s", t, done.get("rows_read", 0),
                 done.get("duplicates", 0), done.get("rows_kept", 0), {r["split"]: r["count"] for r in counts})
        states[t] = state
    del sp
    return states


def preprocess_task_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The preprocessing stage; the processed tables read back in long form (task, record_id, feature)."""
    out_dir = out_dir or scratch_path(spark, "preprocess")
    preprocess_stage(spark, root, out_dir)
    sp = specs(spark, root)
    parts = []
    for t in TASKS:
        wide = spark.read.parquet(f"{out_dir}/{t}/processed")
        parts.append(to_long(wide, t, sp[t].features))
    return union_all(parts)


def derived_features(spark: SparkSession, root: str) -> DataFrame:
    """Derived features from cleaned raw values; kidney comorbidity counts use codes of the state
    fitted on all cleaned rows."""
    sp = specs(spark, root)
    out = []
    for t in TASKS:
        df = cleaned(spark, root, t)
        if t == "ckd":
            state = pp.fit_state(df, sp[t])
            enc = pp.encoded_columns(pp.PreprocState(t, [f for f in state.features if f.feature in ("htn", "dm", "cad")]))
            nofill = {k: F.when(F.col(k).isNull(), F.lit(None).cast("double")).otherwise(v) for k, v in enc.items()}
            der = pp.derived_columns(t, lambda c: nofill[c])
        else:
            der = pp.derived_columns(t, F.col)
        structs = [F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in der.items()]
        out.append(df.select(F.lit(t).alias("task"), "record_id", F.inline(F.array(*structs))))
    return union_all(out)


def standardize_params(wide: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """{feature: (mean, scale)} with scale the population SD, or 1 when it is 0."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    r = wide.agg(*aggs).collect()[0]
    out = {}
    for f in features:
        m, s = r[f"m__{f}"], r[f"s__{f}"]
        out[f] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-score parameters per processed feature over train rows: mean and population SD (1 if 0)."""
    out = []
    for t in TASKS:
        wide = processed(spark, root, t).where(F.col("split") == "train")
        long = to_long(wide, t, specs(spark, root)[t].features)
        out.append(long.groupBy("task", "feature").agg(F.avg("value").alias("mean"),
                                                       F.stddev_pop("value").alias("sd")))
    u = union_all(out)
    return u.select("task", "feature", "mean", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean fill per numeric raw feature over all cleaned rows, with the NULL count."""
    out = []
    sp = specs(spark, root)
    for t in TASKS:
        df = cleaned(spark, root, t)
        structs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in sp[t].numeric]
        long = df.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
        out.append(long.groupBy("feature").agg(F.avg("v").alias("fill"), F.count_if(F.col("v").isNull()).alias("n_missing"))
                   .select(F.lit(t).alias("task"), "feature", "fill", "n_missing"))
    return union_all(out)


def _impute_mean_sql() -> str:
    from .profiling import _cleaned_sql

    numeric = {"heart": ["age", "trestbps", "chol", "thalach", "oldpeak", "ca"],
               "diabetes": ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
                            "diabetes_pedigree_function", "age"],
               "ckd": ["age", "bp", "bgr", "bu", "sc", "sod", "pot", "hemo", "pcv", "wbcc", "rbcc"],
               "liver": ["age", "tb", "db", "alkphos", "sgpt", "sgot", "tp", "alb", "ag_ratio"]}
    return " UNION ALL ".join(
        f"SELECT '{t}' AS task, '{c}' AS feature, avg({c}) AS fill, count(*) FILTER (WHERE {c} IS NULL) AS n_missing "
        f"FROM ({_cleaned_sql(t)})" for t in TASKS for c in numeric[t])


# Numeric features per task as listed in task_specs, used only to state the check below.
IMPUTE_MEAN_SQL = _impute_mean_sql()


def _derived_features_sql() -> str:
    from .profiling import _cleaned_sql

    def long(t, items):
        return " UNION ALL ".join(f"SELECT '{t}' AS task, record_id, '{n}' AS feature, CAST({e} AS DOUBLE) AS value "
                                  f"FROM ({_cleaned_sql(t)})" for n, e in items)

    heart = long("heart", [("rate_pressure_product", "thalach * trestbps / 100.0"),
                           ("heart_rate_reserve", "220.0 - age - thalach"),
                           ("chol_age_ratio", "chol / CASE WHEN age = 0 THEN 0.001 ELSE age END")])
    diabetes = long("diabetes", [("glucose_bmi_interaction", "glucose * bmi / 100.0"),
                                 ("insulin_glucose_ratio", "insulin / (glucose + 0.001)")])
    liver = long("liver", [("ast_alt_ratio", "sgot / (sgpt + 0.001)"), ("bilirubin_ratio", "db / (tb + 0.001)")])
    code = "(SELECT count(DISTINCT k.{c}) FROM ({src}) k WHERE k.{c} < x.{c})"
    src = _cleaned_sql("ckd")
    comorb = " + ".join(f"CASE WHEN x.{c} IS NULL THEN NULL ELSE {code.format(c=c, src=src)} END" for c in ("htn", "dm", "cad"))
    ckd = f"SELECT 'ckd' AS task, x.record_id, 'comorbidity_count' AS feature, CAST({comorb} AS DOUBLE) AS value FROM ({src}) x"
    return " UNION ALL ".join([heart, diabetes, ckd, liver])


DERIVED_FEATURES_SQL = _derived_features_sql()


def _num_text_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = floor({x}) AND abs({x}) < 1e15 "
            f"THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END")


def _preprocess_state_sql() -> str:
    from .profiling import _cleaned_sql

    # Feature roles per task as listed in task_specs, used only to state the check below.
    roles = {
        "heart": (["age", "trestbps", "chol", "thalach", "oldpeak", "ca"],
                  ["sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]),
        "diabetes": (["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
                      "diabetes_pedigree_function", "age"], []),
        "ckd": (["age", "bp", "bgr", "bu", "sc", "sod", "pot", "hemo", "pcv", "wbcc", "rbcc"],
                ["sg", "al", "su", "rbc", "pc", "pcc", "ba", "htn", "dm", "cad", "appet", "pe", "ane"]),
        "liver": (["age", "tb", "db", "alkphos", "sgpt", "sgot", "tp", "alb", "ag_ratio"], ["gender"]),
    }
    text_cols = {"rbc", "pc", "pcc", "ba", "htn", "dm", "cad", "appet", "pe", "ane", "gender"}
    parts = []
    for t in TASKS:
        src = _cleaned_sql(t)
        num, cat = roles[t]
        for c in num:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{t}' AS task, '{c}' AS feature, 'numeric' AS kind, {_num_text_sql('m')} AS fill, "
                f"q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, NULL::VARCHAR[] AS categories FROM ("
                f"SELECT m, quantile_cont(coalesce({x}, m), 0.25) AS q1, quantile_cont(coalesce({x}, m), 0.75) AS q3 "
                f"FROM ({src}), (SELECT quantile_cont({x}, 0.5) AS m FROM ({src})) GROUP BY m)")
        for c in cat:
            as_text = c if c in text_cols else _num_text_sql(f"CAST({c} AS DOUBLE)")
            parts.append(
                f"SELECT '{t}' AS task, '{c}' AS feature, 'categorical' AS kind, "
                f"(SELECT {as_text} FROM ({src}) WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) "
                f"AS fill, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, "
                f"(SELECT list({as_text} ORDER BY {c}) FROM (SELECT DISTINCT {c} FROM ({src}) WHERE {c} IS NOT NULL)) "
                f"AS categories")
    return " UNION ALL ".join(parts)


PREPROCESS_STATE_SQL = _preprocess_state_sql()
