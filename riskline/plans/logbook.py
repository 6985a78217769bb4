"""Prediction-log jobs: ingestion, history reads, task deletion and the monitoring views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import logbook as op
from ..operators.cleaning import union_all
from ..operators.ordered import scan
from ..session import scratch_path, use_utc
from ..sources.tables import read_raw, read_table
from .common import cleaned, specs, task_labels
from .evaluation import PRETRAINED_MODEL, decision_labels, probability_band, youden_threshold
from .novelty import mahalanobis_flag


def log_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw log, typed (UTC timestamps, boolean flag)."""
    use_utc(spark)
    return op.typed_log(read_table(spark, root, "prediction_log"))


def ingest_prediction_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the log into a table partitioned by task and day and read it back under the full schema."""
    path = path or scratch_path(spark, "prediction-log")
    op.write_log(log_rows(spark, root), path)
    return op.read_log(spark, path)


def scored_batch(spark: SparkSession, root: str, logged_at: str) -> DataFrame:
    """The pretrained model's hold-out scores as log rows without an id: labels, band, novelty and the record as received."""
    key, model = ["task", "record_id"], F.col("model") == PRETRAINED_MODEL
    scores = probability_band(spark, root).where(model).select(*key, "probability", "low", "high")
    labels = decision_labels(spark, root).where(model).select(*key, "predicted_label", "risk_level", "confidence")
    cuts = youden_threshold(spark, root).where(model).select("task", "threshold")
    novelty = mahalanobis_flag(spark, root).select(*key, "flagged", "novelty_score")
    received = union_all([read_raw(spark, root, t).select(
        F.lit(t).alias("task"), "record_id", F.to_json(F.struct(*spec.raw_fields), {"ignoreNullFields": "false"}).alias("input_json"))
        for t, spec in specs(spark, root).items()])
    kept = union_all([cleaned(spark, root, t).select(F.lit(t).alias("task"), "record_id") for t in specs(spark, root)])
    rows = scores.join(kept, key, "left_semi").join(labels, key).join(received, key).join(novelty, key, "left").join(
        F.broadcast(cuts), "task", "left").join(F.broadcast(task_labels(spark, root).select("task", "display_name")), "task")
    ts = F.lit(logged_at).cast("timestamp")
    return rows.select(
        "record_id", ts.alias("ts"), F.to_date(ts).alias("day"), F.col("task").alias("disease_key"),
        F.col("display_name").alias("disease_display_name"), "probability", "predicted_label", "risk_level", "confidence", "input_json",
        F.col("low").alias("probability_low"), F.col("high").alias("probability_high"), F.col("threshold").alias("decision_threshold"),
        F.col("flagged").alias("out_of_distribution"), "novelty_score")


def log_scored_batch(spark: SparkSession, root: str, path: str | None = None, logged_at: str = "2026-07-02 00:00:00",
                     batch: str = "holdout") -> DataFrame:
    """Append the scored hold-out records to a stored log, and read the log back. Without ``path``, the prediction log is
    stored first. Running the same ``batch`` again adds nothing."""
    use_utc(spark)
    if path is None:
        path = scratch_path(spark, "prediction-log")
        op.write_log(log_rows(spark, root), path)
    op.append_batch(scored_batch(spark, root, logged_at), path, batch, ["disease_key", "record_id"])
    return op.read_log(spark, path)


def log_history(spark: SparkSession, root: str, task: str | None = None) -> DataFrame:
    """Log rows of one task (or all), newest first, with a 1-based position.

    The position is a global order; it is computed with day buckets so no single task sorts
    the whole log."""
    log = log_rows(spark, root)
    if task is not None:
        log = log.where(F.col("disease_key") == task)
    log = log.select("id", "ts", "disease_key", "probability", "risk_level",
                     F.struct(F.col("ts"), F.col("id")).alias("_order"))
    bucket = F.coalesce(F.datediff(F.to_date("ts"), F.lit("1970-01-01")), F.lit(-10 ** 6))
    ranked = scan(log, [], "_order", bucket, descending=True)
    return ranked.select("id", "ts", "disease_key", "probability", "risk_level",
                         (F.col("idx") + 1).alias("position"))


def log_clear_task(spark: SparkSession, root: str, task: str | None = "ckd") -> DataFrame:
    """Ingest the log into a table of this run, delete one task's partitions there (all when task is None) and report
    the rows left per task. Other partitions are not touched."""
    path = scratch_path(spark, "prediction-log")
    op.write_log(log_rows(spark, root), path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in files.listStatus(folder):
        name = part.getPath().getName()
        if name == f"disease_key={task}" or (task is None and name.startswith("disease_key=")):
            files.delete(part.getPath(), True)
    return spark.read.schema(op.LOG_TABLE_SCHEMA).parquet(path).groupBy("disease_key").agg(F.count(F.lit(1)).alias("rows"))


def monitor_kpis(spark: SparkSession, root: str, tasks: list[str] | None = None) -> DataFrame:
    """Predictions, mean probability, High-risk and novelty counts per task and over all ('ALL')."""
    return op.monitor_kpis(log_rows(spark, root), tasks)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Logged predictions per task and risk level, with the share of the task."""
    g = log_rows(spark, root).groupBy("disease_key", "risk_level").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("disease_key")))


def probability_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, mean, min and max of logged probabilities per task."""
    return log_rows(spark, root).groupBy("disease_key", F.date_trunc("hour", "ts").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"))


def risk_level_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged rows whose risk level, label, confidence or band disagree with their probability."""
    specs(spark, root)
    raw = read_table(spark, root, "prediction_log")
    return op.expected_checks(raw, task_labels(spark, root))


def threshold_periods(spark: SparkSession, root: str) -> DataFrame:
    """First and last time and row count of each logged decision threshold per task."""
    return log_rows(spark, root).where(F.col("decision_threshold").isNotNull()).groupBy(
        "disease_key", "decision_threshold").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows"))


def repeated_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Inputs logged more than once per task (compared as JSON objects), most frequent first."""
    log = read_table(spark, root, "prediction_log")
    g = log.groupBy("disease_key", op.canonical_input(F.col("patient_input")).alias("_k")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min_by("patient_input", "id").alias("input_json")).where(F.col("rows") >= 2)
    w = Window.partitionBy("disease_key").orderBy(F.col("rows").desc(), F.col("first_id"))
    return g.select("disease_key", "input_json", "rows", "first_id", "last_id", F.rank().over(w).alias("rank"))


def novelty_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of flagged predictions per task over rows that carry the flag."""
    g = log_rows(spark, root).groupBy("disease_key", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("out_of_distribution").alias("flag_rows"),
        F.count_if(F.col("out_of_distribution")).alias("flagged"))
    return g.withColumn("rate", F.when(F.col("flag_rows") > 0, F.col("flagged") / F.col("flag_rows")))


def _field_table(spark, root) -> DataFrame:
    """One row per (task, field): label, unit, numeric-code flag and category (code, label) pairs."""
    fs = read_table(spark, root, "field_specs").dropDuplicates(["disease_key", "name"])
    return fs.select(F.col("disease_key").alias("f_task"), F.col("name").alias("f_name"), F.col("label").alias("f_label"),
                     F.col("unit").alias("f_unit"), F.col("kind").alias("f_kind"),
                     (F.col("dtype").isin("int", "float")).alias("f_numeric"), F.col("categories").alias("f_cats"))


def humanize_log_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each logged input as display rows: field label, category label for a code, value with unit."""
    log = read_table(spark, root, "prediction_log")
    kv = log.select("id", "disease_key", F.explode(F.from_json(
        "patient_input", T.MapType(T.StringType(), T.StringType()))).alias("key", "value"))
    f = _field_table(spark, root)
    j = kv.join(F.broadcast(f), (kv["disease_key"] == f["f_task"]) & (kv["key"] == f["f_name"]), "left")
    v = F.col("value")
    match = F.filter("f_cats", lambda c: F.when(
        F.col("f_numeric"), c["code"].try_cast("double") == v.try_cast("double")).otherwise(c["code"] == v))
    cat_label = F.try_element_at(match, F.lit(1))["label"]
    with_unit = F.when(F.coalesce(F.col("f_unit"), F.lit("")) != "", F.concat(v, F.lit(" "), F.col("f_unit"))).otherwise(v)
    display = (F.when(v.isNull(), F.lit("None"))
               .when(F.col("f_name").isNull(), v)
               .when(cat_label.isNotNull(), cat_label)
               .otherwise(with_unit))
    fallback = F.initcap(F.regexp_replace(F.regexp_replace("key", "_", " "), "/", " / "))
    return j.select("id", "key", F.coalesce(F.col("f_label"), fallback).alias("label"), display.alias("display"))


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """The content of a per-prediction report as (id, section, position, label, value) rows:
    a summary block, a novelty warning when flagged, and the humanized inputs."""
    log = log_rows(spark, root)

    def pct(c):
        return F.format_string("%.1f%%", F.bround(F.col(c) * 100, 1))

    def item(pos, label, value):
        return F.struct(F.lit(pos).alias("position"), F.lit(label).alias("label"), value.alias("value"))

    summary = log.select("id", F.lit("summary").alias("section"), F.inline(F.array(
        item(1, "Condition", F.col("disease_display_name")),
        item(2, "Prediction", F.col("predicted_label")),
        item(3, "Probability", pct("probability")),
        item(4, "Risk level", F.col("risk_level")),
        item(5, "Confidence", pct("confidence")),
        item(6, "Probability band", F.when(F.col("probability_low").isNotNull(),
                                           F.concat(pct("probability_low"), F.lit(" - "), pct("probability_high")))),
        item(7, "Decision threshold", F.format_number(F.col("decision_threshold"), 3)),
        item(8, "Generated", F.date_format("ts", "yyyy-MM-dd HH:mm:ss 'UTC'")),
    ))).where(F.col("value").isNotNull())
    warning = log.where(F.col("out_of_distribution")).select(
        "id", F.lit("novelty").alias("section"), F.lit(1).alias("position"), F.lit("Warning").alias("label"),
        F.format_string("This input is unusual compared with the training data (novelty score %.2f).",
                        F.col("novelty_score")).alias("value"))
    h = humanize_log_inputs(spark, root)
    w = Window.partitionBy("id").orderBy("key")
    inputs = h.select("id", F.lit("inputs").alias("section"), F.row_number().over(w).alias("position"),
                      "label", F.col("display").alias("value"))
    return summary.unionByName(warning).unionByName(inputs)


LOG_TYPED_SQL = """SELECT id, strptime(regexp_replace("timestamp", '\\+00:00$', ''),
    ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts, * EXCLUDE (id, "timestamp") FROM prediction_log"""

MONITOR_KPIS_SQL = """SELECT disease_key, count(*) AS predictions, avg(probability) AS mean_probability,
  count(*) FILTER (WHERE risk_level = 'High') AS high, count(*) FILTER (WHERE out_of_distribution = 1) AS novel
FROM prediction_log GROUP BY disease_key
UNION ALL SELECT 'ALL', count(*), avg(probability), count(*) FILTER (WHERE risk_level = 'High'),
  count(*) FILTER (WHERE out_of_distribution = 1) FROM prediction_log"""

RISK_DISTRIBUTION_SQL = """SELECT disease_key, risk_level, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY disease_key) AS share FROM prediction_log GROUP BY disease_key, risk_level"""

PROBABILITY_TREND_SQL = f"""SELECT disease_key, date_trunc('hour', ts) AS bucket, count(*) AS rows,
  avg(probability) AS mean_probability, min(probability) AS min_probability, max(probability) AS max_probability
FROM ({LOG_TYPED_SQL}) GROUP BY ALL"""

LOG_HISTORY_SQL = f"""SELECT id, ts, disease_key, probability, risk_level,
  row_number() OVER (ORDER BY ts DESC, id DESC) AS position FROM ({LOG_TYPED_SQL})"""

THRESHOLD_PERIODS_SQL = f"""SELECT disease_key, decision_threshold, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) AS rows FROM ({LOG_TYPED_SQL}) WHERE decision_threshold IS NOT NULL GROUP BY ALL"""

NOVELTY_RATE_TREND_SQL = f"""SELECT disease_key, CAST(ts AS DATE) AS day, count(*) AS rows,
  count(out_of_distribution) AS flag_rows, count(*) FILTER (WHERE out_of_distribution = 1) AS flagged,
  CASE WHEN count(out_of_distribution) > 0
       THEN count(*) FILTER (WHERE out_of_distribution = 1) / count(out_of_distribution) END AS rate
FROM ({LOG_TYPED_SQL}) GROUP BY ALL"""

RISK_LEVEL_AUDIT_SQL = """WITH l AS (SELECT p.*, s.positive_label, s.negative_label FROM prediction_log p
  LEFT JOIN task_specs s ON s.disease_key = p.disease_key)
SELECT id, 'risk' AS "check" FROM l WHERE risk_level IS DISTINCT FROM
  (CASE WHEN probability < 0.33 THEN 'Low' WHEN probability < 0.66 THEN 'Moderate' ELSE 'High' END)
UNION ALL SELECT id, 'label' FROM l WHERE predicted_label IS DISTINCT FROM
  (CASE WHEN probability >= coalesce(decision_threshold, 0.5) THEN positive_label ELSE negative_label END)
UNION ALL SELECT id, 'confidence' FROM l WHERE confidence IS NULL
  OR abs(confidence - greatest(probability, 1 - probability)) > 1e-12
UNION ALL SELECT id, 'band' FROM l WHERE probability_low IS NOT NULL AND probability_high IS NOT NULL
  AND NOT (probability_low <= probability AND probability <= probability_high)"""
