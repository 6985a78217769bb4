"""Stream jobs over the given tables: live monitoring of the prediction log and scoring of the
request stream into the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.logbook import read_log
from ..session import scratch_path
from ..sources.tables import TASKS
from ..streaming import jobs
from .common import per_task_concurrent, specs
from .models import train_bundle


def stream_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Counts, mean probability and novel rows per task and risk level, kept by a streaming query
    over the log; a restart from the same checkpoint finds nothing new and leaves the totals alone."""
    work = work or scratch_path(spark, "monitor")
    src = jobs.source_path(root, "prediction_log")
    jobs.run_monitor(spark, src, f"{work}/checkpoint", f"{work}/totals")
    jobs.run_monitor(spark, src, f"{work}/checkpoint", f"{work}/totals")
    return jobs.latest_totals(spark, f"{work}/totals")


def stream_score_requests(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Score the request stream with bundles trained on the task tables; read back the log,
    which dates each prediction by its request's arrival."""
    work = work or scratch_path(spark, "scoring")
    sp = specs(spark, root)
    bundles, dists = {}, {}
    for t, (b, _, wide) in zip(TASKS, per_task_concurrent(lambda t: train_bundle(spark, root, t), TASKS)):
        bundles[t] = b
        dists[t] = wide.where(F.col("split") == "train").select(F.lit(t).alias("task"), b.detector.distance().alias("distance"))
    src = jobs.source_path(root, "score_requests")
    jobs.run_scoring(spark, src, f"{work}/checkpoint", f"{work}/log", f"{work}/quarantine", bundles, sp, dists)
    return read_log(spark, f"{work}/log").select(
        F.col("id").alias("request_id"), F.col("disease_key").alias("task"), "probability", "predicted_label",
        "risk_level", "probability_low", "probability_high", "out_of_distribution", "novelty_score",
        F.col("ts").alias("logged_at"))
