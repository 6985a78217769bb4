"""The staged entry point: preprocess, train, evaluate and explain, in that fixed order, for the
chosen tasks, all writing under one bundle directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import TASKS
from .common import per_task_concurrent
from .evaluation import evaluate_all_tasks
from .explain import global_importance
from .models import train_bundle
from .preprocess import preprocess_stage

log = logging.getLogger(__name__)

STAGES = ("preprocess", "train", "evaluate", "explain")


def run(spark: SparkSession, root: str, out_dir: str, stages=STAGES, tasks=None) -> DataFrame:
    """Run the chosen stages (always in the order preprocess, train, evaluate, explain) for the
    chosen tasks; returns one row per (stage, task) with the rows written and where."""
    tasks = list(tasks or TASKS)
    chosen = [s for s in STAGES if s in stages]
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    rows = []
    for stage in chosen:
        if stage == "preprocess":
            preprocess_stage(spark, root, out_dir, tasks)
            for t in tasks:
                rows.append((stage, t, spark.read.parquet(f"{out_dir}/{t}/processed").count(), f"{out_dir}/{t}"))
        elif stage == "train":
            for t, (b, residuals, _) in zip(tasks, per_task_concurrent(lambda t: train_bundle(spark, root, t), tasks)):
                b.save(f"{out_dir}/{t}/bundle", residuals)
                rows.append((stage, t, 1, f"{out_dir}/{t}/bundle"))
        elif stage == "evaluate":
            ev = evaluate_all_tasks(spark, root, out_dir, tasks)
            for t in tasks:
                rows.append((stage, t, ev.where(F.col("task") == t).count(), f"{out_dir}/metrics/task={t}"))
        else:
            gi = global_importance(spark, root).where(F.col("task").isin(tasks))
            gi.write.parquet(f"{out_dir}/importance")
            gi = spark.read.parquet(f"{out_dir}/importance")  # the attributions are not made again for each count
            for t in tasks:
                rows.append((stage, t, gi.where(F.col("task") == t).count(), f"{out_dir}/importance"))
        log.info("stage %s done for %s", stage, tasks)
    return spark.createDataFrame(rows, "stage STRING, task STRING, rows BIGINT, path STRING")


def run_stages(spark: SparkSession, root: str) -> DataFrame:
    """All four stages for all tasks into a fresh bundle directory."""
    return run(spark, root, scratch_path(spark, "pipeline"))
