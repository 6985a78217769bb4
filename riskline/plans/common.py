"""Shared building blocks for the jobs: specs, cleaned tables and the given split."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean, union_all
from ..session import use_utc
from ..sources.tables import TASKS, read_raw, read_table
from ..specs import TaskSpec, load_specs

_SPEC_CACHE: dict[tuple[int, str], dict[str, TaskSpec]] = {}


def specs(spark: SparkSession, root: str) -> dict[str, TaskSpec]:
    use_utc(spark)
    k = (id(spark), root)
    if k not in _SPEC_CACHE:
        _SPEC_CACHE[k] = load_specs(spark, root)
    return _SPEC_CACHE[k]


def cleaned(spark: SparkSession, root: str, task: str) -> DataFrame:
    return clean(read_raw(spark, root, task), specs(spark, root)[task])


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores, with rows that a re-run appended a second time counted once."""
    return read_table(spark, root, "model_scores").dropDuplicates()


def holdout(spark: SparkSession, root: str, role: str) -> DataFrame:
    """Hold-out study rows of one role ('test' or 'oof'), exact repeats once."""
    return model_scores(spark, root).where((F.col("study") == "holdout") & (F.col("role") == role))


def given_split(spark: SparkSession, root: str) -> DataFrame:
    """(task, record_id, split): 'test' for hold-out test rows, 'train' for out-of-fold rows."""
    ms = read_table(spark, root, "model_scores").where(F.col("study") == "holdout")
    return (
        ms.select("task", "record_id",
                  F.when(F.col("role") == "test", "test").when(F.col("role") == "oof", "train").alias("split"))
        .where(F.col("split").isNotNull())
        .groupBy("task", "record_id").agg(F.min("split").alias("split"))
    )


def per_task(fn, tasks=None) -> DataFrame:
    return union_all([fn(t) for t in (tasks or TASKS)])


def per_task_concurrent(fn, tasks=None, workers: int = 4) -> list:
    """fn(task) for every task, submitted from a thread pool: the tasks' small driver-side steps
    (fitted state, detector moments) then overlap instead of queueing one after another."""
    tasks = list(tasks or TASKS)
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(fn, tasks))


def task_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_specs").select(
        F.col("disease_key").alias("task"), "positive_label", "negative_label", "display_name")
