"""Drift view of the service: how far the inputs of each month have moved from the training population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import requests as op
from ..operators.cleaning import union_all
from ..operators.drift import field_drift
from ..specs import TaskSpec
from .common import cleaned, specs
from .logbook import log_rows


def _among(names: list[str]) -> Column:
    """Whether the row's 'task/field' is one of ``names``."""
    return F.concat_ws("/", "task", "field").isin(names)


def logged_values(log: DataFrame, specs: dict[str, TaskSpec]) -> DataFrame:
    """(task, month, field, number, word) of every declared field of every logged input. Form labels count as their
    codes. A value that is absent, null, unreadable, or 0 where 0 means missing has neither number nor word."""
    rows = log.select(op.resolve_task(F.col("disease_key"), list(specs)).alias("task"), F.to_date(F.date_trunc("month", "ts")).alias("month"),
                      F.from_json("input_json", op.PAYLOAD_TYPE).alias("sent"))
    each = rows.select("task", "month", "sent", F.explode(op.fields_for(F.col("task"), specs)).alias("f"))
    values = each.select("task", "month", F.inline(F.array(op.encode_field(F.col("f"), F.col("sent")))))
    fields = [f for s in specs.values() for f in s.fields]
    numeric = _among([f"{f.task}/{f.name}" for f in fields if f.kind == "numeric"])
    coded = _among([f"{f.task}/{f.name}" for f in fields if f.numeric_codes])
    unmeasured = _among([f"{key}/{name}" for key, s in specs.items() for name in s.zero_as_missing]) & (F.col("code_num") == 0)
    number = F.when(~F.isnan("code_num") & ~unmeasured, F.col("code_num"))
    return values.select("task", "month", "field", F.when(numeric, number).alias("number"),
                         F.when(coded, number.cast("string")).when(~numeric, F.col("code_text")).alias("word"))


def training_values(rows: DataFrame, spec: TaskSpec) -> DataFrame:
    """(task, field, number, word) of every declared field of a task's cleaned records."""
    def one(f):
        x = F.col(f.name).cast("double")
        word = F.lit(None) if f.kind == "numeric" else x if f.numeric_codes else F.col(f.name)
        return F.struct(F.lit(f.name).alias("field"), (x if f.kind == "numeric" else F.lit(None).cast("double")).alias("number"),
                        word.cast("string").alias("word"))

    return rows.select(F.lit(spec.key).alias("task"), F.inline(F.array(*map(one, spec.fields))))


def input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per task, month and input field: logged values and missing ones, the population stability index against the
    cleaned training records, and the Kolmogorov-Smirnov distance of numeric fields."""
    known = specs(spark, root)
    reference = union_all([training_values(cleaned(spark, root, task), spec) for task, spec in known.items()])
    found = field_drift(logged_values(log_rows(spark, root), known), reference, "month")
    return found.select("task", "month", "field", "live", "missing", "psi", "ks")
