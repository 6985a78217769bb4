"""Cleaning and validation of raw task tables.

clean() strips string edges, turns zero sentinels into NULL, binarises the target,
drops rows without a target and removes exact duplicates (keeping the smallest
record_id). Deduplication is one groupBy over all value columns with a partial
(map-side) min, so a value combination that holds a large share of the rows is
combined before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import num_text, strip_ws
from ..specs import TaskSpec

KEY = "record_id"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalise(df: DataFrame, spec: TaskSpec, strip: bool = True, zeros: bool = True) -> DataFrame:
    """String edges stripped and zero sentinels nulled; all rows kept, columns unchanged."""
    strs = set(string_columns(df)) if strip else set()
    zero = set(spec.zero_as_missing) if zeros else set()
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in strs:
            c = strip_ws(c)
        if f.name in zero:
            c = F.when(c == 0, F.lit(None).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out)


def with_target(df: DataFrame, spec: TaskSpec) -> DataFrame:
    """Binary target from the task's rule; rows whose target column is NULL are dropped."""
    t = spec.target_column
    return (
        df.where(F.col(t).isNotNull())
        .withColumn("target", F.expr(spec.target_rule).cast("int"))
        .drop(t)
    )


def dedupe(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows equal in every column but the key (NULL equal to NULL) collapse to the smallest key."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(*cols).agg(F.min(key).alias(key)).select(key, *cols)


def clean(df: DataFrame, spec: TaskSpec) -> DataFrame:
    """Strip, null sentinels, binarise the target, drop missing targets, dedupe."""
    return dedupe(with_target(normalise(df, spec), spec))


def cleaning_report(df: DataFrame, spec: TaskSpec) -> DataFrame:
    """What cleaning did to one task table, as (task, item, column, count) rows.

    rows_read = missing_target + duplicates + rows_kept holds by construction.
    """
    t = spec.target_column
    strs = string_columns(df)
    aggs = [F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col(t).isNull()).alias("missing_target")]
    for z in spec.zero_as_missing:
        aggs.append(F.count_if(F.col(z) == 0).alias(f"zero__{z}"))
    for s in strs:
        aggs.append(F.count_if(F.col(s) != strip_ws(s)).alias(f"strip__{s}"))
    task = F.lit(spec.key).alias("task")
    counts = df.groupBy(task).agg(*aggs)
    kept = clean(df, spec).groupBy(task).agg(F.count(F.lit(1)).alias("rows_kept"))
    both = counts.join(kept, "task", "left").fillna(0, ["rows_kept"])
    items = [("rows_read", "", "rows_read"), ("missing_target", "", "missing_target"),
             ("duplicates", "", None), ("rows_kept", "", "rows_kept")]
    items += [("zero_to_null", z, f"zero__{z}") for z in spec.zero_as_missing]
    items += [("stripped", s, f"strip__{s}") for s in strs]
    structs = []
    for item, column, src in items:
        value = (F.col("rows_read") - F.col("missing_target") - F.col("rows_kept")) if src is None else F.col(src)
        structs.append(F.struct(F.lit(item).alias("item"), F.lit(column).alias("column"),
                                value.cast("bigint").alias("count")))
    return both.select("task", F.inline(F.array(*structs)))


def _violation_structs(df: DataFrame, spec: TaskSpec) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for fs in spec.fields:
        if fs.name not in types:
            continue
        c = F.col(fs.name)
        is_num = not isinstance(types[fs.name], T.StringType)
        text = num_text(c) if is_num else c
        if fs.kind == "numeric":
            rule = F.when(c.isNull(), None)
            if fs.min_value is not None:
                rule = rule.when(c < F.lit(fs.min_value), F.lit("below_min"))
            if fs.max_value is not None:
                rule = rule.when(c > F.lit(fs.max_value), F.lit("above_max"))
        else:
            if fs.numeric_codes:
                codes = [float(code) for _, code in fs.categories]
                bad = ~c.cast("double").isin(codes) if codes else F.lit(True)
            else:
                codes = [code for _, code in fs.categories]
                bad = ~c.isin(codes) if codes else F.lit(True)
            rule = F.when(c.isNotNull() & bad, F.lit("undeclared"))
        out.append(F.when(rule.isNotNull(), F.struct(F.lit(fs.name).alias("field"), text.alias("value"),
                                                     rule.alias("rule"))))
    return out


def validate_ranges(df: DataFrame, spec: TaskSpec) -> DataFrame:
    """One row per cell outside the declared limits: (task, record_id, field, value, rule).

    A narrow projection: each row emits its own violations; no shuffle.
    """
    norm = normalise(df, spec)
    structs = _violation_structs(norm, spec)
    if not structs:
        return norm.select(F.lit(spec.key).alias("task"), F.col(KEY)).where(F.lit(False))
    arr = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return norm.select(F.lit(spec.key).alias("task"), F.col(KEY).alias("record_id"),
                       F.explode(arr).alias("v")).select("task", "record_id", "v.field", "v.value", "v.rule")


def observed_codes(cleaned: DataFrame, spec: TaskSpec) -> DataFrame:
    """(field, key, code, rows): distinct non-NULL values of each categorical field with row counts."""
    types = {f.name: f.dataType for f in cleaned.schema.fields}
    structs = []
    for fs in spec.fields:
        if fs.kind != "categorical" or fs.name not in types:
            continue
        c = F.col(fs.name)
        text = num_text(c) if not isinstance(types[fs.name], T.StringType) else c
        structs.append(F.struct(F.lit(fs.name).alias("field"), text.alias("code")))
    if not structs:
        return None
    return (
        cleaned.select(F.explode(F.array(*structs)).alias("v"))
        .where(F.col("v.code").isNotNull())
        .groupBy("v.field", "v.code").agg(F.count(F.lit(1)).alias("rows"))
    )


def category_audit(spark: SparkSession, cleaned: DataFrame, spec: TaskSpec) -> DataFrame:
    """Declared codes never observed ('unused') and observed values never declared ('undeclared')."""
    obs = observed_codes(cleaned, spec)
    schema = "field STRING, code STRING, key STRING"
    declared_rows = []
    for fs in spec.fields:
        if fs.kind != "categorical":
            continue
        for _, code in fs.categories:
            declared_rows.append((fs.name, code, _code_key(code) if fs.numeric_codes else code))
    declared = spark.createDataFrame(declared_rows, schema)
    if obs is None:
        return declared.select(F.lit(spec.key).alias("task"), "field", "code", F.lit("unused").alias("status"),
                               F.lit(0).cast("bigint").alias("rows")).where(F.lit(False))
    obs = obs.withColumnRenamed("code", "key")
    # The declared side is the fixed-size spec; joining on (field, key) keeps the observed side distributed.
    unused = declared.join(obs, ["field", "key"], "left_anti").select(
        F.lit(spec.key).alias("task"), "field", "code", F.lit("unused").alias("status"),
        F.lit(0).cast("bigint").alias("rows"))
    undeclared = obs.join(F.broadcast(declared), ["field", "key"], "left_anti").select(
        F.lit(spec.key).alias("task"), "field", F.col("key").alias("code"), F.lit("undeclared").alias("status"),
        F.col("rows").cast("bigint"))
    return unused.unionByName(undeclared)


def _code_key(code: str) -> str:
    x = float(code)
    if x == int(x) and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
