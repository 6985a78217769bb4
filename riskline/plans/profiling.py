"""Profiling jobs over cleaned task tables: the tables behind summary, missing-value,
prevalence, histogram, density, box, correlation and scatter-matrix views.

Each job unpivots the feature columns into (feature, value) rows and aggregates by
(task, feature[, target]); quantiles are exact, with linear interpolation, and come from a running count of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import metrics as mt
from ..operators.cleaning import union_all
from ..session import stored
from ..sources.tables import TASKS
from .common import cleaned, specs, task_labels

QUARTILES = [0.25, 0.5, 0.75]


def _long_numeric(spark, root, task, with_target=True) -> DataFrame:
    """(task, record_id, target, feature, position, value) for the numeric raw features, non-NULL values."""
    sp = specs(spark, root)[task]
    df = cleaned(spark, root, task)
    feats = list(sp.numeric)
    structs = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col(f).cast("double").alias("value"))
               for i, f in enumerate(feats)]
    return df.select(F.lit(task).alias("task"), "record_id", "target", F.explode(F.array(*structs)).alias("c")).select(
        "task", "record_id", "target", "c.feature", "c.position", "c.value").where(F.col("value").isNotNull())


def _long_all(spark, root):
    return union_all([_long_numeric(spark, root, t) for t in TASKS])


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per column of each cleaned table: counts, mean, SD, min, quartiles, max or distinct/top/freq."""
    out = []
    for t in TASKS:
        df = cleaned(spark, root, t)
        cols = [c for c in df.columns if c != "record_id"]
        types = {f.name: f.dataType for f in df.schema.fields}
        num = [c for c in cols if not isinstance(types[c], T.StringType)]
        strs = [c for c in cols if isinstance(types[c], T.StringType)]
        if num:
            s = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in num]
            long = df.select(F.explode(F.array(*s)).alias("c")).select("c.*")
            g = long.groupBy("column").agg(
                F.count("value").alias("count"), F.count_if(F.col("value").isNull()).alias("missing"),
                F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), F.min("value").alias("min"),
                F.max("value").alias("max"))
            counts = stored(long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")), "value-counts")
            g = g.join(mt.linear_quantiles(counts, ["column"], QUARTILES, value="value", count="rows").select(
                "column", F.col("quantiles").alias("q")), "column", "left")
            out.append(g.select(
                F.lit(t).alias("task"), "column", F.lit("numeric").alias("dtype"), "count", "missing", "mean",
                F.when(F.col("count") >= 2, F.col("sd")).alias("sd"), "min", F.col("q")[0].alias("q1"),
                F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max",
                F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq")))
        if strs:
            s = [F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in strs]
            long = df.select(F.explode(F.array(*s)).alias("c")).select("c.*")
            counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            g = counts.groupBy("column").agg(
                F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("count"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
                F.count("value").alias("unique"),
            )
            # Most frequent value, smallest in binary order on ties.
            top = counts.where(F.col("value").isNotNull()).groupBy("column").agg(
                F.max("n").alias("freq"))
            tv = counts.join(top, "column").where(F.col("n") == F.col("freq")).groupBy("column", "freq").agg(
                F.min("value").alias("top"))
            out.append(g.join(tv, "column", "left").select(
                F.lit(t).alias("task"), "column", F.lit("string").alias("dtype"), F.col("count").cast("bigint"),
                F.col("missing").cast("bigint"), *[F.lit(None).cast("double").alias(x) for x in
                                                   ("mean", "sd", "min", "q1", "median", "q3", "max")],
                F.col("unique").cast("bigint"), "top", F.col("freq").cast("bigint")))
    return union_all(out)


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Columns with NULLs per cleaned table: count, percent (one decimal) and rank."""
    out = []
    for t in TASKS:
        df = cleaned(spark, root, t)
        cols = [c for c in df.columns if c != "record_id"]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        structs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in cols]
        out.append(agg.select(F.lit(t).alias("task"), "_rows", F.inline(F.array(*structs))))
    u = union_all(out).where(F.col("missing") > 0)
    w = Window.partitionBy("task").orderBy(F.col("missing").desc(), F.col("column"))
    pct = F.round(F.col("missing").cast("decimal(20,0)") * 100 / F.col("_rows").cast("decimal(20,0)"), 1)
    return u.select("task", "column", F.col("missing").cast("bigint"), pct.cast("double").alias("percent"),
                    F.rank().over(w).alias("rank"))


def prevalence(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each class per cleaned table, with the class labels."""
    u = union_all([cleaned(spark, root, t).select(F.lit(t).alias("task"), "target") for t in TASKS])
    g = u.groupBy("task", "target").agg(F.count(F.lit(1)).alias("rows"))
    lab = task_labels(spark, root)
    return g.join(F.broadcast(lab), "task").select(
        "task", "target", F.when(F.col("target") == 1, F.col("positive_label")).otherwise(F.col("negative_label")).alias("label"),
        "rows", (F.col("rows") / F.sum("rows").over(Window.partitionBy("task"))).alias("share"))


def class_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Per numeric feature, density per class on shared equal-width bins (each class normalised alone)."""
    long = _long_all(spark, root)
    rng = long.groupBy("task", "feature").agg(F.min("value").alias("lo_all"), F.max("value").alias("hi_all"))
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    j = long.join(rng, ["task", "feature"])
    b = F.when(F.col("hi_all") == F.col("lo_all"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo_all")) / width), F.lit(bins - 1))).cast("int")
    counts = j.groupBy("task", "feature", "target", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = long.groupBy("task", "feature", "target").agg(F.count(F.lit(1)).alias("n_class"))
    grid = classes.join(rng, ["task", "feature"]).select(
        "task", "feature", "target", "n_class", "lo_all", "hi_all",
        F.explode(F.when(F.col("hi_all") == F.col("lo_all"), F.array(F.lit(0))).otherwise(
            F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    g = grid.join(counts, ["task", "feature", "target", "bin"], "left").fillna(0, ["count"])
    const = F.col("hi_all") == F.col("lo_all")
    w = F.when(const, F.lit(1.0)).otherwise((F.col("hi_all") - F.col("lo_all")) / bins)
    lo = F.when(const, F.col("lo_all")).otherwise(F.col("lo_all") + F.col("bin") * w)
    hi = F.when(const, F.col("hi_all")).otherwise(
        F.when(F.col("bin") == bins - 1, F.col("hi_all")).otherwise(F.col("lo_all") + (F.col("bin") + 1) * w))
    return g.select("task", "feature", "target", "bin", lo.alias("lo"), hi.alias("hi"),
                    F.col("count").cast("bigint"), (F.col("count") / (F.col("n_class") * w)).alias("density"))


def class_kde(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per class and feature on a 100-point grid, bandwidth sd * n^(-1/5).

    The grid (100 points per group) is joined to the class's values by group key; the density
    is a grouped sum, so each value contributes to its own group's 100 points only."""
    long = _long_all(spark, root)
    keys = ["task", "feature", "target"]
    st = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                                 F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    st = st.where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn("b", F.col("sd") * F.pow(F.col("n"), -0.2))
    start = F.col("vmin") - 3 * F.col("b")
    step = (F.col("vmax") + 3 * F.col("b") - start) / (points - 1)
    grid = st.select(*keys, "n", "b", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                     start.alias("_s"), step.alias("_d")).withColumn("x", F.col("_s") + F.col("point") * F.col("_d"))
    # Repeated values are merged first, so the join carries one row per distinct value and point.
    distinct = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("w"))
    j = grid.join(distinct, keys)
    z = (F.col("x") - F.col("value")) / F.col("b")
    dens = F.sum(F.col("w") * F.exp(-z * z / 2)) / (F.first("n") * F.first("b") * F.lit(math.sqrt(2 * math.pi)))
    return j.groupBy(*keys, "point", "x").agg(dens.alias("density")).select(
        "task", "feature", "target", F.col("point").cast("int"), "x", "density")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers at the last value within 1.5 IQR and outlier count per class and feature.

    All follow from the distinct values and their counts, which are made once."""
    keys = ["task", "feature", "target"]
    counts = stored(_long_all(spark, root).groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("rows")), "value-counts")
    q = mt.linear_quantiles(counts, keys, QUARTILES, value="value", count="rows").select(
        *keys, *[F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    low = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    high = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # No value lies between a fence and its whisker, so those beyond the fences are the outliers.
    beyond = (F.col("value") < low) | (F.col("value") > high)
    return counts.join(q, keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= low, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= high, F.col("value"))).alias("whisker_high"),
        F.sum(F.when(beyond, F.col("rows")).otherwise(0)).alias("outliers"))


def _pairs(spark, root, task, with_target: bool):
    sp = specs(spark, root)[task]
    cols = list(sp.numeric) + (["target"] if with_target else [])
    return cols


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson r between numeric columns (and target), lower triangle."""
    return _correlations(spark, root, only_target=False)


def _correlations(spark: SparkSession, root: str, only_target: bool) -> DataFrame:
    out = []
    for t in TASKS:
        df = cleaned(spark, root, t)
        cols = _pairs(spark, root, t, True)
        aggs, rows = [], []
        for i, a in enumerate(cols):
            for b in cols[:i]:
                if only_target and a != "target":
                    continue
                both = F.col(a).isNotNull() & F.col(b).isNotNull()
                x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
                key = f"{a}__{b}"
                aggs += [F.count_if(both).alias(f"n_{key}"), F.regr_sxy(y, x).alias(f"sxy_{key}"),
                         F.regr_sxx(y, x).alias(f"sxx_{key}"), F.regr_syy(y, x).alias(f"syy_{key}")]
                rows.append((a, b, key))
        g = df.agg(*aggs)
        structs = []
        for a, b, key in rows:
            sxx, syy, sxy = F.col(f"sxx_{key}"), F.col(f"syy_{key}"), F.col(f"sxy_{key}")
            r = F.when((F.col(f"n_{key}") >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"n_{key}").cast("bigint").alias("n"), r.alias("r")))
        out.append(g.select(F.lit(t).alias("task"), F.inline(F.array(*structs))))
    return union_all(out)


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Signed correlation of each numeric feature with the target, ranked by magnitude."""
    cm = _correlations(spark, root, only_target=True)
    order = []
    for t in TASKS:
        for i, f in enumerate(specs(spark, root)[t].numeric):
            order.append((t, f, i))
    pos = spark.createDataFrame(order, "task STRING, feature STRING, pos INT")
    j = cm.select("task", F.col("col_b").alias("feature"), "r").join(F.broadcast(pos), ["task", "feature"])
    w = Window.partitionBy("task").orderBy(F.abs("r").desc_nulls_last(), F.col("pos"))
    return j.select("task", "feature", "r", F.row_number().over(w).cast("int").alias("rank"))


def pair_density(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """2-D bin counts per pair of numeric features and class (the table behind a scatter matrix)."""
    out = []
    for t in TASKS:
        df = cleaned(spark, root, t)
        cols = list(specs(spark, root)[t].numeric)
        rng = df.groupBy(F.lit(t).alias("task")).agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
                                                     *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols])
        j = df.withColumn("task", F.lit(t)).join(F.broadcast(rng), "task")

        def binned(c):
            lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
            return F.when(hi == lo, F.lit(0)).otherwise(
                F.least(F.floor((F.col(c) - lo) / ((hi - lo) / bins)), F.lit(bins - 1))).cast("int")
        pairs = []
        for i, a in enumerate(cols):
            for b in cols[i + 1:]:
                pairs.append(F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
                    F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), binned(a).alias("bin_a"),
                    binned(b).alias("bin_b"))))
        e = j.select("target", F.explode(F.filter(F.array(*pairs), lambda x: x.isNotNull())).alias("p"))
        out.append(e.groupBy("p.feature_a", "p.feature_b", "target", "p.bin_a", "p.bin_b").agg(
            F.count(F.lit(1)).alias("count")).select(F.lit(t).alias("task"), "feature_a", "feature_b", "target",
                                                     "bin_a", "bin_b", "count"))
    return union_all(out)


def _cleaned_sql(task: str) -> str:
    from . import cleaning as c

    return {"heart": c.CLEAN_HEART_SQL, "diabetes": c.CLEAN_DIABETES_SQL, "ckd": c.CLEAN_KIDNEY_SQL,
            "liver": c.CLEAN_LIVER_SQL}[task]


def _cleaned_columns(task: str) -> list[str]:
    from ..sources.tables import RAW_SCHEMAS

    target = {"heart": "num", "diabetes": "outcome", "ckd": "class", "liver": "selector"}[task]
    return [f.name for f in RAW_SCHEMAS[task].fields if f.name not in ("record_id", target)] + ["target"]


PREVALENCE_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS task, target FROM ({_cleaned_sql(t)})" for t in TASKS) + """)
SELECT c.task, c.target, CASE WHEN c.target = 1 THEN s.positive_label ELSE s.negative_label END AS label,
  count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY c.task) AS share
FROM c JOIN task_specs s ON s.disease_key = c.task GROUP BY c.task, c.target, s.positive_label, s.negative_label"""

MISSING_VALUES_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS task, '{col}' AS \"column\", count(*) FILTER (WHERE {col} IS NULL) AS missing, count(*) AS n "
    f"FROM ({_cleaned_sql(t)})" for t in TASKS for col in _cleaned_columns(t)) + """)
SELECT task, "column", missing, round(100.0 * missing / n, 1) AS percent,
  CAST(rank() OVER (PARTITION BY task ORDER BY missing DESC, "column") AS INTEGER) AS rank
FROM m WHERE missing > 0"""


# Numeric raw features per task, in table order (the task specs list them in this order).
_NUMERIC = {"heart": ["age", "trestbps", "chol", "thalach", "oldpeak", "ca"],
            "diabetes": ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
                         "diabetes_pedigree_function", "age"],
            "ckd": ["age", "bp", "bgr", "bu", "sc", "sod", "pot", "hemo", "pcv", "wbcc", "rbcc"],
            "liver": ["age", "tb", "db", "alkphos", "sgpt", "sgot", "tp", "alb", "ag_ratio"]}


def _correlation_sql() -> str:
    parts = []
    for t in TASKS:
        cols = _NUMERIC[t] + ["target"]
        for i, a in enumerate(cols):
            for b in cols[:i]:
                parts.append(
                    f"SELECT '{t}' AS task, '{a}' AS col_a, '{b}' AS col_b, "
                    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                    f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                    f"THEN corr({a}, {b}) END AS r FROM ({_cleaned_sql(t)})")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def _box_stats_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{t}' AS task, '{c}' AS feature, target, CAST({c} AS DOUBLE) AS v FROM ({_cleaned_sql(t)}) "
        f"WHERE {c} IS NOT NULL" for t in TASKS for c in _NUMERIC[t])
    return f"""WITH l AS ({longs}),
q AS (SELECT task, feature, target, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL),
w AS (SELECT q.task, q.feature, q.target, q1, median, q3,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN l USING (task, feature, target) GROUP BY ALL)
SELECT w.task, w.feature, w.target, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (WHERE v < whisker_low OR v > whisker_high) AS outliers
FROM w JOIN l USING (task, feature, target) GROUP BY ALL"""


BOX_STATS_SQL = _box_stats_sql()


def _summary_sql() -> str:
    from ..sources.tables import RAW_SCHEMAS
    from pyspark.sql import types as T

    parts = []
    for t in TASKS:
        src = _cleaned_sql(t)
        types = {f.name: f.dataType for f in RAW_SCHEMAS[t].fields}
        for c in _cleaned_columns(t):
            if c != "target" and isinstance(types[c], T.StringType):
                parts.append(
                    f"SELECT '{t}' AS task, '{c}' AS \"column\", 'string' AS dtype, count({c}) AS count, "
                    f"count(*) FILTER (WHERE {c} IS NULL) AS missing, NULL::DOUBLE AS mean, NULL::DOUBLE AS sd, "
                    f"NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3, "
                    f"NULL::DOUBLE AS max, count(DISTINCT {c}) AS \"unique\", "
                    f"(SELECT {c} FROM ({src}) WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
                    f"(SELECT count(*) FROM ({src}) WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq "
                    f"FROM ({src})")
            else:
                x = f"CAST({c} AS DOUBLE)"
                parts.append(
                    f"SELECT '{t}' AS task, '{c}' AS \"column\", 'numeric' AS dtype, count({c}) AS count, "
                    f"count(*) FILTER (WHERE {c} IS NULL) AS missing, avg({x}) AS mean, "
                    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({x}) END AS sd, min({x}) AS min, "
                    f"quantile_cont({x}, 0.25) AS q1, quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q3, "
                    f"max({x}) AS max, NULL::BIGINT AS \"unique\", NULL::VARCHAR AS top, NULL::BIGINT AS freq "
                    f"FROM ({src})")
    return " UNION ALL ".join(parts)


SUMMARY_STATISTICS_SQL = _summary_sql()


def _histogram_sql(bins: int = 30) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{t}' AS task, '{c}' AS feature, target, CAST({c} AS DOUBLE) AS v FROM ({_cleaned_sql(t)}) "
        f"WHERE {c} IS NOT NULL" for t in TASKS for c in _NUMERIC[t])
    return f"""WITH l AS ({longs}),
r AS (SELECT task, feature, min(v) AS lo, max(v) AS hi FROM l GROUP BY ALL),
n AS (SELECT task, feature, target, count(*) AS nc FROM l GROUP BY ALL),
b AS (SELECT l.task, l.feature, l.target,
             CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((v - r.lo) / ((r.hi - r.lo) / {bins})), {bins - 1}) END AS bin
      FROM l JOIN r USING (task, feature)),
c AS (SELECT task, feature, target, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT n.task, n.feature, n.target, n.nc, r.lo, r.hi, i AS bin
      FROM n JOIN r USING (task, feature), range(0, {bins}) t(i) WHERE r.hi > r.lo OR i = 0)
SELECT g.task, g.feature, g.target, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * (g.hi - g.lo) / {bins} END AS lo,
  CASE WHEN g.hi = g.lo THEN g.hi WHEN g.bin = {bins - 1} THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / {bins} END AS hi,
  coalesce(c.cnt, 0) AS count,
  coalesce(c.cnt, 0) / (g.nc * CASE WHEN g.hi = g.lo THEN 1.0 ELSE (g.hi - g.lo) / {bins} END) AS density
FROM g LEFT JOIN c ON c.task = g.task AND c.feature = g.feature AND c.target = g.target AND c.bin = g.bin"""


CLASS_HISTOGRAMS_SQL = _histogram_sql()


TARGET_CORRELATION_SQL = "WITH c AS (" + CORRELATION_MATRIX_SQL + "), p AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS task, '{f}' AS feature, {i} AS pos" for t in TASKS for i, f in enumerate(_NUMERIC[t])) + """)
SELECT c.task, c.col_b AS feature, c.r,
  CAST(row_number() OVER (PARTITION BY c.task ORDER BY abs(c.r) DESC NULLS LAST, p.pos) AS INTEGER) AS rank
FROM c JOIN p ON p.task = c.task AND p.feature = c.col_b WHERE c.col_a = 'target'"""


def _pair_density_sql(bins: int = 10) -> str:
    parts = []
    for t in TASKS:
        src = _cleaned_sql(t)
        cols = _NUMERIC[t]

        def b(c):
            return (f"CASE WHEN max_{c} = min_{c} THEN 0 ELSE least(floor(({c} - min_{c}) / ((max_{c} - min_{c}) / {bins})), "
                    f"{bins - 1}) END")

        rng = ", ".join(f"min({c})::DOUBLE AS min_{c}, max({c})::DOUBLE AS max_{c}" for c in cols)
        for i, a in enumerate(cols):
            for c2 in cols[i + 1:]:
                parts.append(
                    f"SELECT '{t}' AS task, '{a}' AS feature_a, '{c2}' AS feature_b, target, CAST({b(a)} AS INTEGER) AS bin_a, "
                    f"CAST({b(c2)} AS INTEGER) AS bin_b, count(*) AS count FROM ({src}), (SELECT {rng} FROM ({src})) "
                    f"WHERE {a} IS NOT NULL AND {c2} IS NOT NULL GROUP BY ALL")
    return " UNION ALL ".join(parts)


PAIR_DENSITY_SQL = _pair_density_sql()


def _kde_sql(points: int = 100) -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{t}' AS task, '{c}' AS feature, target, CAST({c} AS DOUBLE) AS v FROM ({_cleaned_sql(t)}) "
        f"WHERE {c} IS NOT NULL" for t in TASKS for c in _NUMERIC[t])
    return f"""WITH l AS ({longs}),
s AS (SELECT task, feature, target, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS b, min(v) AS vmin,
             max(v) AS vmax FROM l GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT s.*, i AS point, (vmin - 3 * b) + i * ((vmax + 3 * b) - (vmin - 3 * b)) / {points - 1} AS x
      FROM s, range(0, {points}) t(i))
SELECT g.task, g.feature, g.target, CAST(g.point AS INTEGER) AS point, g.x,
  sum(exp(-((g.x - l.v) / g.b) * ((g.x - l.v) / g.b) / 2)) / (any_value(g.n) * any_value(g.b) * sqrt(2 * pi())) AS density
FROM g JOIN l USING (task, feature, target) GROUP BY g.task, g.feature, g.target, g.point, g.x"""


CLASS_KDE_SQL = _kde_sql()
