"""What each preprocessing step is worth: the same model on the same folds, with one step changed at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logistic as lg
from ..operators import metrics as mt
from ..operators.cleaning import union_all
from ..operators.neighbours import nearest_rows
from ..operators.variants import NEIGHBOURS, prepared, train_neighbours
from ..session import stored
from .common import cleaned, per_task_concurrent, specs
from .evaluation import corrected_ttest
from .studies import outer_folds

C = 1.0


def _with_neighbours(records: DataFrame, numeric: tuple[str, ...], k: int) -> DataFrame:
    """``records`` (record_id, parts and columns) with ``near``: for each missing numeric value, the ``k`` nearest
    records that hold it."""
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in numeric])
    points = records.select(F.lit("all").alias("task"), F.col("record_id").alias("id"), x.alias("x"))
    missing = F.filter(F.transform("x", lambda v, i: F.when(F.isnan(v), i)), lambda i: i.isNotNull())
    lists = nearest_rows(points, points.withColumn("target", F.explode(missing)), k)
    tested = records.select(F.col("record_id").alias("other"), "parts")
    found = lists.select("id", "target", F.posexplode("near").alias("nth", "n")).select(
        "id", "target", "nth", "n.value", F.col("n.id").alias("other")).join(tested, "other")
    near = found.groupBy("id", "target").agg(F.array_sort(F.collect_list(F.struct("nth", "value", "parts"))).alias("near"))
    name = F.get(F.array(*map(F.lit, numeric)), F.col("target"))
    by_record = near.groupBy(F.col("id").alias("record_id")).agg(F.map_from_entries(F.collect_list(F.struct(name, "near"))).alias("near"))
    return records.join(by_record, "record_id", "left")


def fold_rows(records: DataFrame, folds: DataFrame, numeric: tuple[str, ...], k: int = 32) -> DataFrame:
    """``records`` once for each fold of their repeats, with ``part`` ('repeat/fold'), ``tested`` and ``near``.

    Neighbours are searched for once among all records, not once for each fold: of the ``k`` nearest, a fold uses the
    first that it does not test. Should these ever be too few, the search is repeated with longer lists."""
    named = folds.select("record_id", "repeat", F.concat_ws("/", "repeat", "outer").alias("part"))
    parts = named.select("repeat", "part").distinct()
    studied = stored(records.join(named.groupBy("record_id").agg(F.collect_list("part").alias("parts")), "record_id"), "studied")
    while True:
        rows = _with_neighbours(studied, numeric, k).join(named.select("record_id", "repeat"), "record_id").join(parts, "repeat")
        rows = stored(rows.withColumn("tested", F.array_contains("parts", F.col("part"))), "fold-rows")
        short = [(F.size(F.try_element_at("near", F.lit(c))) >= k) & (F.size(train_neighbours(c)) < NEIGHBOURS) for c in numeric]
        if rows.where(F.exists(F.array(*short), lambda s: s)).isEmpty():
            return rows
        k *= 4


def ablate_preprocessing(spark: SparkSession, root: str) -> DataFrame:
    """Per task and variant: the mean AUC of a logistic model (C = 1) over the stored outer folds of all repeats, its
    difference from the default preprocessing, and the corrected paired t-test of that difference.

    Variants: mean fill, nearest-neighbour fill, no fill (missing values become flags), no clipping, no derived
    features, and a leaky fit that also sees the tested records. A fold with one class has no AUC and does not count.
    """
    def one(task):
        spec = specs(spark, root)[task]
        rows = fold_rows(cleaned(spark, root, task), outer_folds(spark, root, task), spec.numeric)
        return prepared(rows, spec).select(
            F.concat_ws("/", F.lit(task), "part", "variant").alias("problem"), "record_id", "target", "features",
            F.when(F.col("tested"), lg.TEST_FOLD).otherwise(0).alias("fold"))

    rows = stored(union_all(per_task_concurrent(one)), "variants")
    sizes = stored(rows.groupBy("problem").agg(F.count_if(F.col("fold") != lg.TEST_FOLD).alias("n_train"),
                                               F.count_if(F.col("fold") == lg.TEST_FOLD).alias("n_test")), "sizes")
    scorers = lg.fit_all(rows, [lg.Fit(r.problem, lg.TEST_FOLD, C) for r in sizes.select("problem").collect()])
    areas = mt.auc(lg.score_all(rows.where(F.col("fold") == lg.TEST_FOLD), scorers), ["problem"]).select("problem", "auc")
    name = F.split("problem", "/")
    per_fold = stored(sizes.join(areas, "problem", "left").select(
        name[0].alias("task"), name[3].alias("model"), F.concat_ws("/", name[1], name[2]).alias("fold_key"), "auc", "n_train", "n_test"), "fold-areas")
    found = corrected_ttest(per_fold, ["task"], against="default")
    return found.select("task", F.col("model").alias("variant"), "k", "mean_auc",
                        F.when(F.col("model") != "default", 0.0 - F.col("mean_diff")).alias("mean_diff"), "p_value")
