"""Preprocessing with one step changed at a time, fitted for many folds at once.

Rows carry ``part`` (the fold's name), ``tested`` and the cleaned columns; a record stands there once for each
fold. Fills, fences and categories of all folds and all ways of imputing come from the same two aggregations. They
stay in Spark as one row for each fold, and are applied by a join with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from ..specs import TaskSpec
from .preprocessing import derived_columns

#: Neighbours whose mean fills a missing value.
NEIGHBOURS = 5

#: How each variant differs from the default: median fill, clipping at the fences, derived features.
VARIANTS = {
    "default": {}, "mean": {"way": "mean"}, "knn": {"way": "knn"}, "no_impute": {"way": "none"},
    "no_clip": {"clip": False}, "no_derived": {"derive": False}}
#: Fitted on the tested records too, to show how much that flatters a model.
LEAKY = "leaky"


def train_neighbours(feature: str) -> Column:
    """The entries of ``near`` for a feature that are not tested in the row's part."""
    return F.filter(F.try_element_at("near", F.lit(feature)), lambda n: ~F.array_contains(n["parts"], F.col("part")))


def _filled(feature: str, way: str) -> Column:
    x = F.col(feature).cast("double")
    if way == "none":
        return x
    if way == "knn":
        values = F.slice(train_neighbours(feature)["value"], 1, NEIGHBOURS)
        x = F.coalesce(x, F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.nullif(F.size(values), F.lit(0)))
    return F.coalesce(x, F.col(f"{'median' if way == 'median' else 'mean'}__{feature}"))


def fit_parts(rows: DataFrame, spec: TaskSpec, ways: list[str]) -> DataFrame:
    """One row for each part: fills and categories of its rows, and quartiles of every column as each way fills it."""
    fills = []
    for c in spec.numeric:
        x = F.col(c).cast("double")
        fills += [F.median(x).alias(f"median__{c}"), F.avg(x).alias(f"mean__{c}")]
    for c in spec.categorical:
        fills += [F.mode(F.col(c), True).alias(f"mode__{c}"), F.array_sort(F.collect_set(c)).alias(f"codes__{c}")]
    found = stored(rows.groupBy("part").agg(*fills), "fills")
    quartiles = [F.percentile(_filled(c, way), F.array(F.lit(0.25), F.lit(0.75))).alias(f"quartiles_{way}__{c}")
                 for way in ways for c in spec.numeric]
    return stored(found.join(rows.join(found, "part").groupBy("part").agg(*quartiles), "part"), "fences")


def _features(spec: TaskSpec, way: str = "median", clip: bool = True, derive: bool = True) -> Column:
    """The features in model order. Without imputation, a flag for each raw column that may be missing follows."""
    done = {}
    for c in spec.numeric:
        x = _filled(c, way)
        if clip:
            q1, q3 = F.get(f"quartiles_{way}__{c}", F.lit(0)), F.get(f"quartiles_{way}__{c}", F.lit(1))
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            x = F.when(x < low, low).when(x > high, high).otherwise(x)
        done[c] = x
    for c in spec.categorical:
        v = F.col(c) if way == "none" else F.coalesce(F.col(c), F.col(f"mode__{c}"))
        done[c] = (F.array_position(F.col(f"codes__{c}"), v) - 1).cast("double")
    if derive:
        done |= {n: x for n, x in derived_columns(spec.key, done.__getitem__).items() if n in spec.derived}
    columns = [F.coalesce(done[f], F.lit(float("nan"))) for f in spec.features if f in done]
    if way == "none":
        columns += [F.col(c).isNull().cast("double") for c in (*spec.numeric, *spec.categorical)]
    return F.array(*columns)


def prepared(rows: DataFrame, spec: TaskSpec) -> DataFrame:
    """(part, variant, record_id, target, tested, features) of every row and variant. ``near`` is a map from a feature
    that the record lacks to its nearest records, nearest first, as (value, parts that test the neighbour)."""
    def apply(state: DataFrame, variants: dict) -> DataFrame:
        each = [F.struct(F.lit(name).alias("variant"), _features(spec, **changes).alias("features")) for name, changes in variants.items()]
        return rows.join(state, "part").select("part", "record_id", "target", "tested", F.inline(F.array(*each)))

    honest = fit_parts(rows.where(~F.col("tested")), spec, ["median", "mean", "knn", "none"])
    return apply(honest, VARIANTS).unionByName(apply(fit_parts(rows, spec, ["median"]), {LEAKY: {}}))
