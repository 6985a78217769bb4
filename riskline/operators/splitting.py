"""Seeded, order-independent splits: stratified train/test, stratified k folds and repeats.

Membership is a pure function of (seed, record_id): records are ranked inside their
(task, class) by a 60-bit seeded hash. The rank comes from the bucketed scan, so a
class holding most of the rows is still ranked by many tasks, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import seeded_hash
from .ordered import scan

HASH_BITS = 60


def _hash_rank(df: DataFrame, keys: list[str], seed) -> DataFrame:
    """Adds `h` (seeded hash of record_id) and `idx` (0-based rank of h inside keys)."""
    d = df.withColumn("h", seeded_hash(seed, "record_id"))
    order = F.struct(F.col("h"), F.col("record_id"))
    d = d.withColumn("_ord", order)
    bucket = F.shiftright(F.col("h"), HASH_BITS - 10).cast("int")
    return scan(d, keys, "_ord", bucket, descending=False).drop("_ord")


def stratified_split(df: DataFrame, keys: list[str], test_share: float = 0.2, seed: int = 42,
                     labels=("train", "test")) -> DataFrame:
    """Exactly ceil(test_share * c) rows of each class (c rows) are test; the rest train."""
    by = [*keys, "target"]
    r = _hash_rank(df, by, seed)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"))
    quota = F.ceil(F.col("_c") * F.lit(test_share) - F.lit(1e-9))
    j = r.join(sizes, by)
    return j.withColumn("split", F.when(F.col("idx") < quota, F.lit(labels[1])).otherwise(F.lit(labels[0]))).drop(
        "h", "idx", "_c")


def fold_count(df: DataFrame, keys: list[str], k: int = 5) -> DataFrame:
    """(keys, k) with k = max(2, min(k, size of the smallest class))."""
    c = df.groupBy(*keys, "target").agg(F.count(F.lit(1)).alias("_c"))
    return c.groupBy(*keys).agg(F.greatest(F.lit(2), F.least(F.lit(k), F.min("_c"))).alias("k"))


def stratified_kfold(df: DataFrame, keys: list[str], k: int = 5, seed: int = 7) -> DataFrame:
    """fold = (offset of the class + rank in class) mod k: sizes within a class and overall differ by <= 1."""
    by = [*keys, "target"]
    r = _hash_rank(df, by, seed)
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("target").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))).drop("_c")
    kk = fold_count(df, keys, k)
    j = r.join(offsets, by).join(kk, keys)
    return j.withColumn("fold", F.pmod(F.col("_off") + F.col("idx"), F.col("k")).cast("int")).drop(
        "h", "idx", "_off", "k")
