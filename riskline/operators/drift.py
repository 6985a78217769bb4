"""How far new values of a field have moved from a reference population.

Both sides are long tables with ``task``, ``field``, ``number`` (numeric fields) and ``word`` (categorical fields);
a missing value has neither. They are reduced to distinct values with counts first, so a value that a third of all
rows share costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .metrics import linear_quantiles
from .ordered import magnitude_bucket, scan

FIELD = ["task", "field"]
DECILES = [i / 10 for i in range(1, 10)]
#: A bin's share never counts as less, so that an empty bin gives a finite index.
LEAST_SHARE = 0.0001


def _bins(counts: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per bin: the decile of a number, or the word itself."""
    decile = F.size(F.filter("cuts", lambda c: c < F.col("number"))).cast("string")
    return counts.join(cuts, FIELD, "left").groupBy(*keys, F.coalesce("word", decile).alias("bin")).agg(F.sum("rows").alias("rows"))


def _distance(live: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """Kolmogorov-Smirnov distance per field and period. Between two live values the live distribution stands still
    and the reference only rises, so the largest gap lies at or just before a live value."""
    keys = [*FIELD, period]

    def running(counts: DataFrame, by: list[str], share: str) -> DataFrame:
        total = counts.groupBy(*by).agg(F.sum("rows").alias("total"))
        cum = scan(counts, by, "number", magnitude_bucket(F.col("number")), sums=["rows"], descending=False).join(total, by)
        return cum.select(*by, "number", (F.col("cum_rows") / F.col("total")).alias(f"{share}_at"),
                          ((F.col("cum_rows") - F.col("rows")) / F.col("total")).alias(f"{share}_before"))

    points = live.select(*FIELD, "number").distinct().withColumn("rows", F.lit(0).cast("bigint"))
    both = reference.select(*FIELD, "number", "rows").unionByName(points.join(reference.select(*FIELD).distinct(), FIELD))
    expected = running(both.groupBy(*FIELD, "number").agg(F.sum("rows").alias("rows")), FIELD, "reference")
    gap: Column = F.greatest(F.abs(F.col("live_at") - F.col("reference_at")), F.abs(F.col("live_before") - F.col("reference_before")))
    return running(live, keys, "live").join(expected, [*FIELD, "number"]).groupBy(*keys).agg(F.max(gap).alias("ks"))


def field_drift(live: DataFrame, reference: DataFrame, period: str) -> DataFrame:
    """Per task, period and field: ``live`` rows with a value, ``missing`` rows, the population stability index over
    the reference deciles or words, and the Kolmogorov-Smirnov distance of numeric fields. Both measures are null
    where a side has no value; repeated rows count each."""
    keys = [*FIELD, period]
    known = F.coalesce(F.col("number").isNotNull() | F.col("word").isNotNull(), F.lit(False))
    seen = stored(live.groupBy(*keys, "number", "word").agg(F.count("*").alias("rows")), "live-values")
    old = stored(reference.where(known).groupBy(*FIELD, "number", "word").agg(F.count("*").alias("rows")), "reference-values")
    totals = seen.groupBy(*keys).agg(F.sum(F.when(known, F.col("rows")).otherwise(0)).alias("live"),
                                     F.sum(F.when(known, 0).otherwise(F.col("rows"))).alias("missing"))
    seen = seen.where(known)
    numbers = F.col("number").isNotNull()
    cuts = linear_quantiles(old.where(numbers), FIELD, DECILES, "number", "rows").select(
        *FIELD, F.transform("quantiles", lambda q: F.round(q, 9)).alias("cuts"))
    old_bins, new_bins = stored(_bins(old, cuts, FIELD), "reference-bins"), _bins(seen, cuts, keys)
    old_total = old_bins.groupBy(*FIELD).agg(F.sum("rows").alias("old_total"))
    none = F.lit(0).cast("bigint")
    bins = totals.select(*keys).join(old_bins, FIELD).select(*keys, "bin", none.alias("new"), F.col("rows").alias("old")).unionByName(
        new_bins.select(*keys, "bin", F.col("rows").alias("new"), none.alias("old"))).groupBy(*keys, "bin").agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"))
    a = F.greatest(F.col("new") / F.col("live"), F.lit(LEAST_SHARE))
    b = F.greatest(F.col("old") / F.col("old_total"), F.lit(LEAST_SHARE))
    index = bins.join(totals.where(F.col("live") > 0), keys).join(old_total, FIELD).groupBy(*keys).agg(
        F.sum((a - b) * F.log(a / b)).alias("psi"))
    gaps = _distance(seen.where(numbers), old.where(numbers), period)
    return totals.join(index, keys, "left").join(gaps, keys, "left").select(*keys, "live", "missing", "psi", "ks")
