"""Running sums, row positions and neighbours along a score order, without a whole group in one task.

A window partitioned only by (task, model) would put every score of a group into a
single task. Instead the score range is cut into fixed buckets: the window runs inside
(group, bucket), and a small per-bucket summary (at most groups x buckets rows) supplies
the offsets and the neighbours across bucket edges. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def unit_bucket(score: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a score in [0, 1]; values outside are clamped to the end buckets."""
    x = F.least(F.greatest(score.cast("double"), F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(x * buckets), F.lit(buckets - 1)).cast("int")


def positive_bucket(score: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a non-negative score through the increasing map s / (1 + s) onto [0, 1)."""
    s = F.greatest(score.cast("double"), F.lit(0.0))
    return unit_bucket(s / (s + 1.0), buckets)


def magnitude_bucket(value: Column, per_unit: int = 64) -> Column:
    """Bucket of any number by its sign and the logarithm of its size, so that columns in small and in large units
    spread alike. Infinite values and NaN, which is above all others, go to the end buckets."""
    x = value.cast("double")
    place = F.signum(x) * F.floor(F.log1p(F.abs(x)) * per_unit)
    return F.greatest(F.least(place, F.lit(float(1 << 30))), F.lit(-float(1 << 30))).cast("int")


def scan(df: DataFrame, keys: list[str], order: str, bucket: Column, sums: list[str] = (),
         neighbours: list[str] = (), descending: bool = True) -> DataFrame:
    """Add, per group `keys` along `order` (ties must already be merged: one row per order value):

    - `idx`: 0-based position in the order,
    - `cum_<c>` for c in sums: running total up to and including the row,
    - `prev_<c>` / `next_<c>` for c in neighbours: the value on the row before / after.
    """
    sums, neighbours = list(sums), list(neighbours)
    b = "_bucket"
    d0 = df.withColumn(b, bucket)
    ordering = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*keys, b).orderBy(ordering)
    w_cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy(*keys, b)).alias("_bn")]
    cols += [F.sum(c).over(w_cum).alias(f"_cum_{c}") for c in sums]
    cols += [F.lag(c).over(w).alias(f"_prev_{c}") for c in neighbours]
    cols += [F.lead(c).over(w).alias(f"_next_{c}") for c in neighbours]
    d = d0.select("*", *cols)

    first_last = [F.struct(*[F.col(c) for c in neighbours]) if neighbours else F.lit(None)]
    summary = d0.groupBy(*keys, b).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        *([F.max_by(first_last[0], F.col(order)).alias("_hi"), F.min_by(first_last[0], F.col(order)).alias("_lo")]
          if neighbours else []),
    )
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    wb = Window.partitionBy(*keys).orderBy(bucket_order)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    first_in_order, last_in_order = ("_hi", "_lo") if descending else ("_lo", "_hi")
    summary = summary.select(
        *keys, b,
        F.coalesce(F.sum("_n").over(wb_before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(wb_before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *([F.lag(last_in_order).over(wb).alias("_before"), F.lead(first_in_order).over(wb).alias("_after")]
          if neighbours else []),
    )
    j = d.join(summary, [*keys, b])
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_off_n") + F.col("_rn") - 1).cast("long").alias("idx"))
    out += [(F.col(f"_off_{c}") + F.col(f"_cum_{c}")).alias(f"cum_{c}") for c in sums]
    for c in neighbours:
        out.append(F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_prev_{c}")).alias(f"prev_{c}"))
        out.append(F.when(F.col("_rn") == F.col("_bn"), F.col(f"_after.{c}")).otherwise(F.col(f"_next_{c}"))
                   .alias(f"next_{c}"))
    return j.select(*out)
